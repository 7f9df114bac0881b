"""The same results stated as plain SQL for DuckDB.

Each constant computes one job's result over views named after the tables
(``overage_export``, ``overage_charges``, ``credit_claims``,
``dispute_updates``). The test suite runs them next to the Spark jobs as an
independent statement of the rules. Types are cast to the Spark result
types; integer arithmetic on cents replaces DuckDB's double division.
"""

from __future__ import annotations


def _rate(cr: str, ch: str) -> str:
    """Rate text: 100 * cr / ch, half away from zero, e.g. '54.55%', or '%'."""
    c = f"CAST(({cr}) * 100 AS HUGEINT)"
    b = f"CAST(({ch}) * 100 AS HUGEINT)"
    h = f"CAST((20000 * abs({c}) + abs({b})) // (2 * abs({b})) AS BIGINT)"
    return (
        f"CASE WHEN ({cr}) IS NULL OR ({ch}) IS NULL OR ({ch}) = 0 THEN '%' ELSE "
        f"(CASE WHEN sign({c}) * sign({b}) < 0 AND {h} > 0 THEN '-' ELSE '' END) "
        f"|| printf('%d.%02d%%', {h} // 100, {h} % 100) END"
    )


# Measures and usage label of every stored charge.
_MEASURED = """
measured AS (
  SELECT *,
    CASE WHEN data_overage IS NULL THEN NULL
         WHEN data_overage >= 0 THEN (CAST(round(data_overage * 100) AS BIGINT) + 1499) // 1500
         ELSE -((-CAST(round(data_overage * 100) AS BIGINT)) // 1500) END AS billed_gb,
    CASE WHEN true_usage <= allowance THEN 0 ELSE CAST(ceil(true_usage - allowance) AS BIGINT) END AS true_gb
  FROM overage_charges
),
charged AS (
  SELECT *, true_gb * 15 AS true_charge,
    CAST(data_overage - true_gb * 15 AS DECIMAL(12,2)) AS charge_difference
  FROM measured
),
labelled_charges AS (
  SELECT *,
    CASE WHEN allowance >= true_usage AND true_charge = 0 THEN 'INVALID'
         WHEN true_gb < billed_gb AND true_charge > 0 THEN 'OVERCHARGE'
         WHEN true_gb >= billed_gb AND true_charge >= data_overage THEN 'VALID' END AS usage_category
  FROM charged
)"""

_JOINED = (
    "WITH"
    + _MEASURED
    + """,
joined AS (
  SELECT l.*, c.status_type, c.asking_cred, c.category, c.negotiated_cred, c.notes
  FROM labelled_charges l JOIN credit_claims c ON l.overage_id = c.overage_id
),
settled AS (
  SELECT * FROM joined WHERE upper(rtrim(status_type)) <> 'PENDING'
)"""
)

_CLAIM = """
claim AS (
  SELECT o.*, c.asking_cred, c.negotiated_cred,
    CASE WHEN o.data_overage IS NULL THEN NULL
         WHEN o.data_overage >= 0 THEN (CAST(round(o.data_overage * 100) AS BIGINT) + 1499) // 1500
         ELSE -((-CAST(round(o.data_overage * 100) AS BIGINT)) // 1500) END AS billed_gb,
    CASE WHEN c.asking_cred = o.data_overage THEN 0
         ELSE CAST(ceil(o.true_usage - o.allowance) AS BIGINT) END AS true_gb
  FROM overage_charges o JOIN credit_claims c ON o.overage_id = c.overage_id
),
claim_labelled AS (
  SELECT *, true_gb * 15 AS true_charge,
    CASE WHEN allowance >= true_usage AND true_gb * 15 = 0 THEN 'INVALID'
         WHEN true_gb < billed_gb AND true_gb * 15 > 0 THEN 'OVERCHARGE'
         WHEN true_gb >= billed_gb AND true_gb * 15 >= data_overage THEN 'VALID' END AS claim_category
  FROM claim
)"""

CHARGE_MEASURES_SQL = "WITH" + _MEASURED + """
SELECT overage_id, billed_gb, true_gb, true_charge FROM labelled_charges"""

CHARGE_DIFFERENCE_SQL = "WITH" + _MEASURED + """
SELECT overage_id, true_charge, charge_difference FROM labelled_charges"""

USAGE_DIFFERENCE_SQL = """
SELECT overage_id, billed_usage - true_usage AS usage_difference FROM overage_charges"""

CLAIM_MEASURES_SQL = "WITH" + _CLAIM + """
SELECT overage_id, billed_gb, true_gb, true_charge FROM claim_labelled"""

CLASSIFY_CHARGES_SQL = _JOINED + """
SELECT account_num, overage_id, data_overage, allowance, true_usage, asking_cred, negotiated_cred,
       usage_category AS category
FROM joined"""

LISTING_BY_CATEGORY_SQL = CLASSIFY_CHARGES_SQL + """
ORDER BY category ASC NULLS FIRST, overage_id"""

CLASSIFY_BY_CLAIM_SQL = "WITH" + _CLAIM + """
SELECT account_num, overage_id, data_overage, allowance, true_usage, asking_cred, negotiated_cred,
       claim_category AS category
FROM claim_labelled"""

FLAG_INVALID_SQL = """
SELECT o.account_num, o.overage_id, o.data_overage, o.allowance, o.true_usage, c.asking_cred,
       CASE WHEN o.allowance >= o.true_usage THEN 'INVALID' END AS category, c.negotiated_cred
FROM overage_charges o JOIN credit_claims c ON o.overage_id = c.overage_id"""

INVALID_LISTING_DESC_SQL = FLAG_INVALID_SQL + """
ORDER BY category DESC NULLS LAST, overage_id"""

CATEGORY_COUNTS_SQL = _JOINED + """
SELECT usage_category AS category, count(*) AS category_count FROM joined GROUP BY 1"""

CLAIM_CATEGORY_COUNTS_SQL = "WITH" + _CLAIM + """
SELECT claim_category AS category, count(claim_category) AS category_count FROM claim_labelled GROUP BY 1"""

SUCCESS_RATE_BY_CATEGORY_SQL = _JOINED + f"""
, per AS (
  SELECT usage_category AS category,
         CAST(sum(data_overage) AS DECIMAL(20,2)) AS overages_by_cat,
         CAST(sum(negotiated_cred) AS DECIMAL(20,2)) AS credits_by_cat
  FROM settled GROUP BY 1
)
SELECT category, overages_by_cat, credits_by_cat, {_rate('credits_by_cat', 'overages_by_cat')} AS success_rate_by_cat
FROM per"""

SUCCESS_RATE_OVERALL_SQL = _JOINED + f"""
, tot AS (
  SELECT CAST(sum(data_overage) AS DECIMAL(20,2)) AS total_overage_charges,
         CAST(sum(negotiated_cred) AS DECIMAL(20,2)) AS total_credits_received
  FROM settled
)
SELECT total_overage_charges, total_credits_received,
       {_rate('total_credits_received', 'total_overage_charges')} AS total_success_rate
FROM tot"""

CATEGORY_SHARE_SQL = _JOINED + """
, per AS (
  SELECT usage_category AS category, count(*) AS charge_count,
         CAST(sum(data_overage) AS DECIMAL(20,2)) AS amount
  FROM joined GROUP BY 1
)
SELECT category, charge_count,
       100.0 * charge_count / sum(charge_count) OVER () AS count_pct,
       amount,
       CASE WHEN sum(amount) OVER () <> 0
            THEN CAST(amount AS DOUBLE) * 100.0 / CAST(sum(amount) OVER () AS DOUBLE) END AS amount_pct
FROM per"""

RECOVERY_SUMMARY_SQL = _JOINED + f"""
, per AS (
  SELECT usage_category AS category, FALSE AS is_total,
         CAST(sum(data_overage) AS DECIMAL(20,2)) AS overages,
         CAST(sum(negotiated_cred) AS DECIMAL(20,2)) AS credits
  FROM settled GROUP BY 1
  UNION ALL
  SELECT NULL, TRUE, CAST(sum(data_overage) AS DECIMAL(20,2)), CAST(sum(negotiated_cred) AS DECIMAL(20,2))
  FROM settled
)
SELECT category, is_total, overages, credits, {_rate('credits', 'overages')} AS success_rate FROM per"""

RECOVERY_WORKLIST_SQL = _JOINED + """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, overage_id, account_num, usage_category AS category,
       data_overage, charge_difference
FROM joined
WHERE usage_category IN ('INVALID', 'OVERCHARGE')
WINDOW w AS (ORDER BY CASE WHEN usage_category = 'INVALID' THEN 0 ELSE 1 END,
             charge_difference DESC NULLS LAST, overage_id)
QUALIFY row_number() OVER w <= 100"""

CREDIT_SHORTFALL_BY_CATEGORY_SQL = _JOINED + """
SELECT usage_category AS category, count(*) AS claims,
       CAST(sum(asking_cred) AS DECIMAL(20,2)) AS asked,
       CAST(sum(negotiated_cred) AS DECIMAL(20,2)) AS obtained,
       CAST(CAST(sum(asking_cred) AS DECIMAL(20,2)) - CAST(sum(negotiated_cred) AS DECIMAL(20,2)) AS DECIMAL(21,2))
         AS shortfall,
       count(*) FILTER (WHERE asking_cred > 0 AND negotiated_cred >= asking_cred) AS full_recoveries
FROM settled GROUP BY 1"""

STATUS_BREAKDOWN_SQL = _JOINED + """
SELECT upper(rtrim(status_type)) AS status, usage_category AS category, count(*) AS claims,
       CAST(sum(data_overage) AS DECIMAL(20,2)) AS overages,
       CAST(sum(negotiated_cred) AS DECIMAL(20,2)) AS credits
FROM joined GROUP BY 1, 2"""

MONTHLY_RECOVERY_TREND_SQL = _JOINED + f"""
, per AS (
  SELECT bill_cycle, usage_category AS category, count(*) AS claims,
         CAST(sum(data_overage) AS DECIMAL(20,2)) AS overages,
         CAST(sum(negotiated_cred) AS DECIMAL(20,2)) AS credits
  FROM settled GROUP BY 1, 2
)
SELECT bill_cycle, category, claims, overages, credits, {_rate('credits', 'overages')} AS success_rate FROM per"""

PENDING_BACKLOG_SQL = _JOINED + """
SELECT usage_category AS category, bill_cycle, count(*) AS open_claims,
       CAST(sum(data_overage) AS DECIMAL(20,2)) AS billed,
       CAST(sum(asking_cred) AS DECIMAL(20,2)) AS asked
FROM joined WHERE upper(rtrim(status_type)) IN ('PENDING', 'NOT STARTED')
GROUP BY 1, 2"""

OVERBILLED_BY_CATEGORY_SQL = _JOINED + """
SELECT usage_category AS category, count(*) AS charges,
       CAST(coalesce(sum(charge_difference) FILTER (WHERE charge_difference > 0), 0) AS DECIMAL(22,2)) AS overbilled,
       CAST(coalesce(sum(-charge_difference) FILTER (WHERE charge_difference < 0), 0) AS DECIMAL(22,2)) AS underbilled
FROM joined GROUP BY 1"""

NULL_LABEL_DIAGNOSTICS_SQL = _JOINED + """
SELECT overage_id,
       CASE WHEN allowance IS NULL THEN 'no_allowance'
            WHEN true_usage IS NULL THEN 'no_true_usage'
            WHEN data_overage IS NULL THEN 'no_charge'
            ELSE 'other' END AS reason
FROM joined WHERE usage_category IS NULL"""

STALE_CATEGORY_CHANGES_SQL = _JOINED + """
SELECT overage_id, category AS stored_category, usage_category AS new_category
FROM joined WHERE upper(rtrim(category)) IS DISTINCT FROM usage_category"""

CLASSIFIER_DISAGREEMENT_SQL = _JOINED + "," + _CLAIM + """
SELECT j.overage_id, j.usage_category, k.claim_category
FROM joined j JOIN claim_labelled k ON j.overage_id = k.overage_id
WHERE j.usage_category IS DISTINCT FROM k.claim_category"""

UNCLAIMED_DISPUTABLE_CHARGES_SQL = "WITH" + _MEASURED + """
SELECT l.overage_id, l.account_num, l.usage_category AS category, l.data_overage, l.charge_difference,
       c.overage_id IS NOT NULL AS has_claim
FROM labelled_charges l LEFT JOIN credit_claims c ON l.overage_id = c.overage_id
WHERE l.usage_category IN ('INVALID', 'OVERCHARGE')
  AND (c.overage_id IS NULL OR c.asking_cred IS NULL OR c.asking_cred = 0)"""

ACCOUNT_RECOVERY_SUMMARY_SQL = _JOINED + f"""
, per AS (
  SELECT account_num, count(*) AS charges,
         CAST(sum(data_overage) AS DECIMAL(20,2)) AS overages,
         CAST(sum(negotiated_cred) AS DECIMAL(20,2)) AS credits,
         count(*) FILTER (WHERE usage_category = 'INVALID') AS invalid_charges,
         count(*) FILTER (WHERE usage_category = 'OVERCHARGE') AS overcharge_charges
  FROM settled GROUP BY 1
)
SELECT account_num, charges, overages, credits, {_rate('credits', 'overages')} AS success_rate,
       invalid_charges, overcharge_charges
FROM per"""

ACCOUNT_CATEGORY_MATRIX_SQL = _JOINED + """
SELECT account_num,
       count(*) FILTER (WHERE usage_category = 'INVALID') AS invalid,
       count(*) FILTER (WHERE usage_category = 'OVERCHARGE') AS overcharge,
       count(*) FILTER (WHERE usage_category = 'VALID') AS valid,
       count(*) FILTER (WHERE usage_category IS NULL) AS unlabeled,
       count(*) AS total
FROM joined GROUP BY 1"""

ACCOUNT_CYCLE_OVERBILLING_SQL = "WITH" + _MEASURED + """
SELECT account_num, bill_cycle, count(*) AS charges,
       CAST(sum(data_overage) AS DECIMAL(20,2)) AS billed,
       CAST(sum(true_charge) AS BIGINT) AS true_charged,
       CAST(coalesce(sum(charge_difference) FILTER (WHERE charge_difference > 0), 0) AS DECIMAL(22,2)) AS overbilled
FROM labelled_charges GROUP BY 1, 2"""

USAGE_DISCREPANCY_BY_ACCOUNT_SQL = """
SELECT account_num, count(*) AS charges, sum(billed_usage) AS carrier_gb, sum(true_usage) AS analyst_gb,
       sum(billed_usage) - sum(true_usage) AS excess_gb,
       count(*) FILTER (WHERE billed_usage > true_usage) AS over_reported
FROM overage_charges
WHERE billed_usage IS NOT NULL AND true_usage IS NOT NULL
GROUP BY 1"""

WORKLIST_PER_ACCOUNT_SQL = _JOINED + """
SELECT account_num, CAST(rn AS INTEGER) AS rank, overage_id, category, charge_difference FROM (
  SELECT account_num, overage_id, usage_category AS category, charge_difference,
         row_number() OVER (PARTITION BY account_num ORDER BY charge_difference DESC NULLS LAST, overage_id) AS rn
  FROM joined
  WHERE usage_category IN ('INVALID', 'OVERCHARGE') AND account_num IS NOT NULL
) WHERE rn <= 5"""

CHECK_FOREIGN_KEY_SQL = """
SELECT c.overage_id, c.status_type FROM credit_claims c
WHERE NOT EXISTS (SELECT 1 FROM overage_charges o WHERE o.overage_id = c.overage_id)"""

CHECK_PRIMARY_KEY_SQL = """
SELECT overage_id, count(*) AS n FROM overage_export GROUP BY 1 HAVING count(*) > 1 OR overage_id IS NULL"""

CHECK_CATEGORY_SQL = """
SELECT source_file, row_num, overage_id, category FROM overage_export
WHERE category IS NOT NULL AND upper(rtrim(category)) NOT IN ('VALID', 'INVALID', 'OVERCHARGE')"""

# Typed values and cell-rule reasons of every export row.
_MONEY_OK = "regexp_matches(trim(regexp_replace({c}, '[$,]', '', 'g')), '^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')"
_MONEY = (
    "CASE WHEN " + _MONEY_OK + " THEN TRY_CAST(TRY_CAST(trim(regexp_replace({c}, '[$,]', '', 'g')) "
    "AS DECIMAL(19,4)) AS DECIMAL(10,2)) END"
)
_BLANK = "({c} IS NULL OR trim({c}) = '')"
_BAD_MONEY = "(NOT " + _BLANK + " AND (" + _MONEY + ") IS NULL)"
_NUMBER_RE = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_NUMBER = "CASE WHEN regexp_matches(trim({c}), " + _NUMBER_RE + ") THEN TRY_CAST(trim({c}) AS DOUBLE) END"
_BAD_NUMBER = "(NOT " + _BLANK + " AND NOT regexp_matches(trim({c}), " + _NUMBER_RE + "))"
_ISO = "'^([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})$'"
_US = "'^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$'"
_DATE = (
    "CASE WHEN regexp_matches({c}, " + _ISO + ") AND CAST(regexp_extract({c}, " + _ISO + ", 1) AS INT) >= 1 "
    "THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(regexp_extract({c}, " + _ISO + ", 1) AS INT), "
    "CAST(regexp_extract({c}, " + _ISO + ", 2) AS INT), CAST(regexp_extract({c}, " + _ISO + ", 3) AS INT)) AS DATE) "
    "WHEN regexp_matches({c}, " + _US + ") AND CAST(regexp_extract({c}, " + _US + ", 3) AS INT) >= 1 "
    "THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(regexp_extract({c}, " + _US + ", 3) AS INT), "
    "CAST(regexp_extract({c}, " + _US + ", 1) AS INT), CAST(regexp_extract({c}, " + _US + ", 2) AS INT)) AS DATE) END"
)
_BAD_DATE = "(NOT " + _BLANK + " AND (" + _DATE + ") IS NULL)"


def _f(template: str, c: str) -> str:
    return template.format(c=c)


_VIOLATIONS = f"""
violations AS (
  SELECT source_file, row_num, column_name, reason FROM (
    SELECT source_file, row_num, 'overage_id' AS column_name,
           CASE WHEN coalesce(overage_id, '') = '' THEN 'missing' WHEN length(overage_id) > 10 THEN 'too_long' END AS reason
    FROM overage_export
    UNION ALL SELECT source_file, row_num, 'account_num', CASE WHEN length(account_num) > 50 AND trim(account_num) <> '' THEN 'too_long' END
    FROM overage_export
    UNION ALL SELECT source_file, row_num, 'status_type', CASE WHEN length(status_type) > 50 AND trim(status_type) <> '' THEN 'too_long' END
    FROM overage_export
    UNION ALL SELECT source_file, row_num, 'category', CASE WHEN length(category) > 50 AND trim(category) <> '' THEN 'too_long' END
    FROM overage_export
    UNION ALL SELECT source_file, row_num, 'notes', CASE WHEN length(notes) > 500 AND trim(notes) <> '' THEN 'too_long' END
    FROM overage_export
    UNION ALL SELECT source_file, row_num, 'bill_cycle', CASE WHEN {_f(_BAD_DATE, 'bill_cycle')} THEN 'not_date' END
    FROM overage_export
    UNION ALL SELECT source_file, row_num, 'allowance', CASE WHEN {_f(_BAD_NUMBER, 'allowance')} THEN 'not_number' END
    FROM overage_export
    UNION ALL SELECT source_file, row_num, 'billed_usage',
           CASE WHEN {_f(_BAD_NUMBER, 'billed_usage')} THEN 'not_number' END
    FROM overage_export
    UNION ALL SELECT source_file, row_num, 'true_usage', CASE WHEN {_f(_BAD_NUMBER, 'true_usage')} THEN 'not_number' END
    FROM overage_export
    UNION ALL SELECT source_file, row_num, 'data_overage', CASE WHEN {_f(_BAD_MONEY, 'data_overage')} THEN 'not_money' END
    FROM overage_export
    UNION ALL SELECT source_file, row_num, 'asking_cred', CASE WHEN {_f(_BAD_MONEY, 'asking_cred')} THEN 'not_money' END
    FROM overage_export
    UNION ALL SELECT source_file, row_num, 'negotiated_cred',
           CASE WHEN {_f(_BAD_MONEY, 'negotiated_cred')} THEN 'not_money' END
    FROM overage_export
  ) WHERE reason IS NOT NULL
)"""

CHECK_COLUMN_TYPES_SQL = "WITH" + _VIOLATIONS + """
SELECT source_file, row_num, column_name, reason FROM violations"""

MONEY_TEXT_PARSE_SQL = f"""
SELECT source_file, row_num,
       {_f(_MONEY, 'data_overage')} AS data_overage,
       {_f(_MONEY, 'asking_cred')} AS asking_cred,
       {_f(_MONEY, 'negotiated_cred')} AS negotiated_cred,
       CAST((CASE WHEN {_f(_BAD_MONEY, 'data_overage')} THEN 1 ELSE 0 END)
          + (CASE WHEN {_f(_BAD_MONEY, 'asking_cred')} THEN 1 ELSE 0 END)
          + (CASE WHEN {_f(_BAD_MONEY, 'negotiated_cred')} THEN 1 ELSE 0 END) AS INTEGER) AS bad_money
FROM overage_export"""

INTEGER_KEY_CHECK_SQL = """
SELECT source_file, row_num, overage_id FROM overage_export
WHERE overage_id IS NOT NULL AND NOT coalesce(
  regexp_matches(trim(overage_id), '^[+-]?[0-9]+$')
  AND length(regexp_replace(trim(overage_id), '^[+-]?0*', '')) <= 10
  AND TRY_CAST(trim(overage_id) AS DECIMAL(12,0)) BETWEEN -2147483648 AND 2147483647, FALSE)"""

EXPORT_DUPLICATE_KEYS_SQL = """
SELECT overage_id, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT (account_num, overage_id, status_type, bill_cycle, data_overage, allowance, billed_usage,
                       true_usage, asking_cred, category, negotiated_cred, notes)) AS variants,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM overage_export WHERE overage_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

STORED_KEY_CONFLICTS_SQL = """
SELECT e.source_file, e.row_num, e.overage_id FROM overage_export e
WHERE EXISTS (SELECT 1 FROM overage_charges o WHERE o.overage_id = e.overage_id)"""

_CHARGE_VIOLATION_COLUMNS = (
    "('overage_id', 'account_num', 'bill_cycle', 'data_overage', 'allowance', 'billed_usage', 'true_usage')"
)
_CREDIT_VIOLATION_COLUMNS = "('overage_id', 'status_type', 'asking_cred', 'category', 'negotiated_cred', 'notes')"

_TYPED = f"""
typed AS (
  SELECT source_file, row_num, exported_at, overage_id, account_num,
         {_f(_DATE, 'bill_cycle')} AS bill_cycle,
         {_f(_MONEY, 'data_overage')} AS data_overage,
         {_f(_NUMBER, 'allowance')} AS allowance,
         {_f(_NUMBER, 'billed_usage')} AS billed_usage,
         {_f(_NUMBER, 'true_usage')} AS true_usage,
         status_type,
         {_f(_MONEY, 'asking_cred')} AS asking_cred,
         category,
         CASE WHEN {_f(_BLANK, 'negotiated_cred')} THEN CAST(0 AS DECIMAL(10,2))
              ELSE {_f(_MONEY, 'negotiated_cred')} END AS negotiated_cred,
         notes,
         category IS NULL OR upper(rtrim(category)) IN ('VALID', 'INVALID', 'OVERCHARGE') AS category_ok
  FROM overage_export
)"""

STORED_CHARGE_CORRECTIONS_SQL = "WITH" + _VIOLATIONS + "," + _TYPED + f"""
SELECT t.source_file, t.row_num, t.overage_id,
       list_filter([
         CASE WHEN t.account_num IS DISTINCT FROM o.account_num THEN 'account_num' END,
         CASE WHEN t.bill_cycle IS DISTINCT FROM o.bill_cycle THEN 'bill_cycle' END,
         CASE WHEN t.data_overage IS DISTINCT FROM o.data_overage THEN 'data_overage' END,
         CASE WHEN t.allowance IS DISTINCT FROM o.allowance THEN 'allowance' END,
         CASE WHEN t.billed_usage IS DISTINCT FROM o.billed_usage THEN 'billed_usage' END,
         CASE WHEN t.true_usage IS DISTINCT FROM o.true_usage THEN 'true_usage' END
       ], lambda x: x IS NOT NULL) AS changed_columns
FROM typed t JOIN overage_charges o ON t.overage_id = o.overage_id
WHERE NOT EXISTS (SELECT 1 FROM violations v WHERE v.source_file = t.source_file AND v.row_num = t.row_num
                  AND v.column_name IN {_CHARGE_VIOLATION_COLUMNS})"""

LOAD_OVERAGES_SQL = "WITH" + _VIOLATIONS + "," + _TYPED + f"""
SELECT overage_id, account_num, bill_cycle, data_overage, allowance, billed_usage, true_usage
FROM typed t
WHERE NOT EXISTS (SELECT 1 FROM violations v WHERE v.source_file = t.source_file AND v.row_num = t.row_num
                  AND v.column_name IN {_CHARGE_VIOLATION_COLUMNS})"""

LOAD_CREDITS_SQL = "WITH" + _VIOLATIONS + "," + _TYPED + f"""
SELECT overage_id, status_type, asking_cred, category, negotiated_cred, notes
FROM typed t
WHERE category_ok AND NOT EXISTS (SELECT 1 FROM violations v WHERE v.source_file = t.source_file
                  AND v.row_num = t.row_num AND v.column_name IN {_CREDIT_VIOLATION_COLUMNS})"""

_ASSESSED = "WITH" + _VIOLATIONS + "," + _TYPED + """,
dup AS (
  SELECT overage_id FROM overage_export WHERE overage_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
),
reasons AS (
  SELECT source_file, row_num, reason FROM violations
  UNION SELECT source_file, row_num, 'bad_category' FROM typed WHERE NOT category_ok
  UNION SELECT source_file, row_num, 'duplicate_key' FROM typed WHERE overage_id IN (SELECT overage_id FROM dup)
),
assessed AS (
  SELECT t.*, NOT EXISTS (SELECT 1 FROM reasons r WHERE r.source_file = t.source_file AND r.row_num = t.row_num)
         AS accepted
  FROM typed t
)"""

EXPORT_LOAD_SQL = _ASSESSED + """
SELECT overage_id, account_num, bill_cycle, data_overage, allowance, billed_usage, true_usage,
       status_type, asking_cred, category, negotiated_cred, notes
FROM assessed WHERE accepted"""

QUARANTINE_SUMMARY_SQL = _ASSESSED + """
SELECT source_file, reason, count(*) AS rows FROM reasons GROUP BY 1, 2"""

LOAD_RECONCILIATION_SQL = _ASSESSED + """
SELECT source_file, max(exported_at) AS exported_at, count(*) AS rows_read,
       count(*) FILTER (WHERE accepted) AS rows_accepted,
       count(*) - count(*) FILTER (WHERE accepted) AS rows_rejected,
       CAST(sum(data_overage) FILTER (WHERE accepted) AS DECIMAL(20,2)) AS accepted_overage
FROM assessed GROUP BY 1"""

# Loaded tables of a full load, labelled and reported.
END_TO_END_AUDIT_SQL = _ASSESSED + f""",
loaded AS (SELECT * FROM assessed WHERE accepted),
m AS (
  SELECT *,
    CASE WHEN data_overage IS NULL THEN NULL
         WHEN data_overage >= 0 THEN (CAST(round(data_overage * 100) AS BIGINT) + 1499) // 1500
         ELSE -((-CAST(round(data_overage * 100) AS BIGINT)) // 1500) END AS billed_gb,
    CASE WHEN true_usage <= allowance THEN 0 ELSE CAST(ceil(true_usage - allowance) AS BIGINT) END AS true_gb
  FROM loaded
),
l AS (
  SELECT *,
    CASE WHEN allowance >= true_usage AND true_gb * 15 = 0 THEN 'INVALID'
         WHEN true_gb < billed_gb AND true_gb * 15 > 0 THEN 'OVERCHARGE'
         WHEN true_gb >= billed_gb AND true_gb * 15 >= data_overage THEN 'VALID' END AS usage_category
  FROM m
),
per AS (
  SELECT usage_category AS category,
         CAST(sum(data_overage) AS DECIMAL(20,2)) AS overages_by_cat,
         CAST(sum(negotiated_cred) AS DECIMAL(20,2)) AS credits_by_cat
  FROM l WHERE upper(rtrim(status_type)) <> 'PENDING' GROUP BY 1
)
SELECT category, overages_by_cat, credits_by_cat, {_rate('credits_by_cat', 'overages_by_cat')} AS success_rate_by_cat
FROM per"""

EXPORT_APPEND_LOAD_SQL = _ASSESSED + """
SELECT overage_id, account_num, bill_cycle, data_overage, allowance, billed_usage, true_usage, FALSE AS is_new
FROM overage_charges
UNION ALL
SELECT overage_id, account_num, bill_cycle, data_overage, allowance, billed_usage, true_usage, TRUE
FROM assessed a
WHERE accepted AND NOT EXISTS (SELECT 1 FROM overage_charges o WHERE o.overage_id = a.overage_id)"""

# Files arrive by exported_at then name, rows by row_num; the first clean
# row of a key is accepted, later ones are duplicates.
EXPORT_STREAM_LOAD_SQL = "WITH" + _VIOLATIONS + "," + _TYPED + """,
clean AS (
  SELECT t.* FROM typed t
  WHERE category_ok AND NOT EXISTS (SELECT 1 FROM violations v WHERE v.source_file = t.source_file
                                    AND v.row_num = t.row_num)
)
SELECT overage_id, account_num, bill_cycle, data_overage, allowance, billed_usage, true_usage,
       status_type, asking_cred, category, negotiated_cred, notes
FROM clean
QUALIFY row_number() OVER (PARTITION BY overage_id ORDER BY exported_at, source_file, row_num) = 1"""

# Blank cells keep what is stored; a dispute or charge not stored yet takes the
# exported values as they are.
_CHARGE_TEXT, _DISPUTE_TEXT = ("account_num",), ("status_type", "category", "notes")


def _updated(stored: str, column: str, text: tuple[str, ...]) -> str:
    new = f"n.{column}"
    if column in text:
        new = f"CASE WHEN trim({new}) <> '' THEN {new} END"
    elif column == "negotiated_cred":
        new = f"CASE WHEN NOT n.no_credit THEN {new} END"
    return f"CASE WHEN {stored}.overage_id IS NULL THEN n.{column} ELSE coalesce({new}, {stored}.{column}) END AS {column}"


_CHARGE_VALUES = ("account_num", "bill_cycle", "data_overage", "allowance", "billed_usage", "true_usage")
_DISPUTE_VALUES = ("status_type", "asking_cred", "category", "negotiated_cred", "notes")

EXPORT_UPSERT_LOAD_SQL = "WITH" + _VIOLATIONS + "," + _TYPED + f""",
newest AS (
  SELECT t.*, EXISTS (SELECT 1 FROM overage_export e WHERE e.source_file = t.source_file AND e.row_num = t.row_num
                      AND coalesce(trim(e.negotiated_cred), '') = '') AS no_credit
  FROM typed t
  WHERE category_ok AND NOT EXISTS (SELECT 1 FROM violations v WHERE v.source_file = t.source_file
                                    AND v.row_num = t.row_num)
  QUALIFY row_number() OVER (PARTITION BY overage_id ORDER BY exported_at DESC, source_file DESC, row_num DESC) = 1
),
keys AS (SELECT overage_id FROM overage_charges UNION SELECT overage_id FROM newest),
updated AS (
  SELECT k.overage_id, {', '.join(_updated('o', c, _CHARGE_TEXT) for c in _CHARGE_VALUES)},
         {', '.join(_updated('c', c, _DISPUTE_TEXT) for c in _DISPUTE_VALUES)}
  FROM keys k LEFT JOIN newest n ON n.overage_id = k.overage_id
  LEFT JOIN overage_charges o ON o.overage_id = k.overage_id
  LEFT JOIN credit_claims c ON c.overage_id = k.overage_id
)
SELECT u.*, CASE WHEN o.overage_id IS NULL THEN 'added'
  WHEN {' OR '.join([f'u.{c} IS DISTINCT FROM o.{c}' for c in _CHARGE_VALUES]
                    + [f'u.{c} IS DISTINCT FROM c.{c}' for c in _DISPUTE_VALUES])} THEN 'changed'
  ELSE 'same' END AS change
FROM updated u LEFT JOIN overage_charges o ON o.overage_id = u.overage_id
LEFT JOIN credit_claims c ON c.overage_id = u.overage_id"""

CSV_STAGE_LOAD_SQL = f"""
SELECT source_file, NULLIF(account_num, '') AS account_num, NULLIF(overage_id, '') AS overage_id,
       NULLIF(status_type, '') AS status_type, {_f(_DATE, 'bill_cycle')} AS bill_cycle,
       NULLIF(data_overage, '') AS data_overage,
       {_f(_NUMBER, 'allowance')} AS allowance, {_f(_NUMBER, 'billed_usage')} AS billed_usage,
       {_f(_NUMBER, 'true_usage')} AS true_usage,
       NULLIF(asking_cred, '') AS asking_cred, NULLIF(category, '') AS category,
       NULLIF(negotiated_cred, '') AS negotiated_cred, NULLIF(notes, '') AS notes,
       {_f(_BAD_DATE, 'bill_cycle')} OR {_f(_BAD_NUMBER, 'allowance')} OR {_f(_BAD_NUMBER, 'billed_usage')}
         OR {_f(_BAD_NUMBER, 'true_usage')} AS malformed
FROM overage_export"""

# The change feed.
_MERGED = """
latest AS (
  SELECT overage_id,
         arg_max(status_type, (updated_at, update_id)) FILTER (WHERE status_type IS NOT NULL) AS new_status,
         arg_max(negotiated_cred, (updated_at, update_id)) FILTER (WHERE negotiated_cred IS NOT NULL) AS new_cred
  FROM dispute_updates GROUP BY 1
),
merged AS (
  SELECT c.overage_id, coalesce(l.new_status, c.status_type) AS status_type, c.asking_cred, c.category,
         coalesce(l.new_cred, c.negotiated_cred) AS negotiated_cred, c.notes
  FROM credit_claims c LEFT JOIN latest l ON c.overage_id = l.overage_id
)"""

DISPUTE_UPDATES_MERGE_SQL = "WITH" + _MERGED + """
SELECT * FROM merged"""

CATEGORY_WRITE_BACK_SQL = "WITH" + _MEASURED + """
SELECT c.overage_id, c.status_type, c.asking_cred,
       CASE WHEN l.overage_id IS NOT NULL THEN l.usage_category ELSE c.category END AS category,
       c.negotiated_cred, c.notes
FROM credit_claims c LEFT JOIN labelled_charges l ON c.overage_id = l.overage_id"""

CURRENT_SUCCESS_RATE_SQL = "WITH" + _MERGED + "," + _MEASURED + f""",
per AS (
  SELECT l.usage_category AS category,
         CAST(sum(l.data_overage) AS DECIMAL(20,2)) AS overages_by_cat,
         CAST(sum(m.negotiated_cred) AS DECIMAL(20,2)) AS credits_by_cat
  FROM labelled_charges l JOIN merged m ON l.overage_id = m.overage_id
  WHERE upper(rtrim(m.status_type)) <> 'PENDING'
  GROUP BY 1
)
SELECT category, overages_by_cat, credits_by_cat, {_rate('credits_by_cat', 'overages_by_cat')} AS success_rate_by_cat
FROM per"""

# The updated tables take the names of the stored ones, so the merge and the
# labels below read them.
DAILY_AUDIT_SQL = f"""WITH updated AS ({EXPORT_UPSERT_LOAD_SQL}),
stored_disputes AS (SELECT overage_id FROM credit_claims),
overage_charges AS (
  SELECT overage_id, {', '.join(_CHARGE_VALUES)} FROM updated
),
credit_claims AS (
  SELECT overage_id, {', '.join(_DISPUTE_VALUES)} FROM updated
  WHERE negotiated_cred IS NOT NULL OR overage_id IN (FROM stored_disputes)
),""" + _MERGED + "," + _MEASURED + f""",
posted AS (SELECT overage_id, sum(amount) AS received FROM invoice_credits GROUP BY 1),
per AS (
  SELECT l.usage_category AS category,
         CAST(sum(l.data_overage) AS DECIMAL(20,2)) AS overages_by_cat,
         CAST(sum(m.negotiated_cred) AS DECIMAL(20,2)) AS credits_by_cat,
         CAST(coalesce(sum(p.received), 0) AS DECIMAL(20,2)) AS received_by_cat
  FROM labelled_charges l JOIN merged m ON l.overage_id = m.overage_id LEFT JOIN posted p ON p.overage_id = l.overage_id
  WHERE upper(rtrim(m.status_type)) <> 'PENDING'
  GROUP BY 1
)
SELECT category, overages_by_cat, credits_by_cat, {_rate('credits_by_cat', 'overages_by_cat')} AS success_rate_by_cat,
       received_by_cat, {_rate('received_by_cat', 'overages_by_cat')} AS received_rate_by_cat
FROM per"""

_DISTINCT_UPDATES = """
distinct_updates AS (SELECT DISTINCT * FROM dispute_updates)"""

ORPHAN_DISPUTE_UPDATES_SQL = "WITH" + _DISTINCT_UPDATES + """
SELECT update_id, overage_id, updated_at, received_at FROM distinct_updates u
WHERE NOT EXISTS (SELECT 1 FROM credit_claims c WHERE c.overage_id = u.overage_id)"""

LATE_DISPUTE_UPDATES_SQL = "WITH" + _DISTINCT_UPDATES + """
SELECT update_id, overage_id, updated_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(updated_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM distinct_updates
WHERE epoch_us(received_at) - epoch_us(updated_at) > CAST(259200000000 AS BIGINT)"""

DISPUTE_UPDATE_DEDUP_SQL = "WITH" + _DISTINCT_UPDATES + """
SELECT update_id, overage_id, updated_at, received_at, status_type, negotiated_cred, note FROM distinct_updates"""

DAILY_DISPUTE_ACTIVITY_SQL = "WITH" + _DISTINCT_UPDATES + """
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, count(*) AS changes,
       count(DISTINCT overage_id) AS disputes,
       count(*) FILTER (WHERE upper(rtrim(status_type)) = 'COMPLETED') AS completed,
       CAST(sum(negotiated_cred) AS DECIMAL(20,2)) AS credit_stated
FROM distinct_updates
WHERE epoch_us(received_at) - epoch_us(updated_at) <= CAST(259200000000 AS BIGINT)
GROUP BY 1"""

DISPUTE_RESOLUTION_TIME_SQL = """
SELECT overage_id, first_change_at, completed_at,
       (epoch_us(completed_at) - epoch_us(first_change_at)) / 3600000000.0 AS hours_to_complete
FROM (
  SELECT u.overage_id, min(u.updated_at) AS first_change_at,
         min(u.updated_at) FILTER (WHERE upper(rtrim(u.status_type)) = 'COMPLETED') AS completed_at
  FROM dispute_updates u
  WHERE EXISTS (SELECT 1 FROM credit_claims c WHERE c.overage_id = u.overage_id)
  GROUP BY 1
) WHERE completed_at IS NOT NULL"""

JOIN_CREDITS_SQL = """
SELECT o.overage_id, o.account_num, o.bill_cycle, o.data_overage, o.allowance, o.billed_usage, o.true_usage,
       c.status_type, c.asking_cred, c.category, c.negotiated_cred, c.notes
FROM overage_charges o JOIN credit_claims c ON o.overage_id = c.overage_id"""

EXCLUDE_PENDING_SQL = JOIN_CREDITS_SQL + """
WHERE upper(rtrim(c.status_type)) <> 'PENDING'"""

CATEGORY_TOTALS_SQL = _JOINED + """
SELECT usage_category AS category,
       CAST(sum(data_overage) AS DECIMAL(20,2)) AS overages_by_cat,
       CAST(sum(negotiated_cred) AS DECIMAL(20,2)) AS credits_by_cat
FROM settled GROUP BY 1"""

OVERALL_TOTALS_SQL = _JOINED + """
SELECT CAST(sum(data_overage) AS DECIMAL(20,2)) AS total_overage_charges,
       CAST(sum(negotiated_cred) AS DECIMAL(20,2)) AS total_credits_received
FROM settled"""

CARRIER_OVERBILLING_TREND_SQL = "WITH" + _MEASURED + """
SELECT bill_cycle, count(*) AS charges,
       count(*) FILTER (WHERE usage_category IN ('INVALID', 'OVERCHARGE')) AS disputable,
       100.0 * count(*) FILTER (WHERE usage_category IN ('INVALID', 'OVERCHARGE')) / count(*) AS disputable_pct,
       CAST(sum(data_overage) AS DECIMAL(20,2)) AS billed,
       CAST(coalesce(sum(charge_difference) FILTER (WHERE charge_difference > 0), 0) AS DECIMAL(22,2)) AS overbilled
FROM labelled_charges GROUP BY 1"""

REPEAT_OFFENDER_ACCOUNTS_SQL = "WITH" + _MEASURED + """,
per_month AS (
  SELECT account_num, year(bill_cycle) * 12 + month(bill_cycle) AS month_index, sum(charge_difference) AS overbilled,
         min(bill_cycle) AS first_cycle, max(bill_cycle) AS last_cycle
  FROM labelled_charges WHERE account_num IS NOT NULL AND bill_cycle IS NOT NULL AND charge_difference > 0
  GROUP BY 1, 2
),
runs AS (
  SELECT account_num, month_index - row_number() OVER (PARTITION BY account_num ORDER BY month_index) AS run_id,
         first_cycle, last_cycle, overbilled
  FROM per_month
),
grouped AS (
  SELECT account_num, run_id, count(*) AS run_length, min(first_cycle) AS run_start, max(last_cycle) AS run_end,
         CAST(sum(overbilled) AS DECIMAL(22,2)) AS overbilled_in_run
  FROM runs GROUP BY 1, 2
)
SELECT account_num, run_length, run_start, run_end, overbilled_in_run FROM grouped
QUALIFY row_number() OVER (PARTITION BY account_num ORDER BY run_length DESC, run_start) = 1
    AND run_length >= 3"""

STALE_OPEN_DISPUTES_SQL = "WITH" + _MERGED + """,
last AS (SELECT overage_id, max(updated_at) AS last_change_at FROM dispute_updates GROUP BY 1),
as_of AS (SELECT max(received_at) AS t FROM dispute_updates)
SELECT m.overage_id, m.status_type, l.last_change_at,
       CAST(floor((epoch_us((SELECT t FROM as_of)) - epoch_us(l.last_change_at)) / 86400000000) AS BIGINT) AS days_idle
FROM merged m LEFT JOIN last l ON m.overage_id = l.overage_id
WHERE upper(rtrim(m.status_type)) IN ('PENDING', 'NOT STARTED', 'IN PROGRESS')
  AND (l.last_change_at IS NULL
       OR epoch_us((SELECT t FROM as_of)) - epoch_us(l.last_change_at) > CAST(2592000000000 AS BIGINT))"""


# What became of disputes.
NEGOTIATION_ATTEMPTS_SQL = """
WITH u AS (SELECT DISTINCT * FROM dispute_updates),
s AS (
  SELECT *, last_value(upper(rtrim(status_type)) IGNORE NULLS) OVER (
    PARTITION BY overage_id ORDER BY updated_at, update_id ROWS UNBOUNDED PRECEDING) AS status FROM u
),
c AS (SELECT *, coalesce(status IN ('COMPLETED', 'DENIED'), false) AS closed FROM s),
r AS (
  SELECT *, CASE WHEN NOT closed AND lag(closed) OVER (PARTITION BY overage_id ORDER BY updated_at, update_id)
            THEN 1 ELSE 0 END AS reopened FROM c
),
a AS (
  SELECT *, CAST(1 + sum(reopened) OVER (
    PARTITION BY overage_id ORDER BY updated_at, update_id ROWS UNBOUNDED PRECEDING) AS INT) AS attempt FROM r
)
SELECT overage_id, attempt, count(*) AS changes, min(updated_at) AS started_at, max(updated_at) AS last_change_at,
       nullif(arg_max(CASE WHEN closed THEN status ELSE '' END, (updated_at, update_id)), '') AS outcome,
       arg_max(negotiated_cred, (updated_at, update_id)) FILTER (WHERE negotiated_cred IS NOT NULL) AS credit
FROM a GROUP BY 1, 2"""

NOTE_WORD_OUTCOMES_SQL = r"""
WITH d AS (
  SELECT overage_id, notes, coalesce(negotiated_cred > 0, false) AS is_won FROM credit_claims
  WHERE upper(rtrim(status_type)) IN ('COMPLETED', 'DENIED')
),
w AS (SELECT DISTINCT overage_id, is_won, unnest(regexp_extract_all(lower(notes), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM d),
g AS (SELECT word, count(*) AS disputes, count(*) FILTER (WHERE is_won) AS won FROM w GROUP BY 1),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_won) AS n_won FROM d)
SELECT word, disputes, won, won / disputes AS win_rate,
       CASE WHEN n > disputes THEN (n_won - won) / (n - disputes) END AS win_rate_without
FROM g, t"""

POSTED_CREDIT_RECONCILIATION_SQL = """
WITH keys AS (
  SELECT overage_id FROM invoice_credits
  UNION SELECT overage_id FROM credit_claims WHERE negotiated_cred <> 0
),
r AS (
  SELECT k.overage_id, coalesce(any_value(c.negotiated_cred), 0) AS negotiated, count(i.posting_id) AS postings,
         coalesce(sum(i.amount), 0) AS posted, max(i.invoice_date) AS last_invoice_date, count(c.overage_id) > 0 AS disputed
  FROM keys k LEFT JOIN invoice_credits i ON i.overage_id IS NOT DISTINCT FROM k.overage_id
  LEFT JOIN credit_claims c ON c.overage_id = k.overage_id GROUP BY 1
)
SELECT overage_id, negotiated, postings, posted, posted - negotiated AS difference, last_invoice_date,
       CASE WHEN NOT disputed THEN 'no_dispute' WHEN postings = 0 THEN 'not_posted'
            WHEN posted < negotiated THEN 'short' WHEN posted > negotiated THEN 'over' ELSE 'matched' END AS finding
FROM r"""

# The report is computed anew for every month from the changes received by then.
RECOVERY_BY_MONTH_END_SQL = "WITH" + _MEASURED + f""",
u AS (SELECT *, make_timestamp(epoch_us(received_at)) AS received FROM dispute_updates),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(received))::TIMESTAMP, date_trunc('month', max(received))::TIMESTAMP,
                                INTERVAL 1 MONTH)) AS m FROM u
),
known AS (
  SELECT m, overage_id,
         arg_max(status_type, (updated_at, update_id)) FILTER (WHERE status_type IS NOT NULL) AS new_status,
         arg_max(negotiated_cred, (updated_at, update_id)) FILTER (WHERE negotiated_cred IS NOT NULL) AS new_cred
  FROM months JOIN u ON received < m + INTERVAL 1 MONTH GROUP BY 1, 2
),
per AS (
  SELECT last_day(months.m) AS month_end, l.usage_category AS category,
         CAST(sum(l.data_overage) AS DECIMAL(20,2)) AS overages_by_cat,
         CAST(sum(coalesce(k.new_cred, c.negotiated_cred)) AS DECIMAL(20,2)) AS credits_by_cat
  FROM months CROSS JOIN credit_claims c
  JOIN labelled_charges l ON l.overage_id = c.overage_id
  JOIN overage_charges o ON o.overage_id = c.overage_id
  LEFT JOIN known k ON k.m = months.m AND k.overage_id = c.overage_id
  WHERE upper(rtrim(coalesce(k.new_status, c.status_type))) <> 'PENDING'
    AND (o.bill_cycle IS NULL OR o.bill_cycle <= last_day(months.m))
  GROUP BY 1, 2
)
SELECT *, {_rate('credits_by_cat', 'overages_by_cat')} AS success_rate_by_cat FROM per"""


def _described(table: str, source: str, columns: tuple[tuple[str, str], ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, CAST({i} AS INT) AS position, '{c}' AS column_name, '{t}' AS data_type, "
        f"count(*) AS row_count, count({c}) AS filled FROM {source}" for i, (c, t) in enumerate(columns, 1))


CREATE_TABLES_SQL = _described("overages", "overage_charges", (
    ("overage_id", "varchar(10)"), ("account_num", "varchar(50)"), ("bill_cycle", "date"), ("data_overage", "decimal(10,2)"),
    ("allowance", "double"), ("billed_usage", "double"), ("true_usage", "double"),
)) + " UNION ALL " + _described("credits", "credit_claims", (
    ("overage_id", "varchar(10)"), ("status_type", "varchar(50)"), ("asking_cred", "decimal(10,2)"), ("category", "varchar(50)"),
    ("negotiated_cred", "decimal(10,2)"), ("notes", "varchar(500)"),
))


# Every split of every account, each with the squared deviations of its two parts.
OVER_REPORTING_ONSET_SQL = """
WITH g AS (
  SELECT account_num, bill_cycle, round(billed_usage - true_usage, 2) AS gap FROM overage_charges
  WHERE account_num IS NOT NULL AND bill_cycle IS NOT NULL AND billed_usage IS NOT NULL AND true_usage IS NOT NULL
),
whole AS (SELECT account_num, var_pop(gap) * count(*) AS cost FROM g GROUP BY 1 HAVING min(gap) < max(gap)),
splits AS (
  SELECT c.account_num, c.bill_cycle,
         var_pop(gap) FILTER (WHERE g.bill_cycle < c.bill_cycle) * count(*) FILTER (WHERE g.bill_cycle < c.bill_cycle)
         + var_pop(gap) FILTER (WHERE g.bill_cycle >= c.bill_cycle) * count(*) FILTER (WHERE g.bill_cycle >= c.bill_cycle) AS cost,
         avg(gap) FILTER (WHERE g.bill_cycle < c.bill_cycle) AS gap_before,
         avg(gap) FILTER (WHERE g.bill_cycle >= c.bill_cycle) AS gap_after
  FROM (SELECT DISTINCT account_num, bill_cycle FROM g) c JOIN g ON g.account_num = c.account_num
  GROUP BY 1, 2 HAVING min(g.bill_cycle) < c.bill_cycle
),
best AS (SELECT account_num, min(cost) AS least FROM splits GROUP BY 1)
SELECT s.account_num, s.bill_cycle AS onset, gap_before, gap_after, 1 - s.cost / w.cost AS explained
FROM splits s JOIN whole w ON w.account_num = s.account_num JOIN best b ON b.account_num = s.account_num
WHERE s.cost - b.least <= 1e-9 * w.cost
QUALIFY row_number() OVER (PARTITION BY s.account_num ORDER BY s.bill_cycle) = 1"""

DISPUTE_TIME_CURVE_SQL = _JOINED + """
, t AS (
  SELECT overage_id, min(epoch_us(updated_at)) AS first,
         min(epoch_us(updated_at)) FILTER (WHERE upper(rtrim(status_type)) = 'COMPLETED') AS done
  FROM dispute_updates GROUP BY 1
),
d AS (
  SELECT usage_category AS category, done IS NOT NULL AS completed,
         CAST((coalesce(done, (SELECT max(epoch_us(updated_at)) FROM dispute_updates)) - first) // 86400000000 AS INT) AS day
  FROM joined JOIN t ON t.overage_id = joined.overage_id
),
r AS (
  SELECT e.category, e.day, (SELECT count(*) FROM d WHERE d.category IS NOT DISTINCT FROM e.category AND d.day >= e.day) AS at_risk,
         count(*) AS completed
  FROM d e WHERE completed GROUP BY 1, 2
)
SELECT category, day, at_risk, completed,
       product(1 - completed / at_risk) OVER (PARTITION BY category ORDER BY day ROWS UNBOUNDED PRECEDING) AS not_completed
FROM r"""

# Keys within one insertion, deletion, replacement or swap of neighbours.
MISTYPED_KEYS_SQL = f"""
WITH k AS (
  SELECT 'export' AS source, overage_id, account_num, {_f(_DATE, 'bill_cycle')} AS bill_cycle FROM overage_export
  UNION SELECT 'feed', overage_id, NULL, NULL FROM dispute_updates
),
pairs AS (
  SELECT DISTINCT k.source, k.overage_id, o.overage_id AS candidate_id, upper(trim(k.overage_id)) AS a, upper(trim(o.overage_id)) AS b
  FROM k JOIN overage_charges o ON k.source = 'feed' OR (k.account_num = o.account_num AND k.bill_cycle = o.bill_cycle)
  WHERE k.overage_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM overage_charges s WHERE s.overage_id = k.overage_id)
    AND abs(length(upper(trim(k.overage_id))) - length(upper(trim(o.overage_id)))) <= 1
)
SELECT source, overage_id, candidate_id, CAST(CASE WHEN a = b THEN 0 ELSE 1 END AS INT) AS edits
FROM pairs WHERE damerau_levenshtein(a, b) <= 1"""

_LABEL = (
    "CASE WHEN {a} >= {t} THEN 'INVALID' "
    "WHEN ceil({t} - {a}) < ceil(CAST({d} AS DOUBLE) / 15) AND {t} > {a} THEN 'OVERCHARGE' "
    "WHEN ceil({t} - {a}) >= ceil(CAST({d} AS DOUBLE) / 15) AND ceil({t} - {a}) * 15 >= {d} THEN 'VALID' END"
)

DECISION_BASIS_SQL = "WITH" + _VIOLATIONS + "," + _TYPED + f""",
valid AS (
  SELECT *, {{'d': data_overage, 'a': allowance, 't': true_usage, 'f': source_file, 'r': row_num}} AS v,
         (exported_at, source_file, row_num) AS place
  FROM typed t WHERE category_ok AND NOT EXISTS (SELECT 1 FROM violations v WHERE v.source_file = t.source_file AND v.row_num = t.row_num)
),
u AS (SELECT DISTINCT update_id, overage_id, updated_at FROM dispute_updates),
seen AS (
  SELECT u.update_id, u.overage_id, u.updated_at, arg_max(v, place) AS now,
         arg_max(v, place) FILTER (WHERE epoch_us(exported_at) <= epoch_us(updated_at)) AS before
  FROM u LEFT JOIN valid ON valid.overage_id = u.overage_id GROUP BY 1, 2, 3
),
r AS (
  SELECT s.*, coalesce(before.d, data_overage) AS d1, coalesce(before.a, allowance) AS a1, coalesce(before.t, true_usage) AS t1,
         coalesce(now.d, data_overage) AS d2, coalesce(now.a, allowance) AS a2, coalesce(now.t, true_usage) AS t2
  FROM seen s LEFT JOIN overage_charges o ON o.overage_id = s.overage_id
)
SELECT update_id, overage_id, updated_at, before.f AS source_file, before.r AS row_num, d1 AS data_overage, a1 AS allowance,
       t1 AS true_usage, {_LABEL.format(a='a1', t='t1', d='d1')} AS category_then, {_LABEL.format(a='a2', t='t2', d='d2')} AS category_now
FROM r"""

ATTEMPT_CREDITS_RECEIVED_SQL = f"""
WITH attempts AS ({NEGOTIATION_ATTEMPTS_SQL}),
w AS (
  SELECT overage_id, attempt, CAST(greatest(coalesce(max(credit) OVER (
    PARTITION BY overage_id ORDER BY attempt ROWS UNBOUNDED PRECEDING), 0), 0) AS DECIMAL(20,2)) AS won FROM attempts
),
g AS (SELECT *, won - coalesce(lag(won) OVER (PARTITION BY overage_id ORDER BY attempt), 0) AS gained FROM w),
p AS (SELECT overage_id, sum(coalesce(amount, 0)) AS posted FROM invoice_credits GROUP BY 1),
days AS (
  SELECT DISTINCT i.overage_id, i.invoice_date, (SELECT sum(coalesce(j.amount, 0)) FROM invoice_credits j
    WHERE j.overage_id = i.overage_id AND j.invoice_date <= i.invoice_date) AS balance
  FROM invoice_credits i
),
r AS (
  SELECT g.overage_id, attempt, gained, greatest(0, least(gained, greatest(coalesce(posted, 0), 0) - (won - gained))) AS received,
         CASE WHEN gained > 0 THEN (
           SELECT min(d.invoice_date) FROM days d WHERE d.overage_id = g.overage_id AND NOT EXISTS (
             SELECT 1 FROM days later WHERE later.overage_id = d.overage_id AND later.invoice_date >= d.invoice_date AND later.balance < won)
         ) END AS received_on
  FROM g LEFT JOIN p ON p.overage_id = g.overage_id
),
rest AS (
  SELECT p.overage_id, posted - coalesce((SELECT sum(received) FROM r WHERE r.overage_id = p.overage_id), 0) AS received FROM p
)
SELECT overage_id, attempt, CAST(gained AS DECIMAL(10,2)) AS gained, CAST(received AS DECIMAL(20,2)) AS received, received_on FROM r
UNION ALL SELECT overage_id, NULL, 0.00, CAST(received AS DECIMAL(20,2)), NULL FROM rest WHERE received <> 0"""
