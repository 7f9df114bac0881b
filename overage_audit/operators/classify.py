"""Recompute charges, join them to their disputes and label them.

A *listing* is one row per disputed charge with the columns
``account_num, overage_id, data_overage, allowance, true_usage,
asking_cred, negotiated_cred, category``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overage_audit.config import INVALID, OVERCHARGE, RATE, VALID
from overage_audit.functions import rules

LISTING_COLUMNS = (
    "account_num",
    "overage_id",
    "data_overage",
    "allowance",
    "true_usage",
    "asking_cred",
    "negotiated_cred",
    "category",
)
FLAG_COLUMNS = (
    "account_num",
    "overage_id",
    "data_overage",
    "allowance",
    "true_usage",
    "asking_cred",
    "category",
    "negotiated_cred",
)

# The usage rule as an analyst writes it, over the two tables; counts per label.
CLASSIFY_SQL = f"""
WITH measured AS (
  SELECT o.allowance, o.true_usage, o.data_overage, ceil(o.data_overage / {RATE}) AS billed_gb,
         CASE WHEN o.true_usage <= o.allowance THEN 0 ELSE ceil(o.true_usage - o.allowance) END AS true_gb
  FROM {{overages}} o JOIN {{credits}} c ON c.overage_id = o.overage_id
),
labelled AS (
  SELECT CASE WHEN allowance >= true_usage AND true_gb = 0 THEN '{INVALID}'
              WHEN true_gb < billed_gb AND true_gb > 0 THEN '{OVERCHARGE}'
              WHEN true_gb >= billed_gb AND try_multiply(true_gb, {RATE}L) >= data_overage THEN '{VALID}' END AS category
  FROM measured
)
SELECT category, count(*) AS category_count FROM labelled GROUP BY category"""


def with_measures(charges: DataFrame, rate: int = RATE) -> DataFrame:
    """Add billed_gb, true_gb, true_charge and the usage label to charges.

    The usage label reads only charge columns, so it can be computed before
    any join (and for charges that have no dispute at all).
    """
    gb = rules.true_gb(F.col("allowance"), F.col("true_usage"))
    return (
        charges.withColumn("billed_gb", rules.billed_gb(F.col("data_overage"), rate))
        .withColumn("true_gb", gb)
        .withColumn("true_charge", rules.true_charge(F.col("true_gb"), rate))
        .withColumn(
            "usage_category",
            rules.label(
                F.col("allowance"),
                F.col("true_usage"),
                F.col("data_overage"),
                F.col("billed_gb"),
                F.col("true_gb"),
                F.col("true_charge"),
            ),
        )
        .withColumn("charge_difference", rules.charge_difference(F.col("data_overage"), F.col("true_charge")))
    )


def charge_measures(charges: DataFrame, rate: int = RATE) -> DataFrame:
    """Per stored charge: whole GB billed, GB that should have been billed and
    dollars that should have been charged."""
    return with_measures(charges, rate).select("overage_id", "billed_gb", "true_gb", "true_charge")


def charge_difference(charges: DataFrame, rate: int = RATE) -> DataFrame:
    """Per stored charge: signed dollars billed beyond the recomputed charge."""
    return with_measures(charges, rate).select("overage_id", "true_charge", "charge_difference")


def usage_difference(charges: DataFrame) -> DataFrame:
    """Per stored charge: carrier GB minus analyst GB (positive = over-reported)."""
    return charges.select(
        "overage_id", (F.col("billed_usage") - F.col("true_usage")).alias("usage_difference")
    )


def join_credits(charges: DataFrame, credits: DataFrame) -> DataFrame:
    """Inner equi-join of charges to their disputes on the exact key.

    Charges without a dispute drop out of every joined report. Both sides
    are keyed and grow together, so the join is left to Catalyst and AQE
    (sort-merge at scale, broadcast only when the runtime size is small).
    """
    return charges.join(credits, on="overage_id", how="inner")


def labelled(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Joined charges with measures, the usage label and the stored category."""
    return join_credits(with_measures(charges, rate), credits)


def claim_measures(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Earlier measure over joined charges: true GB is 0 when the whole charge
    was claimed back, otherwise the unclamped rounded-up excess."""
    j = join_credits(charges, credits)
    gb = rules.claim_true_gb(F.col("data_overage"), F.col("asking_cred"), F.col("allowance"), F.col("true_usage"))
    return j.select(
        "overage_id",
        rules.billed_gb(F.col("data_overage"), rate).alias("billed_gb"),
        gb.alias("true_gb"),
        rules.true_charge(gb, rate).alias("true_charge"),
    )


def classify_charges(charges: DataFrame, credits: DataFrame, basis: str = "usage", rate: int = RATE) -> DataFrame:
    """Listing of every disputed charge with a freshly computed label.

    ``basis="usage"`` (default) is the rule written back to the disputes;
    ``basis="claim"`` is the earlier rule that zeroes the true GB when the
    full charge was claimed. The stored category is ignored.
    """
    j = join_credits(charges, credits)
    if basis == "usage":
        cat = rules.usage_label(F.col("allowance"), F.col("true_usage"), F.col("data_overage"), rate)
    elif basis == "claim":
        cat = rules.claim_label(
            F.col("allowance"), F.col("true_usage"), F.col("data_overage"), F.col("asking_cred"), rate
        )
    else:
        raise ValueError(f"unknown basis {basis!r}; use 'usage' or 'claim'")
    return j.withColumn("category", cat).select(*LISTING_COLUMNS)


def flag_invalid(charges: DataFrame, credits: DataFrame) -> DataFrame:
    """First-pass listing: INVALID when the allowance covers the analyst's
    usage, otherwise NULL; the charge amount plays no part."""
    j = join_credits(charges, credits)
    cat = F.when(F.col("allowance") >= F.col("true_usage"), F.lit(INVALID))
    return j.withColumn("category", cat).select(*FLAG_COLUMNS)


def display_labels(df: DataFrame, overcharge: str = "OVERCHARGED", column: str = "category") -> DataFrame:
    """Show OVERCHARGE under another spelling (older listings and counts said
    OVERCHARGED); stored labels and comparisons always use OVERCHARGE."""
    c = F.col(column)
    return df.withColumn(column, F.when(c == OVERCHARGE, F.lit(overcharge)).otherwise(c))


def sort_category_asc(listing: DataFrame) -> DataFrame:
    """Label ascending with unlabelled rows first, then key: a total order.

    The key tie-breaker also lets range partitioning split the few labels
    into evenly sized sort partitions.
    """
    return listing.orderBy(F.asc_nulls_first("category"), F.asc("overage_id"))


def sort_category_desc(listing: DataFrame) -> DataFrame:
    """Label descending with unlabelled rows last, so flagged rows lead."""
    return listing.orderBy(F.desc_nulls_last("category"), F.asc("overage_id"))


def write_back_category(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """The disputes table with each matched dispute's category overwritten by
    the usage label, even when that label is NULL; unmatched disputes keep
    theirs. Idempotent: the label depends only on charge columns.

    One left join against the per-charge label (no second scan of credits).
    Write the result to a new snapshot; never over the table being read.
    """
    labels = with_measures(charges, rate).select(
        "overage_id", F.col("usage_category").alias("_new_category"), F.lit(True).alias("_matched")
    )
    return (
        credits.join(labels, on="overage_id", how="left")
        .withColumn(
            "category",
            F.when(F.col("_matched"), F.col("_new_category")).otherwise(F.col("category")),
        )
        .select(*credits.columns)
    )
