"""Data-quality checks on export rows and stored tables.

Parquet tables cannot enforce keys or CHECK constraints, so each rule is a
job that returns the offending rows. Cell rules are evaluated in one pass:
every row carries an array of its (column, reason) violations, which the
loaders, the quarantine and the reports all read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overage_audit.config import KEY_WIDTH, LABELS, NOTES_WIDTH, SHORT_TEXT_WIDTH
from overage_audit.functions.money import is_bad_money, money_value
from overage_audit.functions.parse import date_value, is_bad_date, is_bad_number, number_value
from overage_audit.functions.text import normalized, too_long
from overage_audit.schemas import CELL_COLUMNS, MONEY_CELLS, USAGE_CELLS

CHARGE_CELLS = ("overage_id", "account_num", "bill_cycle", "data_overage", "allowance", "billed_usage", "true_usage")
CREDIT_CELLS = ("overage_id", "status_type", "asking_cred", "category", "negotiated_cred", "notes")

REASON_MISSING = "missing"
REASON_TOO_LONG = "too_long"
REASON_NOT_DATE = "not_date"
REASON_NOT_NUMBER = "not_number"
REASON_NOT_MONEY = "not_money"
REASON_BAD_CATEGORY = "bad_category"
REASON_DUPLICATE_KEY = "duplicate_key"
REASON_STORED_KEY = "stored_key"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _cell_rules() -> list[tuple[str, Column]]:
    """(column, reason-or-NULL) per cell rule, in cell order."""
    c = F.col
    key = c("overage_id")
    rules: list[tuple[str, Column]] = [
        ("account_num", F.when(too_long(c("account_num"), SHORT_TEXT_WIDTH), REASON_TOO_LONG)),
        (
            "overage_id",
            F.when(key.isNull() | (key == ""), REASON_MISSING).when(F.char_length(key) > KEY_WIDTH, REASON_TOO_LONG),
        ),
        ("status_type", F.when(too_long(c("status_type"), SHORT_TEXT_WIDTH), REASON_TOO_LONG)),
        ("bill_cycle", F.when(is_bad_date(c("bill_cycle")), REASON_NOT_DATE)),
    ]
    rules += [(m, F.when(is_bad_money(c(m)), REASON_NOT_MONEY)) for m in ("data_overage",)]
    rules += [(u, F.when(is_bad_number(c(u)), REASON_NOT_NUMBER)) for u in USAGE_CELLS]
    rules += [
        ("asking_cred", F.when(is_bad_money(c("asking_cred")), REASON_NOT_MONEY)),
        ("category", F.when(too_long(c("category"), SHORT_TEXT_WIDTH), REASON_TOO_LONG)),
        ("negotiated_cred", F.when(is_bad_money(c("negotiated_cred")), REASON_NOT_MONEY)),
        ("notes", F.when(too_long(c("notes"), NOTES_WIDTH), REASON_TOO_LONG)),
    ]
    return rules


def category_ok(c: Column) -> Column:
    """NULL, or VALID / INVALID / OVERCHARGE ignoring case and trailing spaces."""
    return c.isNull() | normalized(c).isin(*LABELS)


def with_violations(export: DataFrame) -> DataFrame:
    """Add ``violations``: array<struct<column_name, reason>> of the row's
    cell-rule failures (empty when the row is clean)."""
    items = [
        F.when(reason.isNotNull(), F.struct(F.lit(col).alias("column_name"), reason.alias("reason")))
        for col, reason in _cell_rules()
    ]
    return export.withColumn("violations", F.array_compact(F.array(*items)))


def violates(columns: tuple[str, ...]) -> Column:
    """Whether any violation of the row is in one of ``columns``."""
    return F.exists(F.col("violations"), lambda v: v["column_name"].isin(*columns))


def typed_cells(export: DataFrame) -> DataFrame:
    """Replace date, usage and money cells by their typed values (NULL when
    blank or unparseable); text cells are kept exactly as given."""
    present = set(export.columns)
    out = export
    if "bill_cycle" in present:
        out = out.withColumn("bill_cycle", date_value(F.col("bill_cycle")))
    for u in USAGE_CELLS:
        if u in present:
            out = out.withColumn(u, number_value(F.col(u)))
    for m in MONEY_CELLS:
        if m in present:
            out = out.withColumn(m, money_value(F.col(m)))
    return out


def check_column_types(export: DataFrame) -> DataFrame:
    """One row per (export row, column) that breaks its type, width or
    precision rule, with the reason."""
    # explode_outer plus a filter on the generated column: a plain explode
    # makes Catalyst add a size(violations) > 0 filter below it, evaluating
    # every cell rule twice.
    return (
        with_violations(export)
        .select("source_file", "row_num", F.explode_outer("violations").alias("v"))
        .where(F.col("v").isNotNull())
        .select("source_file", "row_num", F.col("v.column_name").alias("column_name"), F.col("v.reason").alias("reason"))
    )


def check_category(export: DataFrame) -> DataFrame:
    """Export rows whose label is neither empty nor an allowed label."""
    return export.where(~category_ok(F.col("category"))).select("source_file", "row_num", "overage_id", "category")


def money_text_parse(export: DataFrame) -> DataFrame:
    """The three currency cells of every export row as exact decimal(10,2)
    values, and how many of the row's cells are not money."""
    bad = sum((F.when(is_bad_money(F.col(m)), 1).otherwise(0) for m in MONEY_CELLS), F.lit(0))
    return export.select(
        "source_file",
        "row_num",
        *[money_value(F.col(m)).alias(m) for m in MONEY_CELLS],
        bad.cast("int").alias("bad_money"),
    )


def check_primary_key(export: DataFrame) -> DataFrame:
    """Keys (exact text) held by more than one export row, with their row
    count, plus one NULL row counting the rows without a key."""
    counts = export.groupBy("overage_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") > 1) | F.col("overage_id").isNull())


def duplicate_keys(export: DataFrame) -> DataFrame:
    """Non-NULL keys held by more than one export row (one row per key)."""
    return (
        export.where(F.col("overage_id").isNotNull())
        .groupBy("overage_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def export_duplicate_keys(export: DataFrame) -> DataFrame:
    """Profile of keys in several export rows: rows, files, distinct versions
    of the 12 cells (NULL equal to NULL) and the export time span.

    The duplicated keys are found first with one partial aggregate; only
    their rows go through the distinct counts.
    """
    dups = duplicate_keys(export).select("overage_id")
    rows = export.join(dups, on="overage_id", how="left_semi")
    version = F.struct(*[F.col(c) for c in CELL_COLUMNS])
    return rows.groupBy("overage_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct(version).alias("variants"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    )


def integer_key_check(export: DataFrame) -> DataFrame:
    """Non-NULL export keys that do not convert to a 32-bit integer (optional
    sign and ASCII digits after trimming spaces, within the int range)."""
    core = F.trim(F.col("overage_id"))
    digits = core.rlike(r"^[+-]?[0-9]+\z")
    magnitude = F.regexp_replace(core, r"^[+-]?0*", "")
    value = F.when(digits & (F.char_length(magnitude) <= 10), core.try_cast("decimal(12,0)"))
    converts = value.isNotNull() & value.between(INT_MIN, INT_MAX)
    return export.where(F.col("overage_id").isNotNull() & ~converts).select("source_file", "row_num", "overage_id")


def stored_key_conflicts(export: DataFrame, charges: DataFrame) -> DataFrame:
    """Export rows whose key already exists among the stored charges (exact
    text), which an append must not insert twice."""
    return export.join(charges.select("overage_id"), on="overage_id", how="left_semi").select(
        "source_file", "row_num", "overage_id"
    )


def check_foreign_key(credits: DataFrame, charges: DataFrame) -> DataFrame:
    """Stored disputes that point at no stored charge."""
    return credits.join(charges.select("overage_id"), on="overage_id", how="left_anti").select(
        "overage_id", "status_type"
    )


def stored_charge_corrections(export: DataFrame, charges: DataFrame) -> DataFrame:
    """For export rows re-sending a stored charge with clean charge cells, the
    charge fields whose parsed value differs from the stored one (NULL equal
    to NULL; text exactly, numbers by value). An empty list is a re-export."""
    rows = with_violations(export).where(~violates(CHARGE_CELLS))
    rows = typed_cells(rows.select("source_file", "row_num", *CHARGE_CELLS))
    stored = charges.select("overage_id", *[F.col(c).alias(f"_s_{c}") for c in CHARGE_CELLS[1:]])
    j = rows.join(stored, on="overage_id", how="inner")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in CHARGE_CELLS[1:]])
    )
    return j.select("source_file", "row_num", "overage_id", changed.alias("changed_columns"))
