"""Turn export rows into typed charge and dispute rows.

The export is spreadsheet text: one row per CSV data row with 12 text cells
plus ``source_file``, ``row_num`` and ``exported_at``. Acceptance is decided
once per row (:func:`assess`) and shared by the full load, the quarantine,
the control totals and the append load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overage_audit.functions.text import is_blank
from overage_audit.operators.quality import (
    CHARGE_CELLS,
    CREDIT_CELLS,
    REASON_BAD_CATEGORY,
    REASON_DUPLICATE_KEY,
    REASON_STORED_KEY,
    category_ok,
    duplicate_keys,
    typed_cells,
    violates,
    with_violations,
)
from overage_audit.schemas import CELL_COLUMNS, CREDIT_COLUMNS, LOADED_COLUMNS, OVERAGE_COLUMNS, TEXT_CELLS, USAGE_CELLS
from overage_audit.functions.parse import date_value, number_value



def default_credit(typed: DataFrame, raw_negotiated: str = "_raw_negotiated_cred") -> DataFrame:
    """A missing obtained credit (NULL or all-space cell) becomes 0.00."""
    return typed.withColumn(
        "negotiated_cred",
        F.when(is_blank(F.col(raw_negotiated)), F.lit(0).cast("decimal(10,2)")).otherwise(F.col("negotiated_cred")),
    )


def _typed_with_default(rows: DataFrame) -> DataFrame:
    keep = rows.withColumn("_raw_negotiated_cred", F.col("negotiated_cred"))
    return default_credit(typed_cells(keep)).drop("_raw_negotiated_cred")


def load_overages(export: DataFrame) -> DataFrame:
    """Typed charge rows from every export row whose charge cells are clean;
    no dedup, so a key can appear more than once."""
    rows = with_violations(export).where(~violates(CHARGE_CELLS)).select(*CHARGE_CELLS)
    return typed_cells(rows)


def load_credits(export: DataFrame) -> DataFrame:
    """Typed dispute rows from every export row whose dispute cells are clean
    and whose label is allowed; a missing obtained credit becomes 0.00."""
    rows = (
        with_violations(export)
        .where(~violates(CREDIT_CELLS) & category_ok(F.col("category")))
        .select(*CREDIT_CELLS)
    )
    return _typed_with_default(rows).select(*CREDIT_CELLS)


def assess(export: DataFrame, stored_keys: DataFrame | None = None) -> DataFrame:
    """Export rows with ``reasons`` (array<string>, distinct, empty when the
    row is accepted) and ``accepted``.

    Reasons are the cell-rule reasons, 'bad_category', 'duplicate_key' when
    another export row has the same non-NULL key (every copy is rejected),
    and, when ``stored_keys`` is given, 'stored_key' for keys already stored.

    Duplicate keys are found with a partial aggregate and joined back. Rows
    without a key can match nothing, and there may be many, so they are set
    aside before the joins instead of meeting in one task.
    """
    checked = with_violations(export)
    keyless = checked.where(F.col("overage_id").isNull())
    v = checked.where(F.col("overage_id").isNotNull())
    dups = duplicate_keys(export).select("overage_id", F.lit(True).alias("_dup"))
    v = v.join(dups, on="overage_id", how="left")
    extra = [
        F.when(~category_ok(F.col("category")), F.lit(REASON_BAD_CATEGORY)),
        F.when(F.col("_dup"), F.lit(REASON_DUPLICATE_KEY)),
    ]
    if stored_keys is not None:
        sk = stored_keys.select("overage_id", F.lit(True).alias("_stored")).distinct()
        v = v.join(sk, on="overage_id", how="left")
        extra.append(F.when(F.col("_stored"), F.lit(REASON_STORED_KEY)))
    reasons = F.array_distinct(
        F.concat(F.transform(F.col("violations"), lambda x: x["reason"]), F.array_compact(F.array(*extra)))
    )
    keyless = keyless.withColumns({"_dup": F.lit(None).cast("boolean"), "_stored": F.lit(None).cast("boolean")})
    v = v.unionByName(keyless, allowMissingColumns=True)
    cols = [c for c in v.columns if c not in ("_dup", "_stored")]
    return v.select(*cols, reasons.alias("reasons")).withColumn("accepted", F.size("reasons") == 0)


def assess_cells(export: DataFrame) -> DataFrame:
    """Like :func:`assess`, but by the cell and label rules alone: rows that
    repeat a key are versions of one charge, not errors."""
    bad_category = F.array_compact(F.array(F.when(~category_ok(F.col("category")), F.lit(REASON_BAD_CATEGORY))))
    reasons = F.array_distinct(F.concat(F.transform(F.col("violations"), lambda x: x["reason"]), bad_category))
    return with_violations(export).withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def newest_versions(assessed: DataFrame) -> DataFrame:
    """The accepted row exported last for each key; of one export time, the
    last file by name and its last row."""
    cells = [c for c in CELL_COLUMNS if c != "overage_id"]
    last = F.max(F.struct("exported_at", "source_file", "row_num", *cells))
    return assessed.where("accepted").groupBy("overage_id").agg(last.alias("last")).select(
        "overage_id", *[F.col(f"last.{c}").alias(c) for c in cells])


def upsert(newest: DataFrame, charges: DataFrame, credits: DataFrame) -> DataFrame:
    """Stored charges and disputes brought up to date by one ``newest`` row per key.

    Filled cells replace stored values and blank ones keep them. What isn't
    stored yet is added as a full load would. One row per key with the columns
    of both tables, ``change`` ('added', 'changed' or 'same'), and ``in_overages``
    and ``in_credits``, which tell the tables the key belongs to.
    """
    parts = {"charge": (charges, OVERAGE_COLUMNS), "dispute": (credits, CREDIT_COLUMNS),
             "new": (typed_cells(newest), LOADED_COLUMNS)}
    charge, dispute, new = (
        rows.select("overage_id", F.struct(*columns[1:]).alias(name)) for name, (rows, columns) in parts.items())
    joined = charge.join(dispute, "overage_id", "full").join(new, "overage_id", "full")

    after, differs = [], F.lit(False)
    for name in ("charge", "dispute"):
        for c in parts[name][1][1:]:
            cell, stored = F.col(f"new.{c}"), F.col(f"{name}.{c}")
            filled = F.when(~is_blank(cell), cell) if c in TEXT_CELLS else cell
            if c == "negotiated_cred":
                cell = F.when(F.col("new").isNotNull(), F.coalesce(cell, F.lit(0).cast("decimal(10,2)")))
            value = F.when(F.col(name).isNull(), cell).otherwise(F.coalesce(filled, stored))
            after.append(value.alias(c))
            differs |= ~value.eqNullSafe(stored)
    change = F.when(F.col("charge").isNull(), "added").when(differs, "changed").otherwise("same")
    known = lambda name: F.col(name).isNotNull() | F.col("new").isNotNull()
    return joined.select("overage_id", *after, change.alias("change"), known("charge").alias("in_overages"),
                         known("dispute").alias("in_credits"))


def accepted_rows(assessed: DataFrame, *leading: str) -> DataFrame:
    """Typed rows of the accepted export rows: any ``leading`` columns, the
    overages columns, then the credits columns (key shared)."""
    rows = assessed.where(F.col("accepted"))
    return _typed_with_default(rows).select(*leading, *LOADED_COLUMNS)


def quarantine_rows(assessed: DataFrame) -> DataFrame:
    """Rejected export rows with every reason and their original cells, so
    they can be sent back as they were. Row number and export time are kept
    where the input has them."""
    known = [c for c in ("source_file", "row_num", "exported_at") if c in assessed.columns]
    return assessed.where(~F.col("accepted")).select(*known, "reasons", *CELL_COLUMNS)


def quarantine_summary(assessed: DataFrame) -> DataFrame:
    """Rejected rows per file and reason; a row counts once under each of its
    reasons."""
    q = assessed.where(~F.col("accepted")).select("source_file", F.explode("reasons").alias("reason"))
    return q.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rows"))


def load_reconciliation(assessed: DataFrame) -> DataFrame:
    """Control totals per export file: rows read, accepted and rejected, and
    the parsed dollars accepted, so a load can be signed off."""
    from overage_audit.functions.money import money_value

    acc = F.col("accepted")
    return (
        assessed.groupBy("source_file")
        .agg(
            F.max("exported_at").alias("exported_at"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(acc).alias("rows_accepted"),
            F.sum(F.when(acc, money_value(F.col("data_overage")))).alias("accepted_overage"),
        )
        .select(
            "source_file",
            "exported_at",
            "rows_read",
            "rows_accepted",
            (F.col("rows_read") - F.col("rows_accepted")).alias("rows_rejected"),
            "accepted_overage",
        )
    )


def stage_typed(staged: DataFrame) -> DataFrame:
    """The staging layout with bill_cycle as a date and usage cells as
    doubles (NULL when blank or failing the rule) and ``malformed`` true when
    any of those four cells held text that failed."""
    bad = [
        ~is_blank(F.col("bill_cycle")) & date_value(F.col("bill_cycle")).isNull(),
        *[~is_blank(F.col(u)) & number_value(F.col(u)).isNull() for u in USAGE_CELLS],
    ]
    malformed = bad[0]
    for b in bad[1:]:
        malformed = malformed | b
    out = staged.withColumn("malformed", malformed).withColumn("bill_cycle", date_value(F.col("bill_cycle")))
    for u in USAGE_CELLS:
        out = out.withColumn(u, number_value(F.col(u)))
    return out.select("source_file", *CELL_COLUMNS, "malformed")
