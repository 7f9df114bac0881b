"""Match rows that no equal key brings together: mistyped charge keys, the
charge as it read at a given time, and posted credits to what earned them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from overage_audit.functions.parse import date_value
from overage_audit.functions.rules import usage_label
from overage_audit.operators.feed import dedupe_updates
from overage_audit.operators.ingest import assess_cells
from overage_audit.operators.outcomes import negotiation_attempts
from overage_audit.operators.quality import typed_cells


def _core(key: str) -> Column:
    """The key without case and surrounding spaces."""
    return F.upper(F.trim(key))


def _with_shortened(keys: DataFrame, key: str) -> DataFrame:
    """``keys`` once for the core of ``key`` and once for each form of it with a
    character left out; ``variant`` is the form's hash. Two cores one typo apart
    always share a variant."""
    core = _core(key)
    cut = lambda i: F.concat(F.substring(core, 1, i - 1), F.substring(core, i + 1, F.length(core)))
    shortened = F.when(F.length(core) > 0, F.transform(F.sequence(F.lit(1), F.length(core)), cut))
    variants = F.array_distinct(F.concat(F.array(core), F.coalesce(shortened, F.array().cast("array<string>"))))
    return keys.withColumn("variant", F.explode(variants)).withColumn("variant", F.xxhash64("variant"))


def _swapped(a: str, b: str) -> Column:
    """Whether swapping two neighbouring characters of ``a`` gives ``b``."""
    part = lambda start, size: F.substring(a, start, size)
    swap = lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, F.lit(1)), part(i, F.lit(1)), part(i + 2, F.length(a))) == F.col(b)
    return (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swap)


def mistyped_keys(export: DataFrame, updates: DataFrame, charges: DataFrame) -> DataFrame:
    """Stored charges that keys without a charge may mean: the same but for
    case and surrounding spaces (``edits`` 0), or one typo away (1).

    A typo is a character added, missing or replaced, or two neighbours swapped.
    Exported keys must also agree with the stored account and bill cycle.
    Candidates meet on a shared shortened form and are then compared, so no
    key is compared with all others. Both sides grow with the tables, the
    shortened forms several times over, so the joins sort and never broadcast.
    """
    known = charges.select("overage_id").hint("merge")
    missing = lambda rows: rows.where("overage_id IS NOT NULL").join(known, "overage_id", "left_anti")
    exported = missing(export).select("overage_id", "account_num", date_value(F.col("bill_cycle")).alias("bill_cycle")).dropna().distinct()
    fed = missing(updates).select("overage_id").distinct()
    stored = charges.select(F.col("overage_id").alias("candidate_id"), "account_num", "bill_cycle")
    # Longer keys than any stored one and a typo have no candidate.
    longest = stored.agg(F.max(F.length(_core("candidate_id")))).first()[0] or 0
    short = F.length(_core("overage_id")) <= longest + 1
    found = [
        _with_shortened(rows.where(short), "overage_id")
        .join(_with_shortened(stored.select("candidate_id", *on), "candidate_id").hint("merge"), ["variant", *on])
        .select(F.lit(source).alias("source"), "overage_id", "candidate_id")
        for source, rows, on in (("export", exported, ["account_num", "bill_cycle"]), ("feed", fed, []))
    ]
    pairs = found[0].unionByName(found[1]).distinct().withColumns({"core": _core("overage_id"), "stored_core": _core("candidate_id")})
    typo = (F.levenshtein("core", "stored_core") == 1) | _swapped("core", "stored_core")
    edits = F.when(F.col("core") == F.col("stored_core"), 0).when(typo, 1)
    return pairs.select("source", "overage_id", "candidate_id", edits.alias("edits")).where("edits IS NOT NULL")


def decision_basis(updates: DataFrame, charges: DataFrame, export: DataFrame) -> DataFrame:
    """Each change of the feed with the charge as it read at that time, and its
    usage label then and now.

    A charge reads as stored, corrected by the newest valid export so far; blank
    cells correct nothing. Versions and changes of a key are put in one order,
    and each change takes the last version before it, so none is matched
    against all others.
    """
    values = ("data_overage", "allowance", "true_usage")
    valid = typed_cells(assess_cells(export).where("accepted"))
    versions = valid.select(
        "overage_id", F.col("exported_at").alias("at"), "source_file", "row_num",
        F.struct("source_file", "row_num", *values).alias("version"))
    changes = dedupe_updates(updates).select("overage_id", F.col("updated_at").alias("at"), "update_id")
    key = Window.partitionBy("overage_id")
    # Of equal times, versions come before changes.
    order = key.orderBy("at", F.col("update_id").isNotNull(), "source_file", "row_num")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    history = (
        versions.unionByName(changes, allowMissingColumns=True)
        .withColumn("then", F.last("version", ignorenulls=True).over(so_far))
        .withColumn("now", F.last("version", ignorenulls=True).over(whole))
        .where("update_id IS NOT NULL")
        .join(charges.select("overage_id", F.struct(*values).alias("stored")), "overage_id", "left")
    )
    read = lambda at: {c: F.coalesce(F.col(f"{at}.{c}"), F.col(f"stored.{c}")) for c in values}
    label = lambda at: usage_label(read(at)["allowance"], read(at)["true_usage"], read(at)["data_overage"])
    return history.select(
        "update_id", "overage_id", F.col("at").alias("updated_at"), "then.source_file", "then.row_num",
        *[value.alias(c) for c, value in read("then").items()], label("then").alias("category_then"), label("now").alias("category_now"))


def attempt_credits_received(updates: DataFrame, postings: DataFrame) -> DataFrame:
    """What each negotiation attempt gained, how much of it invoices carried,
    and since when.

    Posted dollars pay the gains in order of attempt. What they don't explain
    is a further row without an attempt, so that ``received`` adds up to all
    postings. The date is that of the first invoice from which on the postings
    never fall below the credit won so far. Attempts and postings of a charge
    are put in one order of dollars to find it.
    """
    attempts = Window.partitionBy("overage_id").orderBy("attempt")
    so_far = attempts.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    won = F.greatest(F.max("credit").over(so_far), F.lit(0).cast("decimal(10,2)"))
    gains = negotiation_attempts(updates).select("overage_id", "attempt", F.coalesce(won, F.lit(0)).cast("decimal(20,2)").alias("won"))
    gains = gains.withColumn("before", F.lag("won", 1, 0).over(attempts).cast("decimal(20,2)"))

    amount = F.coalesce("amount", F.lit(0).cast("decimal(10,2)"))
    days = postings.where("overage_id IS NOT NULL").groupBy("overage_id", "invoice_date").agg(F.sum(amount).alias("amount"))
    by_date = Window.partitionBy("overage_id").orderBy("invoice_date")
    balance = F.sum("amount").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = F.min("balance").over(by_date.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = days.withColumn("balance", balance).select(
        "overage_id", "invoice_date", kept.cast("decimal(20,2)").alias("won"), F.sum("amount").over(Window.partitionBy("overage_id")).alias("posted"))

    charge = Window.partitionBy("overage_id")
    downward = charge.orderBy(F.desc("won"), F.col("attempt").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = lambda c: F.least(F.col(c), F.greatest(F.col("posted"), F.lit(0)))
    matched = (
        gains.unionByName(levels, allowMissingColumns=True)
        .withColumn("received_on", F.min("invoice_date").over(downward))
        .withColumn("posted", F.coalesce(F.max("posted").over(charge), F.lit(0)).cast("decimal(20,2)"))
        .withColumn("received", F.when(F.col("attempt").isNotNull(), covered("won") - covered("before")))
    )
    rows = matched.where("attempt IS NOT NULL").select(
        "overage_id", "attempt", (F.col("won") - F.col("before")).alias("gained"), "received",
        F.when(F.col("won") > F.col("before"), F.col("received_on")).alias("received_on"))
    others = matched.groupBy("overage_id").agg((F.max("posted") - F.coalesce(F.sum("received"), F.lit(0))).alias("received")).where("received <> 0")
    unnamed = postings.where("overage_id IS NULL").agg(F.sum(amount).alias("received")).where("received <> 0").withColumn(
        "overage_id", F.lit(None).cast("string"))
    rest = others.unionByName(unnamed).withColumn("gained", F.lit(0))
    return rows.unionByName(rest, allowMissingColumns=True).select(
        "overage_id", "attempt", F.col("gained").cast("decimal(10,2)").alias("gained"),
        F.col("received").cast("decimal(20,2)").alias("received"), "received_on")
