"""Per-account views of the audit.

One account can hold a large share of all rows. Aggregations here rely on
Spark's partial (map-side) aggregation, and the per-account top-k relies on
the partial window-group limit that keeps only k rows per account in each
map task before the shuffle, so the hot account never arrives whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from overage_audit.config import INVALID, OVERCHARGE, RATE, VALID
from overage_audit.functions.money import rate_text
from overage_audit.operators.classify import labelled, with_measures
from overage_audit.operators.reports import DISPUTABLE, settled


def account_recovery_summary(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Per account over settled disputes: charges, dollars billed, credits won,
    recovery rate, and how many charges were INVALID or OVERCHARGE."""
    j = settled(labelled(charges, credits, rate))
    cat = F.col("usage_category")
    return (
        j.groupBy("account_num")
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.sum("data_overage").alias("overages"),
            F.sum("negotiated_cred").alias("credits"),
            F.count_if(cat == INVALID).alias("invalid_charges"),
            F.count_if(cat == OVERCHARGE).alias("overcharge_charges"),
        )
        .select(
            "account_num",
            "charges",
            "overages",
            "credits",
            rate_text(F.col("credits"), F.col("overages")).alias("success_rate"),
            "invalid_charges",
            "overcharge_charges",
        )
    )


def account_category_matrix(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """One row per account with its disputed charges per usage label side by
    side. Conditional counts instead of ``pivot`` need no extra pass to find
    the pivot values and keep labels with no rows as 0."""
    j = labelled(charges, credits.select("overage_id"), rate)
    cat = F.col("usage_category")
    return j.groupBy("account_num").agg(
        F.count_if(cat == INVALID).alias("invalid"),
        F.count_if(cat == OVERCHARGE).alias("overcharge"),
        F.count_if(cat == VALID).alias("valid"),
        F.count_if(cat.isNull()).alias("unlabeled"),
        F.count(F.lit(1)).alias("total"),
    )


def account_cycle_overbilling(charges: DataFrame, rate: int = RATE) -> DataFrame:
    """Per account and bill cycle over every stored charge: dollars billed
    against dollars that should have been charged, and the overbilled part."""
    m = with_measures(charges, rate)
    d = F.col("charge_difference")
    return m.groupBy("account_num", "bill_cycle").agg(
        F.count(F.lit(1)).alias("charges"),
        F.sum("data_overage").alias("billed"),
        F.sum("true_charge").alias("true_charged"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0).cast("decimal(22,2)")).alias("overbilled"),
    )


def usage_discrepancy_by_account(charges: DataFrame) -> DataFrame:
    """Per account: GB the carrier billed against GB the analyst counted, over
    charges where both are known, to find systematic over-reporting."""
    c = charges.where(F.col("billed_usage").isNotNull() & F.col("true_usage").isNotNull())
    return (
        c.groupBy("account_num")
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.sum("billed_usage").alias("carrier_gb"),
            F.sum("true_usage").alias("analyst_gb"),
            F.count_if(F.col("billed_usage") > F.col("true_usage")).alias("over_reported"),
        )
        .select(
            "account_num",
            "charges",
            "carrier_gb",
            "analyst_gb",
            (F.col("carrier_gb") - F.col("analyst_gb")).alias("excess_gb"),
            "over_reported",
        )
    )


def worklist_per_account(charges: DataFrame, credits: DataFrame, k: int = 5, rate: int = RATE) -> DataFrame:
    """For each account, its k disputable charges most overbilled (charge
    difference descending, NULL last, then key)."""
    cand = labelled(charges, credits.select("overage_id"), rate).where(
        F.col("usage_category").isin(*DISPUTABLE) & F.col("account_num").isNotNull()
    )
    w = Window.partitionBy("account_num").orderBy(F.desc_nulls_last("charge_difference"), F.asc("overage_id"))
    return (
        cand.select(
            "account_num",
            F.row_number().over(w).alias("rank"),
            "overage_id",
            F.col("usage_category").alias("category"),
            "charge_difference",
        )
        .where(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def carrier_overbilling_trend(charges: DataFrame, rate: int = RATE) -> DataFrame:
    """Per bill cycle over every stored charge: how many charges there are, how
    many are disputable (INVALID or OVERCHARGE) and their share, dollars
    billed and dollars overbilled, to show whether the carrier's billing
    improves."""
    m = with_measures(charges, rate)
    d = F.col("charge_difference")
    per = m.groupBy("bill_cycle").agg(
        F.count(F.lit(1)).alias("charges"),
        F.count_if(F.col("usage_category").isin(*DISPUTABLE)).alias("disputable"),
        F.sum("data_overage").alias("billed"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0).cast("decimal(22,2)")).alias("overbilled"),
    )
    return per.select(
        "bill_cycle", "charges", "disputable",
        (F.col("disputable") * 100.0 / F.col("charges")).alias("disputable_pct"),
        "billed", "overbilled",
    )


def repeat_offender_accounts(charges: DataFrame, min_run: int = 3, rate: int = RATE) -> DataFrame:
    """Accounts overbilled in at least ``min_run`` consecutive months, with their
    longest such run (the earliest on ties), its first and last bill cycle and
    the dollars overbilled in it, to escalate with the carrier.

    Charges are first summed per account and month (map-side combined), so
    the windows that find consecutive months see one row per account and
    month, however many charges a large account has.
    """
    m = with_measures(charges, rate).where(F.col("account_num").isNotNull() & F.col("bill_cycle").isNotNull())
    d = F.col("charge_difference")
    per_month = (
        m.where(d > 0)
        .groupBy("account_num", (F.year("bill_cycle") * 12 + F.month("bill_cycle")).alias("month_index"))
        .agg(F.sum(d).alias("overbilled"), F.min("bill_cycle").alias("first_cycle"), F.max("bill_cycle").alias("last_cycle"))
    )
    by_month = Window.partitionBy("account_num").orderBy("month_index")
    runs = (
        per_month.withColumn("run_id", F.col("month_index") - F.row_number().over(by_month))
        .groupBy("account_num", "run_id")
        .agg(
            F.count(F.lit(1)).alias("run_length"),
            F.min("first_cycle").alias("run_start"),
            F.max("last_cycle").alias("run_end"),
            F.sum("overbilled").cast("decimal(22,2)").alias("overbilled_in_run"),
        )
    )
    longest = Window.partitionBy("account_num").orderBy(F.desc("run_length"), F.asc("run_start"))
    return (
        runs.withColumn("_rank", F.row_number().over(longest))
        .where((F.col("_rank") == 1) & (F.col("run_length") >= min_run))
        .select("account_num", "run_length", "run_start", "run_end", "overbilled_in_run")
    )
