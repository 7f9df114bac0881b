"""Overbilling over any span of bill cycles, from mergeable summaries.

Each cycle's overbilled charges are summed up once: their number and dollars,
a theta sketch of the accounts and a KLL sketch of the amounts. Summaries of
several cycles merge into that of their span, so charges are never read again.
A cycle may have several summaries, for example one from each load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from overage_audit.operators.classify import with_measures

# Sketch sizes. Accounts: 2**14 hashes, a standard error of 0.8%. Amounts: a rank error below 0.5%.
ACCOUNT_BITS, AMOUNT_K = 14, 1000


def cycle_summaries(charges: DataFrame) -> DataFrame:
    """One summary per bill cycle of the charges billed above what was due."""
    over = with_measures(charges).where("bill_cycle IS NOT NULL AND charge_difference > 0")
    return over.groupBy("bill_cycle").agg(
        F.count(F.lit(1)).alias("charges"),
        F.sum("charge_difference").cast("decimal(22,2)").alias("overbilled"),
        F.expr(f"theta_sketch_agg(account_num, {ACCOUNT_BITS})").alias("accounts"),
        F.expr(f"kll_sketch_agg_double(double(charge_difference), {AMOUNT_K})").alias("amounts"),
    )


def overbilling_by_period(summaries: DataFrame) -> DataFrame:
    """One row per pair of cycles, the first not after the last: charges and
    dollars overbilled in the span, about how many accounts, and the median and
    90th percentile of the amounts. Spans with one start are read off a running
    merge, so each takes one more summary."""
    merged = summaries.groupBy(F.col("bill_cycle").alias("to_cycle")).agg(
        F.sum("charges").alias("charges"), F.sum("overbilled").alias("overbilled"),
        F.expr(f"theta_union_agg(accounts, {ACCOUNT_BITS})").alias("accounts"),
        F.expr(f"kll_merge_agg_double(amounts, {AMOUNT_K})").alias("amounts"))
    starts = summaries.select(F.col("bill_cycle").alias("from_cycle")).distinct()
    span = Window.partitionBy("from_cycle").orderBy("to_cycle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = merged.join(starts, F.col("from_cycle") <= F.col("to_cycle")).select(
        "from_cycle", "to_cycle", F.sum("charges").over(span).alias("charges"), F.sum("overbilled").over(span).alias("overbilled"),
        F.expr(f"theta_union_agg(accounts, {ACCOUNT_BITS})").over(span).alias("accounts"),
        F.expr(f"kll_merge_agg_double(amounts, {AMOUNT_K})").over(span).alias("amounts"))
    quantile = lambda q: F.expr(f"CAST(kll_sketch_get_quantile_double(amounts, {q}D) AS DECIMAL(12,2))")
    return running.select(
        "from_cycle", "to_cycle", "charges", F.col("overbilled").cast("decimal(22,2)").alias("overbilled"),
        F.expr("theta_sketch_estimate(accounts)").alias("accounts"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
