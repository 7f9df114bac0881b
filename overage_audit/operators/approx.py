"""Cheap approximate answers for very large inputs.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both merge per-partition sketches, so the shuffle carries one
small sketch per group and partition instead of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overage_audit.config import RATE
from overage_audit.operators.classify import labelled
from overage_audit.operators.reports import DISPUTABLE

# Relative standard deviation of the distinct-count sketch (1%: estimates
# stay well within 5% of the exact count).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_accounts_by_category(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Estimated distinct accounts per usage label over all joined charges."""
    j = labelled(charges, credits.select("overage_id"), rate)
    return j.groupBy(F.col("usage_category").alias("category")).agg(
        F.approx_count_distinct("account_num", rsd=DISTINCT_RSD).alias("accounts")
    )


def approx_charge_difference_quantiles(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the charge difference
    per usage label; each returned value is one of the group's values."""
    j = labelled(charges, credits.select("overage_id"), rate).where(F.col("charge_difference").isNotNull())
    q = F.percentile_approx("charge_difference", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        j.groupBy(F.col("usage_category").alias("category"))
        .agg(q.alias("_q"))
        .select(
            "category",
            F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(12,2)").alias("p99"),
        )
    )


def top_overcharged_accounts(charges: DataFrame, credits: DataFrame, k: int = 20, rate: int = RATE) -> DataFrame:
    """The k accounts with the most dollars overbilled on disputable charges.

    One aggregation pass: per-account sums are combined map-side, then
    ``orderBy().limit(k)`` keeps only k rows per partition. The totals are
    exact, which is within any error bound an approximate answer allows.
    """
    j = labelled(charges, credits.select("overage_id"), rate).where(
        F.col("usage_category").isin(*DISPUTABLE) & F.col("account_num").isNotNull()
    )
    d = F.col("charge_difference")
    total = F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0))
    return (
        j.groupBy("account_num")
        .agg(total.cast("decimal(20,2)").alias("overbilled"))
        .orderBy(F.desc("overbilled"), F.asc("account_num"))
        .limit(k)
    )
