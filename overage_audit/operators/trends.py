"""When things changed and how long they take: the onset of a carrier's
over-reporting, and the time disputes stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from overage_audit.config import COMPLETED
from overage_audit.functions.text import normalized
from overage_audit.operators.classify import labelled
from overage_audit.operators.feed import MICROS_PER_SECOND

# Splits whose costs differ by no more than this share of the unsplit cost are equal.
TIE = 1e-9


def over_reporting_onset(charges: DataFrame) -> DataFrame:
    """Per account, the bill cycle from which on the carrier's usage differs
    most from before, judged by the mean gap between billed and true usage.

    Each account's rows shrink to one count, mean and squared deviation per
    cycle. Running sums over the cycles then give the cost of every split: what
    a split explains is n1 * n2 / n * (difference of the means) ** 2. Squares
    are taken around means, so large gaps lose no precision.
    """
    gap = F.round(F.col("billed_usage") - F.col("true_usage"), 2)
    cycles = (
        charges.select("account_num", "bill_cycle", gap.alias("gap")).dropna()
        .groupBy("account_num", "bill_cycle").agg(
            F.count(F.lit(1)).alias("n"), F.avg("gap").alias("mean"), F.var_pop("gap").alias("variance"),
            F.min("gap").alias("low"), F.max("gap").alias("high"))
    )
    account = Window.partitionBy("account_num")
    before = account.orderBy("bill_cycle").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda value, window: F.sum(F.expr(value)).over(window)
    splits = (
        cycles.withColumn("all", total("n", account)).withColumn("center", total("n * mean", account) / F.col("all"))
        .withColumn("cost", total("n * variance + n * pow(mean - center, 2)", account))
        .withColumn("n1", total("n", before)).withColumn("sum1", total("n * (mean - center)", before))
        .withColumn("lowest", F.min("low").over(account)).withColumn("highest", F.max("high").over(account))
        .where("n1 IS NOT NULL AND lowest < highest")
        # Around the common mean, both parts' sums cancel out.
        .withColumn("gained", F.expr("sum1 * sum1 / n1 + sum1 * sum1 / (all - n1)"))
        .withColumn("best", F.max("gained").over(account))
        .where(F.col("best") - F.col("gained") <= TIE * F.col("cost"))
    )
    first = splits.groupBy("account_num").agg(F.min(F.struct("bill_cycle", "center", "sum1", "n1", "all", "gained", "cost")).alias("s"))
    return first.select(
        "account_num", F.col("s.bill_cycle").alias("onset"), F.expr("s.center + s.sum1 / s.n1").alias("gap_before"),
        F.expr("s.center - s.sum1 / (s.all - s.n1)").alias("gap_after"), F.expr("least(1D, s.gained / s.cost)").alias("explained"))


def dispute_time_curve(charges: DataFrame, credits: DataFrame, updates: DataFrame) -> DataFrame:
    """Per usage label and day, the share of disputes not completed within that
    many days of their first change (a Kaplan-Meier curve).

    Open disputes count as at risk until the feed ends and then leave without
    completing. min() is unaffected by repeated deliveries. After the first
    count there is at most one row per label and day.
    """
    ended = F.lit(updates.agg(F.max("updated_at")).first()[0]).cast("timestamp")
    completed = F.min(F.when(normalized(F.col("status_type")) == COMPLETED, F.col("updated_at")))
    times = updates.groupBy("overage_id").agg(F.min("updated_at").alias("first"), completed.alias("done"))
    micros = F.unix_micros(F.coalesce("done", ended)) - F.unix_micros("first")
    days = (
        labelled(charges, credits).select("overage_id", F.col("usage_category").alias("category")).join(times, "overage_id")
        .select("category", "done", F.call_function("div", micros, F.lit(86_400 * MICROS_PER_SECOND)).cast("int").alias("day"))
        .groupBy("category", "day").agg(F.count(F.lit(1)).alias("left"), F.count("done").alias("completed"))
    )
    later = Window.partitionBy("category").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.withColumn("at_risk", F.sum("left").over(later)).where("completed > 0")
        .select("category", "day", "at_risk", "completed",
                F.product(1 - F.col("completed") / F.col("at_risk")).over(earlier).alias("not_completed"))
    )
