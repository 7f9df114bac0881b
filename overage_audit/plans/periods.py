"""Keep one stored summary per bill cycle and answer any span from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overage_audit.operators import periods
from overage_audit.sources.store import APPEND, SnapshotStore

SUMMARIES = "cycle_summaries"


def add_cycles(spark: SparkSession, charges: DataFrame, root: str) -> SnapshotStore:
    """Summarize the bill cycles of ``charges`` that have no summary yet. The
    filter on the cycle reaches the scan, so earlier cycles aren't read."""
    store = SnapshotStore(spark, root)
    new = charges
    if store.has(SUMMARIES):
        # One date per cycle: a few hundred in decades.
        known = [r[0] for r in store.read(SUMMARIES).select("bill_cycle").distinct().collect()]
        new = charges.where(~F.col("bill_cycle").isin(known))
        if new.where("bill_cycle IS NOT NULL").isEmpty():
            return store
    store.commit({SUMMARIES: periods.cycle_summaries(new)}, {SUMMARIES: APPEND}, {"step": "add_cycles"})
    return store


def overbilling_by_period(spark: SparkSession, charges: DataFrame, root: str) -> DataFrame:
    """Bring the summaries under ``root`` up to date and report every span of cycles."""
    return periods.overbilling_by_period(add_cycles(spark, charges, root).read(SUMMARIES))
