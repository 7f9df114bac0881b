"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overage_audit.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``): the smallest node each node of ``links``
    (``a``, ``b``) can reach. Every round, nodes take the smallest label around
    them and then the label of that label, so distances halve; each round is
    written to shared storage. No links give no rows."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                         .select("node", F.least("node", "low").alias("component")), "labels")
    while True:
        around = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("component").alias("low"))
        nearer = materialize(labels.join(around, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "low").alias("component")), "nearer")
        jumped = nearer.join(nearer.select(F.col("node").alias("component"), F.col("component").alias("far")), "component")
        found = materialize(jumped.select("node", "old", F.least("component", "far").alias("component")), "labels")
        if found.filter("old <> component").isEmpty():
            return found.select("node", "component")
        labels = found.select("node", "component")
