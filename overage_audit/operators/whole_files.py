"""Decide which export files may be stored when one bad row refuses its file.

Files are taken in order of arrival. A file is refused for a row that breaks a
cell or label rule, for a key that two of its rows share, and for a key that
an earlier file stored. Whether an earlier file stored it depends in turn on
whether that one was accepted. The decisions are made in rounds: of the files
still open, each that comes first for all its keys is accepted, and whoever
shares a key with it is refused. Only keys that several sound files hold take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overage_audit.operators.quality import REASON_DUPLICATE_KEY, REASON_STORED_KEY


def file_verdicts(assessed: DataFrame) -> DataFrame:
    """One row per ``source_file`` of ``assessed`` rows (``reasons``,
    ``file_modified_at``): the file's ``reasons``, none if it is accepted. Files
    that arrived together are taken by name."""
    # Rows are first counted down to one per file and reason; only those are collected.
    repeated = assessed.groupBy("source_file", "overage_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    found = assessed.select("source_file", F.explode("reasons").alias("reason")).unionByName(
        repeated.select("source_file", F.lit(REASON_DUPLICATE_KEY).alias("reason"))).distinct()
    arrived = assessed.groupBy("source_file").agg(F.max("file_modified_at").alias("at"))
    reasons = found.groupBy("source_file").agg(F.collect_set("reason").alias("reasons"))
    files = arrived.join(reasons, "source_file", "left").select(
        F.struct("at", "source_file").alias("file"), F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons")).checkpoint()

    # A sound file holds each of its keys once.
    sound = assessed.join(files.where(F.size("reasons") == 0).select("file.source_file", "file"), "source_file").select("file", "overage_id")
    contested = sound.groupBy("overage_id").agg(F.count(F.lit(1)).alias("files")).where("files > 1").select("overage_id")
    open_keys = sound.join(contested, "overage_id", "left_semi").checkpoint()
    late = None
    while not open_keys.isEmpty():
        ranked = open_keys.join(open_keys.groupBy("overage_id").agg(F.min("file").alias("first")), "overage_id")
        accepted = ranked.groupBy("file").agg(F.bool_and(F.col("file") == F.col("first")).alias("leads")).where("leads").select("file")
        refused = ranked.where("file <> first").join(
            accepted.withColumnRenamed("file", "first"), "first", "left_semi").select("file").distinct().checkpoint()
        late = refused if late is None else late.unionByName(refused)
        open_keys = open_keys.join(accepted, "file", "left_anti").join(refused, "file", "left_anti").checkpoint()
    if late is not None:
        stored = F.when(F.col("late"), F.array(F.lit(REASON_STORED_KEY))).otherwise(F.col("reasons"))
        files = files.join(late.withColumn("late", F.lit(True)), "file", "left").select("file", stored.alias("reasons"))
    return files.select("file.source_file", "reasons")
