"""Hand micro-batch results from one streaming stage to the next.

A later stage reads the published folder as a file stream, so it must never
see half a batch. Each batch is written to a fresh folder of its own
attempt, then moved into the published folder in one rename; an attempt
that finds the batch already published leaves it as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def publish_file(spark: SparkSession, df: DataFrame, folder: str, batch_id: int, attempts: str) -> None:
    """Publish a batch as one Parquet file ``batch-<id>.parquet``, for stages
    that must take each batch in a single trigger."""
    fs, target = _fs(spark, f"{folder}/batch-{batch_id:012d}.parquet")
    if fs.exists(target):
        return
    attempt = f"{attempts}/file-{batch_id}-{uuid.uuid4().hex[:12]}"
    # A shuffle, not a coalesce: only the write runs in one task.
    df.repartition(1).write.mode("errorifexists").parquet(attempt)
    _, attempt_path = _fs(spark, attempt)
    part = [s.getPath() for s in fs.listStatus(attempt_path) if s.getPath().getName().startswith("part-")][0]
    fs.mkdirs(target.getParent())
    if not fs.rename(part, target) and not fs.exists(target):
        raise OSError(f"could not publish {target}")


def publish_folder(spark: SparkSession, df: DataFrame, folder: str, batch_id: int, attempts: str) -> None:
    """Publish a batch as a folder ``batch-<id>`` of any number of files, for
    stages that may take a batch over several triggers."""
    fs, target = _fs(spark, f"{folder}/batch-{batch_id:012d}")
    if fs.exists(target):
        return
    attempt = f"{attempts}/folder-{batch_id}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(attempt)
    _, attempt_path = _fs(spark, attempt)
    fs.mkdirs(target.getParent())
    if not fs.rename(attempt_path, target) and not fs.exists(target):
        raise OSError(f"could not publish {target}")
