"""Helpers the corpus operators share: tables, durable intermediate results
and word splitting."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overage_audit.config import job_root

# One word: a run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared checkpoint folder."""
    return job_root(spark, "llm", f"{name}-{uuid.uuid4().hex[:12]}")


def shared_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, which libraries outside Spark understand."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back: later steps reuse it
    without recomputing, losing an executor loses none of it, and Spark knows
    its size when it picks a join."""
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_split(rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner") -> DataFrame:
    """``rows`` joined (``how``: inner or left) to the one row of ``groups`` for their ``key``, without
    sending the rows of a very common key to one task. ``groups`` is read from
    storage and has the number of rows of each key in ``size``; those with more
    than a thousandth of all are fewer than a thousand and are broadcast."""
    total = groups.agg(F.sum(size)).first()[0] or 0
    columns = [c for c in groups.columns if c not in (key, size)]
    common = groups.filter(F.col(size) > total / 1000).select(
        F.col(key).alias("_common"), F.struct(*columns).alias("_group"))
    marked = rows.join(F.broadcast(common), F.col(key) == F.col("_common"), "left")
    found = marked.filter("_common is not null").select(*rows.columns, *[F.col("_group")[c].alias(c) for c in columns])
    others = marked.filter("_common is null").select(*rows.columns).join(groups.drop(size), key, how)
    return found.unionByName(others)


_resident: dict[object, Any] = {}


def resident(key: object, load: Callable[[], Any]) -> Any:
    """What ``load`` returns, kept in this Python worker for later tasks. A
    worker serves many operators in turn and holds only the latest one's."""
    if key not in _resident:
        _resident.clear()
        _resident[key] = load()
    return _resident[key]
