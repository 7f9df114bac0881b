"""Start a streaming query, process everything available, stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (seen change ids) on disk in RocksDB rather
    than on the JVM heap, unless the session already chose a provider. The
    provider is recorded in each query's checkpoint on its first run."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, DEFAULT_PROVIDER) == DEFAULT_PROVIDER:
        spark.conf.set(key, ROCKSDB)


def run_available(stream: DataFrame, checkpoint: str, foreach_batch=None, sink_path: str | None = None,
                  output_mode: str = "append", name: str | None = None) -> None:
    """Process every input available now (``availableNow``), then return.

    On a cluster the same query would run with a processing-time trigger; the
    checkpoint makes both resume where the last run stopped.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
