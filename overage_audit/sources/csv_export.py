"""Read exported CSV files into the 12-cell staging layout.

Files are read with the declared schema bound by position (the header row
is skipped, never used to infer types), comma-separated, '"'-quoted with
doubled inner quotes, and ``multiLine`` so notes with CR/LF inside quotes
stay one row. Every cell is read as text; typing happens afterwards so no
value is lost silently.

Each row also gets ``source_file`` (its path relative to the folder read),
``file_modified_at`` and ``row_num`` (its line position in the file, header
being row 1). A multi-line CSV file is never split across tasks, so record
ids taken right after the scan are consecutive within a file; the row number
is the id minus the file's first id, found with a per-file aggregate (one
row per file) instead of a window over a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overage_audit.schemas import CSV_CELLS_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "recursiveFileLookup": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# CSV text that one micro-batch takes. Each batch has a fixed cost, so their
# number follows the amount of text and not the number of files.
BYTES_PER_BATCH = 1 << 30


def _qualified_root(spark: SparkSession, root: str) -> str:
    """``root`` as the scan writes it, whichever way it was given ('/a',
    'file:/a' and 'file:///a' are one folder)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")


def with_file_columns(raw: DataFrame, root: str, record_ids: bool = True) -> DataFrame:
    """Add ``source_file`` (path relative to ``root``), ``file_modified_at``
    and, with ``record_ids``, a per-scan record id ``_rid``. Must sit directly
    on the scan."""
    prefix = _qualified_root(raw.sparkSession, root) + "/"
    path = F.col("_metadata.file_path")
    rel = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    out = raw.select(
        "*",
        rel.alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
    )
    return with_record_ids(out) if record_ids else out


def with_record_ids(df: DataFrame) -> DataFrame:
    """Record ids in scan order; apply directly on a (micro-batch) scan."""
    return df.withColumn("_rid", F.monotonically_increasing_id())


def spread_rows(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan out evenly. A file is parsed in one task however
    large it is; what follows then no longer waits for that task."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions())
    return df.withColumn("_place", F.monotonically_increasing_id()).repartition(tasks, "_place").drop("_place")


# Most files for which the per-file first-id table is broadcast; it has one
# row per input file, a count the driver knows from the scan's file list.
BROADCAST_MAX_FILES = 100_000


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Turn ``_rid`` into ``row_num`` (header = row 1) per source file.

    The per-file first ids are broadcast when the scan's file count (known on
    the driver) is within :data:`BROADCAST_MAX_FILES`, so the rows are never
    shuffled by file (one file may hold a large share of them); beyond that
    the join is left to AQE.
    """
    first = df.groupBy("source_file").agg(F.min("_rid").alias("_first_rid"))
    if len(df.inputFiles()) <= BROADCAST_MAX_FILES:
        first = F.broadcast(first)
    return (
        df.join(first, on="source_file", how="inner")
        .withColumn("row_num", F.col("_rid") - F.col("_first_rid") + 2)
        .drop("_rid", "_first_rid")
    )


def read_export_csv(spark: SparkSession, root: str, row_numbers: bool = True) -> DataFrame:
    """Staging rows of every CSV file under ``root`` (batch). Row numbers cost
    a second pass over the files; leave them out where nothing reads them."""
    raw = spark.read.schema(CSV_CELLS_SCHEMA).options(**CSV_OPTIONS).csv(root)
    rows = with_file_columns(raw, root, record_ids=row_numbers)
    return with_row_numbers(rows) if row_numbers else rows


def stream_export_csv(spark: SparkSession, root: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Streaming staging rows of CSV files landing under ``root``; files are
    picked up in order of modification time, as many as fit in a batch. Record ids (for row numbers) are
    added per micro-batch with :func:`with_record_ids`."""
    raw = (
        spark.readStream.schema(CSV_CELLS_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("maxBytesPerTrigger", bytes_per_batch)
        # Exports can land with old modification times; never skip them.
        .option("maxFileAge", "36500d")
        .csv(root)
    )
    return with_file_columns(raw, root, record_ids=False)
