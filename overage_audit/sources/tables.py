"""Read the audit's tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table. Reading by name keeps
column pruning and filter pushdown: only the columns a job selects are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORT = "overage_export"
CHARGES = "overage_charges"
CLAIMS = "credit_claims"
UPDATES = "dispute_updates"
POSTINGS = "invoice_credits"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXPORT)


def modified_at(spark: SparkSession, folder: str, *names: str) -> str:
    """When the files of tables were last written, as text. State built from
    files that have been replaced since must not be used again."""
    times = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        times.append(str(files.getFileStatus(path).getModificationTime() if files.exists(path) else 0))
    return "-".join(times)


def charges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CHARGES)


def claims(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLAIMS)


def updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, UPDATES)


def postings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POSTINGS)
