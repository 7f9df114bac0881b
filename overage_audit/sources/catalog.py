"""Charges and disputes as named tables that analysts query in SQL.

Both tables are bucketed and sorted by charge key, so a join of the two on the
key reads matching buckets side by side and shuffles nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overage_audit.config import KEY_WIDTH, NOTES_WIDTH, SHORT_TEXT_WIDTH

OVERAGES, CREDITS = "overages", "credits"
MONEY, SHORT_TEXT = "DECIMAL(10,2)", f"VARCHAR({SHORT_TEXT_WIDTH})"
TABLES = {
    OVERAGES: {
        "overage_id": f"VARCHAR({KEY_WIDTH})", "account_num": SHORT_TEXT, "bill_cycle": "DATE", "data_overage": MONEY,
        "allowance": "DOUBLE", "billed_usage": "DOUBLE", "true_usage": "DOUBLE",
    },
    CREDITS: {
        "overage_id": f"VARCHAR({KEY_WIDTH})", "status_type": SHORT_TEXT, "asking_cred": MONEY, "category": SHORT_TEXT,
        "negotiated_cred": f"{MONEY} DEFAULT 0.00", "notes": f"VARCHAR({NOTES_WIDTH})",
    },
}
# Charges in one bucket, about 100 MB; small tables still get a bucket per core of a few machines.
ROWS_PER_BUCKET, FEWEST_BUCKETS = 2_000_000, 8


def publish_tables(spark: SparkSession, charges: DataFrame, credits: DataFrame, root: str) -> None:
    """Create or replace the tables ``overages`` and ``credits`` in the current database.

    The rows are written to new folders under ``root`` before the names change
    over, so a query sees the old tables or the new ones but never half of
    either. Text wider than declared fails the write. Files of replaced tables stay.
    """
    buckets = max(FEWEST_BUCKETS, charges.count() // ROWS_PER_BUCKET)
    version = uuid.uuid4().hex[:12]
    for name, rows in ((OVERAGES, charges), (CREDITS, credits)):
        columns = ", ".join(f"{c} {t}" for c, t in TABLES[name].items())
        spark.sql(
            f"CREATE TABLE {name}_{version} ({columns}) USING parquet CLUSTERED BY (overage_id) SORTED BY (overage_id) "
            f"INTO {buckets} BUCKETS LOCATION '{root}/{name}-{version}'")
        rows.select(*TABLES[name]).repartition(buckets, "overage_id").write.insertInto(f"{name}_{version}")
    for name in TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {name}_{version} RENAME TO {name}")


def described_tables(spark: SparkSession) -> DataFrame:
    """One row per column of the published tables, with its declared type, the
    table's ``row_count`` and the rows in which the column is ``filled``."""
    described = []
    for name in TABLES:
        columns = [(c.col_name, c.data_type) for c in spark.sql(f"DESCRIBE TABLE {name}").collect()[:len(TABLES[name])]]
        counts = spark.table(name).agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c, _ in columns])
        described.append(counts.select("rows", F.explode(F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(c).alias("filled"))
            for i, (c, t) in enumerate(columns, 1)])).alias("c")).select(
                F.lit(name).alias("table_name"), "c.position", "c.column_name", "c.data_type", F.col("rows").alias("row_count"), "c.filled"))
    return described[0].unionByName(described[1])
