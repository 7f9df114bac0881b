"""Declared schemas of the export layout and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 text cells of an export row, in file order.
CELL_COLUMNS = (
    "account_num",
    "overage_id",
    "status_type",
    "bill_cycle",
    "data_overage",
    "allowance",
    "billed_usage",
    "true_usage",
    "asking_cred",
    "category",
    "negotiated_cred",
    "notes",
)

MONEY_CELLS = ("data_overage", "asking_cred", "negotiated_cred")
USAGE_CELLS = ("allowance", "billed_usage", "true_usage")
TEXT_CELLS = ("account_num", "overage_id", "status_type", "category", "notes")

# CSV files are bound by position against this schema; headers are ignored.
CSV_CELLS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CELL_COLUMNS])

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("row_num", T.LongType(), False),
        T.StructField("exported_at", T.TimestampType(), False),
        *CSV_CELLS_SCHEMA.fields,
    ]
)

MONEY = T.DecimalType(10, 2)

OVERAGES_SCHEMA = T.StructType(
    [
        T.StructField("overage_id", T.StringType(), False),
        T.StructField("account_num", T.StringType(), True),
        T.StructField("bill_cycle", T.DateType(), True),
        T.StructField("data_overage", MONEY, True),
        T.StructField("allowance", T.DoubleType(), True),
        T.StructField("billed_usage", T.DoubleType(), True),
        T.StructField("true_usage", T.DoubleType(), True),
    ]
)

CREDITS_SCHEMA = T.StructType(
    [
        T.StructField("overage_id", T.StringType(), False),
        T.StructField("status_type", T.StringType(), True),
        T.StructField("asking_cred", MONEY, True),
        T.StructField("category", T.StringType(), True),
        T.StructField("negotiated_cred", MONEY, True),
        T.StructField("notes", T.StringType(), True),
    ]
)

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType(), False),
        T.StructField("overage_id", T.StringType(), False),
        T.StructField("updated_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("status_type", T.StringType(), True),
        T.StructField("negotiated_cred", MONEY, True),
        T.StructField("note", T.StringType(), True),
    ]
)

OVERAGE_COLUMNS = tuple(f.name for f in OVERAGES_SCHEMA.fields)
CREDIT_COLUMNS = tuple(f.name for f in CREDITS_SCHEMA.fields)
LOADED_COLUMNS = OVERAGE_COLUMNS + CREDIT_COLUMNS[1:]
