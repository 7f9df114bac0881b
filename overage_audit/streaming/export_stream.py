"""Load export CSV files continuously as they land in a folder.

Files are taken in order of arrival (modification time, then path) and rows
in file order. A row is accepted when its cells and label pass the checks
and its key was not accepted from any earlier row; later rows with an
accepted key go to the quarantine as 'duplicate_key'.

Two streaming stages keep each micro-batch's work proportional to the batch:

1. *Assess*: each micro-batch of CSV files gets row numbers and cell checks,
   is committed to the staging store under its batch id, and publishes one
   candidate row per distinct key: the position ``(batch, file time, file,
   row)`` of the key's first clean row in the batch, or NULL.
2. *Decide*: a streaming aggregation keeps, per key in checkpointed state,
   the earliest clean position ever seen (``min``), and in update mode
   emits it for the keys a batch touches. A row is accepted when it sits at
   its key's earliest clean position and is a duplicate when it comes after
   it. No stage rescans the keys accepted so far, and a key held by many
   rows reaches the state as one row per batch.

Each stage commits its outputs under its batch id and skips batch ids it
has already committed, so every file is applied exactly once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from overage_audit.operators import ingest
from overage_audit.operators.quality import REASON_BAD_CATEGORY, REASON_DUPLICATE_KEY, category_ok, with_violations
from overage_audit.plans.load import CREDITS, OVERAGES, QUARANTINE
from overage_audit.schemas import CELL_COLUMNS, CREDIT_COLUMNS, OVERAGE_COLUMNS
from overage_audit.sources.csv_export import BYTES_PER_BATCH, spread_rows, stream_export_csv, with_record_ids, with_row_numbers
from overage_audit.sources.store import APPEND, SnapshotStore
from overage_audit.streaming.publish import publish_file
from overage_audit.streaming.runner import prefer_rocksdb_state, run_available

STAGED = "rows"
POSITION = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("file_modified_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_num", T.LongType()),
    ]
)
CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("overage_id", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("first_clean", POSITION),
    ]
)


def _committed_batches(store: SnapshotStore) -> set[int]:
    return {c["info"]["batch_id"] for c in store.commits() if "batch_id" in c["info"]}


def assess_rows(rows: DataFrame, batch_id: int) -> DataFrame:
    """Cell and label checks of one batch's rows, with each row's position."""
    pos = F.struct(
        F.lit(batch_id).cast("bigint").alias("batch"), "file_modified_at", "source_file", "row_num"
    )
    v = with_violations(rows)
    return v.select(
        "source_file", "row_num", F.col("file_modified_at").alias("exported_at"), *CELL_COLUMNS,
        "violations",
        ((F.size("violations") == 0) & category_ok(F.col("category"))).alias("clean"),
        pos.alias("pos"),
    )


def candidates(assessed: DataFrame, batch_id: int) -> DataFrame:
    """One row per distinct key of the batch with its first clean position (a
    map-side-combined ``min``, so a hot key costs one row). Rows without a key
    are never clean; their one candidate brings the batch to the second stage
    even when it holds nothing else."""
    return (
        assessed.groupBy("overage_id")
        .agg(F.min(F.when(F.col("clean"), F.col("pos"))).alias("first_clean"))
        .select("overage_id", F.lit(batch_id).cast("bigint").alias("batch"), "first_clean")
    )


def stage_exports(spark: SparkSession, csv_root: str, root: str, bytes_per_batch: int = BYTES_PER_BATCH) -> SnapshotStore:
    """Stage 1: assess every CSV file available under ``csv_root``."""
    staged = SnapshotStore(spark, f"{root}/staged")
    done = _committed_batches(staged)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in done:
            # Parsed once: the row numbers take a second pass over the rows.
            rows = spread_rows(with_record_ids(batch)).persist()
            staged.commit({STAGED: assess_rows(with_row_numbers(rows), batch_id)}, {STAGED: APPEND}, {"batch_id": batch_id})
            rows.unpersist()
        # Also after a stop between the two writes; a published batch stays as it is.
        written = staged.read_committed(STAGED, batch_id=batch_id)
        publish_file(spark, candidates(written, batch_id), f"{root}/candidates", batch_id, f"{root}/attempts")

    run_available(stream_export_csv(spark, csv_root, bytes_per_batch), f"{root}/_checkpoint_stage", apply)
    return staged


def decide_exports(spark: SparkSession, root: str) -> SnapshotStore:
    """Stage 2: accept each key's earliest clean row, in batch order."""
    prefer_rocksdb_state(spark)
    staged = SnapshotStore(spark, f"{root}/staged")
    store = SnapshotStore(spark, f"{root}/tables")
    done = _committed_batches(store)
    earliest = (
        spark.readStream.schema(CANDIDATE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("maxFileAge", "36500d")
        .parquet(f"{root}/candidates")
        .groupBy("overage_id")
        .agg(F.min("first_clean").alias("earliest"), F.max("batch").alias("batch"))
    )

    def apply(decisions: DataFrame, batch_id: int) -> None:
        if batch_id in done:
            return
        stage_batches = [r[0] for r in decisions.select("batch").distinct().collect()]
        for stage_batch in sorted(stage_batches):
            rows = staged.read_committed(STAGED, batch_id=stage_batch)
            if rows is None:
                raise RuntimeError(f"staged rows of batch {stage_batch} are not committed yet")
            d = decisions.where(F.col("batch") == stage_batch).select("overage_id", "earliest")
            # Rows without a key match nothing; kept out of the join, they
            # don't meet in one task.
            keyless = rows.where(F.col("overage_id").isNull()).withColumn("earliest", F.lit(None).cast(POSITION))
            j = rows.where(F.col("overage_id").isNotNull()).join(d, on="overage_id", how="left").unionByName(keyless)
            duplicate = F.col("overage_id").isNotNull() & F.col("earliest").isNotNull() & (
                F.col("pos") > F.col("earliest")
            )
            reasons = F.array_distinct(
                F.concat(
                    F.transform(F.col("violations"), lambda x: x["reason"]),
                    F.array_compact(
                        F.array(
                            F.when(~category_ok(F.col("category")), F.lit(REASON_BAD_CATEGORY)),
                            F.when(duplicate, F.lit(REASON_DUPLICATE_KEY)),
                        )
                    ),
                )
            )
            assessed = j.select(
                "source_file", "row_num", "exported_at", *CELL_COLUMNS, reasons.alias("reasons"),
                (F.col("clean") & (F.col("pos") == F.col("earliest"))).alias("accepted"),
            ).persist()
            accepted = ingest.accepted_rows(assessed)
            store.commit(
                {
                    OVERAGES: accepted.select(*OVERAGE_COLUMNS),
                    CREDITS: accepted.select(*CREDIT_COLUMNS),
                    QUARANTINE: ingest.quarantine_rows(assessed),
                },
                {OVERAGES: APPEND, CREDITS: APPEND, QUARANTINE: APPEND},
                {"batch_id": batch_id, "stage_batch": stage_batch},
            )
            assessed.unpersist()

    run_available(earliest, f"{root}/_checkpoint_decide", apply, output_mode="update")
    return store


def export_stream_load(spark: SparkSession, csv_root: str, root: str, bytes_per_batch: int = BYTES_PER_BATCH) -> SnapshotStore:
    """Run both stages over every file available under ``csv_root``."""
    stage_exports(spark, csv_root, root, bytes_per_batch)
    return decide_exports(spark, root)


def loaded_rows(store: SnapshotStore) -> DataFrame:
    """Accepted rows so far: charge columns then dispute columns."""
    if not store.has(OVERAGES):
        raise FileNotFoundError("nothing loaded yet")
    return store.read(OVERAGES).join(store.read(CREDITS), on="overage_id", how="inner")
