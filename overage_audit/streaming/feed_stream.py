"""The dispute change feed processed as a stream.

Two streaming jobs read the feed (Parquet files landing in a folder):

* :func:`feed_intake` turns the at-least-once feed into an exactly-once one:
  ``dropDuplicates("update_id")`` keeps the ids already seen in checkpointed
  state, and each micro-batch is committed with its batch id, so a restart
  neither loses nor repeats a change. Late changes (received more than 72
  hours after they were made) are recorded next to it.

* :func:`feed_merge` keeps the disputes current. Each micro-batch appends,
  per touched dispute, its latest status and credit with their
  ``(updated_at, update_id)`` positions; readers take the max per dispute,
  which is the batch merge's rule, so late changes still win when they are
  the latest and arrival order never matters. The per-label recovery report
  is maintained incrementally: a batch subtracts the old contribution of the
  disputes it touches and adds the new one, so the cost of a batch grows
  with the batch, not with the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overage_audit.functions.money import rate_text
from overage_audit.operators import feed
from overage_audit.operators.classify import with_measures
from overage_audit.operators.reports import settled
from overage_audit.schemas import UPDATES_SCHEMA
from overage_audit.sources.store import APPEND, OVERWRITE, SnapshotStore
from overage_audit.streaming.publish import publish_folder
from overage_audit.streaming.runner import prefer_rocksdb_state, run_available

CHANGES = "changes"
LATE = "late"
LATEST = "latest"
ORPHANS = "orphans"
REPORT_STATE = "report_state"
BASE = "base"
DISPUTES = "disputes"


def read_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    """The change feed as a stream; ``feed_path`` is a folder (searched
    recursively) or a glob of Parquet files. Files count however old they are."""
    return (
        spark.readStream.schema(UPDATES_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
        .parquet(feed_path)
    )


def _committed_batches(store: SnapshotStore) -> set[int]:
    return {c["info"]["batch_id"] for c in store.commits() if "batch_id" in c["info"]}


# Exactly-once intake -------------------------------------------------------

def feed_intake(spark: SparkSession, feed_path: str, root: str) -> SnapshotStore:
    """Deduplicate the feed as a stream into the ``changes`` table (one row per
    update_id) and record late changes in ``late``.

    Stage 1 drops repeated deliveries inside each micro-batch with an
    ordinary aggregate, which Spark combines map-side, so even an id whose
    copies are a large share of the feed collapses before any shuffle; the
    batch is then published. Stage 2 reads the published batches and keeps
    the ids seen so far in checkpointed state (``dropDuplicates``), where each
    id now arrives at most once per batch.
    """
    prefer_rocksdb_state(spark)

    def stage(batch: DataFrame, batch_id: int) -> None:
        publish_folder(spark, batch.dropDuplicates(["update_id"]), f"{root}/published", batch_id,
                       f"{root}/attempts")

    run_available(read_feed(spark, feed_path), f"{root}/_checkpoint_stage", stage)

    store = SnapshotStore(spark, f"{root}/tables")
    done = _committed_batches(store)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id in done:
            return
        batch.persist()
        store.commit(
            {CHANGES: batch, LATE: feed.late_updates(batch, deduplicated=True)},
            {CHANGES: APPEND, LATE: APPEND},
            {"batch_id": batch_id},
        )
        batch.unpersist()

    published = (
        spark.readStream.schema(UPDATES_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
        .parquet(f"{root}/published")
    )
    run_available(published.dropDuplicates(["update_id"]), f"{root}/_checkpoint", apply)
    return store


def _changes(store: SnapshotStore) -> DataFrame:
    if store.has(CHANGES):
        return store.read(CHANGES)
    return store.spark.createDataFrame([], UPDATES_SCHEMA)


def deduplicated_feed(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    return _changes(feed_intake(spark, feed_path, root))


def late_feed_changes(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    store = feed_intake(spark, feed_path, root)
    return store.read(LATE) if store.has(LATE) else feed.late_updates(_changes(store), deduplicated=True)


def daily_feed_activity(spark: SparkSession, feed_path: str, root: str) -> DataFrame:
    """Daily activity over the exactly-once feed, leaving out late changes."""
    changes = _changes(feed_intake(spark, feed_path, root))
    on_time = changes.where(~feed.is_late(F.col("updated_at"), F.col("received_at")))
    return feed.daily_activity(on_time)


# Merge into the disputes, with a running report -----------------------------

def _max_latest(latest: DataFrame) -> DataFrame:
    return latest.groupBy("overage_id").agg(
        F.max("status_latest").alias("status_latest"), F.max("cred_latest").alias("cred_latest")
    )


def _contribution(rows: DataFrame) -> DataFrame:
    """Per usage label, what settled disputes with a charge add to the
    recovery report (row count, sums and non-NULL counts), each row weighted
    by its ``_sign``."""
    j = settled(rows.where(F.col("has_charge"))).withColumn("_w", F.col("_sign"))

    def wsum(c: str) -> F.Column:
        return F.sum(F.col(c) * F.col("_w")).cast("decimal(38,2)")

    def wcount(c: str) -> F.Column:
        return F.sum(F.when(F.col(c).isNotNull(), F.col("_w")).otherwise(0)).cast("bigint")

    return j.groupBy(F.col("usage_category").alias("category")).agg(
        F.sum("_w").cast("bigint").alias("n_rows"),
        wsum("data_overage").alias("overages"),
        wcount("data_overage").alias("n_overages"),
        wsum("negotiated_cred").alias("credits"),
        wcount("negotiated_cred").alias("n_credits"),
    )


def _add_contributions(df: DataFrame) -> DataFrame:
    return df.groupBy("category").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("overages").cast("decimal(38,2)").alias("overages"),
        F.sum("n_overages").alias("n_overages"),
        F.sum("credits").cast("decimal(38,2)").alias("credits"),
        F.sum("n_credits").alias("n_credits"),
    )


def feed_merge(spark: SparkSession, charges: DataFrame, claims: DataFrame, feed_path: str,
               root: str) -> SnapshotStore:
    """Apply the change feed to the disputes as a stream; keep orphan changes
    aside and the per-label recovery report current.

    On the first run the disputes are joined once with their charges' usage
    labels and billed dollars into a ``base`` table, committed with the
    initial report. Each micro-batch then reads only the base rows and the
    compacted upsert log of the disputes it touches, and adjusts the report
    by their old contribution (weight -1) and new one (+1).
    """
    store = SnapshotStore(spark, f"{root}/tables")
    if not store.has(REPORT_STATE):
        labels = with_measures(charges).select(
            "overage_id", "usage_category", "data_overage", F.lit(True).alias("has_charge")
        )
        base = claims.join(labels, on="overage_id", how="left").withColumn(
            "has_charge", F.coalesce(F.col("has_charge"), F.lit(False))
        )
        store.commit({BASE: base}, {BASE: OVERWRITE}, {"step": "base"})
        initial = _contribution(store.read(BASE).withColumn("_sign", F.lit(1)))
        store.commit({REPORT_STATE: initial}, {REPORT_STATE: OVERWRITE}, {"step": "initial_report"})
    done = _committed_batches(store)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id in done:
            return
        batch.persist()
        batch_latest = feed.latest_per_dispute(batch)
        touched = batch_latest.select("overage_id")
        touched_base = store.read(BASE).join(touched, on="overage_id", how="left_semi")
        if store.has(LATEST):
            earlier = store.read(LATEST).join(touched, on="overage_id", how="left_semi")
        else:
            earlier = batch_latest.limit(0)
        before = feed.apply_latest(touched_base, _max_latest(earlier)).withColumn("_sign", F.lit(-1))
        after = feed.apply_latest(touched_base, _max_latest(earlier.unionByName(batch_latest))).withColumn(
            "_sign", F.lit(1)
        )
        report = _add_contributions(store.read(REPORT_STATE).unionByName(_contribution(before.unionByName(after))))
        store.commit(
            {LATEST: batch_latest, ORPHANS: feed.orphan_updates(batch, store.read(BASE)), REPORT_STATE: report},
            {LATEST: APPEND, ORPHANS: APPEND, REPORT_STATE: OVERWRITE},
            {"batch_id": batch_id},
        )
        batch.unpersist()

    run_available(read_feed(spark, feed_path), f"{root}/_checkpoint", apply)
    return store


def merged_disputes(spark: SparkSession, charges: DataFrame, claims: DataFrame, feed_path: str,
                    root: str) -> DataFrame:
    """Run the merge stream, then compact the upsert log into a new disputes
    snapshot and return it."""
    store = feed_merge(spark, charges, claims, feed_path, root)
    if not store.has(LATEST):
        store.commit({DISPUTES: claims}, {DISPUTES: OVERWRITE}, {"step": "compact"})
        return store.read(DISPUTES)
    # Compact the upsert log to one row per dispute, so later micro-batches
    # look up touched disputes in a table that does not grow with the feed's
    # history, and publish the disputes table from it.
    latest = _max_latest(store.read(LATEST))
    store.commit({LATEST: latest}, {LATEST: OVERWRITE}, {"step": "compact_log"})
    disputes = feed.apply_latest(claims, store.read(LATEST))
    store.commit({DISPUTES: disputes}, {DISPUTES: OVERWRITE}, {"step": "compact"})
    return store.read(DISPUTES)


def orphan_feed_changes(store: SnapshotStore) -> DataFrame:
    if not store.has(ORPHANS):
        return feed.orphan_updates(store.spark.createDataFrame([], UPDATES_SCHEMA), store.spark.createDataFrame(
            [], "overage_id string"))
    return store.read(ORPHANS).dropDuplicates(["update_id"])


def streaming_recovery_report(spark: SparkSession, charges: DataFrame, claims: DataFrame, feed_path: str,
                              root: str) -> DataFrame:
    """The per-label recovery report as the merge stream keeps it."""
    state = feed_merge(spark, charges, claims, feed_path, root).read(REPORT_STATE)
    return state.where(F.col("n_rows") > 0).select(
        "category",
        F.when(F.col("n_overages") > 0, F.col("overages")).cast("decimal(20,2)").alias("overages_by_cat"),
        F.when(F.col("n_credits") > 0, F.col("credits")).cast("decimal(20,2)").alias("credits_by_cat"),
    ).withColumn("success_rate_by_cat", rate_text(F.col("credits_by_cat"), F.col("overages_by_cat")))
