"""Label write-back, feed merge and the end-to-end audit, persisted as
snapshots so every report reads written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from overage_audit.operators import classify, feed, ingest, reports
from overage_audit.plans.load import CREDITS, OVERAGES, QUARANTINE, full_load, stage_upsert
from overage_audit.schemas import CREDIT_COLUMNS, OVERAGE_COLUMNS
from overage_audit.sources.store import OVERWRITE, SnapshotStore

ORPHAN_UPDATES = "orphan_updates"


def write_back(spark: SparkSession, charges: DataFrame, credits: DataFrame, root: str) -> DataFrame:
    """Overwrite each matched dispute's label with its usage label and commit
    the result as a new credits snapshot; the input table is never
    overwritten. Returns the committed table."""
    store = SnapshotStore(spark, root)
    store.commit({CREDITS: classify.write_back_category(charges, credits)}, {CREDITS: OVERWRITE},
                 {"step": "write_back"})
    return store.read(CREDITS)


def merge_feed(spark: SparkSession, credits: DataFrame, updates: DataFrame, root: str) -> SnapshotStore:
    """Upsert the change feed into the disputes and set orphan changes aside,
    committed together. The merge starts from ``credits`` and keeps the
    latest change per column, so rerunning or restarting applies each change
    exactly once."""
    store = SnapshotStore(spark, root)
    store.commit(
        {CREDITS: feed.merge_updates(credits, updates), ORPHAN_UPDATES: feed.orphan_updates(updates, credits)},
        {CREDITS: OVERWRITE, ORPHAN_UPDATES: OVERWRITE},
        {"step": "merge_feed"},
    )
    return store


def current_success_rate(spark: SparkSession, charges: DataFrame, credits: DataFrame,
                         updates: DataFrame, root: str) -> DataFrame:
    """Recovery rate per label on the current disputes: merge the feed, write
    the labels back, then report from the committed tables."""
    merged = merge_feed(spark, credits, updates, f"{root}/merged").read(CREDITS)
    labelled_credits = write_back(spark, charges, merged, f"{root}/labelled")
    return reports.success_rate_by_category(charges, labelled_credits)


def end_to_end_audit(spark: SparkSession, export: DataFrame, root: str) -> DataFrame:
    """From raw export rows to the recovery rate per label: load with
    quarantine, write the two tables, write the labels back, report."""
    store = full_load(spark, export, f"{root}/load", strict=False)
    overages = store.read(OVERAGES)
    labelled_credits = write_back(spark, overages, store.read(CREDITS), f"{root}/labelled")
    return reports.success_rate_by_category(overages, labelled_credits)


def daily_update(spark: SparkSession, export: DataFrame, updates: DataFrame, charges: DataFrame,
                 credits: DataFrame, root: str) -> SnapshotStore:
    """Bring the stored tables up to date: the newest valid exports first, then
    the change feed, which wins over them, then the usage labels.

    Both tables, the rejected export rows and the changes that match no dispute
    are committed in one version, so readers never see charges of today with
    disputes of yesterday. Another run on the tables it wrote, with the same
    exports and feed, writes the same tables.
    """
    store = SnapshotStore(spark, root)
    assessed, merged = stage_upsert(store, export, charges, credits)
    overages = merged.where("in_overages").select(*OVERAGE_COLUMNS)
    disputes = merged.where("in_credits").select(*CREDIT_COLUMNS)
    store.commit(
        {
            OVERAGES: overages,
            CREDITS: classify.write_back_category(overages, feed.merge_updates(disputes, updates)),
            QUARANTINE: ingest.quarantine_rows(assessed),
            ORPHAN_UPDATES: feed.orphan_updates(updates, disputes),
        },
        {OVERAGES: OVERWRITE, CREDITS: OVERWRITE, QUARANTINE: OVERWRITE, ORPHAN_UPDATES: OVERWRITE},
        {"step": "daily_update"},
    )
    return store


def daily_audit(spark: SparkSession, export: DataFrame, updates: DataFrame, postings: DataFrame,
                charges: DataFrame, credits: DataFrame, root: str) -> DataFrame:
    """The daily update, then dollars billed, agreed and received per label."""
    store = daily_update(spark, export, updates, charges, credits, root)
    return reports.received_by_category(store.read(OVERAGES), store.read(CREDITS), postings)
