"""Load export rows into the typed charges and disputes tables.

The assessment of every row (cell rules, label rule, duplicate keys, and for
appends keys already stored) is computed once and written as the staging
table, so the quarantine, the two tables and the control totals all read
the same written rows instead of recomputing the assessment; the write also
cuts the lineage, so losing an executor later never replays the checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overage_audit.operators import ingest
from overage_audit.operators.whole_files import file_verdicts
from overage_audit.schemas import CREDIT_COLUMNS, LOADED_COLUMNS, OVERAGE_COLUMNS
from overage_audit.sources.csv_export import read_export_csv, spread_rows
from overage_audit.sources.store import APPEND, OVERWRITE, SnapshotStore

OVERAGES = "overages"
CREDITS = "credits"
QUARANTINE = "quarantine"
STAGING = "staging"
APPLIED_FILES = "applied_files"
MERGED = "merged"
REFUSED_FILES = "refused_files"


class RejectedRows(ValueError):
    """Raised by a strict load when any export row is rejected."""


def _stage(store: SnapshotStore, assessed: DataFrame) -> DataFrame:
    """Write the assessed export rows as the staging table and read them back."""
    store.commit({STAGING: assessed}, {STAGING: OVERWRITE}, {"step": "staging"})
    return store.read(STAGING)


def full_load(spark: SparkSession, export: DataFrame, root: str, strict: bool = False) -> SnapshotStore:
    """Replace the overages, credits and quarantine tables under ``root`` with
    a load of every ``export`` row.

    In quarantine mode rejected rows go to the quarantine table with all their
    reasons. In strict mode any rejection raises :class:`RejectedRows` before
    the tables are committed, so nothing changes. The two tables and the
    quarantine are committed in one version: both or neither.
    """
    store = SnapshotStore(spark, root)
    assessed = ingest.assess(export)
    if strict and assessed.where(~F.col("accepted")).limit(1).count():
        # Checked before any write: a failed strict load leaves no trace,
        # not even a staging table. The check stops at the first rejection.
        raise RejectedRows("strict load: export rows were rejected; nothing was written")
    staged = _stage(store, assessed)
    accepted = ingest.accepted_rows(staged)
    store.commit(
        {
            OVERAGES: accepted.select(*OVERAGE_COLUMNS),
            CREDITS: accepted.select(*CREDIT_COLUMNS),
            QUARANTINE: ingest.quarantine_rows(staged),
        },
        {OVERAGES: OVERWRITE, CREDITS: OVERWRITE, QUARANTINE: OVERWRITE},
        {"step": "full_load", "strict": strict},
    )
    return store


def csv_load(spark: SparkSession, csv_root: str, root: str, strict: bool = False) -> SnapshotStore:
    """A full load of every CSV file under ``csv_root``, taken as one batch.

    The files' rows are kept for the length of the load, so that each file is
    parsed once although the checks pass over its rows more than once.
    """
    rows = spread_rows(read_export_csv(spark, csv_root, row_numbers=False).drop("file_modified_at")).persist()
    try:
        return full_load(spark, rows, root, strict)
    finally:
        rows.unpersist()


def whole_file_load(spark: SparkSession, csv_root: str, root: str) -> SnapshotStore:
    """Load the CSV files under ``csv_root`` in order of arrival, each whole or not at all.

    One bad row, a key twice in the file or a key that an earlier file stored
    refuses a file; later files are still loaded. Both tables and the list of
    refused files with their reasons are committed in one version.
    """
    store = SnapshotStore(spark, root)
    staged = _stage(store, ingest.assess_cells(spread_rows(read_export_csv(spark, csv_root, row_numbers=False))))
    store.commit({REFUSED_FILES: file_verdicts(staged)}, {REFUSED_FILES: OVERWRITE}, {"step": "verdicts"})
    verdicts = store.read(REFUSED_FILES)
    accepted = ingest.accepted_rows(staged.join(verdicts.where(F.size("reasons") == 0), "source_file", "left_semi"))
    store.commit(
        {
            OVERAGES: accepted.select(*OVERAGE_COLUMNS),
            CREDITS: accepted.select(*CREDIT_COLUMNS),
            REFUSED_FILES: verdicts.where(F.size("reasons") > 0),
        },
        {OVERAGES: OVERWRITE, CREDITS: OVERWRITE, REFUSED_FILES: OVERWRITE},
        {"step": "whole_file_load"},
    )
    return store


def loaded_with_files(store: SnapshotStore) -> DataFrame:
    """The rows of the last full load, each with the file it came from."""
    return ingest.accepted_rows(store.read(STAGING), "source_file")


def reload(spark: SparkSession, export: DataFrame, root: str, strict: bool = False) -> SnapshotStore:
    """Rebuild the tables from scratch from the full export.

    Every table (staging, quarantine, overages, credits) is replaced by a new
    committed version, so no row of an earlier load is read any more, and
    two reloads in a row give identical tables.
    """
    return full_load(spark, export, root, strict)


def ensure_base(store: SnapshotStore, charges: DataFrame, credits: DataFrame) -> None:
    """Seed a store with the currently stored tables (once)."""
    if not store.has(OVERAGES):
        empty_files = charges.sparkSession.createDataFrame([], "source_file string")
        store.commit(
            {OVERAGES: charges.select(*OVERAGE_COLUMNS, F.lit(False).alias("is_new")), CREDITS: credits.select(*CREDIT_COLUMNS),
             APPLIED_FILES: empty_files},
            {OVERAGES: OVERWRITE, CREDITS: OVERWRITE, APPLIED_FILES: OVERWRITE},
            {"step": "base"},
        )


def append_load(spark: SparkSession, export: DataFrame, root: str,
                charges: DataFrame, credits: DataFrame) -> SnapshotStore:
    """Append newly exported charges and disputes without inserting a stored
    key twice; safe to rerun and to restart.

    Export files already recorded as applied are skipped. Rows of the other
    files are accepted as in a full load and also rejected ('stored_key')
    when their key is already stored. Accepted rows, the quarantine and the
    applied file names are committed in one version.
    """
    store = SnapshotStore(spark, root)
    ensure_base(store, charges, credits)
    applied = store.read(APPLIED_FILES)
    pending = export.join(applied, on="source_file", how="left_anti")
    stored_keys = store.read(OVERAGES).select("overage_id")
    # An empty check over the pending rows; the file list itself never
    # leaves the cluster.
    if pending.limit(1).count() == 0:
        return store
    staged = _stage(store, ingest.assess(pending, stored_keys=stored_keys))
    accepted = ingest.accepted_rows(staged)
    store.commit(
        {
            OVERAGES: accepted.select(*OVERAGE_COLUMNS, F.lit(True).alias("is_new")),
            CREDITS: accepted.select(*CREDIT_COLUMNS),
            QUARANTINE: ingest.quarantine_rows(staged),
            APPLIED_FILES: staged.select("source_file").distinct(),
        },
        {OVERAGES: APPEND, CREDITS: APPEND, QUARANTINE: APPEND, APPLIED_FILES: APPEND},
        {"step": "append_load"},
    )
    return store


def stage_upsert(store: SnapshotStore, export: DataFrame, charges: DataFrame, credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The checked ``export`` and the stored tables merged with its newest valid
    rows, each written once to ``store`` and read back."""
    assessed = _stage(store, ingest.assess_cells(export))
    merged = ingest.upsert(ingest.newest_versions(assessed), charges, credits)
    store.commit({MERGED: merged}, {MERGED: OVERWRITE}, {"step": "merge"})
    return assessed, store.read(MERGED)


def upsert_load(spark: SparkSession, export: DataFrame, root: str,
                charges: DataFrame, credits: DataFrame) -> SnapshotStore:
    """Write ``charges`` and ``credits`` as the newest valid exports correct and
    extend them.

    Both tables and the quarantine are committed in one version. Loading the
    same export onto the result changes nothing.
    """
    store = SnapshotStore(spark, root)
    assessed, merged = stage_upsert(store, export, charges, credits)
    store.commit(
        {
            OVERAGES: merged.where("in_overages").select(*OVERAGE_COLUMNS),
            CREDITS: merged.where("in_credits").select(*CREDIT_COLUMNS),
            QUARANTINE: ingest.quarantine_rows(assessed),
        },
        {OVERAGES: OVERWRITE, CREDITS: OVERWRITE, QUARANTINE: OVERWRITE},
        {"step": "upsert_load"},
    )
    return store


def upserted_charges(store: SnapshotStore) -> DataFrame:
    """Every charge after the last upsert with its dispute and its ``change``."""
    return store.read(MERGED).where("in_overages").select(*LOADED_COLUMNS, "change")


def overages_with_is_new(store: SnapshotStore) -> DataFrame:
    """The overages table after appends; ``is_new`` marks rows added to the
    seeded ones. It is stored with each row, so compaction keeps it."""
    return store.read(OVERAGES).select(*OVERAGE_COLUMNS, "is_new")
