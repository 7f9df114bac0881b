"""Loads, write-back and feed merge as persisted jobs: strict mode writes
nothing, reloads and reruns are repeatable, appends never insert a stored key
twice, and an interrupted commit is never read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from overage_audit.operators import classify, duckdb_sql, feed, ingest
from overage_audit.plans import audit, load
from overage_audit.sources import tables
from overage_audit.sources.store import SnapshotStore

from .conftest import assert_same_rows, data_dir, duck_for


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_strict_load_writes_nothing(spark, odd, tmp_path):
    root = str(tmp_path / "strict")
    with pytest.raises(load.RejectedRows):
        load.full_load(spark, tables.export(spark, odd), root, strict=True)
    store = SnapshotStore(spark, root)
    assert store.commits() == []
    assert not (tmp_path / "strict").exists()


def test_strict_load_of_clean_rows_commits(spark, odd, tmp_path):
    export = tables.export(spark, odd)
    clean = ingest.assess(export).where("accepted").select(*export.columns)
    store = load.full_load(spark, clean, str(tmp_path / "clean"), strict=True)
    assert store.read(load.OVERAGES).count() == clean.count()


def test_quarantine_load_splits_every_row(spark, odd, tmp_path):
    export = tables.export(spark, odd)
    store = load.full_load(spark, export, str(tmp_path / "q"))
    loaded = store.read(load.OVERAGES).join(store.read(load.CREDITS), "overage_id")
    want = duck_for(odd).execute(duckdb_sql.EXPORT_LOAD_SQL).fetchall()
    assert_same_rows(loaded.collect(), want)
    quarantined = store.read(load.QUARANTINE)
    assert loaded.count() + quarantined.count() == export.count()
    assert quarantined.where(F.size("reasons") == 0).count() == 0
    assert loaded.groupBy("overage_id").count().where("count > 1").count() == 0


def test_reload_replaces_and_repeats(spark, odd, tmp_path):
    root = str(tmp_path / "reload")
    export = tables.export(spark, odd)
    load.full_load(spark, export.limit(100), root)
    first = load.reload(spark, export, root).read(load.OVERAGES).collect()
    second = load.reload(spark, export, root).read(load.OVERAGES).collect()
    assert_same_rows(first, second)
    assert len(first) == ingest.accepted_rows(ingest.assess(export)).count()


def test_append_is_repeatable_and_skips_stored_keys(spark, odd, tmp_path):
    root = str(tmp_path / "append")
    args = (tables.export(spark, odd), root, tables.charges(spark, odd), tables.claims(spark, odd))
    first = load.overages_with_is_new(load.append_load(spark, *args)).collect()
    second = load.overages_with_is_new(load.append_load(spark, *args)).collect()
    assert_same_rows(first, second)
    assert len({r["overage_id"] for r in first}) == len(first)
    want = duck_for(odd).execute(duckdb_sql.EXPORT_APPEND_LOAD_SQL).fetchall()
    assert_same_rows(first, want)
    store = SnapshotStore(spark, root)
    store.compact(load.OVERAGES)
    assert_same_rows(load.overages_with_is_new(store).collect(), want)
    reasons = SnapshotStore(spark, root).read(load.QUARANTINE).select(F.explode("reasons").alias("r"))
    assert reasons.where("r = 'stored_key'").count() > 0


def test_uncommitted_version_is_ignored(spark, odd, tmp_path):
    root = str(tmp_path / "crash")
    args = (tables.export(spark, odd), root, tables.charges(spark, odd), tables.claims(spark, odd))
    store = SnapshotStore(spark, root)
    load.ensure_base(store, args[2], args[3])
    # A run that wrote its rows but died before its commit marker.
    junk = spark.createDataFrame([("ZZZ", None, None, None, None, None, None)], tables.charges(spark, odd).schema)
    junk.write.parquet(store.new_table_dir(load.OVERAGES, store.latest_version() + 1))
    assert "ZZZ" not in {r["overage_id"] for r in store.read(load.OVERAGES).collect()}
    after = load.overages_with_is_new(load.append_load(spark, *args)).collect()
    assert "ZZZ" not in {r["overage_id"] for r in after}
    clean = load.overages_with_is_new(load.append_load(spark, args[0], str(tmp_path / "clean"), args[2], args[3]))
    assert_same_rows(after, clean.collect())


def test_write_back_snapshot_keeps_input(spark, odd, tmp_path):
    charges, claims = tables.charges(spark, odd), tables.claims(spark, odd)
    before = claims.collect()
    root = str(tmp_path / "wb")
    once = audit.write_back(spark, charges, claims, root).collect()
    twice = audit.write_back(spark, charges, spark.createDataFrame(once, claims.schema), root).collect()
    assert_same_rows(once, twice)
    assert_same_rows(tables.claims(spark, odd).collect(), before)
    assert_same_rows(once, classify.write_back_category(charges, claims).collect())


def test_merge_feed_is_repeatable(spark, odd, tmp_path):
    claims, updates = tables.claims(spark, odd), tables.updates(spark, odd)
    root = str(tmp_path / "merge")
    first = audit.merge_feed(spark, claims, updates, root)
    a = first.read(load.CREDITS).collect()
    b = audit.merge_feed(spark, claims, updates, root).read(load.CREDITS).collect()
    assert_same_rows(a, b)
    assert first.read(audit.ORPHAN_UPDATES).count() == feed.orphan_updates(updates, claims).count()
    # Arrival order does not matter.
    shuffled = updates.orderBy(F.rand(7)).repartition(5)
    assert_same_rows(feed.merge_updates(claims, shuffled).collect(), a)


def test_compaction_keeps_rows(spark, odd, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "compact"))
    charges = tables.charges(spark, odd)
    store.commit({"t": charges.limit(10)}, {"t": "overwrite"})
    store.commit({"t": charges.limit(20)}, {"t": "append"})
    before = store.read("t").collect()
    store.compact("t")
    assert len(store.versions_of("t")) == 1
    assert_same_rows(store.read("t").collect(), before)
    assert SnapshotStore(spark, str(tmp_path / "compact")).latest_version() == store.latest_version()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_corrects_and_adds_then_rests(spark, folder, tmp_path):
    path = data_dir(folder)
    export = tables.export(spark, path)
    store = load.upsert_load(spark, export, str(tmp_path / "first"), tables.charges(spark, path), tables.claims(spark, path))
    want = duck_for(path).execute(duckdb_sql.EXPORT_UPSERT_LOAD_SQL).fetchall()
    assert_same_rows(load.upserted_charges(store).collect(), want)
    assert {row[-1] for row in want} == {"added", "changed", "same"}
    rejected = ingest.assess_cells(export).where("not accepted").count()
    assert store.read(load.QUARANTINE).count() == rejected > 0

    again = load.upsert_load(spark, export, str(tmp_path / "again"), store.read(load.OVERAGES), store.read(load.CREDITS))
    assert load.upserted_charges(again).where("change <> 'same'").isEmpty()
    assert_same_rows(again.read(load.CREDITS).collect(), store.read(load.CREDITS).collect())


def test_upsert_keeps_stored_values_where_cells_are_blank(spark, tmp_path):
    # Made-up rows: one stored charge without a dispute, exported three times.
    charges = spark.createDataFrame(
        [("k1", "A", None, 15.0, 1.0, 2.0, 2.0)], "overage_id string, account_num string, bill_cycle date, "
        "data_overage double, allowance double, billed_usage double, true_usage double",
    ).withColumn("data_overage", F.col("data_overage").cast("decimal(10,2)"))
    credits = spark.createDataFrame(
        [], "overage_id string, status_type string, asking_cred decimal(10,2), category string, "
        "negotiated_cred decimal(10,2), notes string")
    cells = "account_num, overage_id, status_type, data_overage, true_usage, category".split(", ")
    rows = [("f1", 2, 1, "B", "k1", "Pending", "$30.00", "3", None), ("f2", 2, 2, "  ", "k1", " ", "$45.00", None, "VALID"),
            ("f3", 2, 3, "C", "k1", "Paid", "lots", "9", None)]
    export = spark.createDataFrame(rows, "source_file string, row_num long, at long, " + ", ".join(f"{c} string" for c in cells))
    export = export.withColumn("exported_at", F.timestamp_seconds("at")).drop("at").withColumns(
        {c: F.lit(None).cast("string") for c in ("bill_cycle", "allowance", "billed_usage", "asking_cred", "negotiated_cred", "notes")})
    store = load.upsert_load(spark, export, str(tmp_path / "blank"), charges, credits)
    (row,) = load.upserted_charges(store).collect()
    assert (row.account_num, float(row.data_overage), row.true_usage, row.change) == ("A", 45.0, 2.0, "changed")
    assert (row.status_type, row.category, float(row.negotiated_cred)) == (" ", "VALID", 0.0)
    assert [r.source_file for r in store.read(load.QUARANTINE).collect()] == ["f3"]


def test_daily_run_on_its_own_tables_changes_nothing(spark, odd, tmp_path):
    export, updates, postings = (read(spark, odd) for read in (tables.export, tables.updates, tables.postings))
    report = audit.daily_audit(spark, export, updates, postings, tables.charges(spark, odd), tables.claims(spark, odd),
                               str(tmp_path / "first")).collect()
    first = SnapshotStore(spark, str(tmp_path / "first"))
    again = audit.daily_audit(spark, export, updates, postings, first.read(load.OVERAGES), first.read(load.CREDITS),
                              str(tmp_path / "again")).collect()
    assert_same_rows(report, again)
    second = SnapshotStore(spark, str(tmp_path / "again"))
    for name in (load.OVERAGES, load.CREDITS, load.QUARANTINE, audit.ORPHAN_UPDATES):
        assert first.versions_of(name) == first.versions_of(load.OVERAGES)
        assert_same_rows(first.read(name).collect(), second.read(name).collect())
