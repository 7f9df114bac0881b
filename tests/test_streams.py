"""Streaming jobs end in the same state as their batch counterparts, also
when input arrives in several steps, and a rerun applies nothing twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from overage_audit.operators import duckdb_sql, feed, reports
from overage_audit.operators.classify import write_back_category
from overage_audit.plans.load import CREDITS, OVERAGES, QUARANTINE
from overage_audit.sources import tables
from overage_audit.sources.store import SnapshotStore
from overage_audit.streaming import export_stream, feed_stream

from .conftest import assert_same_rows, data_dir, duck_for


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def _write_feed_part(spark, df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_dedup_and_late_match_batch_across_arrivals(spark, odd, tmp_path):
    updates = tables.updates(spark, odd)
    feed_dir, root = str(tmp_path / "feed"), str(tmp_path / "intake")
    _write_feed_part(spark, updates.where(F.col("update_id") % 2 == 0), feed_dir, "part1")
    first = feed_stream.deduplicated_feed(spark, feed_dir, root).count()
    # The whole feed arrives again later: every change is delivered twice.
    _write_feed_part(spark, updates, feed_dir, "part2")
    got = feed_stream.deduplicated_feed(spark, feed_dir, root)
    again = feed_stream.deduplicated_feed(spark, feed_dir, root)
    want = duck_for(odd).execute(duckdb_sql.DISPUTE_UPDATE_DEDUP_SQL).fetchall()
    assert 0 < first < len(want)
    assert_same_rows(got.collect(), want)
    assert again.count() == len(want)
    late = feed_stream.late_feed_changes(spark, feed_dir, root)
    assert_same_rows(late.collect(), duck_for(odd).execute(duckdb_sql.LATE_DISPUTE_UPDATES_SQL).fetchall())
    daily = feed_stream.daily_feed_activity(spark, feed_dir, root)
    assert_same_rows(daily.collect(), duck_for(odd).execute(duckdb_sql.DAILY_DISPUTE_ACTIVITY_SQL).fetchall())


def test_stream_merge_and_report_match_batch(spark, odd, tmp_path):
    charges, claims, updates = tables.charges(spark, odd), tables.claims(spark, odd), tables.updates(spark, odd)
    feed_dir, root = str(tmp_path / "feed"), str(tmp_path / "merge")
    # Later changes arrive first, so late-arriving older changes must not win.
    _write_feed_part(spark, updates.where(F.month("updated_at") >= 7), feed_dir, "part1")
    feed_stream.merged_disputes(spark, charges, claims, feed_dir, root)
    _write_feed_part(spark, updates.where(F.month("updated_at") < 7), feed_dir, "part2")
    _write_feed_part(spark, updates.where(F.col("update_id") % 3 == 0), feed_dir, "part3")
    merged = feed_stream.merged_disputes(spark, charges, claims, feed_dir, root)
    batch = feed.merge_updates(claims, updates)
    assert_same_rows(merged.collect(), batch.collect())
    report = feed_stream.streaming_recovery_report(spark, charges, claims, feed_dir, root)
    want = reports.success_rate_by_category(charges, write_back_category(charges, batch))
    assert_same_rows(report.collect(), want.collect())
    orphans = feed_stream.orphan_feed_changes(SnapshotStore(spark, f"{root}/tables"))
    assert_same_rows(orphans.collect(), feed.orphan_updates(updates, claims).collect())


# Made-up export files: a key repeated across files, a key repeated inside a
# file, a quoted field with a line break and quotes, and a malformed amount.
FILE_A = (
    "account_num,overage_id,status_type,bill_cycle,data_overage,allowance,billed_usage,true_usage,"
    "asking_cred,category,negotiated_cred,notes\n"
    '"A1","K1","Completed","2026-03-01","$30.00","10","12","9","$30.00",,"$15.00","said ""ok"",\r\nthen left"\n'
    '"A1","K2","Completed","3/1/2026","n/a","10","12","9","$30.00",,,\n'
    '"A2","K2","PENDING","2026-03-01","$45.00","10","13","12","$45.00","valid",,\n'
    '"A2","K3","PENDING","2026-03-01","$45.00","10","13","12","$45.00",,,"first"\n'
    '"A2","K3","PENDING","2026-03-01","$60.00","10","13","12","$45.00",,,"second"\n'
)
FILE_B = (
    "account_num,overage_id,status_type,bill_cycle,data_overage,allowance,billed_usage,true_usage,"
    "asking_cred,category,negotiated_cred,notes\n"
    '"A3","K1","Completed","2026-04-01","$30.00","10","12","9","$30.00",,,"again"\n'
    '"A3","K4","Completed","2026-04-01","$15.00","10","11","10.5","$15.00","Refund",,\n'
)


def test_export_stream_accepts_each_key_once(spark, tmp_path):
    csv_root, root = tmp_path / "landing", str(tmp_path / "state")
    (csv_root / "team-1").mkdir(parents=True)
    a = csv_root / "team-1" / "a.csv"
    a.write_bytes(FILE_A.encode())
    os.utime(a, (1_000_000, 1_000_000))
    store = export_stream.export_stream_load(spark, str(csv_root), root)
    b = csv_root / "team-1" / "b.csv"
    b.write_bytes(FILE_B.encode())
    os.utime(b, (2_000_000, 2_000_000))
    store = export_stream.export_stream_load(spark, str(csv_root), root)
    store = export_stream.export_stream_load(spark, str(csv_root), root)
    loaded = {r["overage_id"]: r for r in export_stream.loaded_rows(store).collect()}
    assert set(loaded) == {"K1", "K2", "K3"}
    assert loaded["K1"]["notes"] == 'said "ok",\r\nthen left'
    assert loaded["K2"]["account_num"] == "A2"
    assert loaded["K3"]["notes"] == "first"
    assert str(loaded["K3"]["negotiated_cred"]) == "0.00"
    q = {(r["source_file"], r["row_num"]): sorted(r["reasons"]) for r in store.read(QUARANTINE).collect()}
    assert q == {
        ("team-1/a.csv", 3): ["not_money"],
        ("team-1/a.csv", 6): ["duplicate_key"],
        ("team-1/b.csv", 2): ["duplicate_key"],
        ("team-1/b.csv", 3): ["bad_category"],
    }
    assert store.read(OVERAGES).count() == store.read(CREDITS).count() == 3


def test_export_file_without_any_key_reaches_the_quarantine(spark, tmp_path):
    csv_root = tmp_path / "landing"
    csv_root.mkdir()
    header = FILE_A.split("\n", 1)[0]
    # Two made-up rows that only name an account.
    for i, name in enumerate(("a.csv", "b.csv")):
        (csv_root / name).write_text(f"{header}\nA{i},,,,,,,,,,,\n")
        os.utime(csv_root / name, (1_000_000 + i, 1_000_000 + i))
        store = export_stream.export_stream_load(spark, str(csv_root), str(tmp_path / "state"))
    rejected = store.read(QUARANTINE).collect()
    assert sorted((r["source_file"], r["account_num"]) for r in rejected) == [("a.csv", "A0"), ("b.csv", "A1")]
    assert store.read(OVERAGES).count() == 0


def test_small_files_share_a_batch(spark, tmp_path):
    csv_root = tmp_path / "landing"
    csv_root.mkdir()
    header = FILE_A.split("\n", 1)[0]
    for i in range(150):  # made-up rows; each key comes in two files
        (csv_root / f"{i:03}.csv").write_text(f"{header}\nA{i},K{i // 2},,,,,,,,,,\n")
        os.utime(csv_root / f"{i:03}.csv", (1_000_000 + i, 1_000_000 + i))
    store = export_stream.export_stream_load(spark, str(csv_root), str(tmp_path / "state"))
    assert len(store.commits()) == 1
    assert sorted(r["account_num"] for r in store.read(OVERAGES).collect()) == sorted(f"A{i}" for i in range(0, 150, 2))


def test_activity_days_are_utc_days(spark):
    # Made-up changes one minute either side of midnight UTC.
    rows = spark.createDataFrame(
        [(1, "K1", "2026-03-01 23:59:00", "2026-03-02 00:01:00", "Completed", None, None),
         (2, "K2", "2026-03-02 00:01:00", "2026-03-02 00:02:00", "PENDING", None, None)],
        "update_id bigint, overage_id string, updated_at string, received_at string, status_type string,"
        " negotiated_cred decimal(10,2), note string",
    ).selectExpr("update_id", "overage_id", "to_timestamp(updated_at) AS updated_at",
                 "to_timestamp(received_at) AS received_at", "status_type", "negotiated_cred", "note")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        instants = rows.collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = spark.createDataFrame(instants, rows.schema)
        days = sorted(str(r["day"]) for r in feed.daily_activity(shifted).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == ["2026-03-01", "2026-03-02"]
