"""Each check finds a fault injected into otherwise unchanged tables, so no
check can pass by returning nothing. The injected values are made up for the
test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from overage_audit.operators import feed, ingest, quality
from overage_audit.sources import tables

from .conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _key_mod(n: int, r: int):
    return F.xxhash64("overage_id") % n == r


def test_foreign_key_finds_removed_charges(spark, folder):
    charges, claims = tables.charges(spark, folder), tables.claims(spark, folder)
    assert quality.check_foreign_key(claims, charges).count() == 0
    removed = charges.where(_key_mod(107, 2))
    kept = charges.join(removed.select("overage_id"), "overage_id", "left_anti")
    orphans = {r["overage_id"] for r in quality.check_foreign_key(claims, kept).collect()}
    expected = {r["overage_id"] for r in claims.join(removed.select("overage_id"), "overage_id", "left_semi").collect()}
    assert orphans == expected and len(expected) > 0


def test_primary_key_finds_copies_and_null_keys(spark, folder):
    export = tables.export(spark, folder).where(F.col("overage_id").isNotNull())
    base = {r["overage_id"] for r in quality.check_primary_key(export).collect()}
    copies = export.where(_key_mod(101, 0) & ~F.col("overage_id").isin(*base) if base else _key_mod(101, 0))
    nulled = export.where(_key_mod(103, 1)).withColumn("overage_id", F.lit(None).cast("string"))
    faulty = export.unionByName(copies).unionByName(nulled)
    found = {r["overage_id"]: r["n"] for r in quality.check_primary_key(faulty).collect()}
    for r in copies.select("overage_id").distinct().collect():
        assert found[r["overage_id"]] >= 2
    assert found[None] == nulled.count() > 0


def test_category_and_type_checks_find_injected_values(spark, folder):
    export = tables.export(spark, folder)
    target = _key_mod(109, 3) & F.col("overage_id").isNotNull()
    faulty = (
        export.withColumn("category", F.when(target, F.lit("OVERCHARGED")).otherwise(F.col("category")))
        .withColumn("data_overage", F.when(target, F.lit("n/a")).otherwise(F.col("data_overage")))
        .withColumn("overage_id", F.when(target, F.concat(F.lit("TOO-LONG-ID-"), "overage_id"))
                    .otherwise(F.col("overage_id")))
    )
    hit = {(r["source_file"], r["row_num"]) for r in export.where(target).collect()}
    assert hit
    bad_category = {(r["source_file"], r["row_num"]) for r in quality.check_category(faulty).collect()}
    assert hit <= bad_category
    types = quality.check_column_types(faulty).collect()
    money = {(r["source_file"], r["row_num"]) for r in types if r["column_name"] == "data_overage"}
    long_keys = {(r["source_file"], r["row_num"]) for r in types
                 if r["column_name"] == "overage_id" and r["reason"] == "too_long"}
    assert hit <= money and hit <= long_keys
    not_int = {(r["source_file"], r["row_num"]) for r in quality.integer_key_check(faulty).collect()}
    assert hit <= not_int
    rejected = {(r["source_file"], r["row_num"]) for r in ingest.assess(faulty).where(~F.col("accepted")).collect()}
    assert hit <= rejected


def test_orphan_feed_changes_found(spark, folder):
    claims, updates = tables.claims(spark, folder), tables.updates(spark, folder)
    dropped = claims.where(_key_mod(97, 5))
    kept = claims.join(dropped.select("overage_id"), "overage_id", "left_anti")
    before = {r["update_id"] for r in feed.orphan_updates(updates, claims).collect()}
    after = {r["update_id"] for r in feed.orphan_updates(updates, kept).collect()}
    newly = {r["update_id"] for r in updates.join(dropped.select("overage_id"), "overage_id", "left_semi").collect()}
    assert after == before | newly and newly
