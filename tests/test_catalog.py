"""The published SQL tables: replaced on a second run, joined without a shuffle,
strict about widths, and with a default credit."""

from __future__ import annotations

import pytest

from overage_audit.sources import catalog, tables

from .conftest import data_dir


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    folder, root = data_dir("sf0.001"), str(tmp_path_factory.mktemp("tables"))
    for _ in range(2):
        catalog.publish_tables(spark, tables.charges(spark, folder), tables.claims(spark, folder), root)
    return folder


def test_tables_hold_exactly_the_rows(spark, published):
    for name, rows in ((catalog.OVERAGES, tables.charges(spark, published)), (catalog.CREDITS, tables.claims(spark, published))):
        table = spark.table(name)
        assert table.columns == rows.columns and table.count() == rows.count()
        assert table.exceptAll(rows).isEmpty()


def test_join_on_the_key_shuffles_nothing(spark, published):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.sql("SELECT o.overage_id, notes FROM overages o JOIN credits c ON o.overage_id = c.overage_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == tables.charges(spark, published).join(tables.claims(spark, published), "overage_id").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_widths_and_default(spark, published):
    before = spark.table(catalog.CREDITS).count()
    with pytest.raises(Exception, match="length limitation"):
        spark.sql("INSERT INTO credits (overage_id, status_type) VALUES ('K1', 'Completed'), ('ELEVEN-CHAR', 'Completed')")
    assert spark.table(catalog.CREDITS).count() == before
    spark.sql("INSERT INTO credits (overage_id, status_type) VALUES ('NEW-1', 'Completed')")
    row = spark.table(catalog.CREDITS).where("overage_id = 'NEW-1'").first()
    assert str(row["negotiated_cred"]) == "0.00" and row["notes"] is None
