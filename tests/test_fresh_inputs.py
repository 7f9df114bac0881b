"""Jobs read files as they are now, however old they are."""

from __future__ import annotations

import os
import time

from overage_audit import jobs
from overage_audit.operators import ingest
from overage_audit.sources import tables
from tests.conftest import data_dir


def _copy(spark, folder, name, rows=None):
    df = tables.read_table(spark, data_dir("sf0.001"), name)
    (df.limit(rows) if rows else df).write.mode("overwrite").parquet(tables.table_path(folder, name))


def test_replaced_export_is_read_again(spark, tmp_path):
    folder = str(tmp_path)
    _copy(spark, folder, tables.EXPORT, 50)
    assert tables.export(spark, folder).count() == 50
    _copy(spark, folder, tables.EXPORT, 90)
    assert tables.export(spark, folder).count() == 90


def test_old_feed_files_count_and_siblings_do_not(spark, tmp_path):
    folder = str(tmp_path)
    _copy(spark, folder, tables.UPDATES)
    other = tables.updates(spark, folder).limit(5).selectExpr("* except (update_id)", "update_id - 1000000 as update_id")
    other.write.parquet(tables.table_path(folder, f"{tables.UPDATES}_old"))
    month_ago = time.time() - 30 * 86400
    for at, _, files in os.walk(folder):
        for name in files:
            os.utime(os.path.join(at, name), (month_ago, month_ago))
    want = tables.updates(spark, folder).select("update_id").distinct().count()
    assert jobs.dispute_update_dedup(spark, folder).count() == want


def test_keyless_rows_are_set_aside_with_a_reason(spark):
    export = tables.export(spark, data_dir("sf0.001"))
    assessed = ingest.assess(export)
    assert assessed.count() == export.count()
    assert assessed.where("overage_id is null and (accepted or not array_contains(reasons, 'missing'))").count() == 0
