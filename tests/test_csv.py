"""CSV export files read back cell for cell: quotes, commas, CR/LF inside
quoted notes, non-ASCII text, spaces and empty fields, with the row's line
position. The file content is made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from overage_audit.operators.ingest import stage_typed
from overage_audit.plans import load
from overage_audit.sources.csv_export import read_export_csv, spread_rows
from overage_audit.sources.store import SnapshotStore

HEADER = (
    "account_num,overage_id,status_type,bill_cycle,data_overage,allowance,billed_usage,true_usage,"
    "asking_cred,category,negotiated_cred,notes\n"
)
ROWS = [
    ["A1", "K1", "Completed", "2026-03-01", "$1,200.00", "10", "12", "9", "$30.00", None, "$15.00",
     'rep said "approved, pending"\r\nsecond line'],
    ["A2", " K2 ", "Pending ", "3/1/2026", " $90.00 ", " 5", "7.5", "NaN", "45", "valid ", None, "Rückruf ✓"],
    ["A3", "K3", None, "2026-02-30", "n/a", "1,200.5", "1e2", "", None, "OVERCHARGED", "0", "  padded  "],
]


def _csv_field(v):
    return "" if v is None else '"' + v.replace('"', '""') + '"'


def test_round_trip(spark, tmp_path):
    folder = tmp_path / "exports" / "team-9"
    folder.mkdir(parents=True)
    text = HEADER + "".join(",".join(_csv_field(v) for v in row) + "\n" for row in ROWS)
    (folder / "file.csv").write_bytes(text.encode("utf-8"))
    staged = read_export_csv(spark, str(tmp_path)).orderBy("row_num").collect()
    assert [r["row_num"] for r in staged] == [2, 3, 4]
    assert {r["source_file"] for r in staged} == {os.path.join("exports", "team-9", "file.csv")}
    cells = ["account_num", "overage_id", "status_type", "bill_cycle", "data_overage", "allowance",
             "billed_usage", "true_usage", "asking_cred", "category", "negotiated_cred", "notes"]
    for r, row in zip(staged, ROWS):
        assert [r[c] for c in cells] == [None if v == "" else v for v in row]
    typed = {r["overage_id"]: r for r in stage_typed(read_export_csv(spark, str(tmp_path))).collect()}
    assert typed["K1"]["malformed"] is False and typed["K1"]["allowance"] == 10.0
    assert typed[" K2 "]["malformed"] is True and typed[" K2 "]["true_usage"] is None
    assert typed["K3"]["malformed"] is True and typed["K3"]["bill_cycle"] is None
    assert typed["K3"]["billed_usage"] == 100.0


def _write(path, *rows):
    path.write_bytes((HEADER + "".join(",".join(_csv_field(v) for v in row) + "\n" for row in rows)).encode("utf-8"))


def _row(key, **changed):
    """A clean export row, made up for the test."""
    cells = dict(zip(HEADER.strip().split(","), [
        "A1", key, "Completed", "2026-03-01", "$30.00", "10", "12", "9", "$30.00", None, None, "two\nlines, \"quoted\""]))
    return list({**cells, **changed}.values())


def test_folder_of_files_loads_as_one_batch(spark, tmp_path):
    files = tmp_path / "in"
    files.mkdir()
    _write(files / "a.csv", _row("K1"), _row("K2"), _row(None), _row("K3", data_overage="n/a", category="OVERCHARGED"))
    _write(files / "b.csv", _row("K2"), _row("K4", notes=""))
    store = load.csv_load(spark, str(files), str(tmp_path / "out"))
    loaded = {r["overage_id"]: r for r in load.loaded_with_files(store).collect()}
    assert {k: r["source_file"] for k, r in loaded.items()} == {"K1": "a.csv", "K4": "b.csv"}
    assert loaded["K1"]["notes"] == 'two\nlines, "quoted"' and loaded["K4"]["notes"] is None
    assert str(loaded["K1"]["data_overage"]) == "30.00" and str(loaded["K1"]["negotiated_cred"]) == "0.00"
    assert store.read(load.OVERAGES).count() == store.read(load.CREDITS).count() == 2
    rejected = sorted((r["source_file"], r["overage_id"] or "", sorted(r["reasons"])) for r in store.read(load.QUARANTINE).collect())
    assert rejected == [
        ("a.csv", "", ["missing"]), ("a.csv", "K2", ["duplicate_key"]), ("a.csv", "K3", ["bad_category", "not_money"]),
        ("b.csv", "K2", ["duplicate_key"]),
    ]


def test_rows_of_one_file_are_dealt_out(spark, tmp_path):
    _write(tmp_path / "a.csv", *[_row(f"K{i}") for i in range(400)])
    rows = read_export_csv(spark, str(tmp_path), row_numbers=False)
    held = lambda df: [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert held(rows) == [400]
    assert sum(held(spread_rows(rows))) == 400 and max(held(spread_rows(rows))) < 200


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_file_names_are_relative_however_the_folder_is_given(spark, tmp_path, prefix):
    _write(tmp_path / "a.csv", _row("K1"))
    assert [r["source_file"] for r in read_export_csv(spark, f"{prefix}{tmp_path}").collect()] == ["a.csv"]


def test_strict_folder_load(spark, tmp_path):
    files = tmp_path / "in"
    files.mkdir()
    _write(files / "a.csv", _row("K1"))
    assert load.csv_load(spark, str(files), str(tmp_path / "clean"), strict=True).read(load.OVERAGES).count() == 1
    _write(files / "b.csv", _row("K2", allowance="ten"))
    with pytest.raises(load.RejectedRows):
        load.csv_load(spark, str(files), str(tmp_path / "refused"), strict=True)
    assert SnapshotStore(spark, str(tmp_path / "refused")).commits() == []


def _plain_whole_file_load(files):
    """Names and keys of accepted files, taking ``files`` (name, keys, sound) one by one."""
    stored, accepted = set(), []
    for name, keys, sound in files:
        if sound and len(set(keys)) == len(keys) and not stored & set(keys):
            stored |= set(keys)
            accepted.append(name)
    return accepted, stored


def test_files_load_whole_in_order_of_arrival(spark, tmp_path):
    """A chain of conflicts, where each second file is refused, and many files with few keys."""
    r = random.Random(2)
    files = [(f"chain-{i:02}.csv", [f"C{i}", f"C{i + 1}"], True) for i in range(9)]
    files += [(f"f{r.randrange(1000):03}-{i}.csv", [f"K{r.randrange(60)}" for _ in range(r.randint(1, 4))], r.random() < 0.8) for i in range(50)]
    folder = tmp_path / "in"
    folder.mkdir()
    for i, (name, keys, sound) in enumerate(files):
        _write(folder / name, *[_row(k) for k in keys[:-1]], _row(keys[-1], **({} if sound else {"allowance": "ten"})))
        os.utime(folder / name, (1_700_000_000 + i, 1_700_000_000 + i))
    accepted, stored = _plain_whole_file_load(files)
    store = load.whole_file_load(spark, str(folder), str(tmp_path / "out"))
    assert sorted(x["overage_id"] for x in store.read(load.OVERAGES).collect()) == sorted(stored)
    assert store.read(load.CREDITS).count() == len(stored)
    refused = {x["source_file"]: x["reasons"] for x in store.read(load.REFUSED_FILES).collect()}
    assert sorted(refused) == sorted(name for name, _, _ in files if name not in accepted)
    assert refused["chain-01.csv"] == ["stored_key"] and "chain-02.csv" in accepted
    assert all(("not_number" in refused[name]) != sound for name, _, sound in files if name in refused)
