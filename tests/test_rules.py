"""The audit rule on hand-written charges covering every edge: usage under,
at and over the allowance, stale stored labels, pending spellings, NULL
inputs, charges that are not a multiple of the rate and float error in the
ceiling. All rows are made up for the test."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from overage_audit.functions import rules
from overage_audit.functions.money import money_value
from overage_audit.functions.parse import date_value
from overage_audit.operators import classify, reports
from overage_audit.operators.quality import check_column_types
from overage_audit.schemas import CELL_COLUMNS, CREDITS_SCHEMA, OVERAGES_SCHEMA

# key, account, status, charge, allowance, billed GB, true GB, asked, stored label, obtained
EDGE = [
    ("E01", "A1", "Completed", "45.00", 10, 13, 8, "45.00", None, "45.00"),
    ("E02", "A1", "Completed", "30.00", 10, 12, 10, "30.00", None, "15.00"),
    ("E03", "A1", "Completed", "75.00", 10, 15, 11.5, "45.00", "VALID", "30.00"),
    ("E04", "A2", "Not Started", "45.00", 10, 13, 12.25, "0.00", None, "0.00"),
    ("E05", "A2", "Completed", "15.00", 10, 11, 14, "0.00", None, "0.00"),
    ("E06", "A3", "PENDING", "1200.00", 100, 180, 90, "1200.00", None, "0.00"),
    ("E07", "A3", "Pending ", "60.00", 20, 24, 21, "45.00", None, "10.00"),
    ("E08", "A3", None, "30.00", 5, 7, 4, "30.00", None, "30.00"),
    ("E09", "A4", "Completed", "30.00", 10, 12, None, "30.00", "INVALID", "5.00"),
    ("E10", "A4", "Completed", "20.00", 10, 12, 11.5, "0.00", None, "0.00"),
    ("E11", "A5", "Completed", "60.00", 10, 14, 12, "60.00", None, "20.00"),
    ("E12", "A5", "Completed", "45.00", 10, 13, 7.5, "20.00", None, "20.00"),
    ("E13", "A5", "Completed", "45.00", 10, 13, 9.5, "20.00", None, "10.00"),
    ("E14", "A6", "Completed", "30.00", 1.2, 3.2, 2.2, "15.00", None, "0.00"),
    ("E15", "A6", "Completed", "0.00", 10, 10, 9, "0.00", None, "0.00"),
    ("E16", "A7", "Completed", None, 10, 12, 9, None, None, "0.00"),
    ("E17", "A7", "Completed", None, 10, 12, 12, None, None, "0.00"),
]

# key: billed_gb, true_gb, usage label, claim true_gb, claim label, charge difference
EXPECTED = {
    "E01": (3, 0, "INVALID", 0, "INVALID", D("45.00")),
    "E02": (2, 0, "INVALID", 0, "INVALID", D("30.00")),
    "E03": (5, 2, "OVERCHARGE", 2, "OVERCHARGE", D("45.00")),
    "E04": (3, 3, "VALID", 3, "VALID", D("0.00")),
    "E05": (1, 4, "VALID", 4, "VALID", D("-45.00")),
    "E06": (80, 0, "INVALID", 0, "INVALID", D("1200.00")),
    "E07": (4, 1, "OVERCHARGE", 1, "OVERCHARGE", D("45.00")),
    "E08": (2, 0, "INVALID", 0, "INVALID", D("30.00")),
    "E09": (2, None, None, 0, None, None),
    "E10": (2, 2, "VALID", 2, "VALID", D("-10.00")),
    "E11": (4, 2, "OVERCHARGE", 0, None, D("30.00")),
    "E12": (3, 0, "INVALID", -2, None, D("45.00")),
    "E13": (3, 0, "INVALID", 0, "INVALID", D("45.00")),
    "E14": (2, 2, "VALID", 2, "VALID", D("0.00")),
    "E15": (0, 0, "INVALID", 0, "INVALID", D("0.00")),
    "E16": (None, 0, "INVALID", -1, None, None),
    "E17": (None, 2, None, 2, None, None),
}


def _money(x):
    return None if x is None else D(x)


@pytest.fixture(scope="module")
def edge(spark):
    charges = spark.createDataFrame(
        [(k, a, None, _money(c), float(al), float(b), None if t is None else float(t))
         for k, a, _, c, al, b, t, _, _, _ in EDGE],
        OVERAGES_SCHEMA,
    )
    credits = spark.createDataFrame(
        [(k, s, _money(ask), cat, _money(got), None) for k, _, s, _, _, _, _, ask, cat, got in EDGE],
        CREDITS_SCHEMA,
    )
    return charges, credits


def test_measures_labels_and_difference(edge):
    charges, credits = edge
    m = {r["overage_id"]: r for r in classify.with_measures(charges).collect()}
    claim = {r["overage_id"]: r for r in classify.claim_measures(charges, credits).collect()}
    by_claim = {r["overage_id"]: r["category"] for r in classify.classify_charges(charges, credits, "claim").collect()}
    for key, (billed, gb, usage, claim_gb, claim_label, diff) in EXPECTED.items():
        assert m[key]["billed_gb"] == billed, key
        assert m[key]["true_gb"] == gb, key
        assert m[key]["usage_category"] == usage, key
        assert m[key]["charge_difference"] == diff, key
        assert claim[key]["true_gb"] == claim_gb, key
        assert by_claim[key] == claim_label, key


def test_write_back_overwrites_even_with_null_and_is_idempotent(edge):
    charges, credits = edge
    once = classify.write_back_category(charges, credits)
    twice = classify.write_back_category(charges, once)
    got = {r["overage_id"]: r["category"] for r in once.collect()}
    assert got["E03"] == "OVERCHARGE"
    assert got["E09"] is None
    assert sorted(once.collect()) == sorted(twice.collect())
    # Only the category changes.
    before = {r["overage_id"]: r for r in credits.collect()}
    for r in once.collect():
        assert r.asDict() | {"category": None} == before[r["overage_id"]].asDict() | {"category": None}


def test_reports_after_write_back(edge):
    charges, credits = edge
    counts = {r["category"]: r["category_count"] for r in reports.category_counts(charges, credits).collect()}
    assert counts == {"INVALID": 8, "OVERCHARGE": 3, "VALID": 4, None: 2}
    claim_counts = {r["category"]: r["category_count"] for r in reports.claim_category_counts(charges, credits).collect()}
    assert claim_counts == {"INVALID": 6, "OVERCHARGE": 2, "VALID": 4, None: 0}
    labelled = classify.write_back_category(charges, credits)
    rates = {r["category"]: tuple(r)[1:] for r in reports.success_rate_by_category(charges, labelled).collect()}
    assert rates == {
        "INVALID": (D("165.00"), D("90.00"), "54.55%"),
        "OVERCHARGE": (D("135.00"), D("50.00"), "37.04%"),
        "VALID": (D("110.00"), D("0.00"), "0.00%"),
        None: (D("30.00"), D("5.00"), "16.67%"),
    }
    overall = reports.success_rate_overall(charges, labelled).collect()
    assert [tuple(r) for r in overall] == [(D("440.00"), D("145.00"), "32.95%")]


def test_empty_and_zero_denominators(edge):
    charges, credits = edge
    only_pending = credits.where(F.col("overage_id") == "E06")
    assert reports.success_rate_by_category(charges, only_pending).count() == 0
    assert [tuple(r) for r in reports.success_rate_overall(charges, only_pending).collect()] == [(None, None, "%")]
    zero = credits.where(F.col("overage_id") == "E15")
    assert [tuple(r)[2] for r in reports.success_rate_overall(charges, zero).collect()] == ["%"]
    summary = reports.recovery_summary(charges, only_pending).collect()
    assert [(r["category"], r["is_total"], r["success_rate"]) for r in summary] == [(None, True, "%")]


def test_charge_without_dispute_is_absent(edge, spark):
    charges, credits = edge
    extra = spark.createDataFrame([("X01", "A9", None, D("90.00"), 1.0, 3.0, 2.0)], OVERAGES_SCHEMA)
    listing = classify.classify_charges(charges.unionByName(extra), credits)
    assert "X01" not in {r["overage_id"] for r in listing.collect()}
    unclaimed = reports.unclaimed_disputable_charges(charges.unionByName(extra), credits).collect()
    assert {(r["overage_id"], r["has_claim"]) for r in unclaimed} >= {("X01", False)}


def test_listing_orders(edge):
    charges, credits = edge
    asc = [(r["category"], r["overage_id"]) for r in classify.sort_category_asc(
        classify.classify_charges(charges, credits)).collect()]
    assert asc[:2] == [(None, "E09"), (None, "E17")]
    assert asc == sorted(asc, key=lambda x: (x[0] is not None, x[0] or "", x[1]))
    desc = [r["category"] for r in classify.sort_category_desc(classify.flag_invalid(charges, credits)).collect()]
    assert desc == sorted(desc, key=lambda c: c is None)


def test_worklist_order_and_rank(edge):
    charges, credits = edge
    rows = reports.recovery_worklist(charges, credits, k=5).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    assert [r["overage_id"] for r in rows] == ["E06", "E01", "E12", "E13", "E02"]


def test_display_spelling(edge):
    charges, credits = edge
    shown = classify.display_labels(reports.category_counts(charges, credits))
    assert {r["category"] for r in shown.collect()} == {"INVALID", "OVERCHARGED", "VALID", None}


def test_one_absurd_usage_leaves_other_labels(spark):
    """A usage of 1e30 GB fits a double but no dollar amount."""
    rows = [("a", 1.0, 1e30, "15.00"), ("b", 1.0, 1e10, "15.00"), ("c", 1.0, 2.0, "15.00")]
    df = spark.createDataFrame(rows, "k string, allowance double, true_usage double, billed string").withColumn(
        "billed", F.col("billed").cast("decimal(10,2)"))
    charge = rules.true_charge(rules.true_gb(F.col("allowance"), F.col("true_usage")))
    got = {r.k: (r.label, r.difference) for r in df.select(
        "k", rules.usage_label(F.col("allowance"), F.col("true_usage"), F.col("billed")).alias("label"),
        rules.charge_difference(F.col("billed"), charge).alias("difference")).collect()}
    assert got["c"] == ("VALID", 0)
    assert got["a"][1] is None and got["b"][1] is None


def test_cells_may_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("15\n", "2026-03-01\n", "7\n"), ("15", "2026-03-01", "7")], "m string, d string, n string")
    got = df.select(money_value(F.col("m")), date_value(F.col("d"))).collect()
    assert tuple(got[0]) == (None, None) and None not in tuple(got[1])



def test_cells_of_spaces_break_no_rule(spark):
    """Only the key may not be blank. Rows made up for the test."""
    blank = {c: " " * (600 if c == "notes" else 60) for c in CELL_COLUMNS if c != "overage_id"}
    rows = spark.createDataFrame([
        Row(source_file="f", row_num=2, overage_id="K1", **blank),
        Row(source_file="f", row_num=3, overage_id=" " * 11, **blank),
        Row(source_file="f", row_num=4, overage_id="", **{**blank, "status_type": "x" + " " * 50}),
    ])
    found = sorted((r["row_num"], r["column_name"], r["reason"]) for r in check_column_types(rows).collect())
    assert found == [(3, "overage_id", "too_long"), (4, "overage_id", "missing"), (4, "status_type", "too_long")]


@pytest.mark.parametrize("text, value", [
    ("2026-03-01", "2026-03-01"), ("3/1/2026", "2026-03-01"), ("03/01/2026", "2026-03-01"), ("12/31/0001", "0001-12-31"),
    ("2024-02-29", "2024-02-29"), *((bad, None) for bad in (
        "2026-02-29", "2/30/2026", "13/1/2026", "0/1/2026", "2026-3-1", "2026-03", "3/1/26", "3/2026", "0000-01-01", "1/1/0000",
        " 2026-03-01", "2026-03-01 ", "2026-03-01\n", "2026-03-01T00:00", "1/2/2026/3", "TBD", "", None))])
def test_dates(spark, text, value):
    got = spark.createDataFrame([(text,)], "c string").select(date_value(F.col("c")).cast("string")).first()[0]
    assert got == value
