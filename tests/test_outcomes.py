"""Dispute outcome reports against values worked out by hand. All rows are
made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from overage_audit.operators import accounts, outcomes

UPDATES = ("update_id bigint, overage_id string, updated_at timestamp, received_at timestamp, status_type string,"
           " negotiated_cred decimal(10,2), note string")
CLAIMS = ("overage_id string, status_type string, asking_cred decimal(10,2), category string,"
          " negotiated_cred decimal(10,2), notes string")
CHARGES = ("overage_id string, account_num string, bill_cycle date, data_overage decimal(10,2), allowance double,"
           " billed_usage double, true_usage double")


def _change(number, key, day, status, credit=None, received=None):
    at = dt.datetime(2026, *day, 12)
    return (number, key, at, dt.datetime(2026, *received, 12) if received else at, status, credit and D(credit), None)


def test_a_reopened_dispute_begins_a_new_attempt(spark):
    rows = [
        _change(1, "K1", (1, 1), None), _change(2, "K1", (1, 2), "Completed ", "5"), _change(3, "K1", (1, 3), None, "6"),
        _change(4, "K1", (1, 4), "denied"), _change(5, "K1", (1, 5), "Pending"), _change(5, "K1", (1, 5), "Pending"),
    ]
    got = outcomes.negotiation_attempts(spark.createDataFrame(rows[::-1], UPDATES)).orderBy("attempt").collect()
    assert [(r["attempt"], r["changes"], r["outcome"], r["credit"]) for r in got] == [(1, 4, "DENIED", D(6)), (2, 1, None, None)]


def test_words_count_once_a_dispute(spark):
    rows = [("K1", "Completed", None, None, D(5), "Roaming, ROAMING 10GB"), ("K2", "denied ", None, None, None, "roaming"),
            ("K3", "Completed", None, None, D(1), None), ("K4", "Pending", None, None, D(1), "ignored")]
    got = {r["word"]: tuple(r)[1:] for r in outcomes.note_word_outcomes(spark.createDataFrame(rows, CLAIMS)).collect()}
    assert got == {"roaming": (2, 1, 0.5, 1.0), "10gb": (1, 1, 1.0, 0.5)}
    only = outcomes.note_word_outcomes(spark.createDataFrame(rows[1:2], CLAIMS)).collect()
    assert [tuple(r) for r in only] == [("roaming", 1, 0, 0.0, None)]
    assert outcomes.note_word_outcomes(spark.createDataFrame([], CLAIMS)).count() == 0


def test_each_credit_gets_its_finding(spark):
    claims = spark.createDataFrame(
        [(k, None, None, None, c and D(c), None) for k, c in
         [("even", "10"), ("less", "10"), ("more", None), ("none", "10"), ("nothing", "0")]], CLAIMS)
    lines = [(1, "even", "15"), (2, "even", "-5"), (3, "less", None), (4, "more", "1"), (5, "who", "2"), (6, None, "3"), (7, None, "4")]
    postings = spark.createDataFrame(
        [(i, k, dt.date(2026, 1, i), a and D(a)) for i, k, a in lines],
        "posting_id bigint, overage_id string, invoice_date date, amount decimal(10,2)")
    got = {r["overage_id"]: (r["postings"], r["difference"], r["finding"])
           for r in outcomes.posted_credit_reconciliation(claims, postings).collect()}
    assert got == {
        "even": (2, D(0), "matched"), "less": (1, D(-10), "short"), "more": (1, D(1), "over"), "none": (0, D(-10), "not_posted"),
        "who": (1, D(2), "no_dispute"), None: (2, D(7), "no_dispute"),
    }


def test_month_ends_know_only_what_had_arrived(spark):
    # K1 is settled in January but heard of in March; K2's charge starts in February.
    charges = spark.createDataFrame(
        [("K1", "A", None, D(30), 10.0, 12.0, 9.0), ("K2", "A", dt.date(2026, 2, 1), D(15), 10.0, 11.0, 9.0)], CHARGES)
    claims = spark.createDataFrame(
        [("K1", "Pending", None, None, None, None), ("K2", "Completed", None, None, D(15), None)], CLAIMS)
    updates = spark.createDataFrame(
        [_change(1, "K1", (1, 5), "Completed", "15", received=(3, 1)), _change(2, "other", (1, 5), "Completed"),
         _change(3, "K2", (4, 2), "pending")], UPDATES)
    got = outcomes.recovery_by_month_end(charges, claims, updates).orderBy("month_end").collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2026, 2, 28), "INVALID", D(15), D(15), "100.00%"),
        (dt.date(2026, 3, 31), "INVALID", D(45), D(30), "66.67%"),
        (dt.date(2026, 4, 30), "INVALID", D(30), D(15), "50.00%"),
    ]
    assert outcomes.recovery_by_month_end(charges, claims, updates.limit(0)).count() == 0


def test_two_bill_cycles_in_a_month_count_once(spark):
    # Made-up charges without usage, so all dollars are overbilled: A in three
    # months, one of them with two cycles; B in two months with three cycles.
    rows = [("A", "2026-01-01"), ("A", "2026-02-01"), ("A", "2026-02-15"), ("A", "2026-03-01"),
            ("B", "2026-01-01"), ("B", "2026-02-01"), ("B", "2026-02-15")]
    charges = spark.createDataFrame(rows, "account_num string, cycle string").selectExpr(
        "uuid() AS overage_id", "account_num", "date(cycle) AS bill_cycle", "15.00BD AS data_overage",
        "5D AS allowance", "6D AS billed_usage", "1D AS true_usage")
    (row,) = accounts.repeat_offender_accounts(charges).collect()
    assert (row.account_num, row.run_length, str(row.run_start), str(row.run_end)) == ("A", 3, "2026-01-01", "2026-03-01")
    assert row.overbilled_in_run == 60
