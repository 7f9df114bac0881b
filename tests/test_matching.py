"""Typos, the time disputes take and matched credits on rows made up here, with
results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from overage_audit.operators import matching, trends
from overage_audit.schemas import CREDITS_SCHEMA, EXPORT_SCHEMA, OVERAGES_SCHEMA, UPDATES_SCHEMA

DAY = dt.date(2026, 3, 1)


def at(day: float) -> dt.datetime:
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def change(i, key, day, status=None, credit=None):
    return i, key, at(day), at(day), status, None if credit is None else D(credit), None


def one_typo(a: str, b: str) -> bool:
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    cuts = lambda s: {(i, s[:i] + s[i + 1:]) for i in range(len(s))}
    return b in swaps or a in {c for _, c in cuts(b)} or b in {c for _, c in cuts(a)} or bool(len(a) == len(b) and cuts(a) & cuts(b))


def test_all_keys_one_typo_away(spark):
    r = random.Random(8)
    word = lambda: "".join(r.choices("AB1é", k=r.randint(1, 6)))
    stored = sorted({word() for _ in range(150)})
    typed = sorted({r.choice([word().lower(), f" {word()} ", word()]) for _ in range(150)} | {"", "  ", "X" * 700})
    charges = spark.createDataFrame([(k, "A", DAY, None, None, None, None) for k in stored], OVERAGES_SCHEMA)
    updates = spark.createDataFrame([change(i, k, 1) for i, k in enumerate(typed * 2)], UPDATES_SCHEMA)
    cells = lambda key, account, cycle: ("f", 2, at(0), account, key, None, cycle, *[None] * 8)
    export = spark.createDataFrame([
        cells("ABé", "B", "2026-03-01"), cells("ABé", "A", "2026-03"), cells("Z", "A", "3/1/2026"), cells(None, "A", "3/1/2026")], EXPORT_SCHEMA)
    got = sorted(map(tuple, matching.mistyped_keys(export, updates, charges).collect()))
    want = []
    for source, keys in (("export", ["Z"]), ("feed", typed)):
        for k in set(keys) - set(stored):
            core = k.strip(" ").upper()
            for s in stored:
                if core == s.upper() or one_typo(core, s.upper()):
                    want.append((source, k, s, int(core != s.upper())))
    assert got == sorted(want) and {w[3] for w in want} == {0, 1}


def test_curve_worked_by_hand(spark):
    """Five disputes of one label: done after 2, 2 and 5 days; one open since day 7, one since day 3."""
    keys = ["A", "B", "C", "D", "E"]
    charges = spark.createDataFrame([(k, "x", DAY, D(30), 10.0, 12.0, 9.0) for k in keys], OVERAGES_SCHEMA)
    credits = spark.createDataFrame([(k, None, None, None, None, None) for k in keys], CREDITS_SCHEMA)
    feed = [change(1, "A", 0), change(2, "A", 2.9, "completed "), change(3, "B", 1, "Pending"), change(4, "B", 3, "COMPLETED"),
            change(5, "C", 0), change(6, "C", 5, "Completed"), change(6, "C", 5, "Completed"), change(7, "D", 3), change(8, "E", 7, "Denied"),
            change(9, "unknown", 10)]
    rows = trends.dispute_time_curve(charges, credits, spark.createDataFrame(feed, UPDATES_SCHEMA)).collect()
    # E leaves after 3 days and D after 7, so 5 are at risk on day 2 and 2 on day 5.
    assert [tuple(r)[:4] for r in sorted(rows)] == [("INVALID", 2, 5, 2), ("INVALID", 5, 2, 1)]
    assert [r.not_completed for r in sorted(rows)] == pytest.approx([0.6, 0.3])


def test_postings_pay_attempts_in_order(spark):
    feed = [change(1, "A", 0, "Completed", 30), change(2, "A", 1, "Pending"), change(3, "A", 2, "Completed", 50),
            change(4, "B", 0, "Denied", 10), change(5, "C", 0, "Completed")]
    date = lambda d: dt.date(2026, 5, d)
    posted = [(1, "A", date(1), D(35)), (2, "A", date(3), D(-10)), (3, "A", date(5), D(20)), (4, "B", date(1), D(25)), (5, "B", date(2), None),
              (6, "D", date(1), D(-5)), (7, None, date(1), D(7)), (8, None, date(2), None)]
    postings = spark.createDataFrame(posted, "posting_id long, overage_id string, invoice_date date, amount decimal(10,2)")
    got = {(r.overage_id, r.attempt): (r.gained, r.received, r.received_on)
           for r in matching.attempt_credits_received(spark.createDataFrame(feed, UPDATES_SCHEMA), postings).collect()}
    assert got == {
        # 25 dollars are left on day 3, so 30 are there for good from day 5 on, but never 50.
        ("A", 1): (30, 30, date(5)), ("A", 2): (20, 15, None),
        ("B", 1): (10, 10, date(1)), ("B", None): (0, 15, None), ("C", 1): (0, 0, None), ("D", None): (0, -5, None), (None, None): (0, 7, None)}


def test_onset_of_a_clean_step(spark):
    month = lambda m: dt.date(2026, m, 1)
    rows = [(f"S{m}", "step", month(m), None, 5.0, 10.0 + (3 if m >= 5 else 0), 10.0) for m in range(1, 10)]
    rows += [(f"F{m}", "flat", month(m), None, 5.0, 12.0, 10.0) for m in range(1, 10)] + [("O", "once", DAY, None, 5.0, 12.0, 10.0)]
    rows += [("N1", None, DAY, None, 5.0, 12.0, 10.0), ("N2", "step", None, None, 5.0, 99.0, 10.0)]
    got = trends.over_reporting_onset(spark.createDataFrame(rows, OVERAGES_SCHEMA)).collect()
    assert [(r.account_num, r.onset) for r in got] == [("step", month(5))]
    assert (got[0].gap_before, got[0].gap_after, got[0].explained) == pytest.approx((0, 3, 1))
