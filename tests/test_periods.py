"""Summaries of bill cycles answer every span within their error bounds, and
earlier cycles are never read again."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from overage_audit.operators.classify import with_measures
from overage_audit.plans import periods
from overage_audit.sources import tables

from .conftest import data_dir


def test_every_span(spark, tmp_path):
    charges = tables.charges(spark, data_dir("sf0.01"))
    early, late = (charges.where(f"bill_cycle {sign} DATE '2025-09-01' OR bill_cycle IS NULL") for sign in ("<", ">="))
    periods.add_cycles(spark, early, str(tmp_path))
    # Earlier charges changed beyond recognition: they must not matter any more.
    spoiled = early.withColumn("data_overage", F.lit(99999).cast("decimal(10,2)"))
    got = periods.overbilling_by_period(spark, spoiled.unionByName(late), str(tmp_path)).collect()
    again = periods.overbilling_by_period(spark, charges, str(tmp_path)).collect()
    # Merged quantiles vary from run to run, within their bounds.
    assert sorted(tuple(r)[:5] for r in got) == sorted(tuple(r)[:5] for r in again)

    rows = with_measures(charges).where("bill_cycle IS NOT NULL AND charge_difference > 0").select(
        "bill_cycle", "account_num", "charge_difference").collect()
    cycles = sorted({r[0] for r in rows})
    assert sorted((r.from_cycle, r.to_cycle) for r in got) == [(a, b) for a in cycles for b in cycles if a <= b]
    for r in got:
        span = [x for x in rows if r.from_cycle <= x.bill_cycle <= r.to_cycle]
        amounts, accounts = sorted(x.charge_difference for x in span), len({x.account_num for x in span} - {None})
        assert (r.charges, r.overbilled) == (len(span), sum(amounts))
        assert abs(r.accounts - accounts) <= max(2, 0.05 * accounts)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            slack = 0.01 * len(span) + 1
            assert bisect_left(amounts, value) + 1 <= q * len(span) + slack
            assert bisect_right(amounts, value) >= q * len(span) - slack and value in amounts
