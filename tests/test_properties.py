"""Properties of the audit rule against a brute-force Python statement of
it, on generated inputs (made up for the test), plus invariants of the
reports on the test tables."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from overage_audit.config import RATE
from overage_audit.functions.money import money_value, rate_text
from overage_audit.operators import accounts, classify, reports
from overage_audit.schemas import OVERAGES_SCHEMA
from overage_audit.sources import tables

from .conftest import data_dir

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def brute_label(overage, allowance, usage):
    billed = None if overage is None else math.ceil(overage / RATE)
    if allowance is None or usage is None:
        gb = None
    elif usage <= allowance:
        gb = 0
    else:
        gb = math.ceil(usage - allowance)
    charge = None if gb is None else gb * RATE

    def holds(op, a, b):
        return a is not None and b is not None and op(a, b)

    if holds(lambda a, b: a >= b, allowance, usage) and holds(lambda a, b: a == b, charge, 0):
        return "INVALID"
    if holds(lambda a, b: a < b, gb, billed) and holds(lambda a, b: a > b, charge, 0):
        return "OVERCHARGE"
    if holds(lambda a, b: a >= b, gb, billed) and holds(lambda a, b: a >= b, charge, overage):
        return "VALID"
    return None


tenths = st.one_of(st.none(), st.integers(0, 2000).map(lambda n: n / 10))
money = st.one_of(st.none(), st.integers(0, 200_000).map(lambda c: Decimal(c).scaleb(-2)))
charge_rows = st.lists(st.tuples(money, tenths, tenths, tenths), min_size=1, max_size=300)


@SETTINGS
@given(rows=charge_rows)
def test_usage_label_matches_brute_force(spark, rows):
    data = [(f"K{i}", "A", None, o, a, b, u) for i, (o, a, b, u) in enumerate(rows)]
    df = classify.with_measures(spark.createDataFrame(data, OVERAGES_SCHEMA))
    got = {r["overage_id"]: r["usage_category"] for r in df.collect()}
    for i, (o, a, _, u) in enumerate(rows):
        assert got[f"K{i}"] == brute_label(o, a, u), (o, a, u)


def brute_rate(credits, charges):
    if credits is None or charges is None or charges == 0:
        return "%"
    q = Fraction(credits) * 100 / Fraction(charges)
    h = math.floor(abs(q) * 100 + Fraction(1, 2))
    sign = "-" if q < 0 and h > 0 else ""
    return f"{sign}{h // 100}.{h % 100:02d}%"


@SETTINGS
@given(pairs=st.lists(st.tuples(money, money), min_size=1, max_size=200))
def test_rate_text_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "c decimal(20,2), b decimal(20,2)")
    got = [r[0] for r in df.select(rate_text(F.col("c"), F.col("b"))).collect()]
    assert got == [brute_rate(c, b) for c, b in pairs]


def brute_money(text):
    if text is None:
        return None
    core = text.replace("$", "").replace(",", "").strip(" ")
    if not re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", core):
        return None
    v = Decimal(core).quantize(Decimal("0.0001"), ROUND_HALF_UP).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return v if abs(v) < Decimal("100000000") else None


money_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789$,.- ()USDna", max_size=14),
    st.decimals(min_value=-10**9, max_value=10**9, places=5, allow_nan=False).map(lambda d: f"${d:,}"),
)


@SETTINGS
@given(cells=st.lists(money_text, min_size=1, max_size=200))
def test_money_parse_matches_decimal(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "x string")
    got = [r[0] for r in df.select(money_value(F.col("x"))).collect()]
    assert got == [brute_money(c) for c in cells]


def test_report_invariants(spark):
    folder = data_dir("sf0.01")
    charges, claims = tables.charges(spark, folder), tables.claims(spark, folder)
    joined = classify.join_credits(charges, claims).count()
    counts = reports.category_counts(charges, claims).collect()
    assert sum(r["category_count"] for r in counts) == joined
    share = reports.category_share(charges, claims).collect()
    assert abs(sum(r["count_pct"] for r in share) - 100.0) < 1e-9
    summary = reports.recovery_summary(charges, claims).collect()
    labels = [r for r in summary if not r["is_total"]]
    total = [r for r in summary if r["is_total"]][0]
    assert sum(r["overages"] for r in labels if r["overages"] is not None) == total["overages"]
    assert sum(r["credits"] for r in labels if r["credits"] is not None) == total["credits"]
    overall = reports.success_rate_overall(charges, claims).collect()[0]
    assert (overall[0], overall[1], overall[2]) == (total["overages"], total["credits"], total["success_rate"])


def test_repartitioning_changes_nothing(spark):
    folder = data_dir("odd")
    charges, claims = tables.charges(spark, folder), tables.claims(spark, folder)
    a = sorted(map(tuple, accounts.account_recovery_summary(charges, claims).collect()), key=repr)
    b = sorted(map(tuple, accounts.account_recovery_summary(
        charges.repartition(13, "account_num"), claims.repartition(7)).collect()), key=repr)
    assert a == b


def test_complete_inputs_always_labelled(spark):
    folder = data_dir("sf0.01")
    m = classify.with_measures(tables.charges(spark, folder))
    complete = m.where(F.col("data_overage").isNotNull() & F.col("allowance").isNotNull()
                       & F.col("true_usage").isNotNull())
    assert complete.where(F.col("usage_category").isNull()).count() == 0
