"""Approximate answers stay within their error bounds against exact,
brute-force answers, and the recovery model ranks held-out outcomes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from overage_audit.operators import approx, model
from overage_audit.operators.classify import labelled
from overage_audit.sources import tables

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(request, spark):
    folder = data_dir(request.param)
    return tables.charges(spark, folder), tables.claims(spark, folder)


def test_distinct_accounts(inputs):
    charges, claims = inputs
    exact = {r[0]: r[1] for r in labelled(charges, claims).groupBy("usage_category").agg(
        F.count_distinct("account_num")).collect()}
    got = {r[0]: r[1] for r in approx.approx_distinct_accounts_by_category(charges, claims).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), (k, got[k], n)


def test_quantile_ranks(inputs):
    charges, claims = inputs
    rows = labelled(charges, claims).where(F.col("charge_difference").isNotNull())
    values: dict = {}
    for r in rows.select("usage_category", "charge_difference").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r["category"]: r for r in approx.approx_charge_difference_quantiles(charges, claims).collect()}
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[k][col]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (k, col, v)


def test_top_overcharged_accounts(inputs):
    charges, claims = inputs
    d = F.col("charge_difference")
    exact = (
        labelled(charges, claims)
        .where(F.col("usage_category").isin("INVALID", "OVERCHARGE") & F.col("account_num").isNotNull())
        .groupBy("account_num")
        .agg(F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).alias("t"))
    )
    t = {r[0]: r[1] for r in exact.collect()}
    g = sum(t.values())
    t20 = sorted(t.values(), reverse=True)[min(19, len(t) - 1)]
    got = approx.top_overcharged_accounts(charges, claims).collect()
    assert len(got) == min(20, len(t))
    for r in got:
        assert t[r["account_num"]] >= t20 - g / 100
        assert abs(r["overbilled"] - t[r["account_num"]]) <= g / 100


def test_recovery_model(spark):
    folder = data_dir("sf0.01")
    feats = model.features(tables.charges(spark, folder), tables.claims(spark, folder))
    fitted = model.train(feats)
    assert fitted.holdout_auc >= 0.70
    scores = model.score_open(fitted.model, feats)
    open_rows = feats.where(F.col("status").isin(*model.OPEN_STATUSES)).count()
    assert scores.count() == open_rows
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0


def test_priority_queue_orders_by_expected_recovery(spark):
    from overage_audit import jobs

    rows = jobs.dispute_priority_queue(spark, data_dir("odd")).collect()
    assert rows
    for r in rows:
        assert r["overbilled"] >= 0
        assert abs(r["expected_recovery"] - r["score"] * float(r["overbilled"])) < 1e-9
    keys = [(-r["expected_recovery"], r["overage_id"]) for r in rows]
    assert keys == sorted(keys)
