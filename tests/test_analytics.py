"""Approximate order metrics, order-value quantiles and the trust score."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerwise.operators import analytics
from ledgerwise.plans import jobs
from tests.conftest import data_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


@SCALES
def test_approx_order_metrics_close_to_exact(spark, scale):
    sf001 = data_dir(scale)
    exact = {r["businessid"]: r for r in jobs.order_metrics(spark, sf001).collect()}
    approx = {r["businessid"]: r for r in jobs.approx_order_metrics(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    within5 = 0
    for bid, e in exact.items():
        a = approx[bid]
        for c in ("reattempt_orderitems", "return_orderitems", "attempted_orderitems"):
            assert a[c] == e[c]
        assert math.isclose(a["order_value"] or 0, e["order_value"] or 0, rel_tol=1e-9, abs_tol=1e-6)
        if e["order_dates"] == 0:
            assert a["order_dates"] == 0
        else:
            err = abs(a["order_dates"] - e["order_dates"]) / e["order_dates"]
            assert err <= 0.15
            within5 += err <= 0.05
    assert within5 >= 0.95 * sum(1 for e in exact.values() if e["order_dates"])


@SCALES
def test_quantiles_follow_rank_rule(spark, scale):
    sf001 = data_dir(scale)
    profile = jobs.exclude_test_accounts(spark, sf001)
    q = {r["businesstype"]: r for r in analytics.order_value_quantiles(profile).collect()}
    stores = (
        profile.where(F.col("order_value").isNotNull())
        .select("bid", "businesstype", "order_value").distinct().collect()
    )
    groups: dict = {}
    for r in stores:
        groups.setdefault(r["businesstype"], []).append(r["order_value"])
    assert q.keys() == groups.keys()
    for t, values in groups.items():
        values.sort()
        n = len(values)
        assert q[t]["stores"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[t][col]
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - p * n) for r in ranks) <= max(0.01 * n, 1)


@SCALES
def test_trust_score_bounds(spark, scale):
    sf001 = data_dir(scale)
    scores = jobs.store_trust_score(spark, sf001)
    spine = jobs.customer_spine(spark, sf001)
    assert scores.count() == spine.count() == scores.select("bid").distinct().count()
    bad = scores.where((F.col("trust_score") < 0) | (F.col("trust_score") > 100)).count()
    assert bad == 0
    held = scores.join(jobs.delivery_stop_list(spark, sf001), "bid", "left_semi")
    assert held.where(F.col("trust_score") > 95).count() == 0
    bands = {r["trust_band"] for r in scores.select("trust_band").distinct().collect()}
    assert bands == {"high", "medium", "low", "new"}
