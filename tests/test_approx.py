"""One-pass sketches stay within their stated error of the exact answers."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from coinscope.jobs import JOBS
from coinscope.operators.cleaning import valid_price_lines
from coinscope.plans.prices import prices, raw_prices


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def base(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("table copy not present")
    return path


def _within(approx, exact):
    if exact <= 10:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


def test_daily_active_coins(spark, base):
    exact = (
        valid_price_lines(raw_prices(spark, base))
        .groupBy("date")
        .agg(F.count_distinct("coin_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    got = JOBS["approx_daily_active_coins"](spark, base).join(exact, "date", "full").collect()
    assert got
    for r in got:
        assert r.rows == r.n
        assert _within(r.active_coins, r.exact), r


def test_monthly_active_files(spark, base):
    exact = (
        valid_price_lines(raw_prices(spark, base))
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.count_distinct("source_file").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    got = JOBS["approx_monthly_active_files"](spark, base).join(exact, "month", "full").collect()
    for r in got:
        assert r.lines == r.n
        assert _within(r.files, r.exact), r


def test_monthly_close_quantiles(spark, base):
    closes = defaultdict(list)
    for r in prices(spark, base).select("coin_id", F.trunc("date", "month").alias("month"), "close").collect():
        closes[(r.coin_id, r.month)].append(r.close)
    rows = JOBS["approx_monthly_close_quantiles"](spark, base).collect()
    assert len(rows) == len(closes)
    for r in rows:
        values = sorted(closes[(r.coin_id, r.month)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (r, q)
            assert min(abs(p - target) for p in positions) <= max(1, 0.01 * n), (r, q)
