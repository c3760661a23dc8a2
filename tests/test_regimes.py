"""Market regimes: the laws every valid clustering satisfies, and planted regimes."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinscope.functions.regimes import REGIME_NAMES
from coinscope.operators.kmeans import fit_regimes, fixed_start_rounds
from coinscope.operators.regimes import assign_regimes, fixed_start_regimes, regime_centroids, regime_profile
from coinscope.plans import regimes as plans


def _check_laws(rows, k=4, slack=1e-9):
    by_coin = defaultdict(list)
    for r in rows:
        by_coin[r.coin_id].append(r)
    for coin, pts in by_coin.items():
        clusters = sorted({p.cluster for p in pts})
        distinct = {(p.avg_close, p.interest) for p in pts}
        assert 1 <= len(clusters) <= min(k, len(distinct)), coin
        assert clusters == list(range(len(clusters))), coin
        means = {}
        for c in clusters:
            members = np.array([(p.avg_close, p.interest) for p in pts if p.cluster == c])
            means[c] = members.mean(axis=0)
        order = sorted(clusters, key=lambda c: (means[c][0], means[c][1]))
        assert order == clusters, coin
        for p in pts:
            x = np.array([p.avg_close, p.interest])
            own = ((x - means[p.cluster]) ** 2).sum()
            for c in clusters:
                other = ((x - means[c]) ** 2).sum()
                assert own <= other * (1 + slack) + 1e-12, (coin, p)
            if len(clusters) == k:
                assert p.regime == REGIME_NAMES[p.cluster]
            else:
                assert p.regime is None


def test_market_regimes_laws(spark, sf_mid):
    rows = plans.market_regimes(spark, sf_mid).collect()
    features = plans.feature_vectors(spark, sf_mid).count()
    assert len(rows) == features
    _check_laws(rows)


def test_month_start_regimes_laws(spark, sf_mid):
    _check_laws(plans.month_start_regimes(spark, sf_mid).collect())


def test_planted_regimes_are_recovered(spark):
    rng = np.random.default_rng(7)
    centres = [(10.0, 5.0), (1000.0, 20.0), (5000.0, 60.0), (20000.0, 95.0)]
    rows = []
    for c, (px, it) in enumerate(centres):
        for i in range(12):
            month = dt.date(2010 + c, 1 + i, 1)
            rows.append((1, "ABC", month, px * (1 + 0.01 * rng.standard_normal()), it + rng.standard_normal(), c))
    df = spark.createDataFrame(rows, "coin_id bigint, symbol string, month date, avg_close double, interest double, planted int")
    got = assign_regimes(df.drop("planted")).join(df.select("month", "planted"), "month").collect()
    assert all(r.cluster == r.planted for r in got)
    assert {r.regime for r in got} == set(REGIME_NAMES)


def test_few_points_give_fewer_clusters():
    cluster, centres = fit_regimes(np.array([[1.0, 2.0], [1.0, 2.0], [3.0, 4.0]]), 4)
    assert len(centres) == 2
    assert list(cluster) == [0, 0, 1]


def test_empty_coin_input(spark):
    df = spark.createDataFrame([], "coin_id bigint, symbol string, month date, avg_close double, interest double")
    assert assign_regimes(df).count() == 0


def test_sizes_and_profile_agree_with_assignments(spark, sf_mid):
    assigned = plans.market_regimes(spark, sf_mid).cache()
    sizes = plans.ops.regime_sizes(assigned).collect()
    per_coin = defaultdict(int)
    for r in assigned.collect():
        per_coin[r.coin_id] += 1
    totals = defaultdict(int)
    for s in sizes:
        assert s.periods >= 1
        totals[s.coin_id] += s.periods
    assert totals == per_coin
    profile = regime_profile(assigned).collect()
    by_coin = defaultdict(list)
    for p in profile:
        by_coin[p.coin_id].append(p)
    for coin, ps in by_coin.items():
        ps.sort(key=lambda p: p.cluster)
        keys = [(p.mean_close, p.mean_interest) for p in ps]
        assert keys == sorted(keys)
    assigned.unpersist()


def test_centroids_are_means_of_their_points(spark, sf_mid):
    assigned = plans.market_regimes(spark, sf_mid)
    centres = {(r.coin_id, r.cluster): (r.centre_price, r.centre_interest) for r in regime_centroids(assigned).collect()}
    pts = defaultdict(list)
    for r in assigned.collect():
        pts[r.coin_id].append((r.avg_close, r.interest))
    for coin, points in pts.items():
        cs = sorted((c, v) for (cc, c), v in centres.items() if cc == coin)
        arr = np.array([v for _, v in cs])
        x = np.array(points)
        d = ((x[:, None, :] - arr[None, :, :]) ** 2).sum(axis=2)
        nearest = d.argmin(axis=1)
        for i in range(len(arr)):
            members = x[nearest == i]
            assert len(members) > 0
            assert np.allclose(members.mean(axis=0), arr[i], rtol=1e-4)


def _brute_force_fixed_start(points, k, max_rounds=100):
    """Plain-Python Lloyd's iterations from the fixed start, for comparison."""
    distinct = sorted(set(points))
    m = len(distinct)
    c = min(k, m)
    centres = [list(distinct[int((i + 0.5) * m / c)]) for i in range(c)]
    assign, rounds = None, 0
    while rounds < max_rounds:
        rounds += 1
        new = []
        for p in points:
            best = min(range(c), key=lambda i: ((p[0] - centres[i][0]) ** 2 + (p[1] - centres[i][1]) ** 2, i))
            new.append(best)
        if new == assign:
            break
        assign = new
        for i in range(c):
            mem = [p for p, a in zip(points, assign) if a == i]
            if mem:
                centres[i] = [sum(p[0] for p in mem) / len(mem), sum(p[1] for p in mem) / len(mem)]
    return assign, rounds


def test_fixed_start_matches_brute_force(spark, sf_mid):
    rows = fixed_start_regimes(plans.feature_vectors(spark, sf_mid)).collect()
    by_coin = defaultdict(list)
    for r in rows:
        by_coin[r.coin_id].append(r)
    for coin, rs in by_coin.items():
        rs.sort(key=lambda r: r.month)
        pts = [(r.f_price, r.f_interest) for r in rs]
        assign, rounds = _brute_force_fixed_start(pts, 4)
        assert [r.cluster for r in rs] == assign
        assert all(r.rounds == rounds for r in rs)


def test_fixed_start_rounds_count_the_last_round():
    pts = np.array([[0.0, 0.0], [0.0, 1.0], [10.0, 0.0], [10.0, 1.0]])
    assign, rounds = fixed_start_rounds(pts, 2)
    assert list(assign) == [0, 0, 1, 1]
    assert rounds == 2
    assert pytest.approx(0.0) == 0.0


def test_market_regimes_laws_on_odd_rows(spark, data_root):
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table copy with odd rows")
    _check_laws(plans.market_regimes(spark, odd).collect())
    _check_laws(plans.month_start_regimes(spark, odd).collect())


def test_spark_ml_fit_of_one_series(spark):
    from coinscope.operators.spark_kmeans import fit_series_regimes

    rows = []
    for c, (px, it) in enumerate([(10.0, 5.0), (1000.0, 20.0), (5000.0, 60.0), (20000.0, 95.0)]):
        for i in range(10):
            rows.append((dt.date(2010 + c, 1 + i, 1), px + i, it + (i % 3), c))
    rows.append((dt.date(2020, 1, 1), None, 5.0, -1))  # a missing feature is dropped, not fatal
    df = spark.createDataFrame(rows, "month date, avg_close double, interest double, planted int")
    model, labelled = fit_series_regimes(df)
    got = labelled.collect()
    assert len(got) == 40
    # Every month sits with the nearest renumbered centre, numbered by ascending price.
    centres = sorted(tuple(c) for c in model.clusterCenters())
    for r in got:
        d = [(r.avg_close - cx) ** 2 + (r.interest - cy) ** 2 for cx, cy in centres]
        assert d[r.cluster] == min(d)
    if len(centres) == 4:
        assert {r.regime for r in got} == set(REGIME_NAMES)
    empty_model, empty = fit_series_regimes(df.where("planted = 99"))
    assert empty_model is None and empty.count() == 0


def test_derived_regime_tables_match_plain_python(spark, sf_mid):
    from coinscope.operators import regimes as ops

    assigned = plans.market_regimes(spark, sf_mid).cache()
    rows = assigned.collect()

    # regime_by_year: months per (coin, year, cluster)
    want_years = defaultdict(int)
    for r in rows:
        want_years[(r.coin_id, r.month.year, r.cluster)] += 1
    got_years = {(r.coin_id, r.year, r.cluster): r.months for r in ops.regime_by_year(assigned).collect()}
    assert got_years == dict(want_years)

    # regime_transitions: rows whose cluster differs from the previous row (by month, then cluster)
    want_moves = []
    by_coin = defaultdict(list)
    for r in rows:
        by_coin[r.coin_id].append(r)
    for coin, rs in by_coin.items():
        rs.sort(key=lambda r: (r.month, r.cluster))
        for prev, cur in zip(rs, rs[1:]):
            if prev.cluster != cur.cluster:
                want_moves.append((coin, cur.month, prev.cluster, cur.cluster, prev.regime, cur.regime))
    got_moves = [tuple(r) for r in ops.regime_transitions(assigned).collect()]
    assert sorted(got_moves) == sorted(want_moves)

    # regime_map: one point per row and one centroid per (coin, cluster), log10 of positive prices
    profile = ops.regime_profile(assigned)
    mapped = ops.regime_map(assigned, profile).collect()
    points = [m for m in mapped if m.kind == "point"]
    centroids = [m for m in mapped if m.kind == "centroid"]
    assert len(points) == len(rows)
    assert len(centroids) == profile.count()
    for m in mapped:
        if m.price is not None and m.price > 0:
            assert m.log10_price == pytest.approx(np.log10(m.price))
        else:
            assert m.log10_price is None
    assigned.unpersist()


def test_few_bytes_of_many_coins_are_shared_by_tasks(spark):
    """Fitting and what follows cost far more than the months' size suggests."""
    months = spark.range(600).selectExpr(
        "id % 60 AS coin_id", "'A' AS symbol", "add_months(DATE'2020-01-01', int(id div 60)) AS month", "double(id) AS avg_close", "1.0D AS interest"
    )
    fitted = assign_regimes(months).select("coin_id", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(fitted) == 60 and len({r.task for r in fitted}) > 1
