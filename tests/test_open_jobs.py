"""Rescaled interest, choice of k and stability measures."""

import datetime as dt

import numpy as np
import pytest

from coinscope.operators.interest import rescale_exports
from coinscope.operators.kmeans import adjusted_rand_index
from coinscope.operators.regimes import adjusted_rand_by_group, k_selection
from coinscope.plans import regimes as plans

LINE_SCHEMA = "export_file string, term string, geo string, month date, interest double, fetched_at timestamp_ntz"


def test_rescale_to_current_export(spark):
    m = [dt.date(2020, i, 1) for i in range(1, 5)]
    old, new = dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1)
    rows = [
        # An older export covering Jan-Mar on a scale twice the current one's.
        ("old.csv", "t", "BR", m[0], 40.0, old),
        ("old.csv", "t", "BR", m[1], 100.0, old),
        ("old.csv", "t", "BR", m[2], 60.0, old),
        # The current export covers Feb-Apr.
        ("new.csv", "t", "BR", m[1], 50.0, new),
        ("new.csv", "t", "BR", m[2], 30.0, new),
        ("new.csv", "t", "BR", m[3], 100.0, new),
    ]
    clean = spark.createDataFrame(rows, LINE_SCHEMA)
    got = {r.month: (r.interest, r.source) for r in rescale_exports(clean, clean).collect()}
    assert got[m[0]] == (pytest.approx(20.0), "rescaled")
    assert got[m[1]] == (50.0, "current")
    assert got[m[3]] == (100.0, "current")


def test_adjusted_rand_index_values():
    a = np.array([0, 0, 1, 1, 2, 2])
    assert adjusted_rand_index(a, a) == pytest.approx(1.0)
    assert adjusted_rand_index(a, np.array([5, 5, 7, 7, 9, 9])) == pytest.approx(1.0)
    assert adjusted_rand_index(a, np.array([0, 1, 0, 1, 0, 1])) < 0.1


def test_spark_ari_matches_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 3, 40)
    b = rng.integers(0, 4, 40)
    df = spark.createDataFrame([(1, int(x), int(y)) for x, y in zip(a, b)], "g int, a int, b int")
    got = adjusted_rand_by_group(df, "g", "a", "b").first().ari
    assert got == pytest.approx(adjusted_rand_index(a, b), abs=1e-12)


def test_error_does_not_grow_with_k(spark, sf_mid):
    rows = k_selection(plans.ops.feature_rows(plans.price_interest_join(spark, sf_mid))).collect()
    by_coin = {}
    for r in rows:
        by_coin.setdefault(r.coin_id, []).append(r)
    for coin, rs in by_coin.items():
        rs.sort(key=lambda r: r.k)
        errs = [r.wcss for r in rs]
        assert all(b <= a * (1 + 1e-9) + 1e-9 for a, b in zip(errs, errs[1:])), coin
        assert sum(r.chosen for r in rs) == 1


def test_fixed_start_is_partitioning_invariant(spark, sf_mid):
    rows = plans.regime_stability(spark, sf_mid).where("variant like 'partitions=%'").collect()
    assert rows
    assert all(r.same_label_share == 1.0 for r in rows)
    per_coin = {r.coin_id: r.points for r in plans.regime_stability(spark, sf_mid).where("variant = 'seed=1'").collect()}
    assert all(r.points == per_coin[r.coin_id] for r in rows)


def test_k_selection_finds_planted_regimes(spark):
    import datetime as dt

    rng = np.random.default_rng(11)
    rows = []
    for c, (px, it) in enumerate([(10.0, 5.0), (1000.0, 20.0), (5000.0, 60.0), (20000.0, 95.0)]):
        for i in range(12):
            rows.append((1, dt.date(2010 + c, 1 + i, 1), px * (1 + 0.01 * rng.standard_normal()), it + rng.standard_normal()))
    df = spark.createDataFrame(rows, "coin_id bigint, month date, avg_close double, interest double")
    chosen = [r.k for r in k_selection(df).collect() if r.chosen]
    assert chosen == [4]
