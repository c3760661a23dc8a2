"""As-of joins, price phases, seasonal interest and copied files against plain Python.

All series and files here are made up for the tests.
"""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from coinscope.operators.asof import as_of_join
from coinscope.operators.changepoints import phase_starts, price_phases
from coinscope.operators.copies import similar_sets
from coinscope.operators.interest import seasonal_parts
from coinscope.plans.prices import copied_price_files


def test_as_of_join_takes_the_last_known_row(spark):
    rng = random.Random(1)
    left = [(rng.choice(["a", "b", None]), rng.randrange(30), i) for i in range(80)]
    right = [(rng.choice(["a", "b", "c"]), rng.randrange(5, 30), rng.randrange(3), rng.choice([None, 1, 2])) for _ in range(40)]
    joined = as_of_join(
        spark.createDataFrame(left, "k string, t int, id int"), spark.createDataFrame(right, "k string, at int, rank int, v int").distinct(),
        ["k"], "t", "at", ["at", "rank"], latest=["rank"],
    )
    got = sorted((r.id, r.k, r.t, r["at"], r["rank"]) for r in joined.collect())
    want = []
    for k, t, i in left:
        known = [(at, rank) for key, at, rank, _ in right if key == k and at <= t]
        want.append((i, k, t, *(max(known) if known else (None, None))))
    assert got == sorted(want)


def best_split(points, cost, tolerance=1e-9):
    """Every split of a short series, and the rule that picks among the best."""
    n = len(points)
    splits = [(0, *cuts) for k in range(n) for cuts in itertools.combinations(range(1, n), k)]

    def total(starts):
        parts = np.split(points, starts[1:])
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + cost * len(starts)

    costs = [total(s) for s in splits]
    return list(min((len(s), s) for s, c in zip(splits, costs, strict=True) if c <= min(costs) + tolerance)[1])


def test_phases_equal_the_best_of_all_splits():
    rng = np.random.default_rng(2)
    for n in range(1, 10):
        for _ in range(12):
            points = rng.choice([0.0, 0.5, 1.0, 2.0], n)  # few levels, so that ties occur
            assert phase_starts(points, 0.25) == best_split(points, 0.25)
            assert phase_starts(points + 7, 0.25) == phase_starts(points, 0.25)
    assert phase_starts(np.array([]), 0.25) == []


def test_planted_price_levels_are_found(spark):
    rng = random.Random(3)
    months = [dt.date(2015 + i // 12, i % 12 + 1, 1) for i in range(60)]
    level = {0: 10.0, 20: 300.0, 45: 40.0}
    rows = [(1, m, level[max(s for s in level if s <= i)] * rng.uniform(0.9, 1.1)) for i, m in enumerate(months) if i % 9]
    rows += [(1, months[9], 0.0), (1, months[18], -3.0), (2, months[0], 5.0), (3, months[0], 0.0)]
    got = price_phases(spark.createDataFrame(rows, "coin_id long, month date, avg_close double")).orderBy("coin_id", "phase").collect()
    assert [(r.coin_id, r.phase, r.first_month, r.months) for r in got] == [
        (1, 1, months[1], 17), (1, 2, months[20], 23), (1, 3, months[46], 13), (2, 1, months[0], 1)
    ]
    assert got[0].change is None and got[1].change == pytest.approx(29, rel=0.1) and got[3].level == pytest.approx(5)


def series(spark, term, values):
    rows = [(term, "BR", dt.date(2010 + i // 12, i % 12 + 1, 1), float(v), False) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "term string, geo string, month date, interest double, filled boolean")


def test_seasonal_parts_add_up_and_find_a_yearly_pattern(spark):
    yearly = [30, 10, 0, 5, 50, 20, 20, 20, 70, 20, 20, 35]
    rng = random.Random(5)
    every_year = series(spark, "yearly", yearly * 4)
    noisy = series(spark, "noisy", [50 + y / 3 + rng.uniform(-25, 25) for y in yearly * 5])
    short, flat = series(spark, "short", yearly * 2 + yearly[:11]), series(spark, "flat", [40] * 48)
    got = seasonal_parts(every_year.union(noisy).union(short).union(flat)).orderBy("term", "month").collect()
    parts = {t: [r for r in got if r.term == t] for t in ("yearly", "noisy", "short", "flat")}
    assert all(r.yearly_share == pytest.approx(1) for r in parts["yearly"])
    assert 0 < parts["noisy"][0].yearly_share < 0.9
    for r in parts["yearly"] + parts["noisy"]:
        assert r.trend is None or r.interest == pytest.approx(r.trend + r.season + r.rest)
    assert parts["yearly"][8].season == pytest.approx(70 - sum(yearly) / 12)
    assert parts["yearly"][2].season_share is None  # no interest in March
    assert [r.trend is None for r in parts["yearly"]] == [True] * 6 + [False] * 36 + [True] * 6
    assert all(r.season is None and r.yearly_share is None and r.season_share is None for r in parts["short"])
    assert all(r.season == 0 and r.yearly_share is None for r in parts["flat"])


def test_similar_sets_equal_all_pairs(spark):
    rng = random.Random(7)
    whole = {f"s{i}": {rng.randrange(10_000) for _ in range(rng.choice([5, 60, 200]))} for i in range(40)}
    for i in range(40):
        original = whole[f"s{i}"]
        kept = {x for x in original if rng.random() < rng.choice([0.7, 0.85, 0.95])}
        whole[f"copy{i}"] = kept | {rng.randrange(10_000) for _ in range(len(original) // 20)}
    points = spark.createDataFrame([(n, p) for n, s in whole.items() for p in s], "name string, p int")
    got = {(r.a, r.b): (r.shared, r.similarity) for r in similar_sets(points, "name", ["p"], 0.8, 30).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(whole), 2):
        shared, either = len(whole[a] & whole[b]), len(whole[a] | whole[b])
        if min(len(whole[a]), len(whole[b])) >= 30 and shared / either >= 0.8:
            want[a, b] = (shared, pytest.approx(shared / either))
    assert got == want and len(want) > 5


def test_repeated_lines_do_not_change_copied_files(spark):
    lines = [(f, f"2020-01-{d:02d}", str(d * 1.5)) for f in ("x.csv", "y.csv") for d in range(1, 32)]
    lines += [("z.csv", f"2020-01-{d:02d}", str(d * 1.5)) for d in range(1, 20)] + [("x.csv", None, "1"), ("x.csv", "2020-01-01", "NaN")]
    schema = "source_file string, quoted_at string, close string"
    once, twice = (copied_price_files(spark.createDataFrame(r, schema)).collect() for r in (lines, lines + lines[::-1]))
    assert once == twice and [tuple(r) for r in once] == [("x.csv", "y.csv", 31, 1.0)]
