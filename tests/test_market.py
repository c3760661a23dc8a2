"""Bootstrap ranges, misspelt names and forecasts on made-up data."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinscope.operators.bootstrap import mean_ranges, poisson_copies
from coinscope.operators.spelling import LONG_NAME, nearest_names, shortened
from coinscope.plans.market import interest_forecasts, market_index, misspelt_search_terms


def test_ranges_cover_the_true_mean_about_as_often_as_stated(spark):
    rng = np.random.default_rng(4)
    rows = [(g, i, float(x), None if i % 9 else 2.0) for g in range(300) for i, x in enumerate(rng.exponential(5, 50))]
    df = spark.createDataFrame(rows, "g int, i int, x double, y double")
    got = mean_ranges(df, ["g"], ["x", "y"], ["g", "i"], level=0.9).collect()
    held = sum(r.x_low <= 5 <= r.x_high for r in got)
    assert 0.84 * 300 <= held <= 0.94 * 300
    means = {g: np.mean([x for h, _, x, _ in rows if h == g]) for g in (0, 299)}
    assert all(r.x == pytest.approx(means[r.g]) for r in got if r.g in means)
    assert all((r.rows, r.y, r.y_low, r.y_high) == (50, 2, 2, 2) for r in got)


def test_copies_follow_a_poisson_distribution(spark):
    counts = dict(map(tuple, spark.range(100_000).groupBy(poisson_copies("id").alias("n")).count().collect()))
    assert [counts[n] / 100_000 for n in range(4)] == pytest.approx([0.3679, 0.3679, 0.1839, 0.0613], abs=0.006)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, left = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
    return row[-1]


def test_common_endings_bring_no_names_together(spark):
    names = ["zorbit coin chain", "wemola coin chain", "zobrit coin chain"]
    forms = [set(r.f) for r in spark.createDataFrame([(n,) for n in names], "n string").select(shortened(F.col("n"), 2).alias("f")).collect()]
    assert forms[0] & forms[2] and not forms[1] & (forms[0] | forms[2])


def test_long_names_are_found_whatever_part_is_misspelt(spark):
    known = ["".join(chr(97 + (i * i + n) % 26) for i in range(n)) for n in range(LONG_NAME - 3, LONG_NAME + 6)]
    typos = [n[:at] + n[at + 1 : -1] + "-" * extra for n in known for at in (0, 15, 33) for extra in (0, 1)]
    frames = (spark.createDataFrame([(n,) for n in names], "term string") for names in (typos, known))
    assert {r.term for r in nearest_names(*frames, "term").collect()} == set(typos)


def test_typos_lead_to_the_nearest_names(spark):
    rng = random.Random(9)
    known = ["".join(rng.choices("abcdé ", k=rng.randrange(6, 14))).strip() + "x" for _ in range(120)] + ["solar coin", "polar coin"]
    asked = ["molar coin", "Solar Coin ", "zzzzzzzz", "", None]
    for name in known[:60]:
        at = rng.randrange(len(name))
        asked.append(name[:at] + rng.choice(["", "q", name[at] + "w"]) + name[at + 1 :])
    frames = (spark.createDataFrame([(n,) for n in x], "term string") for x in (asked, known))
    got = sorted((r.term, r.nearest, r.edits, r.ambiguous) for r in nearest_names(*frames, "term").collect())
    want = []
    for name in {a for a in asked if a and a.strip()}:
        near = {k: edits(name.strip().lower(), k.strip().lower()) for k in set(known)}
        best = [k for k, n in near.items() if n == min(near.values()) <= 2]
        want += [(name, k, near[k], len(best) > 1) for k in best]
    assert got == sorted(want)
    assert {g[3] for g in got if g[0] == "molar coin"} == {True}


def test_only_unmatched_terms_are_listed(spark):
    coins = spark.createDataFrame([(1, "dorado"), (2, "dorado"), (3, None)], "coin_id long, search_term string")
    interest = spark.createDataFrame([("dorado",), ("dorao",), ("dorao",), ("other",)], "term string")
    assert sorted(map(tuple, misspelt_search_terms(interest, coins).collect())) == [("dorao", c, "dorado", 1, False) for c in (1, 2)]


def test_index_holds_still_where_no_coin_has_a_price(spark, tmp_path):
    lines = [("2020-01-05", "10"), ("2020-02-05", "20"), ("2020-05-05", "7"), ("2020-06-05", "14")]
    rows = [("a.csv", n, 1, d, c, 100.0, dt.datetime(2021, 1, 1)) for n, (d, c) in enumerate(lines)]
    schema = "source_file string, line_no long, coin_id long, quoted_at string, close string, market_cap double, ingested_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/daily_prices.parquet")
    spark.createDataFrame([], "export_file string, term string, geo string, period string, token string, fetched_at timestamp_ntz").write.parquet(
        f"{tmp_path}/search_interest.parquet"
    )
    got = market_index(spark, str(tmp_path)).orderBy("month").collect()
    assert [(r.month.month, r.members) for r in got] == [(1, 0), (2, 1), (3, 0), (4, 0), (5, 0), (6, 1)]
    assert [r.index_value for r in got] == pytest.approx([100, 200, 200, 200, 200, 400])


def test_later_months_change_no_forecast(spark):
    rng = random.Random(6)
    rows = [(1, dt.date(2015 + i // 12, i % 12 + 1, 1), rng.uniform(1, 9), float(rng.randrange(100))) for i in range(60)]
    schema = "coin_id long, month date, avg_close double, interest double"
    whole = interest_forecasts(spark.createDataFrame(rows, schema))
    part = interest_forecasts(spark.createDataFrame(rows[:40], schema))
    found = [tuple(r) for r in whole.orderBy("month").collect()]
    assert len(found) == 59 - 24 and found[: 39 - 24] == [tuple(r) for r in part.orderBy("month").collect()]
    doubled = interest_forecasts(spark.createDataFrame(rows, schema).withColumn("interest", F.col("interest") * 2)).orderBy("month").collect()
    assert [r.forecast for r in doubled] == pytest.approx([f[4] for f in found])
    changes = [(np.log(b[2] / a[2]), a[3]) for a, b in zip(rows, rows[1:], strict=False)]
    y, x = (np.array([c[i] for c in changes[:24]]) for i in (0, 1))
    slope, start = np.polyfit(x, y, 1)
    assert found[0][4] == pytest.approx(start + slope * changes[24][1])
