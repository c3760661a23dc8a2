"""Jobs against plain-Python versions on made-up lines with a dominant coin and odd rows."""

import datetime as dt
import math
import random
import re
from collections import defaultdict

import pytest

from coinscope.operators.cleaning import distinct_prices
from coinscope.operators.timeseries import daily_close, monthly_mean_price, moving_average

RAW_SCHEMA = (
    "source_file string, line_no bigint, coin_id bigint, symbol string, coin_name string, quoted_at string, "
    "open double, high double, low double, close string, volume double, market_cap double, currency string, "
    "ingested_at timestamp_ntz"
)
DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$")
NUM = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def _made_up_lines(n=3000, seed=5):
    """Invented price lines: coin 1 holds about a third of them; some text is broken."""
    rng = random.Random(seed)
    rows = []
    start = dt.date(2023, 1, 1)
    for i in range(n):
        coin = 1 if rng.random() < 0.34 else rng.randint(2, 12)
        day = start + dt.timedelta(days=rng.randint(0, 200))
        text = day.isoformat() + (" 23:59:59" if rng.random() < 0.2 else "")
        close = f"{rng.uniform(-1, 500):.4f}"
        r = rng.random()
        if r < 0.03:
            text = rng.choice(["N/A", "", None, "31/12/2020", "2023-02-30"])
        elif r < 0.06:
            close = rng.choice(["NaN", "null", "-", "1,234.50", "", None, " 7.5 "])
        rows.append((f"f{coin % 4}.csv", i, coin, None, None, text, None, None, None, close, None, None, "USD",
                     dt.datetime(2024, 1, 1)))
        if rng.random() < 0.1:  # a re-delivery of the same line
            rows.append(rows[-1])
    return rows


def _valid_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not DAY.match(t):
        return None
    try:
        return dt.datetime.fromisoformat(t)
    except ValueError:
        return None


def _valid_close(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUM.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _distinct(rows):
    keys = set()
    for r in rows:
        ts, c = _valid_date(r[5]), _valid_close(r[9])
        if ts is not None and c is not None:
            keys.add((r[2], ts, c))
    return keys


@pytest.fixture(scope="module")
def lines(spark):
    rows = _made_up_lines()
    return rows, spark.createDataFrame(rows, RAW_SCHEMA)


def test_monthly_means_match_plain_python(lines):
    rows, df = lines
    groups = defaultdict(list)
    for coin, ts, c in _distinct(rows):
        groups[(coin, ts.date().replace(day=1))].append(c)
    got = {(r.coin_id, r.month): (r.avg_close, r.closes) for r in monthly_mean_price(distinct_prices(df)).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k][1] == len(vals)
        assert got[k][0] == pytest.approx(sum(vals) / len(vals), rel=1e-12, abs=1e-12)


def test_moving_average_matches_plain_python(lines):
    rows, df = lines
    by_day = defaultdict(list)
    for coin, ts, c in _distinct(rows):
        by_day[(coin, ts.date())].append(c)
    daily = {k: sum(v) / len(v) for k, v in by_day.items()}
    got = moving_average(daily_close(distinct_prices(df)), 30).collect()
    assert len(got) == len(daily)
    for r in got:
        window = [v for (coin, d), v in daily.items() if coin == r.coin_id and 0 <= (r.date - d).days <= 29]
        assert r.days_in_window == len(window)
        assert r.ma30 == pytest.approx(sum(window) / len(window), rel=1e-9, abs=1e-9)
