"""Lenient parsers: accepted shapes and rejected text."""

import datetime as dt

import pytest

from coinscope.functions.parsing import (
    close_value,
    interest_value,
    money_value,
    percent_value,
    period_month,
    quoted_timestamp,
)


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_quote_days(spark):
    values = [
        "2021-02-28",
        " 2021-02-28 23:59:59 ",
        "2020-02-29 12:00:00",
        "2021-02-30",
        "31/12/2020",
        "2021-2-3",
        "N/A",
        "",
        None,
        "2021-02-28 24:00:00",
        "2021-02-28T10:00:00",
    ]
    got = _one_col(spark, values, quoted_timestamp)
    assert got == [
        dt.datetime(2021, 2, 28),
        dt.datetime(2021, 2, 28, 23, 59, 59),
        dt.datetime(2020, 2, 29, 12, 0, 0),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_closes(spark):
    values = ["12.5", " 12.5 ", "-3", "0", "+1.5e3", "NaN", "null", "-", "1,234.50", "", None, "1e999", "1d", "inf", ".5"]
    got = _one_col(spark, values, close_value)
    assert got == [12.5, 12.5, -3.0, 0.0, 1500.0, None, None, None, None, None, None, None, None, None, None]


def test_interest_tokens(spark):
    values = ["<1", " <1 ", "0", "100", "<10", "junk", "", None, "57"]
    got = _one_col(spark, values, interest_value)
    assert got == [0.0, 0.0, 0.0, 100.0, None, None, None, None, 57.0]


def test_periods(spark):
    values = ["2019-07", " 2019-07 ", "2019-7", "2019-13", "Month", None, "2019-00"]
    got = _one_col(spark, values, period_month)
    assert got == [dt.date(2019, 7, 1), dt.date(2019, 7, 1), None, None, None, None, None]


def test_money_and_percent(spark):
    money = _one_col(spark, ["$512.30B", "$3.10M", "$7K", "$1.5T", "$12", "-", "", None, "512.30B", "$1.2X"], money_value)
    assert money[5:] == [None] * 5
    assert money[:5] == pytest.approx([512.30e9, 3.10e6, 7e3, 1.5e12, 12.0], rel=1e-12)
    pct = _one_col(spark, ["+1.40%", "-2.15%", "38.20%", "", None, "1.4", "abc%"], percent_value)
    assert [None if v is None else round(v, 10) for v in pct] == [0.014, -0.0215, 0.382, None, None, None, None]


def test_cleaning_keeps_distinct_keys(spark):
    from coinscope.operators.cleaning import clean_prices

    raw = spark.createDataFrame(
        [
            ("f1", 1, 7, "2024-01-01", "10", dt.datetime(2024, 1, 2)),
            ("f1", 1, 7, "2024-01-01", "10", dt.datetime(2024, 1, 2)),  # re-delivery
            ("f2", 5, 7, "2024-01-01", "10.0", dt.datetime(2024, 1, 3)),  # same close, other file
            ("f2", 6, 7, "2024-01-01", "11", dt.datetime(2024, 1, 3)),  # second close that day
            ("f3", 1, 7, "2024-01-01 12:00:00", "10", dt.datetime(2024, 1, 3)),  # same close, other time
            ("f3", 2, 7, "2024-01-02", "-1", dt.datetime(2024, 1, 3)),  # negative close stays
            ("f3", 3, 7, "2024-01-03", "NaN", dt.datetime(2024, 1, 4)),
            ("f3", 4, 8, None, "3", dt.datetime(2024, 1, 4)),
        ],
        "source_file string, line_no bigint, coin_id bigint, quoted_at string, close string, ingested_at timestamp_ntz",
    )
    coins = spark.createDataFrame([(7, "ABC")], "coin_id bigint, symbol string")
    rows = sorted(tuple(r) for r in clean_prices(raw, coins).collect())
    assert rows == [
        (7, "ABC", dt.datetime(2024, 1, 1), dt.date(2024, 1, 1), 10.0),
        (7, "ABC", dt.datetime(2024, 1, 1), dt.date(2024, 1, 1), 11.0),
        (7, "ABC", dt.datetime(2024, 1, 1, 12), dt.date(2024, 1, 1), 10.0),
        (7, "ABC", dt.datetime(2024, 1, 2), dt.date(2024, 1, 2), -1.0),
    ]


def test_monthly_mean_and_month_start(spark):
    from coinscope.operators.timeseries import month_start_price, monthly_mean_price

    prices = spark.createDataFrame(
        [(1, dt.date(2030, 1, 1), 10.0), (1, dt.date(2030, 1, 2), 30.0), (1, dt.date(2030, 2, 5), 5.0)],
        "coin_id bigint, date date, close double",
    )
    mean = {(r.month, r.avg_close) for r in monthly_mean_price(prices).collect()}
    assert mean == {(dt.date(2030, 1, 1), 20.0), (dt.date(2030, 2, 1), 5.0)}
    start = {(r.month, r.avg_close) for r in month_start_price(prices).collect()}
    assert start == {(dt.date(2030, 1, 1), 10.0)}


def test_cleaning_is_idempotent(spark, sf_small):
    """Clean rows written back as raw text clean to themselves."""
    from pyspark.sql import functions as F

    from coinscope.operators.cleaning import clean_prices as clean
    from coinscope.sources.tables import read_table

    coins = read_table(spark, sf_small, "coins")
    once = clean(read_table(spark, sf_small, "daily_prices"), coins)
    as_text = once.select(
        F.lit("again.csv").alias("source_file"),
        F.lit(1).cast("bigint").alias("line_no"),
        "coin_id",
        F.date_format("quoted_ts", "yyyy-MM-dd HH:mm:ss").alias("quoted_at"),
        F.format_string("%.17g", "close").alias("close"),
        F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
    )
    twice = clean(as_text, coins)
    assert once.exceptAll(twice).count() == 0
    assert twice.exceptAll(once).count() == 0


def test_text_may_not_end_in_a_line_feed(spark):
    assert _one_col(spark, ["2021-02-28\n"], quoted_timestamp) == [None]
    assert _one_col(spark, ["1.5\n"], close_value) == _one_col(spark, ["2021-02\n"], period_month) == [None]
