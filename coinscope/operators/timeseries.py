"""Daily and monthly price series derived from clean price rows.

Inputs are distinct price rows with at least ``coin_id``, ``date`` and
``close`` (see :func:`coinscope.operators.cleaning.distinct_prices`).  Every
aggregate groups by (coin, day) or (coin, month) first, with map-side partial
aggregation, so a coin holding a large share of all lines is reduced to one
row per day or month before anything is keyed by the coin alone.  Windows are
partitioned by coin over these reduced series, whose length is bounded by the
calendar, not by the number of raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinscope.functions.parsing import log10_positive, safe_ratio_change


def monthly_mean_price(prices: DataFrame) -> DataFrame:
    """Mean close per (coin, calendar month); partial months count.

    ``closes`` is the number of distinct price rows in the month, so a close
    reported by several files counts once while two different closes on a day
    both count.
    """
    return (
        prices.groupBy("coin_id", F.trunc("date", "month").alias("month"))
        .agg(F.avg("close").alias("avg_close"), F.count(F.lit(1)).alias("closes"))
    )


def month_start_price(prices: DataFrame) -> DataFrame:
    """Mean close of the rows dated on day 1, per (coin, month).

    Months without a day-1 row are absent.  This is the monthly price that a
    join on an untruncated month key ends up using.
    """
    return (
        prices.where(F.dayofmonth("date") == 1)
        .groupBy("coin_id", F.col("date").alias("month"))
        .agg(F.avg("close").alias("avg_close"))
    )


def calendar_points(prices: DataFrame, month: int = 1, day: int = 1) -> DataFrame:
    """Rows dated on a fixed calendar day (1 January by default) with a log10 close."""
    return prices.where((F.month("date") == month) & (F.dayofmonth("date") == day)).withColumn(
        "log10_close", log10_positive("close")
    )


def daily_close(prices: DataFrame) -> DataFrame:
    """Mean close per (coin, date), with the day's largest and smallest close,
    and the sum and number of its closes (from which monthly means follow)."""
    return prices.groupBy("coin_id", "date").agg(
        F.avg("close").alias("daily_close"),
        F.max("close").alias("day_high"),
        F.min("close").alias("day_low"),
        F.sum("close").alias("day_sum"),
        F.count(F.lit(1)).alias("day_rows"),
    )


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """Monthly mean close and row count rolled up from :func:`daily_close`.

    Equal to :func:`monthly_mean_price` over the same rows; lets one shuffle
    of raw lines feed both daily and monthly series.
    """
    return daily.groupBy("coin_id", F.trunc("date", "month").alias("month")).agg(
        (F.sum("day_sum") / F.sum("day_rows")).alias("avg_close"),
        F.sum("day_rows").alias("closes"),
    )


def _by_coin(order_col: str) -> Window:
    return Window.partitionBy("coin_id").orderBy(order_col)


def monthly_returns(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of the mean close.

    ``prev_close`` is the previous calendar month's mean close, NULL when that
    month is absent (gaps are not bridged); ``ret`` is NULL unless
    ``prev_close`` is above 0.
    """
    return with_monthly_return(monthly.select("coin_id", "month", "avg_close"))


def with_monthly_return(monthly: DataFrame) -> DataFrame:
    """``monthly`` with ``prev_close`` and ``ret`` as in :func:`monthly_returns`."""
    w = _by_coin("month")
    prev_month = F.lag("month").over(w)
    prev_close = F.when(
        prev_month == F.add_months("month", -1), F.lag("avg_close").over(w)
    )
    return monthly.withColumn("prev_close", prev_close).withColumn("ret", safe_ratio_change("avg_close", "prev_close"))


def daily_log_returns(daily: DataFrame) -> DataFrame:
    """``ln(close_d / close_(d-1))`` where the previous calendar day has a close.

    Both closes must be above 0; otherwise the return is NULL.
    """
    w = _by_coin("date")
    prev_date = F.lag("date").over(w)
    prev_close = F.lag("daily_close").over(w)
    ok = (prev_date == F.date_sub("date", 1)) & (prev_close > 0) & (F.col("daily_close") > 0)
    return daily.withColumn("log_return", F.when(ok, F.log(F.col("daily_close") / prev_close)))


def monthly_volatility(daily: DataFrame) -> DataFrame:
    """Sample standard deviation of daily log returns per (coin, month)."""
    returns = daily_log_returns(daily)
    n = F.count("log_return")
    return returns.groupBy("coin_id", F.trunc("date", "month").alias("month")).agg(
        n.alias("returns"),
        F.when(n >= 2, F.stddev_samp("log_return")).alias("volatility"),
    )


def monthly_ohlc(daily: DataFrame) -> DataFrame:
    """Monthly open, high, low and close from daily closes.

    open and close are the daily closes of the month's first and last dates
    with data; high and low are the extremes of single clean closes.
    """
    return daily.groupBy("coin_id", F.trunc("date", "month").alias("month")).agg(
        F.min_by("daily_close", "date").alias("open"),
        F.max("day_high").alias("high"),
        F.min("day_low").alias("low"),
        F.max_by("daily_close", "date").alias("close"),
        F.count(F.lit(1)).alias("days"),
    )


def moving_average(daily: DataFrame, days: int = 30) -> DataFrame:
    """Mean daily close over the calendar window ``[date - days + 1, date]``.

    Missing days shrink the window rather than reaching further back;
    ``days_in_window`` counts the dates with a close.
    """
    day_number = F.unix_date("date")
    w = (
        Window.partitionBy("coin_id")
        .orderBy(day_number)
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        "coin_id",
        "date",
        "daily_close",
        F.avg("daily_close").over(w).alias("ma30"),
        F.count("daily_close").over(w).cast("int").alias("days_in_window"),
    )


def drawdown_from_peak(daily: DataFrame) -> DataFrame:
    """Distance of each daily close below the highest close so far."""
    w = _by_coin("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max("daily_close").over(w)
    return daily.select("coin_id", "date", "daily_close", peak.alias("peak")).withColumn(
        "drawdown", safe_ratio_change("daily_close", "peak")
    )


def log_growth(daily: DataFrame) -> DataFrame:
    """Log10 growth of each daily close since the coin's first positive close."""
    whole = Window.partitionBy("coin_id")
    with_log = daily.withColumn("log10_close", log10_positive("daily_close")).withColumn(
        "base_date", F.min(F.when(F.col("daily_close") > 0, F.col("date"))).over(whole)
    )
    base_log = F.max(F.when(F.col("date") == F.col("base_date"), F.col("log10_close"))).over(whole)
    return with_log.withColumn(
        "log10_growth",
        F.when(F.col("date") >= F.col("base_date"), F.col("log10_close") - base_log),
    )


def annual_returns(points: DataFrame) -> DataFrame:
    """Year-over-year change of the 1 January price (mean of that day's rows)."""
    yearly = points.groupBy("coin_id", F.year("date").alias("year")).agg(
        F.avg("close").alias("price")
    )
    w = _by_coin("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("price").over(w))
    return yearly.withColumn("prev_price", prev).withColumn(
        "ret", safe_ratio_change("price", "prev_price")
    )


def fill_days(daily: DataFrame) -> DataFrame:
    """Every day from each coin's first to its last close.

    Missing days lie on the straight line between the closes around them and
    are marked ``filled``.  Each known day brings the gap after it, so one
    pass over the series is enough.
    """
    w = _by_coin("date")
    spans = daily.select(
        "coin_id",
        "date",
        "daily_close",
        F.datediff(F.lead("date").over(w), "date").alias("_gap"),
        F.lead("daily_close").over(w).alias("_next"),
    )
    days = spans.select("*", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_gap") - 1, F.lit(0)))).alias("_n"))
    line = F.col("daily_close") + (F.col("_next") - F.col("daily_close")) * F.col("_n") / F.col("_gap")
    return days.select(
        "coin_id",
        F.date_add("date", F.col("_n")).alias("date"),
        F.when(F.col("_n") == 0, F.col("daily_close")).otherwise(line).alias("daily_close"),
        (F.col("_n") > 0).alias("filled"),
    )
