"""Price jobs: clean rows, monthly and daily series, calendar points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinscope.functions.parsing import normalized_key
from coinscope.operators import cleaning, timeseries
from coinscope.operators.changepoints import price_phases
from coinscope.operators.cleaning import attach_symbol, distinct_prices, valid_price_lines
from coinscope.operators.copies import similar_sets
from coinscope.operators.topk import top_k_per_group
from coinscope.plans.store import stored
from coinscope.sources.tables import read_price_paths, read_table, table_path


def raw_prices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "daily_prices")


def coins(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "coins")


def prices(spark: SparkSession, base: str, coin_ids: Sequence[int] | None = None) -> DataFrame:
    """Distinct clean price rows without the symbol (the input of every aggregate).

    ``coin_ids`` limits the scan itself to those coins.
    """
    raw = raw_prices(spark, base)
    return distinct_prices(raw if coin_ids is None else raw.where(F.col("coin_id").isin(list(coin_ids))))


def coins_with_symbol(spark: SparkSession, base: str, symbol: str) -> list[int]:
    """Ids of the coins that trade under ``symbol``, trimmed and in any case."""
    same = normalized_key("symbol") == F.upper(F.trim(F.lit(symbol)))
    return sorted(r.coin_id for r in coins(spark, base).where(same).select("coin_id").collect())


def clean_price_rows(spark: SparkSession, base: str) -> DataFrame:
    """Typed, de-duplicated price rows per coin: coin_id, symbol, quoted_ts, date, close."""
    return cleaning.clean_prices(raw_prices(spark, base), coins(spark, base))


def clean_prices(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw price lines and write the clean price table; returns the stored rows."""
    return stored(spark, clean_price_rows(spark, base), "clean-prices", out_dir)


def optional_source(spark: SparkSession, base: str, extra_paths=None, missing_ok: bool = True) -> DataFrame:
    """Clean prices read from several locations where some may not exist.

    By default reads the price table plus a location that does not exist;
    with ``missing_ok`` the missing one contributes nothing.  The coin catalogue
    is always required.
    """
    paths = [table_path(base, "daily_prices")]
    paths += list(extra_paths) if extra_paths is not None else [table_path(base, "daily_prices_missing")]
    raw = read_price_paths(spark, paths, missing_ok=missing_ok)
    return cleaning.clean_prices(raw, coins(spark, base))


def monthly_mean_price(spark: SparkSession, base: str) -> DataFrame:
    monthly = timeseries.monthly_mean_price(prices(spark, base))
    return attach_symbol(monthly, coins(spark, base)).select(
        "coin_id", "symbol", "month", "avg_close", "closes"
    )


def month_start_price(spark: SparkSession, base: str) -> DataFrame:
    monthly = timeseries.month_start_price(prices(spark, base))
    return attach_symbol(monthly, coins(spark, base)).select("coin_id", "symbol", "month", "avg_close")


def annual_price_points(spark: SparkSession, base: str, coin_ids: Sequence[int] | None = None) -> DataFrame:
    """1 January closes per coin and year, with a log10 scale, ordered by symbol and date."""
    points = timeseries.calendar_points(prices(spark, base, coin_ids))
    return (
        attach_symbol(points, coins(spark, base))
        .select("coin_id", "symbol", "date", "close", "log10_close")
        .orderBy("symbol", "date")
    )


def annual_returns(spark: SparkSession, base: str) -> DataFrame:
    points = timeseries.calendar_points(prices(spark, base))
    return timeseries.annual_returns(points).select("coin_id", "year", "price", "prev_price", "ret")


def daily_close(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.daily_close(prices(spark, base))


def monthly_returns(spark: SparkSession, base: str) -> DataFrame:
    monthly = timeseries.monthly_mean_price(prices(spark, base))
    return timeseries.monthly_returns(monthly)


def monthly_volatility(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.monthly_volatility(daily_close(spark, base))


def monthly_ohlc(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.monthly_ohlc(daily_close(spark, base))


def moving_average_30d(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.moving_average(daily_close(spark, base), 30)


def drawdown_from_peak(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.drawdown_from_peak(daily_close(spark, base))


def log_price_comparison(spark: SparkSession, base: str) -> DataFrame:
    growth = timeseries.log_growth(daily_close(spark, base))
    return attach_symbol(growth, coins(spark, base)).select(
        "coin_id", "symbol", "date", "daily_close", "log10_close", "log10_growth"
    )


def top_movers_monthly(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` coins with the largest monthly gain in each month."""
    returns = monthly_returns(spark, base).where(F.col("ret").isNotNull())
    top = top_k_per_group(
        returns,
        ["month"],
        [F.col("ret").desc(), F.col("coin_id").asc()],
        k,
        bucket_col="coin_id",
    )
    return top.select("month", F.col("rank").cast("int").alias("rank"), "coin_id", "ret")


def price_change_points(spark: SparkSession, base: str) -> DataFrame:
    """Phases of lasting price levels of each coin, from its monthly prices."""
    return price_phases(timeseries.monthly_mean_price(prices(spark, base)))


def copied_price_files(lines: DataFrame, min_similarity: float = 0.8, min_points: int = 30) -> DataFrame:
    """Pairs of price files that mostly hold the same (day, close) points.

    ``lines`` are raw price lines.  Copied feeds make venues seem to agree, so
    one file of each pair should not count as evidence of its own.
    """
    points = valid_price_lines(lines).select("source_file", "date", F.col("close_value").alias("close")).distinct()
    found = similar_sets(points, "source_file", ["date", "close"], min_similarity, min_points)
    return found.select(F.col("a").alias("file_a"), F.col("b").alias("file_b"), "shared", "similarity")
