"""Price joined to interest by month, and the market regimes fitted on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinscope.functions.parsing import log10_positive
from coinscope.functions.regimes import regime_name
from coinscope.operators import cleaning
from coinscope.operators import regimes as ops
from coinscope.operators import timeseries
from coinscope.operators.asof import as_of_join
from coinscope.operators.interest import coin_interest
from coinscope.operators.spark_kmeans import fit_series_regimes
from coinscope.plans import interest as interest_plans
from coinscope.plans import prices as price_plans

DEFAULT_GEO = "BR"


def join_price_interest(monthly: DataFrame, linked_interest: DataFrame) -> DataFrame:
    """Inner join of monthly prices with interest lines on (coin_id, month).

    Months missing on either side drop out; a month with two interest values
    in the chosen export gives two rows.
    """
    return monthly.join(linked_interest, ["coin_id", "month"]).select(
        "coin_id", "symbol", "month", "avg_close", "interest"
    )


def price_interest_months(raw_prices: DataFrame, raw_interest: DataFrame, coins: DataFrame, geo: str = DEFAULT_GEO) -> DataFrame:
    """Monthly mean price and interest of each coin, from raw lines of any source."""
    monthly = timeseries.monthly_mean_price(cleaning.distinct_prices(raw_prices)).select("coin_id", "month", "avg_close")
    return join_price_interest(monthly, coin_interest(cleaning.clean_interest(raw_interest), raw_interest, coins, geo))


def linked_interest(spark: SparkSession, base: str, geo: str = DEFAULT_GEO) -> DataFrame:
    """Interest lines of each coin's search term in one region."""
    raw = interest_plans.raw_interest(spark, base)
    return coin_interest(
        interest_plans.clean_interest_lines(spark, base), raw, price_plans.coins(spark, base), geo
    )


def price_known_interest(spark: SparkSession, base: str, geo: str = DEFAULT_GEO) -> DataFrame:
    """Each coin's daily close with the search interest published by that day.

    The export in use on a day is the last one fetched until then; its latest
    month before the day's own month is the interest known.  A newer export
    never changes an earlier day, so no comparison uses later knowledge.
    """
    export = ["term", "fetched_at", "export_file"]
    raw = interest_plans.raw_interest(spark, base).where(F.col("geo") == geo)
    terms = price_plans.coins(spark, base).select("coin_id", F.col("search_term").alias("term"))
    exports = raw.select(*export).distinct().join(terms, "term").withColumn("fetched_on", F.to_date("fetched_at"))
    daily = price_plans.daily_close(spark, base).select("coin_id", "date", "daily_close")
    days = as_of_join(daily, exports, ["coin_id"], "date", "fetched_on", export, latest=["fetched_at", "export_file"])
    days = days.withColumn("price_month", F.trunc("date", "month"))

    months = cleaning.clean_interest(raw).where(F.col("interest").isNotNull()).select(*export, "month", "interest").distinct()
    months = months.groupBy(*export, F.col("month").alias("interest_month")).agg(F.avg("interest").alias("interest"))
    # Coins share terms: what an export tells is looked up once a month.
    asked = days.where(F.col("term").isNotNull()).select(*export, "price_month").distinct()
    told = as_of_join(
        asked, months.withColumn("next_month", F.add_months("interest_month", 1)), export, "price_month", "next_month", ["interest_month", "interest"]
    )
    return days.join(told, [*export, "price_month"], "left").select("coin_id", "date", "daily_close", "fetched_at", "interest_month", "interest")


def price_interest_join(
    spark: SparkSession, base: str, geo: str = DEFAULT_GEO, how: str = "mean", coin_ids: Sequence[int] | None = None
) -> DataFrame:
    """Monthly price of each coin paired with that month's interest for its search term.

    ``how='mean'`` uses the mean close of the calendar month (partial months
    count); ``how='month_start'`` uses the day-1 close only.  ``coin_ids``
    limits the price scan to those coins.
    """
    px = price_plans.prices(spark, base, coin_ids)
    if how == "mean":
        monthly = timeseries.monthly_mean_price(px)
    elif how == "month_start":
        monthly = timeseries.month_start_price(px)
    else:
        raise ValueError(f"unknown monthly price method: {how}")
    return join_price_interest(monthly.select("coin_id", "month", "avg_close"), linked_interest(spark, base, geo))


def feature_vectors(spark: SparkSession, base: str, geo: str = DEFAULT_GEO) -> DataFrame:
    """The two clustering features of every joined coin-month with both present."""
    rows = ops.feature_rows(price_interest_join(spark, base, geo))
    return rows.select(
        "coin_id", "month", F.col("avg_close").alias("f_price"), F.col("interest").alias("f_interest")
    )


def market_regimes(
    spark: SparkSession, base: str, geo: str = DEFAULT_GEO, k: int = ops.DEFAULT_K, coin_ids: Sequence[int] | None = None
) -> DataFrame:
    """Each coin's months grouped into k regimes by monthly mean price and interest."""
    features = ops.feature_rows(price_interest_join(spark, base, geo, coin_ids=coin_ids))
    return ops.assign_regimes(features, k)


def month_start_regimes(spark: SparkSession, base: str, geo: str = DEFAULT_GEO, k: int = ops.DEFAULT_K) -> DataFrame:
    """Regimes with each month priced by its first-day close."""
    features = ops.feature_rows(price_interest_join(spark, base, geo, how="month_start"))
    return ops.assign_regimes(features, k)


def regime_sizes(spark: SparkSession, base: str) -> DataFrame:
    return ops.regime_sizes(market_regimes(spark, base)).select("coin_id", "cluster", "regime", "periods")


def regime_profile(spark: SparkSession, base: str) -> DataFrame:
    return ops.regime_profile(market_regimes(spark, base)).select(
        "coin_id", "cluster", "regime", "mean_close", "mean_interest", "k"
    )


def regime_map(spark: SparkSession, base: str) -> DataFrame:
    assignments = market_regimes(spark, base)
    return ops.regime_map(assignments, ops.regime_profile(assignments))


def regime_transitions(spark: SparkSession, base: str) -> DataFrame:
    return ops.regime_transitions(market_regimes(spark, base))


def regime_by_year(spark: SparkSession, base: str) -> DataFrame:
    return ops.regime_by_year(market_regimes(spark, base)).select(
        "coin_id", "year", "cluster", "regime", "months"
    )


def regime_centroids(spark: SparkSession, base: str) -> DataFrame:
    return ops.regime_centroids(market_regimes(spark, base))


def regimes_fixed_start(spark: SparkSession, base: str, k: int = ops.DEFAULT_K) -> DataFrame:
    return ops.fixed_start_regimes(feature_vectors(spark, base), k)


def monthly_feature_panel(spark: SparkSession, base: str, geo: str = DEFAULT_GEO) -> DataFrame:
    """Monthly price, return, volatility and interest per coin in one table."""
    daily = timeseries.daily_log_returns(price_plans.daily_close(spark, base))
    monthly = daily.groupBy("coin_id", F.trunc("date", "month").alias("month")).agg(
        (F.sum("day_sum") / F.sum("day_rows")).alias("avg_close"),
        F.when(F.count("log_return") >= 2, F.stddev_samp("log_return")).alias("volatility"),
    )
    interest = linked_interest(spark, base, geo).groupBy("coin_id", "month").agg(F.avg("interest").alias("interest"))
    return (
        timeseries.with_monthly_return(monthly)
        .join(interest, ["coin_id", "month"], "left")
        .select("coin_id", "month", "avg_close", "ret", "volatility", "interest")
    )


def _pairs_and_correlation(x: str, y: str) -> tuple[Column, Column]:
    """Rows with both values, and their Pearson correlation: NULL with fewer
    than 3 pairs or a constant side."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    a, b = F.when(both, F.col(x)), F.when(both, F.col(y))
    n, sa, sb = F.count(a), F.stddev_samp(a), F.stddev_samp(b)
    correlation = F.when((n >= 3) & (sa > 0) & (sb > 0), F.try_divide(F.covar_samp(a, b), sa * sb))
    return n.alias("pairs"), correlation.alias("correlation")


def price_interest_correlation(spark: SparkSession, base: str, geo: str = DEFAULT_GEO) -> DataFrame:
    """Pearson correlation of monthly returns with interest, per coin.

    NULL with fewer than 3 pairs or a constant side; never fails on a
    constant series.
    """
    joined = price_plans.monthly_returns(spark, base).join(linked_interest(spark, base, geo), ["coin_id", "month"])
    return joined.groupBy("coin_id").agg(*_pairs_and_correlation("ret", "interest"))


def interest_lead_lag(spark: SparkSession, base: str, geo: str = DEFAULT_GEO, max_lag: int = 3) -> DataFrame:
    """Correlation of monthly returns with interest shifted by -max_lag..+max_lag months.

    Lag L pairs the return of month m with the interest of month m - L, so a
    positive L means interest comes first.
    """
    # Each month carries the returns around it, so one pass over the prices
    # serves all lags.
    returns = price_plans.monthly_returns(spark, base)
    interest = linked_interest(spark, base, geo)
    w = Window.partitionBy("coin_id").orderBy(F.months_between("month", F.lit("1970-01-01")).cast("int"))
    around = F.collect_list(F.struct("month", "ret")).over(w.rangeBetween(-max_lag, max_lag))
    pairs = (
        returns.select("coin_id", "month", around.alias("_near"))
        .join(interest, ["coin_id", "month"])
        .select("coin_id", "month", "interest", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag"), "_near")
        .withColumn("_at", F.add_months("month", F.col("lag")))
        .withColumn("ret", F.get(F.filter("_near", lambda r: r["month"] == F.col("_at")), F.lit(0))["ret"])
    )
    return pairs.groupBy("coin_id", F.col("lag").cast("int").alias("lag")).agg(*_pairs_and_correlation("ret", "interest"))


def kmeans_k_selection(spark: SparkSession, base: str, geo: str = DEFAULT_GEO) -> DataFrame:
    """Within-cluster error per coin for k = 1..6, with the chosen number of regimes."""
    return ops.k_selection(ops.feature_rows(price_interest_join(spark, base, geo)))


def regime_stability(spark: SparkSession, base: str, geo: str = DEFAULT_GEO) -> DataFrame:
    """Agreement of regime assignments across seeded starts and data partitionings."""
    return ops.regime_stability(ops.feature_rows(price_interest_join(spark, base, geo)))


def single_asset_analysis(
    spark: SparkSession, base: str, symbol: str = "ZRB", geo: str = DEFAULT_GEO, k: int = ops.DEFAULT_K
) -> DataFrame:
    """Monthly price, interest and regime of the coins under one symbol.

    Only these coins' prices are read.  Coins that share the symbol are
    analysed apart; an unknown symbol gives an empty result.
    """
    months = market_regimes(spark, base, geo, k, price_plans.coins_with_symbol(spark, base, symbol))
    return months.select(
        "coin_id", "symbol", "month", "avg_close", log10_positive("avg_close").alias("log10_close"), "interest", "cluster", "regime"
    )


def single_asset_report(spark: SparkSession, base: str, symbol: str = "ZRB", geo: str = DEFAULT_GEO) -> dict[str, DataFrame]:
    """The tables behind an analysis of one asset: its months, its closes on
    1 January, and the size and profile of each regime."""
    ids = price_plans.coins_with_symbol(spark, base, symbol)
    months = single_asset_analysis(spark, base, symbol, geo)
    return {
        "months": months,
        "january_closes": price_plans.annual_price_points(spark, base, ids),
        "regime_sizes": ops.regime_sizes(months),
        "regime_profile": ops.regime_profile(months),
    }


def pooled_regimes(spark: SparkSession, base: str, geo: str = DEFAULT_GEO, k: int = ops.DEFAULT_K) -> DataFrame:
    """Months of all coins together in k regimes of one shared model, with the
    centre of each month's regime."""
    _, labelled = fit_series_regimes(feature_vectors(spark, base, geo), ("f_price", "f_interest"), k)
    return labelled.select(
        "coin_id", "month", "f_price", "f_interest", "cluster", "regime", "centre_price", "centre_interest"
    )


def _regime_months(spark: SparkSession, base: str) -> DataFrame:
    """Months of each coin's fixed-start clusters, renumbered by ascending mean
    price, then mean interest, and named: one row per coin, cluster and month."""
    rows = regimes_fixed_start(spark, base)
    means = rows.groupBy("coin_id", "cluster").agg(F.avg("f_price").alias("_p"), F.avg("f_interest").alias("_i"))
    coin = Window.partitionBy("coin_id")
    numbers = means.select(
        "coin_id",
        "cluster",
        (F.row_number().over(coin.orderBy("_p", "_i", "cluster")) - 1).alias("_number"),
        F.count(F.lit(1)).over(coin).alias("_clusters"),
    )
    return (
        rows.join(numbers, ["coin_id", "cluster"])
        .select("coin_id", F.col("_number").cast("int").alias("cluster"), regime_name("_number", "_clusters").alias("regime"), "month")
        .distinct()
    )


def regime_duration(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive months that a coin spent in one regime."""
    number = F.year("month") * 12 + F.month("month")
    run = number - F.row_number().over(Window.partitionBy("coin_id", "cluster").orderBy("month"))
    return (
        _regime_months(spark, base)
        .withColumn("_run", run)
        .groupBy("coin_id", "cluster", "regime", "_run")
        .agg(F.min("month").alias("start_month"), F.max("month").alias("end_month"), F.count(F.lit(1)).cast("int").alias("months"))
        .drop("_run")
    )


def regime_forward_returns(spark: SparkSession, base: str, horizons: Sequence[int] = (1, 3, 6)) -> DataFrame:
    """Price changes over the months after a month in each regime."""
    monthly = timeseries.monthly_mean_price(price_plans.prices(spark, base)).select("coin_id", "month", "avg_close")
    later = monthly.select("coin_id", F.col("month").alias("_later"), F.col("avg_close").alias("_after"))
    change = F.when(F.col("avg_close") > 0, F.col("_after") / F.col("avg_close") - 1)
    return (
        _regime_months(spark, base)
        .join(monthly, ["coin_id", "month"])
        .withColumn("horizon", F.explode(F.array(*map(F.lit, horizons))))
        .withColumn("_later", F.add_months("month", F.col("horizon")))
        .join(later, ["coin_id", "_later"], "left")
        .withColumn("_change", change)
        .groupBy("coin_id", "cluster", "regime", "horizon")
        .agg(
            F.count("_change").alias("months"),
            F.avg("_change").alias("mean_change"),
            F.avg((F.col("_change") > 1e-12).cast("double")).alias("share_up"),
        )
    )
