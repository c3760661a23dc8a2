"""The market as a whole: an index of all coins, and what interest foretells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinscope.operators import timeseries
from coinscope.operators.bootstrap import mean_ranges
from coinscope.operators.cleaning import valid_price_lines
from coinscope.operators.spelling import nearest_names
from coinscope.plans import interest as interest_plans
from coinscope.plans import prices as price_plans
from coinscope.plans.regimes import DEFAULT_GEO, market_regimes, monthly_feature_panel

MARKET_TERM = "digital coins"


def market_index(spark: SparkSession, base: str, term: str = MARKET_TERM, geo: str = DEFAULT_GEO) -> DataFrame:
    """Monthly price index of all coins, weighted by last month's market cap,
    with the public's interest in digital coins as such.

    The index starts at 100.  A coin takes part in a month in which it has a
    price above 0, had one in the month before, and had a market cap then.
    """
    monthly = timeseries.monthly_mean_price(price_plans.prices(spark, base)).select("coin_id", "month", "avg_close")
    quoted = valid_price_lines(price_plans.raw_prices(spark, base).where("market_cap > 0 AND market_cap < double('Infinity')"))
    caps = (
        quoted.select("coin_id", "source_file", "quoted_ts", "market_cap", F.trunc("date", "month").alias("month"))
        .distinct()
        .groupBy("coin_id", "month")
        .agg(F.avg("market_cap").alias("cap"))
    )
    in_order = Window.partitionBy("coin_id").orderBy("month")
    before = F.lag(F.struct("month", "avg_close", "cap")).over(in_order)
    steps = monthly.join(caps, ["coin_id", "month"], "left").withColumn("_before", before)
    takes_part = (F.col("_before.month") == F.add_months("month", -1)) & (F.col("avg_close") > 0) & (F.col("_before.avg_close") > 0) & (F.col("_before.cap") > 0)
    cap = F.when(takes_part, F.col("_before.cap"))
    change = F.when(takes_part, F.log(F.col("avg_close") / F.col("_before.avg_close")))
    changes = steps.groupBy("month").agg(F.count(cap).alias("members"), F.try_divide(F.sum(cap * change), F.sum(cap)).alias("log_change"))

    # One row a month from here on, so a single window is enough.  A month also
    # stands for those after it in which no coin has a price.
    so_far = Window.partitionBy(F.lit(0)).orderBy("month")
    last = F.coalesce(F.add_months(F.lead("month").over(so_far), -1), F.col("month"))
    months = changes.withColumn("_last", last).select("*", F.explode(F.expr("sequence(month, _last, interval 1 month)")).alias("_month"))
    own = F.col("_month") == F.col("month")
    months = months.select(
        F.col("_month").alias("month"), F.when(own, F.col("members")).otherwise(0).alias("members"), F.when(own, F.col("log_change")).alias("log_change")
    )
    series = interest_plans.current_series(spark, base).where((F.col("term") == term) & (F.col("geo") == geo))
    return (
        months.join(series.groupBy("month").agg(F.avg("interest").alias("interest")), "month", "left")
        .select(
            "month",
            "members",
            "log_change",
            (100 * F.exp(F.sum(F.coalesce("log_change", F.lit(0.0))).over(so_far))).alias("index_value"),
            "interest",
        )
    )


def interest_forecasts(panel: DataFrame, min_cases: int = 24) -> DataFrame:
    """Forecasts of each coin's monthly price change from the interest before it.

    ``panel`` holds monthly ``coin_id, month, avg_close, interest``.  Every
    forecast is the least-squares line through the coin's earlier months; the
    baseline is their mean change.  Months with fewer than ``min_cases`` earlier
    ones are not forecast.
    """
    in_order = Window.partitionBy("coin_id").orderBy("month")
    before = F.lag(F.struct("month", "avg_close", "interest")).over(in_order)
    cases = (
        panel.withColumn("_before", before)
        .where("_before.month = add_months(month, -1) AND avg_close > 0 AND _before.avg_close > 0 AND _before.interest IS NOT NULL")
        .select("coin_id", "month", F.log(F.col("avg_close") / F.col("_before.avg_close")).alias("change"), F.col("_before.interest").alias("known"))
    )
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    varies = F.max("known").over(earlier) - F.min("known").over(earlier) > 1e-9
    slope = F.when(varies, F.regr_slope("change", "known").over(earlier)).otherwise(0.0)
    baseline = F.avg("change").over(earlier)
    return (
        cases.withColumns({
            "cases": F.count(F.lit(1)).over(earlier),
            "baseline": baseline,
            "forecast": baseline + slope * (F.col("known") - F.avg("known").over(earlier)),
        })
        .where(F.col("cases") >= min_cases)
        .select("coin_id", "month", "known", "change", "forecast", "baseline")
    )


def interest_forecast_backtest(spark: SparkSession, base: str, geo: str = DEFAULT_GEO) -> DataFrame:
    """Whether last month's interest helps to foretell a coin's price change.

    ``skill`` is the share of the baseline's squared error that the forecasts
    save; below 0 they do harm.
    """
    tested = interest_forecasts(monthly_feature_panel(spark, base, geo))
    errors = tested.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("tested"),
        F.avg((F.col("forecast") - F.col("change")) ** 2).alias("mse_interest"),
        F.avg((F.col("baseline") - F.col("change")) ** 2).alias("mse_mean"),
    )
    return errors.withColumn("skill", F.when(F.col("mse_mean") >= 1e-15, 1 - F.col("mse_interest") / F.col("mse_mean")))


def regime_profile_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Mean price and interest of each coin's regimes with their 95% ranges.

    A regime of few months has a wide range; where the ranges of two regimes
    overlap, the names should not be read as a difference.
    """
    months = market_regimes(spark, base)
    ranges = mean_ranges(months, ["coin_id", "cluster", "regime"], ["avg_close", "interest"], ["coin_id", "month", "interest"])
    return ranges.withColumnRenamed("rows", "months")


def misspelt_search_terms(interest: DataFrame, coins: DataFrame, max_edits: int = 2) -> DataFrame:
    """Coins that unmatched search terms probably mean.

    Exports are linked to coins by the exact term.  Each term that no coin
    has is listed with the nearest terms of the catalogue and their coins;
    ``ambiguous`` marks terms that are equally near to several.
    """
    known = coins.where("search_term IS NOT NULL").select("coin_id", F.col("search_term").alias("term"))
    unmatched = interest.select("term").distinct().join(known, "term", "left_anti")
    found = nearest_names(unmatched, known, "term", max_edits)
    return found.join(known.withColumnRenamed("term", "nearest"), "nearest").select("term", "coin_id", F.col("nearest").alias("search_term"), "edits", "ambiguous")
