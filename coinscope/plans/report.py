"""The full analysis as one rerunnable run that writes every report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinscope.operators import cleaning, interest, regimes, survey, timeseries
from coinscope.operators.cleaning import attach_symbol
from coinscope.operators.runs import read_last
from coinscope.plans.regimes import DEFAULT_GEO, join_price_interest
from coinscope.plans.store import stored
from coinscope.plans.survey import DEFAULT_END, DEFAULT_START
from coinscope.session import new_work_path
from coinscope.sources.tables import read_table

REPORT_OUTPUTS = (
    "clean_prices",
    "clean_interest",
    "price_interest_join",
    "market_regimes",
    "regime_sizes",
    "regime_profile",
    "regime_map",
    "annual_price_points",
    "interest_series",
    "profile_estimate",
)


def report_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Report table ``name`` below ``out_dir`` as the last finished run left it."""
    path = f"{out_dir.rstrip('/')}/{name}"
    return read_last(spark, path, spark.read.parquet(path).drop("run").schema)


def run_market_report(
    spark: SparkSession,
    base: str,
    out_dir: str,
    geo: str = DEFAULT_GEO,
    k: int = regimes.DEFAULT_K,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
) -> DataFrame:
    """Run the whole analysis from the raw tables and write the ten report tables.

    Each output is stored as a run of its own and readers take the last
    finished one, so a run started again after a stop ends with every output
    complete and no row twice.  The regime model
    is fitted once; sizes, profile and map are computed from the stored
    assignments and agree with them.  Missing or unreadable inputs fail the
    run.  Returns one row per output with the number of rows written.
    """
    out = out_dir.rstrip("/")
    raw_prices = read_table(spark, base, "daily_prices")
    coins = read_table(spark, base, "coins")
    raw_interest = read_table(spark, base, "search_interest")
    survey_rows = read_table(spark, base, "investor_survey")

    clean = stored(spark, cleaning.clean_prices(raw_prices, coins), "clean_prices", f"{out}/clean_prices")
    clean_int = stored(spark, cleaning.clean_interest(raw_interest), "clean_interest", f"{out}/clean_interest")

    px = clean.select("coin_id", "quoted_ts", "date", "close")
    monthly = timeseries.monthly_mean_price(px).select("coin_id", "month", "avg_close")
    in_geo = F.col("geo") == geo
    linked = interest.coin_interest(clean_int.where(in_geo), raw_interest.where(in_geo), coins, geo)
    joined = stored(spark, join_price_interest(monthly, linked), "price_interest_join", f"{out}/price_interest_join")

    assigned = stored(spark, regimes.assign_regimes(regimes.feature_rows(joined), k), "market_regimes", f"{out}/market_regimes")
    stored(spark, regimes.regime_sizes(assigned), "regime_sizes", f"{out}/regime_sizes")
    profile = stored(spark, regimes.regime_profile(assigned, k), "regime_profile", f"{out}/regime_profile")
    stored(spark, regimes.regime_map(assigned, profile), "regime_map", f"{out}/regime_map")

    points = attach_symbol(timeseries.calendar_points(px), coins).select(
        "coin_id", "symbol", "date", "close", "log10_close"
    )
    stored(spark, points.orderBy("symbol", "date"), "annual_price_points", f"{out}/annual_price_points")
    series = interest.interest_series(clean_int, raw_interest).orderBy("term", "geo", "month")
    stored(spark, series, "interest_series", f"{out}/interest_series")
    stored(spark, survey.profile_estimate(survey_rows, start, end), "profile_estimate", f"{out}/profile_estimate")

    counts = None
    for name in REPORT_OUTPUTS:
        one = report_table(spark, out, name).agg(F.count(F.lit(1)).alias("row_count"))
        one = one.select(F.lit(name).alias("output"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def market_report_run(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Entry point of the report run; writes below ``out_dir`` (a new folder by default)."""
    return run_market_report(spark, base, out_dir or new_work_path(spark, "market-report"))
