"""Investor-profile jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinscope.operators import survey as ops
from coinscope.plans import interest, prices
from coinscope.sources.tables import read_table

DEFAULT_START = 2015
DEFAULT_END = 2025


def survey_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "investor_survey")


def dense_year_grid(spark: SparkSession, base: str, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    return ops.dense_year_grid(survey_rows(spark, base), start, end)


def profile_estimate(spark: SparkSession, base: str, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    return ops.profile_estimate(survey_rows(spark, base), start, end)


def survey_share_totals(spark: SparkSession, base: str) -> DataFrame:
    return ops.share_totals(survey_rows(spark, base))


def survey_release_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return ops.release_conflicts(survey_rows(spark, base))


def investor_profile_vs_market(
    spark: SparkSession, base: str, geo: str = "BR", symbols: Sequence[str] = ("ZRB", "WEMO")
) -> DataFrame:
    """Each year's investor profile beside price and interest of the main assets.

    One row per estimated share and asset, also where price or interest is
    missing; changes compare with the calendar year before.
    """
    assets = prices.coins(spark, base).where(F.col("symbol").isin(list(symbols)))
    found = assets.select("coin_id", "symbol", "search_term").collect()  # the few main assets
    chosen = spark.createDataFrame([tuple(r) for r in found], "coin_id long, symbol string, term string")
    closes = (
        prices.prices(spark, base, [r.coin_id for r in found])
        .groupBy("coin_id", F.year("date").alias("year"))
        .agg(F.avg("close").alias("avg_close"))
    )
    lines = interest.current_series(spark, base).where(F.col("geo") == geo)
    searches = lines.join(chosen, "term").groupBy("coin_id", F.year("month").alias("year")).agg(F.avg("interest").alias("interest"))
    market = closes.join(searches, ["coin_id", "year"], "full")
    before = market.select(
        "coin_id", (F.col("year") + 1).alias("year"), F.col("avg_close").alias("_close"), F.col("interest").alias("_interest")
    )
    series = ["survey", "dimension", "segment"]
    profile = profile_estimate(spark, base).where(F.col("geo") == geo)
    last_year = profile.select(*series, (F.col("year") + 1).alias("year"), F.col("share").alias("_share"))
    pairs = F.explode(F.array(*(F.struct(F.lit(r.coin_id).cast("long").alias("coin_id"), F.lit(r.symbol).alias("symbol")) for r in found)))
    if not found:
        pairs = F.explode(F.lit(None).cast("array<struct<coin_id: bigint, symbol: string>>"))
    return (
        profile.join(last_year, [*series, "year"], "left")
        .select(*series, "year", "share", "_share", pairs.alias("_asset"))
        .select(*series, "year", "share", "_share", "_asset.*")
        .join(market, ["coin_id", "year"], "left")
        .join(before, ["coin_id", "year"], "left")
        .select(
            *series,
            "year",
            "coin_id",
            "symbol",
            "share",
            (F.col("share") - F.col("_share")).alias("share_change"),
            "avg_close",
            F.when(F.col("_close") > 0, F.col("avg_close") / F.col("_close") - 1).alias("price_change"),
            "interest",
            (F.col("interest") - F.col("_interest")).alias("interest_change"),
        )
    )
