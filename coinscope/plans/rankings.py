"""Ranking-board and catalogue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinscope.operators import catalog, rankings, timeseries
from coinscope.plans import prices as price_plans
from coinscope.sources.tables import read_table


def listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "coin_rankings")


def ranking_amounts_parse(spark: SparkSession, base: str) -> DataFrame:
    return rankings.parse_amounts(listings(spark, base))


def rank_history(spark: SparkSession, base: str) -> DataFrame:
    return rankings.rank_history(listings(spark, base))


def latest_rankings(spark: SparkSession, base: str) -> DataFrame:
    return (
        rankings.latest_snapshots(listings(spark, base))
        .select("listing_id", "board", "snapshot_at", "rank", "coin_name", "symbol", "price_usd")
        .orderBy("board", "rank")
    )


def market_cap_share(spark: SparkSession, base: str) -> DataFrame:
    return rankings.market_cap_share(listings(spark, base))


def symbol_alias_lookup(spark: SparkSession, base: str) -> DataFrame:
    return catalog.alias_lookup(price_plans.coins(spark, base))


def symbol_resolution(spark: SparkSession, base: str) -> DataFrame:
    return catalog.resolve_symbols(listings(spark, base), price_plans.coins(spark, base))


def ranking_vs_price_check(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot prices against the clean daily close of the same coin and day."""
    board = listings(spark, base)
    resolved = catalog.resolve_symbols(board, price_plans.coins(spark, base)).where(
        F.col("coin_id").isNotNull()
    )
    linked = (
        board.where(F.col("price_usd").isNotNull())
        .select("listing_id", F.to_date("snapshot_at").alias("date"), "price_usd")
        .join(resolved.select("listing_id", "coin_id"), "listing_id")
    )
    daily = timeseries.daily_close(price_plans.prices(spark, base)).select("coin_id", "date", "daily_close")
    rel = F.when(F.col("daily_close") > 0, F.col("price_usd") / F.col("daily_close") - 1.0)
    return linked.join(daily, ["coin_id", "date"]).select(
        "listing_id", "coin_id", "date", "price_usd", "daily_close", rel.alias("rel_diff")
    )
