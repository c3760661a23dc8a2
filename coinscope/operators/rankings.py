"""Ranking-board snapshots: parsed amounts, rank history and market-cap shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinscope.functions.parsing import money_value, normalized_key, percent_value


def parse_amounts(listings: DataFrame) -> DataFrame:
    """Money and percentage texts of each listing as numbers."""
    return listings.select(
        "listing_id",
        "board",
        "snapshot_at",
        "rank",
        normalized_key("symbol").alias("symbol"),
        "price_usd",
        money_value("market_cap").alias("market_cap_usd"),
        money_value("vol_24h").alias("vol_24h_usd"),
        percent_value("total_vol").alias("total_vol_share"),
        percent_value("chg_24h").alias("chg_24h"),
        percent_value("chg_7d").alias("chg_7d"),
    )


def rank_history(listings: DataFrame) -> DataFrame:
    """Each listing's rank with the rank of the same (board, symbol) on the
    board's previous snapshot.

    Gaps are not bridged: when the symbol is missing from the board's
    previous snapshot, ``prev_rank`` is NULL.  A symbol listed twice on one
    snapshot looks back to the smallest rank it had on the earlier snapshot.
    """
    rows = listings.select(
        "listing_id", "board", "snapshot_at", normalized_key("symbol").alias("symbol"), "rank"
    )
    snapshots = rows.select("board", "snapshot_at").distinct()
    w = Window.partitionBy("board").orderBy("snapshot_at")
    previous_snapshot = snapshots.withColumn("_prev_at", F.lag("snapshot_at").over(w))
    best_rank = rows.groupBy("board", "symbol", "snapshot_at").agg(
        F.min("rank").alias("prev_rank")
    ).withColumnRenamed("snapshot_at", "_prev_at")
    return (
        rows.join(previous_snapshot, ["board", "snapshot_at"], "left")
        .join(best_rank, ["board", "symbol", "_prev_at"], "left")
        .withColumn("rank_change", (F.col("prev_rank") - F.col("rank")).cast("int"))
        .select("listing_id", "board", "snapshot_at", "symbol", "rank", "prev_rank", "rank_change")
    )


def latest_snapshots(listings: DataFrame) -> DataFrame:
    """Rows of the most recent snapshot of every board."""
    latest = listings.groupBy("board").agg(F.max("snapshot_at").alias("snapshot_at"))
    return listings.join(latest, ["board", "snapshot_at"], "left_semi")


def market_cap_share(listings: DataFrame) -> DataFrame:
    """Each listing's share of the total parsed market cap of its snapshot."""
    parsed = listings.select(
        "listing_id", "board", "snapshot_at", money_value("market_cap").alias("market_cap_usd")
    )
    totals = parsed.groupBy("board", "snapshot_at").agg(F.sum("market_cap_usd").alias("total_cap"))
    share = F.when(
        F.col("market_cap_usd").isNotNull() & (F.col("total_cap") != 0),
        F.col("market_cap_usd") / F.col("total_cap"),
    )
    return parsed.join(totals, ["board", "snapshot_at"], "left").select(
        "listing_id", "board", "snapshot_at", "market_cap_usd", "total_cap", share.alias("cap_share")
    )
