"""The coin catalogue: ticker and alias lookups, coverage per coin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinscope.functions.parsing import normalized_key


def alias_lookup(coins: DataFrame) -> DataFrame:
    """Every ticker and alias of every coin, normalized, with ambiguity flags.

    Keys are trimmed and upper-cased; empty keys and NULL aliases are skipped.
    ``source`` is 'symbol' when the coin's own symbol gives the key, else
    'alias'.  ``coins`` counts the distinct coins sharing the key.
    """
    symbols = coins.select(
        "coin_id", normalized_key("symbol").alias("lookup_key"), F.lit(0).alias("_from_alias")
    )
    aliases = coins.select(
        "coin_id", F.explode("aliases").alias("_alias")
    ).select("coin_id", normalized_key("_alias").alias("lookup_key"), F.lit(1).alias("_from_alias"))
    keys = (
        symbols.unionByName(aliases)
        .where(F.col("lookup_key").isNotNull() & (F.col("lookup_key") != ""))
        .groupBy("lookup_key", "coin_id")
        .agg(F.min("_from_alias").alias("_from_alias"))
    )
    per_key = keys.groupBy("lookup_key").agg(F.count(F.lit(1)).alias("coins"))
    return (
        keys.join(per_key, "lookup_key")
        .select(
            "lookup_key",
            "coin_id",
            F.when(F.col("_from_alias") == 0, F.lit("symbol")).otherwise(F.lit("alias")).alias("source"),
            "coins",
            (F.col("coins") > 1).alias("ambiguous"),
        )
    )


def resolve_symbols(listings: DataFrame, coins: DataFrame) -> DataFrame:
    """Match listings to catalogued coins by symbol, settling ties by name.

    ``status`` is 'unique' (one candidate), 'by_name' (several candidates,
    exactly one with the listing's name), 'ambiguous' or 'unknown'.
    """
    catalogue = coins.select(
        "coin_id",
        normalized_key("symbol").alias("symbol"),
        F.lower(F.trim("coin_name")).alias("_cname"),
    )
    listed = listings.select(
        "listing_id",
        normalized_key("symbol").alias("symbol"),
        F.lower(F.trim("coin_name")).alias("_lname"),
    )
    matched = (
        listed.join(catalogue, "symbol", "left")
        .groupBy("listing_id", "symbol")
        .agg(
            F.count("coin_id").alias("candidates"),
            F.min("coin_id").alias("_only"),
            F.count_if(F.col("_cname") == F.col("_lname")).alias("_named"),
            F.min(F.when(F.col("_cname") == F.col("_lname"), F.col("coin_id"))).alias("_by_name"),
        )
    )
    status = (
        F.when(F.col("candidates") == 0, F.lit("unknown"))
        .when(F.col("candidates") == 1, F.lit("unique"))
        .when(F.col("_named") == 1, F.lit("by_name"))
        .otherwise(F.lit("ambiguous"))
    )
    coin_id = (
        F.when(F.col("candidates") == 1, F.col("_only"))
        .when((F.col("candidates") > 1) & (F.col("_named") == 1), F.col("_by_name"))
    )
    return matched.select(
        "listing_id", "symbol", "candidates", coin_id.alias("coin_id"), status.alias("status")
    )
