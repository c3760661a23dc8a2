"""Data-quality reports over raw and clean price lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinscope.functions.parsing import quoted_timestamp
from coinscope.operators.cleaning import valid_price_lines


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Groups of raw lines equal in every column (NULL equal to NULL), size > 1."""
    cols = raw.columns
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("source_file", "line_no", "quoted_at", "close", "ingested_at", "copies")
    )


def late_lines(raw: DataFrame, max_days: int = 2) -> DataFrame:
    """Lines with a valid day that arrived more than ``max_days`` whole days later.

    Lateness is counted in whole days, rounded down, from the start of the
    quoted date to ``ingested_at``; the close is not checked.
    """
    day_start = F.to_date(quoted_timestamp("quoted_at")).cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", day_start, F.col("ingested_at"))
    lateness = F.floor(seconds / F.lit(86400)).cast("int")
    return (
        raw.withColumn("date", F.to_date(quoted_timestamp("quoted_at")))
        .where(F.col("date").isNotNull())
        .withColumn("lateness_days", lateness)
        .where(F.col("lateness_days") > max_days)
        .select("source_file", "line_no", "coin_id", "date", "ingested_at", "lateness_days")
    )


def file_coverage(raw: DataFrame) -> DataFrame:
    """Per price file: valid date range, days present and days missing inside it."""
    valid = valid_price_lines(raw)
    return (
        valid.groupBy("source_file")
        .agg(
            F.min("coin_id").alias("coin_id"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("days_present"),
        )
        .withColumn(
            "missing_days",
            (F.datediff("last_date", "first_date") + 1 - F.col("days_present")).cast("bigint"),
        )
    )


def conflicting_closes(prices: DataFrame) -> DataFrame:
    """Coin-days whose clean rows hold at least two distinct closes."""
    return (
        prices.groupBy("coin_id", "date")
        .agg(
            F.count_distinct("close").alias("n_closes"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(F.col("n_closes") >= 2)
    )
