"""Cross-venue comparison: each price file is one coin on one venue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinscope.operators.cleaning import valid_price_lines


def file_day_closes(raw: DataFrame) -> DataFrame:
    """One close per (coin, date, file): the mean of the file's distinct
    (quoted_ts, close) values on that date, among valid lines."""
    distinct = (
        valid_price_lines(raw)
        .select("coin_id", "date", "source_file", "quoted_ts", F.col("close_value").alias("close"))
        .distinct()
    )
    return distinct.groupBy("coin_id", "date", "source_file").agg(
        F.avg("close").alias("file_close")
    )


def venue_spread(day_closes: DataFrame) -> DataFrame:
    """Coin-days quoted by at least two files, with the spread of their closes."""
    return (
        day_closes.groupBy("coin_id", "date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("file_close").alias("min_close"),
            F.max("file_close").alias("max_close"),
        )
        .where(F.col("files") >= 2)
        .withColumn(
            "spread",
            F.when(
                F.col("min_close") > 0,
                (F.col("max_close") - F.col("min_close")) / F.col("min_close"),
            ),
        )
    )


def consensus_close(day_closes: DataFrame) -> DataFrame:
    """Median of the file closes per coin-day (mean of the two middle values
    for an even count).

    A coin-day has one close per file that quotes it, so the values held
    for one median are bounded by the number of venues, not by data volume.
    """
    return day_closes.groupBy("coin_id", "date").agg(
        F.count(F.lit(1)).alias("files"),
        F.median("file_close").alias("consensus_close"),
    )


def outlier_closes(day_closes: DataFrame, threshold: float = 0.2, min_files: int = 3) -> DataFrame:
    """File closes more than ``threshold`` away from the coin-day consensus."""
    consensus = consensus_close(day_closes).where(
        (F.col("files") >= min_files) & (F.col("consensus_close") > 0)
    )
    deviation = F.col("file_close") / F.col("consensus_close") - F.lit(1.0)
    return (
        day_closes.join(consensus, ["coin_id", "date"])
        .withColumn("deviation", deviation)
        .where(F.abs("deviation") > threshold)
        .select("coin_id", "date", "source_file", "file_close", "consensus_close", "deviation")
    )


def venue_returns(lines: DataFrame) -> DataFrame:
    """Daily change of each coin's close on each venue: the mean of the day's
    distinct closes against the previous calendar day's, where that is above 0."""
    daily = (
        valid_price_lines(lines)
        .select("coin_id", "venue", "date", "close_value")
        .distinct()
        .groupBy("coin_id", "venue", "date")
        .agg(F.avg("close_value").alias("_close"))
    )
    w = Window.partitionBy("coin_id", "venue").orderBy("date")
    before = F.when(F.lag("date").over(w) == F.date_sub("date", 1), F.lag("_close").over(w))
    change = daily.withColumn("_before", before).where("_before > 0")
    return change.select("coin_id", "venue", "date", (F.col("_close") / F.col("_before") - 1).alias("ret"))


def venue_lead_lag(lines: DataFrame, max_lag: int = 3) -> DataFrame:
    """Correlation of two venues' daily returns at day lags, and who leads.

    A positive lag pairs ``venue_a``'s return with a later one of ``venue_b``,
    so ``venue_a`` moves first.  ``leader`` is set when the best lags all have
    one sign.
    """
    returns = venue_returns(lines)
    lag = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag")
    a = returns.select("coin_id", F.col("venue").alias("venue_a"), "date", F.col("ret").alias("_a"), lag)
    a = a.withColumn("date", F.date_add("date", F.col("lag")))
    b = returns.select("coin_id", F.col("venue").alias("venue_b"), "date", F.col("ret").alias("_b"))
    flat = ((F.max("_a") - F.min("_a")) <= 1e-12) | ((F.max("_b") - F.min("_b")) <= 1e-12)
    found = (
        a.join(b, ["coin_id", "date"])
        .where("venue_a < venue_b")
        .groupBy("coin_id", "venue_a", "venue_b", "lag")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.when(
                (F.count(F.lit(1)) >= 3) & ~flat,
                F.try_divide(F.covar_samp("_a", "_b"), F.stddev_samp("_a") * F.stddev_samp("_b")),
            ).alias("correlation"),
        )
    )
    venues = ["coin_id", "venue_a", "venue_b"]
    every = found.select(*venues).distinct().select(*venues, lag).join(found, [*venues, "lag"], "left")
    w = Window.partitionBy(*venues)
    best = F.when(F.col("correlation") >= F.max("correlation").over(w) - 1e-9, F.col("lag"))
    leader = F.when(F.min("_best").over(w) > 0, F.col("venue_a")).when(F.max("_best").over(w) < 0, F.col("venue_b"))
    return every.withColumn("_best", best).select(
        *venues, F.col("lag").cast("int").alias("lag"), F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "correlation", leader.alias("leader")
    )
