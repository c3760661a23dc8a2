"""Incremental maintenance of the clean price table from daily arrival batches.

Applying the batch of a day cleans the lines that arrived on it and inserts the
keys that are not stored yet (see :mod:`coinscope.operators.runs`).  A key that
turns out to have arrived earlier than stored is inserted again with that time,
and readers keep the earliest.  The result therefore does not depend on the
order of the batches, on how many are applied at once, or on a batch being
applied twice or cut off by a stop.

The batches done are recorded with the number of their lines and the time of
the last.  A day that has grown since, or that turns up late, is applied again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coinscope.operators.cleaning import PRICE_KEY, attach_symbol, valid_price_lines
from coinscope.operators.runs import is_started, read_runs, write_run

STORED_SCHEMA = "coin_id bigint, quoted_ts timestamp_ntz, close double, first_ingested_at timestamp_ntz, quote_month date"
BATCH_SCHEMA = "ingest_day date, lines long, last_line timestamp_ntz"


def pending_days(spark: SparkSession, raw: DataFrame, table: str) -> list[Row]:
    """Arrival days of ``raw`` that are new or have changed, in order: one
    entry per calendar day, however many lines arrive per day."""
    now = raw.groupBy(F.to_date("ingested_at").alias("ingest_day")).agg(F.count(F.lit(1)).alias("lines"), F.max("ingested_at").alias("last_line"))
    done = read_runs(spark, f"{table}/batches", BATCH_SCHEMA)
    return sorted(now.join(done, now.columns, "left_anti").collect(), key=lambda d: d.ingest_day)


def batch_lines(spark: SparkSession, raw: DataFrame, days: Sequence[Row]) -> DataFrame:
    """The raw lines that arrived on ``days``.

    The day table is bounded by the calendar, so it is broadcast to the scan
    instead of shuffling the batch lines.
    """
    wanted = spark.createDataFrame([(d.ingest_day,) for d in days], "ingest_day date")
    return raw.join(F.broadcast(wanted), F.to_date("ingested_at") == F.col("ingest_day"), "left_semi")


def apply_pending(
    spark: SparkSession, raw: DataFrame, table: str, days_per_job: int | None, apply: Callable[[Sequence[Row]], None]
) -> None:
    """Apply every pending arrival day, oldest first, ``days_per_job`` at a
    time (all at once by default), and record each as done."""
    todo = pending_days(spark, raw, table)
    step = days_per_job or max(len(todo), 1)
    for i in range(0, len(todo), step):
        days = todo[i : i + step]
        apply(days)
        write_run(spark.createDataFrame(days, BATCH_SCHEMA), f"{table}/batches")


def apply_batches(spark: SparkSession, raw: DataFrame, table: str, days: Sequence[Row]) -> None:
    """Insert the clean price keys that first arrived on ``days``."""
    keys = (
        valid_price_lines(batch_lines(spark, raw, days))
        .groupBy("coin_id", "quoted_ts", F.col("close_value").alias("close"))
        .agg(F.min("ingested_at").alias("first_ingested_at"))
        .withColumn("quote_month", F.trunc("quoted_ts", "month"))
    )
    if is_started(spark, f"{table}/rows"):
        # Only the months that the batch quotes are read.
        months = [r[0] for r in keys.select("quote_month").distinct().collect()]
        stored = read_runs(spark, f"{table}/rows", STORED_SCHEMA).where(F.col("quote_month").isin(months))
        known = stored.select(*PRICE_KEY, F.col("first_ingested_at").alias("_known"))
        same = [keys[c] == known[c] for c in PRICE_KEY]
        keys = keys.join(known, [*same, F.col("_known") <= F.col("first_ingested_at")], "left_anti")
    write_run(keys.hint("rebalance", "quote_month"), f"{table}/rows", ["quote_month"])


def merge_daily_batches(spark: SparkSession, raw: DataFrame, table: str, days_per_job: int | None = None) -> None:
    """Bring the table up to date with every arrival day of ``raw``."""
    apply_pending(spark, raw, table, days_per_job, lambda days: apply_batches(spark, raw, table, days))


def read_stored(spark: SparkSession, coins: DataFrame, table: str) -> DataFrame:
    """The clean price table: coin_id, symbol, quoted_ts, date, close, first_ingested_at."""
    rows = read_runs(spark, f"{table}/rows", STORED_SCHEMA).groupBy(*PRICE_KEY).agg(F.min("first_ingested_at").alias("first_ingested_at"))
    return attach_symbol(rows, coins).select("coin_id", "symbol", "quoted_ts", F.to_date("quoted_ts").alias("date"), "close", "first_ingested_at")
