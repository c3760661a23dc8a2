"""Idempotent micro-batch sinks.

``write_batch`` stores the rows that a micro-batch emits under its id, so a
batch replayed after a failure replaces its earlier attempt instead of adding
to it.  ``latest_rows`` reads the table back as its current state: for every
key, the rows of the last batch that emitted it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinscope.operators.runs import read_last_of_each, write_run

BATCH = "batch_id"


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch's rows in place of an earlier attempt at it."""
    write_run(df.withColumn(BATCH, F.lit(batch_id).cast("long")), path, [BATCH])


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Current rows per key: those of the highest batch id that emitted the key."""
    rows = read_last_of_each(spark, path, f"{schema}, {BATCH} long", [BATCH])
    last = F.max(BATCH).over(Window.partitionBy(*keys))
    return rows.withColumn("_last", last).where(F.col(BATCH) == F.col("_last")).drop(BATCH, "_last")
