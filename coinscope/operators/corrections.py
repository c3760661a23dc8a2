"""Corrections: re-sent price lines replace their earlier versions.

A line is identified by (source_file, line_no, trimmed quoted_at).  Its
current version has the latest ``ingested_at``; among versions tied on it,
the greatest close text wins.

Each daily arrival batch stores, per line identity, the best version it
delivered, and reading keeps the best stored version of each identity.  A batch
applied twice or out of order changes nothing.  Both choices are a max over a
struct, computed map-side, so a line re-sent many times never needs a sort or a
window.  Lines without a real day are never valid and are not stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coinscope.functions.parsing import close_value, is_valid_quote_day, quoted_timestamp
from coinscope.operators import incremental
from coinscope.operators.runs import read_runs, write_run

IDENTITY = ["source_file", "line_no", "day_text"]
VERSIONS_SCHEMA = (
    "source_file string, line_no bigint, day_text string, coin_id bigint, quoted_at string, "
    "close string, ingested_at timestamp_ntz"
)


def _best_versions(lines: DataFrame) -> DataFrame:
    version = F.struct("ingested_at", "close", "coin_id", "quoted_at")
    best = lines.groupBy(*IDENTITY).agg(F.max(version).alias("_v"))
    return best.select(
        *IDENTITY,
        F.col("_v.coin_id").alias("coin_id"),
        F.col("_v.quoted_at").alias("quoted_at"),
        F.col("_v.close").alias("close"),
        F.col("_v.ingested_at").alias("ingested_at"),
    )


def _with_identity(raw: DataFrame) -> DataFrame:
    return raw.withColumn("day_text", F.trim("quoted_at"))


def valid_current(versions: DataFrame) -> DataFrame:
    """Parse the current versions; identities whose current version is invalid give no row."""
    current = versions.select(
        "source_file",
        "line_no",
        "coin_id",
        quoted_timestamp("quoted_at").alias("quoted_ts"),
        close_value("close").alias("close"),
        "ingested_at",
    )
    return current.where(F.col("quoted_ts").isNotNull() & F.col("close").isNotNull())


def current_versions(raw: DataFrame) -> DataFrame:
    """The latest valid version of every line identity, computed in one pass."""
    return valid_current(_best_versions(_with_identity(raw)))


def upsert_batches(spark: SparkSession, raw: DataFrame, table: str, days: Sequence[Row]) -> None:
    """Store the best version of each line that arrived on ``days``."""
    lines = incremental.batch_lines(spark, raw, days).where(is_valid_quote_day("quoted_at"))
    write_run(_best_versions(_with_identity(lines)), f"{table}/rows")


def upsert_daily_batches(spark: SparkSession, raw: DataFrame, table: str, days_per_job: int | None = None) -> None:
    """Bring the table up to date with every arrival day of ``raw``."""
    incremental.apply_pending(spark, raw, table, days_per_job, lambda days: upsert_batches(spark, raw, table, days))


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The stored table's current, valid version of every line."""
    return valid_current(_best_versions(read_runs(spark, f"{table}/rows", VERSIONS_SCHEMA)))
