"""Jobs that store tables or state: incremental merges, partitioned writes,
streams, and the full report run.

Every job writes below a folder it is given (``out_dir``).  When none is given
it takes a new folder under the session's checkpoint root, so each call starts
from an empty state.  Passing the same ``out_dir`` again resumes or reruns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinscope.operators import incremental
from coinscope.operators.regimes import DEFAULT_K, regime_centroids
from coinscope.operators.runs import read_last, read_last_of_each, write_run
from coinscope.plans import prices as price_plans
from coinscope.plans import regimes as regime_plans
from coinscope.session import new_work_path
from coinscope.streaming import jobs as streams
from coinscope.streaming.sources import table_stream


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_path(spark, purpose)


def clean_prices_incremental(
    spark: SparkSession, base: str, out_dir: str | None = None, days_per_job: int | None = None
) -> DataFrame:
    """Merge daily arrival batches into a stored clean price table; rerunnable.

    Returns the stored table: clean price rows with ``first_ingested_at``.
    """
    table = _out(spark, out_dir, "clean-prices-incremental")
    incremental.merge_daily_batches(spark, price_plans.raw_prices(spark, base), table, days_per_job)
    return incremental.read_stored(spark, price_plans.coins(spark, base), table)


PARTITIONED_SCHEMA = "coin_id bigint, quoted_ts timestamp_ntz, date date, close double, symbol string, year int"
PARTITIONS = ["symbol", "year"]


def write_partitioned_prices(spark: SparkSession, clean: DataFrame, path: str) -> None:
    """Write clean prices partitioned by symbol and year.

    Rows are rebalanced on the symbol first, so one task makes a symbol's folder
    and its files, while adaptive execution splits a symbol that holds a very
    large share of all rows (a dominant coin).  The write replaces
    exactly the partitions it contains; others keep their earlier rows.
    """
    rows = clean.withColumn("year", F.year("date")).hint("rebalance", "symbol")
    write_run(rows, path, PARTITIONS)


def read_partitioned_prices(spark: SparkSession, path: str) -> DataFrame:
    """The current partitioned price table; filters on symbol and year prune its folders."""
    return read_last_of_each(spark, path, PARTITIONED_SCHEMA, PARTITIONS)


def price_partitioned_write(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Store clean prices by symbol and year; return one row per stored partition."""
    path = _out(spark, out_dir, "prices-by-symbol-year")
    write_partitioned_prices(spark, price_plans.clean_price_rows(spark, base), path)
    return read_partitioned_prices(spark, path).groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("coin_id").alias("coins")
    )


def price_stream_clean(
    spark: SparkSession, base: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Clean price lines as a stream, each clean key emitted once; returns the sink."""
    root = _out(spark, out_dir, "price-stream-clean")
    lines = table_stream(spark, base, "daily_prices", files_per_batch)
    streams.run_price_stream_clean(lines, f"{root}/rows", f"{root}/checkpoint")
    return streams.read_clean_stream_output(spark, f"{root}/rows", price_plans.coins(spark, base))


def monthly_price_stream(
    spark: SparkSession, base: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming monthly mean closes that ignore lines arriving after the cutoff."""
    root = _out(spark, out_dir, "monthly-price-stream")
    lines = table_stream(spark, base, "daily_prices", files_per_batch)
    streams.run_monthly_price_stream(lines, f"{root}/monthly", f"{root}/checkpoint")
    return streams.read_monthly_stream_output(spark, f"{root}/monthly")


def gap_fill_stream(
    spark: SparkSession, base: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Gap-free daily closes per coin, kept up to date from streamed price lines.

    Ends with the same table as the batch job ``daily_gap_fill``, in whatever
    order and however late the lines arrive.
    """
    root = _out(spark, out_dir, "gap-fill-stream")
    lines = table_stream(spark, base, "daily_prices", files_per_batch)
    streams.run_gap_fill_stream(spark, lines, root, f"{root}/checkpoint")
    return streams.read_gap_fill_output(spark, root)


def interest_stream_latest(
    spark: SparkSession, base: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Current interest line per (term, geo) maintained from streamed export lines."""
    root = _out(spark, out_dir, "interest-stream-latest")
    lines = table_stream(spark, base, "search_interest", files_per_batch)
    streams.run_interest_stream_latest(lines, f"{root}/series", f"{root}/checkpoint")
    return streams.read_interest_stream_output(spark, f"{root}/series")


CENTROID_SCHEMA = "coin_id bigint, cluster int, centre_price double, centre_interest double"


def store_regime_centroids(spark: SparkSession, base: str, path: str, k: int = DEFAULT_K) -> DataFrame:
    """Fit the regime model of every coin and store its centres at ``path``.

    Readers see the last fit that was stored completely.
    """
    centroids = regime_centroids(regime_plans.market_regimes(spark, base, k=k))
    write_run(centroids, path)
    return read_regime_centroids(spark, path)


def read_regime_centroids(spark: SparkSession, path: str) -> DataFrame:
    """The centres of the latest stored fit."""
    return read_last(spark, path, CENTROID_SCHEMA)


def regime_centroids_stored(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Fitted regime centres per coin, stored for reuse on new months."""
    return store_regime_centroids(spark, base, f"{_out(spark, out_dir, 'regime-centroids')}/centres")


def regime_stream_assign(
    spark: SparkSession, months: DataFrame, centroids_path: str, out_dir: str
) -> DataFrame:
    """Label a stream of coin-months with the nearest stored regime centre."""
    centroids = read_regime_centroids(spark, centroids_path)
    streams.run_regime_stream_assign(months, centroids, f"{out_dir}/rows", f"{out_dir}/checkpoint")
    return spark.read.schema("coin_id bigint, month date, cluster int, regime string").parquet(
        f"{out_dir}/rows"
    )
