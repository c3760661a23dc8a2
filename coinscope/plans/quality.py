"""Data-quality, venue and coverage jobs over the price lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinscope.operators import cleaning, corrections, quality, timeseries, venues
from coinscope.functions.parsing import period_month
from coinscope.operators.cleaning import valid_price_lines
from coinscope.plans import interest as interest_plans
from coinscope.plans import prices as price_plans
from coinscope.plans import regimes as regime_plans
from coinscope.plans.store import stored
from coinscope.session import new_work_path
from coinscope.sources.tables import read_table


def bad_price_rows_quarantine(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write every rejected raw price line, with its reason, to a quarantine table."""
    rejected = cleaning.quarantine_price_lines(price_plans.raw_prices(spark, base))
    return stored(spark, rejected, "price-quarantine", out_dir)


def duplicate_price_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_lines(price_plans.raw_prices(spark, base))


def late_price_rows(spark: SparkSession, base: str, max_days: int = 2) -> DataFrame:
    return quality.late_lines(price_plans.raw_prices(spark, base), max_days)


def price_gap_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.file_coverage(price_plans.raw_prices(spark, base)).select(
        "source_file", "coin_id", "first_date", "last_date", "days_present", "missing_days"
    )


def conflicting_closes(spark: SparkSession, base: str) -> DataFrame:
    return quality.conflicting_closes(price_plans.prices(spark, base))


def venue_price_spread(spark: SparkSession, base: str) -> DataFrame:
    closes = venues.file_day_closes(price_plans.raw_prices(spark, base))
    return venues.venue_spread(closes).select(
        "coin_id", "date", "files", "min_close", "max_close", "spread"
    )


def consensus_close(spark: SparkSession, base: str) -> DataFrame:
    return venues.consensus_close(venues.file_day_closes(price_plans.raw_prices(spark, base)))


def outlier_closes(spark: SparkSession, base: str, threshold: float = 0.2) -> DataFrame:
    return venues.outlier_closes(venues.file_day_closes(price_plans.raw_prices(spark, base)), threshold)


def daily_gap_fill(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free daily closes per coin, missing days filled by linear interpolation."""
    return timeseries.fill_days(price_plans.daily_close(spark, base))


def coin_coverage_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per catalogued coin: files, clean rows, date range and whether interest links."""
    coins = price_plans.coins(spark, base)
    # One grouping: both distinct counts are pre-aggregated on their own values.
    clean = valid_price_lines(price_plans.raw_prices(spark, base)).groupBy("coin_id").agg(
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("quoted_ts", "close_value").alias("clean_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    terms = interest_plans.clean_interest_lines(spark, base).select("term").distinct()
    linked = coins.join(
        terms, coins["search_term"] == terms["term"], "left_semi"
    ).select("coin_id", F.lit(True).alias("has_interest"))
    return (
        coins.select("coin_id", "symbol")
        .join(clean, "coin_id", "left")
        .join(linked, "coin_id", "left")
        .select(
            "coin_id",
            "symbol",
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
            "first_date",
            "last_date",
            F.coalesce("has_interest", F.lit(False)).alias("has_interest"),
        )
    )


def stage_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts at each stage of the analysis as one seven-row table.

    One table of coin-months holds the valid lines, the distinct prices and
    the interest rows of each; the later stages are sums over it.
    """
    raw = price_plans.raw_prices(spark, base)
    lines = raw.agg(F.count(F.lit(1)).alias("raw_price_lines"))
    months = (
        valid_price_lines(raw)
        .groupBy("coin_id", "quoted_ts", F.col("close_value").alias("close"))
        .agg(F.count(F.lit(1)).alias("_lines"))
        .groupBy("coin_id", F.trunc("quoted_ts", "month").alias("month"))
        .agg(F.sum("_lines").alias("_lines"), F.count(F.lit(1)).alias("_prices"))
    )
    linked = regime_plans.linked_interest(spark, base).where(F.col("interest").isNotNull())
    interest_rows = linked.groupBy("coin_id", "month").agg(F.count(F.lit(1)).alias("_joined"))
    clean = months.join(interest_rows, ["coin_id", "month"], "left").agg(
        *(
            F.coalesce(total, F.lit(0)).cast("long").alias(stage)
            for stage, total in {
                "valid_price_lines": F.sum("_lines"),
                "clean_prices": F.sum("_prices"),
                "monthly_prices": F.count(F.lit(1)),
                "joined_months": F.sum("_joined"),
            }.items()
        )
    )
    raw_interest = interest_plans.raw_interest(spark, base)
    interest = raw_interest.agg(
        F.count(F.lit(1)).alias("raw_interest_lines"),
        F.count_if(period_month("period").isNotNull()).alias("clean_interest"),
    )
    out = None
    for counts in (lines, clean, interest):
        pairs = ", ".join(f"'{c}', `{c}`" for c in counts.columns)
        rows = counts.selectExpr(f"stack({len(counts.columns)}, {pairs}) AS (stage, rows)")
        out = rows if out is None else out.unionByName(rows)
    return out


def approx_daily_active_coins(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct coins per day from a mergeable HLL sketch, plus exact row counts."""
    valid = valid_price_lines(price_plans.raw_prices(spark, base))
    return valid.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("coin_id", 14)).cast("double").alias("active_coins"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_monthly_active_files(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct price files delivering valid lines per month."""
    valid = valid_price_lines(price_plans.raw_prices(spark, base))
    return valid.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source_file", 14)).cast("double").alias("files"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_monthly_close_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of clean closes per coin and month in one pass."""
    px = price_plans.prices(spark, base)
    q = F.percentile_approx("close", [0.25, 0.5, 0.75], 10000)
    return (
        px.groupBy("coin_id", F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "coin_id",
            "month",
            "n",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def price_corrections_upsert(
    spark: SparkSession, base: str, out_dir: str | None = None, days_per_job: int | None = None
) -> DataFrame:
    """Upsert daily arrival batches into a stored table by line identity and
    return the current, valid version of every line."""
    table = out_dir.rstrip("/") if out_dir else new_work_path(spark, "price-corrections")
    corrections.upsert_daily_batches(spark, price_plans.raw_prices(spark, base), table, days_per_job)
    return corrections.read_current(spark, table)


def venue_lead_lag(spark: SparkSession, base: str) -> DataFrame:
    """Which of two venues moves first, per coin and day lag."""
    return venues.venue_lead_lag(read_table(spark, base, "venue_prices"))
