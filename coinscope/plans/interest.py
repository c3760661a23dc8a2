"""Search-interest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinscope.operators import cleaning
from coinscope.operators import interest as ops
from coinscope.plans.store import stored
from coinscope.sources.tables import read_table


def raw_interest(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "search_interest")


def clean_interest_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed monthly interest lines: export_file, term, geo, month, interest, fetched_at."""
    return cleaning.clean_interest(raw_interest(spark, base))


def clean_interest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw export lines and write the clean interest table; returns the stored rows."""
    return stored(spark, clean_interest_lines(spark, base), "clean-interest", out_dir)


def current_series(spark: SparkSession, base: str) -> DataFrame:
    """Unordered interest_series: distinct (term, geo, month, interest) of the current exports."""
    raw = raw_interest(spark, base)
    return ops.interest_series(cleaning.clean_interest(raw), raw)


def interest_series(spark: SparkSession, base: str) -> DataFrame:
    """Monthly line per (term, geo) from its most recent export, ordered by term, geo, month."""
    return current_series(spark, base).orderBy("term", "geo", "month")


def interest_peaks(spark: SparkSession, base: str) -> DataFrame:
    return ops.interest_peaks(current_series(spark, base))


def interest_yoy_change(spark: SparkSession, base: str) -> DataFrame:
    return ops.interest_yoy_change(current_series(spark, base)).select(
        "term", "geo", "month", "interest", "prev_year", "change"
    )


def interest_gap_fill(spark: SparkSession, base: str) -> DataFrame:
    return ops.interest_gap_fill(current_series(spark, base))


def interest_seasonality(spark: SparkSession, base: str) -> DataFrame:
    """How much of each month's interest recurs every year, per term and region."""
    return ops.seasonal_parts(interest_gap_fill(spark, base))


def interest_export_validation(spark: SparkSession, base: str) -> DataFrame:
    raw = raw_interest(spark, base)
    return ops.export_validation(cleaning.clean_interest(raw), raw)


def interest_rescaled(spark: SparkSession, base: str) -> DataFrame:
    """All exports of each term and region stitched onto the current export's scale."""
    raw = raw_interest(spark, base)
    return ops.rescale_exports(cleaning.clean_interest(raw), raw)


def interest_cross_term(spark: SparkSession, base: str) -> DataFrame:
    """Interest of all terms of each region on one common scale."""
    return ops.cross_term_interest(cleaning.clean_interest(read_table(spark, base, "interest_comparisons")))
