"""Investor-survey series: grids of years, interpolation and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinscope.operators.interpolate import interpolate_linear, year_grid

SERIES = ["survey", "geo", "dimension", "segment"]


def normalized(survey: DataFrame) -> DataFrame:
    """Survey rows with ``segment`` trimmed and lower-cased."""
    return survey.withColumn("segment", F.lower(F.trim("segment")))


def yearly_shares(survey: DataFrame) -> DataFrame:
    """Mean of the non-null shares per series and year, over all releases."""
    return normalized(survey).groupBy(*SERIES, "year").agg(F.avg("share").alias("share"))


def dense_year_grid(survey: DataFrame, start: int, end: int) -> DataFrame:
    """Every series on every year ``start..end``; unknown years get a NULL share.

    Years outside the range are dropped.
    """
    shares = yearly_shares(survey)
    grid = year_grid(shares, SERIES, start, end)
    return grid.join(shares, SERIES + ["year"], "left").select(*SERIES, "year", "share")


def profile_estimate(survey: DataFrame, start: int, end: int) -> DataFrame:
    """The dense grid with gaps filled by linear interpolation between known years.

    Years before the first known year stay NULL; years after the last repeat
    it.  Shares are not rescaled to total 100.
    """
    grid = dense_year_grid(survey, start, end)
    return interpolate_linear(grid, SERIES, "year", "share").select(*SERIES, "year", "share")


def share_totals(survey: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Sum of segment shares per (survey, geo, dimension, year) and whether it is ~100."""
    shares = yearly_shares(survey)
    return (
        shares.groupBy("survey", "geo", "dimension", "year")
        .agg(
            F.count("share").alias("segments"),
            F.sum("share").alias("total"),
        )
        .withColumn("complete", F.coalesce(F.abs(F.col("total") - 100.0) <= tolerance, F.lit(False)))
    )


def release_conflicts(survey: DataFrame) -> DataFrame:
    """Series-years published more than once with different share values."""
    rows = normalized(survey)
    keys = SERIES + ["year"]
    latest_day = F.max("published_on").over(Window.partitionBy(*keys))
    stats = rows.groupBy(*keys).agg(
        F.count_distinct("share").alias("_values"),
        F.count_distinct("published_on").alias("releases"),
        F.min("share").alias("min_share"),
        F.max("share").alias("max_share"),
    )
    latest = (
        rows.withColumn("_latest_day", latest_day)
        .where(F.col("published_on") == F.col("_latest_day"))
        .groupBy(*keys)
        .agg(F.avg("share").alias("latest_share"))
    )
    return (
        stats.where(F.col("_values") >= 2)
        .join(latest, keys, "left")
        .select(*keys, "releases", "min_share", "max_share", "latest_share")
    )
