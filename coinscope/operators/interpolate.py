"""Regular grids and linear interpolation within groups.

Both work on any number of series at once: the grid is generated per series
with ``sequence``/``explode`` and the gaps are filled with running windows
partitioned by the series key.  Windows use running frames only (from the
start of the partition to the current row, in ascending and in descending
order), which Spark evaluates in one pass; a frame that ends at
``unboundedFollowing`` would be re-evaluated for every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def year_grid(series: DataFrame, keys: Sequence[str], start: int, end: int, year_col: str = "year") -> DataFrame:
    """Every distinct series in ``series`` crossed with the years ``start..end``."""
    if start > end:
        raise ValueError(f"start year {start} is after end year {end}")
    return (
        series.select(*keys)
        .distinct()
        .withColumn(year_col, F.explode(F.sequence(F.lit(start), F.lit(end))))
    )


def span_grid(
    df: DataFrame, keys: Sequence[str], time_col: str, step: str = "day"
) -> DataFrame:
    """Per series, every date (``step='day'``) or month start (``step='month'``)
    from its first to its last ``time_col`` value.

    The grid of one series is bounded by its calendar span, not by its number
    of input rows.
    """
    interval = F.expr("INTERVAL 1 DAY") if step == "day" else F.expr("INTERVAL 1 MONTH")
    bounds = df.groupBy(*keys).agg(F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"))
    return bounds.select(
        *keys, F.explode(F.sequence("_lo", "_hi", interval)).alias(time_col)
    )


def interpolate_linear(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str | None = None,
    position_col: str | None = None,
) -> DataFrame:
    """Fill NULLs of ``value_col`` by straight lines between known values.

    Within each series (``keys``), ordered by ``order_col``:

    * known values stay;
    * a gap between two known values gets the straight-line value, measured
      on ``position_col`` (a number; defaults to ``order_col``);
    * leading gaps stay NULL and trailing gaps repeat the last known value.

    These are the edge rules of pandas' default linear interpolation:
    ``[null, 1, null, null, 7, null]`` becomes ``[null, 1, 3, 5, 7, 7]``.
    """
    out_col = out_col or value_col
    pos = F.col(position_col or order_col).cast("double")
    known = F.when(F.col(value_col).isNotNull(), F.struct(pos.alias("t"), F.col(value_col).cast("double").alias("v")))
    forward = Window.partitionBy(*keys).orderBy(F.col(order_col).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    backward = Window.partitionBy(*keys).orderBy(F.col(order_col).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_ends = df.withColumn("_known", known).withColumn(
        "_prev", F.last("_known", ignorenulls=True).over(forward)
    ).withColumn("_next", F.last("_known", ignorenulls=True).over(backward))
    prev_t, prev_v = F.col("_prev.t"), F.col("_prev.v")
    next_t, next_v = F.col("_next.t"), F.col("_next.v")
    here = pos
    filled = (
        F.when(F.col(value_col).isNotNull(), F.col(value_col).cast("double"))
        .when(
            F.col("_prev").isNotNull() & F.col("_next").isNotNull(),
            prev_v + (next_v - prev_v) * (here - prev_t) / (next_t - prev_t),
        )
        .when(F.col("_prev").isNotNull(), prev_v)
    )
    return with_ends.withColumn(out_col, filled).drop("_known", "_prev", "_next")
