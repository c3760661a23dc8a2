"""As-of joins: each row with the latest value that was known at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str, values: Sequence[str], latest: Sequence[str] = ()
) -> DataFrame:
    """Every row of ``left`` with ``values`` of the last row of ``right`` at or before it.

    Both sides are matched on the columns ``by``; among rows of ``right`` with
    one time, the greatest by the columns ``latest`` counts.  Rows of ``left``
    without an earlier one keep NULL values; none is lost or repeated.

    Both sides are put in one order per key and read once, so the cost grows
    with their rows, not with their pairs.  The rows of one key are sorted in one
    task: join series whose length is bounded, such as daily prices of a coin.
    """
    order = [f"_latest{i}" for i in range(len(latest))]
    nothing = right.select(*latest).schema
    asked = left.select(
        *by,
        F.col(left_time).alias("_time"),
        F.lit(True).alias("_asks"),
        *(F.lit(None).cast(f.dataType).alias(o) for f, o in zip(nothing, order, strict=True)),
        F.struct(*left.columns).alias("_row"),
    )
    known = right.select(
        *by,
        F.col(right_time).alias("_time"),
        F.lit(False).alias("_asks"),
        *(F.col(c).alias(o) for c, o in zip(latest, order, strict=True)),
        F.struct(*values).alias("_known"),
    )
    so_far = Window.partitionBy(*by).orderBy("_time", "_asks", *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(known, allowMissingColumns=True)
    return both.withColumn("_known", F.last("_known", ignorenulls=True).over(so_far)).where("_asks").select("_row.*", "_known.*")
