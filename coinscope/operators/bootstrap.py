"""How certain group means are: Poisson bootstrap in one pass.

A bootstrap sample of a large table is a Poisson(1) number of copies of each
row.  Those numbers come from a hash of the row's key and the sample's number, so
every sample is taken where the rows are, results repeat exactly, and only sums
per group and sample are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def poisson_copies(*key: Column | str) -> Column:
    """A Poisson(1) number drawn by a hash of ``key``."""
    share = F.pmod(F.xxhash64(*key), F.lit(1 << 40)) / float(1 << 40)
    below = [sum(exp(-1) / factorial(i) for i in range(n + 1)) for n in range(12)]
    return sum(((share >= b).cast("int") for b in below), F.lit(0))


def mean_ranges(
    df: DataFrame, groups: Sequence[str], values: Sequence[str], row_key: Sequence[str], samples: int = 400, level: float = 0.95
) -> DataFrame:
    """Mean of each value per group, with the range that holds the true mean
    with a confidence of ``level``: ``<value>``, ``<value>_low``, ``<value>_high``.

    ``row_key`` tells rows apart; rows equal in it are drawn together.  NULL
    values are left out.  A group of one row has a range without width.
    """
    drawn = df.withColumn("_sample", F.explode(F.sequence(F.lit(0), F.lit(samples))))
    # Sample 0 is the table itself.
    drawn = drawn.withColumn("_copies", F.when(F.col("_sample") == 0, 1).otherwise(poisson_copies("_sample", *row_key)))
    means = drawn.groupBy(*groups, "_sample").agg(
        F.count_if(F.col("_sample") == 0).alias("_rows"),
        *(F.try_divide(F.sum(F.col("_copies") * F.col(v)), F.sum(F.when(F.col(v).isNotNull(), F.col("_copies")))).alias(v) for v in values),
    )
    tail, out = (1 - level) / 2, []
    for v in values:
        sampled = F.when(F.col("_sample") > 0, F.col(v))
        out += [
            F.max(F.when(F.col("_sample") == 0, F.col(v))).alias(v),
            F.percentile(sampled, F.lit(tail)).alias(f"{v}_low"),
            F.percentile(sampled, F.lit(1 - tail)).alias(f"{v}_high"),
        ]
    return means.groupBy(*groups).agg(F.sum("_rows").alias("rows"), *out)
