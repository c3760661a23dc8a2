"""Top-k rows per group that stays balanced when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each group is first cut to k candidates inside this many hash buckets.
DEFAULT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    bucket_col: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    Two phases keep a very large group from landing in one task: rows are
    first ranked inside (group, bucket) pairs, where the bucket is a hash of
    ``bucket_col``, and only the best ``k`` of each pair survive.  The final
    ranking then sorts at most ``k * buckets`` candidates per group.  ``order``
    must be a total order (end it with a unique column) for stable results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates = df
    if bucket_col is not None:
        bucket = F.pmod(F.xxhash64(F.col(bucket_col)), F.lit(buckets))
        local = Window.partitionBy(*group_cols, bucket).orderBy(*order)
        candidates = (
            df.withColumn("_local_rank", F.row_number().over(local))
            .where(F.col("_local_rank") <= k)
            .drop("_local_rank")
        )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
