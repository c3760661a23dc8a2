"""Files that mostly repeat each other, found without comparing all pairs.

A file is the set of its points.  MinHash sketches estimate how much two sets
share: the least hashes of two sets agree as often as the sets overlap.
Sketches are cut into bands, and only files with an equal band are compared,
point by point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sets that share 80% of their points agree in a whole band with a
# probability of 1 - (1 - 0.8^4)^20, over 99.99%.
BANDS = 20
BAND_ROWS = 4


def sketch_bands(points: DataFrame, name: str, point: Sequence[str]) -> DataFrame:
    """``(name, band, key)``: the bands of every set's MinHash sketch."""
    hashed = points.select(name, F.xxhash64(*point).alias("_point"))
    least = [F.min(F.xxhash64("_point", F.lit(i))) for i in range(BANDS * BAND_ROWS)]
    bands = [F.xxhash64(*least[i * BAND_ROWS : (i + 1) * BAND_ROWS]) for i in range(BANDS)]
    return hashed.groupBy(name).agg(F.array(*bands).alias("_bands")).select(name, F.posexplode("_bands").alias("band", "key"))


def similar_sets(points: DataFrame, name: str, point: Sequence[str], min_similarity: float = 0.8, min_points: int = 1) -> DataFrame:
    """``(a, b, shared, similarity)`` of sets that share most of their points.

    ``points`` holds distinct rows of a set's ``name`` and the columns
    ``point``.  ``similarity`` is the number of shared points over that of the
    points in either set.  Listed pairs are exact; a pair at the limit is
    missed with a probability below 0.01%.
    """
    sizes = points.groupBy(name).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_points)
    bands = sketch_bands(points.join(sizes, name, "left_semi"), name, point).join(sizes, name)
    a, b = (bands.select("band", "key", F.col(name).alias(s), F.col("size").alias(f"size_{s}")) for s in "ab")
    alike = F.least("size_a", "size_b") >= min_similarity * F.greatest("size_a", "size_b")
    pairs = a.join(b, ["band", "key"]).where((F.col("a") < F.col("b")) & alike).select("a", "b", "size_a", "size_b").distinct()
    of_a, of_b = (points.select(F.col(name).alias(s), *point) for s in "ab")
    shared = pairs.join(of_a, "a").join(of_b, ["b", *point]).groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))
    return shared.select("a", "b", "shared", (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("similarity")).where(
        F.col("similarity") >= min_similarity
    )
