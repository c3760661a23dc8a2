"""Market regimes: per-coin clustering of (monthly price, search interest).

The fit is the only step that leaves the JVM; see
:mod:`coinscope.operators.kmeans` for why a coin's points fit one task.
Everything around it (feature selection, sizes, profiles, maps, transitions,
nearest-centre assignment of new months) is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from coinscope.functions.parsing import log10_positive
from coinscope.functions.regimes import REGIME_NAMES, regime_name
from coinscope.operators.kmeans import (
    assign_group,
    fixed_start_group,
    k_selection_group,
    seed_stability_group,
)

DEFAULT_K = 4


def feature_rows(joined: DataFrame, price_col: str = "avg_close", interest_col: str = "interest") -> DataFrame:
    """Rows with both clustering features present; incomplete rows are dropped
    before any model sees them (NaN counts as missing)."""
    ok = (
        F.col(price_col).isNotNull()
        & F.col(interest_col).isNotNull()
        & ~F.isnan(price_col)
        & ~F.isnan(interest_col)
    )
    return joined.where(ok)


def assign_regimes(features: DataFrame, k: int = DEFAULT_K, names=REGIME_NAMES, key: Sequence[str] = ("coin_id", "symbol")) -> DataFrame:
    """Cluster each coin's months on the unscaled point (avg_close, interest).

    Input columns: month, avg_close, interest (no NULLs), and those of ``key``;
    the first of them names the series that is clustered, the others come along.
    Output: the input rows with ``cluster`` (numbered from 0 by ascending
    mean price, then mean interest) and ``regime`` (a name when the coin has
    exactly ``len(names)`` clusters, else NULL).  One row per input row.
    """
    rows = features.select(*key, "month", "avg_close", "interest")
    # Months are few bytes but much work, so tasks are not merged by their size.
    tasks = 4 * features.sparkSession.sparkContext.defaultParallelism
    rows = rows.repartition(tasks, key[0])
    schema = StructType([*rows.schema.fields, StructField("cluster", IntegerType()), StructField("n_clusters", IntegerType())])
    fitted = rows.groupBy(key[0]).applyInPandas(assign_group(k), schema)
    return fitted.withColumn("regime", regime_name("cluster", "n_clusters", names)).drop(
        "n_clusters"
    )



def regime_sizes(assignments: DataFrame, key: str = "coin_id") -> DataFrame:
    """Months per (coin, cluster), with the cluster's regime name."""
    return (
        assignments.groupBy(key, "cluster")
        .agg(F.first("regime").alias("regime"), F.count(F.lit(1)).alias("periods"))
        .orderBy(key, "cluster")
    )


def regime_profile(assignments: DataFrame, k: int = DEFAULT_K, key: str = "coin_id") -> DataFrame:
    """Mean price and mean interest of the months assigned to each cluster."""
    return (
        assignments.groupBy(key, "cluster")
        .agg(
            F.first("regime").alias("regime"),
            F.avg("avg_close").alias("mean_close"),
            F.avg("interest").alias("mean_interest"),
        )
        .withColumn("k", F.lit(k).cast("int"))
        .orderBy(key, "cluster")
    )


def regime_map(assignments: DataFrame, profile: DataFrame) -> DataFrame:
    """Named monthly points together with named centroids, on a log price scale."""
    points = assignments.select(
        F.lit("point").alias("kind"),
        "coin_id",
        "month",
        "cluster",
        "regime",
        F.col("avg_close").alias("price"),
        F.col("interest"),
    )
    centroids = profile.select(
        F.lit("centroid").alias("kind"),
        "coin_id",
        F.lit(None).cast("date").alias("month"),
        "cluster",
        "regime",
        F.col("mean_close").alias("price"),
        F.col("mean_interest").alias("interest"),
    )
    return (
        points.unionByName(centroids)
        .withColumn("log10_price", log10_positive("price"))
        .select("kind", "coin_id", "month", "cluster", "regime", "price", "log10_price", "interest")
    )


def regime_transitions(assignments: DataFrame) -> DataFrame:
    """Rows where a coin's regime differs from its previous row (by month, then cluster)."""
    w = Window.partitionBy("coin_id").orderBy("month", "cluster")
    return (
        assignments.withColumn("from_cluster", F.lag("cluster").over(w))
        .withColumn("from_regime", F.lag("regime").over(w))
        .where(F.col("from_cluster").isNotNull() & (F.col("from_cluster") != F.col("cluster")))
        .select(
            "coin_id",
            "month",
            "from_cluster",
            F.col("cluster").alias("to_cluster"),
            "from_regime",
            F.col("regime").alias("to_regime"),
        )
    )


def regime_by_year(assignments: DataFrame) -> DataFrame:
    """Months per (coin, year, cluster)."""
    return assignments.groupBy("coin_id", F.year("month").alias("year"), "cluster").agg(
        F.first("regime").alias("regime"), F.count(F.lit(1)).alias("months")
    )


def regime_centroids(assignments: DataFrame) -> DataFrame:
    """The fitted centres of each coin: the mean point of each cluster."""
    return assignments.groupBy("coin_id", "cluster").agg(
        F.avg("avg_close").alias("centre_price"), F.avg("interest").alias("centre_interest")
    )


def nearest_regime(
    rows: DataFrame,
    centroids: DataFrame,
    price_col: str = "f_price",
    interest_col: str = "f_interest",
    names=REGIME_NAMES,
) -> DataFrame:
    """Label rows with the nearest stored centre of their coin.

    Squared Euclidean distance on (price, interest); ties go to the lower
    cluster.  The centres of a coin (at most k) are gathered into one small
    array, so the join adds one short column per row and the choice is a
    JVM-side ``array_min`` over (distance, cluster) pairs.  Rows of coins
    without centres get NULL cluster and regime.
    """
    per_coin = centroids.groupBy("coin_id").agg(
        F.collect_list(F.struct("cluster", "centre_price", "centre_interest")).alias("_centres")
    )
    joined = rows.join(per_coin, "coin_id", "left")
    px, iy = F.col(price_col), F.col(interest_col)
    scored = F.transform(
        "_centres",
        lambda c: F.struct(
            ((px - c["centre_price"]) ** 2 + (iy - c["centre_interest"]) ** 2).alias("d"),
            c["cluster"].alias("cluster"),
        ),
    )
    best = F.array_min(scored)
    n = F.size("_centres")
    return (
        joined.withColumn("cluster", best["cluster"])
        .withColumn("regime", F.when(F.col("cluster").isNotNull(), regime_name("cluster", n, names)))
        .drop("_centres")
    )


FIXED_START_SCHEMA = "coin_id bigint, month date, f_price double, f_interest double, cluster int, rounds int"


def fixed_start_regimes(features: DataFrame, k: int = DEFAULT_K, max_rounds: int = 100) -> DataFrame:
    """Lloyd's algorithm per coin from a fixed, data-defined start.

    Start centre i is the sorted distinct point at position
    floor((i + 0.5) * m / c), c = min(k, m).  Clusters keep the start
    numbering; ``rounds`` counts assignment rounds, including the last one
    that changed nothing, with at most ``max_rounds``.
    """
    return (
        features.select("coin_id", "month", "f_price", "f_interest")
        .groupBy("coin_id")
        .applyInPandas(fixed_start_group(k, max_rounds), FIXED_START_SCHEMA)
    )


K_SELECTION_SCHEMA = "coin_id bigint, k int, clusters int, wcss double, explained double, chosen boolean"


def k_selection(features: DataFrame, k_values=(1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Within-cluster error of each coin's fit for several k, and a choice.

    ``explained`` is the share of the one-cluster error removed by k
    clusters; ``chosen`` marks the elbow: the k after which the improvement
    of the log error drops the most.
    """
    return (
        features.select("coin_id", "avg_close", "interest")
        .groupBy("coin_id")
        .applyInPandas(k_selection_group(tuple(k_values)), K_SELECTION_SCHEMA)
    )


STABILITY_SCHEMA = "coin_id bigint, variant string, points bigint, ari double, same_label_share double"


def regime_stability(
    features: DataFrame, k: int = DEFAULT_K, seeds=(1, 2, 3, 4, 5), partitionings=(3, 7, 16)
) -> DataFrame:
    """How much assignments change across seeds and across data partitionings.

    Seeds: per coin, k-means++ starts drawn with each seed are compared with
    the fixed-start fit by adjusted Rand index (1 = the same grouping) and by
    the share of points whose renumbered cluster is the same.  Partitionings:
    the fixed-start fit is repeated on the input repartitioned into each
    number of partitions and compared point by point; it is deterministic, so
    these rows show whether that holds.
    """
    base = features.select("coin_id", "symbol", "month", "avg_close", "interest")
    seeded = base.groupBy("coin_id").applyInPandas(
        seed_stability_group(k, tuple(seeds)), STABILITY_SCHEMA
    )
    # A joined coin-month is identified by (coin_id, month, interest): the
    # monthly price is unique per coin and month.  The price itself is left
    # out of the key, since sums in another order may differ in the last bit.
    point = ["coin_id", "month", "interest"]
    baseline = assign_regimes(base, k).select(*point, F.col("cluster").alias("_ref")).distinct()
    frames = [seeded]
    for n in partitionings:
        other = assign_regimes(base.repartition(n), k).select(*point, "cluster").distinct()
        compared = baseline.join(other, point)
        agreement = compared.groupBy("coin_id").agg(
            F.count(F.lit(1)).alias("points"),
            F.avg((F.col("_ref") == F.col("cluster")).cast("double")).alias("same_label_share"),
        )
        frames.append(
            agreement.join(adjusted_rand_by_group(compared, "coin_id", "_ref", "cluster"), "coin_id")
            .select("coin_id", F.lit(f"partitions={n}").alias("variant"), "points", "ari", "same_label_share")
        )
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def adjusted_rand_by_group(df: DataFrame, group: str, a: str, b: str) -> DataFrame:
    """Adjusted Rand index of labelings ``a`` and ``b`` within each group.

    Computed from contingency counts with three small aggregations; no pairs
    of points are formed.
    """

    def pairs(c):
        return c * (c - 1) / 2.0

    cells = df.groupBy(group, a, b).agg(F.count(F.lit(1)).alias("_n"))
    index = cells.groupBy(group).agg(F.sum(pairs(F.col("_n"))).alias("_index"), F.sum("_n").alias("_total"))
    rows = cells.groupBy(group, a).agg(F.sum("_n").alias("_r")).groupBy(group).agg(
        F.sum(pairs(F.col("_r"))).alias("_rows")
    )
    cols = cells.groupBy(group, b).agg(F.sum("_n").alias("_c")).groupBy(group).agg(
        F.sum(pairs(F.col("_c"))).alias("_cols")
    )
    t = index.join(rows, group).join(cols, group)
    expected = F.col("_rows") * F.col("_cols") / pairs(F.col("_total"))
    maximum = (F.col("_rows") + F.col("_cols")) / 2.0
    ari = (
        F.when(F.col("_total") < 2, F.lit(None).cast("double"))
        .when(maximum == expected, F.lit(1.0))
        .otherwise((F.col("_index") - expected) / (maximum - expected))
    )
    return t.select(group, ari.alias("ari"))
