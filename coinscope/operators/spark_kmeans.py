"""Regimes of one large series with Spark ML's distributed K-means.

The per-coin fit in :mod:`coinscope.operators.regimes` suits many series of
bounded length.  When one series is itself large (for example every
coin-month pooled into one model, or a daily rather than monthly series),
Spark ML fits a single model with distributed iterations instead: each
iteration broadcasts the k centres and sums the points per cluster on the
executors.  Only the k centres reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinscope.functions.regimes import REGIME_NAMES, regime_name


CENTRE_COLUMNS = ("centre_price", "centre_interest")


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Rows with every feature present, with the features as one vector column.

    Rows with a NULL or NaN feature are dropped before assembling, so the
    assembler never fails on them.
    """
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df.where(ok))


def fit_series_regimes(
    df: DataFrame,
    cols: Sequence[str] = ("avg_close", "interest"),
    k: int = 4,
    seed: int = 1,
    names=REGIME_NAMES,
) -> tuple[KMeansModel | None, DataFrame]:
    """Fit one K-means model on all rows and label them.

    Clusters are renumbered by ascending centre (first feature, then the
    second), so the numbering does not depend on the model's internal ids;
    names are given only when the model has exactly ``len(names)`` clusters.
    Each row also carries the centre of its cluster (CENTRE_COLUMNS, for the
    two features).  Empty input gives no model and a typed empty result.
    """
    assembled = assemble_features(df, cols).cache()
    if assembled.isEmpty():
        assembled.unpersist()
        return None, df.withColumn("cluster", F.lit(None).cast("int")).withColumn(
            "regime", F.lit(None).cast("string")
        ).withColumns({c: F.lit(None).cast("double") for c in CENTRE_COLUMNS}).limit(0)
    model = KMeans(featuresCol="features", predictionCol="_prediction", k=k, seed=seed, maxIter=100, tol=1e-6).fit(assembled)
    centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    renumber = [0] * len(centres)
    for new, old in enumerate(order):
        renumber[old] = new
    mapping = F.array(*[F.lit(n) for n in renumber])
    labelled = (
        model.transform(assembled)
        .withColumn("cluster", F.element_at(mapping, F.col("_prediction") + 1).cast("int"))
        .withColumn("regime", regime_name("cluster", F.lit(len(centres)), names))
        .withColumns({c: F.element_at(F.array(*(F.lit(p[i]) for p in sorted(centres))), F.col("cluster") + 1) for i, c in enumerate(CENTRE_COLUMNS)})
        .drop("_prediction", "features")
    )
    assembled.unpersist()
    return model, labelled
