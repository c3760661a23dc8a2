"""Names of market regimes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regime names for clusters 0..3, numbered by ascending mean price: the four
# market phases a coin moves through, from quiet to euphoric.
REGIME_NAMES = (
    "low price, low interest",
    "growth, intermediate interest",
    "high price, moderate interest",
    "euphoria peak",
)


def regime_name(cluster: Column | str, n_clusters: Column | str, names=REGIME_NAMES) -> Column:
    """Name of a cluster, used only when the coin has exactly ``len(names)`` clusters.

    With fewer clusters the fixed names would not describe the groups, so the
    name is NULL.
    """
    c = F.col(cluster) if isinstance(cluster, str) else cluster
    n = F.col(n_clusters) if isinstance(n_clusters, str) else n_clusters
    lookup = F.array(*[F.lit(x) for x in names])
    return F.when(
        (n == F.lit(len(names))) & c.between(0, len(names) - 1),
        F.element_at(lookup, (c + 1).cast("int")),
    )
