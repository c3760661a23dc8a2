"""K-means clustering of many small series at once.

Market regimes cluster the months of each coin separately.  A coin has at most
one point per month and interest line, so a coin's points are bounded by the
calendar span of its history, not by the size of the raw data: the fit of one
coin is a small in-memory problem, and the number of coins is what grows.
The fit therefore runs as ``groupBy(coin).applyInPandas``: Spark shuffles the
already aggregated monthly points by coin and each Python task runs Lloyd's
algorithm for its coins with NumPy.

The start is data-defined (evenly spaced positions of the sorted distinct
points), so the result does not depend on seeds or on how the data happen to
be partitioned.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# The group functions below run in Python workers.  Pickling this module by
# value ships its code with each task, so executors need only NumPy and
# pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fixed_start_centres(points: np.ndarray, k: int) -> np.ndarray:
    """Start centres: distinct points sorted by (x, y) at positions floor((i + 0.5) * m / c)."""
    distinct = np.unique(points, axis=0)  # sorted lexicographically by (x, y)
    m = len(distinct)
    c = min(k, m)
    positions = [int(np.floor((i + 0.5) * m / c)) for i in range(c)]
    return distinct[positions].astype(float)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre by squared Euclidean distance; ties go to the lower index."""
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return np.argmin(d, axis=1)  # argmin returns the first minimum


def lloyd(points: np.ndarray, centres: np.ndarray, max_rounds: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Lloyd's iterations from ``centres``.

    Each round assigns every point to its nearest centre, then moves each
    centre to the mean of its points; a centre without points stays put.
    Stops when a round changes no assignment or after ``max_rounds`` rounds.
    Returns (assignment, centres, rounds).
    """
    centres = centres.astype(float).copy()
    assign = None
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        new_assign = nearest_centre(points, centres)
        if assign is not None and np.array_equal(new_assign, assign):
            break
        assign = new_assign
        for i in range(len(centres)):
            members = points[assign == i]
            if len(members):
                centres[i] = members.mean(axis=0)
    return assign, centres, rounds


def _sorted_means(points: np.ndarray, assign: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means of the non-empty clusters sorted by (x, y), and each point's new number."""
    used = np.unique(assign)
    means = np.array([points[assign == i].mean(axis=0) for i in used])
    order = np.lexsort((means[:, 1], means[:, 0]))
    new_number = np.empty(len(used), dtype=int)
    new_number[order] = np.arange(len(used))
    return means[order], new_number[np.searchsorted(used, assign)]


def fit_regimes(points: np.ndarray, k: int, max_rounds: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Converged k-means with clusters renumbered by ascending centre.

    Empty clusters are dropped.  Clusters are numbered from 0 by ascending
    mean x, ties by mean y.  After renumbering, the assignment is checked
    again (ties between equally near centres go to the lower new number) and
    Lloyd's iterations resume until it is stable, so every point is no farther
    from its own cluster's mean than from any other cluster's mean.
    Returns (cluster per point, centre per cluster).
    """
    if len(points) == 0:
        return np.zeros(0, dtype=int), np.zeros((0, 2))
    assign, _, _ = lloyd(points, fixed_start_centres(points, k), max_rounds)
    for _ in range(max_rounds):
        centres, numbered = _sorted_means(points, assign)
        check = nearest_centre(points, centres)
        if np.array_equal(check, numbered):
            return numbered, centres
        assign, _, _ = lloyd(points, centres, max_rounds)
    raise RuntimeError(f"clusters still change after {max_rounds} rounds")


def fixed_start_rounds(points: np.ndarray, k: int, max_rounds: int = 100) -> tuple[np.ndarray, int]:
    """Lloyd's algorithm from the fixed start with start numbering kept.

    Returns (cluster per point, number of assignment rounds).  The count
    includes the last round, which changed nothing, unless the cap stopped it.
    """
    if len(points) == 0:
        return np.zeros(0, dtype=int), 0
    assign, _, rounds = lloyd(points, fixed_start_centres(points, k), max_rounds)
    return assign, rounds


def assign_group(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        points = pdf[["avg_close", "interest"]].to_numpy(dtype=float)
        cluster, centres = fit_regimes(points, k)
        out = pdf.copy()
        out["cluster"] = cluster.astype("int32")
        out["n_clusters"] = np.int32(len(centres))
        return out

    return run


def fixed_start_group(k: int, max_rounds: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        points = pdf[["f_price", "f_interest"]].to_numpy(dtype=float)
        assign, rounds = fixed_start_rounds(points, k, max_rounds)
        out = pdf[["coin_id", "month", "f_price", "f_interest"]].copy()
        out["cluster"] = assign.astype("int32")
        out["rounds"] = np.int32(rounds)
        return out

    return run


def within_cluster_error(points: np.ndarray, assign: np.ndarray) -> float:
    """Sum of squared distances of the points to their cluster's mean."""
    total = 0.0
    for i in np.unique(assign):
        members = points[assign == i]
        total += float(((members - members.mean(axis=0)) ** 2).sum())
    return total


def _best_fit_for_k(points: np.ndarray, k: int, previous: np.ndarray | None, max_rounds: int = 1000):
    """Lower-error fit of two starts: the fixed start, and the previous k's
    centres plus the point farthest from them.

    Lloyd's iterations never raise the error of their start, and adding a
    centre at the farthest point cannot raise it either, so the second start
    guarantees that the error does not grow with k.
    """
    candidates = [fixed_start_centres(points, k)]
    if previous is not None and len(previous) < min(k, len(np.unique(points, axis=0))):
        d = ((points[:, None, :] - previous[None, :, :]) ** 2).sum(axis=2).min(axis=1)
        candidates.append(np.vstack([previous, points[int(np.argmax(d))]]))
    best = None
    for start in candidates:
        assign, centres, _ = lloyd(points, start, max_rounds)
        err = within_cluster_error(points, assign)
        if best is None or err < best[0]:
            used = np.unique(assign)
            best = (err, len(used), centres[used])
    return best


def elbow_k(ks: list[int], errors: list[float]) -> int:
    """The k after which the improvement in log error drops the most.

    With errors w_k for consecutive k, the gain of step k is
    log w_(k-1) - log w_k; the chosen k maximises gain(k) - gain(k+1).  A k
    with zero error is a perfect fit and is chosen at once; with fewer than
    three values the largest k is taken.
    """
    for k, w in zip(ks, errors):
        if w <= 0:
            return k
    if len(ks) < 3:
        return ks[-1]
    logs = [math.log(w) for w in errors]
    best, best_score = ks[-1], None
    for i in range(1, len(ks) - 1):
        score = (logs[i - 1] - logs[i]) - (logs[i] - logs[i + 1])
        if best_score is None or score > best_score:
            best, best_score = ks[i], score
    return best


def k_selection_group(k_values: tuple[int, ...]):
    """Per coin: the within-cluster error of a fit for each k and the chosen k
    (the elbow of the log error, see :func:`elbow_k`)."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        points = pdf[["avg_close", "interest"]].to_numpy(dtype=float)
        rows = []
        previous = None
        for k in sorted(k_values):
            err, used, previous = _best_fit_for_k(points, k, previous)
            rows.append((k, used, err))
        chosen = elbow_k([k for k, _, _ in rows], [e for _, _, e in rows])
        base = rows[0][2]
        return pd.DataFrame(
            {
                "coin_id": np.int64(pdf["coin_id"].iloc[0]),
                "k": [np.int32(k) for k, _, _ in rows],
                "clusters": [np.int32(c) for _, c, _ in rows],
                "wcss": [e for _, _, e in rows],
                "explained": [1.0 - e / base if base > 0 else None for _, _, e in rows],
                "chosen": [k == chosen for k, _, _ in rows],
            }
        )

    return run


def seeded_start_centres(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means++ start centres drawn with a fixed random seed."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(points, axis=0)
    c = min(k, len(distinct))
    centres = [distinct[rng.integers(len(distinct))]]
    while len(centres) < c:
        d = ((distinct[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(axis=2).min(axis=1)
        total = d.sum()
        probs = d / total if total > 0 else np.full(len(distinct), 1.0 / len(distinct))
        centres.append(distinct[rng.choice(len(distinct), p=probs)])
    return np.array(centres, dtype=float)


def adjusted_rand_index(a: np.ndarray, b: np.ndarray) -> float | None:
    """Adjusted Rand index of two labelings, from their contingency table."""
    n = len(a)
    if n < 2:
        return None
    _, ai = np.unique(a, return_inverse=True)
    _, bi = np.unique(b, return_inverse=True)
    table = np.zeros((ai.max() + 1, bi.max() + 1))
    np.add.at(table, (ai, bi), 1)

    def pairs(x):
        return (x * (x - 1) / 2.0).sum()

    index = pairs(table)
    rows, cols = pairs(table.sum(axis=1)), pairs(table.sum(axis=0))
    expected = rows * cols / (n * (n - 1) / 2.0)
    maximum = (rows + cols) / 2.0
    if maximum == expected:
        return 1.0
    return float((index - expected) / (maximum - expected))


def seed_stability_group(k: int, seeds: tuple[int, ...], max_rounds: int = 1000):
    """Per coin: agreement of seeded k-means++ fits with the fixed-start fit."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        points = pdf[["avg_close", "interest"]].to_numpy(dtype=float)
        baseline, _ = fit_regimes(points, k)
        out = []
        for seed in seeds:
            assign, _, _ = lloyd(points, seeded_start_centres(points, k, seed), max_rounds)
            same = float(np.mean(_relabel(points, assign) == baseline))
            out.append((f"seed={seed}", adjusted_rand_index(baseline, assign), same))
        return pd.DataFrame(
            {
                "coin_id": np.int64(pdf["coin_id"].iloc[0]),
                "variant": [v for v, _, _ in out],
                "points": np.int64(len(points)),
                "ari": [a for _, a, _ in out],
                "same_label_share": [s for _, _, s in out],
            }
        )

    return run


def _relabel(points: np.ndarray, assign: np.ndarray) -> np.ndarray:
    """Renumber clusters by ascending mean (x, then y), as the regime fit does."""
    _, numbered = _sorted_means(points, assign)
    return numbered
