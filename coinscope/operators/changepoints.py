"""Lasting changes of level in many small series.

A series is split into phases at the lowest total cost: the squared distances
of its points to the mean of their phase, and a fixed price per phase.  Dynamic
programming over the lowest cost of every tail finds the best of all splits.
A coin has one point a month, so a series is small; coins are split in parallel.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ships this module's code with each task, as in coinscope.operators.kmeans.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PHASE_SCHEMA = "coin_id bigint, phase int, first_month date, last_month date, months bigint, level double, change double"


def phase_starts(points: np.ndarray, phase_cost: float, tolerance: float = 1e-9) -> list[int]:
    """Index of the first point of each phase of the best split.

    Costs within ``tolerance`` of the lowest are ties: fewer phases win, then
    the split whose first differing phase starts earlier.
    """
    n = len(points)
    if not n:
        return []
    x = points - points.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    size = np.arange(n + 1) - np.arange(n + 1)[:, None]
    within = squares - squares[:, None] - (sums - sums[:, None]) ** 2 / np.where(size > 0, size, 1)
    within = np.where(size > 0, np.maximum(within, 0.0), np.inf)  # [first, end)
    tails = [within[:, n]]  # lowest squares from each point to the end, by number of phases
    totals = [tails[0][0] + phase_cost]
    while len(tails) < n and phase_cost * (len(tails) + 1) <= min(totals) + tolerance:
        tails.append((within + tails[-1]).min(axis=1))
        totals.append(tails[-1][0] + phase_cost * len(tails))
    limit = min(totals) + tolerance
    phases = next(k for k, total in enumerate(totals) if total <= limit)
    limit -= phase_cost * (phases + 1)
    starts, spent = [0], 0.0
    for left in range(phases, 0, -1):
        cut = int(np.argmax(spent + within[starts[-1]] + tails[left - 1] <= limit))
        spent += within[starts[-1], cut]
        starts.append(cut)
    return starts


def phase_group(phase_cost: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        points, months = pdf["log_price"].to_numpy(float), pdf["month"].to_numpy()
        starts = phase_starts(points, phase_cost)
        ends = [*starts[1:], len(points)]
        level = np.array([10 ** points[a:b].mean() for a, b in zip(starts, ends, strict=True)])
        return pd.DataFrame({
            "coin_id": pdf["coin_id"].iloc[0],
            "phase": np.arange(1, len(starts) + 1, dtype="int32"),
            "first_month": months[starts],
            "last_month": months[[b - 1 for b in ends]],
            "months": np.diff([*starts, len(points)]),
            "level": level,
            "change": [None, *(level[1:] / level[:-1] - 1)],
        })

    return run


def price_phases(monthly: DataFrame, phase_cost: float = 0.25) -> DataFrame:
    """Phases of ``monthly (coin_id, month, avg_close)`` on a log10 scale.

    Months without a price above 0 are left out and gaps are not filled.
    Multiplying all prices of a coin by one factor moves no phase.
    """
    points = monthly.where("avg_close > 0").select("coin_id", "month", F.log10("avg_close").alias("log_price"))
    return points.groupBy("coin_id").applyInPandas(phase_group(phase_cost), PHASE_SCHEMA)
