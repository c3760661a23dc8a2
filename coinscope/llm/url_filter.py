"""Addresses to allow or block: a short list of rules, then a trained model.

The model is a logistic regression on hashed character n-grams of host and
path, trained on a small table of labelled addresses.  It judges what no rule
fits, also hosts never seen before.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinscope.llm.url_labels import UNWANTED, WANTED

BUCKETS = 1 << 16
SIZES = (3, 4)
STEPS = 300
RATE = 10.0
DECAY = 1e-5
# Weight of the path beside the host.
PATH_SHARE = 0.5

# Scheme, host and path; the host ends at the first slash, question mark or hash.
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The host of an address with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path of an address, its leading slash included; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of ``rules`` that fits, or NULL.

    A rule such as ``example.org/es/`` fits its host and all subdomains where
    the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def features(host: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of a host and a path, and their values.

    Each part has a total of its own, so that a long path does not drown the host.
    """
    keys, values = [], []
    for kind, text, share in ((b"h", host, 1.0), (b"p", path, PATH_SHARE)):
        data = b"^" + text.encode() + b"$" if text else b""
        found = {crc32(kind + data[i : i + size]) % BUCKETS for size in SIZES for i in range(len(data) - size + 1)}
        keys += sorted(found)
        values += [share / max(len(found), 1) ** 0.5] * len(found)
    return np.array(keys, np.int64), np.array(values)


class UrlModel:
    """Logistic regression fitted to ``(host, path)`` pairs and their labels."""

    def __init__(self, urls: Sequence[tuple[str, str]], unwanted: Sequence[bool]):
        rows = [features(*u) for u in urls]
        at, value = (np.concatenate([r[i] for r in rows]) for i in (0, 1))
        row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
        label = np.array(unwanted, float)
        self.weights, self.bias = np.zeros(BUCKETS), 0.0
        for _ in range(STEPS):
            z = np.bincount(row, self.weights[at] * value, len(rows)) + self.bias
            error = (1 / (1 + np.exp(-z)) - label) / len(rows)
            self.weights -= RATE * (np.bincount(at, error[row] * value, BUCKETS) + DECAY * self.weights)
            self.bias -= RATE * error.sum()

    def score(self, host: str, path: str) -> float:
        """Likelihood that an address is unwanted; 0 for an empty one."""
        at, value = features(host, path)
        return float(1 / (1 + np.exp(-self.weights[at] @ value - self.bias))) if len(at) else 0.0


def split_url(url: str) -> tuple[str, str]:
    """Host and path of an address, as :func:`host_of` and :func:`path_of` read them."""
    rest = url.partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(str.maketrans(UPPER, LOWER)), slash + path


def trained_model(unwanted: Sequence[str] = UNWANTED, wanted: Sequence[str] = WANTED) -> UrlModel:
    return UrlModel([split_url(u) for u in (*unwanted, *wanted)], [True] * len(unwanted) + [False] * len(wanted))


def judge_urls(
    pages: DataFrame, allow: Sequence[str], block: Sequence[str], model: UrlModel | None = None, url_col: str = "url", threshold: float = 0.5
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    The longest fitting rule decides; without one, ``model`` blocks addresses
    that it scores at ``threshold`` or more.  ``score`` is NULL where a rule
    decided.  Null addresses and those without ``://`` have an empty host and
    path and are allowed.  Columns of ``pages`` with these names are replaced.
    """
    both = set(allow) & set(block)
    if both:
        raise ValueError(f"rules both allowed and blocked: {sorted(both)}")
    weights = model or trained_model()

    @F.arrow_udf("double")
    def scored(host: pa.Array, path: pa.Array) -> pa.Array:
        return pa.array([None if h is None else weights.score(h, p) for h, p in zip(host.to_pylist(), path.to_pylist(), strict=True)], pa.float64())

    judged = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]))
    open_host = F.when(F.col("rule").isNull(), F.col("host"))
    by_rule = F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow")
    by_model = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return judged.withColumn("score", scored(open_host, "path")).withColumn("verdict", F.coalesce(by_rule, by_model))
