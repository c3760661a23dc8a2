"""Text quality by positive-unlabelled learning.

Only good documents are labelled; all others are unlabelled web text, good
and bad.  A small network is fitted to the non-negative unbiased risk: the
loss of unlabelled text taken as bad, less the part that the good documents
hidden in it must contribute, which is never allowed below zero.  The share of
good documents (the class prior) is estimated from the two samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinscope.llm.quality_rules import measure, text_batches
from coinscope.llm.tables import small_batches

HIDDEN = 16

# Kinds of bytes whose shares describe how a text is written.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:",
    "shout": b"!?",
    "bar": b"|",
    "mark": b"#*$%&<>@^~=+_/\\",
    "bracket": b"()[]{}\"'",
    "line": b"\n",
    "space": b" \t",
    "other": bytes(range(128, 256)),
}
KIND_OF = np.full(256, len(KINDS))
for _i, _members in enumerate(KINDS.values()):
    KIND_OF[list(_members)] = _i


def features(texts: list[bytes]) -> np.ndarray:
    """How each text is written: one row a text, no word identities."""
    rows = [np.empty((0, len(KINDS) + 7))]
    for a, b in text_batches(texts):
        part = texts[a:b]
        (n_words, chars, symbols, dup_lines, repeats), _, (line_text, *_) = measure(part)
        lines = np.bincount(line_text, minlength=len(part))
        data = np.frombuffer(b"".join(part), np.uint8)
        text = np.repeat(np.arange(len(part)), [len(t) for t in part])
        kinds = np.bincount(text * (len(KINDS) + 1) + KIND_OF[data], minlength=len(part) * (len(KINDS) + 1)).reshape(len(part), -1)
        words = np.maximum(n_words, 1)
        size = np.maximum([len(t) for t in part], 1)
        rows.append(
            np.column_stack(
                [
                    np.sqrt(kinds[:, :-1] / size[:, None]),
                    np.log1p(n_words),
                    np.log1p(chars / words),
                    symbols / words,
                    dup_lines / np.maximum(lines + dup_lines, 1),
                    repeats / words,
                    np.log1p(words / np.maximum(lines, 1)),
                    n_words < 10,
                ]
            )
        )
    return np.concatenate(rows)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """One hidden layer over standardised features."""

    def __init__(self, x: np.ndarray, seed: int):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        n = x.shape[1]
        self.parts = [rng.normal(0, n**-0.5, (n, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parts]
        self.steps = 0

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(x @ self.parts[0] + self.parts[1])
        return x, hidden, hidden @ self.parts[2] + self.parts[3][0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.forward(x)[2])

    def descend(self, x: np.ndarray, hidden: np.ndarray, slope: np.ndarray, rate: float) -> None:
        """One Adam step; ``slope`` is the gradient at the network's output."""
        back = slope[:, None] * self.parts[2] * (1 - hidden**2)
        self.steps += 1
        for p, (m, v), g in zip(self.parts, self.moments, [x.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)], strict=True):
            g = g + 1e-4 * p
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-8)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, seed: int = 1) -> float:
    """Share of good documents among the unlabelled.

    Every region must hold at least ``prior`` times the positives' share of
    it.  Regions are the upper parts of the score of a classifier that tells
    positives from unlabelled; the tightest bound is the estimate.  Regions
    hold a fifth of the positives at least, so chance moves it little.
    """
    x = np.concatenate([positive, unlabelled])
    label = np.concatenate([np.ones(len(positive)), np.zeros(len(unlabelled))])
    weight = np.where(label == 1, 0.5 / len(positive), 0.5 / len(unlabelled))
    even = np.arange(len(x)) % 2 == 0  # fit on one half, read the bound off the other
    net = Network(x, seed)
    for _ in range(200):
        scaled, hidden, out = net.forward(x[even])
        net.descend(scaled, hidden, (_sigmoid(out) - label[even]) * weight[even], 0.02)
    scores, label = net.score(x[~even]), label[~even] == 1
    cuts = np.quantile(scores[label], np.linspace(0.002, 0.8, 100))
    good = np.array([(scores[label] >= c).mean() for c in cuts])
    all_ = np.array([(scores[~label] >= c).mean() for c in cuts])
    return float(np.clip(np.min(all_ / good), 0.05, 0.99))


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, rounds: int = 600, seed: int = 1) -> Network:
    """Fit the non-negative unbiased risk on features of both samples."""
    if not len(positive) or not len(unlabelled):
        return Network(np.zeros((1, len(KINDS) + 7)), seed)
    prior = estimate_prior(positive, unlabelled, seed) if prior is None else prior
    net = Network(np.concatenate([positive, unlabelled]), seed)
    n, m = len(positive), len(unlabelled)
    x = np.concatenate([positive, unlabelled])
    for step in range(rounds):
        scaled, hidden, out = net.forward(x)
        chance = _sigmoid(out)
        good, rest = chance[:n], chance[n:]
        # The loss is the chance given to the wrong side: being bounded, it
        # keeps a small error of the prior small in the risk.
        steep = chance * (1 - chance)
        if rest.mean() - prior * good.mean() >= 0:
            slope = np.concatenate([-2 * prior * steep[:n] / n, steep[n:] / m])
        else:
            # The bad part of the risk went below zero: step back from it.
            slope = np.concatenate([prior * steep[:n] / n, -steep[n:] / m])
        net.descend(scaled, hidden, slope, 0.02 if step < rounds // 2 else 0.005)
    return net


def quality_scores(
    docs: DataFrame, positive: DataFrame, unlabelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", prior: float | None = None
) -> DataFrame:
    """``(doc_id, score)`` with the chance that each text is good, from 0 to 1.

    ``positive`` and ``unlabelled`` have a column ``text``.  Their features
    are computed by Spark and the network is fitted on the driver, so the
    caller must bound both.  Whole texts are scored; null counts as empty.
    Without positives or unlabelled texts the scores carry no information.
    """
    width = len(KINDS) + 7

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            x = features([(t.as_py() or "").encode() for t in batch.column(0)])
            yield pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), width).cast(pa.list_(pa.float64()))], ["x"])

    def gathered(sample: DataFrame) -> np.ndarray:
        rows = sample.select("text").mapInArrow(describe, "x array<double>").toArrow().column("x").combine_chunks()
        x = rows.flatten().to_numpy().reshape(-1, width)
        return x[np.lexsort(x.T)]  # the order in which tasks end must not matter

    shared = docs.sparkSession.sparkContext.broadcast(train(gathered(positive), gathered(unlabelled), prior))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = shared.value.score(features([(t.as_py() or "").encode() for t in batch.column(1)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(run, "doc_id long, score double")
