"""Toxicity scores from subword-bag embeddings and a linear softmax.

Every word is the bag of its character n-grams, each with an embedding; the
embeddings of a passage are averaged and classified by a linear softmax.
Embeddings and classifier are trained together in numpy.  A misspelt word
shares most of its n-grams with the word it stands for, and so its score.

One insult in a long text disappears in the average of the whole text.
Training therefore begins with whole texts and goes on with the worst passage
of a few words in each, and a text is scored by its worst passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinscope.llm.quality_rules import text_batches
from coinscope.llm.rolling import BYTE_VALUES, Prefixes, mix, word_hashes
from coinscope.llm.tables import small_batches

BUCKET_BITS = 18
DIMENSIONS = 16
GRAMS = (3, 4, 5, 6)
PASSAGE_WORDS = 4

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
# White space and punctuation part words; "0" to "9" and "@$" may stand for letters.
PARTS = np.array([LOWER[b] if b >= 128 or chr(b).isalnum() or chr(b) in "@$" else 32 for b in range(256)], np.uint8)


def word_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of the distinct words of texts.

    Returns the buckets of all n-grams; where those of each distinct word begin
    and end (one number more than there are words); which distinct word stands
    at each place of the texts; and the place where each text begins.
    """
    data = PARTS[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    words, starts, ends = word_hashes(data)
    first = np.searchsorted(starts, offsets)
    _, one, which = np.unique(words, return_index=True, return_inverse=True)
    # The distinct words side by side; the spaces around a word mark its ends.
    size = ends[one] - starts[one] + 1
    high = np.cumsum(size) + 1
    low = high - size - 1
    spelt = np.full(1 + size.sum(), 32, np.uint8)
    inner = np.arange(size.sum()) - np.repeat(low, size)
    spelt[1:] = data[np.repeat(starts[one], size) + inner]
    prefixes = Prefixes(BYTE_VALUES[spelt])
    counts = [np.maximum(high - low - n + 1, 0) for n in GRAMS]
    total = np.sum(counts, axis=0)
    bounds = np.concatenate([[0], np.cumsum(total)]).astype(np.int64)
    buckets = np.empty(bounds[-1], np.int32)
    before = bounds[:-1].copy()
    for n, count in zip(GRAMS, counts, strict=True):
        hashes = (mix(prefixes.all_windows(n), 10 + n) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        buckets[np.repeat(before, count) + inner] = hashes[np.repeat(low, count) + inner]
        before += count
    return buckets, bounds, which, first


def passage_scores(scores: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean word score of the highest-scoring passage of each text, with the
    passage's first and last word; texts without words get an empty passage."""
    n = np.diff(first)
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    size = np.minimum(n, width)
    best = np.zeros(len(n))
    begin = first[:-1].copy()
    for i in np.nonzero(n)[0]:
        a, b, w = first[i], first[i + 1], size[i]
        means = (sums[a + w : b + 1] - sums[a : b - w + 1]) / w
        at = int(means.argmax())
        best[i], begin[i] = means[at], a + at
    return best, begin, begin + size


class ToxicityModel:
    """One number a bucket (embedding times classifier) and the bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def word_scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=float)])
        return np.diff(sums[bounds]) / np.maximum(np.diff(bounds), 1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        out = [np.empty(0)]
        for a, b in text_batches(texts):
            buckets, bounds, which, first = word_grams(texts[a:b])
            best, _, _ = passage_scores(self.word_scores(buckets, bounds)[which], first, PASSAGE_WORDS)
            out.append(1 / (1 + np.exp(-(best + self.bias))))
        return np.concatenate(out)


def train(texts: list[str | None], labels: np.ndarray, rounds: int = 60, seed: int = 1) -> ToxicityModel:
    """Fit embeddings and classifier on texts labelled 0 or 1.

    The gradient of an n-gram's embedding is the classifier vector times a
    number, so a round costs one pass over the n-grams.  Without labels of
    both kinds, every text scores the share of label 1.
    """
    rate = float(np.clip(labels.mean(), 0.001, 0.999)) if len(labels) else 0.001
    bias = float(np.log(rate / (1 - rate)))
    if len(np.unique(labels)) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), bias)
    buckets, bounds, which, first = word_grams([(t or "").encode() for t in texts])
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    classifier = rng.normal(0, 1, DIMENSIONS)
    seen_v, seen_c = np.full(len(vectors), 1e-12), np.full(DIMENSIONS, 1e-12)
    per_word = np.diff(bounds)
    weight = np.where(labels == 1, 0.5 / rate, 0.5 / (1 - rate)) / len(labels)
    for step in range(rounds):
        model = ToxicityModel(vectors @ classifier, bias)
        width = PASSAGE_WORDS if step >= rounds // 3 else 1 << 40
        best, begin, end = passage_scores(model.word_scores(buckets, bounds)[which], first, width)
        error = (1 / (1 + np.exp(-(best + bias))) - labels) * weight
        # Each word takes an equal share of its passage, each n-gram of its word.
        share = error / np.maximum(end - begin, 1)
        size = end - begin
        places = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        on_word = np.bincount(which[places], weights=np.repeat(share, size), minlength=len(per_word))
        touched = np.nonzero(on_word)[0]
        size = per_word[touched]
        grams = np.repeat(bounds[touched] - np.cumsum(size) + size, size) + np.arange(size.sum())
        on_gram = np.repeat(on_word[touched] / np.maximum(size, 1), size)
        slope = np.bincount(buckets[grams], weights=on_gram, minlength=len(vectors)) + 1e-7 * model.weights
        seen_v = 0.95 * seen_v + 0.05 * slope**2
        to_classifier = slope @ vectors
        seen_c = 0.95 * seen_c + 0.05 * to_classifier**2
        vectors -= 0.05 * (slope / (np.sqrt(seen_v) + 1e-5))[:, None].astype(np.float32) * classifier.astype(np.float32)
        classifier -= 0.02 * to_classifier / (np.sqrt(seen_c) + 1e-8)
        bias -= 2.0 * float(error.sum())
    return ToxicityModel(vectors @ classifier, bias)


def toxicity_scores(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` with the chance that each text is toxic, from 0 to 1.

    ``sample (text, label)`` is the training data, which is fitted on the
    driver and so must be bounded by the caller.  Whole texts are scored; a
    null or empty text scores what an unremarkable passage does.
    """
    held = sample.toArrow()
    model = train(held.column("text").to_pylist(), held.column("label").to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*shared.value)
        for batch in small_batches(batches):
            scores = model.score([(t.as_py() or "").encode() for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("score", T.DoubleType())])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(run, schema)
