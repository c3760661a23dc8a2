"""Quality rules: text statistics and cross-document line frequency.

Lines that many documents of one host share (menus, licences, notices) say
nothing about a document.  Lines are normalised and hashed, the documents of
each host that have a line are counted, lines above the limit are removed, and
a document from which they take too much is rejected.

Copies of one document must not make its lines look frequent.  Equal texts
count once.  Edited copies are told from other pages by the lines that are
theirs alone.  Every line has gists, the smallest hashes of its word pairs under
several hash functions.  An edited line mostly keeps one of them, so a line that
shares a gist with a frequent line is taken for a version of it.  What is left
tells a document apart: edited copies have nothing left, or the same, while
pages that share only a menu differ, however short their own text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinscope.llm.rolling import Prefixes, mix, word_hashes
from coinscope.llm.tables import save, small_batches

BATCH_BYTES = 1 << 20
REPEAT_WORDS = 5
GIST_WORDS = 2
GISTS = 4

# Share of edited copies that may look like different documents, with a margin:
# one changed word in a line of twelve changes all gists once in a thousand cases.
COPY_KEYS_PERCENT = 1

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A") : ord("Z") + 1] += 32
FOLDED[ord("0") : ord("9") + 1] = ord("0")

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_batches(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about BATCH_BYTES together."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BATCH_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def covered_by_repeats(values: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Values inside a window of ``length`` that occurs twice in its document;
    document ``i`` begins at ``first[i]``."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(len(values), bool)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.nonzero(doc[:n] == doc[length - 1 :])[0]
    hashes = mix(Prefixes(values).all_windows(length)[starts] + doc[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 4)
    _, at, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    twice = starts[counts[at] > 1]
    steps = np.zeros(len(values) + 1, np.int32)
    steps[twice] += 1
    steps[twice + length] -= 1
    return np.cumsum(steps[:-1]) > 0


def split_lines(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line of ``data``, which ends with a line feed, and
    the range of its words, which begin at ``starts``."""
    ends = np.nonzero(data == 10)[0]
    begin = np.concatenate([[0], ends[:-1] + 1])
    return begin, ends, np.searchsorted(starts, begin), np.searchsorted(starts, ends)


def line_hashes(prefixes: Prefixes, word_from: np.ndarray, word_to: np.ndarray) -> np.ndarray:
    """Hashes of lines by their folded words."""
    return mix(prefixes.windows(word_from, word_to) + (word_to - word_from).astype(np.uint64), 6)


def cut_lines(text: bytes, common: np.ndarray) -> bytes:
    """``text`` without the lines whose hashes are in ``common``."""
    data = FOLDED[np.frombuffer(text + b"\n", np.uint8)]
    folded, starts, _ = word_hashes(data)
    _, _, word_from, word_to = split_lines(data, starts)
    left = (word_from == word_to) | ~np.isin(line_hashes(Prefixes(folded), word_from, word_to).view(np.int64), common)
    return b"\n".join(compress(text.split(b"\n"), left))


def measure(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Per text the MEASURES and the hash of its folded words; per distinct line
    the text it is in, the hash of its folded words, how many words it has there
    and its gists."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    words, starts, ends = word_hashes(data)
    folded, _, _ = word_hashes(FOLDED[data])
    first = np.searchsorted(starts, offsets)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    spaces = np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    line_starts, line_ends, word_from, word_to = split_lines(data, starts)
    filled = word_to > word_from
    line_starts, line_ends, word_from, word_to = (x[filled] for x in (line_starts, line_ends, word_from, word_to))
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    own = line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    byte_prefixes = Prefixes(data.astype(np.uint64) + np.uint64(1))
    raw = mix(mix(byte_prefixes.windows(line_starts, line_ends) + (line_ends - line_starts).astype(np.uint64), 5) + own)
    _, earliest = np.unique(raw, return_index=True)
    repeated = np.ones(len(raw), bool)
    repeated[earliest] = False

    measures = np.stack(
        [
            np.diff(first),
            per_text(((data & 0xC0) != 0x80) & ~spaces, offsets),
            per_text(IS_SYMBOL[data], offsets),
            np.bincount(line_text[repeated], minlength=len(texts)),
            per_text(covered_by_repeats(words, first, REPEAT_WORDS), first),
        ]
    )

    prefixes = Prefixes(folded)
    lines = line_hashes(prefixes, word_from, word_to)
    _, where, at = np.unique(mix(lines + own), return_index=True, return_inverse=True)
    sizes = np.bincount(at, weights=word_to - word_from, minlength=len(where)).astype(np.int64)

    whole = mix(prefixes.windows(first[:-1], first[1:]) + np.diff(first).astype(np.uint64), 8).view(np.int64)
    # Every word is in one line, so a line's pairs end where the next line begins.
    begin = np.arange(len(folded))
    pairs = prefixes.windows(begin, np.minimum(begin + GIST_WORDS, np.repeat(word_to, word_to - word_from)))
    salted = (mix(pairs, 10 + i) for i in range(GISTS))
    gists = np.stack([np.minimum.reduceat(p, word_from) if len(p) else p for p in salted], axis=1)
    return measures, whole, [line_text[where], lines[where].view(np.int64), sizes, gists[where].view(np.int64)]


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_line_documents: int = 50,
    min_left_percent: int = 20,
) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one) and
    ``n_repeat_words`` (words in five-word windows found twice), then
    ``base_failed`` (too few words, or too many repeated ones),
    ``n_common_words`` (words in lines that over ``max_line_documents``
    different documents of the host have) and ``kept``.  A document is kept if
    it passes the base rules and ``min_left_percent`` of its words are left
    without common lines.  The lines are only counted; no text is changed.

    A null or empty text has no words and fails; documents without a host
    count as one host; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [(t.as_py() or "").encode() for t in batch.column(2)]
            for a, b in text_batches(texts):
                measures, whole, (line_text, *lines) = measure(texts[a:b])
                order = np.argsort(line_text, kind="stable")
                bounds = np.searchsorted(line_text[order], np.arange(b - a + 1))
                line, words, gists = (x[order] for x in lines)
                gists = pa.FixedSizeListArray.from_arrays(pa.array(gists.ravel()), GISTS).cast(pa.list_(pa.int64()))
                parts = pa.StructArray.from_arrays([pa.array(line), pa.array(words), gists], ["line", "words", "gists"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], batch.column(1)[a:b], *map(pa.array, measures), pa.array(whole), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts)],
                    ["doc_id", "host", *MEASURES, "whole", "lines"],
                )

    schema = f"doc_id long, host string, {', '.join(f'{m} long' for m in MEASURES)}, whole long, lines array<struct<line: long, words: long, gists: array<long>>>"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.col(text_col).alias("text"))
    measured = save(rows.mapInArrow(run, schema), "measures")

    # Hosts are compared by hash.  Spark knows the size of stored tables, so it moves
    # all lines to join the frequent ones, or their gists, only if these are many.
    lines = measured.select("doc_id", F.xxhash64("host").alias("host"), "whole", F.inline("lines"))
    counted = lines.groupBy("host", "line").agg(F.count("*").alias("n"))
    frequent = save(counted.where(F.col("n") > max_line_documents).drop("n"), "frequent-lines")
    candidates = lines.join(frequent, ["host", "line"])
    known_gists = save(candidates.select("host", F.explode("gists").alias("gist"), F.lit(True).alias("known")).distinct(), "frequent-gists")
    keys = (
        lines.join(frequent, ["host", "line"], "left_anti")
        .select("doc_id", "host", "line", F.explode("gists").alias("gist"))
        .join(known_gists, ["host", "gist"], "left")
        .groupBy("doc_id", "line")
        .agg(F.min("gist").alias("gist"), F.max("known").alias("known"))
        .where("known is null")
        .groupBy("doc_id")
        .agg(F.min("gist").alias("key"))
    )
    common = (
        candidates.join(keys, "doc_id", "left")
        .groupBy("host", "line", "key", "whole")
        .agg(F.count("*").alias("n"))
        .groupBy("host", "line", "key")
        .agg(F.count("*").alias("texts"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("keys"), F.sum("texts").alias("texts"))
        # keys = different + COPY_KEYS_PERCENT of the other texts, solved for the different ones.
        .where(F.col("keys") * 100 - F.col("texts") * COPY_KEYS_PERCENT > max_line_documents * (100 - COPY_KEYS_PERCENT))
        .select("host", "line")
    )
    taken = candidates.join(common, ["host", "line"]).groupBy("doc_id").agg(F.sum("words").alias("n_common_words"), F.collect_list("line").alias("common_lines"))
    left = F.col("n_words") - F.col("n_common_words")
    return (
        measured.drop("lines", "whole", "host")
        .join(taken, "doc_id", "left")
        .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0).cast("long")))
        .withColumn("base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent))
        .withColumn("kept", ~F.col("base_failed") & (left * 100 >= F.col("n_words") * min_left_percent))
    )


def kept_text(docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``verdicts`` (of :func:`quality_rules`) keep, without
    their common lines; all columns of ``docs`` stay."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, common: pd.Series) -> pd.Series:
        return pd.Series([t if c is None or t is None else cut_lines(t.encode(), c).decode() for t, c in zip(texts, common, strict=True)], dtype=object)

    found = verdicts.where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("common_lines").alias("_common"))
    rows = docs.join(found, F.col(id_col) == F.col("_kept_id"))
    return rows.withColumn(text_col, cut(text_col, "_common")).select(docs.columns)
