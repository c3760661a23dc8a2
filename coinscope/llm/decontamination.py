"""Benchmark passages in documents, by greedy string tiling.

A test item leaks into a document when most of its tokens can be tiled with
passages of the document, in any order.  Tiles are found as in running
Karp-Rabin matching: both sides are cut into hashed seeds of a few tokens,
seeds are joined, and neighbouring seeds on one diagonal grow into maximal
matches.  The longest match is marked first, then the longest among unmarked
tokens, until none reaches the least tile length; reordered passages are thus
caught like verbatim ones.

Almost all seeds of a corpus occur in no test item.  They are dropped where
they are read, by a bitmap of fixed size built from the items' seeds, so only
true and a few chance matches are shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinscope.llm.quality_rules import text_batches
from coinscope.llm.rolling import Prefixes, mix, word_hashes
from coinscope.llm.tables import small_batches

MIN_TILE = 4

# 2^27 bits, 16 MB however many test items there are.
FILTER_BITS = 27

# ASCII letters and digits and all other characters form tokens.
TOKEN_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def seeds(texts: list[str | None], min_tile: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Seeds of texts, some megabytes at a time: text number, position in
    tokens, hash, and the number of tokens of that text."""
    encoded = [(t or "").lower().encode() for t in texts]
    for a, b in text_batches(encoded):
        data = TOKEN_BYTES[np.frombuffer(b" ".join([*encoded[a:b], b""]), np.uint8)]
        tokens, starts, _ = word_hashes(data)
        first = np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(t) + 1 for t in encoded[a:b]])]))
        if len(tokens) < min_tile:
            continue
        doc = np.repeat(np.arange(b - a), np.diff(first))
        at = np.nonzero(doc[: len(doc) - min_tile + 1] == doc[min_tile - 1 :])[0]
        hashes = mix(Prefixes(tokens).all_windows(min_tile), 8)[at]
        yield doc[at] + a, at - first[doc[at]], hashes, np.diff(first)[doc[at]]


def tile(matches: list[tuple[int, int]], min_tile: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy tiling from seed matches ``(document position, item position)``.

    Returns tiles ``(document position, item position, tokens)``, longest
    first; at equal length the earliest in the document, then in the item.
    """
    heap: list[tuple[int, int, int]] = []
    begin = last = None
    for i, j in sorted(set(matches), key=lambda m: (m[0] - m[1], m[0])):
        if last != (i - 1, j - 1):
            begin = (i, j)
            heap.append((0, 0, 0))
        heap[-1] = (-(i - begin[0] + min_tile), *begin)
        last = (i, j)
    heapq.heapify(heap)
    in_doc: set[int] = set()
    in_item: set[int] = set()
    tiles = []
    while heap:
        size, i, j = heapq.heappop(heap)
        free = [k for k in range(-size) if i + k not in in_doc and j + k not in in_item]
        if len(free) == -size:
            tiles.append((i, j, -size))
            in_doc.update(range(i, i - size))
            in_item.update(range(j, j - size))
            continue
        cuts = [0, *(n for n in range(1, len(free)) if free[n] != free[n - 1] + 1), len(free)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b - a >= min_tile:
                heapq.heappush(heap, (a - b, i + free[a], j + free[a]))
    return tiles


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_coverage: float = 0.6,
    min_tile: int = MIN_TILE,
) -> DataFrame:
    """``(doc_id, item_id, coverage, n_tiles)`` for every document that holds a test item.

    ``coverage`` is the share of the item's tokens in tiles of at least
    ``min_tile`` tokens.  Tokens are lower-cased runs of letters and digits.
    Null and empty texts, and items shorter than a tile, match nothing.
    Repeated items or documents give one row a pair of ids.
    """

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for text, at, hashes, size in seeds(batch.column(1).to_pylist(), min_tile):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), *map(pa.array, (at, hashes.view(np.int64), size))], ["item_id", "item_at", "seed", "n_tokens"]
                )

    wanted = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).mapInArrow(
        item_seeds, "item_id long, item_at long, seed long, n_tokens long"
    )
    bit = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    words = wanted.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63))")).alias("bits"))
    held = words.toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[held.column("word").to_numpy()] = held.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def doc_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.view(np.uint64)
        for batch in small_batches(batches):
            for text, at, hashes, _ in seeds(batch.column(1).to_pylist(), min_tile):
                bits = hashes >> np.uint64(64 - FILTER_BITS)
                hit = np.nonzero(known[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1))[0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[hit])), pa.array(at[hit]), pa.array(hashes[hit].view(np.int64))], ["doc_id", "doc_at", "seed"]
                )

    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        doc_seeds, "doc_id long, doc_at long, seed long"
    )

    @F.arrow_udf("array<long>")
    def tiled(matches: pa.Array) -> pa.Array:
        out = []
        for pairs in matches.to_pylist():
            tiles = tile([(p["doc_at"], p["item_at"]) for p in pairs], min_tile)
            out.append([sum(t[2] for t in tiles), len(tiles)])
        return pa.array(out, pa.list_(pa.int64()))

    return (
        found.join(wanted, "seed")
        .groupBy("doc_id", "item_id")
        .agg(F.collect_set(F.struct("doc_at", "item_at")).alias("matches"), F.max("n_tokens").alias("n_tokens"))
        # A seed covers no more than its own tokens.
        .where(F.size("matches") * min_tile >= F.col("n_tokens") * min_coverage)
        .select("doc_id", "item_id", "n_tokens", tiled("matches").alias("tiled"))
        .select("doc_id", "item_id", (F.col("tiled")[0] / F.col("n_tokens")).alias("coverage"), F.col("tiled")[1].alias("n_tiles"))
        .where(F.col("coverage") >= min_coverage)
    )
