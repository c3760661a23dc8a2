"""Near-duplicate documents by SimHash, linked through Golay-code keys.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles.  Two documents are linked when their fingerprints differ
in at most three bits.

To find such pairs without comparing all, a fingerprint is cut into four
blocks of 16 bits.  Three errors leave one block untouched; of the two halves
of the other 48 bits, one has at most one error.  That half is decoded with
the perfect (23, 12) Golay code: every codeword within four bits gives a key,
and two words that differ in one bit always share a key.  A key is the intact
block plus one codeword index, 28 bits that two unrelated fingerprints share
about once in a million comparisons, so the join on keys stays in proportion
to the input.  Every candidate is verified on the full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coinscope.llm.components import connected_components
from coinscope.llm.tables import save

BLOCK_BYTES = 1 << 22
MAX_BITS = 3

# Generator polynomial of the binary Golay code.
GOLAY_GENERATOR = 0b101011100011

BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text (runs without ASCII white space), some megabytes at a time."""
    start = 0
    while start < len(data):
        end = start + BLOCK_BYTES
        if end < len(data):
            ends = [x for c in b" \t\n\v\f\r" if (x := data.find(c, end)) >= 0]
            end = min(ends, default=len(data))
        yield data[start:end].split()
        start = end


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the lower-cased text's word shingles.

    Shingles are ``shingle_words`` words joined by one space, repeats counted;
    a text with fewer words is one shingle, and one without words gives 0.
    """
    counts, total, carry = np.zeros((8, 256), np.int64), 0, []
    for block in word_blocks((text or "").encode().lower()):
        words = carry + block
        if len(words) >= shingle_words:
            joined = b" ".join(words)
            ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
            starts = [0, *(e + 1 for e in ends)]
            hashes = np.fromiter(
                (xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1 :], strict=False)), np.uint64
            )
            total += len(hashes)
            for i, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
                counts[i] += np.bincount(column, minlength=256)
        carry = words[len(words) - shingle_words + 1 :] if len(words) >= shingle_words else words
    if not total:
        return xxh64_intdigest(b" ".join(carry), 42) if carry else 0
    ones = (counts @ BITS_OF_BYTE).ravel() * 2 > total
    return int(np.packbits(ones, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)`` of every document; ``fp`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps)], ["doc_id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(run, "doc_id long, fp long")


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 12 information bits, and per syndrome the error
    patterns of up to four bits (six columns, repeated where there are fewer)."""

    def remainder(x: int) -> int:
        for shift in range(11, -1, -1):
            if x >> (shift + 11) & 1:
                x ^= GOLAY_GENERATOR << shift
        return x

    high = np.array([remainder(x << 11) for x in range(4096)], np.int64)
    patterns: dict[int, list[int]] = {}
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            patterns.setdefault(int(high[error >> 11]) ^ (error & 2047), []).append(error)
    return high, np.array([(patterns[s] * 6)[:6] if len(patterns[s]) < 6 else patterns[s] for s in range(2048)], np.int64)


def golay_keys(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords within four bits of each 23-bit word (n x 6, with repeats)."""
    high, patterns = golay_tables()
    syndromes = high[words >> 11] ^ (words & 2047)
    return (words[:, None] ^ patterns[syndromes]) >> 11


def link_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint, and the row each key belongs to."""
    keys, rows = [], []
    fps = fps.view(np.uint64)
    for block in range(4):
        rolled = (fps >> np.uint64(16 * block)) | (fps << np.uint64((64 - 16 * block) % 64)) if block else fps
        intact = (rolled & np.uint64(0xFFFF)).astype(np.int64)
        for half in range(2):
            # One of the 24 bits is left out: a difference there is one error less.
            part = ((rolled >> np.uint64(16 + 24 * half)) & np.uint64(0x7FFFFF)).astype(np.int64)
            words = np.sort(golay_keys(part), axis=1)
            fresh = np.ones(words.shape, bool)
            fresh[:, 1:] = words[:, 1:] != words[:, :-1]
            keys.append(((block * 2 + half) << 28 | intact[:, None] << 12 | words)[fresh])
            rows.append(np.nonzero(fresh)[0])
    return np.concatenate(keys), np.concatenate(rows)


def differing_bits(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """How many of the 64 bits differ; of a negative number numpy would count those of its absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(fps: np.ndarray, nodes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected inside one bucket, at most one a node.

    Visits fingerprints outwards from a start; each visit compares one with
    those not reached yet, so a dense bucket is exhausted after a few visits.
    """
    while len(fps):
        front, start = [fps[0]], nodes[0]
        fps, nodes = fps[1:], nodes[1:]
        while front and len(fps):
            near = differing_bits(fps, front.pop()) <= max_bits
            if near.any():
                front.extend(fps[near])
                yield np.full(int(near.sum()), start), nodes[near]
                fps, nodes = fps[~near], nodes[~near]


def links_in_order(keys: np.ndarray, fps: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal keys."""
    bounds = np.concatenate([[0], np.nonzero(keys[1:] != keys[:-1])[0] + 1, [len(keys)]])
    sizes = np.diff(bounds)
    found = []
    pairs = bounds[:-1][sizes == 2]
    near = pairs[differing_bits(fps[pairs], fps[pairs + 1]) <= max_bits]
    found.append((nodes[near], nodes[near + 1]))
    for i in np.nonzero(sizes > 2)[0]:
        found += spanning_links(fps[bounds[i] : bounds[i + 1]], nodes[bounds[i] : bounds[i + 1]], max_bits)
    return found


def near_duplicate_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between nodes of ``distinct (fp, node)`` that preserve
    which fingerprints are connected by differences of ``max_bits`` or fewer."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def to_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                fp, node = (batch.column(i).slice(at, 20_000).to_numpy() for i in (0, 1))
                keys, rows = link_keys(fp)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, fp[rows], node[rows])], ["key", "fp", "node"])

    def to_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []  # rows of the last key, which may go on
        for batch in batches:
            now = [c.to_numpy() for c in batch.columns]
            if not len(now[0]):
                continue
            if held and held[0][0][0] != now[0][-1]:
                now = [np.concatenate(x) for x in zip(*held, now, strict=True)]
                held = []
            cut = np.searchsorted(now[0], now[0][-1])
            if cut:
                yield from as_batches(links_in_order(*(x[:cut] for x in now), max_bits))
            held.append([x[cut:] for x in now])
        if held:
            yield from as_batches(links_in_order(*(np.concatenate(x) for x in zip(*held, strict=True)), max_bits))

    def as_batches(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        a, b = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    keyed = distinct.select("fp", "node").mapInArrow(to_keys, "key long, fp long, node long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(to_links, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, fp, component_id)`` of every document.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable over
    links, the document's own included.  Texts that are null or have no words
    share the fingerprint 0.  An empty table gives an empty result.
    """
    marked = save(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("node"))
    roots = connected_components(near_duplicate_links(distinct, max_bits))
    classes = distinct.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return marked.join(classes, "fp").select("doc_id", "fp", "component_id")
