"""Windows of a fixed length that occur more than once in a table of texts.

Three passes over blocks of documents, which share one shuffle of the texts:

1. *Anchors.*  Every window elects one of its short grams, the one with the
   smallest hash, so equal windows elect equal anchors.  Consecutive windows
   with the same anchor form a run.  Blocks send the distinct hashes of their
   anchors (and of whole runs) to buckets, which answer, one bit a hash,
   whether another block has it too.
2. *Extension.*  Around anchors found twice, and only there, the windows that
   reach to the left and right are hashed and compared in the same way.
3. *Marking.*  Each block marks what its repeated windows cover.

A passage in very many documents is sent once a block, not once a document,
and hashes spread evenly over the buckets, so no task gets a hot group.  A
block holds some megabytes of text however large the table is; a lost
executor costs the blocks it was working on.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinscope.llm.rolling import BYTE_VALUES, CHUNK, Prefixes, mix, window_minima, word_hashes

BLOCK_BYTES = 4 << 20
KEYS = "stage int, bucket int, block int, keys binary, owners binary"
MARKS = "stage int, bucket int, block int, marks binary"


@dataclass(frozen=True)
class Windows:
    """What counts as a repeated window.

    ``length`` consecutive ``unit`` s (bytes or words).  With
    ``earlier_only`` a window counts if it starts in a document with a smaller
    id too; without, if it starts anywhere else, the same document included.
    ``gram`` is the length of the anchors.
    """

    unit: str
    length: int
    gram: int
    earlier_only: bool


class Block:
    """The documents of one block as one sequence of units."""

    def __init__(self, docs: pa.Table, what: Windows):
        # A fixed order, so that every pass cuts the sequence alike.
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.what = what
        self.docs = docs
        self.ids = docs.column("doc_id").to_numpy()
        self.texts = [(t.as_py() or "").encode() for t in docs.column("text")]
        data = np.frombuffer(b"\n".join(self.texts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in self.texts])])
        if what.unit == "words":
            self.values, starts, _ = word_hashes(data)
            self.first = np.searchsorted(starts, self.offsets)
            self.last = self.first[1:]
        else:
            self.values, self.first, self.last = data, self.offsets, self.offsets[1:] - 1
        self._find_runs()

    def _chunks(self):
        """Ranges of window starts with the hashes of the units they need."""
        length = self.what.length
        for low in range(0, len(self.values) - length + 1, CHUNK):
            part = self.values[low : low + CHUNK + length - 1]
            yield low, Prefixes(part if self.what.unit == "words" else BYTE_VALUES[part])

    def _find_runs(self) -> None:
        length, gram = self.what.length, self.what.gram
        found = []
        for low, hashes in self._chunks():
            anchors = mix(hashes.all_windows(gram), 1)
            at = window_minima(anchors, length - gram + 1)
            doc = np.repeat(np.arange(len(self.ids)), np.diff(np.clip(self.first - low, 0, len(at))))
            inside = np.arange(low, low + len(doc)) + length <= self.last[doc]
            fresh = np.ones(len(doc), bool)
            fresh[1:] = (at[1 : len(doc)] != at[: len(doc) - 1]) | (doc[1:] != doc[:-1])
            begin = np.nonzero(fresh)[0]
            end = np.append(begin[1:], len(doc))
            size = np.add.reduceat(inside, begin, dtype=np.int64) if len(begin) else begin
            begin, end = begin[size > 0], end[size > 0]
            size = size[size > 0]
            spans = mix(hashes.windows(begin, begin + size + length - 1) + size.astype(np.uint64), 2)
            found.append((begin + low, size, doc[begin], anchors[at[begin]], spans))
        empty = [np.empty(0, np.int64)] * 3 + [np.empty(0, np.uint64)] * 2
        self.begin, self.size, self.doc, self.anchor, self.span = (np.concatenate(x) for x in zip(empty, *found, strict=True))

    def first_keys(self) -> tuple[np.ndarray, np.ndarray | None]:
        """Distinct anchors in order, with the hash of the run around them.

        Only the anchors are needed where a repeat counts in later documents
        alone, since then a whole run has no answer of its own.
        """
        if self.what.earlier_only:
            keys, self.key = np.unique(self.anchor, return_inverse=True)
            return keys, None
        order = np.lexsort((self.span, self.anchor))
        anchor, span = self.anchor[order], self.span[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (anchor[1:] != anchor[:-1]) | (span[1:] != span[:-1])
        self.key = np.empty(len(order), np.int64)
        self.key[order] = np.cumsum(fresh) - 1
        return anchor[fresh], span[fresh]

    def settle_runs(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which runs repeat as a whole, and which need their windows compared."""
        twice = np.bincount(self.key, minlength=len(marks))[self.key] > 1
        if self.what.earlier_only:
            return np.zeros(len(self.key), bool), marks[self.key, 0] | twice
        return marks[self.key, 0] | twice, marks[self.key, 1]

    def windows_of(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, hash and document of the windows of the chosen runs."""
        size = self.size[runs]
        starts = np.repeat(self.begin[runs] - np.cumsum(size) + size, size) + np.arange(size.sum())
        hashes = np.empty(len(starts), np.uint64)
        for low, prefixes in self._chunks():
            part = slice(*np.searchsorted(starts, [low, low + CHUNK]))
            here = starts[part] - low
            hashes[part] = mix(prefixes.windows(here, here + self.what.length), 3)
        return starts, hashes, np.repeat(self.doc[runs], size)

    def covered(self, starts: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Units covered by the windows at ``starts`` and those of whole ``runs``."""
        length = self.what.length
        # No position comes twice in any of the four index arrays.
        steps = np.zeros(len(self.values) + 1, np.int32)
        steps[starts] += 1
        steps[starts + length] -= 1
        steps[self.begin[runs]] += 1
        steps[self.begin[runs] + self.size[runs] + length - 1] -= 1
        return np.cumsum(steps[:-1]) > 0


def _runs(keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of sorted keys, by their leading bits, and where the keys of
    each begin; there are ``n`` buckets or up to twice as many.

    Only buckets that occur are looked at, so a block costs the same however
    many blocks a corpus has.
    """
    bits = (n - 1).bit_length()
    bucket = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)
    begin = np.nonzero(np.diff(bucket, prepend=~bucket[:1]))[0]
    return bucket[begin].astype(np.int32), begin


def _by_bucket(stage: int, block: int, n: int, keys: np.ndarray, owners: np.ndarray | None) -> pa.Table:
    """Sorted keys, dealt to buckets."""
    buckets, begin = _runs(keys, n)
    ends = np.append(begin[1:], len(keys))
    owned = [None] * len(buckets) if owners is None else [owners[a:b].tobytes() for a, b in zip(begin, ends, strict=False)]
    return pa.table(
        {
            "stage": pa.array([stage] * len(buckets), pa.int32()),
            "bucket": pa.array(buckets, pa.int32()),
            "block": pa.array([block] * len(buckets), pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in zip(begin, ends, strict=False)], pa.binary()),
            "owners": pa.array(owned, pa.binary()),
        }
    )


def _compare(rows: pa.Table) -> pa.Table:
    """Compare the keys that the blocks sent to one bucket.

    Marks of stage 1, anchors alone: another block has the anchor.  Anchors
    with runs: another block has anchor and run; some block has the anchor in
    a different run.  Marks of stage 2: another block has the window; with
    documents as owners, an earlier document has it.
    """
    stage = rows.column("stage")[0].as_py()
    keys = [np.frombuffer(k.as_py(), np.uint64) for k in rows.column("keys")]
    joined = np.concatenate(keys)
    if rows.column("owners").null_count:
        order = np.argsort(joined)
        owner = np.zeros(len(order), np.int64)
    else:
        owner = np.concatenate([np.frombuffer(o.as_py(), np.int64) for o in rows.column("owners")])
        order = np.lexsort((owner, joined))
        owner = owner[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.diff(joined[order]) != 0
    begin = np.nonzero(fresh)[0]
    group = np.cumsum(fresh) - 1
    least, most = owner[begin][group], owner[np.append(begin[1:], len(order)) - 1][group]
    if stage == 2 and not rows.column("owners").null_count:
        found = (least < owner)[:, None]
    else:
        same = ~fresh[1:] & (owner[1:] == owner[:-1])
        found = np.stack([np.append(same, False) | np.append(False, same), least != most], axis=1)
    marks = np.empty_like(found)
    marks[order] = found
    parts = np.split(marks, np.cumsum([len(k) for k in keys])[:-1])
    return rows.select(["stage", "bucket", "block"]).append_column(
        "marks", pa.array([np.packbits(p.T).tobytes() for p in parts], pa.binary())
    )


def _marks(answers: pa.Table, stage: int, keys: np.ndarray, n: int, width: int = 2) -> np.ndarray:
    """The answers to sorted ``keys``, put together from the buckets."""
    mine = answers.filter(pa.compute.equal(answers.column("stage"), stage)).sort_by("bucket")
    _, begin = _runs(keys, n)
    out = [np.empty((0, width), bool)]
    for size, marks in zip(np.diff(np.append(begin, len(keys))).tolist(), mine.column("marks"), strict=True):
        bits = np.unpackbits(np.frombuffer(marks.as_py(), np.uint8), count=size * width)
        out.append(bits.reshape(width, size).T.astype(bool))
    return np.concatenate(out)


def mark_repeats(docs: DataFrame, what: Windows, finish: Callable[[Block, np.ndarray], pa.Table], schema: str | T.StructType) -> DataFrame:
    """Apply ``finish`` to every block of ``docs (doc_id, text, ...)`` and the
    mask of its units that repeated windows cover."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil((total + 1) / BLOCK_BYTES)
    blocks = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("block"), *docs.columns)

    def send_anchors(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        return _by_bucket(1, key[0].as_py(), n, *Block(rows, what).first_keys())

    def settle(rows: pa.Table, answers: pa.Table) -> tuple[Block, np.ndarray, tuple[np.ndarray, ...], np.ndarray, np.ndarray | None]:
        """The block, its runs that repeat as a whole, and the start, document
        and key of the other windows, with the keys and their first owners."""
        block = Block(rows, what)
        keys, _ = block.first_keys()
        whole, unsure = block.settle_runs(_marks(answers, 1, keys, n))
        starts, hashes, doc = block.windows_of(unsure)
        order = np.lexsort((block.ids[doc], hashes)) if what.earlier_only else np.argsort(hashes)
        fresh = np.ones(len(order), bool)
        fresh[1:] = np.diff(hashes[order]) != 0
        key = np.empty(len(order), np.int64)
        key[order] = np.cumsum(fresh) - 1
        first = order[fresh]
        return block, whole, (starts, doc, key), hashes[first], block.ids[doc[first]] if what.earlier_only else None

    def send_windows(key: tuple[pa.Scalar], rows: pa.Table, answers: pa.Table) -> pa.Table:
        *_, keys, owners = settle(rows, answers)
        return _by_bucket(2, key[0].as_py(), n, keys, owners)

    def mark(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block, whole, (starts, doc, key), keys, owners = settle(rows, answers)
        elsewhere = _marks(answers, 2, keys, n, 2 if owners is None else 1)[:, 0]
        here = np.bincount(key, minlength=len(keys))[key] > 1 if owners is None else owners[key] < block.ids[doc]
        return finish(block, block.covered(starts[elsewhere[key] | here], np.nonzero(whole)[0]))

    anchors = blocks.groupBy("block").applyInArrow(send_anchors, KEYS).groupBy("bucket").applyInArrow(_compare, MARKS)
    windows = blocks.groupBy("block").cogroup(anchors.groupBy("block")).applyInArrow(send_windows, KEYS)
    answers = anchors.union(windows.groupBy("bucket").applyInArrow(_compare, MARKS))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(mark, schema)
