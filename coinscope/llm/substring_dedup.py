"""Passages repeated across documents, by hashes of windows around winnowed anchors.

Winnowing picks from every window of words the gram with the smallest hash as
its anchor, so documents that share a window share an anchor.  Around shared
anchors all windows of ``min_words`` words are compared by a 64-bit hash.
Matches are not extended word by word: overlapping windows cover a longer
repeat, and no pair of documents has to be brought together.  The words of
repeated windows are removed from every document but the one with the smallest
id.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinscope.llm.repeats import Block, Windows, mark_repeats

ANCHOR_WORDS = 7


def span_list(mask: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The runs of true values of ``mask`` as [start, end) pairs, per part that
    begins at one of ``starts`` (which ends with the length of the mask)."""
    edges = np.zeros(len(mask) + 1, bool)
    edges[0] = len(mask) and mask[0]
    edges[1:-1] = mask[1:] & ~mask[:-1]
    inner = starts[(starts > 0) & (starts < len(mask))]
    edges[inner] |= mask[inner]
    begin = np.nonzero(edges)[0]
    stop = np.zeros(len(mask) + 1, bool)
    stop[1:-1] = mask[:-1] & ~mask[1:]
    stop[-1] = len(mask) and mask[-1]
    stop[inner] |= mask[inner - 1]
    end = np.nonzero(stop)[0]
    bounds = np.searchsorted(begin, starts)
    base = np.repeat(starts[:-1], np.diff(bounds))
    pairs = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end - base)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 13) -> DataFrame:
    """``(doc_id, n_words, removed, text)`` of every document.

    ``removed`` lists the word ranges covered by ``min_words`` consecutive
    words that a document with a smaller id has too; ``text`` joins the other
    words by one space.  Repeats inside one document stay.  A null or empty
    text has no words; an empty table gives an empty result.
    """

    def finish(block: Block, covered: np.ndarray) -> pa.Table:
        texts = []
        for text, a, b in zip(block.texts, block.first, block.last, strict=False):
            words = text.split()
            texts.append(b" ".join(compress(words, ~covered[a:b]) if covered[a:b].any() else words).decode())
        return pa.table(
            {
                "doc_id": block.ids,
                "n_words": block.last - block.first[:-1],
                "removed": span_list(covered, block.first),
                "text": pa.array(texts, pa.string()),
            }
        )

    what = Windows("words", min_words, min(ANCHOR_WORDS, min_words), earlier_only=True)
    schema = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text string"
    return mark_repeats(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), what, finish, schema)
