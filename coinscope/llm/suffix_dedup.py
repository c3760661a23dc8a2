"""Byte strings repeated anywhere in a corpus, by hashes of windows.

A suffix array would find them by sorting all suffixes.  Only whether two
suffixes agree on their first ``min_bytes`` bytes matters here, so no order is
built: windows of that length are compared by a 64-bit hash, around anchors
chosen by content.  This needs far less room than an entry for every byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinscope.llm.repeats import Block, Windows, mark_repeats
from coinscope.llm.substring_dedup import span_list


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept, text, row)`` of every document.

    ``removed`` lists the byte ranges of the UTF-8 text that are covered by a
    string of ``min_bytes`` bytes which also starts somewhere else, in the same
    document or another; all its occurrences go.  ``kept`` holds the other
    bytes, which may begin or end inside a character, and ``text`` their whole
    characters; ``row`` holds all columns
    of ``docs`` but the text.  A null text counts as empty; an empty table gives
    an empty result.
    """

    def finish(block: Block, covered: np.ndarray) -> pa.Table:
        kept = []
        for text, a, b in zip(block.texts, block.first, block.last, strict=False):
            mask = covered[a:b]
            kept.append(np.frombuffer(text, np.uint8)[~mask].tobytes() if mask.any() else text)
        bounds = np.minimum(block.first, len(covered))
        return pa.table(
            {
                "doc_id": block.ids,
                "n_bytes": block.last - block.first[:-1],
                "removed": span_list(covered, bounds),
                "kept": pa.array(kept, pa.binary()),
                "text": pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()),
                "row": block.docs.column("row"),
            }
        )

    what = Windows("bytes", min_bytes, min_bytes // 2 + 1, earlier_only=False)
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.struct(*(F.col(c) for c in docs.columns if c != text_col)).alias("row")
    )
    schema = T._parse_datatype_string("doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary, text string")
    return mark_repeats(rows, what, finish, T.StructType([*schema, rows.schema["row"]]))
