"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents for which
    ``usable`` holds, picked by a hash of their ids.

    The ids are picked from the label table alone, so no more texts than
    ``rows`` ever leave the scan.  Null labels are not used.
    """
    picked = labels.where(usable & F.col(label).isNotNull()).select(F.col(id_col).alias("picked_id"), F.col(label).cast("int").alias("label"))
    picked = picked.dropDuplicates(["picked_id"]).orderBy(F.xxhash64("picked_id"), "picked_id").limit(rows)
    texts = docs.select(F.col(id_col).alias("picked_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(picked), "picked_id").select("text", "label")
