"""From raw documents to token ids for language-model training.

The stages run in order, each on all rows that the one before it kept.  Every
stage but the last returns the columns of the documents it was given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinscope.llm.decontamination import benchmark_leaks
from coinscope.llm.quality_rules import kept_text, quality_rules
from coinscope.llm.queries import encoded_documents, read
from coinscope.llm.simhash import near_duplicates
from coinscope.llm.suffix_dedup import remove_repeated_bytes
from coinscope.llm.tables import save


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` following a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and cut lines that many
    documents of a source share from the others."""
    return _with_length(kept_text(docs, quality_rules(docs)))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies:
    three-word shingles, fingerprints linked at three differing bits or fewer."""
    first = near_duplicates(docs, shingle_words=3, max_bits=3).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def cut_repeated_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur more than once.

    Characters that a cut would split are cut as a whole.
    """
    return _with_length(remove_repeated_bytes(docs, min_bytes=200).select("row.*", "text")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark_leaks(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and the decoded text."""
    return encoded_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated strings", cut_repeated_bytes),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's rows are stored
    before the next one starts."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
