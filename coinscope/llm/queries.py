"""The text operators applied to the text tables with production parameters.

Every function takes ``(spark, base_dir)`` and reads ``<name>.parquet``
datasets below ``base_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinscope.llm.bpe import encode_texts
from coinscope.llm.conversation_trie import conversation_trie
from coinscope.llm.decontamination import benchmark_leaks
from coinscope.llm.html_extraction import extract_main_text
from coinscope.llm.labelled import labelled_sample
from coinscope.llm.lexical_search import lexical_search
from coinscope.llm.quality_classifier import quality_scores
from coinscope.llm.quality_rules import quality_rules
from coinscope.llm.simhash import near_duplicates
from coinscope.llm.substring_dedup import remove_repeated_passages
from coinscope.llm.suffix_dedup import remove_repeated_bytes
from coinscope.llm.toxicity import toxicity_scores
from coinscope.llm.url_filter import judge_urls

# Most labelled documents that a classifier is fitted on.
TRAINING_ROWS = 5_000

# Parts of the web that are wanted or not whatever a single address looks like.
ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary and decode it
    again; per document the number of tokens and digests of ids and text.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    return encoded_documents(read(spark, base_dir, "documents"), tokenizer_dir).drop("token_ids")


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, with their number and the digests of the
    ids and of the text decoded from them."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_texts(docs.select("doc_id", "text"), vocabulary, decoded_col="decoded").select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "token_ids",
    )


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document over three-word shingles, and the
    smallest document it is linked to by differences of three bits or fewer."""
    found = near_duplicates(read(spark, base_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.format_string("%016x", "fp").alias("fingerprint"), "component_id")


def _removed_length() -> Column:
    return F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document in passages of 13 words or more that an earlier
    document has too, and a digest of the text without them."""
    found = remove_repeated_passages(read(spark, base_dir, "documents"), min_words=13)
    return found.select("doc_id", "n_words", _removed_length().alias("n_removed"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of every document in strings of 200 bytes or more that occur
    anywhere else, and a digest of what is left."""
    found = remove_repeated_bytes(read(spark, base_dir, "documents").select("doc_id", "text"), min_bytes=200)
    return found.select(
        "doc_id",
        "n_bytes",
        _removed_length().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_rules(read(spark, base_dir, "documents")).drop("common_lines")


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold at least six tenths of a benchmark item, in any order."""
    return benchmark_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def _fold(n: int) -> Column:
    """Which of ``n`` folds a document is in, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def toxic_documents(spark: SparkSession, base_dir: str, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Toxicity of every document.  Fold 2 of 4 is held out: its labels are never read."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    sample = labelled_sample(docs, read(spark, base_dir, "labels"), "toxic", _fold(4) != 2, training_rows)
    return toxicity_scores(docs, sample).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, base_dir: str, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Quality of every document, learnt from good documents and unlabelled
    text.  Fold 1 of 3 is held out: its labels are never read."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    labels = read(spark, base_dir, "labels")
    usable = _fold(3) != 1
    good = labelled_sample(docs, labels, "quality", usable & (F.col("quality") == 1), training_rows)
    # Any text will do as unlabelled; its labels, if it has some, are not read.
    web = labelled_sample(docs, docs.select("doc_id", F.lit(0).alias("any")), "any", usable, training_rows)
    return quality_scores(docs, good, web).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, best first."""
    return lexical_search(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"), top=50)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the address of each page is allowed or blocked, and by which rule."""
    judged = judge_urls(read(spark, base_dir, "pages").select("page_id", "url"), ALLOWED_URLS, BLOCKED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def shared_openings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trie of conversations, each rebuilt on up to three opening turns of the
    first conversation of its block of twenty."""
    base = F.col("conv_id") - F.col("conv_id") % 20
    borrowed = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4
    return conversation_trie(read(spark, base_dir, "conversations"), base, borrowed, most_borrowed=3)
