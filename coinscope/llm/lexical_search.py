"""Ranked lexical search of a whole corpus for a set of query items.

Terms are dealt to owners by how many documents hold them, the rarest first.
An item's bundle visits one owner after another.  It carries a sparse
accumulator, the score so far of every document that may still rank, and each
owner adds the contributions of its terms.  Scores are integers, so their
sum does not depend on the order of the owners.

A document leaves the accumulator once the best that later owners could add
would not lift it to the item's current last rank.  The common terms, which
nearly every document holds, thus meet few candidates, and no document that
belongs in the result is lost.

Documents are dealt to blocks of bounded size and items to groups, so neither
a term held by most documents nor a long list of items makes one task large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinscope.llm.tables import save, small_batches
from coinscope.operators.topk import top_k_per_group

# Largest share of all documents that holds a term of each owner but the last.
OWNER_SHARES = (0.002, 0.05)
BLOCK_DOCS = 10_000
GROUP_ITEMS = 1_000
# Terms of the items that are sent to every task; with more, documents' terms are joined.
MAX_SENT_TERMS = 1_000_000
CHUNK_BYTES = 1 << 20

# ASCII letters in lower case; other ASCII characters but digits part terms.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

TERMS = "array<struct<owner:int,code:long,weight:long,most:long>>"
BUNDLE = f"item_group int, block int, item_id long, terms {TERMS}, docs array<long>, scores array<long>"


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, about a megabyte at a time."""
    folded = text.translate(FOLD)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + CHUNK_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Distinct ``(item_id, term)``; rows of one item id add up to one item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for item, text in zip(batch.column(0), batch.column(1), strict=True):
                for terms in term_lists(text.as_py() or b""):
                    found = pa.array(sorted(set(terms)), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.repeat(item, len(found)), found], ["item_id", "term"])

    rows = items.select(F.col(item_col).cast("long"), F.col(text_col).cast("binary"))
    return rows.mapInArrow(split, "item_id long, term binary").distinct()


def count_terms(docs: DataFrame, codes: DataFrame, id_col: str, text_col: str, max_sent_terms: int) -> DataFrame:
    """``(doc_id, n_terms, terms)`` of every document with a term; ``terms``
    holds the code and number of those that ``codes (term, code)`` lists."""
    sent = None
    if codes.count() <= max_sent_terms:
        sent = docs.sparkSession.sparkContext.broadcast({r.term: r.code for r in codes.toLocalIterator()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if sent is None else {bytes(t): c for t, c in sent.value.items()}
        for batch in small_batches(batches):
            rows, sizes, keys, times, offsets = [], [], [], [], [0]
            for i, text in enumerate(batch.column(1)):
                counts: Counter[bytes] = Counter()
                for terms in term_lists(text.as_py() or b""):
                    counts.update(terms)
                if not counts:
                    continue
                held = list(counts) if wanted is None else list(counts.keys() & wanted.keys())
                rows.append(i)
                sizes.append(counts.total())
                times += [counts[t] for t in held]
                keys += held if wanted is None else [wanted[t] for t in held]
                offsets.append(len(keys))
            key = pa.array(keys, pa.binary() if wanted is None else pa.int64())
            pairs = pa.StructArray.from_arrays([key, pa.array(times, pa.int64())], ["code", "tf"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)],
                ["doc_id", "n_terms", "terms"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    if sent is not None:
        return rows.mapInArrow(count, "doc_id long, n_terms long, terms array<struct<code:long,tf:long>>")
    counted = rows.mapInArrow(count, "doc_id long, n_terms long, terms array<struct<code:binary,tf:long>>")
    each = counted.select("doc_id", "n_terms", F.explode_outer("terms").alias("t")).select("doc_id", "n_terms", F.col("t.code").alias("term"), "t.tf")
    kept = F.collect_list(F.when(F.col("code").isNotNull(), F.struct("code", "tf"))).alias("terms")
    return each.join(codes, "term", "left").groupBy("doc_id", "n_terms").agg(kept)


def visit_owner(owner: int, last: bool, top: int):
    """Adds one owner's contributions to the bundles of a block."""

    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        order = np.argsort(postings.column("code").to_numpy(), kind="stable")
        code, doc, impact = (postings.column(c).to_numpy()[order] for c in ("code", "doc_id", "impact"))
        carried = bundles.column("docs").combine_chunks().flatten().to_numpy()
        docs = np.unique(np.concatenate([doc, carried]))
        at = np.searchsorted(docs, doc)
        kept_docs, kept_scores = [], []
        for terms, old_docs, old_scores in zip(*(bundles.column(c) for c in ("terms", "docs", "scores")), strict=True):
            total = np.zeros(len(docs), np.int64)
            total[np.searchsorted(docs, old_docs.values.to_numpy())] = old_scores.values.to_numpy()
            later = 0
            for term in terms.as_py():
                if term["owner"] == owner:
                    a, b = np.searchsorted(code, [term["code"], term["code"] + 1])
                    total[at[a:b]] += term["weight"] * impact[a:b]
                elif term["owner"] > owner:
                    later += term["most"]
            found = np.nonzero(total)[0]
            if len(found) > top:
                least = np.partition(total[found], -top)[-top]
                found = found[total[found] + later >= least]
            if last:
                found = found[np.lexsort((docs[found], -total[found]))[:top]]
            kept_docs.append(docs[found])
            kept_scores.append(total[found])
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (kept_docs, kept_scores)]
        return bundles.set_column(4, "docs", lists[0]).set_column(5, "scores", lists[1])

    return add


def lexical_search(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    top: int = 50,
    block_docs: int = BLOCK_DOCS,
    max_sent_terms: int = MAX_SENT_TERMS,
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best documents of every item.

    Terms are runs of ASCII letters, digits and any non-ASCII characters, with
    A-Z lower-cased.  A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``
    and adds that times ``10^9 tf div (1000 tf + 20 m)``, where ``m`` is 50 for
    an empty document and 100 for one of mean length.  Equal scores rank by
    document id; documents that score 0 are left out.

    Null and texts without terms match nothing and are not counted in N.
    Items without terms, or with none that a document holds, give no rows, and
    neither does an empty table.
    """
    asked = save(item_terms(items, item_col, item_text_col), "item-terms")
    codes = save(asked.select("term").distinct().withColumn("code", F.monotonically_increasing_id()), "term-codes")
    index = save(count_terms(docs, codes, id_col, text_col, max_sent_terms), "term-counts")
    corpus = index.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(1)).alias("terms")).first()
    n_items = asked.select("item_id").distinct().count()
    blocks, groups = (max(1, -(-n // size)) for n, size in ((corpus["docs"], block_docs), (n_items, GROUP_ITEMS)))

    # Decimals, because the product may pass 64 bits in a large corpus.
    length = F.expr(f"50 + cast(50 * n_terms as decimal(20, 0)) * {corpus['docs']}BD div {corpus['terms']}BD")
    postings = (
        index.select("doc_id", length.alias("m"), F.explode("terms").alias("t"))
        .select("doc_id", F.col("t.code").alias("code"), F.expr("(1000000000 * t.tf) div (1000 * t.tf + 20 * m)").alias("impact"))
    )
    weight = F.floor(1000 * F.log((2.0 * corpus["docs"] + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum(((F.col("df") > share * corpus["docs"]).cast("int") for share in OWNER_SHARES), F.lit(0))
    stats = save(
        postings.groupBy("code")
        .agg(F.count(F.lit(1)).alias("df"), F.max("impact").alias("most"))
        .select("code", owner.alias("owner"), weight.alias("weight"), (weight * F.col("most")).alias("most")),
        "term-weights",
    )
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups)).cast("int").alias("item_group")
    terms = asked.join(codes, "term").join(stats, "code").select(group, "item_id", F.struct("owner", "code", "weight", "most").alias("term"))
    none = F.array().cast("array<long>")
    bundles = (
        terms.groupBy("item_group", "item_id")
        .agg(F.collect_list("term").cast(TERMS).alias("terms"))
        .select("item_group", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "item_id", "terms", none.alias("docs"), none.alias("scores"))
    )
    held = terms.select(F.col("item_group").alias("group"), "term.owner", "term.code").distinct()
    for stage in range(len(OWNER_SHARES) + 1):
        owned = postings.join(held.where(F.col("owner") == stage), "code").select(
            "group", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("part"), "code", "doc_id", "impact"
        )
        visit = visit_owner(stage, stage == len(OWNER_SHARES), top)
        bundles = bundles.groupBy("item_group", "block").cogroup(owned.groupBy("group", "part")).applyInArrow(visit, BUNDLE)
    scored = bundles.select("item_id", F.explode(F.arrays_zip("docs", "scores")).alias("s")).select("item_id", F.col("s.docs").alias("doc_id"), F.col("s.scores").alias("score"))
    ranked = top_k_per_group(scored, ["item_id"], [F.desc("score"), F.asc("doc_id")], top, bucket_col="doc_id")
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
