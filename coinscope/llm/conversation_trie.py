"""The trie of all prefixes of conversations that borrow their opening turns.

A conversation is rebuilt from the first turns of another one, its base, and
its own later turns.  Rebuilt conversations are never written out.  A sequence
of turns has a fingerprint, a polynomial in a fixed base modulo a prime, and
fingerprints form a monoid: that of two sequences in a row follows from theirs,
and an opening can be taken off again.  So the fingerprint of every rebuilt
prefix comes from two stored ones, that of the base's head and that of the own
turns.

Prefixes with one fingerprint form a node.  Each keeps a reference to the
stored turn it ends with, and the turns referred to are compared in full:
equal parents and equal last turns make equal prefixes.

Because runs of turns can be combined, turns are sorted over all partitions
by conversation and turn, so one endless conversation is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinscope.llm.tables import save

# A Mersenne prime, and a base drawn once at random below it.
PRIME = (1 << 127) - 1
BASE = 0x5A8F3C91D2E74B06_91C3F7A85E2D4B17
UNDO = pow(BASE, -1, PRIME)
NOTHING = bytes(16)
# Nodes of one conversation that a window sums up at a time.
CHUNK_TURNS = 100_000


def joined(head: int, tail: int, tail_turns: int) -> int:
    """Fingerprint of two sequences in a row."""
    return (head * pow(BASE, tail_turns, PRIME) + tail) % PRIME


def without_head(whole: int, head: int, tail_turns: int) -> int:
    """Fingerprint of what follows ``head`` in ``whole``."""
    return (whole - head * pow(BASE, tail_turns, PRIME)) % PRIME


def stored_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their place ``pos`` in the conversation and the fingerprint
    ``prefix`` of all turns up to them."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text")
    )
    content = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "role", "text", F.unhex(F.md5(content)).alias("key"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, now, at, prefix = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            places, prefixes = [], []
            for conv, key in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if conv != now:
                    now, at, prefix = conv, 0, 0
                at, prefix = at + 1, joined(prefix, int.from_bytes(key), 1)
                places.append(at)
                prefixes.append(prefix.to_bytes(16))
            more = [pa.repeat(pa.scalar(part, pa.int32()), batch.num_rows), pa.array(places, pa.int64()), pa.array(prefixes, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "part", "pos", "prefix"])

    parts = save(ordered.mapInArrow(run, "conv_id long, role string, text string, key binary, words long, part int, pos long, prefix binary"), "turns")

    # At most one conversation goes on from each partition to the next.
    runs = parts.groupBy("conv_id", "part").agg(F.max("pos").alias("turns"), F.max_by("prefix", "pos").alias("prefix"))
    cut = runs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "turns", "prefix"))).alias("runs")).where("size(runs) > 1")
    before: dict[tuple[int, int], tuple[int, int]] = {}
    for row in cut.toLocalIterator():
        turns_before = prefix = 0
        for piece in row.runs:
            before[row.conv_id, piece.part] = turns_before, prefix
            turns_before, prefix = turns_before + piece.turns, joined(prefix, int.from_bytes(piece.prefix), piece.turns)
    if not before:
        return parts.drop("part")

    @F.arrow_udf("struct<pos:long,prefix:binary>")
    def placed(conv: pa.Array, part: pa.Array, pos: pa.Array, prefix: pa.Array) -> pa.Array:
        out = []
        for c, n, at, own in zip(*(x.to_pylist() for x in (conv, part, pos, prefix)), strict=True):
            turns_before, head = before.get((c, n), (0, 0))
            out.append({"pos": turns_before + at, "prefix": joined(head, int.from_bytes(own), at).to_bytes(16) if turns_before else own})
        return pa.array(out, pa.struct([("pos", pa.int64()), ("prefix", pa.binary())]))

    return parts.withColumn("_at", placed("conv_id", "part", "pos", "prefix")).select("conv_id", "role", "text", "key", "words", "_at.pos", "_at.prefix")


def rebuilt_prefixes(turns: DataFrame, base_id: Column, own_from: Column, most_borrowed: int) -> DataFrame:
    """One row per rebuilt conversation and prefix, the empty one included.

    ``node`` and ``parent`` are fingerprints, ``(ref_conv, ref_pos)`` refers to
    the stored turn that the prefix ends with, and ``is_end`` marks the whole
    conversation.
    """
    first = F.when(F.col("pos") <= most_borrowed, F.struct("pos", "prefix", "words"))
    heads = turns.groupBy("conv_id").agg(F.max("pos").alias("turns"), F.sort_array(F.collect_list(first)).alias("head"))
    bases = heads.select(F.col("conv_id").alias("base"), F.col("head").alias("base_head"))
    known = heads.select("*", base_id.alias("base"), own_from.alias("skipped")).join(bases, "base", "left")
    borrowed = F.least("skipped", F.coalesce(F.size("base_head"), F.lit(0))).cast("long")

    def head_at(head: str, n: Column) -> Column:
        return F.coalesce(F.get(F.col(head), n.cast("int") - 1)["prefix"], F.lit(NOTHING))

    own = F.greatest(F.col("turns") - F.col("skipped"), F.lit(0))
    plan = save(
        known.select(
            "conv_id", "base", "skipped", borrowed.alias("borrowed"), (borrowed + own).alias("length"),
            F.slice("base_head", F.lit(1), borrowed.cast("int")).alias("base_head"),
            head_at("base_head", borrowed).alias("base_prefix"), head_at("head", F.least("skipped", "turns")).alias("own_prefix"),
        ),
        "rebuilt",
    )
    columns = ["conv_id", "depth", "node", "parent", "words", "ref_conv", "ref_pos", "is_end"]
    root = plan.select("conv_id", F.lit(0).cast("long"), F.lit(NOTHING), F.lit(None).cast("binary"), F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(None).cast("long"), F.col("length") == 0)
    opening = plan.select("*", F.explode("base_head").alias("t")).select(
        "conv_id", "t.pos", "t.prefix", head_at("base_head", F.col("t.pos") - 1), "t.words", "base", "t.pos", F.col("t.pos") == F.col("length")
    )

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, parents = [], []
            for n, key, prefix, base, own in zip(*(batch.column(c).to_pylist() for c in ("own_turns", "key", "prefix", "base_prefix", "own_prefix")), strict=True):
                key, prefix, base, own = map(int.from_bytes, (key, prefix, base, own))
                node = joined(base, without_head(prefix, own, n), n)
                nodes.append(node.to_bytes(16))
                parents.append(((node - key) * UNDO % PRIME).to_bytes(16))
            kept = [batch.column(c) for c in ("conv_id", "depth", "words", "ref_pos", "is_end")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(nodes, pa.binary()), pa.array(parents, pa.binary())], ["conv_id", "depth", "words", "ref_pos", "is_end", "node", "parent"])

    depth = F.col("borrowed") + F.col("pos") - F.col("skipped")
    later = (
        turns.select("conv_id", "pos", "key", "prefix", "words")
        .join(plan.drop("base_head", "base"), "conv_id")
        .where("pos > skipped")
        .select(
            "conv_id", depth.alias("depth"), "words", F.col("pos").alias("ref_pos"), (depth == F.col("length")).alias("is_end"),
            (F.col("pos") - F.col("skipped")).alias("own_turns"), "key", "prefix", "base_prefix", "own_prefix",
        )
        .mapInArrow(rebuild, "conv_id long, depth long, words long, ref_pos long, is_end boolean, node binary, parent binary")
        .select("conv_id", "depth", "node", "parent", "words", F.col("conv_id").alias("ref_conv"), "ref_pos", "is_end")
    )
    return root.toDF(*columns).union(opening.toDF(*columns)).union(later)


def check_nodes(prefixes: DataFrame, turns: DataFrame) -> None:
    """Compare the last turns of all prefixes that share a node, in full."""
    refs = prefixes.where("depth > 0").groupBy("depth", "node", F.col("ref_conv").alias("conv_id"), F.col("ref_pos").alias("pos")).agg(F.count(F.lit(1)))
    shared = refs.groupBy("depth", "node").agg(F.count(F.lit(1)).alias("refs")).where("refs > 1")
    last = F.struct("role", "text")
    texts = refs.join(shared, ["depth", "node"], "left_semi").join(turns.select("conv_id", "pos", "role", "text"), ["conv_id", "pos"])
    unequal = texts.groupBy("depth", "node").agg(F.min(last).alias("least"), F.max(last).alias("most")).where("least <> most")
    if not unequal.isEmpty():
        raise RuntimeError("two different prefixes share a fingerprint; choose another BASE")


def digests_of_ends(prefixes: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in
    numeric order; ids are read as a stream, however many end at one node."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        for batch in batches:
            done = []
            depths, nodes, ids = (c.to_pylist() for c in batch.columns)
            for depth, node, conv in zip(depths, nodes, ids, strict=True):
                if (depth, node) != now:
                    if sha:
                        done.append((*now, sha.hexdigest()))
                    now, sha = (depth, node), hashlib.sha256(b"%d" % conv)
                else:
                    sha.update(b",%d" % conv)
            yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done], schema)
        if sha:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*now, sha.hexdigest()), strict=True))], schema)

    names = ["depth", "node", "ends_sha256"]
    schema = pa.schema([("depth", pa.int64()), ("node", pa.binary()), ("ends_sha256", pa.string())])
    ends = prefixes.where("is_end").select("depth", "node", "conv_id")
    return ends.repartition("depth", "node").sortWithinPartitions("depth", "node", "conv_id").mapInArrow(digest, "depth long, node binary, ends_sha256 string")


def conversation_trie(conversations: DataFrame, base_id: Column, own_from: Column, most_borrowed: int) -> DataFrame:
    """Every node of the trie of rebuilt conversations.

    ``conversations (conv_id, turn, role, text)`` are ordered by turn, NULL
    first, then by role and text; repeated rows are turns of their own, and a
    NULL role or text is empty.  A conversation takes the first ``own_from``
    turns (at most ``most_borrowed``) of conversation ``base_id``, as far as
    there are any, and goes on with its own turns after its first ``own_from``.
    Both are expressions of ``conv_id``.  Rows without a ``conv_id`` are left
    out, and an empty table has no nodes.

    Per node: ``conv_id`` its smallest member, ``depth`` its turns,
    ``parent_conv_id``, ``n_convs`` its members, ``n_children``, ``n_leaves``
    of its subtree, ``saved_tokens`` (words that its subtree holds more than
    once) and ``ends_sha256`` of the conversations that end there.
    """
    turns = stored_turns(conversations)
    prefixes = save(rebuilt_prefixes(turns, base_id, own_from, most_borrowed), "prefixes")
    check_nodes(prefixes, turns)
    key = ["depth", "node"]
    members = prefixes.groupBy(*key).agg(
        F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.max("parent").alias("parent"),
        ((F.count(F.lit(1)) - 1) * F.max("words")).alias("saved"),
    )
    members = save(members, "trie-members")
    children = members.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = members.join(children, key, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    # The nodes that a conversation owns, as their smallest member, are the
    # last ones on its way.  A subtree holds all that its members own, but for
    # what its own owner owns above it.
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.sum("saved").alias("all_saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = prefixes.join(owned, "conv_id").groupBy(*key).agg(F.sum("all_saved").alias("all_saved"), F.sum("leaves").alias("n_leaves"))
    chunk = F.expr(f"depth div {CHUNK_TURNS}")
    in_chunk = Window.partitionBy("owner", "chunk").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    of_owner = Window.partitionBy("owner").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = members.groupBy("owner", chunk.alias("chunk")).agg(F.sum("saved").alias("saved")).select("owner", "chunk", F.sum("saved").over(of_owner).alias("earlier"))
    above = members.select(*key, "owner", "saved", chunk.alias("chunk")).withColumn("above", F.sum("saved").over(in_chunk)).join(chunks, ["owner", "chunk"]).select(
        *key, (F.coalesce("above", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias("above")
    )
    parents = members.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("owner").alias("parent_conv_id"))
    return (
        nodes.join(below, key)
        .join(above, key)
        .join(digests_of_ends(prefixes), key, "left")
        .join(parents, ["depth", "parent"], "left")
        .select(
            F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("all_saved") - F.col("above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
