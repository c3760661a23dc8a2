"""Ranked search, the URL filter and the conversation trie against plain Python.

All texts, addresses and conversations here are made up for the tests, odd
ones included.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from coinscope.llm import conversation_trie as trie
from coinscope.llm.lexical_search import lexical_search
from coinscope.llm.url_filter import judge_urls, split_url, trained_model
from coinscope.llm.url_labels import UNWANTED, WANTED

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(TERM.findall((text or "").translate(A_TO_Z)))


def best_documents(docs, items, top):
    held = {i: c for i, t in docs if (c := terms(t))}
    n, length = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for i, c in held.items():
            m = 50 + (50 * c.total() * n) // length
            weights = ((math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))), c[t]) for t in wanted & c.keys())
            scores.append((-sum(w * ((10**9 * tf) // (1000 * tf + 20 * m)) for w, tf in weights), i))
        ranked = sorted(s for s in scores if s[0] < 0)[:top]
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("settings", [{}, {"block_docs": 40}, {"max_sent_terms": 0}], ids=["one block", "many blocks", "joined terms"])
def test_search_equals_scoring_every_document(spark, settings):
    rng = random.Random(11)
    words = [f"Wört{i}" for i in range(300)] + ["THE", "of", "a"] * 60 + ["x\u2028y", "İ"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(220)]
    texts += [texts[0]] * 70 + [None, "", " -- ", "the " * 400_000, "\x00a\x7fb"]
    docs = list(enumerate(texts))
    items = [(n, " ".join(rng.choices(words, k=12))) for n in range(12)] + [(3, "the wört5"), (90, None), (91, "nowhere"), (92, "a")]
    got = lexical_search(
        spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string"),
        spark.createDataFrame(items, "item_id long, text string"), top=7, **settings,
    )
    assert sorted(map(tuple, got.collect())) == best_documents(docs, items, 7)


def test_search_of_nothing_is_empty(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lexical_search(docs, some.toDF("item_id", "text")).collect() == []
    assert lexical_search(some, items).collect() == []


def test_longest_rule_decides(spark):
    cases = {
        "https://WWW.Example.org/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://a.org/fr": ("a.org", "/fr", "org/", "allow"),
        "http://xexample.org/es/1": ("xexample.org", "/es/1", "org/", "allow"),
        "http://org#/a": ("org", "", None, "allow"),
        "http://b.example.com/de/x": ("b.example.com", "/de/x", "com/de/", "block"),
        "http://b.com:80/de/x": ("b.com:80", "/de/x", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"),
        "://": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "old") for i, u in enumerate(cases)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), ["org/"], ["example.org/es/", "com/de/"])
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert {u: v[:3] for u, v in found.items()} == {u: v[:3] for u, v in cases.items()}
    assert all(found[u][3] == v[3] for u, v in cases.items() if v[2] or not v[0])
    with pytest.raises(ValueError):
        judge_urls(got, ["org/"], ["org/"])


def test_url_model_on_held_out_addresses():
    right = 0
    for fold in range(5):
        model = trained_model(*([u for i, u in enumerate(t) if i % 5 != fold] for t in (UNWANTED, WANTED)))
        for unwanted, table in ((True, UNWANTED), (False, WANTED)):
            right += sum((model.score(*split_url(u)) >= 0.5) == unwanted for i, u in enumerate(table) if i % 5 == fold)
    assert right / (len(UNWANTED) + len(WANTED)) >= 0.85


def whole_trie(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(v)] for c, v in own.items()}
    skipped = {c: zlib.crc32(str(c).encode()) % 4 for c in own}
    talks = {c: own.get(c - c % 20, [])[: skipped[c]] + t[skipped[c] :] for c, t in own.items()}
    members, below = defaultdict(list), defaultdict(list)
    for c, t in talks.items():
        for d in range(len(t) + 1):
            members[tuple(t[:d])].append(c)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    children = Counter(node[:-1] for node in members if node)
    out = []
    for node, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(talks[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below[node] if n)
        out.append((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), children[node],
            sum(not children[n] for n in below[node]), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def conversations():
    rng = random.Random(13)
    said = ["", "hello there", "what is\ta trie?", "a\x0btree", None]
    rows = [(c, n, rng.choice(["user", "assistant", None]), rng.choice(said)) for c in range(70) if c != 40 for n in range(rng.randrange(1, 7))]
    rows += [(c, n, "user", "same") for c in range(100, 130) for n in range(3)]
    return rows + [(7, None, "system", "first"), (7, 1, "user", "twice"), (7, 1, "user", "twice")]


def built(spark, rows):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, depth int, node string")
    base = F.col("conv_id") - F.col("conv_id") % 20
    return trie.conversation_trie(table, base, F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4, 3)


def test_trie_equals_rebuilt_texts(spark, monkeypatch):
    monkeypatch.setattr(trie, "CHUNK_TURNS", 2)
    rows = conversations()
    assert sorted(map(tuple, built(spark, rows).collect()), key=str) == whole_trie(rows)
    assert built(spark, []).collect() == []


def test_one_conversation_over_many_partitions(spark):
    rows = [(1, n, "user", f"turn {n}") for n in range(600)] + [(2, n, "user", f"turn {n}") for n in range(50)]
    rows += [(21, n, "user", "other") for n in range(5)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert sorted(map(tuple, built(spark, rows).collect()), key=str) == whole_trie(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_equal_fingerprints_of_different_turns_are_noticed(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a"), (2, 1, "user", "b")], "conv_id long, pos long, role string, text string")
    prefixes = turns.select("conv_id", F.lit(1).alias("depth"), F.lit("same").alias("node"), F.col("conv_id").alias("ref_conv"), F.col("pos").alias("ref_pos"))
    with pytest.raises(RuntimeError):
        trie.check_nodes(prefixes, turns)
