"""The text operators against plain-Python versions, on small made-up texts.

All texts here are made up for the tests, odd and broken ones included.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from coinscope.llm import repeats
from coinscope.llm.components import connected_components
from coinscope.llm.decontamination import benchmark_leaks, tile
from coinscope.llm.quality_rules import cut_lines, kept_text, measure, quality_rules
from coinscope.llm.simhash import fingerprint, link_keys, near_duplicate_links, near_duplicates
from coinscope.llm.substring_dedup import remove_repeated_passages
from coinscope.llm.suffix_dedup import remove_repeated_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, n_words string"


def corpus():
    """Texts with copies, shared passages, ties and empty rows."""
    rng = random.Random(4)
    vocabulary = [f"wörd{i}" for i in range(150)] + ["the", "of", "a"] * 10

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))

    shared = [text(40), text(13), text(60)]
    texts = [text(rng.randrange(5, 120)) + rng.choice([*shared, "", ""]) + text(rng.randrange(60)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[7].replace("the", "The", 1), None, "", " \n ", "one", "é" * 700, "ab" * 500, shared[0] * 3, text(9000)]
    rng.shuffle(texts)
    return {i * 3: t for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def texts():
    return corpus()


@pytest.fixture()
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "a" if i % 2 else None, "x", "y") for i, t in texts.items()], SCHEMA)


@pytest.fixture(params=[5_000, 8 << 20])
def block_bytes(request, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", request.param)


def removed(row):
    return {i for span in row.removed for i in range(span.start, span.end)}


def test_repeated_passages(docs, texts, block_bytes):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, w in words.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        assert removed(rows[i]) == gone
        assert rows[i].n_words == len(w)
        assert rows[i].text == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_repeated_bytes(docs, texts, block_bytes):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    rows = {r.doc_id: r for r in remove_repeated_bytes(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, b in data.items():
        gone = {j for k in range(len(b) - 199) if seen[b[k : k + 200]] > 1 for j in range(k, k + 200)}
        assert removed(rows[i]) == gone
        assert rows[i].kept == bytes(x for j, x in enumerate(b) if j not in gone)
        assert rows[i].text == bytes(rows[i].kept).decode("utf-8", "ignore")
        assert rows[i].row.kept == "x" and rows[i].row.n_words == "y"


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    roots = {i: i for i in prints}

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3 and root(a) != root(b):
                low, high = sorted((root(a), root(b)))
                roots[high] = low
    rows = near_duplicates(docs).collect()
    assert {(r.doc_id, r.fp % (1 << 64), r.component_id) for r in rows} == {(i, prints[i], root(i)) for i in prints}


def test_keys_are_shared_up_to_three_bits():
    rng = np.random.default_rng(0)
    one = rng.integers(0, 1 << 63, 3000, dtype=np.int64)
    other = one.copy()
    for i in range(len(other)):
        for bit in rng.choice(64, rng.integers(0, 4), replace=False):
            other[i] ^= np.int64(-(1 << 63)) if bit == 63 else np.int64(1 << int(bit))
    keys = [set(zip(*(x.tolist() for x in link_keys(f)), strict=True)) for f in (one, other)]
    assert {row for _, row in keys[0] & keys[1]} == set(range(len(one)))


def test_links_count_the_sign_bit_as_one(spark):
    rng = random.Random(6)
    rows, want = [], set()
    for i in range(0, 600, 3):
        one, (x, y) = rng.getrandbits(64), rng.sample(range(63), 2)
        near = [one ^ 1 << 63 ^ 1 << x, one ^ 1 << 63 ^ 1 << x ^ 1 << y][: 1 + i % 2]
        far = [one ^ 0xFFFF << 48] if len(near) == 1 else []
        rows += [(f - (f >> 63 << 64), i + k) for k, f in enumerate([one, *near, *far])]
        want |= {(i + k, i) for k in range(1, len(near) + 1)}
    links = near_duplicate_links(spark.createDataFrame(rows, "fp long, node long"))
    assert {(r.node, r.root) for r in connected_components(links).collect() if r.node != r.root} == want


def test_long_texts_are_read_in_blocks(monkeypatch, texts):
    whole = [fingerprint(t) for t in texts.values()]
    monkeypatch.setattr("coinscope.llm.simhash.BLOCK_BYTES", 50)
    assert [fingerprint(t) for t in texts.values()] == whole


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {(r.node, r.root) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 130)} | {(201, 200)}
    assert {f for f in found if f[0] != f[1]} == want


def test_quality_measures(docs, texts):
    rows = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, t in texts.items():
        t = t or ""
        w = WORD.findall(t)
        lines = [x for x in t.split("\n") if WORD.search(x)]
        windows = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {j for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for j in range(k, k + 5)}
        r = rows[i]
        assert (r.n_words, r.word_chars) == (len(w), sum(map(len, w)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", t))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_lines_that_a_host_repeats_deplete_documents(spark):
    rng = random.Random(1)

    def own():
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(12))

    menu = "\n".join(" ".join(f"menu{i}x{j}" for j in range(10)) for i in range(8))
    rows = [(i, f"{menu}\n{own()}", "h") for i in range(60)]  # little beside the menu
    rows += [(i, "\n".join([menu, *(own() for _ in range(10))]), "h") for i in range(60, 160)]
    rows += [(i, menu, "other host") for i in range(160, 165)]
    article = "\n".join(own() for _ in range(6))
    rows += [(i, article + f" edit{i}", "h") for i in range(200, 300)]  # near copies of one article
    kept = {r.doc_id for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {*range(60, 165), *range(200, 300)}


def test_hosts_of_depleted_pages_and_of_copies(spark):
    rng = random.Random(3)

    def own(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    def edited(text):
        words = re.split("( |\n)", text)
        words[2 * rng.randrange(len(words) // 2)] = own(1)
        return "".join(words)

    menu, article, page = ("\n".join(own(10) for _ in range(8)) for _ in range(3))
    rows = [(i, f"{menu}\n{own(8)}", "menus") for i in range(400)]
    rows += [(i, edited(article), "copies") for i in range(1000, 1400)]
    rows += [(i, f"{menu}\n{own(8)}", "both") for i in range(2000, 2080)]
    rows += [(i, f"{menu}\n{page}", "both") for i in range(3000, 3400)]  # one page many times
    kept = {r.doc_id for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {*range(1000, 1400), *range(3000, 3400)}


@pytest.mark.parametrize("copies", [0, 100, 400, 2000])
def test_edited_copies_do_not_hide_a_menu(spark, copies):
    rng = random.Random(copies)

    def own(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    menu, page = ("\n".join(own(12) for _ in range(8)) for _ in range(2))

    def edited():
        words = re.split("( |\n)", page)
        words[2 * rng.randrange(len(words) // 2)] = own(1)
        return "".join(words)

    rows = [(i, f"{menu}\n{own(8)}", "h") for i in range(80)]
    rows += [(i, f"{menu}\n{edited()}", "h") for i in range(1000, 1000 + copies)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = {r.doc_id: r.text for r in kept_text(docs, quality_rules(docs)).collect()}
    assert left == {i: t.removeprefix(f"{menu}\n") for i, t, _ in rows if i >= 1000}


def test_cut_lines_leaves_all_other_text():
    text = "Menu 12\n\n own\ttext \nMENU  34\nmenu\n"
    assert cut_lines(text.encode(), np.empty(0, np.int64)).decode() == text
    _, _, (_, lines, _, _) = measure([b"menu 99"])
    assert cut_lines(text.encode(), lines).decode() == "\n own\ttext \nmenu\n"
    assert cut_lines(b"", lines) == b""


def test_tiles_are_longest_first_and_do_not_overlap():
    # Item tokens 0..9 and 10..14 stand in the document in reverse order.
    matches = [(20 + i, i) for i in range(7)] + [(i, 10 + i) for i in range(2)] + [(40 + i, 3 + i) for i in range(4)]
    assert tile(matches, 4) == [(20, 0, 10), (0, 10, 5)]


def test_benchmark_leaks(spark):
    words = [f"q{i}" for i in range(40)]
    item = " ".join(words)
    noise = " ".join(f"n{i}" for i in range(300))
    texts = [
        f"{noise} {item}, {noise}",
        f"{' '.join(words[20:]).upper()} {noise} {' '.join(words[:20])}",  # two halves, reordered
        f"{noise} {' '.join(words[:10])}",  # a quarter only
        " ".join(words[::-1]),  # no order left
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, None), (7, "a b"), (8, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in benchmark_leaks(docs, items).collect()} == {(0, 5, 1.0, 1), (1, 5, 1.0, 2)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (remove_repeated_passages(docs), remove_repeated_bytes(docs), near_duplicates(docs), quality_rules(docs), benchmark_leaks(docs, items)):
        assert found.collect() == []


def test_digest_of_kept_text_is_stable(docs, block_bytes):
    text = "".join(r.text + "\n" for r in remove_repeated_passages(docs).orderBy("doc_id").collect())
    again = "".join(r.text + "\n" for r in remove_repeated_passages(docs.repartition(7)).orderBy("doc_id").collect())
    assert hashlib.sha256(text.encode()).digest() == hashlib.sha256(again.encode()).digest()
