"""Tokens, page extraction, transcripts and classifiers on small made-up texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from coinscope.llm import bpe, quality_classifier, toxicity
from coinscope.llm.chat_format import TranscriptModel, format_transcripts, render
from coinscope.llm.html_extraction import default_model, extract_main_text


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(2)
    texts = ["", " ", "aaaaaaaaaaaaaaaaaaaaaaaaaa", "<|endoftext|>x <|endoftext|>", "don't we'll  123 4567 \n\n x", "日本語 テキスト", "a՘b", "\x00\x85 \x1c", "x" * 3000]
    texts += ["".join(rng.choice("abcdeéèt hn'1 \n.-") for _ in range(rng.randrange(150))) for _ in range(300)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 0x2FF), rng.randrange(0x300, 0xD000), rng.randrange(0x10000, 0x20000)])) for _ in range(30)) for _ in range(300)]
    return texts


def test_encoding_equals_the_library(spark, vocabulary):
    texts = odd_texts()
    library = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    encoded = bpe.encode_texts(docs, vocabulary)
    rows = encoded.select("doc_id", "token_ids", bpe.decoder(spark, vocabulary)("token_ids").alias("text")).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = texts[r.doc_id] if r.doc_id >= 0 else ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert r.text == text


def test_memo_is_bounded(monkeypatch, vocabulary):
    monkeypatch.setattr(bpe, "MEMO_WORDS", 5)
    with open(vocabulary, encoding="utf-8") as f:
        spec = f.read()
    codec = bpe.BytePairEncoder(spec)
    text = " ".join(f"word{i}" for i in range(50))
    assert bpe.decode_ids(codec.encode(text), bpe.token_table(spec)) == text
    assert len(codec.memo) <= 5


PAGE = """<html><head><title>Not this</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<nav><ul><li><a href=1>News</a><li><a href=2>Sport</a></ul></nav><script>var t="</p>";</script>
<div class="article-body"><h1>Rain &amp; wind</h1><p>It rained
 all   day, and the <b>wind</b> was strong.<p>People stayed at home, as they had been told to.<p>Yes.</div>
<div class="sidebar"><p>Also read this.</p></div><div id="comments"><p>I like the rain very much, thank you.</p></div>
<footer>&copy; Weather</footer></body></html>"""


def test_page_extraction(spark):
    rows = [(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "<p>Unclosed <b>text &lt;here&gt;, which goes on for a while.", "old"), (5, "<", "old")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert found.columns == ["page_id", "text"]
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[1] == "Rain & wind\nIt rained all day, and the wind was strong.\nPeople stayed at home, as they had been told to.\nYes."
    assert texts[2] == texts[3] == ""
    assert texts[4] == "Unclosed text <here>, which goes on for a while."


@pytest.mark.parametrize(
    "extra",
    [
        "<svg-icon name=menu></svg-icon>",
        "<video-js></video-js><select-menu></select-menu>",
        "<svg/>",
        """<svg class="a>b" viewBox='0 0 1 1' /><MATH/>""",
        "<svg width=5/><text>Logo</text></svg>",  # the slash belongs to the value
        "<svg\n><path d='M0 0'/></svg><script>x</script>",
    ],
)
def test_only_hidden_elements_hide_text(extra):
    model = default_model()
    assert model.extract(PAGE.replace("<header>", "<header>" + extra)) == model.extract(PAGE) != ""


def test_marginals_agree_with_enumeration():
    """Sum-product against the sum over all labellings of a small page."""
    from itertools import product

    from coinscope.llm.html_extraction import evidence, kind, parse

    model = default_model()
    nodes = parse("<div class=post><p>Some text, and more of it.</p></div><div class=menu><p>x</p></div>")
    total = np.zeros(len(nodes))
    norm = 0.0
    for labels in product((0, 1), repeat=len(nodes)):
        weight = 0.3 if labels[0] else 1.0
        for node, label in zip(nodes[1:], labels[1:], strict=True):
            weight *= model.agree[kind(node)][labels[node.parent]][label]
            for e in evidence(node) if label else ():
                weight *= model.ratio.get(e, 1.0)
        total += weight * np.array(labels)
        norm += weight
    assert np.allclose(model.marginals(nodes), total / norm)


def exact_marginals(model, nodes):
    """Sum-product in 60 digits, with exponents that no page exhausts."""
    from decimal import Decimal, localcontext

    from coinscope.llm.html_extraction import evidence, kind

    with localcontext(prec=60):
        own = [Decimal(1)] * len(nodes)
        for i, node in enumerate(nodes):
            for e in evidence(node) if i else ():
                own[i] *= Decimal(model.ratio.get(e, 1.0))
        own[0] = Decimal(0.3)
        tie = [[[Decimal(x) for x in row] for row in model.agree[kind(n)]] for n in nodes]
        up = [Decimal(1)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            up[i] = (tie[i][1][0] + tie[i][1][1] * own[i]) / (tie[i][0][0] + tie[i][0][1] * own[i])
            own[nodes[i].parent] *= up[i]
        for i in range(1, len(nodes)):
            rest = own[nodes[i].parent] / up[i]
            own[i] *= (tie[i][0][1] + tie[i][1][1] * rest) / (tie[i][0][0] + tie[i][1][0] * rest)
        return [float(x / (1 + x)) for x in own]


@pytest.mark.parametrize("links,paragraphs", [(40, 80), (300, 600), (2_000, 50), (50, 20_000)])
def test_long_flat_pages_keep_every_paragraph(links, paragraphs):
    from coinscope.llm.html_extraction import parse

    model = default_model()
    texts = [f"Paragraph {n} tells something that nobody has read before, at the length that paragraphs of an article usually have, and then it ends here." for n in range(paragraphs)]
    items = "".join(f"<li><a href=/{n}>Topic {n}</a></li>" for n in range(links))
    page = f"<body><div class=content>{items}{''.join(f'<p>{t}</p>' for t in texts)}</div></body>"
    nodes = parse(page)
    assert np.allclose(model.marginals(nodes), exact_marginals(model, nodes))
    if links < paragraphs:
        assert [t for t in model.extract(page).split("\n") if t.startswith("Paragraph")] == texts


def talk(n, style):
    """A made-up conversation and its transcript as labelled lines."""
    rng = random.Random(n)
    lines = []
    for i in range(rng.randrange(2, 9)):
        role = ("user", "assistant")[i % 2]
        text = " ".join(rng.choices(["so", "what", "is", "that", "thing"], k=5 if role == "user" else 25)) + ("?" if role == "user" else ".")
        lines += [(style[role] + text, role, True), ("Note: one more line.", role, False), ("", role, False)]
    return lines


STYLES = [{"user": "User: ", "assistant": "Bot: "}, {"user": "[human] ", "assistant": "[ai] "}, {"user": "Q: ", "assistant": ""}]


def test_transcripts(spark):
    model = TranscriptModel(talk(n, STYLES[n % 3]) for n in range(200))
    tests = {n: talk(n, STYLES[n % 3]) for n in range(1000, 1060)}
    rows = [(n, "\n".join(t for t, _, _ in lines), "old") for n, lines in tests.items()] + [(1, None, "old"), (2, " \n", "old")]
    found = {r.conv_id: r for r in format_transcripts(spark.createDataFrame(rows, "conv_id long, transcript string, chat string"), model).collect()}
    assert found[1].turns == found[2].turns == [] and found[1].chat == ""
    right = sum([t.role for t in found[n].turns] == [role for _, role, begins in lines if begins] for n, lines in tests.items())
    assert right >= 57
    sample = found[1000]
    assert sample.chat == render([(t.role, t.text) for t in sample.turns])
    assert "User:" not in sample.chat and "Note: one more line." in sample.chat
    with pytest.raises(ValueError):
        TranscriptModel([])


def made_up_comments(n, seed):
    """Long harmless texts, a third with two invented insults."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("ba", "re", "to", "lin", "mo") for b in ("ker", "sal", "tin", "do", "ve")]
    texts, labels = [], []
    for i in range(n):
        text = rng.choices(words, k=rng.randrange(20, 200))
        if i % 3 == 0:
            for _ in range(2):
                text.insert(rng.randrange(len(text)), rng.choice(["grobnik", "zulfard", "Grobnik"]))
        texts.append(" ".join(text))
        labels.append(int(i % 3 == 0))
    return texts, np.array(labels)


def test_toxicity_on_held_out_texts():
    model = toxicity.train(*made_up_comments(600, 1))
    texts, labels = made_up_comments(300, 2)
    scores = model.score([t.encode() for t in texts])
    assert ((scores >= 0.3) == labels).mean() > 0.97
    calm, misspelt, empty = model.score([b"baker resal todo", b"baker grobniik todo", b""])
    assert misspelt > 2 * calm and 0 <= empty < 0.5


def test_toxicity_without_both_labels():
    assert toxicity.train(["a", None], np.array([0, 0])).score([b"a", b""]).max() < 0.01
    assert len(toxicity.train([], np.array([])).score([b"a"])) == 1


def test_quality_from_positive_and_unlabelled_texts():
    rng = random.Random(5)

    def good():
        return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(100)}ord" for _ in range(rng.randrange(30, 200))).capitalize() + "."

    def bad():
        return " | ".join(x + "***" for x in good().upper().split())

    x = {k: quality_classifier.features([t.encode() for t in texts]) for k, texts in {
        "positive": [good() for _ in range(500)],
        "web": [good() for _ in range(560)] + [bad() for _ in range(240)],
        "good": [good() for _ in range(200)],
        "bad": [bad() for _ in range(200)],
    }.items()}
    assert abs(quality_classifier.estimate_prior(x["positive"], x["web"]) - 0.7) < 0.08
    net = quality_classifier.train(x["positive"], x["web"])
    assert (net.score(x["good"]) >= 0.5).mean() > 0.95
    assert (net.score(x["bad"]) < 0.5).mean() > 0.95
    assert len(quality_classifier.features([])) == 0
