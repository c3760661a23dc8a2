"""Main text of web pages, from a graphical model over the DOM tree.

Every element and every block of text is a node that belongs to the main text
or not.  A node's own evidence is its tag, the words of its class, id and role,
and for text its length, links and punctuation.  Potentials between parent and
child say how often they agree.  Messages are passed up from the leaves and
down from the root (sum-product), which gives each node's exact chance of
being main text given the whole page.  All potentials are counted on labelled
pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinscope.llm.page_layouts import labelled_pages
from coinscope.llm.tables import small_batches

# Elements that do not interrupt a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark meter nobr output picture progress q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never shown as text.
HIDDEN = "script|style|template|noscript|textarea|select|svg|math|iframe|object|canvas|audio|video|title"
# Open elements that a new element of the same group ends.
CLOSES = {
    **{t: {"p"} for t in "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()},
    "li": {"li", "p"},
    "dt": {"dt", "dd", "p"},
    "dd": {"dt", "dd", "p"},
    "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"},
    "th": {"td", "th", "p"},
    "option": {"option"},
}
# Elements beyond which an implied end does not reach.
FENCES = {"ul", "ol", "dl", "table", "body", "div", "article", "section", "main", "aside", "blockquote"}

# Elements that rarely change from main text to other text by themselves.
FLOW = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption table thead tbody tfoot tr th hr label button".split())

# A foreign element that its own tag ends; a slash at the end of an unquoted value does not.
EMPTY = r"<(?:svg|math)(?=[\s/])(?:\s+|/(?!>)|[^\s/>=]+(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*))?)*+/>"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|{EMPTY}|<(?P<hidden>{HIDDEN})(?=[\s/>])[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z][^>]*>|<[!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)


class Node:
    """An element, or a block of text if ``text`` is set."""

    __slots__ = ("attributes", "linked", "parent", "tag", "text")

    def __init__(self, parent: int, tag: str, attributes: str = "", text: str | None = None, linked: int = 0):
        self.parent, self.tag, self.attributes, self.text, self.linked = parent, tag, attributes, text, linked


def parse(page: str) -> list[Node]:
    """Nodes of a page in page order, every parent before its children.

    White space inside a block becomes one space, character references are
    decoded, and missing or stray end tags are repaired as browsers do in the
    common cases.
    """
    nodes = [Node(-1, "html")]
    stack = [0]
    pieces: list[str] = []
    linked = 0
    in_link = False

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            nodes.append(Node(stack[-1], "#text", text=text, linked=linked))
        pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            pieces.append(text)
            if in_link:
                linked += len(text)

    at = 0
    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not m["end"]
            elif tag == "br":
                pieces.append(" ")
            continue
        flush()
        if m["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if nodes[stack[depth]].tag == tag:
                    del stack[depth:]
                    break
            in_link = False
            continue
        ends = CLOSES.get(tag, ())
        for depth in range(len(stack) - 1, 0, -1):
            open_tag = nodes[stack[depth]].tag
            if open_tag in ends:
                del stack[depth:]
            elif open_tag in FENCES:
                break
        nodes.append(Node(stack[-1], tag, m["attributes"]))
        if tag not in VOID and not m["attributes"].endswith("/"):
            stack.append(len(nodes) - 1)
    add(page[at:])
    flush()
    return nodes


def evidence(node: Node) -> list[str]:
    """What a node shows of itself."""
    if node.text is None:
        words = {w for names in NAMES.findall(node.attributes) for w in re.findall(r"[a-z]+", names.lower())} if node.attributes else ()
        return ["tag " + node.tag, *("name " + w for w in words)]
    # One joint fact: length, links and punctuation go together.
    size = len(node.text)
    links = "no" if not node.linked else "some" if node.linked < 0.5 * size else "all"
    return [f"text {min(int(math.log2(size)), 8)} {links} links {node.text[-1] in '.!?…。'}"]


def kind(node: Node) -> str:
    """Which potential ties a node to its parent."""
    return "text" if node.text is not None else "flow" if node.tag in FLOW else "part"


def message(odds: float, for_rest: float, for_main: float, against_rest: float, against_main: float) -> float:
    """Log of ``(for_rest + for_main x) / (against_rest + against_main x)`` at ``x = exp(odds)``."""
    if odds > 0:
        x = math.exp(-odds)
        return math.log((for_rest * x + for_main) / (against_rest * x + against_main))
    x = math.exp(odds)
    return math.log((for_rest + for_main * x) / (against_rest + against_main * x))


class PageModel:
    """Potentials of the tree, as ratios of the two states' likelihoods."""

    def __init__(self, pages: list[str]):
        seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        total = [0, 0]
        pairs: Counter[tuple[str, int, int]] = Counter()
        for page in pages:
            nodes = parse(page)
            labels: list[int] = []
            for node in nodes:
                above = labels[node.parent] if node.parent >= 0 else 0
                label = 1 if "data-main" in node.attributes else 0 if "data-rest" in node.attributes else above
                labels.append(label)
                seen[label].update(evidence(node))
                total[label] += 1
                pairs[kind(node), above, label] += 1
        self.ratio = {
            e: ((seen[1][e] + 0.5) / (total[1] + 1)) / ((seen[0][e] + 0.5) / (total[0] + 1)) for e in seen[0].keys() | seen[1].keys()
        }
        self.log_ratio = {e: math.log(r) for e, r in self.ratio.items()}
        self.agree = {
            k: [[(pairs[k, a, b] + 0.5) / (pairs[k, a, 0] + pairs[k, a, 1] + 1) for b in (0, 1)] for a in (0, 1)] for k in ("text", "flow", "part")
        }

    def log_odds(self, nodes: list[Node]) -> list[float]:
        """Log odds of every node being main text, given the whole page.

        Messages are logarithms, so thousands of blocks under one element
        neither overflow nor have to be capped.
        """
        belief = [sum(self.log_ratio.get(e, 0.0) for e in evidence(node)) for node in nodes]
        belief[0] = math.log(0.3)  # few pages are nothing but main text
        upward = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            (t00, t01), (t10, t11) = self.agree[kind(nodes[i])]
            upward[i] = message(belief[i], t10, t11, t00, t01)
            belief[nodes[i].parent] += upward[i]
        for i in range(1, len(nodes)):
            (t00, t01), (t10, t11) = self.agree[kind(nodes[i])]
            belief[i] += message(belief[nodes[i].parent] - upward[i], t01, t11, t00, t10)
        return belief

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Chance of every node of being main text, given the whole page."""
        return [0.5 + 0.5 * math.tanh(odds / 2) for odds in self.log_odds(nodes)]

    def extract(self, page: str | None) -> str:
        nodes = parse(page or "")
        return "\n".join(n.text for n, odds in zip(nodes, self.log_odds(nodes), strict=True) if n.text is not None and odds >= 0)


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return PageModel(labelled_pages())


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", model: PageModel | None = None) -> DataFrame:
    """``pages`` with the main text of each page in place of its HTML.

    Blocks are joined by line feeds in page order.  A null or empty page, and
    one without main text, gives an empty string.  Other columns pass through;
    a column already named ``text_col`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = pa.array((shared.value.extract(p.as_py()) for p in batch.column(html_col)), pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, text_col])

    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField(text_col, T.StringType())])
    return pages.select(*kept, html_col).mapInArrow(run, schema)
