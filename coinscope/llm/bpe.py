"""Byte-pair encoding and decoding by per-prefix dynamic programming.

For every prefix of a word there is exactly one token that can end its
encoding.  It is found among the vocabulary entries that are suffixes of the
prefix (automaton matches): the right one forms a pair with the last token of
the remaining prefix that the merge rules would leave unmerged.  Storing that
one token per prefix and following the back-pointers from the end of the word
gives the ids that running all merges would give, in time linear in the word.

The vocabulary is a byte-level BPE file of the ``tokenizers`` library.  It is
read once on the driver and shipped to the tasks, so executors need no access
to the file.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import PreTokenizer

from coinscope.llm.tables import small_batches

# How the byte-level scheme splits text before any merge.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Scripts whose letters and numbers are the same in every Unicode version in
# use.  Text outside them is split by the library's own splitter, because
# newer Unicode versions classify some later characters differently.
STABLE_TEXT = re.compile(r"[\0-ԯ -⁯぀-ゖ一-龥가-힣]*")

def _fast_split() -> Callable[[str], list[str]]:
    """SPLIT_PATTERN for stable text, with its classes spelled out as ranges,
    which the standard library's engine matches much faster."""
    stable = [chr(c) for c in range(0xD7A4) if STABLE_TEXT.fullmatch(chr(c))]

    def members(kind: str) -> str:
        found = "".join(regex.findall(kind, "".join(stable)))
        spans: list[list[int]] = []
        for c in map(ord, found):
            if spans and spans[-1][1] == c - 1:
                spans[-1][1] = c
            else:
                spans.append([c, c])
        return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in spans)

    letter, number, space = members(r"\p{L}"), members(r"\p{N}"), members(r"\s")
    return re.compile(
        rf" ?[{letter}]+| ?[{number}]+|'(?:[stmd]|re|ve|ll)| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    ).findall


# Words and token pairs a task remembers before it starts afresh.
MEMO_WORDS = 600_000
# Words it leaves to the next task of its worker.
KEPT_WORDS = 100_000

START = 1 << 31  # stands before the first token of a word


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others are numbered
    upwards from U+0100.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (b for b in range(256) if b not in own)
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def token_table(spec: str) -> list[bytes]:
    """The bytes of every token, by id."""
    parsed = json.loads(spec)
    alphabet = byte_alphabet()
    added = {a["content"]: a["id"] for a in parsed.get("added_tokens", [])}
    ids = parsed["model"]["vocab"]
    table = [b""] * (max([*ids.values(), *added.values()]) + 1)
    for token, token_id in ids.items():
        if token not in added:
            table[token_id] = bytes(alphabet[c] for c in token)
    for content, token_id in added.items():
        table[token_id] = content.encode()
    return table


def decode_ids(ids: bytes, table: list[bytes]) -> str:
    return b"".join(map(table.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


class BytePairEncoder:
    """Exact encoder for one byte-level BPE vocabulary file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        self.spec = spec
        self.token_bytes = token_table(spec)
        self.special = {a["content"]: a["id"] for a in parsed.get("added_tokens", [])}
        ids = parsed["model"]["vocab"]

        # Rank of every merge, and how each merged token was put together.
        self.merge_rank: dict[tuple[int, int], int] = {}
        made_by: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b = ids[left], ids[right]
            self.merge_rank[a, b] = rank
            made_by.setdefault(ids[left + right], (rank, a, b))
        self.made_by = made_by

        self.suffixes = ahocorasick.Automaton()
        for token_id in ids.values():
            raw = self.token_bytes[token_id]
            if len(raw) == 1 or token_id in made_by:
                self.suffixes.add_word(raw.decode("latin-1"), (len(raw), token_id))
        self.suffixes.make_automaton()
        self.compatible: dict[int, bool] = {}
        self.edge = lru_cache(maxsize=None)(self._edge)  # two entries a token at most
        self.memo: dict[str, bytes] = {}
        self.split = _fast_split()
        self.own_splitter: PreTokenizer | None = None
        self.find_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge of ``token`` while it is built up
        from bytes, each with the rank of the merge that ends it."""
        edge, ends = [], math.inf
        while True:
            edge.append((token, ends))
            if token not in self.made_by:
                return edge[::-1]
            ends, *parts = self.made_by[token]
            token = parts[side]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave ``left`` and ``right`` next to each other.

        Both tokens are built up in merge order.  A merge across the border
        happens if its rank comes before the next merge on either side; at
        equal ranks the leftmost pair goes first.
        """
        a, b = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.merge_rank.get((x, y))
            if across is not None and across < x_ends and across <= y_ends:
                return False
            if x_ends == y_ends == math.inf:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word, from the unique last token of each of its prefixes."""
        last, compatible = [-1] * (len(word) + 1), self.compatible
        last[-1] = START  # also position -1, the empty prefix before the first byte
        for end, (size, token) in self.suffixes.iter(word.decode("latin-1")):
            if last[end] < 0:
                before = last[end - size]
                if before >= 0:
                    pair = before << 32 | token
                    fits = compatible.get(pair)
                    if fits is None:
                        fits = compatible[pair] = before == START or self._compatible(before, token)
                    if fits:
                        last[end] = token
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last[end])
            end -= len(self.token_bytes[last[end]])
        return ids[::-1]

    def forget(self) -> None:
        """Drop the remembered words and pairs."""
        self.memo.clear()
        self.compatible.clear()

    def words(self, text: str) -> list[str]:
        if STABLE_TEXT.fullmatch(text):
            return self.split(text)
        self.own_splitter = self.own_splitter or Tokenizer.from_str(self.spec).pre_tokenizer
        return [text[a:b] for _, (a, b) in self.own_splitter.pre_tokenize_str(text)]

    def packed(self, word: str) -> bytes:
        ids = array("I", self.encode_word(word.encode()))
        if len(self.memo) >= MEMO_WORDS:
            self.forget()
        if len(word) <= 64:
            self.memo[word] = ids.tobytes()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for part in self.find_special.split(text) if self.find_special else [text]:
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
            elif part:
                known = self.memo.get
                out += [known(w) or self.packed(w) for w in self.words(part)]
        return b"".join(out)


@lru_cache(maxsize=1)
def _encoder(spec: str) -> BytePairEncoder:
    return BytePairEncoder(spec)


@lru_cache(maxsize=1)
def _table(spec: str) -> list[bytes]:
    return token_table(spec)


def _spec(spark: SparkSession, tokenizer_file: str) -> Broadcast[str]:
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(
    df: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids", decoded_col: str | None = None
) -> DataFrame:
    """``df`` with the token ids of its texts in place of the texts.

    The ids are binary, as little-endian unsigned 32-bit integers.  A null
    text is encoded like an empty one, to no ids.  The strings of special
    tokens in a text become those tokens.  ``decoded_col`` names a column for
    the text decoded from the ids, to check the round trip in the same pass.
    Other columns pass through; those with the names of new ones are replaced.
    """
    spec = _spec(df.sparkSession, tokenizer_file)
    kept = [c for c in df.columns if c not in (text_col, ids_col, decoded_col)]
    new = [ids_col, decoded_col] if decoded_col else [ids_col]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for batch in small_batches(batches):
            ids = [encoder.encode(t.as_py() or "") for t in batch.column(text_col)]
            out = [pa.array(ids, pa.binary())]
            if decoded_col:
                out.append(pa.array((decode_ids(i, encoder.token_bytes) for i in ids), pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *out], [*kept, *new])
        # The worker goes on to other tasks: leave it the words met first, which
        # are the common ones.
        encoder.memo = dict(islice(encoder.memo.items(), KEPT_WORDS))

    schema = T.StructType([*(df.schema[c] for c in kept), *(T.StructField(c, t) for c, t in zip(new, (T.BinaryType(), T.StringType()), strict=False))])
    return df.select(*kept, text_col).mapInArrow(encode, schema)


def decoder(spark: SparkSession, tokenizer_file: str) -> Callable[[str], Column]:
    """A column function from binary token ids back to text (null: empty)."""
    spec = _spec(spark, tokenizer_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        table = _table(spec.value)
        return pa.array((decode_ids(i.as_py() or b"", table) for i in ids), pa.string())

    return decode
