"""Turns and roles from chat transcripts, by a hidden Markov model over lines.

Transcripts come as plain text: some mark each speaker ("User:", "### Answer",
"[bot]"), some only now and then, and any line of text may look like a marker.
Each line is a hidden state, a role that begins a turn or goes on with it.  A
line shows its marker, whether a blank line came before, its length and how it
ends.  The Viterbi path gives the likeliest roles for the whole transcript,
and the turns are written in one canonical form.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What may name a speaker at the start of a line, and the name in it.
MARKER = re.compile(r"\s*(?:(#{1,6})\s*(\w[\w ]{0,18}\w|\w)\s*:?\s*$|<\|?(\w{1,16})\|?>|\[(\w{1,16})\]:?|\**(\w{1,16})\**\s*:\**(?=\s|$)|(>)(?=\s))\s*")

# A labelled line: text, role, and whether it begins a turn.
Line = tuple[str, str, bool]


def split_marker(line: str) -> tuple[str, str]:
    """The speaker marker at the start of a line (folded; "" if none) and the rest."""
    m = MARKER.match(line)
    if not m:
        return "", line
    name = next(g for g in m.groups()[1:] if g) if any(m.groups()[1:]) else m[1]
    return name.lower(), line[m.end() :]


def observe(lines: list[str]) -> list[tuple[str, ...]]:
    """What each line shows."""
    shown, blank = [], True
    for line in lines:
        marker, rest = split_marker(line)
        rest = rest.rstrip()
        shown.append((f"marker {marker}", f"gap {blank}", f"size {min(len(rest).bit_length(), 9)}", f"end {rest[-1:] if rest[-1:] in '?.!:,' else 'x'}"))
        blank = not line.strip()
    return shown


class TranscriptModel:
    """Log-probabilities counted on labelled transcripts."""

    def __init__(self, transcripts: Iterable[list[Line]]):
        start: Counter[tuple[str, bool]] = Counter()
        moves: Counter[tuple[tuple[str, bool], tuple[str, bool]]] = Counter()
        shows: Counter[tuple[tuple[str, bool], str]] = Counter()
        states: Counter[tuple[str, bool]] = Counter()
        for lines in transcripts:
            path = [(role, begins) for _, role, begins in lines]
            start.update(path[:1])
            moves.update(zip(path, path[1:], strict=False))
            states.update(path)
            for state, facts in zip(path, observe([text for text, _, _ in lines]), strict=True):
                shows.update((state, f) for f in facts)
        if not states:
            raise ValueError("the model needs labelled transcripts")
        self.states = sorted(states)
        self.start = [math.log((start[s] + 0.1) / (start.total() + 1)) if s[1] else -1e9 for s in self.states]
        # A turn only goes on with its own role.
        self.moves = [
            [math.log((moves[a, b] + 0.1) / (states[a] + 1)) if b[1] or a[0] == b[0] else -1e9 for a in self.states] for b in self.states
        ]
        facts = {f for _, f in shows}
        self.shows = {f: [math.log((shows[s, f] + 0.1) / (states[s] + 1)) for s in self.states] for f in facts}
        # An unknown marker is likelier to be text that looks like one.
        self.unknown = [math.log(0.1 / (states[s] + 1)) if s[1] else math.log(1 / (states[s] + 1)) for s in self.states]

    def path(self, lines: list[str]) -> list[tuple[str, bool]]:
        """The likeliest state of every line (Viterbi; the first state at ties)."""
        back: list[list[int]] = []
        score = self.start
        every = range(len(self.states))
        for n, facts in enumerate(observe(lines)):
            if n:
                came = [max(every, key=[s + m for s, m in zip(score, into, strict=True)].__getitem__) for into in self.moves]
                score = [score[a] + self.moves[b][a] for b, a in enumerate(came)]
                back.append(came)
            for f in facts:
                score = [s + e for s, e in zip(score, self.shows.get(f, self.unknown), strict=True)]
        if not lines:
            return []
        at = max(every, key=score.__getitem__)
        found = [at]
        for came in reversed(back):
            at = came[at]
            found.append(at)
        return [self.states[s] for s in reversed(found)]

    def turns(self, transcript: str | None) -> list[tuple[str, str]]:
        """Role and text of every turn; the marker that begins a turn is not part of its text."""
        if not (transcript or "").strip():
            return []
        lines = transcript.split("\n")
        turns: list[tuple[str, list[str]]] = []
        for line, (role, begins) in zip(lines, self.path(lines), strict=True):
            if begins:
                turns.append((role, [split_marker(line)[1]]))
            else:
                turns[-1][1].append(line)
        return [(role, "\n".join(text).strip()) for role, text in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns in canonical form: each a role line, its text and an end mark."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def format_transcripts(transcripts: DataFrame, model: TranscriptModel, text_col: str = "transcript") -> DataFrame:
    """``transcripts`` with ``turns`` and their canonical ``chat`` text in place of the transcripts.

    A null or blank transcript has no turns and an empty chat text.  Other
    columns pass through; those named ``turns`` or ``chat`` are replaced.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in transcripts.columns if c not in (text_col, "turns", "chat")]
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.turns(t.as_py()) for t in batch.column(text_col)]
            turns = pa.array([[{"role": r, "text": t} for r, t in f] for f in found], turn)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), turns, pa.array(map(render, found), pa.string())], [*kept, "turns", "chat"])

    extra = T._parse_datatype_string("turns array<struct<role: string, text: string>>, chat string")
    return transcripts.select(*kept, F.col(text_col)).mapInArrow(run, T.StructType([*(transcripts.schema[c] for c in kept), *extra]))
