"""Property tests: the column parsers against plain-Python statements of the rules."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from coinscope.functions.parsing import close_value, quoted_timestamp

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?")


def python_close(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def python_day(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not DAY.fullmatch(t):
        return None
    try:
        return dt.datetime.fromisoformat(t)
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=6)
close_texts = st.one_of(
    st.none(),
    st.builds(
        lambda sign, a, b, e, pad: f"{pad}{sign}{a}{b}{e}{pad}",
        st.sampled_from(["", "+", "-"]),
        digits,
        st.one_of(st.just(""), digits.map(lambda d: "." + d), st.just(".")),
        st.one_of(st.just(""), st.builds(lambda s, d: f"e{s}{d}", st.sampled_from(["", "+", "-"]), digits)),
        st.sampled_from(["", " ", "  "]),
    ),
    st.text(alphabet="0123456789.,-+eE naNul", max_size=8),
)

day_texts = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, time, pad: f"{pad}{y:04d}-{m:02d}-{d:02d}{time}{pad}",
        st.integers(1000, 9999),
        st.integers(0, 13),
        st.integers(0, 32),
        st.one_of(
            st.just(""),
            st.builds(lambda h, mi, s: f" {h:02d}:{mi:02d}:{s:02d}", st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
        ),
        st.sampled_from(["", " "]),
    ),
    st.text(alphabet="0123456789-/: TNA", max_size=20),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(close_texts, min_size=1, max_size=40))
def test_close_parser_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(close_value("s")).collect()]
    assert got == [python_close(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(day_texts, min_size=1, max_size=40))
def test_day_parser_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(quoted_timestamp("s")).collect()]
    assert got == [python_day(t) for t in texts]
