"""Grids and linear interpolation within groups."""

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coinscope.operators.interpolate import interpolate_linear, year_grid


def test_pandas_edge_rules(spark):
    values = [None, 1.0, None, None, 7.0, None]
    df = spark.createDataFrame([("a", 2000 + i, v) for i, v in enumerate(values)], "k string, year int, v double")
    got = [r.v for r in interpolate_linear(df, ["k"], "year", "v").orderBy("year").collect()]
    assert got == [None, 1.0, 3.0, 5.0, 7.0, 7.0]


def test_groups_are_independent(spark):
    rows = [("a", 1, 1.0), ("a", 3, 3.0), ("b", 1, None), ("b", 2, 10.0), ("a", 2, None), ("b", 3, None)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = {(r.k, r.t): r.v for r in interpolate_linear(df, ["k"], "t", "v").collect()}
    assert got == {("a", 1): 1.0, ("a", 2): 2.0, ("a", 3): 3.0, ("b", 1): None, ("b", 2): 10.0, ("b", 3): 10.0}


def test_interpolation_uses_positions_not_rows(spark):
    # Known values at t=0 and t=10, gap rows at t=1 and t=9 only.
    df = spark.createDataFrame([("a", 0, 0.0), ("a", 1, None), ("a", 9, None), ("a", 10, 10.0)], "k string, t int, v double")
    got = {r.t: r.v for r in interpolate_linear(df, ["k"], "t", "v").collect()}
    assert got == {0: 0.0, 1: 1.0, 9: 9.0, 10: 10.0}


def test_year_grid_rejects_reversed_range(spark):
    df = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(ValueError):
        year_grid(df, ["k"], 2025, 2015)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6)), min_size=1, max_size=12))
def test_matches_pandas_on_a_regular_grid(spark, values):
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "k string, t int, v double")
    got = [r.v for r in interpolate_linear(df, ["k"], "t", "v").orderBy("t").collect()]
    want = pd.Series(values, dtype="float64").interpolate(method="linear", limit_area=None)
    # pandas leaves leading gaps empty and repeats the last value forward.
    for g, w, orig in zip(got, want.tolist(), values):
        if pd.isna(w):
            assert g is None
        else:
            assert g == pytest.approx(w, rel=1e-9, abs=1e-6)
        if orig is not None:
            assert g == orig
