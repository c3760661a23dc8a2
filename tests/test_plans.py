"""Physical plans: pushdown, pruning, and Python only where clustering needs it."""

import contextlib
import io

import pytest

from coinscope.jobs import JOBS

# Jobs whose plan runs Python by design: the per-coin clustering fits and splits into phases.
PYTHON_JOBS = {
    "market_regimes",
    "month_start_regimes",
    "regime_sizes",
    "regime_profile",
    "regime_map",
    "regime_transitions",
    "regime_by_year",
    "regime_centroids",
    "regimes_fixed_start",
    "kmeans_k_selection",
    "regime_stability",
    "regime_duration",
    "regime_forward_returns",
    "single_asset_analysis",
    "regime_profile_ranges",
    "price_change_points",
}
# Jobs that store tables or run streams when called; their plans are checked elsewhere.
SIDE_EFFECT_JOBS = {
    "clean_prices",
    "clean_interest",
    "bad_price_rows_quarantine",
    "clean_prices_incremental",
    "price_partitioned_write",
    "price_stream_clean",
    "monthly_price_stream",
    "gap_fill_stream",
    "interest_stream_latest",
    "market_report_run",
    "regime_centroids",
}
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(set(JOBS) - PYTHON_JOBS - SIDE_EFFECT_JOBS))
def test_no_python_in_plan(spark, sf_small, name):
    plan = _plan(JOBS[name](spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_region_filter_reaches_interest_scan(spark, sf_small):
    plan = _plan(JOBS["price_interest_join"](spark, sf_small))
    assert "EqualTo(geo,BR)" in plan


def test_price_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(JOBS["monthly_mean_price"](spark, sf_small))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "quoted_at" in line]
    assert scans, plan
    for line in scans:
        for unused in ("volume", "market_cap", "currency", "open", "high", "low"):
            assert unused not in line.split("ReadSchema:")[1], line


def test_small_lookup_is_broadcast(spark, sf_small):
    from coinscope.plans.prices import clean_price_rows

    plan = _plan(clean_price_rows(spark, sf_small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_raw_lines_are_shuffled_on_the_full_price_key(spark, sf_small):
    """A coin holding a large share of the lines must not land in one task:
    raw lines are de-duplicated on (coin_id, quoted_ts, close), not on the coin."""
    plan = _plan(JOBS["monthly_mean_price"](spark, sf_small))
    keys = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert any("coin_id" in k and "quoted_ts" in k and "close" in k for k in keys), keys


@pytest.mark.parametrize(
    "build", ["clean_price_rows", "clean_interest_lines", "quarantine"]
)
def test_stored_jobs_plans_have_no_python(spark, sf_small, build):
    from coinscope.operators.cleaning import quarantine_price_lines
    from coinscope.plans import interest, prices

    df = {
        "clean_price_rows": lambda: prices.clean_price_rows(spark, sf_small),
        "clean_interest_lines": lambda: interest.clean_interest_lines(spark, sf_small),
        "quarantine": lambda: quarantine_price_lines(prices.raw_prices(spark, sf_small)),
    }[build]()
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES)


# Global counts, whose partials are one row per task, and the index of the whole
# market, a running product over one row per calendar month.
ONE_PARTITION_JOBS = {"stage_row_counts", "market_index"}


@pytest.mark.parametrize("name", sorted(set(JOBS) - SIDE_EFFECT_JOBS - ONE_PARTITION_JOBS))
def test_no_single_partition_exchange(spark, sf_small, name):
    """No job gathers its rows into one partition (a window without a key, a
    global sort merge)."""
    plan = _plan(JOBS[name](spark, sf_small))
    assert "SinglePartition" not in plan, name


def test_the_market_index_gathers_months_only(spark, sf_small):
    """What goes to its single partition has been counted per month before."""
    plan = _plan(JOBS["market_index"](spark, sf_small)).split("\n\n")
    gathered = [node for node in plan if "SinglePartition" in node]
    assert gathered and all("members" in node and "coin_id" not in node for node in gathered)
