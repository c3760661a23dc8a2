"""Streams fed one file per micro-batch, in shuffled order, end where the batch jobs do."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from coinscope.plans import interest, prices, quality, stateful
from coinscope.plans.sql import sql_statements
from tests.compare import duckdb_result, rows_match


@pytest.fixture(scope="module")
def split_base(spark, sf_small, tmp_path_factory):
    """The small tables with prices and interest lines split into shuffled files."""
    base = str(tmp_path_factory.mktemp("split"))
    for name, parts in (("daily_prices", 6), ("search_interest", 5)):
        df = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        df.orderBy(F.rand(11)).repartition(parts).write.parquet(os.path.join(base, f"{name}.parquet"))
    spark.read.parquet(os.path.join(sf_small, "coins.parquet")).write.parquet(os.path.join(base, "coins.parquet"))
    return base


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_stream_matches_batch(spark, split_base):
    streamed = stateful.price_stream_clean(spark, split_base, files_per_batch=1)
    assert _rows(streamed) == _rows(prices.clean_prices(spark, split_base))


def test_monthly_stream_matches_its_statement(spark, split_base):
    got = [tuple(r) for r in stateful.monthly_price_stream(spark, split_base, files_per_batch=1).collect()]
    _, want = duckdb_result(split_base, sql_statements()["monthly_price_stream"])
    ok, why = rows_match(got, want)
    assert ok, why


def test_interest_stream_matches_batch(spark, split_base):
    streamed = stateful.interest_stream_latest(spark, split_base, files_per_batch=1)
    batch = interest.current_series(spark, split_base)
    assert _rows(streamed) == _rows(batch)


def test_gap_fill_stream_goes_on_after_a_stop(spark, sf_small, tmp_path):
    """Lines arrive in shuffled files, half of them after a stop, so late closes
    split gaps that were already filled."""
    lines = spark.read.parquet(os.path.join(sf_small, "daily_prices.parquet")).withColumn("part", F.floor(F.rand(5) * 6)).cache()
    lines.where("part < 3").drop("part").repartition(3).write.parquet(f"{tmp_path}/daily_prices.parquet")
    spark.read.parquet(os.path.join(sf_small, "coins.parquet")).write.parquet(f"{tmp_path}/coins.parquet")
    for _ in range(2):
        got = stateful.gap_fill_stream(spark, str(tmp_path), out_dir=f"{tmp_path}/out", files_per_batch=1)
        want = quality.daily_gap_fill(spark, str(tmp_path))
        ok, why = rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
        assert ok, why
        assert want.where("filled").count() > 0
        lines.where("part >= 3").drop("part").repartition(3).write.mode("append").parquet(f"{tmp_path}/daily_prices.parquet")


def test_gap_fill_stream_of_nothing_is_empty(spark, sf_small, tmp_path):
    spark.read.parquet(os.path.join(sf_small, "daily_prices.parquet")).limit(0).write.parquet(f"{tmp_path}/daily_prices.parquet")
    assert stateful.gap_fill_stream(spark, str(tmp_path)).count() == 0


def test_streams_restart_without_changes(spark, split_base):
    """A second run from the same stored progress adds nothing and changes nothing."""
    import uuid

    from coinscope.session import checkpoint_root

    for job in (stateful.monthly_price_stream, stateful.interest_stream_latest):
        out = f"{checkpoint_root(spark)}/test-restart-{uuid.uuid4().hex}"
        first = _rows(job(spark, split_base, out_dir=out, files_per_batch=2))
        again = _rows(job(spark, split_base, out_dir=out, files_per_batch=2))
        assert first == again


def test_a_replayed_micro_batch_replaces_its_first_attempt(spark, tmp_path):
    from coinscope.streaming.sinks import latest_rows, write_batch

    path, rows = str(tmp_path / "sink"), "k string, v int"
    write_batch(spark.createDataFrame([("a", 1), ("b", 1)], rows), 0, path)
    write_batch(spark.createDataFrame([("a", 2), ("a", 3)], rows), 1, path)
    write_batch(spark.createDataFrame([("a", 2), ("a", 3)], rows), 1, path)
    write_batch(spark.createDataFrame([], rows), 2, path)
    assert _rows(latest_rows(spark, path, ["k"], rows)) == [("a", 2), ("a", 3), ("b", 1)]


def test_rows_of_a_micro_batch_are_not_dealt_out_by_its_id(spark, tmp_path):
    """However large the table is: all rows of a batch would go to one task."""
    from coinscope.streaming.sinks import latest_rows, write_batch

    for batch in (0, 1):
        write_batch(spark.range(100 * (batch + 1)), batch, str(tmp_path / "sink"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = latest_rows(spark, str(tmp_path / "sink"), ["id"], "id long")
        assert got.count() == 200
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_newest_export_when_clocks_change(spark, tmp_path):
    """In New York, 02:45 on 10 March 2024 does not exist; 03:30 is still later."""
    rows = [(f, 1, "t", "BR", "2024-01", v, dt.datetime(2024, 3, 10, *at)) for f, v, at in (("old", "1", (2, 45)), ("new", "2", (3, 30)))]
    schema = "export_file string, line_no int, term string, geo string, period string, token string, fetched_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/search_interest.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.interest for r in stateful.interest_stream_latest(spark, str(tmp_path)).collect()] == [2.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
