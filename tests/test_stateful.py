"""Stored tables and streams: reruns and restarts leave the same result."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from coinscope.operators import cleaning, corrections, incremental, runs
from coinscope.operators.cleaning import clean_prices
from coinscope.plans import stateful
from coinscope.session import checkpoint_root

RAW_SCHEMA = (
    "source_file string, line_no bigint, coin_id bigint, symbol string, coin_name string, quoted_at string, "
    "open double, high double, low double, close string, volume double, market_cap double, currency string, "
    "ingested_at timestamp_ntz"
)


def _raw(spark):
    def line(f, n, coin, day, close, arrived):
        return (f, n, coin, None, None, day, None, None, None, close, None, None, "USD", arrived)

    rows = [
        line("a.csv", 1, 1, "2024-01-01", "10", dt.datetime(2024, 1, 2, 1)),
        line("a.csv", 2, 1, "2024-01-02", "11", dt.datetime(2024, 1, 3, 1)),
        line("a.csv", 2, 1, "2024-01-02", "11", dt.datetime(2024, 1, 3, 1)),  # re-delivery
        line("b.csv", 1, 1, "2024-01-01", "10", dt.datetime(2024, 1, 4, 9)),  # same key, later batch
        line("b.csv", 2, 1, "2024-01-02", "12", dt.datetime(2024, 1, 4, 9)),  # second close for the day
        line("b.csv", 3, 1, "2024-01-03", "bad", dt.datetime(2024, 1, 4, 9)),
        line("a.csv", 3, 1, "2024-01-03", "13", dt.datetime(2024, 2, 10, 9)),  # late arrival
        line("c.csv", 1, 2, "2024-01-05", "1.5", dt.datetime(2024, 1, 4, 23)),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _coins(spark):
    return spark.createDataFrame([(1, "AAA"), (2, "BBB")], "coin_id bigint, symbol string")


def _expected(spark, raw):
    return sorted(tuple(r) for r in clean_prices(raw, _coins(spark)).collect())


def _stored(spark, table):
    return sorted(tuple(r)[:5] for r in incremental.read_stored(spark, _coins(spark), table).collect())


def _full(spark, table):
    return sorted(tuple(r) for r in incremental.read_stored(spark, _coins(spark), table).collect())


def _table(spark):
    return f"{checkpoint_root(spark)}/test-incremental-{uuid.uuid4().hex}"


def test_incremental_day_by_day_equals_clean_prices(spark):
    raw = _raw(spark)
    table = _table(spark)
    incremental.merge_daily_batches(spark, raw, table, days_per_job=1)
    assert _stored(spark, table) == _expected(spark, raw)
    firsts = {(r.quoted_ts, r.close): r.first_ingested_at for r in incremental.read_stored(spark, _coins(spark), table).collect()}
    assert firsts[(dt.datetime(2024, 1, 1), 10.0)] == dt.datetime(2024, 1, 2, 1)


def test_incremental_rerun_and_restart_do_not_duplicate(spark):
    raw = _raw(spark)
    table = _table(spark)
    days = incremental.pending_days(spark, raw, table)
    incremental.apply_batches(spark, raw, table, days[:2])
    # A stop before the done-log was written: the batch is applied again.
    incremental.apply_batches(spark, raw, table, days[1:2])
    incremental.merge_daily_batches(spark, raw, table, days_per_job=1)
    incremental.apply_batches(spark, raw, table, days[:1])  # an old batch once more
    assert _stored(spark, table) == _expected(spark, raw)
    assert incremental.pending_days(spark, raw, table) == []


def test_one_job_equals_day_by_day(spark):
    raw = _raw(spark)
    a, b = _table(spark), _table(spark)
    incremental.merge_daily_batches(spark, raw, a, days_per_job=1)
    incremental.merge_daily_batches(spark, raw, b)
    assert _full(spark, a) == _full(spark, b)


def test_price_stream_restart_emits_nothing_twice(spark, sf_small):
    out = f"{checkpoint_root(spark)}/test-stream-{uuid.uuid4().hex}"
    first = stateful.price_stream_clean(spark, sf_small, out_dir=out).count()
    again = stateful.price_stream_clean(spark, sf_small, out_dir=out)
    assert again.count() == first
    assert again.select("coin_id", "quoted_ts", "close").distinct().count() == first


def test_monthly_stream_ignores_late_lines(spark, tmp_path):
    base = str(tmp_path)
    rows = [
        ("a.csv", 1, 1, None, None, "2024-01-10", None, None, None, "10", None, None, None, dt.datetime(2024, 1, 11)),
        ("a.csv", 2, 1, None, None, "2024-01-11", None, None, None, "30", None, None, None, dt.datetime(2024, 3, 7)),  # at the cutoff: late
        ("a.csv", 3, 1, None, None, "2024-01-12", None, None, None, "50", None, None, None, dt.datetime(2024, 3, 6, 23, 59, 59)),
    ]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(os.path.join(base, "daily_prices.parquet"))
    got = stateful.monthly_price_stream(spark, base).collect()
    assert [(r.month, r.avg_close, r.closes) for r in got] == [(dt.date(2024, 1, 1), 30.0, 2)]


def test_partitioned_write_reads_back_clean_prices(spark, sf_small):
    from coinscope.plans.prices import clean_price_rows as clean_job

    out = f"{checkpoint_root(spark)}/test-partitioned-{uuid.uuid4().hex}"
    parts = stateful.price_partitioned_write(spark, sf_small, out_dir=out)
    stored = stateful.read_partitioned_prices(spark, out)
    want = clean_job(spark, sf_small)
    cols = ["coin_id", "quoted_ts", "date", "close", "symbol"]
    assert stored.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(stored.select(*cols)).count() == 0
    assert parts.agg(F.sum("rows")).first()[0] == want.count()
    # A rerun replaces its partitions instead of adding to them.
    stateful.price_partitioned_write(spark, sf_small, out_dir=out)
    assert stateful.read_partitioned_prices(spark, out).count() == want.count()
    # A later write of one partition replaces that partition only.
    one = want.where(F.col("symbol") == want.first().symbol).limit(3)
    stateful.write_partitioned_prices(spark, one, out)
    again = stateful.read_partitioned_prices(spark, out)
    year = one.select(F.year("date")).first()[0]
    sym = one.first().symbol
    assert again.where((F.col("symbol") == sym) & (F.col("year") == year)).count() == one.where(F.year("date") == year).count()
    assert again.where(F.col("symbol") != sym).count() == want.where(F.col("symbol") != sym).count()


def test_report_run_is_rerunnable(spark, sf_small):
    from coinscope.plans.report import run_market_report

    out = f"{checkpoint_root(spark)}/test-report-{uuid.uuid4().hex}"
    first = {r.output: r.row_count for r in run_market_report(spark, sf_small, out).collect()}
    again = {r.output: r.row_count for r in run_market_report(spark, sf_small, out).collect()}
    assert first == again
    assert len(first) == 10


def test_missing_table_fails_unless_allowed(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from coinscope.sources.tables import read_price_paths

    with pytest.raises(AnalysisException):
        read_price_paths(spark, [str(tmp_path / "absent.parquet")], missing_ok=False).count()
    empty = read_price_paths(spark, [str(tmp_path / "absent.parquet")], missing_ok=True)
    assert empty.count() == 0
    assert "ingested_at" in empty.columns


def test_corrections_upsert_by_batches_equals_one_pass(spark):
    from coinscope.operators import corrections

    def line(n, day, close, arrived):
        return ("a.csv", n, 1, None, None, day, None, None, None, close, None, None, "USD", arrived)

    raw = spark.createDataFrame(
        [
            line(1, "2024-01-01", "10", dt.datetime(2024, 1, 2)),
            line(1, "2024-01-01", "10.5", dt.datetime(2024, 1, 5)),  # correction replaces the close
            line(2, "2024-01-02", "11", dt.datetime(2024, 1, 3)),
            line(2, "2024-01-02", None, dt.datetime(2024, 1, 6)),  # corrected to nothing: no row
            line(3, "2024-01-03", "12", dt.datetime(2024, 1, 4)),
            line(3, "2024-01-03", "13", dt.datetime(2024, 1, 4)),  # tie on arrival: greatest text wins
        ],
        RAW_SCHEMA,
    )
    table = _table(spark)
    days = incremental.pending_days(spark, raw, table)
    corrections.upsert_batches(spark, raw, table, days[:2])
    corrections.upsert_batches(spark, raw, table, days[1:2])  # the same batch again
    corrections.upsert_daily_batches(spark, raw, table, days_per_job=1)
    got = sorted((r.line_no, r.close) for r in corrections.read_current(spark, table).collect())
    assert got == [(1, 10.5), (3, 13.0)]
    assert got == sorted((r.line_no, r.close) for r in corrections.current_versions(raw).collect())


def test_only_missing_paths_give_typed_empty_reports(spark, tmp_path):
    from coinscope.operators.cleaning import CLEAN_PRICE_COLUMNS
    from coinscope.operators.timeseries import monthly_mean_price
    from coinscope.plans.prices import optional_source

    base = str(tmp_path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):  # the catalogue is never optional
        optional_source(spark, base, extra_paths=[]).count()
    _coins(spark).write.parquet(f"{base}/coins.parquet")
    df = optional_source(spark, base, extra_paths=[str(tmp_path / "also-absent.parquet")])
    assert df.columns == CLEAN_PRICE_COLUMNS
    assert dict(df.dtypes) == {
        "coin_id": "bigint", "symbol": "string", "quoted_ts": "timestamp_ntz", "date": "date", "close": "double",
    }
    assert df.count() == 0
    assert monthly_mean_price(df).count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        optional_source(spark, base, missing_ok=False).count()


def test_a_table_written_once_is_read_once(spark):
    """Each file of a table with many partitions takes time to open."""
    out = f"{checkpoint_root(spark)}/test-one-run-{uuid.uuid4().hex}"
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(1, day, 2.0, "A"), (2, day, 3.0, "B")], "coin_id long, date date, close double, symbol string")
    for runs_written in (1, 2):
        stateful.write_partitioned_prices(spark, rows, out)
        stored = stateful.read_partitioned_prices(spark, out)
        assert stored.count() == 2
        assert stored._jdf.queryExecution().executedPlan().toString().count("FileScan") == runs_written


def test_single_asset_read_prunes_partitions(spark, sf_small):
    import contextlib
    import io

    out = f"{checkpoint_root(spark)}/test-prune-{uuid.uuid4().hex}"
    stateful.price_partitioned_write(spark, sf_small, out_dir=out)
    one = stateful.read_partitioned_prices(spark, out).where(F.col("symbol") == "ZRB")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        one.explain("formatted")
    scans = [line for line in buf.getvalue().splitlines() if "PartitionFilters" in line]
    assert any("symbol" in line and "ZRB" in line for line in scans), scans


def _raw_lines(spark, lines):
    """Price lines made up for the test: (line_no, day quoted, close, arrival)."""
    rows = [("f/a.csv", n, 1, day, close, dt.datetime.fromisoformat(at)) for n, day, close, at in lines]
    return spark.createDataFrame(
        rows, "source_file string, line_no long, coin_id long, quoted_at string, close string, ingested_at timestamp_ntz"
    )


FIRST_HALF = [(1, "2024-01-01", "10", "2024-01-02T06:00:00"), (2, "2024-01-02", "11", "2024-01-04T06:00:00")]
SECOND_HALF = (3, "2024-01-03", "12", "2024-01-04T18:00:00")
LATE_DAY = (4, "2024-01-02", "11", "2024-01-03T06:00:00")  # the key that day 4 already delivered


@pytest.mark.parametrize("added", [SECOND_HALF, LATE_DAY])
@pytest.mark.parametrize("days_per_job", [None, 1])
def test_changed_and_late_days_are_applied_again(spark, tmp_path, added, days_per_job):
    table, versions = str(tmp_path / "clean"), str(tmp_path / "versions")
    for lines in (FIRST_HALF, [*FIRST_HALF, added], [*FIRST_HALF, added]):
        raw = _raw_lines(spark, lines)
        incremental.merge_daily_batches(spark, raw, table, days_per_job)
        corrections.upsert_daily_batches(spark, raw, versions, days_per_job)
    want = {(r.coin_id, r.quoted_ts, r.close) for r in cleaning.distinct_prices(raw).collect()}
    got = [(r.coin_id, r.quoted_ts, r.close) for r in incremental.read_stored(spark, _coins(spark), table).collect()]
    assert len(got) == len(want) and set(got) == want
    current = sorted((r.line_no, r.close) for r in corrections.read_current(spark, versions).collect())
    assert current == sorted((r.line_no, r.close) for r in corrections.current_versions(raw).collect())
    assert incremental.pending_days(spark, raw, table) == []


def test_a_stop_between_two_reapplied_days_leaves_each_key_once(spark, tmp_path):
    """A late line makes days 3 and 4 due; the run stops behind day 3 and starts again."""
    table = str(tmp_path / "clean")
    incremental.merge_daily_batches(spark, _raw_lines(spark, FIRST_HALF), table)
    raw = _raw_lines(spark, [*FIRST_HALF, LATE_DAY, SECOND_HALF])
    due = incremental.pending_days(spark, raw, table)
    assert [d.ingest_day.day for d in due] == [3, 4]
    incremental.apply_batches(spark, raw, table, due[:1])
    incremental.merge_daily_batches(spark, raw, table, days_per_job=1)
    got = {(r.quoted_ts.day, r.close): r.first_ingested_at.day for r in incremental.read_stored(spark, _coins(spark), table).collect()}
    assert got == {(1, 10.0): 2, (2, 11.0): 3, (3, 12.0): 4}
    assert incremental.read_stored(spark, _coins(spark), table).count() == 3


def test_unfinished_runs_are_passed_over(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "id long, part long"
    assert runs.read_last(spark, path, schema).count() == 0 and not runs.is_started(spark, path)
    runs.write_run(spark.range(10).selectExpr("id", "id % 2 AS part"), path, ["part"])
    runs.write_run(spark.range(3).selectExpr("id", "1L AS part"), path, ["part"])
    runs.write_run(spark.range(99).selectExpr("id", "0L AS part"), path, ["part"])
    (tmp_path / "t" / "run=3" / "_SUCCESS").unlink()  # as after a stop
    now = runs.read_last_of_each(spark, path, schema, ["part"])
    assert sorted(map(tuple, now.collect())) == [(0, 0), (0, 1), (1, 1), (2, 0), (2, 1), (4, 0), (6, 0), (8, 0)]
    assert runs.read_last(spark, path, schema).count() == 3
    runs.write_run(spark.range(7).selectExpr("id", "0L AS part"), path, ["part"])
    assert runs.read_last(spark, path, schema).count() == 7
