"""Streaming jobs over arriving price lines, interest exports and coin-months."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from coinscope.functions.parsing import interest_value, period_month
from coinscope.operators.cleaning import PRICE_KEY, valid_price_lines
from coinscope.operators.regimes import nearest_regime
from coinscope.operators.runs import is_started
from coinscope.streaming.sinks import BATCH, latest_rows, write_batch

# The state functions run in Python workers; pickling this module by value
# ships their code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLEAN_PRICE_SCHEMA = "coin_id bigint, quoted_ts timestamp_ntz, date date, close double"


def _run_until_caught_up(writer) -> None:
    """Process everything available now, then stop (a scheduled catch-up run)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_price_stream(lines: DataFrame) -> DataFrame:
    """Clean streaming price lines and emit each (coin_id, quoted_ts, close) key once.

    The de-duplication keeps every key seen so far in the state store, so a
    key is dropped however late its repeat arrives.
    """
    parsed = valid_price_lines(lines)
    return (
        parsed.select("coin_id", "quoted_ts", F.col("close_value").alias("close"))
        .dropDuplicates(PRICE_KEY)
        .withColumn("date", F.to_date("quoted_ts"))
        .select("coin_id", "quoted_ts", "date", "close")
    )


def run_price_stream_clean(lines: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append each new clean price row once to a Parquet file sink.

    The file sink commits each micro-batch through its own log, so a restart
    from ``checkpoint`` neither loses nor repeats rows.
    """
    writer = (
        clean_price_stream(lines)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    _run_until_caught_up(writer)


def read_clean_stream_output(spark: SparkSession, out_path: str, coins: DataFrame) -> DataFrame:
    rows = spark.read.schema(CLEAN_PRICE_SCHEMA).parquet(out_path)
    return rows.join(coins.select("coin_id", "symbol"), "coin_id", "left").select(
        "coin_id", "symbol", "quoted_ts", "date", "close"
    )


def counted_monthly_lines(lines: DataFrame, grace_days: int = 35) -> DataFrame:
    """Valid lines that count towards their month's mean.

    A line for month M counts only when it arrived before 00:00 on the day
    ``grace_days`` after the first day of the month following M.  The rule
    uses the line's own dates only, so the result does not depend on the
    order in which lines arrive.
    """
    parsed = valid_price_lines(lines)
    month = F.trunc(F.to_date("quoted_ts"), "month")
    cutoff = F.date_add(F.add_months(month, 1), grace_days).cast("timestamp_ntz")
    return (
        parsed.withColumn("month", month)
        .where(F.col("ingested_at") < cutoff)
        .select("coin_id", "month", "quoted_ts", F.col("close_value").alias("close"))
    )


def _run_close_sums(closes: DataFrame, period: str, out_path: str, checkpoint: str) -> None:
    """Keep the sum and number of distinct closes of every (coin, ``period``) up to date.

    The aggregate runs in update mode; every micro-batch writes the changed
    rows under its id, so a replay replaces its earlier attempt.
    """
    agg = closes.dropDuplicates(["coin_id", "quoted_ts", "close"]).groupBy("coin_id", period).agg(
        F.sum("close").alias("close_sum"), F.count(F.lit(1)).alias("closes")
    )
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, out_path))
    )
    _run_until_caught_up(writer)


MONTHLY_SCHEMA = "coin_id bigint, month date, close_sum double, closes long"


def run_monthly_price_stream(lines: DataFrame, out_path: str, checkpoint: str, grace_days: int = 35) -> None:
    """Keep (coin, month) sums and counts of distinct counted keys up to date."""
    _run_close_sums(counted_monthly_lines(lines, grace_days), "month", out_path, checkpoint)


def read_monthly_stream_output(spark: SparkSession, out_path: str) -> DataFrame:
    current = latest_rows(spark, out_path, ["coin_id", "month"], MONTHLY_SCHEMA)
    return current.select(
        "coin_id", "month", (F.col("close_sum") / F.col("closes")).alias("avg_close"), "closes"
    )


DAY_SCHEMA = f"coin_id bigint, date date, close_sum double, closes long, run int, {BATCH} long"
KNOWN_DAYS_SCHEMA = "days array<int>, closes array<double>, versions array<long>"
FILLED_SCHEMA = "coin_id bigint, day int, daily_close double, filled boolean"


def _fill_changed_gaps(key, batches, state):
    """Per coin: take in new or changed daily closes and emit the days they alter.

    The state holds the known days.  A close alters its own day and the gaps on
    both sides of it, up to the next known days; all other days stay as they
    were emitted.
    """
    known = pd.DataFrame(dict(zip(["day", "close", "version"], state.get if state.exists else ([], [], []))))
    rows = pd.concat([known.assign(fresh=False), *(pdf.assign(fresh=True) for pdf in batches)])
    rows = rows.sort_values(["day", "version"], kind="stable").drop_duplicates("day", keep="last")
    day, close, fresh = rows["day"].to_numpy(np.int64), rows["close"].to_numpy(float), rows["fresh"].to_numpy(bool)
    state.update((day.tolist(), close.tolist(), rows["version"].astype("int64").tolist()))

    gap = np.diff(day)
    missing = np.where(fresh[1:] | fresh[:-1], gap - 1, 0)
    before = np.repeat(np.arange(len(gap)), missing)
    n = np.arange(len(before)) - np.repeat(np.cumsum(missing) - missing, missing) + 1
    line = close[before] + (close[before + 1] - close[before]) * n / gap[before]
    yield pd.DataFrame(
        {
            "coin_id": key[0],
            "day": np.concatenate([day[fresh], day[before] + n]).astype(np.int32),
            "daily_close": np.concatenate([close[fresh], line]),
            "filled": np.repeat([False, True], [fresh.sum(), len(n)]),
        }
    )


def run_gap_fill_stream(spark: SparkSession, lines: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep a gap-free daily close series of every coin up to date.

    Two streams run one after the other.  The first turns price lines into
    daily sums, spread over coins and days, so a coin with very many lines is
    no single task's work.  The second follows the days that changed and
    refills the gaps around them; it sees at most one row per coin, day and
    micro-batch of the first.  A close counts however late it arrives, so days are
    emitted at once and again when they change.
    """
    closes = valid_price_lines(lines).select("coin_id", "quoted_ts", F.to_date("quoted_ts").alias("date"), F.col("close_value").alias("close"))
    _run_close_sums(closes, "date", f"{out_path}/daily", f"{checkpoint}/daily")
    if not is_started(spark, f"{out_path}/daily"):
        return
    changed = spark.readStream.schema(DAY_SCHEMA).parquet(f"{out_path}/daily").select(
        "coin_id",
        F.unix_date("date").alias("day"),
        (F.col("close_sum") / F.col("closes")).alias("close"),
        F.col(BATCH).alias("version"),
    )
    filled = changed.groupBy("coin_id").applyInPandasWithState(
        _fill_changed_gaps, FILLED_SCHEMA, KNOWN_DAYS_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    writer = (
        filled.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/filled")
        .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, f"{out_path}/filled"))
    )
    _run_until_caught_up(writer)


def read_gap_fill_output(spark: SparkSession, out_path: str) -> DataFrame:
    current = latest_rows(spark, f"{out_path}/filled", ["coin_id", "day"], FILLED_SCHEMA)
    return current.select("coin_id", F.date_from_unix_date("day").alias("date"), "daily_close", "filled")


SERIES_STATE_SCHEMA = (
    "fetched_at long, export_file string, months array<date>, values array<double>"
)
SERIES_OUTPUT_SCHEMA = "term string, geo string, month date, interest double"


def _latest_export_state(key, batches, state):
    """Per (term, geo): keep the data lines of the newest export seen so far.

    A newer export (later fetched_at, ties to the greater file name) replaces
    every month of the older one.  Lines of the current export may arrive in
    several micro-batches and are accumulated.  Older exports are ignored.
    """
    term, geo = key
    if state.exists:
        fetched, export, months, values = state.get
        current = (fetched, export)
        lines = list(zip(months, values))
    else:
        current, lines = None, []
    changed = False
    for pdf in batches:
        for (fetched, export), part in pdf.groupby(["fetched_at", "export_file"], sort=False):
            ident = (int(fetched), export)
            data = part[part["month"].notna()]
            rows = list(zip(data["month"], data["interest"]))
            if current is None or ident > current:
                current, lines, changed = ident, rows, True
            elif ident == current:
                lines.extend(rows)
                changed = True
    if current is None:
        return
    distinct = sorted(
        {(m, None if v is None or pd.isna(v) else float(v)) for m, v in lines},
        key=lambda t: (t[0], t[1] is None, t[1] if t[1] is not None else 0.0),
    )
    state.update(
        (current[0], current[1], [m for m, _ in distinct], [v for _, v in distinct])
    )
    if changed and not distinct:
        # The newest export has no data lines: a row without a month marks
        # the series as empty, replacing what an older export emitted.
        yield pd.DataFrame({"term": [term], "geo": [geo], "month": [None], "interest": [None]})
    elif changed:
        yield pd.DataFrame(
            {
                "term": [term] * len(distinct),
                "geo": [geo] * len(distinct),
                "month": [m for m, _ in distinct],
                "interest": [v for _, v in distinct],
            }
        )


def _microseconds(column: str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less time, without a zone."""
    return F.expr(
        f"unix_date(to_date({column})) * 86400000000L + (hour({column}) * 60 + minute({column})) * 60000000L"
        f" + bigint(extract(SECOND FROM {column}) * 1000000)"
    )


def run_interest_stream_latest(lines: DataFrame, out_path: str, checkpoint: str) -> None:
    """Maintain the current interest line of every (term, geo) from streamed export lines."""
    # Every line takes part in choosing the newest export, data lines or not;
    # only data lines (with a month) make up the series.
    tagged = lines.select(
        "term",
        "geo",
        "export_file",
        # Zone-less microseconds: a zoned time would jump when clocks change.
        _microseconds("fetched_at").alias("fetched_at"),
        period_month("period").alias("month"),
        interest_value("token").alias("interest"),
    )
    series = tagged.groupBy("term", "geo").applyInPandasWithState(
        _latest_export_state,
        SERIES_OUTPUT_SCHEMA,
        SERIES_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    writer = (
        series.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, out_path))
    )
    _run_until_caught_up(writer)


def read_interest_stream_output(spark: SparkSession, out_path: str) -> DataFrame:
    current = latest_rows(spark, out_path, ["term", "geo"], SERIES_OUTPUT_SCHEMA)
    return current.where(F.col("month").isNotNull())


def run_regime_stream_assign(months: DataFrame, centroids: DataFrame, out_path: str, checkpoint: str) -> None:
    """Label streamed coin-months with the nearest stored regime centre of their coin.

    ``months`` is a stream of (coin_id, month, f_price, f_interest); the
    centres are a static table joined to every micro-batch.
    """
    labelled = nearest_regime(months, centroids).select("coin_id", "month", "cluster", "regime")
    writer = (
        labelled.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    _run_until_caught_up(writer)
