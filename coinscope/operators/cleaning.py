"""Cleaning raw price lines and raw search-interest export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinscope.functions.parsing import (
    close_value,
    interest_value,
    is_valid_close,
    is_valid_quote_day,
    period_month,
    quoted_timestamp,
)

CLEAN_PRICE_COLUMNS = ["coin_id", "symbol", "quoted_ts", "date", "close"]
PRICE_KEY = ["coin_id", "quoted_ts", "close"]


def parse_price_lines(raw: DataFrame) -> DataFrame:
    """Add ``quoted_ts`` and ``close_value`` (NULL where the text is invalid)."""
    return raw.withColumns(
        {"quoted_ts": quoted_timestamp("quoted_at"), "close_value": close_value("close")}
    )


def valid_price_lines(raw: DataFrame) -> DataFrame:
    """Raw lines whose day and close both parse, repeats included.

    Keeps every raw column and adds the parsed ``quoted_ts``, ``date`` and
    ``close_value``.  The shape checks run once, in the filter; the kept
    lines are then only cast, so no parse is evaluated twice per line.
    """
    quoted_ts = F.trim("quoted_at").try_cast("timestamp_ntz")
    return raw.where(is_valid_quote_day("quoted_at") & is_valid_close("close")).withColumns(
        {
            "quoted_ts": quoted_ts,
            "close_value": F.trim("close").try_cast("double"),
            "date": F.to_date(quoted_ts),
        }
    )


def distinct_prices(raw: DataFrame) -> DataFrame:
    """One row per distinct (coin_id, quoted_ts, close) among valid lines.

    The distinct is keyed on all three columns, so a coin holding a large part
    of all lines still spreads over many shuffle partitions.  Map-side partial
    aggregation removes re-deliveries before the shuffle.
    """
    return (
        valid_price_lines(raw)
        .select("coin_id", "quoted_ts", F.col("close_value").alias("close"))
        .distinct()
        .withColumn("date", F.to_date("quoted_ts"))
    )


def attach_symbol(df: DataFrame, coins: DataFrame) -> DataFrame:
    """Add ``symbol`` from the coin catalogue (NULL for an unknown coin)."""
    return df.join(coins.select("coin_id", "symbol"), "coin_id", "left")


def clean_prices(raw: DataFrame, coins: DataFrame) -> DataFrame:
    """Typed, de-duplicated price rows per coin.

    A line is kept when its day is a real ``yyyy-MM-dd`` date (optionally with
    ``HH:mm:ss``) and its close is a finite plain number.  Repeated lines,
    re-deliveries and equal closes from several files collapse to one row;
    different closes on one day, and one close at two times of a day, stay.
    Zero and negative closes are kept.
    """
    return attach_symbol(distinct_prices(raw), coins).select(*CLEAN_PRICE_COLUMNS)


def quarantine_price_lines(raw: DataFrame) -> DataFrame:
    """Every raw line that cleaning rejects, with the reason, raw text kept.

    ``bad_date`` when the day is missing or invalid, otherwise ``bad_close``.
    Lines dropped only as duplicates are not quarantined.
    """
    good_day = is_valid_quote_day("quoted_at")
    good_close = is_valid_close("close")
    return (
        raw.where(~(good_day & good_close))
        .select(
            "source_file",
            "line_no",
            "quoted_at",
            "close",
            "ingested_at",
            F.when(~good_day, F.lit("bad_date")).otherwise(F.lit("bad_close")).alias("reason"),
        )
    )


def clean_interest(raw: DataFrame, censored_as: float = 0.0) -> DataFrame:
    """Typed monthly interest values from raw export lines.

    Lines are kept by the shape of their first field (``yyyy-MM``), which drops
    each export's category, blank and header lines wherever they sit, with no
    reliance on line counts.  ``<1`` becomes ``censored_as``; unreadable tokens
    become NULL.  Repeated lines and exports are kept.
    """
    return (
        raw.withColumn("month", period_month("period"))
        .where(F.col("month").isNotNull())
        .select(
            "export_file",
            "term",
            "geo",
            "month",
            interest_value("token", censored_as).alias("interest"),
            "fetched_at",
        )
    )
