"""The raw input tables and how to read them.

Each table is one Parquet dataset named ``<name>.parquet`` below a base folder.
Schemas are declared here so that a missing table can still produce a typed,
empty result where a job allows it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_SCHEMAS: dict[str, str] = {
    "coins": (
        "coin_id bigint, symbol string, coin_name string, search_term string, "
        "category string, launched_on date, aliases array<string>"
    ),
    "daily_prices": (
        "source_file string, line_no bigint, coin_id bigint, symbol string, "
        "coin_name string, quoted_at string, open double, high double, low double, "
        "close string, volume double, market_cap double, currency string, "
        "ingested_at timestamp_ntz"
    ),
    "search_interest": (
        "export_file string, line_no int, term string, geo string, period string, "
        "token string, fetched_at timestamp_ntz"
    ),
    "investor_survey": (
        "survey_row_id bigint, survey string, geo string, dimension string, "
        "segment string, year int, share double, sample_size int, published_on date"
    ),
    "interest_comparisons": (
        "export_file string, line_no int, geo string, term string, period string, token string, "
        "fetched_at timestamp_ntz"
    ),
    "venue_prices": (
        "source_file string, line_no bigint, venue string, coin_id bigint, quoted_at string, "
        "close string, ingested_at timestamp_ntz"
    ),
    "coin_rankings": (
        "listing_id bigint, board string, snapshot_at timestamp_ntz, rank int, "
        "coin_name string, symbol string, price_usd double, market_cap string, "
        "vol_24h string, total_vol string, chg_24h string, chg_7d string, "
        "has_history boolean"
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed, empty DataFrame with the declared schema of table ``name``."""
    schema = T._parse_datatype_string(TABLE_SCHEMAS[name])
    return spark.createDataFrame([], schema)


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    code = cond() if callable(cond) else None
    return code == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def read_table(spark: SparkSession, base: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read table ``name`` below ``base`` with its declared columns and types.

    The declared schema is given to the reader, so no file footers are read
    to infer one and columns the job does not use are never read.  A
    missing table raises the reader's path-not-found error unless
    ``missing_ok`` is true, in which case a typed empty table is returned.
    Other read errors always propagate.
    """
    try:
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))
    except AnalysisException as err:
        if missing_ok and _is_missing_path(err):
            return empty_table(spark, name)
        raise


def read_price_paths(
    spark: SparkSession, paths: Iterable[str], missing_ok: bool = False
) -> DataFrame:
    """Read raw price lines from several Parquet locations, skipping missing ones.

    With ``missing_ok`` a path that does not exist contributes no rows; with
    only missing paths the result is a typed empty table.  Without it a missing
    path fails the job with the reader's path-not-found error.
    """
    frames = []
    for path in paths:
        try:
            frames.append(spark.read.schema(TABLE_SCHEMAS["daily_prices"]).parquet(path))
        except AnalysisException as err:
            if missing_ok and _is_missing_path(err):
                continue
            raise
    if not frames:
        return empty_table(spark, "daily_prices")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
