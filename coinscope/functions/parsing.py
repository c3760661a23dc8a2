"""Lenient parsers for the raw text columns.

Raw market files carry prices and days as text.  A value is accepted only when
it has the documented shape; anything else becomes NULL instead of failing the
job, so one bad line never stops a run over millions of lines.  Spark's own
casts are more permissive than the formats we accept (``try_cast`` reads
``NaN``, ``Infinity`` and ``1d`` as doubles, and casts ``2021-2-3`` to a
timestamp), so every parser checks the shape with a regular expression first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote day: yyyy-MM-dd, optionally followed by one space and HH:mm:ss.
QUOTE_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A search-interest period on a data line: yyyy-MM with a month from 01 to 12.
PERIOD_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# A money amount on a ranking board: '$', a number and an optional K/M/B/T suffix.
MONEY_PATTERN = r"^\$([0-9]+(\.[0-9]+)?)([KMBT]?)\z"
# A signed percentage: optional sign, a number and '%'.
PERCENT_PATTERN = r"^([+-]?[0-9]+(\.[0-9]+)?)%\z"
# The token a search-interest export writes for "less than one".
CENSORED_TOKEN = "<1"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_quote_day(quoted_at: Column | str) -> Column:
    """True when the trimmed text is a real calendar day (and time), else False.

    The shape check rejects ``31/12/2020`` and ``2021-2-3``; the date parse
    rejects days that do not exist, such as ``2021-02-30``.
    """
    text = F.trim(_c(quoted_at))
    shaped = text.rlike(QUOTE_DAY_PATTERN)
    real_day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.coalesce(shaped & real_day, F.lit(False))


def quoted_timestamp(quoted_at: Column | str) -> Column:
    """The quoted instant as TIMESTAMP_NTZ (midnight when no time is given), or NULL."""
    text = F.trim(_c(quoted_at))
    return F.when(is_valid_quote_day(quoted_at), text.try_cast("timestamp_ntz"))


def is_valid_close(close: Column | str) -> Column:
    """True when the trimmed text is a finite plain decimal number, else False."""
    text = F.trim(_c(close))
    value = text.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.coalesce(text.rlike(PLAIN_NUMBER_PATTERN) & finite, F.lit(False))


def close_value(close: Column | str) -> Column:
    """The close as DOUBLE, or NULL when it is not a finite plain number."""
    return F.when(is_valid_close(close), F.trim(_c(close)).try_cast("double"))


def period_month(period: Column | str) -> Column:
    """First day of the month written ``yyyy-MM``, or NULL for any other shape."""
    text = F.trim(_c(period))
    return F.when(text.rlike(PERIOD_PATTERN), F.try_to_date(text, "yyyy-MM"))


def interest_value(token: Column | str, censored_as: float = 0.0) -> Column:
    """Search interest from an export token.

    The whole token ``<1`` means "below one" and becomes ``censored_as``.  Other
    tokens are read as plain numbers; text such as ``junk`` or ``<10`` becomes
    NULL.  Values are neither clipped nor rescaled.
    """
    text = F.trim(_c(token))
    return (
        F.when(text == F.lit(CENSORED_TOKEN), F.lit(float(censored_as)))
        .otherwise(close_value(token))
    )


def money_value(text_col: Column | str) -> Column:
    """``$512.30B`` style amounts as DOUBLE dollars; ``-``, empty or other text gives NULL."""
    text = F.trim(_c(text_col))
    number = F.regexp_extract(text, MONEY_PATTERN, 1)
    suffix = F.regexp_extract(text, MONEY_PATTERN, 3)
    # Suffix multipliers: thousand, million, billion, trillion.
    scale = (
        F.when(suffix == "K", F.lit(1e3))
        .when(suffix == "M", F.lit(1e6))
        .when(suffix == "B", F.lit(1e9))
        .when(suffix == "T", F.lit(1e12))
        .otherwise(F.lit(1.0))
    )
    return F.when(text.rlike(MONEY_PATTERN), number.try_cast("double") * scale)


def percent_value(text_col: Column | str) -> Column:
    """``-2.15%`` style text as a fraction (-0.0215); other text gives NULL."""
    text = F.trim(_c(text_col))
    number = F.regexp_extract(text, PERCENT_PATTERN, 1)
    return F.when(text.rlike(PERCENT_PATTERN), number.try_cast("double") / F.lit(100.0))


def log10_positive(value: Column | str) -> Column:
    """Base-10 logarithm for values above 0, NULL otherwise (a log price axis)."""
    v = _c(value)
    return F.when(v > 0, F.log10(v))


def safe_ratio_change(value: Column | str, base: Column | str) -> Column:
    """``value / base - 1``, NULL when the base is NULL or not above 0."""
    b = _c(base)
    return F.when(b > 0, _c(value) / b - F.lit(1.0))


def normalized_key(text_col: Column | str) -> Column:
    """Trimmed, upper-cased text used to match tickers and symbols."""
    return F.upper(F.trim(_c(text_col)))
