"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from coinscope.functions.parsing import (
    close_value,
    is_valid_close,
    is_valid_quote_day,
    interest_value,
    log10_positive,
    money_value,
    normalized_key,
    percent_value,
    period_month,
    quoted_timestamp,
    safe_ratio_change,
)
from coinscope.functions.regimes import REGIME_NAMES, regime_name

__all__ = [
    "REGIME_NAMES",
    "close_value",
    "interest_value",
    "is_valid_close",
    "is_valid_quote_day",
    "log10_positive",
    "money_value",
    "normalized_key",
    "percent_value",
    "period_month",
    "quoted_timestamp",
    "regime_name",
    "safe_ratio_change",
]
