"""Column expressions: month, amount and version-time cleaning and checks.

All are built from Spark built-ins, so they stay inside whole-stage code generation and never
depend on the session's ANSI setting (every parse is a ``try_`` variant).
"""

from spanlake.functions.amounts import amount_is_valid, amount_text, amount_value
from spanlake.functions.months import (
    clean_month,
    month_index,
    month_is_valid,
    month_label,
    period_in_order,
    year_label,
)
from spanlake.functions.times import version_time, version_time_utc

__all__ = [
    "amount_is_valid", "amount_text", "amount_value", "clean_month", "month_index",
    "month_is_valid", "month_label", "period_in_order", "year_label", "version_time",
    "version_time_utc",
]
