"""Month text (``YYYYMM``) cleaning, validation and arithmetic.

Inside the library a month is an integer index ``year * 12 + month - 1``, so ranges, gaps and
successors are plain integer arithmetic; it is formatted back to ``YYYYMM`` text on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly six ASCII digits; \z anchors at the very end, so a trailing newline does not match.
SIX_DIGITS = r"^[0-9]{6}\z"
FIRST_VALID_YEAR = 1960


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_month(c: Column | str) -> Column:
    """Strip surrounding spaces (U+0020 only; tabs and newlines stay), then one trailing ``.0``."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.endswith(".0"), F.left(t, F.length(t) - 2)).otherwise(t)


def month_is_valid(clean: Column | str, last_year: int | Column) -> Column:
    """True for six digits with a year from 1960 to ``last_year`` and a month 01..12.

    NULL for a NULL month, false for any other text.
    """
    m = _col(clean)
    year = F.substring(m, 1, 4).try_cast("int")
    month = F.substring(m, 5, 2).try_cast("int")
    ok = m.rlike(SIX_DIGITS) & year.between(F.lit(FIRST_VALID_YEAR), last_year) & month.between(1, 12)
    return F.when(m.isNotNull(), F.coalesce(ok, F.lit(False)))


def period_in_order(start: Column | str, end: Column | str) -> Column:
    """``start <= end`` compared as text; NULL when either side is NULL."""
    return _col(start) <= _col(end)


def month_index(clean: Column | str) -> Column:
    """``year * 12 + month - 1`` of a ``YYYYMM`` text; NULL when it does not parse."""
    m = _col(clean)
    return (F.substring(m, 1, 4).try_cast("int") * 12 + F.substring(m, 5, 2).try_cast("int") - 1)


def month_label(index: Column | str) -> Column:
    """``YYYYMM`` text of a month index."""
    i = _col(index)
    return F.format_string("%04d%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))


def year_label(index: Column | str) -> Column:
    """``YYYY`` text of a month index."""
    return F.format_string("%04d", F.floor(_col(index) / 12).cast("int"))
