"""Salary text cleaning and validation.

The cleaned amount is the text without surrounding white space and thousands commas, read as a
``decimal(18,2)`` rounded half away from zero. Reading takes every form of a number: a sign, an
exponent and a leading point are part of it. A salary is *accepted* only when it is absent or an
unsigned plain decimal, so a value may exist for a salary that is not accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanlake.schema import AMOUNT_TYPE

# Plain decimals; \z so that a trailing newline does not pass.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
SPACES = " \t\n\x0b\f\r"
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,4})?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_text(raw: Column | str) -> Column:
    """Raw text without surrounding spaces and without any comma (so ``1,5`` reads as ``15``)."""
    return F.replace(F.trim(_col(raw)), F.lit(","), F.lit(""))


def amount_value(raw: Column | str) -> Column:
    """The cleaned text read as ``decimal(18,2)``: ``1e6`` is 1000000.00 and ``.5`` is 0.50.

    NULL when the text is missing, blank, not one number, or does not fit 16 integer digits.
    """
    t = amount_text(raw)
    return F.when(t.rlike(NUMBER), F.btrim(t, F.lit(SPACES)).try_cast(AMOUNT_TYPE))


def amount_is_valid(raw: Column | str) -> Column:
    """True when the raw amount is NULL, or an unsigned plain decimal that fits; never NULL."""
    r = _col(raw)
    t = amount_text(r)
    return r.isNull() | (t.rlike(PLAIN_DECIMAL) & t.try_cast(AMOUNT_TYPE).isNotNull())
