"""Casting all-text source columns to their declared types, flagging failed casts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.functions.times import version_time_utc

# Readers for types that need more than a cast: version times read as in the version order.
SPECIAL_READERS: dict[str, Callable[[Column], Column]] = {"timestamp": version_time_utc}


def apply_schema(
    df: DataFrame,
    types: Mapping[str, str],
    defaults: Mapping[str, Column] | None = None,
    *,
    errors: str = "cast_errors",
) -> DataFrame:
    """Casts the named text columns to their declared types in one ``select``.

    A NULL stays NULL; text that does not read as the type (after removing surrounding spaces)
    becomes NULL and its column name is listed in ``errors`` (sorted, empty when all succeed).
    ``defaults`` fills a NULL input before the cast (for example a missing version time).
    Other columns pass unchanged.
    """
    defaults = defaults or {}
    raw = {c: (F.coalesce(F.col(c), defaults[c]) if c in defaults else F.col(c)) for c in types}
    typed = {}
    for c, t in types.items():
        reader = SPECIAL_READERS.get(t)
        typed[c] = reader(raw[c]) if reader else F.trim(raw[c]).try_cast(t)
    failed = [F.when(raw[c].isNotNull() & typed[c].isNull(), F.lit(c)) for c in sorted(types)]
    out = [typed[c].alias(c) if c in types else F.col(c) for c in df.columns]
    return df.select(*out, F.filter(F.array(*failed), lambda x: x.isNotNull()).alias(errors))
