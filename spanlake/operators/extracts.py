"""Comparing extracts of the same source: rows sent again unchanged.

Two rows are the same when all their columns are, two NULLs being equal. Rows are told apart by a
digest over all columns, so a comparison shuffles 16 bytes a row, never a payload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST = "_row_digest"


def row_digest(columns: Sequence[str]) -> Column:
    """128 bits over the named columns in order. Hashes skip NULLs, so which values are NULL is hashed too."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.array(F.xxhash64(missing, *columns), F.xxhash64(F.lit(1), missing, *columns))


def with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn(DIGEST, row_digest(df.columns))


def unknown_rows(later: DataFrame, known: DataFrame, how: str = "left_anti") -> DataFrame:
    """Rows of ``later`` whose digest ``known`` doesn't have (with ``left_semi``: has); both carry digests.

    Known rows are the streamed side of a semi-join against the later ones, usually a small
    fraction of them, which AQE then broadcasts: the known rows are scanned, not shuffled.
    """
    repeated = known.select(DIGEST).join(later.select(DIGEST), DIGEST, "left_semi").distinct()
    return later.join(repeated, DIGEST, how)


def without_resent(later: DataFrame, first: DataFrame) -> DataFrame:
    """Later rows that repeat no first-extract row in every column (NULLs equal)."""
    return unknown_rows(with_digest(later), with_digest(first.select(*later.columns))).select(*later.columns)


def resent_rows(later: DataFrame, first: DataFrame) -> DataFrame:
    """Later rows identical in every column to some first-extract row."""
    return unknown_rows(with_digest(later), with_digest(first.select(*later.columns)), "left_semi").select(*later.columns)
