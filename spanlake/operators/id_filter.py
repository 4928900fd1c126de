"""Finding the rows whose id may be in a set of ids, without shuffling them.

The set becomes a bitmap of fixed size that every task can hold, however many ids there are. It lets
every id of the set pass and a few others, the more the fuller it is; an exact join settles those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^17 numbers of 64 bits: a million ids fill an eighth.
BLOCK_BITS = 17


def _place(column: str) -> tuple[Column, Column]:
    """The block and the bit of an id."""
    hashed = F.xxhash64(column)
    return F.shiftrightunsigned(hashed, 64 - BLOCK_BITS), hashed.bitwiseAND(F.lit(63)).cast("int")


def with_possible(rows: DataFrame, column: str, ids: DataFrame, id_column: str, name: str) -> DataFrame:
    """Adds the boolean ``name``: false if ``column`` is NULL or surely none of ``ids``."""
    block, bit = _place(id_column)
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = ids.groupBy(block.alias("_block")).agg(F.bit_or(one).alias("_bits"))
    block, bit = _place(column)
    found = rows.join(F.broadcast(bitmap), block == F.col("_block"), "left")
    possible = F.col(column).isNotNull() & F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return found.withColumn(name, possible).drop("_block", "_bits")
