"""Sums of a word's value over all words of each document, for vocabularies of any size.

The values of the most frequent words, a fixed number, travel with the tasks and cover most of a
text where it lies. Only the remaining words are joined, as one row for each document and word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm.hashed_words import coded, split
from spanlake.llm.tables import slices, texts

FREQUENT = 300_000
LONGEST = 64  # bytes of a word that travels with the tasks


def word_counts(docs: DataFrame, *, lower: bool = False, end: bytes | None = None) -> DataFrame:
    """``word`` and how often it occurs (``times``) in all texts; ``end`` closes every text, if given."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, words, _ = coded(split(texts(batch), lower=lower))
            times = np.bincount(codes, minlength=len(words))
            if end is not None:
                words, times = [*words, end], np.append(times, len(batch))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(times)], names=["word", "times"])

    return docs.select("text").mapInArrow(counted, "word binary, times bigint").groupBy("word").agg(
        F.sum("times").alias("times"))


def frequent_values(values: DataFrame) -> dict[bytes, float]:
    """The values of the words with the largest ``times``: about ``FREQUENT``, none of them very long.

    How many words there are for each size of ``times`` gives the cut, so that nothing is sorted and
    only what is kept reaches the driver. Of the size at the cut, a share by hash fills the room left.
    Words that stay behind are joined, so the choice changes no result.
    """
    size = F.floor(F.log2("times") * 8)
    short = values.where(F.length("word") <= LONGEST)
    kept, total = F.lit(False), 0
    for step, n in sorted(short.groupBy(size).count().collect(), reverse=True):
        if total + n > FREQUENT:
            share = 1000 * (FREQUENT - total) // n
            kept |= (size == step) & (F.pmod(F.xxhash64("word"), F.lit(1000)) < share)
            break
        kept, total = size >= step, total + n
    top = short.where(kept).select("word", "value").toArrow()
    return dict(zip(top["word"].to_pylist(), top["value"].to_pylist(), strict=True))


def sum_values(
    docs: DataFrame,
    values: DataFrame,
    known: dict[bytes, float],
    *,
    lower: bool = False,
    measure: Callable[[], Callable[[list[list[bytes]]], np.ndarray]] | None = None,
) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_bytes, n_words, n_known, total, measured.

    ``values`` has word and value; ``known`` holds its frequent part. ``n_known`` counts words
    that have a value and ``total`` adds the values up. ``measure`` is called once in each task and
    gives a function from the words of several texts to one more number for each.
    """
    names = ["row", "doc_id", "word", "times", "n_bytes", "n_words", "n_known", "total", "measured"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        extra = measure() if measure else lambda words: np.zeros(len(words))
        for batch in slices(batches):
            n, data = len(batch), texts(batch)
            words = split(data, lower=lower)
            codes, distinct, ends = coded(words)
            owner = np.repeat(np.arange(n), np.diff(ends))
            value = np.array([known.get(w, np.nan) for w in distinct])[codes] if len(codes) else np.zeros(0)
            here = ~np.isnan(value)
            rows = row + np.arange(n)
            # A text's own row carries a key that no word has, so that these rows spread evenly.
            own = pa.array([b" %d" % r for r in rows.tolist()], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), batch.column("doc_id"), own, pa.array(np.zeros(n, np.int64)),
                 pa.array([len(t.encode()) for t in data], pa.int64()), pa.array(np.diff(ends)),
                 pa.array(np.bincount(owner[here], minlength=n)),
                 pa.array(np.bincount(owner[here], value[here], n).astype(float)), pa.array(extra(words))], names=names)
            pairs, times = np.unique(owner[~here] * len(distinct) + codes[~here], return_counts=True)
            m, width = len(pairs), max(len(distinct), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + pairs // width), pa.nulls(m, batch.column("doc_id").type),
                 pa.array(distinct, pa.binary()).take(pa.array(pairs % width)), pa.array(times),
                 *(pa.nulls(m, pa.int64()) for _ in range(3)), *(pa.nulls(m, pa.float64()) for _ in range(2))], names=names)
            row += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text").mapInArrow(
        summed, f"row bigint, doc_id {kind}, word binary, times bigint, n_bytes bigint, n_words bigint, "
                "n_known bigint, total double, measured double")
    joined = parts.join(values.select("word", "value"), "word", "left")
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.max("n_words").alias("n_words"),
        (F.sum("n_known") + F.sum(F.when(F.col("value").isNotNull(), F.col("times")).otherwise(0))).alias("n_known"),
        (F.sum("total") + F.sum(F.coalesce(F.col("times") * F.col("value"), F.lit(0.0)))).alias("total"),
        F.max("measured").alias("measured")).drop("row")
