"""Removes passages that occur more than once in the corpus, found as exact windows of words.

Windows are counted by super-k-mers. The minimiser of a window is the smallest hash of its short
word runs; equal windows have equal minimisers, and neighbouring windows mostly share theirs. So
a stretch of such windows travels as one packed string to the bucket of its minimiser, where
sorting its windows counts them exactly.

Two things keep the buckets small. Stretches whose minimiser occurs once in the corpus cannot hold
a repeated window: a bitmap of fixed size leaves them out (it may let others pass, never drop one
that counts). And a task sends equal strings once, with the places where it saw them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.llm.hashed_words import hashed, split, windows
from spanlake.llm.tables import slices, source, texts, written

FILTER_BITS = 27
# Packed text that a bucket task sorts at once, beyond the strings of one minimiser.
SORT_BYTES = 8 << 20
PLACES = "array<struct<content:binary,first:int>>"


@dataclass(frozen=True)
class Window:
    """Words in a window and in the short runs whose hashes compete to be its minimiser."""

    words: int = 35
    run: int = 6


def stretches(words: list[list[bytes]], window: Window) -> tuple[np.ndarray, ...]:
    """(text, first window, windows, minimiser) of every super-k-mer, and the hashes of all runs."""
    hashes, ends = hashed(words)
    runs = windows(hashes, window.run)
    width, least, span = window.words - window.run + 1, runs, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    lengths = np.maximum(np.diff(ends) - window.words + 1, 0)
    owner = np.repeat(np.arange(len(words)), lengths)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    least = least[ends[owner] + first] if len(owner) else np.zeros(0, np.uint64)
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (least[1:] != least[:-1])
    starts = np.flatnonzero(new)
    return owner[starts], first[starts], np.diff(np.r_[starts, len(owner)]), least[starts], runs


def content(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def minimiser_filter(docs: DataFrame, window: Window) -> np.ndarray:
    """A bitmap (64-bit numbers) of the hashes of all minimisers that occur at several places."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in slices(batches):
            words = fresh(split(texts(batch)), seen)
            *_, least, runs = stretches(words, window)
            found = np.unique(least)
            at = np.searchsorted(found, runs)
            here = at < len(found)
            here[here] = found[at[here]] == runs[here]
            times = np.bincount(at[here], minlength=len(found))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["minimiser", "times"])

    counts = docs.select("text").mapInArrow(counted, "minimiser bigint, times bigint")
    cell = F.shiftrightunsigned("minimiser", 64 - FILTER_BITS)
    rows = (counts.groupBy("minimiser").agg(F.sum("times").alias("times")).where("times > 1")
            .groupBy(F.shiftright(cell, 6).alias("place")).agg(F.bit_or(F.expr(
                f"shiftleft(1L, cast(shiftrightunsigned(minimiser, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow())
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bitmap[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap


def fresh(words: list[list[bytes]], seen: set[bytes]) -> list[list[bytes]]:
    """``words`` with texts that the task has seen already emptied."""
    out = []
    for text in words:
        key = content(text)
        out.append([] if key in seen else text)
        seen.add(key)
    return out


def passes(bitmap: np.ndarray, minimisers: np.ndarray) -> np.ndarray:
    cell = (minimisers >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bitmap[cell >> 6] >> (cell & 63)) & 1 == 1


def packed(docs: DataFrame, window: Window, bitmap: np.ndarray) -> DataFrame:
    """(minimiser, words, places): the super-k-mers that may repeat, equal ones of a task as one row."""
    def packing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        found: dict[bytes, tuple[int, list[dict]]] = {}
        for batch in slices(batches):
            words = fresh(split(texts(batch)), seen)
            owner, first, count, least, _ = stretches(words, window)
            keep = passes(bitmap, least)
            keys: dict[int, bytes] = {}
            for text, start, n, key in zip(*(x[keep].tolist() for x in (owner, first, count, least.view(np.int64))), strict=True):
                if text not in keys:
                    keys[text] = content(words[text])
                string = b" ".join(words[text][start:start + n + window.words - 1])
                found.setdefault(string, (key, []))[1].append({"content": keys[text], "first": start})
        strings = list(found)
        for i in range(0, len(strings), 10_000):
            part = strings[i:i + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([found[s][0] for s in part], pa.int64()), pa.array(part, pa.binary()),
                 pa.array([found[s][1] for s in part], pa.list_(pa.struct([("content", pa.binary()), ("first", pa.int32())])))],
                names=["minimiser", "words", "places"])

    return docs.select("text").mapInArrow(packing, f"minimiser bigint, words binary, places {PLACES}")


def repeated(strings: DataFrame, window: Window) -> DataFrame:
    """(content, first, last): stretches of words that windows found elsewhere too cover."""
    def judged(rows: list[tuple[bytes, list[dict]]]) -> Iterator[tuple[bytes, int, int]]:
        words = [row[0].split(b" ") for row in rows]
        codes = hashed(words)[0]
        lengths = np.array([len(w) - window.words + 1 for w in words])
        owner = np.repeat(np.arange(len(rows)), lengths)
        first = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        begin = np.cumsum([0, *map(len, words)])[owner] + first
        one, other = windows(codes, window.words)[begin], windows(codes ^ np.uint64(0x5851F42D4C957F2D), window.words)[begin]
        order = np.lexsort((other, one))
        new = np.ones(len(order), bool)
        new[1:] = (one[order][1:] != one[order][:-1]) | (other[order][1:] != other[order][:-1])
        group = np.cumsum(new) - 1
        times = np.bincount(group, np.array([len(row[1]) for row in rows])[owner[order]])
        twice = np.zeros(len(order), bool)
        twice[order] = times[group] > 1
        edge = np.flatnonzero(twice & ~(np.r_[False, twice[:-1]] & (first > 0)))
        stop = np.flatnonzero(twice & ~(np.r_[twice[1:], False] & np.r_[first[1:] > 0, False]))
        for a, b in zip(edge.tolist(), stop.tolist(), strict=True):
            for place in rows[owner[a]][1]:
                yield place["content"], place["first"] + int(first[a]), place["first"] + int(first[b]) + window.words

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows):
            columns = list(zip(*judged(rows), strict=True)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int32()),
                                               pa.array(columns[2], pa.int32())], names=["content", "first", "last"])
        rows, size, current = [], 0, None
        for batch in batches:
            for key, string, places in zip(*(batch.column(c).to_pylist() for c in ("minimiser", "words", "places")), strict=True):
                if key != current and size > SORT_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
                current = key
                rows.append((string, places))
                size += len(string)
        if rows:
            yield batch_of(rows)

    return (strings.repartition("minimiser").sortWithinPartitions("minimiser")
            .mapInArrow(counted, "content binary, first int, last int"))


def remove_repeated(docs: DataFrame, window: Window = Window()) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words left, by single spaces) for each row of ``docs``.

    A word goes if any window over it also starts elsewhere in the corpus, the same text included.
    All is judged on the texts as given. A missing text has no words.
    """
    bitmap = minimiser_filter(docs, window)
    found = written(repeated(packed(docs, window, bitmap), window), "repeated-windows")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split(texts(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(content, words), pa.binary()), pa.array(map(len, words), pa.int32()),
                 pa.array([b" ".join(w) for w in words], pa.binary())], names=["doc_id", "content", "n_words", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts_of = docs.select("doc_id", "text").mapInArrow(keyed, f"doc_id {kind}, content binary, n_words int, words binary")
    copies = (texts_of.where(F.col("n_words") >= window.words).groupBy("content", "n_words").count().where("count > 1")
              .select("content", F.lit(0).alias("first"), F.col("n_words").alias("last")))
    marks = found.union(copies).groupBy("content").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words"):
            removed, kept = [], []
            for data, marks in zip(batch.column("words").to_pylist(), batch.column("marks").to_pylist(), strict=True):
                if not marks:
                    removed.append(0)
                    kept.append(data.decode())
                    continue
                words, left, at = data.split(), [], 0
                for mark in marks:
                    left += words[at:mark["first"]]
                    at = max(at, mark["last"])
                left += words[at:]
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words").cast(pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    return texts_of.join(marks, "content", "left").mapInArrow(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to repeated 35-word windows, and a digest of the rest."""
    left = remove_repeated(source(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
