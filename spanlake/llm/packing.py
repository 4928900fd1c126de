"""Packs tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared piece
lengths, as attention stays within a document). Pieces of equal length are interchangeable, so
the packing is planned on the counts by length, which a capacity of ``T`` tokens bounds to ``T``
numbers whatever the corpus holds: lengths are taken from long to short, and every piece goes to
the open bin that the scoring rule prefers among those with room under every constraint. All
pieces then find their place from their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.llm.byte_pairs import ByteLevelEncoder, definition
from spanlake.llm.tables import slices, source, texts, written

# Ranks are counted within this many parts of each length, so no length is ranked by one task.
RANK_PARTS = 256


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, the weight of each dimension, and the rule that picks a bin.

    ``rule`` is ``"norm"`` (least weighted residual left after placing) or ``"dot"`` (largest
    weighted dot product of the piece and the residual).
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
    rule: str = "norm"

    def demand(self, length: int) -> np.ndarray:
        return np.array([length, 1, length * length], dtype=np.int64)

    def total(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], dtype=np.int64)


def plan_bins(counts: np.ndarray, capacity: Capacity) -> list[tuple[int, list[tuple[int, int]]]]:
    """Bins for ``counts[length]`` pieces: (number of equal bins, [(length, pieces in each bin)])."""
    total, weights = capacity.total(), np.array(capacity.weights) / capacity.total()
    residual, many, contents = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), []

    def add(room: np.ndarray, number: int, content: list[tuple[int, int]]) -> None:
        nonlocal residual, many
        residual, many = np.vstack([residual, room]), np.append(many, number)
        contents.append(content)

    for length in np.flatnonzero(counts)[::-1].tolist():
        left, need = int(counts[length]), capacity.demand(length)
        if (need > total).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of an empty sequence")
        while left:
            open_bins = np.flatnonzero((residual >= need).all(axis=1) & (many > 0))
            if not len(open_bins):
                each = min(int((total // need).min()), left)
                add(total - each * need, left // each, [(length, each)])
                left %= each
                continue
            if capacity.rule == "dot":
                score = -(residual[open_bins] * weights) @ (need * weights)
            else:
                score = np.square((residual[open_bins] - need) * weights).sum(axis=1)
            best = int(open_bins[np.argmin(score)])
            each = min(int((residual[best] // need).min()), max(1, left // int(many[best])))
            number = min(int(many[best]), left // each)
            many[best] -= number
            add(residual[best] - each * need, number, [*contents[best], (length, each)])
            left -= number * each
    return [(int(n), content) for n, content in zip(many, contents, strict=True) if n]


def cut_documents(docs: DataFrame, tokenizer: str, longest: int) -> DataFrame:
    """Tokenises ``docs`` (doc_id, text) and cuts documents of over ``longest`` ids.

    Id 0 ends every document. Pieces have ``longest`` ids, but for the first, which takes the rest.
    Returns doc_id, piece, start, length, ids_crc32. A missing text is an empty one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteLevelEncoder(tokenizer).ids
        for batch in slices(batches):
            rows, numbers = [], []
            for row, text in enumerate(texts(batch)):
                ids = np.array([*encode(text), 0], dtype="<u4")
                first = (len(ids) - 1) % longest + 1
                bounds = [0, *range(first, len(ids) + 1, longest)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append(row)
                    numbers.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = np.array(numbers, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()),
                 *(pa.array(c) for c in columns[1:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {key}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack(pieces: DataFrame, capacity: Capacity) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length and any others).

    ``pieces`` is read twice and must give the same rows both times: pass a written table.
    """
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int"))
    sizes = np.zeros((capacity.tokens + 1, RANK_PARTS), np.int64)
    for length, part, number in parted.groupBy("length", "_part").count().collect():
        sizes[length, part] = number
    before = np.cumsum(sizes, axis=1) - sizes
    # For each length: where runs of places begin, the first sequence, places in each, first offset.
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for number, content in plan_bins(sizes.sum(axis=1), capacity):
        offset = 0
        for length, each in content:
            places.setdefault(length, []).append((used.get(length, 0), sequence, each, offset))
            used[length] = used.get(length, 0) + number * each
            offset += length * each
        sequence += number
    tables = {length: np.array(rows, np.int64).T for length, rows in places.items()}
    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, part, rank = (batch.column(c).to_numpy() for c in ("length", "_part", "_rank"))
            rank = before[length, part] + rank - 1
            out = np.zeros((2, len(rank)), np.int64)
            for value in np.unique(length):
                at = np.flatnonzero(length == value)
                begins, first, each, offset = tables[int(value)]
                run = np.searchsorted(begins, rank[at], side="right") - 1
                out[0, at] = first[run] + (rank[at] - begins[run]) // each[run]
                out[1, at] = offset[run] + (rank[at] - begins[run]) % each[run] * value
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(out[0]), pa.array(out[1])],
                                             names=[*columns, "sequence_id", "offset"])

    ranked = parted.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_part").orderBy("doc_id", "piece")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenises, cuts and packs ``docs``; one row for each piece with its place.

    Extra columns of ``docs`` are ignored; repeated rows are packed each; no rows give no rows.
    """
    return pack(written(cut_documents(docs, tokenizer, capacity.tokens), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 byte-level BPE tokens."""
    return pack_documents(source(spark, folder, "documents"), definition("byte_bpe_50k.json"))
