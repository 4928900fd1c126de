"""Exact top-k lexical search of many items at once by two hierarchies.

A document is a vector of term impacts, an item one of term weights, and a score their product.
Rows that resemble each other stand together, and every run of rows, up to the whole batch, keeps
the maximum of each coordinate. The product of two such maxima is at least the score of any pair
below them. Where it stays under the weakest k-th score of the items of a run, the whole pair of
runs is skipped, so that pruning loses nothing.

Only terms of the items matter: each task sees the documents as short vectors over these terms
and sends on its own k best documents of each item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.llm.hashed_words import coded
from spanlake.llm.tables import slices, source, texts, written

# Items and terms searched at once; more items are searched block after block.
BLOCK_ITEMS, BLOCK_TERMS = 1024, 1 << 15
# Numbers in a task's dense batch of documents (64 MB as 32-bit floats).
BATCH_CELLS = 1 << 24
LEAF_DOCS, LEAF_ITEMS = 32, 8
# Bounds are sums of 32-bit floats; this much more than covers their rounding.
SLACK = 1.001

# ASCII letters and digits and all other characters beyond ASCII make terms; only A-Z is folded.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


@dataclass(frozen=True)
class Ranking:
    """``best`` documents an item; how much length counts, in percent; how soon repeats of a term stop
    to count, in thousandths for each percent of the usual length."""

    best: int = 10
    length_percent: int = 75
    saturation: int = 8

    def weight(self, documents: int, holding: np.ndarray) -> np.ndarray:
        """Whole-number weights of terms that ``holding`` of all ``documents`` have."""
        return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def impact(self, times: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
        """What ``times`` occurrences in documents of ``length`` terms count, as whole numbers."""
        relative = 100 - self.length_percent + self.length_percent * length * documents // max(total, 1)
        return 10**9 * times // (1000 * times + self.saturation * relative)


def terms(found: list[str]) -> list[list[bytes]]:
    return [t.encode().translate(FOLD).split() for t in found]


class Tree:
    """``rows`` (dense, not negative) in an order that puts similar ones together, under coordinate maxima.

    ``levels[0]`` has the maxima of every ``leaf`` rows, each further level those of two nodes below.
    """

    def __init__(self, rows: np.ndarray, leaf: int) -> None:
        self.order, self.leaf = np.arange(len(rows)), leaf
        parts = [(0, len(rows))]
        while parts:
            low, high = parts.pop()
            if high - low <= leaf:
                continue
            # Split at the middle of the direction in which the rows differ most.
            part = rows[self.order[low:high]]
            along = part @ np.linspace(1, 2, rows.shape[1], dtype=np.float32)
            for _ in range(2):
                along = part @ ((along - along.mean()) / (np.abs(along).max() + 1) @ part)
            self.order[low:high] = self.order[low:high][np.argsort(along, kind="stable")]
            half = leaf * (1 << ((high - low - 1) // leaf).bit_length() - 1)
            parts += [(low, low + half), (low + half, high)]
        self.levels = [np.maximum.reduceat(rows[self.order], np.arange(0, len(rows), leaf), axis=0)]
        while len(self.levels[-1]) > 1:
            self.levels.append(np.maximum.reduceat(self.levels[-1], np.arange(0, len(self.levels[-1]), 2), axis=0))

    def runs(self, level: int) -> np.ndarray:
        """Where in ``order`` the nodes of a level begin."""
        return np.arange(0, len(self.order), self.leaf << level)


class Search:
    """The best documents so far of every item; ``items`` has a row of term weights for each."""

    def __init__(self, items: np.ndarray, best: int) -> None:
        self.items, self.tree = items, Tree(items.astype(np.float32), LEAF_ITEMS)
        self.loose = items.astype(np.float32)
        # Whole numbers of 53 bits are exact in floats; larger scores need the slower integers.
        self.exact = np.float64 if items.sum(axis=1).max(initial=0) < 2**53 // 10**6 else np.int64
        self.scores = np.zeros((len(items), best), np.int64)
        self.ids = np.full((len(items), best), np.iinfo(np.int64).max)

    def open_pairs(self, docs: Tree) -> np.ndarray:
        """For each leaf of items and of documents, whether it may hold a score worth keeping."""
        mine, theirs = len(self.tree.levels), len(docs.levels)
        weakest, open_ = self.scores[self.tree.order, -1], np.ones((1, 1), bool)
        for level in reversed(range(max(mine, theirs))):
            i, d = min(level, mine - 1), min(level, theirs - 1)
            most = self.tree.levels[i] @ docs.levels[d].T
            wanted = np.maximum(np.minimum.reduceat(weakest, self.tree.runs(i)), 1)
            above = np.ix_(*(np.arange(n) >> (n > len_) for n, len_ in zip(most.shape, open_.shape, strict=True)))
            open_ = open_[above] & (most * SLACK >= wanted[:, None])
        return open_

    def add(self, rows: np.ndarray, ids: np.ndarray) -> None:
        """Searches a batch of documents: impacts (32-bit floats that hold whole numbers) and ids."""
        docs = Tree(rows, LEAF_DOCS)
        open_ = self.open_pairs(docs)
        # Promising documents come first and raise the scores that the rest has to reach.
        for leaf in np.argsort(-docs.levels[0].sum(axis=1)):
            found = np.repeat(open_[:, leaf], LEAF_ITEMS)[:len(self.items)]
            items = self.tree.order[found]
            items = items[self.loose[items] @ docs.levels[0][leaf] * SLACK >= np.maximum(self.scores[items, -1], 1)]
            if not len(items):
                continue
            own = docs.order[leaf * LEAF_DOCS:(leaf + 1) * LEAF_DOCS]
            scores = (self.items[items].astype(self.exact) @ rows[own].astype(self.exact).T).astype(np.int64)
            better = (scores >= np.maximum(self.scores[items, -1:], 1)).any(axis=1)
            items, scores = items[better], scores[better]
            scores = np.hstack([self.scores[items], scores])
            names = np.hstack([self.ids[items], np.broadcast_to(ids[own], (len(items), len(own)))])
            first = np.lexsort((names, -scores), axis=-1)[:, :self.scores.shape[1]]
            self.scores[items] = np.take_along_axis(scores, first, 1)
            self.ids[items] = np.take_along_axis(names, first, 1)


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms (all terms of the text), and which ``terms`` of the vocabulary occur how many ``times``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = max(len(vocabulary), 1)
        for batch in slices(batches):
            codes, distinct, ends = coded(terms(texts(batch)))
            known = np.array([vocabulary.get(w, -1) for w in distinct], np.int64)[codes] if len(codes) else codes
            owner = np.repeat(np.arange(len(batch)), np.diff(ends))[known >= 0]
            pairs, times = np.unique(owner * width + known[known >= 0], return_counts=True)
            starts = pa.array(np.searchsorted(pairs // width, np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends)),
                 pa.ListArray.from_arrays(starts, pa.array(pairs % width, pa.int32())),
                 pa.ListArray.from_arrays(starts, pa.array(times, pa.int32()))], names=["doc_id", "n_terms", "terms", "times"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        counted, "doc_id bigint, n_terms bigint, terms array<int>, times array<int>")


def blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """(item_id, terms) of the items in blocks of bounded size."""
    block, size = [], 0
    for key, text in items.select("item_id", "text").toLocalIterator():
        found = terms([text or ""])[0]
        if block and (len(block) >= BLOCK_ITEMS or size + len(found) > BLOCK_TERMS):
            yield block
            block, size = [], 0
        block.append((key, found))
        size += len(found)
    if block:
        yield block


def best_of_block(docs: DataFrame, block: list[tuple[int, list[bytes]]], kind: str, ranking: Ranking) -> DataFrame:
    """The result of :func:`rank_documents` for one block of items."""
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for _, found in block for t in found))}
    vectors = written(term_vectors(docs, vocabulary), "term-vectors")
    documents, total = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = ranking.weight(documents, holding)
    items = np.zeros((len(block), max(len(vocabulary), 1)), np.int64)
    for row, (_, found) in zip(items, block, strict=True):
        for t in found:
            row[vocabulary[t]] += weight[vocabulary[t]]
    keys = [key for key, _ in block]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, width = Search(items, ranking.best), items.shape[1]
        most = max(BATCH_CELLS // width, 1)
        for whole in batches:
            for start in range(0, len(whole), most):
                batch = whole.slice(start, most)
                found, times = batch.column("terms"), batch.column("times")
                sizes = found.value_lengths().to_numpy()
                owner = np.repeat(np.arange(len(batch)), sizes)
                length = batch.column("n_terms").to_numpy()[owner]
                rows = np.zeros((len(batch), width), np.float32)
                rows[owner, found.flatten().to_numpy()] = ranking.impact(
                    times.flatten().to_numpy().astype(np.int64), length, documents, total)
                search.add(rows, batch.column("doc_id").to_numpy())
        item, place = np.nonzero(search.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array([keys[i] for i in item.tolist()]).cast(item_type),
             pa.array(search.ids[item, place]), pa.array(search.scores[item, place])],
            names=["item", "item_id", "doc_id", "score"])

    item_type = pa.string() if kind == "string" else pa.int64()
    found = vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(
        searched, f"item int, item_id {kind}, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= ranking.best).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, ranking: Ranking = Ranking()) -> DataFrame:
    """item_id, rank, doc_id and score of the best documents for every row of ``items`` (item_id, text).

    ``docs`` has doc_id and text. Only scores above 0 count, and equal ones rank by doc_id. A missing
    text has no terms: such an item gets no row. Repeated rows are documents, or items, of their own;
    a document without an id counts in the statistics but isn't ranked. Further columns play no part.
    """
    kind = "string" if items.schema["item_id"].dataType.simpleString() == "string" else "bigint"
    found = [best_of_block(docs, block, kind, ranking) for block in blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(source(spark, folder, "documents"), source(spark, folder, "benchmark"))
