"""Links documents whose word n-gram sets are alike (exact Jaccard join) and groups them.

Pigeonhole over a partitioned universe. The hash space is cut into ``2**level`` segments, about
one or two n-grams of a set in each, the level being fixed by the size band of the set. Two sets
at the threshold differ in at most ``H`` n-grams, a share of their size, so of more than ``H``
filled segments at least one is equal in both. Each set therefore indexes the n-grams of its
segments as one signature each:

* Allocation by cost: ``H + 1`` signatures suffice if all sets choose them by one order. The order
  takes segments of rare n-grams first, so boilerplate shared by many documents is not indexed.
* A set with at most ``H`` filled segments indexes all of them, and all subsets that lack one
  n-gram (one-deletion neighbourhoods): then a segment that differs in one n-gram is found too.
  If even that cannot reach ``H + 1``, it also indexes every n-gram alone.
* A set whose larger partners may be of the next band is indexed in both.

Candidates are verified on the whole sets. To stay clear of the square of a group's size, the
members of a signature are first compared with its smallest member only; those links give
components, and then only pairs that are still in different components are compared, if a parity
bitmap (a lower bound of their difference) allows a link. No link between components is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.llm.hashed_words import ODD, hashed, mix, split, windows
from spanlake.llm.tables import rows_with, slices, source, texts, written
from spanlake.operators.identity import components

# Frequent n-grams that the order of signatures knows; others count as rare. Results do not depend on it.
FREQUENT = 100_000


@dataclass(frozen=True)
class Likeness:
    """Words in an n-gram, and the least percentage of the union that two sets must share."""

    words: int = 5
    percent: int = 75


def ngram_sets(batch_texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram hashes, sorted and distinct for each text, where each text begins and the last ends).

    A text of fewer words than ``size`` has one n-gram, the whole sequence; one without words none.
    """
    hashes, ends = hashed(split(batch_texts, lower=True))
    lengths = np.diff(ends)
    grams = windows(hashes, size)
    owner = np.repeat(np.arange(len(lengths)), np.maximum(lengths - size + 1, 0))
    first = np.repeat(ends[:-1] - np.cumsum(np.maximum(lengths - size + 1, 0)) + np.maximum(lengths - size + 1, 0),
                      np.maximum(lengths - size + 1, 0))
    grams = grams[first + np.arange(len(owner))] if len(owner) else grams[:0]
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    whole = [windows(hashes[ends[i]:ends[i + 1]], int(lengths[i]))[0] ^ np.uint64(lengths[i]) for i in short]
    grams = np.concatenate([grams, np.array(whole, np.uint64)])
    owner = np.concatenate([owner, short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    return grams, np.searchsorted(owner, np.arange(len(lengths) + 1))


def level(sizes: np.ndarray) -> np.ndarray:
    """Bits of the segment number: at most two n-grams of a set of that size in each on average."""
    return np.ceil(np.log2(np.maximum(sizes, 2) / 2)).astype(np.int64)


def signatures(
    grams: np.ndarray, ends: np.ndarray, percent: int, frequent: np.ndarray, counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """(text number, signature) of every signature that the sets index."""
    sizes = np.diff(ends)
    found = []
    for upper in (False, True):
        levels = level(sizes)
        chosen = sizes > 0
        if upper:
            raised = level(sizes * 100 // percent)
            chosen &= raised > levels
            levels = raised
        owner = np.repeat(np.arange(len(sizes)), sizes)
        mine = chosen[owner]
        owner, own = owner[mine], grams[mine]
        if not len(own):
            continue
        bits = levels[owner].astype(np.uint64)
        segment = np.where(bits > 0, own >> (np.uint64(64) - np.maximum(bits, np.uint64(1))), np.uint64(0))
        starts = np.flatnonzero(np.r_[True, (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])])
        part = np.cumsum(np.bincount(starts, minlength=len(own))) - 1
        spread = mix(own + ODD)
        total = np.add.reduceat(spread, starts)
        holder = owner[starts]
        salt = levels[holder].astype(np.uint64) * ODD
        at = np.searchsorted(frequent, own)
        known = (at < len(frequent)) & (frequent[np.minimum(at, len(frequent) - 1)] == own) if len(frequent) else np.zeros(len(own), bool)
        cost = np.zeros(len(own), np.int64)
        cost[known] = counts[at[known]]
        cost = np.minimum.reduceat(cost, starts)
        signature = mix(total + salt)
        filled = np.bincount(holder, minlength=len(sizes))
        needed = sizes * (100 - percent) // percent + 1
        order = np.lexsort((signature, cost, holder))
        rank = np.arange(len(order)) - np.searchsorted(holder[order], holder[order])
        keep = order[(rank < needed[holder[order]]) | (filled[holder[order]] < needed[holder[order]])]
        found.append((holder[keep], signature[keep]))
        few = (filled < needed)[owner]
        if few.any():
            width = np.diff(np.r_[starts, len(own)])
            less = few & (width[part] > 1)
            found.append((owner[less], mix(total[part[less]] - spread[less] + salt[part[less]])))
            reach = filled + np.bincount(holder, width > 1, minlength=len(sizes)).astype(np.int64)
            alone = few & (reach < needed)[owner]
            found.append((owner[alone], mix(spread[alone] ^ ODD)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def digests(grams: np.ndarray, ends: np.ndarray) -> list[bytes | None]:
    """16 bytes that stand for each whole set; none for an empty one."""
    data = grams.tobytes()
    return [xxhash.xxh3_128_digest(data[8 * a:8 * b]) if b > a else None for a, b in zip(ends, ends[1:], strict=False)]


def summaries(docs: DataFrame, like: Likeness) -> DataFrame:
    """doc_id, n_shingles, set_key and bitmap of every document; further rows hold frequent n-grams."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "set_key", "bits", "gram", "times"]
        often: Counter[int] = Counter()
        kind = pa.null()
        for batch in slices(batches):
            grams, ends = ngram_sets(texts(batch), like.words)
            n, kind = len(batch), batch.column("doc_id").type
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends)), pa.array(digests(grams, ends), pa.binary()),
                 bitmaps(grams, ends), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], names=names)
            values, times = np.unique(grams, return_counts=True)
            top = times > 1
            often.update(dict(zip(values[top].view(np.int64).tolist(), times[top].tolist(), strict=True)))
            if len(often) > 4 * FREQUENT:
                often = Counter(dict(often.most_common(FREQUENT)))
        found = often.most_common(FREQUENT)
        if found:
            n = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, kind), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.list_(pa.int64())),
                 pa.array([g for g, _ in found], pa.int64()), pa.array([t for _, t in found], pa.int64())], names=names)

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        summed, f"doc_id {key}, n_shingles bigint, set_key binary, bits array<bigint>, gram bigint, times bigint")


def index(docs: DataFrame, like: Likeness, frequent: np.ndarray, counts: np.ndarray) -> DataFrame:
    """(signature, doc_id) rows; a task indexes copies of one set once."""
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes | None] = {None}
        for batch in slices(batches):
            grams, ends = ngram_sets(texts(batch), like.words)
            fresh = np.zeros(len(batch), bool)
            for i, digest in enumerate(digests(grams, ends)):
                fresh[i] = digest not in seen
                seen.add(digest)
            kept = np.repeat(fresh, np.diff(ends))
            sizes = np.where(fresh, np.diff(ends), 0)
            owner, found = signatures(grams[kept], np.r_[0, np.cumsum(sizes)], like.percent, frequent, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), batch.column("doc_id").take(pa.array(owner))], names=["signature", "doc_id"])

    return docs.mapInArrow(indexed, f"signature bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}")


def bitmaps(grams: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A parity bitmap of two to four bits for each n-gram of a set; its length is a power of two.

    The bits in which two bitmaps differ are at most the n-grams in which the sets differ.
    """
    sizes = np.diff(ends)
    longs = 4 << np.ceil(np.log2(np.maximum(sizes / 128, 1))).astype(np.int64)
    starts = np.cumsum(longs) - longs
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = starts[owner] * 64 + (mix(grams) % (longs[owner] * 64).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(place, minlength=int(longs.sum()) * 64).astype(np.uint8) & 1
    return pa.ListArray.from_arrays(pa.array(np.r_[starts, longs.sum()], pa.int32()), pa.array(np.packbits(odd).view(np.int64)))


def apart(a: str, b: str) -> Column:
    """In how many bits two bitmaps differ; the longer one is folded to the length of the other."""
    def folded(bits: Column, other: Column) -> Column:
        half = F.floor(F.size(bits) / 2).cast("int")
        halves = F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > F.size(other), halves).otherwise(bits)

    differ = F.zip_with(folded(F.col(a), F.col(b)), folded(F.col(b), F.col(a)), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differ, F.lit(0), lambda total, x: total + x)


def _may_link(a_size: str, a_bits: str, b_size: str, b_bits: str, percent: int) -> Column:
    low, high = F.least(a_size, b_size), F.greatest(a_size, b_size)
    return (100 * low >= percent * high) & ((100 + percent) * apart(a_bits, b_bits) <= (100 - percent) * (low + high))


def possible(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) whose sizes and bitmaps allow a link."""
    near = pairs.distinct()
    for side in "ab":
        near = near.join(members.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"{side}_size"),
                                        F.col("bits").alias(f"{side}_bits")), side)
    return near.where(_may_link("a_size", "a_bits", "b_size", "b_bits", percent)).select("a", "b")


def confirmed(pairs: DataFrame, docs: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) whose whole sets are alike."""
    for side in "ab":
        pairs = pairs.join(docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")), side)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "a_text"), "b_text"):
            (left, left_ends), (right, right_ends) = (ngram_sets(texts(batch, f"{side}_text"), like.words) for side in "ab")
            owner = np.concatenate([np.repeat(np.arange(len(batch)), np.diff(e)) for e in (left_ends, right_ends)])
            grams = np.concatenate([left, right])
            order = np.lexsort((grams, owner))
            grams, owner = grams[order], owner[order]
            twice = (grams[1:] == grams[:-1]) & (owner[1:] == owner[:-1])
            both = np.bincount(owner[1:][twice], minlength=len(batch))
            union = np.diff(left_ends) + np.diff(right_ends) - both
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= like.percent * union))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return pairs.select("a", "b", "a_text", "b_text").mapInArrow(compared, f"a {kind}, b {kind}")


def group_alike(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) of every document.

    ``docs`` has doc_id and text; other columns are ignored. A document without words, or without
    text, is linked with nothing. Repeated rows keep a row each.
    """
    docs = docs.select("doc_id", "text")
    both = written(summaries(docs, like), "ngram-summaries")
    often = both.where("gram is not null").groupBy("gram").agg(F.sum("times").alias("times"))
    top = often.orderBy(F.desc("times"), "gram").limit(FREQUENT).toArrow()
    frequent, counts = top["gram"].to_numpy().view(np.uint64), top["times"].to_numpy()
    order = np.argsort(frequent)
    members = both.where("gram is null").select("doc_id", "n_shingles", "set_key")
    # Written, so that the join below has an exchange of its own and a large group of copies can be split.
    firsts = written(members.where("set_key is not null").groupBy("set_key")
                     .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                     .where("copies > 1").select("set_key", "first"), "ngram-copies")
    first_of = written(members.join(firsts, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "ngram-members")

    bucket = Window.partitionBy("signature")
    shared = (index(docs, like, frequent[order], counts[order]).where("doc_id is not null")
              .withColumn("low", F.min("doc_id").over(bucket)).withColumn("high", F.max("doc_id").over(bucket))
              .where("low < high").select("signature", "doc_id"))
    shared = written(shared, "ngram-buckets")
    nodes = first_of.select("doc_id", "first").distinct()
    shared = shared.join(nodes, "doc_id").select("signature", F.col("first").alias("node")).distinct()
    shared = written(shared.withColumn("low", F.min("node").over(bucket)).withColumn("high", F.max("node").over(bucket))
                     .where("low < high").drop("high"), "ngram-candidates")
    bits = (both.join(shared.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
            .select("doc_id", "n_shingles", "bits").dropDuplicates(["doc_id"]))
    bits = written(bits, "ngram-bitmaps")

    def links_of(pairs: DataFrame) -> DataFrame:
        pairs = written(possible(pairs, bits, like.percent), "ngram-pairs")
        needed = written(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "ngram-needed")
        whole = written(rows_with(docs, needed, "doc_id").dropDuplicates(["doc_id"]), "ngram-texts")
        return written(confirmed(pairs, whole, like), "ngram-links")

    links = links_of(shared.where("node > low").select(F.col("low").alias("a"), F.col("node").alias("b")))
    groups = components(links, "a", "b")
    placed = shared.join(groups, "node", "left").select("signature", "node", F.coalesce("component", "node").alias("component"))
    placed = written(placed.withColumn("low", F.min("component").over(bucket)).withColumn("high", F.max("component").over(bucket))
                     .where("low < high").drop("low", "high"), "ngram-undecided")
    # The bitmaps decide inside the join, so pairs that cannot link are never made.
    placed = placed.join(bits.withColumnRenamed("doc_id", "node"), "node")
    left, right = placed.alias("l"), placed.alias("r")
    rest = left.join(right, (F.col("l.signature") == F.col("r.signature")) & (F.col("l.node") < F.col("r.node"))
                     & (F.col("l.component") != F.col("r.component"))
                     & _may_link("l.n_shingles", "l.bits", "r.n_shingles", "r.bits", like.percent))
    rest = rest.select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    groups = components(links.union(links_of(rest)), "a", "b")
    return first_of.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents by links of three quarters of their five-word shingles."""
    return group_alike(source(spark, folder, "documents"))
