"""Scores texts by a hidden Markov language model trained on the corpus.

Hidden states emit word classes, and a class gives its words by their corpus counts plus one. The
most frequent words are a class each; all others share classes by their ending, so that unseen
words have a class as well. The parameters therefore keep one size whatever the vocabulary, while
the counts cover every word of the training texts.

Baum-Welch rounds add up the expected transitions and emissions of all partitions. The likelihood
of a text is exact: scaled forward steps over segments of a text give one matrix each (how every
state before the segment leads to every state after it), and their product is the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.llm.hashed_words import coded, split
from spanlake.llm.tables import slices, source, texts, written
from spanlake.llm.word_sums import frequent_values, sum_values, word_counts

END = b"\n"


@dataclass(frozen=True)
class Shape:
    """States, classes of one word, classes shared by ending, Baum-Welch rounds, steps of a segment."""

    states: int = 8
    single: int = 4095
    shared: int = 1024
    rounds: int = 5
    segment: int = 256


@dataclass(frozen=True)
class Model:
    """``before``: state before the first word; ``move`` (from, to); ``emit`` (class, state)."""

    before: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def class_of(words: list[bytes], single: dict[bytes, int], shared: int) -> np.ndarray:
    """The class of each word; shared classes come first."""
    return np.array([single[w] if w in single else xxhash.xxh32_intdigest(w[-3:]) % shared for w in words], np.int64)


def classes(words: list[list[bytes]], single: dict[bytes, int], shared: int) -> tuple[np.ndarray, np.ndarray]:
    """(class of every word and of the end of every text, where each text begins and the last ends)."""
    codes, distinct, ends = coded([[*w, END] for w in words])
    return class_of(distinct, single, shared)[codes], ends


def segments(found: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into segments, long before short: (classes by step and segment, lengths, owners)."""
    lengths = np.diff(ends)
    parts = -(-lengths // size)
    owner = np.repeat(np.arange(len(lengths)), parts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    length = np.minimum(lengths[owner] - number * size, size)
    order = np.argsort(-length, kind="stable")
    start = (ends[owner] + number * size)[order]
    steps = np.minimum(start + np.arange(size)[:, None], len(found) - 1)
    return found[steps], length[order], owner[order]


def log_likelihood(model: Model, found: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """log10 probability of each text's classes, by scaled forward steps."""
    steps, length, owner = segments(found, ends, size)
    states = len(model.before)
    paths = np.broadcast_to(np.eye(states), (len(length), states, states)).copy()
    scale = np.zeros(len(length))
    active = np.searchsorted(-length, -np.arange(1, size + 1), side="right")
    for step, n in enumerate(active):
        if not n:
            break
        moved = (paths[:n].reshape(-1, states) @ model.move).reshape(n, states, states)
        moved *= model.emit[steps[step, :n]][:, None, :]
        total = moved.max(axis=(1, 2))
        paths[:n] = moved / total[:, None, None]
        scale[:n] += np.log10(total)
    texts_n = len(ends) - 1
    result = np.bincount(owner, scale, texts_n)
    state = np.tile(model.before, (texts_n, 1))
    order = np.argsort(owner, kind="stable")
    # Within one text the stable order keeps full segments in place and the shorter last one last.
    rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
    for r in range(int(rank.max(initial=-1)) + 1):
        now = order[rank == r]
        moved = np.einsum("ni,nij->nj", state[owner[now]], paths[now])
        total = moved.sum(axis=1)
        state[owner[now]] = moved / total[:, None]
        result[owner[now]] += np.log10(total)
    return result


def expected(model: Model, found: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, transitions and emissions; every segment counts as a sequence."""
    steps, length, _ = segments(found, ends, size)
    states, count = len(model.before), len(length)
    active = np.searchsorted(-length, -np.arange(1, size + 1), side="right")
    used = int(np.count_nonzero(active))
    forward = np.zeros((used + 1, count, states))
    forward[0] = model.before
    scale = np.ones((used, count))
    for t in range(used):
        n = active[t]
        moved = (forward[t, :n] @ model.move) * model.emit[steps[t, :n]]
        scale[t, :n] = moved.sum(axis=1)
        forward[t + 1, :n] = moved / scale[t, :n, None]
    back = np.ones((count, states))
    move, emit = np.zeros_like(model.move), np.zeros_like(model.emit)
    seen = np.zeros((used, count, states))
    for t in range(used - 1, -1, -1):
        n = active[t]
        seen[t, :n] = forward[t + 1, :n] * back[:n]
        weight = model.emit[steps[t, :n]] * back[:n] / scale[t, :n, None]
        move += forward[t, :n].T @ weight
        back[:n] = weight @ model.move.T
    mask = np.arange(count) < active[:used, None]
    at = steps[:used][mask]
    for s in range(states):
        emit[:, s] = np.bincount(at, seen[:, :, s][mask], len(emit))
    return (model.before * back).sum(axis=0), move * model.move, emit


def first_model(sizes: np.ndarray, states: int) -> Model:
    """Class frequencies with a fixed pseudo-random tilt for each state."""
    random = np.random.default_rng(7)
    emit = (sizes + 1.0)[:, None] * random.uniform(0.3, 1.7, (len(sizes), states))
    move = np.full((states, states), 0.3 / states) + np.eye(states) * 0.7
    return Model(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def train(encoded: DataFrame, sizes: np.ndarray, shape: Shape) -> Model:
    """Baum-Welch on ``encoded`` (classes: binary of 16-bit numbers, one row for many texts, with ends)."""
    model = first_model(sizes, shape.states)
    for _ in range(shape.rounds):
        now = model

        def counted(batches: Iterator[pa.RecordBatch], now: Model = now) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape.states + shape.states**2 + now.emit.size)
            for batch in batches:
                for data, ends in zip(batch.column("classes").to_pylist(), batch.column("ends").to_pylist(), strict=True):
                    found = np.frombuffer(data, np.uint16).astype(np.int64)
                    total += np.concatenate([x.ravel() for x in expected(now, found, np.array(ends), shape.segment)])
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["place", "amount"])

        rows = encoded.mapInArrow(counted, "place bigint, amount double").groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
        total = np.zeros(shape.states + shape.states**2 + now.emit.size)
        total[rows["place"].to_numpy()] = rows["amount"].to_numpy()
        before, move, emit = np.split(total, [shape.states, shape.states + shape.states**2])
        move, emit = move.reshape(now.move.shape) + 0.1, emit.reshape(now.emit.shape) + 0.01
        model = Model((before + 0.1) / (before + 0.1).sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def score_texts(docs: DataFrame, training: DataFrame, shape: Shape = Shape()) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score for each row of ``docs``.

    Both tables have doc_id and text; a missing text is empty and has its end as only token. Scores
    are log10 probabilities: ``base_score`` of an add-one unigram model, ``score`` of this one.
    Without training texts every token is unknown and both scores are 0.
    """
    counts = written(word_counts(training, lower=True, end=END), "word-counts")
    values = counts.withColumn("value", F.log10(F.col("times") + 1))
    tokens, vocabulary = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("word")).first()
    known = frequent_values(values)
    ends = {END: known[END]} if END in known else {}
    top = [w for w in list(known)[:shape.single] if w != END]
    single = {w: shape.shared + i for i, w in enumerate([END, *top])}
    shared = shape.shared

    def by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, shared + len(single)), np.int64)
        for batch in batches:
            own = class_of(batch.column("word").to_pylist(), single, shared)
            total[0] += np.bincount(own, batch.column("times").to_numpy(), total.shape[1]).astype(np.int64)
            total[1] += np.bincount(own, minlength=total.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.shape[1])), *map(pa.array, total)], names=["class", "times", "words"])

    sums = counts.mapInArrow(by_class, "class bigint, times bigint, words bigint").groupBy("class").agg(
        F.sum("times").alias("times"), F.sum("words").alias("words")).toArrow()
    sizes, distinct = np.zeros((2, shared + len(single)))
    sizes[sums["class"].to_numpy()], distinct[sums["class"].to_numpy()] = sums["times"].to_numpy(), sums["words"].to_numpy()
    # What the words of a class share: counts plus one, and one unseen word in each shared class.
    share = np.log10(sizes + distinct + (np.arange(len(sizes)) < shared) + (distinct == 0) * (np.arange(len(sizes)) >= shared))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, ends = classes(split(texts(batch), lower=True), single, shared)
            yield pa.RecordBatch.from_arrays([pa.array([found.astype(np.uint16).tobytes()], pa.binary()),
                                              pa.array([ends.tolist()], pa.list_(pa.int64()))], names=["classes", "ends"])

    encoded = written(training.select("text").mapInArrow(encode, "classes binary, ends array<bigint>"), "word-classes")
    model = train(encoded, sizes, shape)

    def measure():
        def measured(words: list[list[bytes]]) -> np.ndarray:
            found, ends = classes(words, single, shared)
            inside = np.bincount(np.repeat(np.arange(len(words)), np.diff(ends)), share[found], len(words))
            return log_likelihood(model, found, ends, shape.segment) - inside
        return measured

    result = sum_values(docs, values, known, lower=True, measure=measure)
    end_value, some = ends.get(END, 0.0), int(bool(tokens))
    total = F.col("total") + end_value
    return result.select(
        "doc_id", (F.col("n_words") + 1).alias("n_tokens"), (F.col("n_known") + some).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (total - (F.col("n_words") + 1) * F.log10(F.lit(float(tokens + vocabulary + 1)))).alias("base_score"),
        (F.when(F.lit(bool(tokens)), total + F.col("measured")).otherwise(0.0)).alias("score"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score; a seventh of them, chosen by their id, is held out of training."""
    docs = source(spark, folder, "documents").select("doc_id", "text")
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(docs, docs.where(~out))
    return scores.select("doc_id", out.alias("held_out"), *scores.columns[1:])
