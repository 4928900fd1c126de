"""Keeps or rejects documents by boosted trees over statistics of their whole text.

Two plain rules reject at once: very short texts, and texts that mostly repeat themselves.
The others are judged by gradient-boosted trees fitted on labelled documents. The score is bound
to fall as repetition, repeated lines and symbols rise, so that noise in the labels cannot teach
the model to like them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.llm.boosting import Trees, fit
from spanlake.llm.tables import slices, source, texts

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "word_length", "symbols", "repeated_lines", "repeated_words",
            "distinct_words", "commonest_word", "stops", "capitals", "digits"]
MONOTONIC = {FEATURES.index(f): -1 for f in ("symbols", "repeated_lines", "repeated_words")}
WINDOW = 5


@dataclass(frozen=True)
class Rules:
    """Limits of the plain rules, the bound on labelled rows to learn from, and the verdict's cut.

    ``least_chance``: documents whose chance of being good is below it are rejected.
    """

    least_words: int = 10
    most_repeated_percent: int = 20
    training_rows: int = 20_000
    least_chance: float = 0.2


def statistics(text: str) -> tuple[list[int], list[float]]:
    """The counts and the model's features of one text."""
    data = text.encode()
    words = data.split()
    n = len(words)
    symbols = sum(data.count(s) for s in SYMBOLS)
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        reach = 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + WINDOW - max(i, reach)
                reach = i + WINDOW
    chars = len(text) - sum(data.count(s) for s in SPACES)
    times = Counter(words)
    per_word = max(n, 1)
    features = [
        np.log1p(n), chars / per_word, symbols / per_word, repeated_lines / max(len(lines), 1),
        repeated / per_word, len(times) / per_word, max(times.values(), default=0) / per_word,
        (data.count(b".") + data.count(b",")) / per_word, sum(map(bytes.istitle, times)) / max(len(times), 1),
        sum(data.count(b"%d" % d) for d in range(10)) / per_word,
    ]
    return [n, chars, symbols, repeated_lines, repeated], features


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and a ``features`` array; a missing text has no words.

    Columns of ``docs`` with the names of results are replaced.
    """
    docs = docs.drop(*COUNTS, "features")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, features = zip(*map(statistics, texts(batch)), strict=True)
            columns = [pa.array(c, pa.int64()) for c in np.array(counts, np.int64).T]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *columns, pa.array(features, pa.list_(pa.float64()))],
                names=[*batch.schema.names, *COUNTS, "features"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(measured, schema + "".join(f"{c} bigint, " for c in COUNTS) + "features array<double>")


def learn(docs: DataFrame, labels: DataFrame, rules: Rules) -> Trees:
    """Trees fitted on at most ``rules.training_rows`` labelled documents, taken in hash order."""
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id")).limit(rules.training_rows))
    rows = (measure(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
            .select("features", "quality").toArrow())
    features = np.array(rows["features"].to_pylist(), np.float64).reshape(-1, len(FEATURES))
    return fit(features, rows["quality"].to_numpy().astype(float), monotonic=MONOTONIC)


def judge(docs: DataFrame, labels: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``docs`` with the counts, ``base_failed``, ``chance`` of being good, and ``kept``.

    Without labelled documents the plain rules decide alone.
    """
    trees = learn(docs, labels, rules)
    least = rules.least_chance if np.any(trees.leaf) else 0.0
    measured = measure(docs.drop("base_failed", "chance", "kept"))
    columns = [c for c in measured.columns if c != "features"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(trees.probability(features))],
                                             names=[*columns, "chance"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in measured.schema if f.name != "features")
    failed = (F.col("n_words") < rules.least_words) | (
        100 * F.col("n_repeat_words") > rules.most_repeated_percent * F.col("n_words"))
    return (measured.mapInArrow(judged, schema + "chance double").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("chance") >= least)))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of every document."""
    docs = source(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, source(spark, folder, "labels")).drop("text")
