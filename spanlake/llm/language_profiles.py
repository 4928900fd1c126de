"""Tells the language of texts by hyperdimensional letter profiles.

Every letter has a random vector of signs. The vectors of three letters in a row, each shifted by
its place, multiply into the vector of that n-gram; n-grams of a text add up to its profile, those
of all training texts of a language to the language's prototype. A text gets the language whose
prototype has the greatest cosine with its profile. What all languages share is taken off first,
as it tells none from another.

A language's prototype is a fixed number of sums, so training is one pass and one aggregate however
large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.llm.tables import slices, source, texts

UNKNOWN = "und"
# Texts and distinct n-grams multiplied at once.
TEXTS, GRAMS = 256, 4096


@dataclass
class Profiler:
    """Sums of n-gram vectors; equal ``seed`` and ``dimensions`` give comparable ones."""

    dimensions: int = 1024
    seed: int = 1
    letters: dict[int, np.ndarray] = field(default_factory=dict)

    def vector(self, letter: int) -> np.ndarray:
        if letter not in self.letters:
            self.letters[letter] = np.random.default_rng([self.seed, letter]).choice(np.array([-1, 1], np.int8), self.dimensions)
        return self.letters[letter]

    def __call__(self, found: list[str], group: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
        """(profile of each group of texts, number of letters of each text); text i is in ``group[i]``."""
        points = np.frombuffer("".join(t + "\n" for t in found).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(found)), [len(t) + 1 for t in found])
        codes, distinct = pd.factorize(points)
        # Letters without case, and 0 for anything else; a run of other characters is one gap.
        plain = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in distinct.tolist()], np.int64)
        alphabet, plain = np.unique(np.append(plain, 0), return_inverse=True)
        chars = plain[codes]
        kept = (chars > 0) | (np.append(1, chars[:-1]) > 0)
        chars, owner = np.append(0, np.append(chars[kept], 0)), owner[kept]
        middle = np.flatnonzero(chars[1:-1])
        owner, size = owner[middle], len(alphabet)
        grams, distinct = pd.factorize((chars[middle] * size + chars[middle + 1]) * size + chars[middle + 2])
        sums, owners = np.zeros((groups, self.dimensions), np.float32), group[owner]
        if len(distinct) > GRAMS:
            order = np.argsort(grams, kind="stable")
            grams, owners = grams[order], owners[order]
        table = np.stack([self.vector(c) for c in alphabet.tolist()])
        places = [np.roll(table, 2, axis=1), np.roll(table, 1, axis=1), table]
        bounds = np.searchsorted(grams, np.arange(0, len(distinct) + GRAMS, GRAMS)) if len(distinct) > GRAMS else [0, len(grams)]
        for i, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
            part = distinct[i * GRAMS:(i + 1) * GRAMS]
            counts = np.bincount(owners[low:high] * len(part) + grams[low:high] - i * GRAMS, minlength=groups * len(part))
            vectors = places[0][part // size**2] * places[1][part // size % size] * places[2][part % size]
            sums += counts.reshape(groups, len(part)).astype(np.float32) @ vectors.astype(np.float32)
        return sums, np.bincount(owner, minlength=len(found))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def learn(docs: DataFrame, profiler: Profiler) -> dict[str, np.ndarray]:
    """The prototype of each language of ``docs`` (text, lang), from the texts whose language is given."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for start in range(0, len(batch), TEXTS):
                part = batch.slice(start, TEXTS)
                langs = part.column("lang").dictionary_encode()
                names = langs.dictionary.to_pylist()
                sums, _ = profiler(texts(part), langs.indices.to_numpy().astype(np.int64), len(names))
                for name, own in zip(names, sums, strict=True):
                    total[name] = total.get(name, 0) + own.astype(np.float64)
        yield pa.RecordBatch.from_pydict({"lang": list(total), "sums": [v.tolist() for v in total.values()]},
                                         pa.schema([("lang", pa.string()), ("sums", pa.list_(pa.float64()))]))

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    parts = known.mapInArrow(summed, "lang string, sums array<double>")
    # Numbers of one place add up in parallel; what comes back has a row for each language.
    sums = parts.select("lang", F.posexplode("sums").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    found = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("sums"))
    return {r.lang: np.array([s.value for s in r.sums]) for r in found.orderBy("lang").collect()}


def tell_language(docs: DataFrame, prototypes: dict[str, np.ndarray], profiler: Profiler) -> DataFrame:
    """``docs`` (text) with ``lang_pred`` and ``score``, the cosine with that language's prototype (0 at least).

    A text that is missing or has no letter gets ``und`` and 0, and so does every text if no
    language was learned. Repeated rows are judged alike; earlier columns of these two names are
    replaced, all others stay.
    """
    docs = docs.drop("lang_pred", "score")
    names = [*prototypes, UNKNOWN]
    known = unit(np.array([*prototypes.values()]).reshape(len(prototypes), profiler.dimensions))
    shared = known.mean(axis=0) if len(known) > 1 else np.zeros(profiler.dimensions)
    apart = unit(known - shared).astype(np.float32)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in slices(batches):
            for start in range(0, len(whole), TEXTS):
                batch = whole.slice(start, TEXTS)
                sums, letters = profiler(texts(batch), np.arange(len(batch)), len(batch))
                cosine = unit(unit(sums) - shared) @ apart.T if len(apart) else np.zeros((len(batch), 1))
                none = (letters == 0) | (len(apart) == 0)
                best = np.where(none, len(apart), cosine.argmax(axis=1))
                score = np.where(none, 0, np.clip(cosine.max(axis=1), 0, 1)).astype(np.float64)
                yield batch.append_column("lang_pred", pa.array([names[i] for i in best.tolist()], pa.string())).append_column(
                    "score", pa.array(score))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(judged, f"{fields}, lang_pred string, score double")


def held_out() -> Column:
    """Marks a fixed quarter of the documents, which training leaves alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def documents_with_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs, profiler = source(spark, folder, "documents"), Profiler()
    prototypes = learn(docs.where(~held_out()), profiler)
    return tell_language(docs.select("doc_id", "text"), prototypes, profiler).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
