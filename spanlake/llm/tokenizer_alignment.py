"""Aligns the tokens of two tokenizers over a corpus and finds each token's usual counterparts.

Tokens of both sides fall into groups between the places where both end at once; all pairs within a
group are linked. How many documents link a pair is known only once the whole corpus is read, so
counting is external:

* tasks align their texts chunk by chunk and deal each chunk's pairs into buckets by their radix,
  as sorted zstd runs that say how many documents of the chunk hold each pair;
* one task a bucket merges its runs with a heap. Equal pairs meet there, ordered by the first
  side's token, which gives every count, and the highest count of each such token on the way;
* the counts stream back to their chunks run by run, where documents add them up.

Documents never travel by token: a pair that every document holds costs one record a chunk.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spanlake.llm.byte_pairs import ByteLevelEncoder, byte_alphabet, definition
from spanlake.llm.hashed_words import mix
from spanlake.llm.tables import slices, source, texts, written

SHIFT = 20  # bits for a token of the second side in a pair's number
CHUNKED = "chunk bigint, bucket int, data binary"
DOCS, MOST = -1, -2  # in place of a bucket: the documents of a chunk; the highest counts of a bucket


def packed(**columns: np.ndarray | pa.Array) -> bytes:
    batch, out = pa.record_batch(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def joined(table: pa.Array, codes: np.ndarray) -> memoryview:
    """The entries of ``table`` at ``codes`` in a row, as one text."""
    return memoryview(table.take(pa.array(codes)).buffers()[2] or b"").cast("B")


class Side:
    """Token ids of texts (with a space in front), and the bytes of every token."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.pieces = pa.array(pieces, pa.binary())
        self.sizes = np.array([len(p) for p in pieces])

    def tokens(self, found: list[str]) -> list[np.ndarray]:
        raise NotImplementedError

    def spelled(self, ids: np.ndarray) -> memoryview:
        """The bytes of all tokens in a row."""
        return joined(self.pieces, ids)


class ByteLevel(Side):
    def __init__(self, text: str) -> None:
        self.text, self.fast, self.slow = text, ByteLevelEncoder(text).fast, None
        letters, plain = byte_alphabet(), Tokenizer.from_str(text)
        names = [plain.id_to_token(i) or "" for i in range(plain.get_vocab_size())]
        super().__init__([bytes(letters[c] for c in n) if all(c in letters for c in n) else n.encode() for n in names])

    def tokens(self, found: list[str]) -> list[np.ndarray]:
        return [self.ids(" " + t) for t in found]

    def ids(self, text: str) -> np.ndarray:
        if self.fast is not None:
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                pass  # its pattern engine gives up on very long runs of white space
        if self.slow is None:
            self.slow = Tokenizer.from_str(self.text)
            self.slow.encode_special_tokens = True
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


class Pieces(Side):
    """A sentencepiece model, which puts the space in front itself."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        super().__init__([bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode()
                          for i, n in enumerate(names)])

    def tokens(self, found: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(found, num_threads=1)]


def aligned_tokens(found: list[str], sides: tuple[Side, Side]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """(ids, number of tokens of each text) for both sides, and each text's bytes with the space.

    A text that is empty, or that some side does not spell as it stands, has no tokens.
    """
    whole = [(" " + t).encode() if t else b"" for t in found]
    ids = [s.tokens(found) for s in sides]
    good = np.array([bool(w) for w in whole], bool)
    for side, own in zip(sides, ids, strict=True):
        flat = np.concatenate([*own, np.zeros(0, np.uint32)])
        ends = np.cumsum(np.append(0, side.sizes[flat]))[np.cumsum([0, *map(len, own)])].tolist()
        letters = side.spelled(flat)
        good &= [letters[a:b] == w for a, b, w in zip(ends, ends[1:], whole, strict=False)]
    own = [[x if g else x[:0] for x, g in zip(side, good, strict=True)] for side in ids]
    return ([np.concatenate([*x, np.zeros(0, np.uint32)]).astype(np.int64) for x in own],
            [np.array([len(y) for y in x], np.int64) for x in own], np.where(good, [len(w) for w in whole], 0))


def ranges(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each of ``sizes``, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Aligner:
    """Aligns batches of texts; ``buckets`` is how many radix classes pairs have."""

    def __init__(self, sides: tuple[Side, Side], buckets: int) -> None:
        self.sides, self.buckets = sides, buckets
        most = max(len(s.sizes) for s in sides)
        self.written = pa.array([f"{i}{sign}" for i in range(most) for sign in ",|;"], pa.large_binary())
        self.widths = np.array([len(str(i)) + 1 for i in range(most)])

    def spell_groups(self, ids: list[np.ndarray], groups: list[np.ndarray], tokens: np.ndarray) -> list[str]:
        """The hash of every text's groups as ``a1,a2|b1;a3|b2``; '' for a text without tokens."""
        total = len(ids[0]) + len(ids[1])
        sizes = [np.bincount(g, minlength=groups[0][-1] + 1 if len(groups[0]) else 0) for g in groups]
        place = [np.arange(len(ids[0])) + (np.cumsum(sizes[1]) - sizes[1])[groups[0]],
                 np.arange(len(ids[1])) + np.cumsum(sizes[0])[groups[1]]]
        signs = np.zeros(total, np.int64)
        for p, g, own, sign in zip(place, groups, ids, (1, 2), strict=True):
            last = np.append(g[1:] != g[:-1], True)[:len(g)]
            signs[p] = own * 3 + np.where(last, sign, 0)
        letters = joined(self.written, signs)
        ends = np.append(0, np.cumsum(self.widths[signs // 3]))[np.append(0, np.cumsum(tokens))].tolist()
        return [hashlib.sha256(letters[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:], strict=False)]

    def __call__(self, found: list[str], names: pa.Array) -> Iterator[tuple[int, bytes]]:
        """(bucket, run) of each bucket with pairs, and the documents under ``DOCS``."""
        ids, tokens, sizes = aligned_tokens(found, self.sides)
        ends = [np.cumsum(s.sizes[i]) for s, i in zip(self.sides, ids, strict=True)]
        shared = np.zeros(int(sizes.sum()) + 1, bool)
        shared[ends[0]] = True
        shared = ends[1][shared[ends[1]]]
        groups = [np.searchsorted(shared, e) for e in ends]
        text_groups = np.diff(np.searchsorted(shared, np.append(0, np.cumsum(sizes)), side="right"))
        owner = np.repeat(np.arange(len(found)), text_groups)

        # Equal tokens of one group and side are one token with a number of times.
        distinct = [np.unique((g << SHIFT) + i, return_counts=True) for g, i in zip(groups, ids, strict=True)]
        (first, first_times), (second, second_times) = distinct
        partners = np.bincount(second >> SHIFT, minlength=len(shared))
        many = partners[first >> SHIFT]
        theirs = np.repeat((np.cumsum(partners) - partners)[first >> SHIFT], many) + ranges(many)
        mine = np.repeat(np.arange(len(first)), many)
        low = (1 << SHIFT) - 1
        pair = ((first[mine] & low) << SHIFT) + (second[theirs] & low)
        pairs, kinds = pd.factorize(pair)
        order = np.lexsort((kinds, self.bucket(kinds)))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        kinds = kinds[order]
        width = max(len(kinds), 1)
        entries, codes = pd.factorize(owner[first[mine] >> SHIFT] * width + place[pairs])[::-1]
        times = np.bincount(codes, first_times[mine] * second_times[theirs], len(entries)).astype(np.int64)
        order = np.argsort(entries)
        entries, times = entries[order], times[order]
        holding = np.bincount(entries % width, minlength=len(kinds))
        bounds = np.searchsorted(self.bucket(kinds), np.arange(self.buckets + 1))
        for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if b > a:
                yield i, packed(pair=kinds[a:b], docs=holding[a:b])

        links = np.bincount(entries // width, times, len(found)).astype(np.int64)
        starts = pa.array(np.searchsorted(entries // width, np.arange(len(found) + 1)), pa.int32())
        yield DOCS, packed(
            doc_id=names, n_a=tokens[0], n_b=tokens[1], n_groups=text_groups, n_links=links,
            groups_sha256=pa.array(self.spell_groups(ids, groups, tokens[0] + tokens[1])),
            place=pa.ListArray.from_arrays(starts, pa.array(entries % width, pa.int32())),
            times=pa.ListArray.from_arrays(starts, pa.array(times)))
        yield DOCS, packed(first=(kinds >> SHIFT).astype(np.int32))

    def bucket(self, pairs: np.ndarray) -> np.ndarray:
        return (mix(pairs.astype(np.uint64)) % np.uint64(self.buckets)).astype(np.int64)


def merged_runs(runs: list[tuple[int, pa.RecordBatch]]) -> tuple[dict[int, np.ndarray], dict[int, int]]:
    """(for each chunk the corpus-wide counts of its run, the highest count of each first token)."""
    def records(number: int, run: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
        for at in range(0, len(run), 64):
            part = run.slice(at, 64)
            yield from zip(part["pair"].to_pylist(), itertools.repeat(number), part["docs"].to_pylist())

    counts = [np.empty(len(run), np.int64) for _, run in runs]
    next_, most = [0] * len(runs), {}
    merged = heapq.merge(*(records(i, run) for i, (_, run) in enumerate(runs)))
    for pair, same in itertools.groupby(merged, key=lambda r: r[0]):
        holders, docs = zip(*((n, d) for _, n, d in same), strict=True)
        total = sum(docs)
        most[pair >> SHIFT] = max(most.get(pair >> SHIFT, 0), total)
        for n in holders:
            counts[n][next_[n]] = total
            next_[n] += 1
    return {chunk: c for (chunk, _), c in zip(runs, counts, strict=True)}, most


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in range(len(batch)):
            yield tuple(column[row].as_py() for column in batch.columns)


def table_rows(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    chunk, bucket, data = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(chunk, pa.int64()), pa.array(bucket, pa.int32()), pa.array(data, pa.binary())],
                                      names=["chunk", "bucket", "data"])


def count_runs(runs: DataFrame, buckets: int) -> DataFrame:
    """Merges the runs of every bucket: counts for each of its chunks, and under ``MOST`` the highest ones."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in itertools.groupby(rows_of(batches), key=lambda r: r[1]):
            counts, most = merged_runs([(chunk, unpacked(data)) for chunk, _, data in rows])
            yield table_rows([(-1, MOST, packed(first=np.array([*most]), count=np.array([*most.values()])))])
            for chunk, own in counts.items():
                yield table_rows([(chunk, bucket, packed(count=own))])

    return runs.repartition(buckets, "bucket").sortWithinPartitions("bucket", "chunk").mapInArrow(merged, CHUNKED)


def highest_counts(counted: DataFrame) -> np.ndarray:
    """The highest count of every first token; as long as the vocabulary at most."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, data in rows_of(batches):
            yield unpacked(data)

    rows = counted.where(F.col("bucket") == MOST).mapInArrow(listed, "first bigint, count bigint")
    found = rows.groupBy("first").agg(F.max("count").alias("count")).toPandas()
    most = np.zeros(int(found["first"].max()) + 1 if len(found) else 1, np.int64)
    most[found["first"].to_numpy(np.int64)] = found["count"]
    return most


def align_documents(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """Token, group and link figures for each row of ``docs`` (doc_id, text).

    ``first`` is a byte-level definition, ``second`` a sentencepiece model. Returned: doc_id, n_a,
    n_b, n_groups, n_links; n_best, the links whose pair is the most frequent one of its first
    token in the corpus, ties included; count_sum, the documents that hold each link's pair, added
    up; groups_sha256. A text that is missing, empty or not spelled alike by both sides has no
    tokens: zeros and ''. Repeated rows count as documents of their own; further columns play no part.
    """
    session = docs.sparkSession
    buckets = int(session.conf.get("spark.sql.shuffle.partitions"))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, chunk = None, TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            align = align or Aligner((ByteLevel(first), Pieces(second)), buckets)
            yield table_rows([(chunk, bucket, data) for bucket, data in align(texts(batch), batch.column("doc_id"))])
            chunk += 1

    found = written(docs.select("doc_id", "text").mapInArrow(chunks, CHUNKED), "aligned-tokens")
    counted = written(count_runs(found.where("bucket >= 0"), buckets), "pair-counts")
    most = highest_counts(counted)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in itertools.groupby(rows_of(batches), key=lambda r: r[0]):
            parts = [unpacked(data) for _, _, data in rows]
            # Documents and first tokens come first, then the counts in the order of their buckets.
            own, kinds = sorted(parts[:2], key=lambda p: p.num_columns, reverse=True)
            count = np.concatenate([np.zeros(0, np.int64), *(p["count"].to_numpy() for p in parts[2:])])
            best = count == most[kinds["first"].to_numpy()]
            place, times = own["place"].flatten().to_numpy(), own["times"].flatten().to_numpy()
            owner = np.repeat(np.arange(len(own)), own["place"].value_lengths().to_numpy())
            sums = [np.bincount(owner, times * x[place], len(own)).astype(np.int64) for x in (best, count)]
            yield pa.RecordBatch.from_arrays([*own.select(names[:5]).columns, *map(pa.array, sums), own["groups_sha256"]], names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    together = found.where(F.col("bucket") == DOCS).unionByName(counted.where("bucket >= 0"))
    return together.repartition("chunk").sortWithinPartitions("chunk", "bucket").mapInArrow(
        summed, f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names[1:-1]) + ", groups_sha256 string")


def model(name: str, folder: str | None = None) -> bytes:
    """A sentencepiece model, read once on the driver and sent with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece vocabulary align on every document."""
    return align_documents(source(spark, folder, "documents"), definition("byte_bpe_50k.json"), model("piece_bpe_32k.model"))
