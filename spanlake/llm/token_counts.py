"""Counts the tokens of documents without tokenising any document.

The tokenizer never joins characters across white space, so the pieces of a text are the pieces
of its words (runs without ASCII white space). Each distinct word of the corpus is tokenised once;
documents then add up the piece counts of their words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spanlake.llm.byte_pairs import definition
from spanlake.llm.tables import source, written
from spanlake.llm.word_sums import frequent_values, sum_values, word_counts


def piece_counts(words: DataFrame, tokenizer: str) -> DataFrame:
    """``words`` (word, times) with the number of pieces of each as ``value``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core already
        encoder = Tokenizer.from_str(tokenizer)
        encoder.no_truncation()
        encoder.no_padding()
        for batch in batches:
            found = [float(len(encoder.encode(w.decode(), add_special_tokens=False))) for w in batch.column("word").to_pylist()]
            yield batch.append_column("value", pa.array(found, pa.float64()))

    return words.mapInArrow(counted, "word binary, times bigint, value double")


def splits_at_spaces(tokenizer: str) -> bool:
    """Whether the pieces of a text are those of its words, white space leaving no trace."""
    encoder = Tokenizer.from_str(tokenizer)
    encoder.no_truncation()
    encoder.no_padding()
    ids = lambda text: encoder.encode(text, add_special_tokens=False).ids
    return all(ids(f"{space}to {space}be,\n") == ids("to") + ids("be,") for space in (" ", "\t", "\n", "\r\n  "))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for each row of ``docs`` (doc_id, text).

    ``tokenizer`` is a definition whose pieces never span white space. A missing text is an empty
    one and has no tokens; special strings in a text count as the tokenizer treats them. Repeated rows
    get a row each, and further columns play no part. Other tokenizers are refused.
    """
    if not splits_at_spaces(tokenizer):
        raise ValueError("the tokenizer's pieces span white space; count whole texts instead")
    values = written(piece_counts(word_counts(docs), tokenizer), "piece-counts")
    sums = sum_values(docs, values, frequent_values(values))
    tokens = F.col("total").cast("bigint")
    return sums.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"))


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by the word-end BPE vocabulary, against a context of 2048."""
    return count_tokens(source(spark, folder, "documents"), definition("word_bpe_49k.json"), 2048)
