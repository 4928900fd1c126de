"""Cleans a document corpus and packs it for training, one written stage after another.

Quality rules drop poor documents, the n-gram join keeps one document of each group of near
copies, documents that hold benchmark items go, secrets are blotted out, and what is left is
packed into sequences. Every stage takes ``(spark, docs, folder)`` and works on all that its
predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.llm import decontamination, ngram_join, packing, quality_rules, secrets
from spanlake.llm.byte_pairs import definition
from spanlake.llm.tables import rows_with, source, written
from spanlake.session import work_folder


def packed_away(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but doc_id and text inside ``_own``, where no operator's column can clash."""
    own = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("none"), *own).alias("_own"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs`` again."""
    return rows.select(*[c if c in ("doc_id", "text") else F.col(f"_own.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep. A missing or empty text is poor."""
    return unpacked(quality_rules.judge(packed_away(docs), source(spark, folder, "labels")).where("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies; empty texts are no copies."""
    groups = ngram_join.group_alike(docs)
    kept = written(groups.where("doc_id = component_id").select("doc_id").distinct(), "kept-documents")
    return rows_with(docs, kept, "doc_id").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item; repeated rows are judged alike."""
    found = decontamination.match_items(packed_away(docs), source(spark, folder, "benchmark"))
    return unpacked(found.where(F.size("item_ids") == 0), docs)


def blot_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars``, if there is one, brought up to date."""
    own = packed_away(docs)
    clean = secrets.redact(secrets.findings(own, secrets.updated_ledger(own, work_folder(spark, "secret-ledger"))))
    if "n_chars" in docs.columns:
        place = f"c{docs.columns.index('n_chars')}"
        length = F.when(F.size("spans") > 0, F.length("text").cast("bigint")).otherwise(F.col(f"_own.{place}"))
        clean = clean.withColumn("_own", F.col("_own").withField(place, length))
    return unpacked(clean, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs, definition("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("secrets", blot_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    docs = source(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
