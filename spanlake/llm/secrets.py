"""Finds secrets in every version of every text, scanning each distinct content once.

Versions are addressed by the SHA-256 of their text. A ledger keeps the findings for each pair of
content and rule version; only pairs that it lacks are scanned, and findings then join back to
every path whose content they belong to. Changing a rule means a new rule version, which scans
all contents anew and leaves the older entries as history.

Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.llm.spans import SPANS, Rule, count_of, joined, no_spans, places, with_matches
from spanlake.llm.tables import source
from spanlake.session import work_folder
from spanlake.sources.parquet import path_exists

RULE_VERSION = "2025-1"
LEDGER = f"content_id string, rule_version string, spans {SPANS}"

# Kind, pattern, and which matches count. Spans of one place are listed in this order of kinds.
RULES = [
    Rule("assign",
         r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda match: F.length(F.regexp_extract(match, r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$""", 1)) >= 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
]
BASE = ["assign", "access", "hex"]


def scan_new(versions: DataFrame, ledger: DataFrame | None = None, rule_version: str = RULE_VERSION) -> DataFrame:
    """New ledger entries for ``versions`` (text): content_id, rule_version, spans.

    Contents that ``ledger`` already holds for this rule version are skipped. A missing text is
    an empty one. Spans are (kind, start, end) structs, end exclusive, by start and kind.
    """
    contents = versions.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("content_id", content_id())
    if ledger is not None:
        known = ledger.where(F.col("rule_version") == rule_version).select("content_id")
        contents = contents.join(known, "content_id", "left_anti")
    return with_matches(contents.dropDuplicates(["content_id"]), RULES, "spans").select(
        "content_id", F.lit(rule_version).alias("rule_version"), places("spans").alias("spans"))


def updated_ledger(versions: DataFrame, path: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """The ledger stored at ``path``, after scanning those contents of ``versions`` that it lacked.

    Entries are only ever added, so the ledger serves every later run over old and new versions.
    """
    spark = versions.sparkSession
    ledger = spark.read.schema(LEDGER).parquet(path) if path_exists(spark, path) else None
    scan_new(versions, ledger, rule_version).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def content_id() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def findings(versions: DataFrame, ledger: DataFrame, rule_version: str = RULE_VERSION) -> DataFrame:
    """``versions`` with the ``spans`` of their contents; a column of that name is replaced."""
    # Two runs at once may both have scanned a content.
    found = ledger.where((F.col("rule_version") == rule_version) & (F.size("spans") > 0)).dropDuplicates(["content_id"])
    return (versions.drop("spans").withColumn("_content", content_id())
            .join(found.select(F.col("content_id").alias("_content"), "spans"), "_content", "left")
            .drop("_content")
            .withColumn("spans", F.coalesce("spans", no_spans())))


def redact(versions: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``versions`` (text, spans) with the text of every span replaced; overlapping spans as one."""
    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        before = F.substring("text", state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("spans", start, step, lambda state: F.concat(
        state["out"], F.substring("text", state["at"] + 1, F.length("text"))))
    return versions.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")))


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many secrets of each plain kind it holds, and all their places.

    The ledger is new, so all contents are scanned; to spare known ones, keep one with :func:`updated_ledger`.
    """
    docs = source(spark, folder, "documents").select("doc_id", "text")
    found = findings(docs, updated_ledger(docs, work_folder(spark, "secret-ledger")))
    spans, kinds = F.col("spans"), [r.kind for r in RULES]
    base = F.filter(spans, lambda s: s["kind"] < len(BASE))
    return found.select(
        "doc_id", *(count_of(spans, i).alias(f"n_{kind}") for i, kind in enumerate(BASE)),
        F.sha2(joined(base, kinds), 256).alias("base_sha256"), joined(spans, kinds).alias("spans"))
