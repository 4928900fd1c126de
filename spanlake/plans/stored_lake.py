"""A lake whose tables are replaced together, and refreshed in part from a later extract.

Seven tables make a lake: the input rows (``bronze_master``, ``bronze_detail``), current versions
(``silver_master``), their valid periods (``silver_detail``), every other period (``quarantine``),
the month ``spine`` and the monthly ``report``. A refresh writes new folders only, audits them, and
then publishes all of them in one step. If it stops anywhere before, readers keep the previous lake.

:meth:`StoredLake.merge` starts from the stored lake. Digests of the stored input rows tell rows
sent again; current versions lie in buckets of the person key, periods in buckets of their version's
id. Only buckets that a later extract touches are read and written again; the new lake shares all
other folders with the one before. In these buckets, only new periods and those of versions that changed
are shuffled to meet their current versions; tasks copy the others as they read them. Each bucket of periods also keeps what it adds to the monthly
report, so the report is made from these sums, not from all periods.

A rebuild shuffles only periods that may belong to a current version, most versions being superseded.

Buckets follow the hash by which Spark deals rows to the tasks of a join or window on the same column.
A task then holds few buckets and writes them as they are, without another shuffle of whole rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanlake import schema as S
from spanlake.operators import versions as V
from spanlake.operators.extracts import DIGEST, unknown_rows, with_digest
from spanlake.operators.id_filter import with_possible
from spanlake.operators.intervals import coverage_frame, month_spine
from spanlake.operators.reports import bucket_month_sums, bucket_unit_spans, report_from_buckets
from spanlake.plans import audits
from spanlake.plans.state import union_extracts
from spanlake.session import RunSettings, join_path, session_setting, work_folder
from spanlake.sources import manifests
from spanlake.sources.parquet import list_children
from spanlake.sources.tables import SourceTables

TABLES = ["bronze_master", "bronze_detail", "silver_master", "silver_detail", "quarantine", "spine", "report"]
# What each bucket of periods adds to the monthly report.
SUMMARIES = {"month_sums": bucket_month_sums, "unit_spans": bucket_unit_spans}
BUCKET = "_bucket"
# Every refresh writes whole tables anew, so their size counts more than the time to pack them.
COMPRESSION = "zstd"
# Merges add small files to the buckets. Beyond so many a bucket, a merge deals all rows anew.
FILES_PER_BUCKET = 1000
# A task writes up to so many buckets side by side; only rows of further ones are sorted first.
OPEN_BUCKETS = 32
SETTINGS = RunSettings()

Listener = Callable[[str], None]


class StoredLake:
    """The lake below ``root``. Choose ``buckets`` so that one holds what a task can write, about a GB.

    ``on_write`` hears the name of every table that a refresh has written; if it raises, the refresh
    ends there.
    """

    def __init__(self, spark: SparkSession, root: str, *, buckets: int = 64, settings: RunSettings = SETTINGS,
                 on_write: Listener | None = None) -> None:
        self.spark, self.root, self.settings = spark, root, settings
        self.on_write = on_write or (lambda table: None)
        self.state = manifests.published(spark, root) or {"buckets": buckets, "hash": "hash", "tables": {}}
        self.buckets = self.state["buckets"]

    # Reading -----------------------------------------------------------------------------

    def stored(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """A published table with its internal columns; ``buckets`` limits it to these."""
        table = self.state["tables"][name]
        keys = table["parts"] if buckets is None else [str(b) for b in buckets if str(b) in table["parts"]]
        schema = StructType.fromJson(json.loads(table["schema"]))
        paths = [table["parts"][k] for k in keys]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, name: str) -> DataFrame:
        """A published table as its readers see it."""
        df = self.stored(name)
        if name == "silver_detail":
            df = df.drop(*V.RAW_COLUMNS, *V.FLAG_COLUMNS, "_quarantine_reason")
        return df.drop(DIGEST, V.PARENTS)

    # Writing -----------------------------------------------------------------------------

    def write(self, folder: str, name: str, df: DataFrame, bucket: Column | None = None) -> dict:
        """Writes ``df`` below a new folder: its schema, and the path of each bucket or of the whole."""
        path = join_path(folder, name)
        if bucket is None:
            df.write.parquet(path, compression=COMPRESSION)
            parts = {folder: path}
        else:
            df.withColumn(BUCKET, bucket).write.partitionBy(BUCKET).parquet(path, compression=COMPRESSION)
            parts = {b.partition("=")[2]: join_path(path, b) for b in list_children(self.spark, path) if b.startswith(BUCKET)}
        return {"schema": df.drop(BUCKET).schema.json(), "parts": parts}

    def bucket_of(self, column: str | Column) -> Column:
        # Lakes stored without the name of their hash have buckets by xxhash64.
        hashed = {"hash": F.hash, "xxhash64": F.xxhash64}[self.state.get("hash", "xxhash64")]
        return F.pmod(hashed(column), F.lit(self.buckets)).cast("int")

    def period_bucket(self) -> Column:
        """By version id; periods without one never meet a version and spread by their own id."""
        return self.bucket_of(F.coalesce(S.PARENT_ID, S.ID))

    def write_periods(self, folder: str, classified: DataFrame, tables: dict) -> None:
        """Writes classified periods once, split into both tables; replaces the buckets written."""
        path = join_path(folder, "periods")
        rows = classified.withColumn(BUCKET, self.period_bucket())
        side = F.when(F.col("_quarantine_reason").isNull(), S.SILVER).otherwise(S.QUARANTINE)
        with session_setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_BUCKETS):
            rows.withColumns({"layer": side, "_side": side}).write.partitionBy("_side", BUCKET).parquet(
                path, compression=COMPRESSION)
        schema = classified.withColumn("layer", side).schema.json()
        written = {name: {b.partition("=")[2]: join_path(path, f"_side={label}", b)
                          for b in list_children(self.spark, join_path(path, f"_side={label}")) if b.startswith(BUCKET)}
                   for name, label in (("silver_detail", S.SILVER), ("quarantine", S.QUARANTINE))}
        replaced = set().union(*written.values())
        for name, parts in written.items():
            kept = {b: p for b, p in tables.get(name, {"parts": {}})["parts"].items() if b not in replaced}
            tables[name] = {"schema": schema, "parts": kept | parts}
            self.on_write(name)
        for name in SUMMARIES:
            if name in tables:
                kept = {b: p for b, p in tables[name]["parts"].items() if b not in replaced}
                tables[name] = {**tables[name], "parts": kept}

    def write_summaries(self, folder: str, silver: DataFrame, tables: dict) -> None:
        """Sums up the buckets of these Silver periods, which have no summary yet."""
        silver = silver.withColumn(BUCKET, self.period_bucket())
        rows = V.silver_with_parents(silver, silver.columns, {S.ENTITY_KEY: S.ENTITY_KEY})
        coverage = coverage_frame(rows, extra=[BUCKET])
        for name, summary in SUMMARIES.items():
            part = self.write(folder, name, summary(coverage, BUCKET).hint("rebalance", F.col(BUCKET)), F.col(BUCKET))
            tables[name] = {**part, "parts": tables.get(name, part)["parts"] | part["parts"]}

    def new_folder(self) -> str:
        return join_path(self.root, "runs", uuid.uuid4().hex)

    def finish(self, folder: str, tables: dict, report: bool, batch: tuple[str, int] | None = None) -> None:
        """Writes spine and report, audits what is new in the lake and publishes it."""
        new = StoredLake.__new__(StoredLake)
        new.spark, new.buckets = self.spark, self.buckets
        batches = self.state.get("batches", {}) | dict([batch] if batch else [])
        new.state = self.state | {"tables": tables, "batches": batches}
        before = self.state["tables"].get("silver_detail", {"parts": None})["parts"]
        if report and ("report" not in tables or tables["silver_detail"]["parts"] != before):
            summed = tables.get("month_sums", {"parts": {}})["parts"]
            silver = new.stored("silver_detail", [b for b in tables["silver_detail"]["parts"] if b not in summed])
            self.write_summaries(folder, silver, tables)
            rows = report_from_buckets(new.stored("month_sums"), new.stored("unit_spans"))
            tables["report"] = self.write(folder, "report", rows.coalesce(1))
            self.on_write("report")
            spine = month_spine(new.stored("report"), S.REPORT_MONTH, S.REPORT_MONTH)
            tables["spine"] = self.write(folder, "spine", spine.coalesce(1))
            self.on_write("spine")
            audits.require_clean(audits.lake_checks(silver, new.stored("silver_master"), new.stored("report")).collect())
        manifests.publish(self.spark, self.root, new.state)
        self.state = new.state

    def rebuild(self, versions: DataFrame, periods: DataFrame, *, report: bool = True) -> None:
        """Replaces the lake by one made from these rows alone.

        ``report=False`` leaves spine and report to a later refresh.
        """
        folder, tables, rows = self.new_folder(), {}, []
        for name, df in (("bronze_master", versions), ("bronze_detail", periods)):
            tables[name] = self.write(folder, name, df)
            # Later steps read the stored rows, so that ``df`` is computed once.
            rows.append(self.spark.read.schema(df.schema).parquet(*tables[name]["parts"].values()))
            self.on_write(name)
        versions, periods = rows
        current = V.relabel_layer(V.latest_per_key(versions), S.SILVER)
        tables["silver_master"] = self.write(folder, "silver_master", current, self.bucket_of(S.ENTITY_KEY))
        self.on_write("silver_master")
        stored = self.spark.read.schema(current.schema).parquet(*tables["silver_master"]["parts"].values()) \
            if tables["silver_master"]["parts"] else current
        may_match = None
        if periods.schema[S.PARENT_ID].dataType == stored.schema[S.ID].dataType:  # Equal ids of other types hash differently.
            may_match = "_may_match"
            periods = with_possible(periods, S.PARENT_ID, stored, S.ID, may_match)
        classified = V.classify_children(
            periods, stored, self.settings.reporting_year, carry=[S.ENTITY_KEY], may_match=may_match)
        self.write_periods(folder, classified, tables)
        self.finish(folder, tables, report)

    def merge(self, versions: DataFrame | None = None, periods: DataFrame | None = None, *, extract: str | None = None,
              batch: tuple[str, int] | None = None) -> None:
        """Brings later rows into the stored lake, which then equals one rebuilt from all rows.

        Rows that repeat a stored input row are ignored. Persons with new versions are ranked against
        their stored current version only, and only periods whose current versions changed are judged
        anew.

        An extract that arrives in several merges gives its name as ``extract``: repeated rows within
        it then stay, as they do in one merge. ``batch`` names a stream and the number of its batch; a
        batch merged before, which a restarted stream sends again, changes nothing.
        """
        if batch and self.state.get("batches", {}).get(batch[0], -1) >= batch[1]:
            return
        folder, tables = self.new_folder(), dict(self.state["tables"])
        own = f"extract={extract}/" if extract else ""
        fresh = {}
        for name, df in (("bronze_master", versions), ("bronze_detail", periods)):
            none, parts = self.stored(name, []), tables[name]["parts"]
            columns = [c for c in none.columns if c != DIGEST]
            if df is None:
                fresh[name] = none.select(*columns)
                continue
            known = self.stored(name, [k for k in parts if not own or not k.startswith(own)]).select(*columns)
            part = self.write(folder, name, unknown_rows(with_digest(df.select(*columns)), with_digest(known)).select(*columns))
            fresh[name] = self.spark.read.schema(none.select(*columns).schema).parquet(*part["parts"].values())
            tables[name] = {"schema": part["schema"], "parts": parts | {own + k: path for k, path in part["parts"].items()}}
            self.on_write(name)

        key = self.bucket_of(S.ENTITY_KEY)
        touched = [r[0] for r in fresh["bronze_master"].select(key).distinct().collect()]
        before = self.stored("silver_master", touched)
        after = V.latest_per_key(before.drop("layer").unionByName(fresh["bronze_master"]))
        part = self.write(folder, "silver_master", V.relabel_layer(after, S.SILVER).select(*before.columns), key)
        tables["silver_master"] = {"schema": part["schema"], "parts": tables["silver_master"]["parts"] | part["parts"]}
        self.on_write("silver_master")

        def link_columns(parts: Iterable[str]) -> DataFrame:
            paths = list(parts)
            rows = self.spark.read.schema(before.schema).parquet(*paths) if paths else before.limit(0)
            return rows.select(S.ID, S.OWNER, S.ENTITY_KEY)

        # Version ids whose current versions are not the same as before, and those of new periods.
        both = before.select(S.ID, S.OWNER, S.ENTITY_KEY).withColumn("_n", F.lit(1)).unionByName(
            link_columns(part["parts"].values()).withColumn("_n", F.lit(-1)))
        changed = both.groupBy(S.ID, S.OWNER, S.ENTITY_KEY).agg(F.sum("_n").alias("_n")).where("_n != 0").select(S.ID)
        parents = fresh["bronze_detail"].where(F.col(S.PARENT_ID).isNotNull()).select(F.col(S.PARENT_ID).alias(S.ID))
        ids_path = join_path(folder, "changed_ids")
        ids = changed.withColumn("_changed", F.lit(True)).unionByName(parents.withColumn("_changed", F.lit(False))).groupBy(
            S.ID).agg(F.bool_or("_changed").alias("_changed"))
        ids.write.parquet(ids_path)
        ids = self.spark.read.schema(ids.schema).parquet(ids_path)
        touched = [r[0] for r in ids.select(self.bucket_of(S.ID).alias("b")).unionByName(
            fresh["bronze_detail"].select(self.period_bucket().alias("b"))).distinct().collect()]

        masters = link_columns(tables["silver_master"]["parts"].values()).join(ids, S.ID, "left_semi")
        links = ids.select(F.col(S.ID).alias("_id")).join(
            V.gathered_parents(masters, carry=[S.ENTITY_KEY]).withColumnRenamed(V.PARENTS, "_now"), F.col("_id") == F.col("_cur_id"), "left")
        rows = self.stored("silver_detail", touched).unionByName(self.stored("quarantine", touched)).drop("layer")
        has_parent = F.col(S.PARENT_ID).isNotNull()
        if len(rows.inputFiles()) > FILES_PER_BUCKET * len(touched):
            rows = rows.withColumn("_relink", has_parent)
        else:
            rows = with_possible(rows, S.PARENT_ID, ids.where("_changed"), S.ID, "_relink")
        new = V.with_clean_values(fresh["bronze_detail"], self.settings.reporting_year).withColumn("_relink", has_parent)
        rows = rows.unionByName(new, allowMissingColumns=True)
        linked = rows.where("_relink").join(links, F.col(S.PARENT_ID) == F.col("_id"), "left")
        linked = linked.withColumn(V.PARENTS, F.when(F.col("_id").isNotNull(), F.col("_now")).otherwise(F.col(V.PARENTS)))
        rows = linked.select(*rows.columns).unionByName(rows.where("NOT _relink")).drop("_relink")
        reason = V.rejection_reason(F.col(V.PARENTS).isNotNull(), V.owned_by_parent())
        self.write_periods(folder, rows.withColumn("_quarantine_reason", reason), tables)
        self.finish(folder, tables, report=True, batch=batch)


def table_sizes(lake: StoredLake) -> DataFrame:
    """Per table that readers find: ``rows``, and the sum of their ids (NULL for spine and report)."""
    parts = []
    for name in TABLES:
        df = lake.read(name)
        total = F.sum(F.col(S.ID).cast("decimal(38,0)")) if S.ID in df.columns else F.lit(None)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), total.cast("decimal(38,0)").alias("id_sum")).select(
            F.lit(name).alias("table_name"), "rows", "id_sum"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs of (spark, source_dir) ------------------------------------------------------------


class Stopped(Exception):
    """A refresh that was told to stop."""


def refreshes_with_a_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """What readers find after a refresh, after a second one that stops halfway, and after its repeat.

    The second refresh takes the later extract in and stops once its Silver periods are written; the
    third does the same to the end.
    """
    t, root = SourceTables(spark, source_dir), work_folder(spark, "lake")

    def stop(table: str) -> None:
        if table == "silver_detail":
            raise Stopped(table)

    found = []
    StoredLake(spark, root, buckets=8).rebuild(t.versions, t.periods)
    found.append(table_sizes(StoredLake(spark, root)))
    versions, periods = union_extracts(t.versions, t.versions_next), union_extracts(t.periods, t.periods_next)
    try:
        StoredLake(spark, root, on_write=stop).rebuild(versions, periods)
    except Stopped:
        found.append(table_sizes(StoredLake(spark, root)))
    StoredLake(spark, root).rebuild(versions, periods)
    found.append(table_sizes(StoredLake(spark, root)))
    parts = [df.select(F.lit(n).alias("refresh"), *df.columns) for n, df in enumerate(found, 1)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def lake_before_and_after(spark: SparkSession, source_dir: str, *, report: bool = True) -> tuple[StoredLake, StoredLake]:
    """The lake of the first extract, and the same lake with the later extract merged into it."""
    t, root = SourceTables(spark, source_dir), work_folder(spark, "incremental")
    before = StoredLake(spark, root, buckets=8)
    before.rebuild(t.versions, t.periods, report=report)
    after = StoredLake(spark, root)
    after.merge(t.versions_next, t.periods_next)
    return before, after


def merged_current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current versions of a stored lake after the later extract was merged into it, report included."""
    return lake_before_and_after(spark, source_dir, report=False)[1].read("silver_master").drop("layer")
