"""Judges web captures by the block and allow lists that were in force when they were fetched.

Dated list entries become periods: an entry holds from its day until the next entry for the same
key. A key is a host or a parent domain of it. The keys of every distinct host are looked up once,
so a host with a large share of all captures costs no more than any other; each capture then takes
the period of its own time, that of the longest key first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def periods(entries: DataFrame) -> DataFrame:
    """``entries`` (key, action, since) as key, action, since, until; the last one has no end.

    Entries of one key and time: the alphabetically last action holds. Entries without a key or a
    time are ignored; the action ``remove`` ends a period and starts none.
    """
    known = (entries.where("key is not null and since is not null").groupBy(F.lower("key").alias("key"), "since")
             .agg(F.max("action").alias("action")))
    until = F.lead("since").over(Window.partitionBy("key").orderBy("since"))
    return known.withColumn("until", until).where("action is not null and action <> 'remove'")


def host(url: Column) -> Column:
    """The host of a URL in lower case, or NULL."""
    return F.lower(F.nullif(F.regexp_extract(url, HOST, 1), F.lit("")))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched) with ``action`` and ``matched_key`` of the entry in force, if any.

    Columns of these names are replaced. A capture without a host or a time matches nothing.
    """
    captures = captures.drop("action", "matched_key").withColumn("_host", host(F.col("url")))
    parts = F.split("_host", r"\.")
    keys = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat_ws(".", F.slice(parts, i, F.size(parts))))
    hosts = captures.where("_host is not null").select("_host").distinct()
    listed = (hosts.select("_host", F.explode(keys).alias("key")).join(periods(entries), "key")
              .groupBy("_host").agg(F.collect_list(F.struct(
                  (-F.length("key")).alias("order"), "key", "action", "since", "until")).alias("_periods")))
    active = F.array_sort(F.filter("_periods", lambda p: (p["since"] <= F.col("fetched")) & (
        p["until"].isNull() | (F.col("fetched") < p["until"]))))
    return (captures.join(listed, "_host", "left").withColumn("_one", F.get(active, F.lit(0)))
            .withColumns({"action": F.col("_one.action"), "matched_key": F.col("_one.key")}).drop("_host", "_periods", "_one"))
