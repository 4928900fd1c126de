"""Publishing several tables at once through one small file.

A manifest names the folders of every table of a lake. Tables are written to new folders first;
readers follow the newest manifest, so all tables switch together when it appears, and a writer
that stops earlier leaves them as they were.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from spanlake.session import join_path
from spanlake.sources.parquet import _fs_path, list_children, read_marker, write_marker


def published(spark: SparkSession, root: str) -> dict | None:
    """What the newest manifest below ``root`` says, or None if there is none."""
    names = [n for n in list_children(spark, join_path(root, "manifests")) if n.endswith(".json")]
    return json.loads(read_marker(spark, join_path(root, "manifests", names[-1]))) if names else None


def publish(spark: SparkSession, root: str, content: dict) -> None:
    """Makes ``content`` the newest manifest. It is written aside and renamed, so nobody reads half of it.

    Fails if another writer has published since this one counted the manifests.
    """
    names = [n for n in list_children(spark, join_path(root, "manifests")) if n.endswith(".json")]
    number = int(names[-1].removesuffix(".json")) + 1 if names else 0
    path = join_path(root, "manifests", f"{number:012d}.json")
    write_marker(spark, f"{path}.new", json.dumps(content))
    fs, new = _fs_path(spark, f"{path}.new")
    if fs.exists(_fs_path(spark, path)[1]) or not fs.rename(new, _fs_path(spark, path)[1]):
        raise RuntimeError(f"another refresh has published {path}")
