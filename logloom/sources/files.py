"""Distributed listing of a folder tree.

Spark's own file index hides names that start with '_' or '.', but a
listing must show marker and hidden files too. The driver lists only the
top level; each sub-folder is then listed recursively by a Spark task, so
deep trees with millions of files are walked in parallel.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from logloom.session import hadoop_path

LISTING_SCHEMA = "path STRING, name STRING, folder STRING, size BIGINT"

# Folders whose names start with this prefix hold uncommitted writes.
STAGING_PREFIX = ".hive-staging"


def _location(root: str) -> str:
    """``root`` with its scheme: without one, it is on Spark's default file system."""
    path, files = hadoop_path(root)
    return re.sub("^file:/+", "file:///", files.makeQualified(path).toString())


def _fs(location: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(location)


def _skipped(rel_parts: list[str]) -> bool:
    return any(p.startswith(STAGING_PREFIX) for p in rel_parts)


def _rows(infos, base: str, prefix: str) -> list[dict]:
    from pyarrow import fs

    out = []
    for info in infos:
        if info.type != fs.FileType.File:
            continue
        rel = posixpath.relpath(info.path, base)
        if _skipped(rel.split("/")[:-1]):
            continue
        full = prefix + info.path
        out.append({"path": full, "name": posixpath.basename(full), "folder": posixpath.dirname(full), "size": info.size})
    return out


def file_tree(spark: SparkSession, root: str, slices: int | None = None) -> DataFrame:
    """Every regular file under ``root`` with its path, name, parent folder
    and size, skipping anything inside '.hive-staging*' folders."""
    from pyarrow import fs

    location = _location(root)
    filesystem, base = _fs(location)
    base = base.rstrip("/")
    prefix = root[: len(root) - len(root.lstrip("/").split("://", 1)[-1])] if "://" in root else ""
    top = filesystem.get_file_info(fs.FileSelector(base, recursive=False))
    files = _rows(top, base, prefix)
    folders = [i.path for i in top if i.type == fs.FileType.Directory and not _skipped([posixpath.basename(i.path)])]
    listed = spark.createDataFrame(pd.DataFrame(files, columns=["path", "name", "folder", "size"]), LISTING_SCHEMA)
    if not folders:
        return listed

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task_fs, _ = _fs(location)
        for pdf in batches:
            rows: list[dict] = []
            for folder in pdf["folder"]:
                infos = task_fs.get_file_info(fs.FileSelector(folder, recursive=True))
                rows.extend(_rows(infos, base, prefix))
            yield pd.DataFrame(rows, columns=["path", "name", "folder", "size"])

    parts = spark.createDataFrame(pd.DataFrame({"folder": folders}), "folder STRING")
    parts = parts.repartition(slices or min(len(folders), spark.sparkContext.defaultParallelism))
    return listed.unionByName(parts.mapInPandas(walk, LISTING_SCHEMA))
