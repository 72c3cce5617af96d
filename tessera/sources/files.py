"""File checks through the Hadoop FileSystem of the session, so any scheme Spark reads works."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def split_paths(paths: str | Iterable[str]) -> list[str]:
    """Accept a list of paths, which may hold spaces, or whitespace-separated text."""
    if isinstance(paths, str):
        items = paths.split()
    else:
        items = [str(p) for p in paths]
    if not items:
        raise ValueError("no input paths given")
    return items


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def path_size(spark: SparkSession, path: str) -> int | None:
    """Total bytes under ``path`` (a file or a folder), or None if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    return int(fs.getContentSummary(hpath).getLength())


def require_nonempty_files(spark: SparkSession, paths: str | Iterable[str]) -> list[str]:
    """Fail, naming the path, if any input is missing or holds zero bytes."""
    items = split_paths(paths)
    for p in items:
        size = path_size(spark, p)
        if size is None:
            raise FileNotFoundError(f"input file {p} not found")
        if size == 0:
            raise ValueError(f"input file {p} is empty")
    return items


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).isDirectory()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomic rename on file systems that support it (HDFS, local)."""
    fs, s = _fs_and_path(spark, src)
    d = spark._jvm.org.apache.hadoop.fs.Path(dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def below(path: Column, folder: str) -> Column:
    """A file's path relative to ``folder``; other paths stay as they are."""
    start = re.sub("^[A-Za-z][A-Za-z0-9+.-]*:/+", "/", folder).rstrip("/") + "/"
    at = F.instr(path, start)
    return F.when(at > 0, F.substring(path, at + len(start), F.length(path))).otherwise(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging output that is not published)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
