"""File-system operations on the cluster's storage (HDFS, object stores, local).

Uses the Hadoop FileSystem of the Spark session, so the same code lists and
marks folders on any storage Spark itself reads and writes.  Nothing here
deletes: jobs only add files and folders.
"""

from __future__ import annotations

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

#: One entry of a folder as the file system prints it; asking for each value takes a call per value.
ENTRY = re.compile(r"path=([^\n]*?); isDirectory=(true|false);(?: length=(\d+);)?.*? modification_time=(\d+)", re.DOTALL)


@lru_cache(maxsize=1)
def _hadoop(context: SparkContext):
    """The path class and settings of a Spark context; looking up a class by name takes a call per package."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _fs(spark: SparkSession, path: str):
    path_class, settings = _hadoop(spark.sparkContext)
    p = path_class(path)
    return p.getFileSystem(settings), p


def local_path(spark: SparkSession, path: str) -> str | None:
    """The path on this machine's disk, if it lies there: Python then needs no calls into the JVM for every file."""
    fs, p = _fs(spark, path)
    uri = p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _entries(spark: SparkSession, path: str) -> list[tuple[str, bool, int, int]]:
    """Name, whether it is a folder, length and modification time of each entry of a folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    if local := local_path(spark, path):
        # The JVM starts a process per local file to learn its owner before it prints it.
        with os.scandir(local) as found:
            return [(e.name, e.is_dir(), e.stat().st_size, e.stat().st_mtime_ns // 1_000_000) for e in found if not e.name.endswith(".crc")]
    printed = spark.sparkContext._jvm.scala.runtime.ScalaRunTime.stringOf(fs.listStatus(p))
    return [(name.rsplit("/", 1)[-1], folder == "true", int(length or 0), int(changed))
            for name, folder, length, changed in ENTRY.findall(printed)]


def list_names(spark: SparkSession, path: str, dirs: bool | None = None) -> list[str]:
    """Names of the entries of a folder (only folders / only files when ``dirs`` is set)."""
    return sorted(name for name, folder, _, _ in _entries(spark, path) if dirs is None or folder == dirs)


def file_versions(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Length and modification time of each file in a folder, by name."""
    return {name: [length, changed] for name, folder, length, changed in _entries(spark, path) if not folder}


def _first_line(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def first_lines(spark: SparkSession, paths: list[str]) -> list[str]:
    """First line of each text file; empty if the file is."""
    local = {folder: local_path(spark, folder) for folder in {p.rpartition("/")[0] for p in paths}}

    def read(path: str) -> str:
        folder, _, name = path.rpartition("/")
        if local[folder] is None:
            return _first_line(spark, path) or ""
        with open(f"{local[folder]}/{name}", encoding="utf-8", errors="replace") as file:
            return file.readline().removesuffix("\n")

    with ThreadPoolExecutor(8) as pool:
        return list(pool.map(read, paths))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (markers, manifests); fails if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, _fs(spark, dst)[1]))


def touch(spark: SparkSession, path: str) -> None:
    """Set a file's modification time to now."""
    fs, p = _fs(spark, path)
    fs.setTimes(p, int(time.time() * 1000), -1)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """A Spark write into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths matching a glob pattern, in one listing call."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(st.getPath().toString() for st in (found or []))
