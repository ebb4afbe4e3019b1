"""Restart-safe table layouts on plain Parquet folders, without deleting anything.

* :class:`PartitionedTable` — partitions (months, quarters, years) that take new
  rows batch by batch or are recomputed.  An append keeps only rows not yet
  present, so a replayed batch adds nothing.
* :func:`publish_run` / :func:`read_published` — a set of tables written under
  one run folder and committed together by a marker; readers see whole runs.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hapstats.functions.partitioning import SLOT, gathered, is_delivery
from hapstats.sources import storage


PART = "part"
#: Marks rows that the table holds already while an append is worked out.
STORED = "_stored"


class PartitionedTable:
    """A table in partitions that grow by appends or are replaced as a whole.

    ``part`` computes a row's partition number.  Every write is one new folder;
    a small state file then names the folders that each partition consists of.
    The newest state file is the table, so readers see whole writes only, and a
    write that was stopped midway is never seen.  After ``compact_every`` appends to
    a partition, the next one rewrites that partition alone.

    ``totals`` turns rows into additive totals, which every write stores beside its
    rows.  A row is in one folder only, so the totals of all folders add up to those of
    the table, and they become visible with the rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema, part: Column, compact_every: int = 8,
                 totals: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.part = part
        self.compact_every = compact_every
        self.totals = totals
        self._number = -1
        self._folders: dict[int, list[str]] = {}

    def _state_file(self, number: int) -> str:
        return f"{self.root}/_state/{number:08d}.json"

    def folders(self) -> dict[int, list[str]]:
        """Folders of each partition, from the newest state file."""
        number = self._number
        if number < 0:
            names = storage.list_names(self.spark, f"{self.root}/_state", dirs=False)
            number = max((int(n.split(".")[0]) for n in names if n.endswith(".json")), default=0)
        while storage.exists(self.spark, self._state_file(number + 1)):
            number += 1
        if number != self._number:
            text = storage.read_text(self.spark, self._state_file(number)) if number else "{}"
            self._folders = {int(k): v for k, v in json.loads(text).items()}
            self._number = number
        return self._folders

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Partitions that the rows fall in."""
        return sorted(r[0] for r in rows.select(self.part).distinct().collect())

    def _stored(self, root: str, schema, parts) -> DataFrame:
        folders = self.folders()
        wanted = folders if parts is None else [p for p in parts if p in folders]
        paths = [f"{root}/{f}/{PART}={p}" for p in sorted(wanted) for f in folders[p]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, parts=None) -> DataFrame:
        """All rows, or those of the given partitions."""
        return self._stored(self.root, self.schema, parts)

    @cached_property
    def _totals_schema(self) -> StructType:
        return self.totals(self.spark.createDataFrame([], self.schema)).schema

    def read_totals(self, parts=None) -> DataFrame:
        """The totals of every write, all or those of the given partitions; equal keys are still to be added up."""
        return self._stored(f"{self.root}/_totals", self._totals_schema, parts)

    def _write(self, rows: DataFrame, replaced, in_place: bool) -> None:
        folders = {p: f for p, f in self.folders().items() if p not in replaced}
        name = f"write-{self._number + 1:08d}-{uuid.uuid4().hex[:8]}"
        parted = rows.withColumn(PART, self.part)
        # One partition's rows have to meet in few tasks, so that few files are written.
        (parted if in_place else parted.hint("rebalance", PART)).write.partitionBy(PART).parquet(f"{self.root}/{name}")
        written = [int(n.split("=")[1]) for n in storage.list_names(self.spark, f"{self.root}/{name}", dirs=True) if n.startswith(f"{PART}=")]
        for p in written:
            folders[p] = [*folders.get(p, []), name]
        if self.totals and written:
            stored = self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{name}/{PART}={p}" for p in written])
            self.totals(stored).withColumn(PART, self.part).write.partitionBy(PART).parquet(f"{self.root}/_totals/{name}")
        storage.write_text(self.spark, self._state_file(self._number + 1), json.dumps(folders))
        self._folders, self._number = folders, self._number + 1

    def _possible_repeats(self, rows: DataFrame, parts, full) -> DataFrame:
        """Stored rows that ``rows`` may repeat, and all those of the partitions in ``full``.

        A small delivery repeats few stored rows.  Hashes pick these out where they are
        read, so that the others are neither shuffled nor grouped.
        """
        if not is_delivery(rows):
            return self.read(parts)
        row_hash = F.xxhash64(*rows.columns)
        delivered = F.broadcast(rows.select(row_hash.alias("_hash")))
        alike = self.read([p for p in parts if p not in full]).withColumn("_hash", row_hash).join(delivered, "_hash", "left_semi").drop("_hash")
        return alike.unionByName(self.read(full)) if full else alike

    def append(self, rows: DataFrame, parts=None) -> list[int]:
        """Store the rows that the table lacks; return the partitions of all given rows.

        ``parts`` are those partitions or more, when the caller knows them.
        """
        parts = self.parts_of(rows) if parts is None else parts
        if parts:
            folders = self.folders()
            full = [p for p in parts if len(folders.get(p, [])) >= self.compact_every]
            # One shuffle and grouping drops repeats within the rows and those already stored.
            known = rows.withColumn(STORED, F.lit(False))
            if any(p in folders for p in parts):
                known = known.unionByName(self._possible_repeats(rows, parts, full).withColumn(STORED, F.lit(True)))
            merged = gathered(known, self.part, len(parts), rows.columns).groupBy(SLOT, *rows.columns).agg(F.max(STORED).alias(STORED))
            kept = ~F.col(STORED) | self.part.isin(full) if full else ~F.col(STORED)
            self._write(merged.where(kept).drop(STORED, SLOT), full, in_place=True)
        return parts

    def replace(self, rows: DataFrame, parts, in_place: bool = False) -> None:
        """Let the given partitions hold exactly ``rows``; a partition without rows becomes empty.

        ``in_place`` writes the rows where they are: each partition's should lie in few tasks.
        """
        self._write(rows, set(parts), in_place)


def new_run_id() -> str:
    """Sortable, unique run identifier (UTC time plus a random suffix)."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def publish_run(spark: SparkSession, root: str, tables: dict, run_id: str | None = None,
                partition_by: dict | None = None, on_written=None) -> dict[str, int]:
    """Write each table under ``root/runs/<run_id>/<name>`` and commit the run.

    ``tables`` maps names to DataFrames or to zero-argument callables returning
    one (called after the previous tables are written, so later tables can read
    earlier ones back); ``on_written(name, df)`` receives each table as read back
    from storage.  The run becomes visible only when all tables are written; a
    failed run leaves no marker and readers keep the previous run.
    """
    run_id = run_id or new_run_id()
    base = f"{root.rstrip('/')}/runs/{run_id}"
    counts, schemas = {}, {}
    for name, df in tables.items():
        frame = df() if callable(df) else df
        cols = (partition_by or {}).get(name, [])
        clustered = frame.hint("rebalance", *cols) if cols else frame
        clustered.write.mode("errorifexists").partitionBy(*cols).parquet(f"{base}/{name}")
        stored = spark.read.schema(frame.schema).parquet(f"{base}/{name}").select(*frame.columns)
        counts[name], schemas[name] = stored.count(), frame.schema.json()
        if on_written is not None:
            on_written(name, stored)
    storage.write_text(spark, f"{base}/_COMMITTED", json.dumps({"tables": counts, "schemas": schemas, "committed": time.time_ns()}))
    return counts


class PublishedRun:
    """The run under ``root`` that was committed last, whatever its name."""

    def __init__(self, spark: SparkSession, root: str):
        markers = storage.glob(spark, f"{root.rstrip('/')}/runs/*/_COMMITTED")
        runs = [(json.loads(storage.read_text(spark, m)), m.rsplit("/", 1)[0]) for m in markers]
        if not runs:
            raise FileNotFoundError(f"no committed run under {root}")
        self.spark = spark
        self.marker, self.folder = max(runs, key=lambda r: (r[0]["committed"], r[1]))

    def read(self, name: str) -> DataFrame:
        """A table of the run; it may be empty."""
        schema = StructType.fromJson(json.loads(self.marker["schemas"][name]))
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}").select(*schema.names)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the latest committed run under ``root``."""
    return PublishedRun(spark, root).read(name)
