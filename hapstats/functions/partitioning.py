"""Partition counts that follow the size of the input, so that one task's memory does not grow with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Input bytes per partition: about 200,000 sample rows of a Parquet file.
PARTITION_BYTES = 4 << 20
#: From here on Spark does not know the size; it then gives a number beyond all real sizes.
UNKNOWN_BYTES = 1 << 60
#: Up to this size rows are a small delivery, whose hashes fit in every task.
DELIVERY_BYTES = 16 << 20
#: Column by which :func:`gathered` shuffles.
SLOT = "_slot"


def input_bytes(source: DataFrame) -> int | None:
    """Size of ``source`` as Spark estimates it before it runs; None if unknown, as for a stream's batch."""
    size = int(str(source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < UNKNOWN_BYTES else None


def is_delivery(rows: DataFrame) -> bool:
    """Whether ``rows`` are known to be few, beside a table that they are added to."""
    size = input_bytes(rows)
    return size is not None and size <= DELIVERY_BYTES


def partitioned_by_size(rows: DataFrame, keys, source: DataFrame) -> DataFrame:
    """``rows`` partitioned by ``keys``, in as many partitions as the size of ``source`` asks for.

    Later groupings whose keys include ``keys`` need no further shuffle.
    """
    size = input_bytes(source)
    if size is None:
        return rows.repartition(*keys)
    least = source.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(least, -(-size // PARTITION_BYTES)), *keys)


def gathered(rows: DataFrame, part: Column, parts: int, keys) -> DataFrame:
    """``rows`` shuffled by a column ``SLOT``, which rows equal in ``part`` and ``keys`` share.

    ``parts`` is the number of values of ``part``.  Groupings by ``SLOT`` and ``keys`` need no
    further shuffle, and neither does a write by ``part``: it gets one file per slot, which is
    one per part as long as these are small enough for a task.
    """
    size = input_bytes(rows)
    wanted = 1 if size is None else -(-size // PARTITION_BYTES)
    shares = -(-wanted // parts)
    slot = part if shares == 1 else F.xxhash64(part, F.pmod(F.xxhash64(*keys), F.lit(shares)))
    placed = rows.withColumn(SLOT, slot)
    if size is None or size <= DELIVERY_BYTES:
        return placed.repartition(SLOT)
    # Parts differ in size: several tasks per core even that out.
    return placed.repartition(max(4 * rows.sparkSession.sparkContext.defaultParallelism, wanted), SLOT)
