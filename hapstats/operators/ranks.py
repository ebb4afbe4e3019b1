"""Exact quantiles and row positions where a group, or the table, is too large for one task.

Spark's exact percentile holds a group's distinct values in one task, and a row number over
a whole table sorts it in one.  Both results follow from counts, which all tasks share.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hapstats.functions.materialize import reuse

#: Ranges that a pass cuts each open range into.
RANGES = 4096
#: A range with at most this many rows is sorted as it is.
SORTED_ROWS = 10_000
#: Exponents of doubles are above the negative of this, so that scaled values keep their sign.
SMALLEST_EXPONENT = 1100


def _by_magnitude(v: Column) -> Column:
    """Rises with the value, and at an even pace from the smallest numbers to the greatest."""
    return F.when(v == 0, 0.0).otherwise(F.signum(v) * (F.log2(F.abs(v)) + SMALLEST_EXPONENT))


def values_at_ranks(rows: DataFrame, ranks: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The value at given ranks (from 0) of every group, one row per group and rank.

    ``ranks`` has the keys and an array ``ranks``.  A pass cuts a group's range of values
    into many and counts the rows in each; only ranges that hold a wanted rank stay open.
    Ranges over several magnitudes are cut by magnitude and others evenly, so that about
    six passes settle any values.
    Keys and values must not be null.
    """
    group = list(keys)
    wide = _by_magnitude(F.col("high")) - _by_magnitude(F.col("low")) > 2
    scaled = [F.when(wide, _by_magnitude(F.col(c))).otherwise(F.col(c)) for c in ("value", "low", "high")]
    numbers = F.transform("ranks", lambda r: F.struct(r.alias("rank"), r.alias("within")))
    spread = rows.groupBy(*group).agg(F.min(value).alias("low"), F.max(value).alias("high"))
    ranges = ranks.withColumn("wanted", numbers).drop("ranks").join(spread, group)
    rows = rows.select(*group, F.col(value).alias("value"))
    settled = []
    while True:
        inside = rows.join(ranges.select(*group, "low", "high"), group).where("value BETWEEN low AND high")
        cut = F.coalesce(F.width_bucket(*scaled, F.lit(RANGES)), F.lit(0))
        counts = inside.groupBy(*group, "low", cut.alias("cut")).agg(
            F.count("*").alias("n"), F.min("value").alias("from"), F.max("value").alias("to"))
        before = Window.partitionBy(*group, "low").orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0).cast("long")))
        here = F.transform(
            F.filter("wanted", lambda r: (r["within"] >= F.col("before")) & (r["within"] < F.col("before") + F.col("n"))),
            lambda r: F.struct(r["rank"].alias("rank"), (r["within"] - F.col("before")).alias("within")))
        hit = reuse(counts.join(ranges.select(*group, "low", "wanted"), [*group, "low"]).withColumn("wanted", here)
                    .where(F.size("wanted") > 0).select(*group, F.col("from").alias("low"), F.col("to").alias("high"), "n", "wanted"))
        small = (F.col("n") <= SORTED_ROWS) | (F.col("low") == F.col("high"))
        settled.append(hit.where(small))
        ranges = hit.where(~small)
        if ranges.isEmpty():
            break
    done = reduce(DataFrame.unionByName, settled)
    one = done.where("low = high").select(*group, F.explode("wanted.rank").alias("rank"), F.col("low").alias("value"))
    few = done.where("low < high")
    held = (rows.join(few.select(*group, "low", "high"), group).where("value BETWEEN low AND high")
            .groupBy(*group, "low").agg(F.sort_array(F.collect_list("value")).alias("values")))
    picked = held.join(few, [*group, "low"]).select(*group, "values", F.explode("wanted").alias("w"))
    return one.unionByName(picked.select(*group, F.col("w.rank").alias("rank"), F.get("values", F.col("w.within").cast("int")).alias("value")))


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Number of values and exact quantiles per group, interpolated between the two nearest values.

    ``shares`` maps column names to shares from 0 to 1.  Null, infinite and undefined values
    and rows with a null key are left out.
    """
    finite = F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(F.col(value)) < float("inf"))
    known = reuse(rows.where(reduce(Column.__and__, [F.col(k).isNotNull() for k in keys], finite))
                  .select(*keys, F.col(value).cast("double").alias("value")))
    sizes = reuse(known.groupBy(*keys).agg(F.count("*").alias("n")))
    places = {name: share * (F.col("n") - 1) for name, share in shares.items()}
    ends = F.array_distinct(F.array(*[end(p) for p in places.values() for end in (F.floor, F.ceil)]))
    found = values_at_ranks(known, sizes.select(*keys, ends.alias("ranks")), keys, "value")
    by_rank = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))

    def quantile(place: Column) -> Column:
        low, high = F.element_at("at", F.floor(place)), F.element_at("at", F.ceil(place))
        return low + (high - low) * (place - F.floor(place))

    return sizes.join(by_rank, list(keys)).select(*keys, "n", *[quantile(p).alias(name) for name, p in places.items()])


def with_positions(rows: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """All rows with their position (from 1) in the given order.

    The rows are sorted in ranges, each by its own task; a row's position is its place in
    its range plus the rows of all ranges before.  Rows equal in ``order`` have any order.
    """
    placed = reuse(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumns({"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: as few as there are tasks.
    starts = placed.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0).cast("long")).alias("_before"))
    return placed.join(starts, "_range").select(*rows.columns, (F.col("_before") + F.col("_place") + 1).alias(name))
