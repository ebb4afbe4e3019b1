"""How many sites can be compared on a set of pollutants, for every set at once.

Each pollutant has one bit per site.  The sites that measured a whole set are the bitwise
AND of its pollutants' bits, so a set costs a few words of 64 sites, whatever the number of
samples behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hapstats.functions.materialize import reuse


def site_bits(measured: DataFrame) -> DataFrame:
    """One row per pollutant: ``bits``, an array of 64-bit words with one bit per site that measured it.

    ``measured`` has aqs_sitecode and parameter; rows may repeat.  Sites are numbered
    within 64 groups by hash, so no task sorts all of them; word w of group g holds the
    sites numbered w there.
    """
    pairs = measured.select("aqs_sitecode", "parameter").distinct()
    group = F.pmod(F.xxhash64("aqs_sitecode"), F.lit(64)).cast("int")
    sites = pairs.select("aqs_sitecode").distinct().withColumn("group", group).withColumn(
        "word", F.row_number().over(Window.partitionBy("group").orderBy("aqs_sitecode")) - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("group"))
    words = pairs.join(sites, "aqs_sitecode").groupBy("parameter", "word").agg(F.bit_or(bit).alias("bits"))
    by_word = words.groupBy("parameter").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("held"), F.max("word").alias("last"))
    none = F.lit(0).cast("long")
    return by_word.select("parameter", F.transform(F.sequence(F.lit(0), "last"), lambda w: F.coalesce(F.try_element_at("held", w), none)).alias("bits"))


def _both(a: Column, b: Column) -> Column:
    """Bitwise AND of two arrays of words; a word that one of them lacks is zero."""
    shared = F.least(F.size(a), F.size(b))
    return F.zip_with(F.slice(a, 1, shared), F.slice(b, 1, shared), lambda x, y: x.bitwiseAND(y))


def _sites(bits: Column) -> Column:
    return F.aggregate(bits, F.lit(0).cast("long"), lambda n, word: n + F.bit_count(word))


def comparable_sets(measured: DataFrame, largest: int = 5) -> DataFrame:
    """Sites that measured all of a set, for every set of up to ``largest`` pollutants that any site measured in full.

    Two sets that differ only in their last name make the next larger one.  A set without
    a site has no larger set with one, so only sets that are part of the result are ever
    combined.
    """
    found = site_bits(measured).select(F.array("parameter").alias("pollutants"), "bits")
    levels = [reuse(found.withColumn("sites", _sites(F.col("bits"))))]
    for size in range(2, largest + 1):
        sets = levels[-1].select(F.slice("pollutants", 1, size - 2).alias("first"), F.element_at("pollutants", -1).alias("last"), "bits")
        joined = (sets.alias("x").join(sets.alias("y"), F.col("x.first") == F.col("y.first")).where(F.col("x.last") < F.col("y.last"))
                  .select(F.concat("x.first", F.array("x.last", "y.last")).alias("pollutants"), _both(F.col("x.bits"), F.col("y.bits")).alias("bits")))
        levels.append(reuse(joined.withColumn("sites", _sites(F.col("bits"))).where("sites > 0")))
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result.select("pollutants", "sites")
