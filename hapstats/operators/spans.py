"""National risk statistics over any span of years, from one stored summary per pollutant and year.

A summary holds what merges: a count, a sum, a maximum, and two sketches, one of the
distribution of risks and one of the set of sites.  A span of years is answered by merging
its summaries, however many rows they stand for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the quantile sketch: ranks are right to about a third of a percent.
QUANTILE_SIZE = 800
#: Size of the distinct-count sketch, as a power of two: counts are right to about one percent.
DISTINCT_BITS = 14
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def yearly_summaries(risk: DataFrame) -> DataFrame:
    """One mergeable summary of the known cancer risks per carcinogen and year."""
    rows = risk.where((F.col("carcinogen") == 1) & F.col("cancerRisk").isNotNull())
    return rows.groupBy("parameter", "yr").agg(
        F.count("*").alias("n"), F.sum("cancerRisk").alias("total"), F.max("cancerRisk").alias("greatest"),
        F.kll_sketch_agg_double("cancerRisk", QUANTILE_SIZE).alias("risks"),
        F.hll_sketch_agg("aqs_sitecode", DISTINCT_BITS).alias("sites"))


def stats_by_span(summaries: DataFrame, years: list[int]) -> DataFrame:
    """Statistics of every pollutant over every span between two of the given years.

    A summary serves every span that begins in or before its year and ends in or after it.
    """
    known = F.array(*map(F.lit, sorted(years))).cast("array<int>")
    covering = summaries.withColumn("first_yr", F.explode(F.filter(known, lambda y: y <= F.col("yr")))).withColumn(
        "last_yr", F.explode(F.filter(known, lambda y: y >= F.col("yr"))))
    merged = covering.groupBy("parameter", "first_yr", "last_yr").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("avgRisk"), F.max("greatest").alias("maxRisk"),
        F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("n_sites"), F.kll_merge_agg_double("risks").alias("risks"))
    return merged.select("parameter", "first_yr", "last_yr", "n", "avgRisk", "maxRisk", "n_sites", *[
        F.kll_sketch_get_quantile_double("risks", F.lit(q)).alias(name) for name, q in QUARTILES.items()])
