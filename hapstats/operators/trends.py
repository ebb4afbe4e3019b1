"""What a long-term trend series is worth: gaps in its years, and whether its risk really changes.

A series has one value a year, so its years fit into one array; all figures are built-in
expressions over that array, but for the tail of the normal distribution.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hapstats.operators.sites import TREND_KEYS

#: Yearly risks that agree to this many decimals count as equal.
TIE_DECIMALS = 9


def unbroken_trend_series(trend_data: DataFrame) -> DataFrame:
    """Longest run of consecutive complete years of every trend series, and the years it lacks.

    Within a run, the year grows as fast as its position, so their difference names the
    run.  Of equally long runs the latest counts.
    """
    years = trend_data.select(*TREND_KEYS, "minYr", "maxYr", "yr").distinct()
    position = F.row_number().over(Window.partitionBy(*TREND_KEYS).orderBy("yr"))
    runs = (
        years.withColumn("run", F.col("yr") - position)
        .groupBy(*TREND_KEYS, "minYr", "maxYr", "run")
        .agg(F.count("*").alias("length"), F.min("yr").alias("start"), F.max("yr").alias("end"), F.collect_list("yr").alias("held"))
    )
    longest = F.max(F.struct("length", "end", "start"))
    return (
        runs.groupBy(*TREND_KEYS, "minYr", "maxYr")
        .agg(F.sum("length").alias("years"), longest.alias("longest"), F.flatten(F.collect_list("held")).alias("held"))
        .select(*TREND_KEYS, "minYr", "maxYr", "years", F.col("longest.length").alias("longest_run"),
                F.col("longest.start").alias("run_start"), F.col("longest.end").alias("run_end"),
                F.array_except(F.sequence("minYr", "maxYr"), "held").alias("missing_years"))
    )


@F.arrow_udf(DoubleType())
def two_sided_p_value(z: pa.Array) -> pa.Array:
    """Probability that a standard normal value is at least this far from zero."""
    return pa.array([None if x is None else math.erfc(abs(x) / math.sqrt(2)) for x in z.to_pylist()], pa.float64())


def _median(values: Column) -> Column:
    """Median of a sorted array; null if it is empty."""
    n = F.size(values)
    return F.when(n > 0, (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2)


def trend_significance(trend_data: DataFrame) -> DataFrame:
    """Mann-Kendall test and Theil-Sen slope of the yearly cancer risk of every trend series.

    ``s`` counts the pairs of years in which risk rises, less those in which it falls;
    ``z`` and ``p_value`` say how likely chance alone gives such a count, ties considered.
    ``sen_slope`` is the median change per year over all pairs.  Years without a known
    risk are left out.
    """
    yearly = trend_data.groupBy(*TREND_KEYS, "yr").agg(F.avg("cancerRisk").alias("y"))
    known = F.when(F.col("y").isNotNull(), F.struct("yr", "y", F.round("y", TIE_DECIMALS).alias("tied")))
    series = yearly.groupBy(*TREND_KEYS).agg(F.sort_array(F.collect_list(known)).alias("points"))

    def with_later(p: Column, i: Column) -> Column:
        later = F.slice("points", i + 2, F.size("points"))
        return F.transform(later, lambda q: F.struct(
            F.signum(q["tied"] - p["tied"]).alias("sign"), ((q["y"] - p["y"]) / (q["yr"] - p["yr"])).alias("slope")))

    def tie_term(value: Column) -> Column:
        t = F.size(F.filter("points", lambda p: p["tied"] == value)).cast("long")
        return t * (t - 1) * (2 * t + 5)

    n, s = F.col("n"), F.col("s")
    ties = F.aggregate(F.array_distinct("points.tied"), F.lit(0).cast("long"), lambda total, value: total + tie_term(value))
    return (
        series.withColumns({"pairs": F.flatten(F.transform("points", with_later)), "n": F.size("points").cast("long")})
        .withColumns({
            "s": F.aggregate("pairs", F.lit(0.0), lambda total, p: total + p["sign"]).cast("long"),
            "spread": F.sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18),
            "sen_slope": _median(F.sort_array(F.col("pairs.slope"))),
        })
        .withColumn("z", F.when(F.col("spread") > 0, (s - F.signum(s.cast("double"))) / F.col("spread")))
        .select(*TREND_KEYS, "n", "s", "z", two_sided_p_value("z").alias("p_value"), "sen_slope")
    )
