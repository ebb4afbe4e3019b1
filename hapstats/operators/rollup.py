"""Daily values rolled up to quarters and complete years.

Yearly means are means of quarterly means, never of days.  All means and sums
are strict (one missing input makes the result missing).  Each level is a
partial + final hash aggregate; the inputs shrink by one to two orders of
magnitude per level, so only the first level's shuffle is sizeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hapstats.constants import MIN_DAYS_PER_QUARTER, MIN_QUARTERS_PER_YEAR
from hapstats.functions.nulls import strict_avg, strict_sum

QUARTER_KEYS = ("aqs_sitecode", "parameter_code", "parameter", "poc", "method_code", "yr_qtr", "yr")
POC_YEAR_KEYS = ("aqs_sitecode", "parameter_code", "parameter", "poc", "method_code", "yr")
METHOD_YEAR_KEYS = ("aqs_sitecode", "parameter_code", "parameter", "method_code", "yr")
ANNUAL_MEASURES = (
    "yr_avg", "yr_MDL", "countYr", "yrCountBelowMDL", "yrCount", "countQtr", "pctBelowMDL",
    "yrComplete",
)


def quarter_tidy(daily_tidy: DataFrame) -> DataFrame:
    """Quarterly means per monitor, pollutant and method, complete or not."""
    return (
        daily_tidy.groupBy(*QUARTER_KEYS)
        .agg(
            strict_avg("concentration").alias("qtr_avg"),
            strict_avg("avgMDL").alias("qtr_MDL"),
            F.count(F.lit(1)).alias("countQtr"),
            strict_sum("belowMDLday").cast("bigint").alias("countBelowMDL"),
        )
        .withColumns({
            "pctBelowMDL": 100 * F.col("countBelowMDL") / F.col("countQtr"),
            "complete": (F.col("countQtr") >= MIN_DAYS_PER_QUARTER).cast("int"),
        })
    )


def quarter_counts_by_period(quarters: DataFrame) -> DataFrame:
    """Diagnostic: monitor-quarter rows per pollutant name and year-quarter."""
    return quarters.groupBy("parameter", "yr_qtr").agg(F.count(F.lit(1)).alias("count"))


def _complete_years(grouped, mean_col: str, mdl_col: str, days_col: str, below_col: str):
    return (
        grouped.agg(
            strict_avg(mean_col).alias("yr_avg"),
            strict_avg(mdl_col).alias("yr_MDL"),
            F.sum(days_col).alias("countYr"),
            strict_sum(below_col).alias("yrCountBelowMDL"),
            F.count(F.lit(1)).alias("countQtr"),
        )
        .withColumns({
            "yrCount": F.col("countYr"),
            "pctBelowMDL": 100 * F.col("yrCountBelowMDL") / F.col("countYr"),
            "yrComplete": (F.col("countQtr") >= MIN_QUARTERS_PER_YEAR).cast("int"),
        })
        .where(F.col("yrComplete") == 1)
    )


def annual_poc_method(quarters: DataFrame) -> DataFrame:
    """Annual means per instrument (POC) and method over years of four complete quarters."""
    grouped = quarters.where(F.col("complete") == 1).groupBy(*POC_YEAR_KEYS)
    return _complete_years(grouped, "qtr_avg", "qtr_MDL", "countQtr", "countBelowMDL").select(
        *POC_YEAR_KEYS, *ANNUAL_MEASURES
    )


def annual_method(quarters: DataFrame) -> DataFrame:
    """Annual means per site, pollutant and method.

    POCs are first averaged within each complete quarter, then the quarters within
    the year; countQtr ends as the number of quarters.
    """
    per_quarter = (
        quarters.where(F.col("complete") == 1)
        .groupBy(*METHOD_YEAR_KEYS, "yr_qtr")
        .agg(
            strict_avg("qtr_avg").alias("q_avg"),
            strict_avg("qtr_MDL").alias("q_MDL"),
            F.sum("countQtr").alias("q_n"),
            strict_sum("countBelowMDL").alias("q_below"),
        )
    )
    grouped = per_quarter.groupBy(*METHOD_YEAR_KEYS)
    return _complete_years(grouped, "q_avg", "q_MDL", "q_n", "q_below").select(
        *METHOD_YEAR_KEYS, *ANNUAL_MEASURES
    )


def monitor_year_completeness(clean: DataFrame, quarters: DataFrame) -> DataFrame:
    """Whether each sampled site, pollutant, method and year yields an annual mean, and why not.

    A quarter is missing when no instrument (POC) has a complete one.  Both sides are
    grouped by the keys that join them, so the join adds no shuffle.
    """
    sampled = clean.groupBy(*METHOD_YEAR_KEYS[:-1], F.year("date_local").alias("yr")).agg(
        F.count(F.lit(1)).alias("samples"))
    complete = F.col("complete") == 1
    quarter = F.round((F.col("yr_qtr") - F.col("yr")) * 10).cast("int")
    rolled = quarters.groupBy(*METHOD_YEAR_KEYS).agg(
        F.sum("countQtr").alias("days"),
        F.array_compact(F.array(*[F.when(~F.max(complete & (quarter == q)), F.lit(q)) for q in range(1, 5)])).alias("missing"),
        F.max(complete & F.col("qtr_avg").isNull()).alias("unknown"),
    )
    n_missing = F.size("missing_quarters")
    return (
        sampled.join(rolled, list(METHOD_YEAR_KEYS), "left")
        .select(*METHOD_YEAR_KEYS, "samples", F.coalesce("days", F.lit(0).cast("long")).alias("days"),
                F.coalesce("missing", F.array(*map(F.lit, range(1, 5)))).alias("missing_quarters"), "unknown")
        .withColumn("outcome", F.when(F.col("days") == 0, "no valid day").when(n_missing == 4, "no complete quarter")
                    .when(n_missing > 0, "missing quarter").when(F.col("unknown"), "unknown mean").otherwise("annual mean"))
        .drop("unknown")
    )


def changed_annual_means(old: DataFrame, new: DataFrame) -> DataFrame:
    """Annual means (:func:`annual_method`) that differ between two releases: added, withdrawn or revised.

    Means within a relative 1e-9 count as equal, and a missing value equals only a missing one.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*METHOD_YEAR_KEYS, F.col("yr_avg").alias(f"{name}_avg"), F.col("countYr").alias(f"{name}_days"),
                         F.col("yrCountBelowMDL").alias(f"{name}_below"), F.lit(True).alias(f"in_{name}"))

    a, b = F.col("old_avg"), F.col("new_avg")
    same_mean = a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    same = same_mean & F.col("old_days").eqNullSafe(F.col("new_days")) & F.col("old_below").eqNullSafe(F.col("new_below"))
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "withdrawn").when(~same, "revised")
    return (
        side(old, "old").join(side(new, "new"), list(METHOD_YEAR_KEYS), "full")
        .withColumn("change", change).where(F.col("change").isNotNull())
        .select(*METHOD_YEAR_KEYS, "change", "old_avg", "new_avg", "old_days", "new_days")
    )
