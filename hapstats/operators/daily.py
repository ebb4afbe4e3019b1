"""From raw samples to daily values in micrograms per cubic meter.

Plan shape: one Parquet scan (filters on source_file and sample_duration pushed
down, 13 columns read) and one shuffle, by measurement series.  The exact
de-duplication, the monitor-days, quarters and years all group within a series, so
none of them moves the samples again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hapstats.constants import (
    DAILY_DURATION,
    MOLAR_VOLUME_25C,
    NG_UNIT,
    PPBC_UNIT,
    SUBDAILY_RULES,
    SUPPORTED_DURATIONS,
    UG_UNITS,
)
from hapstats.functions.nulls import flag, strict_avg, strict_sum
from hapstats.functions.partitioning import partitioned_by_size
from hapstats.sources import storage
from hapstats.sources.tables import site_code

# Columns of a clean sample, in output order; a sample is identified by all of them.
CLEAN_COLUMNS = (
    "aqs_sitecode", "poc", "parameter_code", "parameter", "date_local", "time_local",
    "sample_duration", "method_code", "units_of_measure", "detection_limit",
    "sample_frequency", "method_type", "sample_measurement",
)

# Keys of a measurement series, part of every later grouping up to the annual means.
SERIES_KEYS = ("aqs_sitecode", "parameter_code", "parameter", "method_code")

# Keys of a daily value: one monitor (site, pollutant, POC, method, unit, duration) and day.
DAILY_KEYS = (
    "aqs_sitecode", "parameter_code", "parameter", "poc", "date_local", "sample_duration",
    "method_code", "units_of_measure",
)
DAILY_COLUMNS = (*DAILY_KEYS, "avg", "avgMDL", "count", "nBelowMDL")


def from_sample_file() -> F.Column:
    """Rows of sample files: the name contains 'sample' and not 'annual'."""
    name = F.col("source_file")
    return name.contains("sample") & ~name.contains("annual")


def routed_samples(air_samples: DataFrame) -> DataFrame:
    """Samples from sample files with the site code, all source columns kept."""
    return air_samples.where(from_sample_file()).withColumn("aqs_sitecode", site_code())


def measured_samples(air_samples: DataFrame) -> DataFrame:
    """13-column sample rows with a measurement, from sample files only, repeats included."""
    return routed_samples(air_samples).where(F.col("sample_measurement").isNotNull()).select(*CLEAN_COLUMNS)


def clean_samples(air_samples: DataFrame) -> DataFrame:
    """Distinct 13-column sample rows with a measurement, from sample files only.

    NULL measurements are removed before the distinct (same result, smaller shuffle).
    The rows come out partitioned by series, and later groupings keep them there.
    """
    return partitioned_by_size(measured_samples(air_samples), SERIES_KEYS, air_samples).distinct()


def _substituted() -> F.Column:
    """Non-detects (measurement <= 0) take half the detection limit."""
    m, dl = F.col("sample_measurement"), F.col("detection_limit")
    return F.when(m <= 0, dl / 2).when(m > 0, m)


def _below_limit() -> F.Column:
    return flag(F.col("sample_measurement") < F.col("detection_limit"))


def daily_24h(clean: DataFrame) -> DataFrame:
    """24-hour samples as daily values: no grouping, repeats stay separate rows."""
    return clean.where(F.col("sample_duration") == DAILY_DURATION).select(
        *DAILY_KEYS,
        _substituted().alias("avg"),
        F.col("detection_limit").alias("avgMDL"),
        F.lit(1).cast("bigint").alias("count"),
        _below_limit().cast("bigint").alias("nBelowMDL"),
    )


def _complete_day() -> F.Column:
    """Completeness rule of a day, one disjunct per sub-daily duration."""
    n = F.col("count")
    terms = []
    for duration, (lo, hi) in SUBDAILY_RULES.items():
        t = (F.col("sample_duration") == duration) & (n >= lo)
        if hi is not None:
            t = t & (n <= hi)
        terms.append(t)
    return reduce(lambda a, b: a | b, terms)


def daily_subdaily(clean: DataFrame, *within: str) -> DataFrame:
    """Sub-daily samples averaged per monitor-day, kept when the day is complete.

    ``within`` are columns that a monitor-day's samples share and are shuffled by already.
    """
    return (
        clean.where(F.col("sample_duration").isin(list(SUBDAILY_RULES)))
        .select(*within, *DAILY_KEYS, _substituted().alias("sub"), _below_limit().alias("below"),
                "detection_limit")
        .groupBy(*within, *DAILY_KEYS)
        .agg(
            strict_avg("sub").alias("avg"),
            F.avg("detection_limit").alias("avgMDL"),
            F.count(F.lit(1)).alias("count"),
            strict_sum("below").cast("bigint").alias("nBelowMDL"),
        )
        .where(_complete_day())
        .drop(*within)
    )


TOTAL_KEYS = (*DAILY_KEYS, "sample")
TOTALS = ("count", "value_sum", "value_count", "limit_sum", "limit_count", "below_sum", "below_count")


def day_totals(clean: DataFrame) -> DataFrame:
    """Additive totals of every monitor-day: sums, and how many samples each sum holds.

    Totals of disjoint sets of samples add up (:func:`added_totals`), so a delivery changes
    them by its new samples only.  A 24-hour sample is a daily value of its own; its other
    columns (``sample``) keep it apart from others of the same day.
    """
    others = F.struct(*[c for c in CLEAN_COLUMNS if c not in DAILY_KEYS])
    sums = {"value": _substituted(), "limit": F.col("detection_limit"), "below": _below_limit().cast("bigint")}
    return (
        clean.select(*DAILY_KEYS, F.when(F.col("sample_duration") == DAILY_DURATION, others).alias("sample"),
                     *[c.alias(name) for name, c in sums.items()])
        .groupBy(*TOTAL_KEYS)
        .agg(F.count(F.lit(1)).alias("count"),
             *[f(name).alias(f"{name}_{what}") for name in sums for what, f in (("sum", F.sum), ("count", F.count))])
    )


def added_totals(totals: DataFrame) -> DataFrame:
    """Totals of the same monitor-day added up."""
    return totals.groupBy(*TOTAL_KEYS).agg(*[F.sum(c).alias(c) for c in TOTALS])


def daily_values(totals: DataFrame) -> DataFrame:
    """Daily values of complete days from the totals of all their samples."""
    n = F.col("count")
    return totals.where((F.col("sample_duration") == DAILY_DURATION) | _complete_day()).select(
        *DAILY_KEYS,
        F.when(F.col("value_count") == n, F.col("value_sum") / n).alias("avg"),
        F.when(F.col("limit_count") > 0, F.col("limit_sum") / F.col("limit_count")).alias("avgMDL"),
        "count",
        F.when(F.col("below_count") == n, F.col("below_sum")).alias("nBelowMDL"),
    )


def daily_all(clean: DataFrame) -> DataFrame:
    """Bag union of sub-daily daily means and 24-hour pass-through rows, from one pass over the samples."""
    supported = clean.where(F.col("sample_duration").isin(list(SUPPORTED_DURATIONS)))
    return daily_values(day_totals(supported)).select(*DAILY_COLUMNS)


def concentration_ug(value: str = "avg") -> F.Column:
    """A daily value in ug/m3 from its raw unit; unknown units and missing factors give NULL."""
    avg, unit = F.col(value), F.col("raw_units")
    ppbc = F.try_divide(avg * F.col("MW"), F.col("carbonCount") * F.lit(MOLAR_VOLUME_25C))
    return (
        F.when(unit.isin(*UG_UNITS), avg)
        .when(unit == NG_UNIT, avg / 1000)
        .when(unit == PPBC_UNIT, F.when(F.col("carbonCount") != 0, ppbc))
    )


DAILY_TIDY_COLUMNS = (
    "aqs_sitecode", "parameter_code", "parameter", "poc", "date_local", "sample_duration",
    "method_code", "raw_units", "avg", "avgMDL", "count", "nBelowMDL", "belowMDLday",
    "concentration", "yr_qtr", "yr",
)


def year_quarter(date: F.Column) -> F.Column:
    """Year plus quarter/10 as a double, e.g. 2019.3; built one way so equal quarters are equal."""
    return F.year(date) + F.quarter(date) / F.lit(10.0)


def daily_tidy(daily: DataFrame, converter: DataFrame) -> DataFrame:
    """Daily values in ug/m3 with day-level below-limit flag, year and year-quarter.

    ``converter`` is the parts-per-billion-carbon table (parameter, parameter_code,
    MW, carbonCount); pass it broadcast-hinted when its size is checked.
    """
    conv = converter.select("parameter", "parameter_code", "MW", "carbonCount")
    return (
        daily.withColumnRenamed("units_of_measure", "raw_units")
        .join(conv, ["parameter", "parameter_code"], "left")
        .withColumns({
            "belowMDLday": flag(F.col("avg") < F.col("avgMDL")),
            "concentration": concentration_ug(),
            "yr_qtr": year_quarter(F.col("date_local")),
            "yr": F.year("date_local"),
        })
        .select(*DAILY_TIDY_COLUMNS)
    )


def ppbc_species_list(daily: DataFrame) -> DataFrame:
    """Distinct (parameter, parameter_code) reported in parts per billion carbon."""
    return (
        daily.where(F.col("units_of_measure") == PPBC_UNIT)
        .select("parameter", "parameter_code")
        .distinct()
    )


def daily_counts_by_year(daily: DataFrame) -> DataFrame:
    """Diagnostic: daily rows per pollutant name and calendar year."""
    return (
        daily.groupBy("parameter", F.year("date_local").alias("yr"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def value_profiles(clean: DataFrame, daily: DataFrame) -> DataFrame:
    """Distinct values of three clean-sample columns and of the daily unit column.

    The three clean columns are unpivoted in one pass and de-duplicated map-side,
    so the shuffle carries only a few distinct values per task.
    """
    profiled = ("aqs_sitecode", "sample_frequency", "sample_duration")
    stacked = clean.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in profiled
        ])).alias("p")
    ).select("p.column_name", "p.value")
    units = daily.select(
        F.lit("units_of_measure").alias("column_name"), F.col("units_of_measure").alias("value")
    )
    return stacked.unionByName(units).distinct()



def export_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write a small result as one CSV file with a header, ``<folder>/<file_name>``.

    The rows are gathered into one partition after their own shuffle, so the
    upstream plan keeps its parallelism; only the final, small list is written
    by one task.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_{file_name}"
    df.repartition(1).write.mode("errorifexists").option("header", True).csv(staging)
    parts = storage.glob(spark, f"{staging}/part-*")
    target = f"{folder.rstrip('/')}/{file_name}"
    storage.rename(spark, parts[0], target)
    return target
