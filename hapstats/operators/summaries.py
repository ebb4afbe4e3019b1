"""Annual summary files: accepted event treatments, event counts, required-day counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hapstats.constants import ACCEPTED_EVENT_TYPES, DAILY_DURATION
from hapstats.functions.nulls import strict_avg
from hapstats.operators.daily import concentration_ug
from hapstats.sources.tables import site_code

ANNUAL_SUMMARY_COLUMNS = (
    "aqs_sitecode", "poc", "parameter_code", "parameter", "sample_duration", "method", "year",
    "units_of_measure", "event_type", "validity_indicator", "valid_day_count",
    "required_day_count", "ninety_fifth_percentile", "fiftieth_percentile", "arithmetic_mean",
    "standard_deviation",
)


def annual_summary_clean(annual_summaries: DataFrame) -> DataFrame:
    """Distinct annual summary rows of annual files with an accepted event treatment."""
    return (
        annual_summaries.where(
            F.col("source_file").contains("annual")
            & F.col("event_type").isin(*ACCEPTED_EVENT_TYPES)
        )
        .withColumn("aqs_sitecode", site_code())
        .select(*ANNUAL_SUMMARY_COLUMNS)
        .distinct()
    )


def event_counts_by_year(clean_summaries: DataFrame) -> DataFrame:
    """Rows per pollutant code and year, one column per accepted event treatment.

    The pivot values are given, so Spark plans one aggregate without first
    collecting the distinct event types.
    """
    counted = (
        clean_summaries.groupBy("parameter_code", "year")
        .pivot("event_type", list(ACCEPTED_EVENT_TYPES))
        .agg(F.count(F.lit(1)))
    )
    included, none = ACCEPTED_EVENT_TYPES
    return counted.select(
        "parameter_code", "year",
        F.when(F.col(f"`{included}`") > 0, F.col(f"`{included}`")).alias("events_included"),
        F.when(F.col(f"`{none}`") > 0, F.col(f"`{none}`")).alias("no_events"),
    )


# Event treatments of the agency's annual summary files, in the files' usual order.
EVENT_TYPES = ("No Events", "Events Included", "Events Excluded", "Concurred Events Excluded")


def annual_summary_all_treatments(annual_summaries: DataFrame) -> DataFrame:
    """Distinct annual summary rows of annual files, whatever their event treatment."""
    return (
        annual_summaries.where(F.col("source_file").contains("annual"))
        .withColumn("aqs_sitecode", site_code())
        .select(*ANNUAL_SUMMARY_COLUMNS)
        .distinct()
    )


def event_counts_all_treatments(annual_summaries: DataFrame) -> DataFrame:
    """Rows per pollutant code and year for each event treatment; unlisted or missing ones count as other.

    Shows what the accepted-treatment list keeps and drops; NULL where a
    treatment has no rows for the code and year.
    """
    names = ("no_events", "events_included", "events_excluded", "concurred_events_excluded")
    event = F.col("event_type")
    other = F.count(F.when(~F.coalesce(event.isin(*EVENT_TYPES), F.lit(False)), 1))
    counts = [(F.count(F.when(event == e, 1)), n) for e, n in zip(EVENT_TYPES, names)] + [(other, "other_treatments")]
    return annual_summary_all_treatments(annual_summaries).groupBy("parameter_code", "year").agg(
        *[F.nullif(c, F.lit(0).cast("long")).alias(n) for c, n in counts])


def required_day_counts(clean_summaries: DataFrame) -> DataFrame:
    """Rows per pollutant, sub-daily duration and required-day count."""
    return (
        clean_summaries.where(F.col("sample_duration") != DAILY_DURATION)
        .groupBy("parameter", "sample_duration", "required_day_count")
        .agg(F.count(F.lit(1)).alias("count"))
    )


MONITOR_YEAR = ("aqs_sitecode", "parameter_code", "parameter", "poc", "yr")


def annual_mean_reconciliation(poc_means: DataFrame, clean_summaries: DataFrame, converter: DataFrame) -> DataFrame:
    """Annual means computed from samples beside the agency's own, per monitor and year.

    The agency's means are first converted to micrograms per cubic meter.  Monitors
    found on one side only stay, with the other side's mean missing.
    """
    own = poc_means.groupBy(*MONITOR_YEAR).agg(strict_avg("yr_avg").alias("own_avg"), F.lit(True).alias("own"))
    agency = (
        clean_summaries.withColumnsRenamed({"year": "yr", "arithmetic_mean": "avg", "units_of_measure": "raw_units"})
        .join(converter.select("parameter", "parameter_code", "MW", "carbonCount"), ["parameter", "parameter_code"], "left")
        .withColumn("concentration", concentration_ug())
        .groupBy(*MONITOR_YEAR)
        .agg(strict_avg("concentration").alias("agency_avg"), F.count(F.lit(1)).alias("agency_rows"))
    )
    coverage = F.when(F.col("agency_rows").isNull(), "own only").when(F.col("own").isNull(), "agency only").otherwise("both")
    return own.join(agency, list(MONITOR_YEAR), "full").select(
        *MONITOR_YEAR, coverage.alias("coverage"), "own_avg", "agency_avg",
        F.coalesce("agency_rows", F.lit(0).cast("long")).alias("agency_rows"),
        F.try_divide("own_avg", "agency_avg").alias("ratio"))
