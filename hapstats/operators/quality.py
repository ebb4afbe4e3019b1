"""Data-quality jobs: latest revision of each sample, and quarantine of dropped rows.

The latest revision is the first of its key's versions in one sort.  The quarantine
keeps all columns of its rows, so it shuffles them once and finds the copies where they
are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hapstats.constants import CONVERTED_UNITS, PPBC_UNIT, SUPPORTED_DURATIONS
from hapstats.functions.partitioning import partitioned_by_size
from hapstats.operators.daily import CLEAN_COLUMNS, SERIES_KEYS, from_sample_file
from hapstats.sources.tables import site_code

REVISION_KEY = (
    "aqs_sitecode", "parameter_code", "poc", "date_local", "time_local", "sample_duration",
    "method_code",
)
REVISION_COLUMNS = (
    *REVISION_KEY, "parameter", "units_of_measure", "detection_limit", "sample_measurement",
    "date_of_last_change", "loaded_at",
)


def _micros_since_epoch(ts: F.Column) -> F.Column:
    """Microseconds since 1970 of a timestamp without time zone (no zone conversion)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def _revision_order() -> list[F.Column]:
    """Columns whose order puts the version to keep first.

    Latest change date, then latest arrival, then greatest measurement and limit
    (missing values lowest), then smallest pollutant name and unit.
    """
    m, dl = F.col("sample_measurement"), F.col("detection_limit")
    return [-F.unix_date("date_of_last_change"), -_micros_since_epoch(F.col("loaded_at")),
            m.isNull(), -m, dl.isNull(), -dl, F.col("parameter"), F.col("units_of_measure")]


def latest_revisions(samples: DataFrame, *within: str) -> DataFrame:
    """One row per sample key: its latest reported version (see :func:`_revision_order`).

    ``within`` are columns that a key's versions share and are shuffled by already.  Sorting
    by the key's hash first compares numbers instead of the key's texts.
    """
    versions = Window.partitionBy(F.xxhash64(*REVISION_KEY), *within, *REVISION_KEY).orderBy(*_revision_order())
    return samples.withColumn("_version", F.row_number().over(versions)).where("_version = 1").select(*REVISION_COLUMNS)


def revision_rows(air_samples: DataFrame) -> DataFrame:
    """Sample-file rows in the merge layout."""
    return (
        air_samples.where(from_sample_file())
        .withColumn("aqs_sitecode", site_code())
        .select(*REVISION_COLUMNS)
    )


def sample_revision_merge(air_samples: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert: the latest version per key over an existing merged table and new rows.

    Merging is idempotent and order-free: the result depends only on the set of
    versions seen, so re-merging the same rows changes nothing.
    """
    incoming = revision_rows(air_samples)
    if existing is not None:
        incoming = existing.select(*REVISION_COLUMNS).unionByName(incoming)
    return latest_revisions(incoming)


# Quarantine reasons, in the order the checks apply.
QUARANTINE_REASONS = (
    "not_sample_file", "null_measurement", "duplicate", "unsupported_duration",
    "unconvertible_unit",
)


def sample_quarantine(air_samples: DataFrame, converter: DataFrame) -> DataFrame:
    """Raw sample rows the chain drops or cannot convert, with the first failing reason.

    Of each group of rows equal on the clean-sample columns, the earliest arrival
    (then smallest file name, then the other columns) is kept and the others are
    duplicates.  Copies belong to one measurement series, by which the rows are
    shuffled once, in partitions that follow the size of the input.
    """
    source_cols = air_samples.columns
    routed = from_sample_file()
    measured = F.col("sample_measurement").isNotNull()
    rows = (
        air_samples.withColumn("aqs_sitecode", site_code())
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_clean", routed & measured)
    )
    # Earliest arrival, then smallest file name; rows still tied differ only outside
    # the clean columns, and the remaining columns order them (missing values first).
    rank = F.struct("loaded_at", "source_file", "date_of_last_change", "qualifier", "method",
                    "latitude", "longitude", "state_code", "county_code", "_rid")
    copies = Window.partitionBy("_clean", *CLEAN_COLUMNS)
    joined = partitioned_by_size(rows, SERIES_KEYS, air_samples).withColumn("_keep", F.when(F.col("_clean"), F.min(rank).over(copies)))
    conv = converter.select(
        "parameter", "parameter_code",
        (F.col("MW").isNotNull() & F.coalesce(F.col("carbonCount") != 0, F.lit(False)))
        .alias("_convertible"),
    )
    unit = F.col("units_of_measure")
    unconvertible = ~F.coalesce(unit.isin(*CONVERTED_UNITS), F.lit(False)) | (
        (unit == PPBC_UNIT) & ~F.coalesce(F.col("_convertible"), F.lit(False))
    )
    reason = (
        F.when(~routed, F.lit(QUARANTINE_REASONS[0]))
        .when(~measured, F.lit(QUARANTINE_REASONS[1]))
        .when(rank != F.col("_keep"), F.lit(QUARANTINE_REASONS[2]))
        .when(~F.coalesce(F.col("sample_duration").isin(*SUPPORTED_DURATIONS), F.lit(False)),
              F.lit(QUARANTINE_REASONS[3]))
        .when(unconvertible, F.lit(QUARANTINE_REASONS[4]))
    )
    return (
        joined.join(conv, ["parameter", "parameter_code"], "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*source_cols, "reason")
    )


def collocated_monitor_agreement(daily_tidy: DataFrame) -> DataFrame:
    """Agreement of each pair of instruments (POCs) of one site, pollutant and method.

    Compares their daily means on the dates that both measured: each one's mean, and
    the mean difference relative to the pair's average, in percent.
    """
    keys = ["aqs_sitecode", "parameter_code", "parameter", "method_code", "date_local"]
    days = (daily_tidy.where("concentration IS NOT NULL").groupBy(*keys, "poc")
            .agg(F.avg("concentration").alias("value")))
    a = days.withColumnsRenamed({"poc": "poc_a", "value": "a"})
    b = days.withColumnsRenamed({"poc": "poc_b", "value": "b"})
    relative = F.when(F.col("a") + F.col("b") > 0, 100 * F.abs(F.col("a") - F.col("b")) / ((F.col("a") + F.col("b")) / 2))
    return (a.join(b, keys).where("poc_a < poc_b").groupBy(*keys[:-1], "poc_a", "poc_b")
            .agg(F.count("*").alias("days"), F.avg("a").alias("mean_a"), F.avg("b").alias("mean_b"),
                 F.avg(relative).alias("mean_rel_diff")))
