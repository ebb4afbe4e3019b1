"""Parquet tables of the monitoring network, read lazily with a column check.

Reads select only the columns a job uses, so Parquet scans prune columns and
receive pushed-down filters.  A missing required column fails fast, before any
job writes output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns each job reads from each landed table.
REQUIRED_COLUMNS = {
    "air_samples": (
        "state_code", "county_code", "site_number", "parameter_code", "poc", "parameter",
        "date_local", "time_local", "sample_duration", "method_code", "units_of_measure",
        "detection_limit", "sample_frequency", "method_type", "sample_measurement",
        "source_file",
    ),
    "annual_summaries": (
        "state_code", "county_code", "site_number", "parameter_code", "poc", "parameter",
        "sample_duration", "method", "year", "units_of_measure", "event_type",
        "validity_indicator", "valid_day_count", "required_day_count",
        "ninety_fifth_percentile", "fiftieth_percentile", "arithmetic_mean",
        "standard_deviation", "source_file",
    ),
    "monitor_sites": (
        "state_code", "county_code", "site_number", "latitude", "longitude", "elevation",
        "land_use", "location_setting", "local_site_name",
    ),
    "param_codes": ("parameter_code", "parameter", "cas_number", "standard_units", "still_valid"),
    "tox_factors": ("cas_no", "mg_m3", "x1_mg_m3"),
    "ppbc_species": ("parameter", "parameter_code", "MW", "carbonCount"),
}


class MissingColumnsError(ValueError):
    """A landed table lacks columns a job needs."""


def require_columns(df: DataFrame, table: str, required=None) -> DataFrame:
    """Return ``df`` unchanged, or raise when it lacks a required column."""
    required = REQUIRED_COLUMNS[table] if required is None else required
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"table {table} lacks required columns {missing}")
    return df


def site_code(prefix: str = "") -> F.Column:
    """Site identifier: state, county and site number codes concatenated."""
    return F.concat(
        F.col(prefix + "state_code"), F.col(prefix + "county_code"), F.col(prefix + "site_number")
    )


class Tables:
    """The landed tables as DataFrames, keyed by table name.

    A table is opened (schema read and column check) only when a job first uses
    it, so a query over the samples never touches the annual summary files.
    """

    def __init__(self, frames: dict[str, DataFrame] | None = None, loader=None):
        self._frames = dict(frames or {})
        self._loader = loader

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(name)
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and check its required columns."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return require_columns(df, name) if name in REQUIRED_COLUMNS else df


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """The landed tables of ``data_dir``, each opened on first use."""
    return Tables(loader=lambda name: read_table(spark, data_dir, name))
