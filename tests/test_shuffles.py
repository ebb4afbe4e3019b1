"""How often queries shuffle the samples: once per pass over them, in partitions of bounded size."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from hapstats.functions import partitioning
from hapstats.plans import jobs
from hapstats.plans.merge import RevisionTable
from hapstats.sources.tables import REQUIRED_COLUMNS
from hapstats.streaming.samples import DailyValueStore

TYPES = {
    "poc": "int", "date_local": "date", "detection_limit": "double", "sample_measurement": "double", "loaded_at": "timestamp_ntz",
    "date_of_last_change": "date",
    "mg_m3": "double", "x1_mg_m3": "double", "MW": "double", "carbonCount": "int", "year": "int", "arithmetic_mean": "double",
    "valid_day_count": "int", "required_day_count": "int",
}


@pytest.fixture(scope="module")
def one_row_tables(spark, tmp_path_factory) -> str:
    """A folder of landed tables with one made-up row each."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for table, columns in REQUIRED_COLUMNS.items():
        columns = [*columns, "loaded_at", "date_of_last_change", "qualifier", "method", "latitude", "longitude"] if table == "air_samples" else columns
        values = {"date": "DATE'2019-01-01'", "timestamp_ntz": "TIMESTAMP_NTZ'2021-01-01 00:00:00'", None: "'sample'"}
        text = {"sample_duration": "'24 HOUR'"}
        spark.range(1).selectExpr(*[f"{text.get(c) or values.get(TYPES.get(c), f'CAST(1 AS {TYPES.get(c)})')} AS {c}" for c in columns]).write.parquet(f"{folder}/{table}.parquet")
    return folder


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("query, most", [
    ("annual_method", 1),
    ("annual_means_with_nondetects", 4),
    ("annual_risk_with_agency_means", 7),
    ("annual_mean_release_diff", 6),
    ("monitor_year_completeness", 4),
    ("sample_quarantine", 1),
])
def test_samples_stay_where_their_deduplication_put_them(spark, one_row_tables, query, most):
    assert shuffles(getattr(jobs, query)(spark, one_row_tables)) <= most


@pytest.mark.parametrize("query", ["clean_samples", "daily_24h"])
def test_partitions_of_samples_follow_the_size_of_the_input(spark, one_row_tables, monkeypatch, query):
    few = getattr(jobs, query)(spark, one_row_tables).rdd.getNumPartitions()
    monkeypatch.setattr(partitioning, "PARTITION_BYTES", 10)
    assert getattr(jobs, query)(spark, one_row_tables).rdd.getNumPartitions() > 2 * few


@pytest.mark.parametrize("table, add", [(RevisionTable, "upsert"), (DailyValueStore, "add")])
def test_maintained_tables_shuffle_once_per_write(spark, one_row_tables, tmp_path, monkeypatch, table, add):
    counts, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args, **options: counts.append(shuffles(self._df)) or write(self, *args, **options))
    raw = spark.read.parquet(f"{one_row_tables}/air_samples.parquet")
    maintained = table(spark, f"{tmp_path}/table")
    for _ in range(2):
        getattr(maintained, add)(raw)
    assert set(counts) == {1} and maintained.read().count() == 1
