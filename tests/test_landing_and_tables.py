"""Landed CSV files, restart-safe table layouts and incremental jobs on small made-up inputs."""

from __future__ import annotations

import csv
import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hapstats.operators.daily import clean_samples, daily_all
from hapstats.sinks.tables import PartitionedTable, publish_run, read_published
from hapstats.streaming.samples import DailyValueStore
from tests.helpers import rows_equal, spark_rows

HEADER = ("State Code,County Code,Site Number,Parameter Code,Poc,Latitude,Longitude,Parameter,"
          "Date Local,Time Local,Sample Measurement,Units Of Measure,Detection Limit,Qualifier,"
          "Sample Duration,Sample Frequency,Method Type,Method Code,Method,Date Of Last Change")


def _line(site="0001", value="1.5", time="00:00", day="2019-01-07", duration="24 HOUR"):
    return (f"06,037,{site},45201,1,34.0,-118.0,Benzene,{day},{time},{value},"
            f"Micrograms/cubic meter (25 C),0.5,,{duration},EVERY 6TH DAY,FRM,101,"
            f"\"Canister, made up for this test\",2020-01-01")


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_appends_store_each_row_once(spark, scratch):
    table = PartitionedTable(spark, os.path.join(scratch, "t"), "k int, v string", F.col("k") % 2)
    a = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k int, v string")
    table.append(a)
    table.append(a)
    assert table.append(spark.createDataFrame([(1, None), (3, "y")], "k int, v string")) == [1]
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, None), (2, "x"), (3, "y")]
    reopened = PartitionedTable(spark, os.path.join(scratch, "t"), "k int, v string", F.col("k") % 2)
    assert reopened.read([0]).count() == 1


def test_repeats_after_a_compaction_leave_the_table_readable(spark, scratch):
    table = PartitionedTable(spark, os.path.join(scratch, "c"), "k int", F.col("k") % 2, compact_every=2)
    for i in (*range(5), 4, 4, 4):
        table.append(spark.createDataFrame([(i,), (0,)], "k int"))
        assert max(map(len, table.folders().values())) <= 2
    assert sorted(r.k for r in table.read().collect()) == [0, 1, 2, 3, 4]
    assert sorted(r.k for r in table.read([1]).collect()) == [1, 3]


def test_replaced_partitions_change_or_become_empty(spark, scratch):
    table = PartitionedTable(spark, os.path.join(scratch, "v"), "k int, yr int", F.col("yr"))
    schema = "k int, yr int"
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([(1, 2018), (2, 2019)], schema), [2018, 2019])
    table.replace(spark.createDataFrame([(3, 2019)], schema), [2019])
    table.replace(spark.createDataFrame([], schema), [2018])
    assert [tuple(r) for r in table.read().collect()] == [(3, 2019)]


def test_totals_of_all_writes_add_up(spark, scratch):
    """Appends, repeats and a compaction leave totals that equal those of the stored rows."""
    def totals(rows):
        return rows.groupBy("k", "yr").agg(F.count("*").alias("n"), F.sum("v").alias("v"))

    table = PartitionedTable(spark, os.path.join(scratch, "s"), "k int, yr int, v int", F.col("yr"), compact_every=2, totals=totals)
    assert table.read_totals().count() == 0
    for batch in ([(1, 1, 5), (1, 1, 6)], [(1, 1, 6), (1, 1, 7)], [(1, 1, 7)], [(1, 1, 8), (2, 2, 1)], [(1, 1, 9)]):
        table.append(spark.createDataFrame(batch, "k int, yr int, v int"))
        summed = table.read_totals().groupBy("k", "yr").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
        assert rows_equal(spark_rows(summed), spark_rows(totals(table.read())))
    assert sorted((r.k, r.n, r.v) for r in summed.collect()) == [(1, 5, 35), (2, 1, 1)]


def test_published_runs_become_visible_when_complete(spark, scratch):
    root = os.path.join(scratch, "pub")
    publish_run(spark, root, {"t": spark.range(3)})
    publish_run(spark, root, {"t": spark.range(5)})
    assert read_published(spark, root, "t").count() == 5


def test_the_last_committed_run_is_current_whatever_its_name(spark, scratch):
    root = os.path.join(scratch, "named")
    publish_run(spark, root, {"t": spark.range(3)}, run_id="b")
    publish_run(spark, root, {"t": spark.range(0).selectExpr("id", "id yr")}, run_id="a", partition_by={"t": ["yr"]})
    assert read_published(spark, root, "t").count() == 0


SAMPLE_SCHEMA = (
    "state_code string, county_code string, site_number string, parameter_code string, "
    "poc int, parameter string, date_local date, time_local string, sample_duration string, "
    "method_code string, units_of_measure string, detection_limit double, "
    "sample_frequency string, method_type string, sample_measurement double, source_file string"
)


def _eight_hour_days(year, days_per_quarter=6, slots=3, value=2.0):
    rows = []
    for month in (1, 4, 7, 10):
        for d in range(days_per_quarter):
            day = dt.date(year, month, 1 + d)
            for s in range(slots):
                rows.append(("06", "037", "0001", "45201", 1, "Benzene", day, f"{8 * s:02d}:00",
                             "8 HOUR", "101", "Micrograms/cubic meter (25 C)", 0.5, "EVERY DAY",
                             "FRM", value, "hap_sample_test.csv"))
    return rows


def _reference_dir(spark, folder):
    spark.createDataFrame([("45201", "Benzene", "71-43-2", "ug", "YES")],
                          "parameter_code string, parameter string, cas_number string, "
                          "standard_units string, still_valid string").write.parquet(
        f"{folder}/param_codes.parquet")
    spark.createDataFrame([("71-43-2", 0.03, 7.8e-06)],
                          "cas_no string, mg_m3 double, x1_mg_m3 double").write.parquet(
        f"{folder}/tox_factors.parquet")
    spark.createDataFrame([], "parameter string, parameter_code string, MW double, "
                              "carbonCount int").write.parquet(f"{folder}/ppbc_species.parquet")
    spark.createDataFrame([("06", "037", "0001", 34.0, -118.0, 10.0, "x", "y", "Site")],
                          "state_code string, county_code string, site_number string, "
                          "latitude double, longitude double, elevation double, land_use string, "
                          "location_setting string, local_site_name string").write.parquet(
        f"{folder}/monitor_sites.parquet")
    return folder


def _stored(df, folder):
    """The rows read from a file, so that Spark knows their size."""
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def test_small_append_compares_only_stored_rows_that_it_may_repeat(spark, scratch):
    table = PartitionedTable(spark, os.path.join(scratch, "table"), "a int, b string", F.lit(1))
    table.append(spark.createDataFrame([(i, None if i % 2 else "x") for i in range(50)], "a int, b string"))
    delivery = _stored(spark.createDataFrame([(3, None), (4, "x"), (4, "y"), (99, None)], "a int, b string"), os.path.join(scratch, "delivery"))
    assert sorted(r.a for r in table._possible_repeats(delivery, [1], []).collect()) == [3, 4]
    assert table._possible_repeats(delivery, [1], [1]).count() == 50
    table.append(delivery)
    assert table.read().count() == 52


def test_daily_values_revise_when_late_samples_arrive(spark, scratch):
    store = DailyValueStore(spark, os.path.join(scratch, "daily"))
    first = spark.createDataFrame(_eight_hour_days(2019, 1, 3), SAMPLE_SCHEMA)
    store.add(first)
    assert store.read().count() == 4
    late = [r[:7] + ("23:00",) + r[8:] for r in _eight_hour_days(2019, 1, 3)[:1]]
    store.add(spark.createDataFrame(late, SAMPLE_SCHEMA))
    assert store.read().count() == 3


def test_an_append_to_many_partitions_writes_few_files(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/t", "k bigint", (F.col("k") % 20).cast("int"))
    table.append(spark.range(4000).repartition(8, "id").withColumnRenamed("id", "k"))
    assert table.read().count() == 4000
    assert len(table.read().inputFiles()) == 20
