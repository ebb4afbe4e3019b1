"""Laws of the chain: row order, repeated rows and empty measurements change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from hapstats.operators import daily, quality, summaries
from tests.helpers import rows_equal, spark_rows


def _samples(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/air_samples.parquet")


def test_clean_samples_ignore_order_repeats_and_null_measurements(spark, odd_dir):
    raw = _samples(spark, odd_dir)
    base = spark_rows(daily.clean_samples(raw))
    shuffled = raw.unionByName(raw.limit(500)).orderBy(F.rand(7))
    nulls = raw.limit(50).withColumn("sample_measurement", F.lit(None).cast("double"))
    assert rows_equal(spark_rows(daily.clean_samples(shuffled)), base)
    assert rows_equal(spark_rows(daily.clean_samples(raw.unionByName(nulls))), base)


def test_daily_all_row_count_is_the_sum_of_its_parts(spark, odd_dir):
    clean = daily.clean_samples(_samples(spark, odd_dir))
    n = daily.daily_all(clean).count()
    assert n == daily.daily_24h(clean).count() + daily.daily_subdaily(clean).count()


def test_revision_merge_is_idempotent_and_order_free(spark, odd_dir):
    raw = _samples(spark, odd_dir)
    once = quality.sample_revision_merge(raw)
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    split = quality.sample_revision_merge(second, existing=quality.sample_revision_merge(first))
    again = quality.sample_revision_merge(raw, existing=once)
    base = spark_rows(once)
    assert rows_equal(spark_rows(split), base)
    assert rows_equal(spark_rows(again), base)
    keys = once.select(*quality.REVISION_KEY)
    assert keys.count() == keys.distinct().count()


def test_event_counts_are_null_where_no_rows(spark):
    rows = [("S1", 1, "1", "A", "24 HOUR", "m", 2019, "u", "No Events", "Y", 1, 2, 1.0, 1.0, 1.0,
             None, "annual_2019.csv", "01", "001", "0001")]
    schema = ("aqs_sitecode string, poc int, parameter_code string, parameter string, "
              "sample_duration string, method string, year int, units_of_measure string, "
              "event_type string, validity_indicator string, valid_day_count int, "
              "required_day_count int, ninety_fifth_percentile double, fiftieth_percentile double, "
              "arithmetic_mean double, standard_deviation double, source_file string, "
              "state_code string, county_code string, site_number string")
    df = spark.createDataFrame(rows, schema).drop("aqs_sitecode")
    out = summaries.event_counts_by_year(summaries.annual_summary_clean(df)).collect()
    assert [(r.events_included, r.no_events) for r in out] == [(None, 1)]


def test_revision_upsert_table_equals_one_merge(spark, odd_dir, scratch):
    from hapstats.plans.merge import RevisionTable

    raw = _samples(spark, odd_dir)
    first, second = raw.randomSplit([0.4, 0.6], seed=11)
    table = RevisionTable(spark, scratch)
    table.upsert(first)
    table.upsert(second)
    table.upsert(first)
    assert rows_equal(spark_rows(table.read()), spark_rows(quality.sample_revision_merge(raw)))
