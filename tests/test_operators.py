"""Unit tests on small hand-written frames: boundaries, missing values, overrides."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hapstats.functions.bins import MDL_CATEGORY_LABELS, MDL_TYPE_LABELS, pct_bin, round_half_even
from hapstats.functions.nulls import flag, strict_avg, strict_max, strict_sum
from hapstats.operators import daily, risk, rollup, sites

CLEAN_SCHEMA = (
    "aqs_sitecode string, poc int, parameter_code string, parameter string, date_local date, "
    "time_local string, sample_duration string, method_code string, units_of_measure string, "
    "detection_limit double, sample_frequency string, method_type string, "
    "sample_measurement double"
)
UG = "Micrograms/cubic meter (25 C)"
DAY = dt.date(2019, 2, 1)


def _clean_rows(duration, n, site="060370001", value=1.0, limit=0.5, day=DAY):
    return [
        (site, 1, "45201", "Benzene", day, f"{i:02d}:00", duration, "101", UG, limit,
         "EVERY DAY", "FRM", value)
        for i in range(n)
    ]


def test_strict_aggregates_are_null_with_one_missing_input(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("b", 2.0)], "k string, x double")
    out = {r.k: r for r in df.groupBy("k").agg(
        strict_avg("x").alias("avg"), strict_sum("x").alias("sum"), strict_max("x").alias("max"),
        F.avg("x").alias("lenient")).collect()}
    assert out["a"]["avg"] is None and out["a"]["sum"] is None and out["a"]["max"] is None
    assert out["a"]["lenient"] == 2.0
    assert (out["b"]["avg"], out["b"]["sum"], out["b"]["max"]) == (2.0, 2.0, 2.0)


def test_flag_is_three_valued(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (None, 2.0), (1.0, None)], "m double, d double")
    assert [r.f for r in df.select(flag(F.col("m") < F.col("d")).alias("f")).collect()] == [1, 0, None, None]


def test_completeness_rules_at_their_boundaries(spark):
    rows = []
    for duration, counts in {"1 HOUR": (17, 18), "3 HOURS": (5, 6), "8 HOUR": (2, 3, 4),
                             "12 HOUR": (1, 2, 3), "15 MINUTE": (71, 72)}.items():
        for n in counts:
            rows += _clean_rows(duration, n, site=f"S{n:03d}")
    out = daily.daily_subdaily(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()
    kept = sorted((r.sample_duration, r["count"]) for r in out)
    assert kept == [("1 HOUR", 18), ("12 HOUR", 2), ("15 MINUTE", 72), ("3 HOURS", 6), ("8 HOUR", 3)]


def test_non_detect_substitution_and_below_limit_flag(spark):
    base = _clean_rows("24 HOUR", 1)[0]
    rows = []
    for i, (m, lim) in enumerate([(-1.0, 1.0), (0.0, 1.0), (0.5, 1.0), (1.0, 1.0), (0.0, None)]):
        r = list(base)
        r[5], r[9], r[12] = f"t{i}", lim, m
        rows.append(tuple(r))
    out = daily.daily_24h(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()
    got = sorted((r.avg if r.avg is not None else -9, r.nBelowMDL if r.nBelowMDL is not None else -9)
                 for r in out)
    # -1 and 0 take half the limit; 0.5 < 1 is below; equality is not below; NULL limit gives NULLs.
    assert got == sorted([(0.5, 1), (0.5, 1), (0.5, 1), (1.0, 0), (-9, -9)])
    assert all(r["count"] == 1 for r in out)


def test_subdaily_mean_is_null_when_a_substitute_is_missing(spark):
    rows = _clean_rows("3 HOURS", 6)
    r = list(rows[0])
    r[9], r[12] = None, 0.0
    rows[0] = tuple(r)
    out = daily.daily_subdaily(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()
    assert len(out) == 1 and out[0].avg is None and out[0].nBelowMDL is None
    assert out[0].avgMDL == 0.5


def test_unit_conversion(spark):
    schema = ("aqs_sitecode string, parameter_code string, parameter string, poc int, "
              "date_local date, sample_duration string, method_code string, "
              "units_of_measure string, avg double, avgMDL double, count bigint, nBelowMDL bigint")
    units = [UG, "Micrograms/cubic meter (LC)", "Nanograms/cubic meter (25 C)",
             "Parts per billion Carbon", "Parts per billion"]
    rows = [("s", code, name, 1, DAY, "24 HOUR", "101", u, 10.0, 1.0, 1, 0)
            for u in units for code, name in [("1", "A"), ("2", "Zero"), ("3", "Missing")]]
    conv = spark.createDataFrame([("A", "1", 78.11, 6), ("Zero", "2", 50.0, 0)],
                                 "parameter string, parameter_code string, MW double, carbonCount int")
    out = daily.daily_tidy(spark.createDataFrame(rows, schema), conv).collect()
    got = {(r.raw_units, r.parameter): r.concentration for r in out}
    assert got[(UG, "A")] == 10.0 and got[("Micrograms/cubic meter (LC)", "A")] == 10.0
    assert got[("Nanograms/cubic meter (25 C)", "A")] == 0.01
    assert abs(got[("Parts per billion Carbon", "A")] - 10.0 * 78.11 / (6 * 24.46)) < 1e-12
    assert got[("Parts per billion Carbon", "Zero")] is None
    assert got[("Parts per billion Carbon", "Missing")] is None
    assert got[("Parts per billion", "A")] is None
    assert {r.yr_qtr for r in out} == {2019.1} and {r.yr for r in out} == {2019}


def _tidy_frame(spark, rows):
    schema = ("aqs_sitecode string, parameter_code string, parameter string, poc int, "
              "method_code string, yr_qtr double, yr int, concentration double, avgMDL double, "
              "belowMDLday int")
    return spark.createDataFrame(rows, schema)


def test_quarter_completeness_and_year_of_quarter_means(spark):
    rows = []
    for q, days in [(1, 6), (2, 6), (3, 6), (4, 5)]:
        rows += [("s", "1", "A", 1, "101", 2019 + q / 10, 2019, float(q), 1.0, 0)] * days
    for q in (1, 2, 3, 4):
        rows += [("s", "1", "A", 1, "101", 2018 + q / 10, 2018, float(q * 10), 1.0, 1)] * (6 + q)
    quarters = rollup.quarter_tidy(_tidy_frame(spark, rows))
    comp = {(r.yr_qtr, r.complete) for r in quarters.collect()}
    assert (2019.4, 0) in comp and (2019.1, 1) in comp
    annual = {r.yr: r for r in rollup.annual_poc_method(quarters).collect()}
    assert set(annual) == {2018}
    # Mean of quarter means (10, 20, 30, 40), not of days.
    assert annual[2018].yr_avg == 25.0 and annual[2018].countQtr == 4
    assert annual[2018].countYr == 7 + 8 + 9 + 10 and annual[2018].pctBelowMDL == 100.0


def test_annual_method_averages_pocs_within_quarters_first(spark):
    rows = []
    for q in (1, 2, 3, 4):
        rows += [("s", "1", "A", 1, "101", 2018 + q / 10, 2018, 10.0, 1.0, 0)] * 6
        if q == 1:
            rows += [("s", "1", "A", 2, "101", 2018 + q / 10, 2018, 30.0, 1.0, 0)] * 6
    quarters = rollup.quarter_tidy(_tidy_frame(spark, rows))
    out = rollup.annual_method(quarters).collect()
    assert len(out) == 1
    # Q1 is (10+30)/2 = 20, other quarters 10: year mean 12.5; days summed over POCs.
    assert out[0].yr_avg == 12.5 and out[0].countQtr == 4 and out[0].countYr == 30


def test_toxicity_overrides_and_null_cas_matches_null_cas(spark):
    params = spark.createDataFrame(
        [("Chromium PM2.5 LC", "88112", "C1", "ug"), ("cis-1,3-Dichloropropene", "43830", "C2", "ug"),
         ("NoCas", "99999", None, "ug"), ("Zero", "11111", "C3", "ug"), ("Unknown", "22222", "C9", "ug")],
        "parameter string, parameter_code string, cas_number string, standard_units string")
    tox = spark.createDataFrame(
        [("C1", 1.0, 5.0), ("C2", 2.0, 6.0), (None, 0.004, 0.001), ("C3", 3.0, 0.0)],
        "cas_no string, mg_m3 double, x1_mg_m3 double")
    out = {r.parameter: r for r in risk.parameter_risk(params, tox).collect()}
    assert (out["Chromium PM2.5 LC"].cancer_URE, out["Chromium PM2.5 LC"].hazard_ug) == (0.00018, 0.0015)
    assert (out["cis-1,3-Dichloropropene"].cancer_URE,
            out["cis-1,3-Dichloropropene"].hazard_ug) == (0.000004, 20.0)
    assert out["NoCas"].cancer_URE == 0.001 and out["NoCas"].carcinogen == 1
    assert out["Zero"].carcinogen == 0 and out["Zero"].hazard == 1
    assert out["Unknown"].carcinogen is None and out["Unknown"].hazard == 0


def test_percent_bins_at_their_edges(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 49.9, 50.0, 75.0, 90.0, 100.0, 100.1, None)],
                               "p double")
    out = df.select(pct_bin("p", MDL_TYPE_LABELS, capped=False).alias("t"),
                    pct_bin("p", MDL_CATEGORY_LABELS, capped=True).alias("c")).collect()
    assert [r.t for r in out] == [MDL_TYPE_LABELS[i] if i is not None else None
                                  for i in (0, 0, 1, 2, 3, 3, 3, None)]
    assert [r.c for r in out] == [MDL_CATEGORY_LABELS[i] if i is not None else None
                                  for i in (0, 0, 1, 2, 3, 3, None, None)]


def test_rounding_sends_exact_halves_to_even(spark):
    df = spark.createDataFrame([(2.25,), (2.35,), (0.05,), (1.26,)], "x double")
    assert [r.y for r in df.select(round_half_even("x").alias("y")).collect()] == [2.2, 2.4, 0.0, 1.3]


def test_site_category_four_cases(spark):
    sl = spark.createDataFrame([(s,) for s in "ABCD"], "aqs_sitecode string")
    for c in sites.SITE_COLUMNS:
        sl = sl.withColumn(c, F.lit(None).cast("string"))
    ts = spark.createDataFrame([("A", 2), ("B", 1)], "aqs_sitecode string, trendCounts bigint")
    rs = spark.createDataFrame([("A", 5, 1.0), ("C", 6, 2.0)],
                               "aqs_sitecode string, countParams bigint, sumRisk double")
    out = {r.aqs_sitecode: (r.category, r.category_ord)
           for r in sites.site_category(sl, ts, rs).collect()}
    assert out == {"A": ("Trend and Risk site", 1), "B": ("5+ year trend site", 2),
                   "C": ("Risk species site", 3), "D": ("Other", 4)}


def test_trend_needs_five_years_spanning_five(spark):
    rows = [("s1", "A", "101", y) for y in (2010, 2011, 2012, 2013, 2015)]
    rows += [("s2", "A", "101", y) for y in (2010, 2011, 2012, 2014)]
    rows += [("s3", "A", "101", y) for y in (2010, 2011, 2012, 2013, 2014)]
    df = spark.createDataFrame(rows, "aqs_sitecode string, parameter string, method_code string, yr int")
    out = sites.trend_count(df).collect()
    assert [(r.aqs_sitecode, r["count"], r.trendLength) for r in out] == [("s1", 5, 5)]


def test_presentation_orders(spark, sf0_01_dir):
    from hapstats.plans import jobs

    names = [r.parameter for r in jobs.pollutant_choices(spark, sf0_01_dir).collect()]
    assert names == sorted(names)
    table = [r.median_cancer_risk for r in jobs.risk_stats_table(spark, sf0_01_dir).collect()]
    assert table == sorted(table, reverse=True)
    risks = [r.cancerRisk for r in jobs.site_risk(spark, sf0_01_dir).collect()]
    assert risks == sorted(risks, reverse=True)


def test_command_line_runs_a_query(spark, sf0_001_dir, capsys):
    from hapstats.__main__ import main

    main(["query", "year_list", "--input", sf0_001_dir])
    assert "yr" in capsys.readouterr().out
