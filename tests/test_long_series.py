"""Trend series, non-detects, year spans and national standing against plain versions on rows that exist."""

from __future__ import annotations

import itertools
import math
import statistics

import pytest

from hapstats.operators import nondetects, spans, trends
from hapstats.plans import jobs

SERIES = "aqs_sitecode string, parameter string, method_code string, minYr int, maxYr int, yr int, cancerRisk double"


def series_of(spark, risks):
    """One series per site from (year, risk) pairs."""
    return spark.createDataFrame([(site, "Benzene", "101", min(y for y, _ in points), max(y for y, _ in points), yr, risk)
                                  for site, points in risks.items() for yr, risk in points], SERIES)


RISKS = {
    "rising": [(2000 + i, 1.0 + i) for i in range(8)],
    "ties": [(2000, 1.0), (2001, 1.0), (2003, 2.0), (2004, 2.0), (2004, 2.0), (2005, 1.0 + 1e-12), (2009, 0.5)],
    "flat": [(2000 + i, 3.0) for i in range(6)],
    "unknown": [(2000 + i, None) for i in range(6)],
    "one known": [(2000, 1.0), *((2001 + i, None) for i in range(5))],
    "two methods": [(2000 + i, float(v)) for i in range(6) for v in (i % 3, i % 2)],
}


def plain_significance(points):
    years = sorted({y for y, r in points if r is not None})
    y = {t: statistics.fmean(r for u, r in points if u == t and r is not None) for t in years}
    n = len(years)
    pairs = list(itertools.combinations(years, 2))
    s = sum((round(y[b], 9) > round(y[a], 9)) - (round(y[b], 9) < round(y[a], 9)) for a, b in pairs)
    ties = [sum(round(v, 9) == t for v in y.values()) for t in {round(v, 9) for v in y.values()}]
    var = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in ties)) / 18
    z = ((s > 0) - (s < 0)) * (abs(s) - 1) / math.sqrt(var) if s and var else 0.0 if var else None
    slope = statistics.median((y[b] - y[a]) / (b - a) for a, b in pairs) if pairs else None
    return n, s, z, None if z is None else 2 * (1 - statistics.NormalDist().cdf(abs(z))), slope


def test_significance_equals_brute_force(spark):
    found = {r.aqs_sitecode: tuple(r[3:]) for r in trends.trend_significance(series_of(spark, RISKS)).collect()}
    assert found.keys() == RISKS.keys()
    for site, points in RISKS.items():
        for a, b in zip(found[site], plain_significance(points), strict=True):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (site, found[site])
    assert found["rising"][3] < 0.01 and found["flat"][2] is None


def test_longest_runs_with_repeated_years(spark):
    found = {r.aqs_sitecode: tuple(r[5:]) for r in trends.unbroken_trend_series(series_of(spark, RISKS)).collect()}
    assert found["rising"] == (8, 8, 2000, 2007, [])
    assert found["ties"] == (6, 3, 2003, 2005, [2002, 2006, 2007, 2008])


def test_kaplan_meier_by_hand(spark):
    """Detected 5, 3, 3 and 1; non-detects below 4 and below 0.5."""
    rows = [("a", 5.0, 1.0, 0), ("a", 3.0, 1.0, 0), ("a", 3.0, 1.0, None), ("a", 1.0, 0.2, 0), ("a", 2.0, 4.0, 1), ("a", 0.25, 0.5, 1),
            ("all below", 1.0, 2.0, 1), ("all below", 2.0, 4.0, 1), ("none below", 1.0, 0.1, 0), ("none below", 4.0, 0.1, 0)]
    days = spark.createDataFrame(rows, "k string, value double, limit double, below int")
    found = {r.k: r for r in nondetects.kaplan_meier_means(days, ("k",)).collect()}
    # 5 has 1/6 of all weight; the two 3s have 2/4 of the rest, 1 has 1/2 of what is left then, the last half goes to 0.25.
    left = 5 / 6
    assert math.isclose(found["a"].km_mean, 5 / 6 + 3 * left / 2 + 1 * left / 4 + 0.25 * left / 4)
    assert (found["a"].days, found["a"].nondetects) == (6, 2)
    assert math.isclose(found["all below"].km_mean, 1.5)
    assert math.isclose(found["none below"].km_mean, found["none below"].day_mean)


def test_every_span_equals_its_rows(spark):
    rows = [("Benzene", 2000 + i % 7, 1, ((i * 7919) % 5003) / 10, f"s{i % 900}") for i in range(6000)]
    rows += [("Rare", 2003, 1, 2.0, "s1"), ("Rare", 2003, 0, 9.0, "s2"), ("Rare", 2004, 1, None, "s3")]
    risk = spark.createDataFrame(rows, "parameter string, yr int, carcinogen int, cancerRisk double, aqs_sitecode string")
    found = spans.stats_by_span(spans.yearly_summaries(risk), list(range(2000, 2007))).collect()
    assert len([r for r in found if r.parameter == "Benzene"]) == 28
    assert {(r.first_yr, r.last_yr) for r in found if r.parameter == "Rare"} == {(a, b) for a in range(2000, 2004) for b in range(2003, 2007)}
    for r in found:
        held = [x for x in rows if x[0] == r.parameter and r.first_yr <= x[1] <= r.last_yr and x[2] == 1 and x[3] is not None]
        values, n = sorted(x[3] for x in held), len(held)
        assert (r.n, r.maxRisk) == (n, values[-1]) and math.isclose(r.avgRisk, statistics.fmean(values))
        sites = len({x[4] for x in held})
        assert abs(r.n_sites - sites) <= 0.06 * sites
        for q, x in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert values[max(1, math.floor((q - 0.01) * n)) - 1] <= x <= values[min(n, math.ceil((q + 0.01) * n)) - 1]


def test_spans_are_answered_from_published_summaries(spark, sf0_001_dir, scratch):
    assert jobs.risk_stats_by_year_span(spark, sf0_001_dir, scratch).count() > 0
