"""Approximate statistics checked against exact values computed from the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

from hapstats.plans import jobs


def _groups(spark, data_dir):
    rows = jobs.annual_risk(spark, data_dir).where("carcinogen = 1").select(
        "parameter", "yr", "cancerRisk", "aqs_sitecode").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.parameter, r.yr)].append(r)
    return groups


def _within_rank(value, values, q):
    xs = sorted(values)
    n = len(xs)
    a = max(1, math.floor((q - 0.01) * n))
    b = min(n, math.ceil((q + 0.01) * n))
    return xs[a - 1] <= value <= xs[b - 1]


def test_approximate_median_is_within_one_percent_rank(spark, sf0_01_dir):
    groups = _groups(spark, sf0_01_dir)
    exact = {(r.parameter, r.yr): r for r in jobs.annual_risk_stats(spark, sf0_01_dir).collect()}
    approx = jobs.annual_risk_stats_approx(spark, sf0_01_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.parameter, r.yr)]
        assert (r.countSites, r.countAbove1, r.maxRisk, r.MDL_Category) == (
            e.countSites, e.countAbove1, e.maxRisk, e.MDL_Category)
        values = [g.cancerRisk for g in groups[(r.parameter, r.yr)] if g.cancerRisk is not None]
        if not values:
            assert r.medRisk is None
        else:
            xs = sorted(values)
            n = len(xs)
            a, b = max(1, math.floor(0.49 * n)), min(n, math.ceil(0.51 * n))
            assert xs[a - 1] <= r.medRisk <= xs[b - 1]


def test_approximate_quartiles_are_within_one_percent_rank(spark, sf0_01_dir):
    groups = _groups(spark, sf0_01_dir)
    out = jobs.risk_quantiles_approx(spark, sf0_01_dir).collect()
    non_empty = {k for k, rows in groups.items() if any(g.cancerRisk is not None for g in rows)}
    assert {(r.parameter, r.yr) for r in out} == non_empty
    for r in out:
        values = [g.cancerRisk for g in groups[(r.parameter, r.yr)] if g.cancerRisk is not None]
        assert r.n == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _within_rank(v, values, q)


def test_approximate_distinct_sites_within_six_percent(spark, sf0_01_dir):
    groups = _groups(spark, sf0_01_dir)
    out = jobs.distinct_sites_approx(spark, sf0_01_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        rows = groups[(r.parameter, r.yr)]
        assert r.n_rows == len(rows)
        exact = len({g.aqs_sitecode for g in rows})
        assert abs(r.n_sites - exact) <= 0.06 * exact
