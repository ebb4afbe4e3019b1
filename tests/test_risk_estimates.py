"""Estimates for unmeasured pollutants against a dense least-squares solver."""

from __future__ import annotations

import math
import random

import numpy as np

from hapstats.operators import estimates
from hapstats.plans import jobs

SCHEMA = "aqs_sitecode string, parameter string, yr int, siteRisk double"


def dense(rows):
    """(site, year, pollutant) -> (measured, estimate or None), by one matrix over all sites and pollutants."""
    sites, groups = sorted({r[0] for r in rows}), sorted({r[1:3] for r in rows})
    matrix = np.zeros((len(rows), len(sites) + len(groups)))
    root = {x: x for x in (*sites, *groups)}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (s, p, y, _) in enumerate(rows):
        matrix[i, [sites.index(s), len(sites) + groups.index((p, y))]] = 1
        root[find(s)] = find((p, y))
    effect = np.linalg.lstsq(matrix, np.log([r[3] for r in rows]), rcond=None)[0]
    held, out = {r[:3] for r in rows}, {}
    for s, y in {(r[0], r[2]) for r in rows}:
        for p, other in groups:
            if other == y and (s, p, y) not in held:
                known = find(s) == find((p, y))
                value = math.exp(effect[sites.index(s)] + effect[len(sites) + groups.index((p, y))]) if known else None
                out[s, y, p] = sum(h[0] == s and h[2] == y for h in held), value
    return out


def same(found, want):
    got = {(r.aqs_sitecode, r.yr, r.parameter): (r.measured, r.estimatedRisk) for r in found}
    assert got.keys() == want.keys() and len(got) == len(found)
    for key, (measured, value) in want.items():
        assert got[key][0] == measured
        assert got[key][1] is None if value is None else math.isclose(got[key][1], value, rel_tol=1e-8), key


def test_estimates_equal_a_dense_solver(spark):
    """A well-connected part, a long chain of sites, and two sites that share nothing with the rest in the same year."""
    rng = random.Random(4)
    rows = [(f"a{s}", p, y, math.exp(rng.gauss(0, 2))) for s in range(8) for p in "ABCDE" for y in (2018, 2019) if rng.random() < 0.6]
    rows += [(f"c{s:02}", f"link{k}", 2018, math.exp(rng.gauss(0, 2))) for s in range(12) for k in (s, s + 1)]
    rows += [("z1", "Y", 2019, 3.0), ("z2", "Y", 2019, 5.0), ("z2", "Z", 2019, 7.0)]
    want = dense(rows)
    assert {v is None for _, v in want.values()} == {True, False}
    same(estimates.unmeasured_risks(spark.createDataFrame(rows, SCHEMA)).collect(), want)


def test_scaling_a_pollutant_scales_only_its_estimates(spark):
    rows = [("s1", "A", 2019, 1.0), ("s1", "B", 2019, 2.0), ("s2", "A", 2019, 3.0), ("s3", "B", 2019, 1.5)]
    once, scaled = ({r.parameter: r.estimatedRisk for r in estimates.unmeasured_risks(spark.createDataFrame(
        [(s, p, y, v * (k if p == "B" else 1)) for s, p, y, v in rows], SCHEMA)).collect()} for k in (1, 10))
    assert math.isclose(scaled["B"], 10 * once["B"]) and math.isclose(scaled["A"], once["A"]) and math.isclose(once["B"], 6.0)


def test_no_measured_risk_gives_no_estimate(spark):
    assert estimates.unmeasured_risks(spark.createDataFrame([], SCHEMA)).count() == 0
    assert estimates.unmeasured_risks(spark.createDataFrame([("s", "A", 2019, 1.0)], SCHEMA)).count() == 0


def test_estimates_over_the_tables(spark, sf0_01_dir):
    rows = [(r.aqs_sitecode, r.parameter, r.yr, r.siteRisk) for r in jobs.site_national_standing(spark, sf0_01_dir).collect()]
    want = dense(rows)
    found = jobs.unmeasured_risk_estimates(spark, sf0_01_dir)
    assert found.columns == ["aqs_sitecode", "yr", "parameter", "measured", "estimatedRisk"] and want
    same(found.collect(), want)
