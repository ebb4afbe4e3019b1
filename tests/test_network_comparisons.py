"""Comparisons across the whole network, and counts in place of sorting, against plain versions."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hapstats.operators import neighbors, pollutant_sets, ranks


def test_sets_equal_brute_force(spark):
    """More than 64 sites, some of one group, with repeated rows."""
    rng = random.Random(5)
    names = list("abcdefg")
    held = {f"s{i}": {n for n in names if rng.random() < 0.5} for i in range(300)}
    rows = [(s, p) for s, ps in held.items() for p in ps]
    found = pollutant_sets.comparable_sets(spark.createDataFrame(rows + rows[:50], "aqs_sitecode string, parameter string"), 3).collect()
    want = {c: sum(set(c) <= ps for ps in held.values()) for k in (1, 2, 3) for c in itertools.combinations(names, k)}
    assert {tuple(r.pollutants): r.sites for r in found} == {c: n for c, n in want.items() if n} and len(found) == len(want)


def test_nearest_site_equals_brute_force(spark):
    """Clusters, lonely sites, both sides of the date line, a pole, equal positions and a site without position."""
    rng = random.Random(3)
    places = [(40 + rng.gauss(0, 0.05), -75 + rng.gauss(0, 0.05)) for _ in range(60)] + [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(40)]
    places += [(10.0, 179.99), (10.0, -179.99), (89.9, 0.0), (89.9, 180.0), (1.0, 1.0), (1.0, 1.0), (1.0, 1.0), (None, None)]
    rows = [(f"s{i:03}", p, 2019, 1.0 + i, *place) for i, place in enumerate(places) for p in ("Benzene", "Rare") if p == "Benzene" or i in (0, 70)]
    rows.append(("s001", "Alone", 2019, 1.0, *places[1]))
    found = neighbors.nearest_sites(spark.createDataFrame(rows, "aqs_sitecode string, parameter string, yr int, siteRisk double, latitude double, longitude double"))

    def km(a, b):
        (la, lo), (lb, mo) = [[math.radians(v) for v in p] for p in (a, b)]
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    want = {}
    for s, p, _, _, *place in rows:
        others = [(round(km(place, q[4:]), 3), q[0]) for q in rows if q[1] == p and q[0] != s and q[4] is not None] if place[0] is not None else []
        if others:
            want[s, p] = min(others)[1]
    got = {(r.aqs_sitecode, r.parameter): r.nearest_site for r in found.collect()}
    assert got == want and ("s001", "Alone") not in got


def test_exact_quantiles_of_large_groups(spark, monkeypatch):
    """Ranges stay open for several passes; values span all magnitudes, repeat, or are nearly equal."""
    monkeypatch.setattr(ranks, "SORTED_ROWS", 20)
    monkeypatch.setattr(ranks, "RANGES", 64)
    rng = random.Random(1)
    groups = {
        "even": [rng.random() for _ in range(3000)],
        "magnitudes": [rng.choice((-1, 1)) * 10 ** rng.uniform(-300, 300) for _ in range(2000)],
        "ties": [float(rng.randint(0, 3)) for _ in range(2000)] + [-0.0, 0.0],
        "close": [1.0 + i * 2.0 ** -52 for i in range(500)],
        "one": [7.0], "two": [1.0, 2.0],
    }
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [("even", None), ("even", float("nan")), ("none", None), (None, 1.0)]
    shares = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "high": 1.0}
    found = {r.k: r for r in ranks.exact_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", shares).collect()}
    assert found.keys() == groups.keys()
    for k, values in groups.items():
        assert found[k].n == len(values)
        for name, share in shares.items():
            assert math.isclose(found[k][name], np.quantile(values, share), rel_tol=1e-12, abs_tol=1e-300), (k, name)


def test_positions_give_every_row_once(spark):
    rows = [(i * 7919 % 1000 // 3, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    placed = ranks.with_positions(df, [F.desc("a"), F.col("b")]).collect()
    assert [(r.a, r.b) for r in sorted(placed, key=lambda r: r.position)] == sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted(r.position for r in placed) == list(range(1, 5001))
    assert ranks.with_positions(df.limit(0), [F.col("a")]).count() == 0
