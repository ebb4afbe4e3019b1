"""Trend requests and pages of the statistics table over a hand-made annual risk table."""

from __future__ import annotations

import pytest

from hapstats.plans import serving
from hapstats.plans.chain import ToxicsChain

SITES = [f"06037{i:04d}" for i in range(1, 8)]
YEARS = range(2012, 2019)


@pytest.fixture(scope="module")
def chain(spark, sf0_001_dir):
    """Made-up risks: seven sites with two methods of Benzene, and twelve more pollutants at five sites in 2019."""
    source = ToxicsChain.from_dir(spark, sf0_001_dir)
    schema = source.annual_risk.schema

    def row(site, parameter, method, yr, risk):
        given = dict(aqs_sitecode=site, parameter_code="45201", parameter=parameter, method_code=method, yr=yr, yr_avg=risk,
                     countYr=60, yrCountBelowMDL=0, yrCount=60, countQtr=4, pctBelowMDL=0.0, yrComplete=1, carcinogen=1, cancerRisk=risk)
        return tuple(given.get(c) for c in schema.names)

    rows = [row(site, "Benzene", method, yr, 1.0 + i + (yr - 2012) / 10 + (method == "176") / 100)
            for i, site in enumerate(SITES) for yr in YEARS for method in ("150", "176") if method == "150" or i < 2]
    rows += [row(site, "Benzene", "999", 2012, 50.0) for site in SITES]
    rows += [row(site, f"Pollutant {k:02d}", "150", 2019, 2.0 + k + i / 10) for k in range(12) for i, site in enumerate(SITES[:5])]
    made = ToxicsChain(source.tables, materialize=False).use("annual_risk", spark.createDataFrame(rows, schema))
    return made.use("site_list", spark.createDataFrame(
        [(s, 34.0 + i, -118.0, None, None, None, f"site {i}") for i, s in enumerate(SITES)], source.site_list.schema))


def test_methods_offered_have_a_series(chain):
    assert [r.method_code for r in serving.method_choices(chain, "Benzene").collect()] == ["150", "176"]


def test_no_chosen_method_means_all(chain):
    everything = serving.trend_series(chain, "Benzene")
    assert everything.count() == 7 * 7 + 2 * 7
    assert serving.trend_series_by_method(chain, "Benzene", ()).count() == everything.count()
    chosen = serving.trend_series_by_method(chain, "Benzene", ("176",)).collect()
    assert {(r.aqs_sitecode, r.yr) for r in chosen} == {(s, y) for s in SITES[:2] for y in YEARS}


def test_chart_highlights_the_five_highest_sites(chain):
    top = serving.trend_top5_sites(chain, "Benzene").collect()
    assert [(r.aqs_sitecode, r["rank"]) for r in top] == [(s, i + 1) for i, s in enumerate(reversed(SITES[2:]))]
    points = serving.trend_chart(chain, "Benzene").collect()
    assert len(points) == 63 and {r.aqs_sitecode for r in points if r.highlight} == set(SITES[2:])


def test_map_places_every_site_of_a_series(chain):
    places = {r.aqs_sitecode: r for r in serving.trend_site_map(chain, "Benzene").collect()}
    assert places.keys() == set(SITES)
    assert (places[SITES[0]].latitude, places[SITES[0]].trendCounts, places[SITES[3]].trendCounts) == (34.0, 2, 1)
    assert places[SITES[3]].category == "5+ year trend site" and places[SITES[3]].local_site_name == "site 3"


def test_pages_hold_every_ranked_pollutant_once(chain):
    table = [r.parameter for r in serving.risk_stats_table(chain, 2019).collect()]
    pages = [serving.risk_stats_page(chain, 2019, page).orderBy("position").collect() for page in (1, 2, 3)]
    assert [len(p) for p in pages] == [10, 2, 0]
    assert [r.parameter for p in pages for r in p] == table == [f"Pollutant {k:02d}" for k in reversed(range(12))]
    assert [r.position for p in pages for r in p] == list(range(1, 13))
