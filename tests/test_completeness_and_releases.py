"""Annual means between releases, and annual summary files with difficult text."""

from __future__ import annotations

import duckdb
import pytest

from hapstats.operators import rollup
from hapstats.plans import jobs
from tests.helpers import rows_equal, spark_rows

KEYS = "aqs_sitecode, parameter_code, parameter, method_code, yr"


def test_changes_between_releases_by_hand(spark):
    schema = ("aqs_sitecode string, parameter_code string, parameter string, method_code string, yr int, "
              "yr_avg double, countYr long, yrCountBelowMDL long")

    def rows(*values):
        return spark.createDataFrame([(site, "1", "Benzene", "101", 2019, avg, n, below) for site, avg, n, below in values], schema)

    old = rows(("same", 1.0, 60, 3), ("gone", 1.0, 60, 3), ("below", 1.0, 60, 3), ("now known", None, 60, 3), ("unknown", None, 60, 3))
    new = rows(("same", 1.0 + 1e-12, 60, 3), ("new", 2.0, 50, 0), ("below", 1.0, 60, 4), ("now known", 1.0, 60, 3), ("unknown", None, 60, 3))
    found = {r.aqs_sitecode: r.change for r in rollup.changed_annual_means(old, new).collect()}
    assert found == {"gone": "withdrawn", "new": "added", "below": "revised", "now known": "revised"}


def test_trend_view_draws_the_points_of_the_trend_chart(spark, sf0_01_dir):
    view = jobs.published_trend_view(spark, sf0_01_dir, pollutant="Chromium PM2.5 LC", methods=())
    columns = ["aqs_sitecode", "method_code", "yr", "cancerRisk", "MDL_type", "highlight"]
    drawn = spark_rows(view.where("drawn").select(columns))
    assert drawn and rows_equal(drawn, spark_rows(jobs.trend_chart(spark, sf0_01_dir, pollutant="Chromium PM2.5 LC")))
