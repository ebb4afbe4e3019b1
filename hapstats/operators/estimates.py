"""Risk of pollutants that a site did not measure, from an additive model of the logarithm of risk.

Every site has an effect and so has every pollutant and year; their sum fits the
logarithms of all measured risks by least squares.  Given the site effects, those of
the pollutants are plain means, so only the sites are solved for, by conjugate
gradients: each pass is two aggregations over the measured values, and a few passes
are enough because most sites share many pollutants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hapstats.functions.materialize import stored

SITE = "aqs_sitecode"
GROUP = ["parameter", "yr"]
#: The fit ends when the squared error left is this share of the squared logarithms.
LEFT_OVER = 1e-28
MOST_PASSES = 1000


def _total(df: DataFrame, value: Column) -> float:
    return df.agg(F.sum(value)).first()[0] or 0.0


def _deviations(cells: DataFrame, column: str) -> DataFrame:
    """Per site: its number of values, and the sum of their distances from the mean of their pollutant and year."""
    means = cells.groupBy(*GROUP).agg(F.avg(column).alias("mean"))
    return cells.join(means, GROUP).groupBy(SITE).agg(F.count("*").alias("n"), F.sum(F.col(column) - F.col("mean")).alias("deviation"))


def _site_effects(cells: DataFrame) -> DataFrame:
    """Effect of every site, up to a constant for each set of connected sites."""
    rest = F.col("rest")
    sites = stored(_deviations(cells, "logRisk").select(
        SITE, "n", F.lit(0.0).alias("effect"), F.col("deviation").alias("rest"), (F.col("deviation") / F.col("n")).alias("step")))
    enough = LEFT_OVER * _total(cells, F.col("logRisk") ** 2)
    left = _total(sites, rest * rest / F.col("n"))
    for _ in range(MOST_PASSES):
        if left <= enough:
            return sites.select(SITE, "effect")
        moved = _deviations(cells.join(sites.select(SITE, "step"), SITE), "step").select(SITE, "deviation")
        sites = stored(sites.join(moved, SITE))
        length = left / _total(sites, F.col("step") * F.col("deviation"))
        sites = sites.withColumns({"effect": F.col("effect") + length * F.col("step"), "rest": rest - length * F.col("deviation")})
        before, left = left, _total(sites, rest * rest / F.col("n"))
        sites = sites.withColumn("step", rest / F.col("n") + left / before * F.col("step")).drop("deviation")
    raise ArithmeticError(f"the site effects did not settle in {MOST_PASSES} passes")


def _connected_sites(cells: DataFrame) -> DataFrame:
    """The smallest site that each site reaches over shared pollutants and years, as ``least``."""
    sites = stored(cells.select(SITE, F.col(SITE).alias("least")).distinct())
    while True:
        shared = cells.join(sites, SITE).groupBy(*GROUP).agg(F.min("least").alias("near"))
        near = cells.join(shared, GROUP).groupBy(SITE).agg(F.min("near").alias("near"))
        # Going on from the site found so far doubles the reach of each pass.
        further = sites.select(F.col(SITE).alias("near"), F.col("least").alias("further"))
        found = stored(sites.join(near, SITE).join(further, "near").select(SITE, F.col("least").alias("before"), F.col("further").alias("least")))
        sites = found.select(SITE, "least")
        if found.filter("least != before").isEmpty():
            return sites


def unmeasured_risks(site_risk: DataFrame) -> DataFrame:
    """Estimated risk of every pollutant that others measured in a year and a site with other results did not.

    ``site_risk`` has one positive ``siteRisk`` per aqs_sitecode, parameter and yr.
    ``measured`` counts the site's pollutants of that year.  The estimate is null if no
    chain of shared pollutants and years connects the site with those who measured it.
    """
    cells = stored(site_risk.select(SITE, *GROUP, F.log("siteRisk").alias("logRisk")))
    sites = stored(_site_effects(cells).join(_connected_sites(cells), SITE))
    pollutants = cells.join(sites, SITE).groupBy(*GROUP).agg(
        F.avg(F.col("logRisk") - F.col("effect")).alias("level"), F.min("least").alias("measuredBy"))
    site_years = cells.groupBy(SITE, "yr").agg(F.count("*").alias("measured")).join(sites, SITE)
    estimate = F.when(F.col("least") == F.col("measuredBy"), F.exp(F.col("effect") + F.col("level")))
    return (site_years.join(pollutants, "yr").join(cells, [SITE, *GROUP], "left_anti")
            .select(SITE, "yr", "parameter", "measured", estimate.alias("estimatedRisk")))
