"""Site list, long-term trend series, risk-species sites and site categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hapstats.constants import MIN_RISK_SPECIES, MIN_TREND_YEARS, RISK_SPECIES, SITE_CATEGORIES
from hapstats.functions.bins import MDL_TYPE_LABELS, pct_bin, pct_bin_ord
from hapstats.functions.nulls import strict_avg, strict_sum
from hapstats.sources.tables import site_code

SITE_COLUMNS = (
    "latitude", "longitude", "elevation", "land_use", "location_setting", "local_site_name",
)
TREND_KEYS = ("aqs_sitecode", "parameter", "method_code")


def site_list(risk: DataFrame, monitor_sites: DataFrame) -> DataFrame:
    """Sites with annual risk rows and their attributes from the site list (NULL if absent)."""
    sites = monitor_sites.select(site_code().alias("aqs_sitecode"), *SITE_COLUMNS)
    return risk.select("aqs_sitecode").distinct().join(sites, "aqs_sitecode", "left")


def trend_count(risk: DataFrame) -> DataFrame:
    """Site-pollutant-method series with more than four years spanning more than four years."""
    return (
        risk.groupBy(*TREND_KEYS)
        .agg(F.count(F.lit(1)).alias("count"), F.min("yr").alias("minYr"),
             F.max("yr").alias("maxYr"))
        .where((F.col("count") >= MIN_TREND_YEARS)
               & (F.col("maxYr") - F.col("minYr") >= MIN_TREND_YEARS))
        .withColumn("trendLength", F.col("maxYr") - F.col("minYr"))
    )


def trend_data(trends: DataFrame, risk: DataFrame) -> DataFrame:
    """Annual risk rows of every trend series, with a detection-limit class label."""
    risk_cols = [c for c in risk.columns if c not in TREND_KEYS]
    return (
        trends.join(risk, list(TREND_KEYS), "inner")
        .select(*trends.columns, *risk_cols)
        .withColumns({
            "MDL_type": pct_bin("pctBelowMDL", MDL_TYPE_LABELS, capped=False),
            "MDL_type_ord": pct_bin_ord("pctBelowMDL", capped=False),
        })
    )


def trend_sites(trends: DataFrame) -> DataFrame:
    """Number of trend series per site."""
    return trends.groupBy("aqs_sitecode").agg(F.count(F.lit(1)).alias("trendCounts"))


def risk_sites(risk: DataFrame) -> DataFrame:
    """Sites measuring at least five of the twelve risk-driver pollutants, with summed risk."""
    per_param = (
        risk.where(F.col("parameter").isin(*RISK_SPECIES))
        .groupBy("aqs_sitecode", "parameter")
        .agg(strict_avg("cancerRisk").alias("avgRisk"))
    )
    return (
        per_param.groupBy("aqs_sitecode")
        .agg(F.count(F.lit(1)).alias("countParams"), strict_sum("avgRisk").alias("sumRisk"))
        .where(F.col("countParams") >= MIN_RISK_SPECIES)
    )


def site_category(sites: DataFrame, trend_site_counts: DataFrame, species_sites: DataFrame):
    """Site list with trend and risk-species counts and a four-way category."""
    t, r = F.col("trendCounts"), F.col("countParams")
    category = (
        F.when(t.isNull() & r.isNotNull(), F.lit(SITE_CATEGORIES[2]))
        .when(r.isNull() & t.isNotNull(), F.lit(SITE_CATEGORIES[1]))
        .when(r.isNull() & t.isNull(), F.lit(SITE_CATEGORIES[3]))
        .otherwise(F.lit(SITE_CATEGORIES[0]))
    )
    order = F.lit(None).cast("int")
    for i, label in reversed(list(enumerate(SITE_CATEGORIES, start=1))):
        order = F.when(F.col("category") == label, F.lit(i)).otherwise(order)
    return (
        sites.join(trend_site_counts, "aqs_sitecode", "left")
        .join(species_sites, "aqs_sitecode", "left")
        .withColumn("category", category)
        .withColumn("category_ord", order)
    )


def year_list(risk: DataFrame) -> DataFrame:
    """Years that have annual risk rows."""
    return risk.select("yr").distinct()


def site_trend_slopes(trend_data: DataFrame) -> DataFrame:
    """Change of cancer risk per year of every trend series, by least squares, ranked per pollutant.

    Rank 1 is the steepest fall.  A series with known risk in fewer than two years
    has neither slope nor rank.
    """
    known = F.col("cancerRisk").isNotNull()
    slopes = trend_data.groupBy("aqs_sitecode", "parameter", "method_code", "minYr", "maxYr").agg(
        F.count("cancerRisk").alias("points"),
        F.when(F.max(F.when(known, F.col("yr"))) > F.min(F.when(known, F.col("yr"))), F.regr_slope("cancerRisk", "yr")).alias("slope"))
    order = Window.partitionBy("parameter").orderBy(F.round("slope", 9).asc_nulls_last())
    return slopes.withColumn("improvement_rank", F.when(F.col("slope").isNotNull(), F.rank().over(order)))
