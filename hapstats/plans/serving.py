"""Parameterized queries behind the dashboard: ranking, site context, trends, maps.

Each function takes a :class:`ToxicsChain` and request parameters and returns a
DataFrame; nothing is collected to the driver.  Single-value parameters (the
default site, the top sites of a chart) are derived as small DataFrames and
joined, so the work stays on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hapstats.constants import (
    DEFAULT_METHODS,
    DEFAULT_POLLUTANT,
    DEFAULT_SPECIES,
    DEFAULT_YEAR,
    PAGE_SIZE,
    RANKING_RISK_RANGE,
    TOP_SITES,
    TREND_YEAR_RANGE,
)
from hapstats.functions.bins import (
    MDL_CATEGORY_LABELS,
    MDL_CATEGORY_SHORT_LABELS,
    pct_bin,
    round_half_even,
)
from hapstats.functions.nulls import strict_max
from hapstats.operators.boxstats import log_boxstats
from hapstats.plans.chain import ToxicsChain


def _year(year) -> int:
    """Years arrive as text from selectors; compare them as integers."""
    return int(year)


# --- national ranking of one year ---------------------------------------------


def _ranked_stats(chain: ToxicsChain, year=None) -> DataFrame:
    """Statistics rows with more than three sites above 1 in a million, ranked per year.

    The window partitions by year; a partition is one year's pollutant list.
    """
    stats = chain.annual_risk_stats.where(F.col("countAbove1") > 3)
    if year is not None:
        stats = stats.where(F.col("yr") == _year(year))
    order = Window.partitionBy("yr").orderBy(
        F.col("medRisk").desc_nulls_last(), F.col("parameter").asc()
    )
    return stats.withColumn("rank_ord", F.row_number().over(order))


def pollutant_ranking(chain: ToxicsChain, year=DEFAULT_YEAR) -> DataFrame:
    """Site-level risk rows of the ranked pollutants of one year, with their rank."""
    stats = _ranked_stats(chain, year).select(
        "parameter", "yr", "rank_ord", "countSites", "medRisk", "maxRisk", "MDL_Category"
    )
    rows = chain.annual_risk.where(F.col("yr") == _year(year)).select(
        "parameter", "yr", "aqs_sitecode", "method_code", "cancerRisk", "pctBelowMDL"
    )
    return stats.join(rows, ["parameter", "yr"], "inner").withColumn(
        "MDL_Category2", pct_bin("pctBelowMDL", MDL_CATEGORY_LABELS, capped=True)
    )


def pollutant_ranking_boxstats(chain: ToxicsChain, year=DEFAULT_YEAR) -> DataFrame:
    """Log-scale box statistics per ranked pollutant inside the chart's risk range."""
    lo, hi = RANKING_RISK_RANGE
    ranked = pollutant_ranking(chain, year)
    values = ranked.where(F.col("cancerRisk").between(lo, hi))
    return log_boxstats(values, ["parameter", "rank_ord", "countSites"], "cancerRisk").select(
        "parameter", "rank_ord", "countSites",
        "n", "lower_whisker", "q1", "median", "q3", "upper_whisker", "n_outliers",
    )


_TABLE_COLUMNS = (
    "parameter", "Year", "site_count", "site_count_above_1", "site_count_above_100",
    "mean_cancer_risk", "max_cancer_risk", "median_cancer_risk", "pct_below_mdl",
)


def _stats_table(stats: DataFrame) -> DataFrame:
    return stats.select(
        "parameter",
        F.col("yr").alias("Year"),
        F.col("countSites").alias("site_count"),
        F.col("countAbove1").alias("site_count_above_1"),
        F.col("countAbove100").alias("site_count_above_100"),
        round_half_even("avgRisk").alias("mean_cancer_risk"),
        round_half_even("maxRisk").alias("max_cancer_risk"),
        round_half_even("medRisk").alias("median_cancer_risk"),
        round_half_even("avgPctBelowMDL").alias("pct_below_mdl"),
        "rank_ord",
    )


def risk_stats_table(chain: ToxicsChain, year=DEFAULT_YEAR) -> DataFrame:
    """Rounded national statistics of the ranked pollutants of one year, by median risk."""
    return _stats_table(_ranked_stats(chain, year)).orderBy("rank_ord").select(*_TABLE_COLUMNS)


def risk_stats_page(chain: ToxicsChain, year=DEFAULT_YEAR, page: int = 2) -> DataFrame:
    """One page of ten rows of the statistics table, ordered by median risk then name."""
    first = PAGE_SIZE * (int(page) - 1) + 1
    table = _stats_table(_ranked_stats(chain, year))
    return table.where(F.col("rank_ord").between(first, first + PAGE_SIZE - 1)).select(
        F.col("rank_ord").alias("position"), *_TABLE_COLUMNS
    )


def pollutant_ranking_all_years(chain: ToxicsChain) -> DataFrame:
    """For every year, the ranked pollutants by median risk."""
    return _ranked_stats(chain).select(
        "parameter", "yr", "medRisk", "countSites", F.col("rank_ord").alias("rank")
    )


# --- sites sharing a set of pollutants ----------------------------------------


def _species_sites(chain: ToxicsChain, species, year=None) -> DataFrame:
    species = list(dict.fromkeys(species))
    rows = chain.annual_risk.where(F.col("parameter").isin(species))
    if year is not None:
        rows = rows.where(F.col("yr") == _year(year))
    return (
        rows.groupBy("aqs_sitecode", "yr")
        .agg(F.countDistinct("parameter").alias("countParams_x"))
        .where(F.col("countParams_x") == len(species))
    )


def sites_with_all_species_by_year(chain: ToxicsChain, species=DEFAULT_SPECIES) -> DataFrame:
    """Per year, the sites that measured every chosen pollutant."""
    return _species_sites(chain, species)


def sites_with_all_species(chain: ToxicsChain, species=DEFAULT_SPECIES, year=DEFAULT_YEAR):
    """Sites that measured every chosen pollutant in one year, with map attributes."""
    cat = chain.site_category.select(
        "aqs_sitecode", "latitude", "longitude", "local_site_name", "trendCounts",
        F.col("countParams").alias("countParams_y"), "sumRisk", "category",
    )
    return _species_sites(chain, species, year).join(cat, "aqs_sitecode", "left").select(
        "aqs_sitecode", "yr", "countParams_x", "latitude", "longitude", "local_site_name",
        "trendCounts", "countParams_y", "sumRisk", "category",
    )


def _page(rows: DataFrame, page) -> DataFrame:
    """One page of ten rows, ordered by site code."""
    return rows.orderBy("aqs_sitecode").offset(PAGE_SIZE * (int(page) - 1)).limit(PAGE_SIZE)


def sites_with_all_species_page(chain: ToxicsChain, species=DEFAULT_SPECIES, year=DEFAULT_YEAR, page=1) -> DataFrame:
    """One page of the table of sites that measured every chosen pollutant."""
    return _page(sites_with_all_species(chain, species, year), page)


def risk_values(chain: ToxicsChain, species=DEFAULT_SPECIES, year=DEFAULT_YEAR) -> DataFrame:
    """Risk of each chosen pollutant at the sites that measured all of them (stacked bars)."""
    species = list(dict.fromkeys(species))
    sites = sites_with_all_species(chain, species, year).select(
        "aqs_sitecode", "yr", "countParams_x", "category"
    )
    rows = chain.annual_risk.where(
        (F.col("yr") == _year(year)) & F.col("parameter").isin(species)
    ).select("aqs_sitecode", "yr", "parameter", "method_code", "cancerRisk", "pctBelowMDL")
    return rows.join(sites, ["aqs_sitecode", "yr"], "inner").select(
        "aqs_sitecode", "yr", "parameter", "method_code", "cancerRisk", "pctBelowMDL",
        "countParams_x", "category",
    )


def risk_totals(chain: ToxicsChain, species=DEFAULT_SPECIES, year=DEFAULT_YEAR) -> DataFrame:
    """Summed risk per site over the chosen pollutants: the height of each stacked bar."""
    return risk_values(chain, species, year).groupBy("aqs_sitecode").agg(
        F.sum("cancerRisk").alias("totalRisk"), F.count("cancerRisk").alias("segments")
    )


# --- one year, one site --------------------------------------------------------


def year_risk(chain: ToxicsChain, year=DEFAULT_YEAR) -> DataFrame:
    """All annual risk rows of one year."""
    return chain.annual_risk.where(F.col("yr") == _year(year)).select(
        "aqs_sitecode", "parameter_code", "parameter", "method_code", "yr", "yr_avg",
        "pctBelowMDL", "cancer_URE", "carcinogen", "cancerRisk", "hazard",
    )


def context_sites(chain: ToxicsChain, year=DEFAULT_YEAR) -> DataFrame:
    """Distinct sites with risk rows in one year, with coordinates and name for the map."""
    return (
        year_risk(chain, year).select("aqs_sitecode").distinct()
        .join(chain.site_list, "aqs_sitecode", "left")
        .select("aqs_sitecode", "latitude", "longitude",
                F.col("local_site_name").alias("site_name"))
        .distinct()
    )


def context_sites_page(chain: ToxicsChain, year=DEFAULT_YEAR, page=1) -> DataFrame:
    """One page of the table of sites with risk rows in one year."""
    return _page(context_sites(chain, year), page)


def busiest_site(chain: ToxicsChain, year=DEFAULT_YEAR) -> DataFrame:
    """One-row frame: the site with most risk rows in the year, ties to the smallest code."""
    return (
        chain.annual_risk.where(F.col("yr") == _year(year))
        .groupBy("aqs_sitecode").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("aqs_sitecode").asc())
        .limit(1)
        .select("aqs_sitecode")
    )


def _site_year_rows(chain: ToxicsChain, site, year) -> DataFrame:
    rows = chain.annual_risk.where(F.col("yr") == _year(year))
    if site is None:
        return rows.join(busiest_site(chain, year), "aqs_sitecode", "left_semi")
    return rows.where(F.col("aqs_sitecode") == site)


def site_risk(chain: ToxicsChain, site=None, year=DEFAULT_YEAR) -> DataFrame:
    """Positive cancer risks of one site in one year, rounded to one decimal, largest first."""
    return _site_year_rows(chain, site, year).where(F.col("cancerRisk") > 0).select(
        "parameter", "aqs_sitecode", "method_code", "cancer_URE",
        round_half_even("cancerRisk").alias("cancerRisk"),
        round_half_even("pctBelowMDL").alias("pct_below_mdl"),
    ).orderBy(F.col("cancerRisk").desc(), "parameter", "method_code")


def site_in_context(chain: ToxicsChain, site=None, year=DEFAULT_YEAR) -> DataFrame:
    """National risk rows of the year for the pollutants the chosen site has."""
    params = site_risk(chain, site, year).select("parameter").distinct()
    return (
        chain.annual_risk.where(F.col("yr") == _year(year))
        .join(params, "parameter", "left_semi")
        .select(
            "aqs_sitecode", "parameter", "method_code", "yr", "cancerRisk", "pctBelowMDL",
            pct_bin("pctBelowMDL", MDL_CATEGORY_SHORT_LABELS, capped=True).alias("MDL_Category2"),
        )
    )


def site_context_boxstats(chain: ToxicsChain, site=None, year=DEFAULT_YEAR) -> DataFrame:
    """Log-scale box statistics of each of the chosen site's pollutants, nationally."""
    values = site_in_context(chain, site, year).where(F.col("cancerRisk") > 0)
    return log_boxstats(values, ["parameter"], "cancerRisk")


def site_risk_all_years(chain: ToxicsChain) -> DataFrame:
    """Ranked, rounded positive risks of every site and year, for site pages.

    The window partitions by site and year: a partition holds one site-year's
    pollutant-method rows.
    """
    rows = chain.annual_risk.where(F.col("cancerRisk") > 0).select(
        "aqs_sitecode", "yr", "parameter", "method_code", "cancer_URE",
        round_half_even("cancerRisk").alias("cancerRisk"),
        round_half_even("pctBelowMDL").alias("pct_below_mdl"),
    )
    order = Window.partitionBy("aqs_sitecode", "yr").orderBy(
        F.col("cancerRisk").desc(), "parameter", "method_code", "cancer_URE"
    )
    return rows.withColumn("rank", F.row_number().over(order)).select(
        "aqs_sitecode", "yr", "rank", "parameter", "method_code", "cancer_URE", "cancerRisk",
        "pct_below_mdl",
    )


# --- choices and trends ----------------------------------------------------------


def pollutant_choices(chain: ToxicsChain) -> DataFrame:
    """Distinct carcinogen names offered for selection, in ascending order."""
    return chain.carcinogens.select("parameter").distinct().orderBy(F.asc_nulls_last("parameter"))


def year_choices(chain: ToxicsChain) -> DataFrame:
    """Years offered for selection, in ascending order."""
    return chain.year_list.orderBy("yr")


def method_choices(chain: ToxicsChain, pollutant=DEFAULT_POLLUTANT) -> DataFrame:
    """Method codes with a trend series for one pollutant, in ascending order."""
    return (
        chain.trend_count.where(F.col("parameter") == pollutant).select("method_code").distinct()
        .orderBy(F.asc_nulls_last("method_code"))
    )


TREND_SERIES_COLUMNS = (
    "aqs_sitecode", "parameter", "method_code", "count", "minYr", "maxYr", "trendLength",
    "parameter_code", "yr", "yr_avg", "pctBelowMDL", "cancer_URE", "carcinogen", "cancerRisk",
    "hazard", "MDL_type", "MDL_type_ord",
)


def trend_series_by_method(chain: ToxicsChain, pollutant=DEFAULT_POLLUTANT,
                           methods=DEFAULT_METHODS) -> DataFrame:
    """Trend rows of one pollutant, restricted to the chosen methods (none chosen = all)."""
    rows = chain.trend_data.where(F.col("parameter") == pollutant)
    if methods:
        rows = rows.where(F.col("method_code").isin(list(methods)))
    return rows.select(*TREND_SERIES_COLUMNS)


def trend_series(chain: ToxicsChain, pollutant=DEFAULT_POLLUTANT) -> DataFrame:
    """All trend rows of one pollutant across sites, years and methods."""
    return trend_series_by_method(chain, pollutant, methods=())


def _top_sites(series: DataFrame, keys) -> DataFrame:
    keys = list(keys)
    return (
        series.groupBy(*keys, "aqs_sitecode")
        .agg(strict_max("cancerRisk").alias("maxRisk"))
        .where(F.col("maxRisk").isNotNull())
    )


def trend_top5_sites(chain: ToxicsChain, pollutant=DEFAULT_POLLUTANT, methods=()) -> DataFrame:
    """The five sites whose trend series reach the highest risk for one pollutant.

    ``orderBy().limit()`` plans a per-partition top-k merged once, never a full sort.
    """
    top = (
        _top_sites(trend_series_by_method(chain, pollutant, methods), [])
        .orderBy(F.col("maxRisk").desc(), F.col("aqs_sitecode").asc())
        .limit(TOP_SITES)
    )
    # At most five rows reach this window.
    order = Window.orderBy(F.col("maxRisk").desc(), F.col("aqs_sitecode").asc())
    return top.withColumn("rank", F.row_number().over(order))


def trend_chart(chain: ToxicsChain, pollutant=DEFAULT_POLLUTANT, methods=()) -> DataFrame:
    """Points of one pollutant's trend chart with a highlight for the top five sites.

    Chosen methods restrict the points and the ranking of sites alike.
    """
    lo, hi = TREND_YEAR_RANGE
    top = trend_top5_sites(chain, pollutant, methods).select("aqs_sitecode", F.lit(True).alias("top"))
    return (
        trend_series_by_method(chain, pollutant, methods)
        .where(F.col("yr").between(lo, hi) & (F.col("cancerRisk") > 0))
        .join(F.broadcast(top), "aqs_sitecode", "left")
        .select("aqs_sitecode", "method_code", "yr", "cancerRisk", "MDL_type",
                F.coalesce(F.col("top"), F.lit(False)).alias("highlight"))
    )


def trend_site_map(chain: ToxicsChain, pollutant=DEFAULT_POLLUTANT, methods=()) -> DataFrame:
    """Sites of one pollutant's trend series with coordinates, names and categories."""
    cat = chain.site_category.select(
        "aqs_sitecode", "latitude", "longitude", "local_site_name", "trendCounts",
        "countParams", "sumRisk", "category",
    )
    return (
        trend_series_by_method(chain, pollutant, methods).select("aqs_sitecode").distinct()
        .join(cat, "aqs_sitecode", "left")
    )


def trend_top5_all_pollutants(chain: ToxicsChain) -> DataFrame:
    """For every pollutant with trend series, its five highest-risk trend sites.

    A rank filter on a per-pollutant window lets Spark keep only the top rows of
    each pollutant inside every task before the shuffle (window group limit).
    """
    order = Window.partitionBy("parameter").orderBy(
        F.col("maxRisk").desc(), F.col("aqs_sitecode").asc()
    )
    return (
        _top_sites(chain.trend_data, ["parameter"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= TOP_SITES)
        .select("parameter", "aqs_sitecode", "maxRisk", "rank")
    )


def published_trend_view(chain: ToxicsChain, pollutant="1,4-Dichlorobenzene", methods=DEFAULT_METHODS) -> DataFrame:
    """One trend request in one table: chart points, highlighted sites and map positions.

    ``drawn`` marks the points inside the chart's range; the five highlighted sites are
    ranked over all selected rows, drawn or not.
    """
    lo, hi = TREND_YEAR_RANGE
    top = trend_top5_sites(chain, pollutant, methods).select("aqs_sitecode", F.lit(True).alias("top"))
    places = chain.site_category.select("aqs_sitecode", "latitude", "longitude", "local_site_name", "category")
    drawn = F.col("yr").between(lo, hi) & (F.col("cancerRisk") > 0)
    return (
        trend_series_by_method(chain, pollutant, methods)
        .join(F.broadcast(top), "aqs_sitecode", "left")
        .join(places, "aqs_sitecode", "left")
        .select("aqs_sitecode", "method_code", "yr", "cancerRisk", "MDL_type",
                F.coalesce(drawn, F.lit(False)).alias("drawn"), F.coalesce("top", F.lit(False)).alias("highlight"),
                "latitude", "longitude", "local_site_name", "category")
    )
