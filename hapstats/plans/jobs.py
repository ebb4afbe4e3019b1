"""Entry points: each job reads the landed tables in a folder and returns its result.

Every function takes ``(spark, data_dir, **parameters)``; ``data_dir`` holds one
Parquet table per landed table (``air_samples.parquet`` and the reference
tables).  Results are lazy DataFrames; callers write or collect them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hapstats.constants import DEFAULT_YEAR
from hapstats.operators import (
    daily,
    estimates,
    neighbors,
    nondetects,
    pollutant_sets,
    quality,
    ranks,
    risk,
    rollup,
    sites,
    spans,
    summaries,
    trends,
)
from hapstats.plans import serving
from hapstats.plans.chain import ToxicsChain
from hapstats.sinks.tables import publish_run, read_published
from hapstats.sources.tables import site_code


def _chain(spark: SparkSession, data_dir: str) -> ToxicsChain:
    return ToxicsChain.from_dir(spark, data_dir)


def _table(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Job that returns one table of the chain."""
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return getattr(_chain(spark, data_dir), name)

    return job


def _served(query: Callable[..., DataFrame], one_year: bool = False, stored: bool = True) -> Callable[..., DataFrame]:
    """Job that answers a served query, with the query's own parameters.

    ``published`` names the folder of published tables to answer from.  Without it
    the tables are built from raw samples, of the asked year alone for queries about
    ``one_year``.  ``stored`` is false for queries that read annual risk only once.
    """
    @wraps(query)
    def job(spark: SparkSession, data_dir: str, published: str | None = None, **parameters) -> DataFrame:
        if published:
            return query(ToxicsChain.from_published(spark, data_dir, published), **parameters)
        chain = _chain(spark, data_dir)
        if one_year:
            chain = chain.for_year(parameters.get("year", DEFAULT_YEAR), stored)
        return query(chain, **parameters)

    return job


# --- chain tables ----------------------------------------------------------------

clean_samples = _table("clean_samples")
daily_24h = _table("daily_24h")
daily_subdaily = _table("daily_subdaily")
daily_all = _table("daily_all")
daily_tidy = _table("daily_tidy")
quarter_tidy = _table("quarter_tidy")
annual_poc_method = _table("annual_poc_method")
annual_method = _table("annual_method")
parameter_risk = _table("parameter_risk")
carcinogens = _table("carcinogens")
annual_risk = _table("annual_risk")
site_list = _table("site_list")
trend_count = _table("trend_count")
trend_data = _table("trend_data")
trend_sites = _table("trend_sites")
risk_sites = _table("risk_sites")
site_category = _table("site_category")
year_list = _table("year_list")
annual_risk_stats = _table("annual_risk_stats")


def parameter_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid measured pollutants, presented by name."""
    return _chain(spark, data_dir).parameter_list.orderBy(F.asc_nulls_last("parameter"))


# --- diagnostics and approximate statistics ----------------------------------------


def daily_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_counts_by_year(_chain(spark, data_dir).daily_all)


def quarter_counts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.quarter_counts_by_period(_chain(spark, data_dir).quarter_tidy)


def value_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = _chain(spark, data_dir)
    return daily.value_profiles(chain.clean_samples, chain.daily_all)


def annual_risk_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.annual_risk_stats_approx(_chain(spark, data_dir).annual_risk)


def risk_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_quantiles_approx(_chain(spark, data_dir).annual_risk)


def distinct_sites_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.distinct_sites_approx(_chain(spark, data_dir).annual_risk)


# --- served queries ------------------------------------------------------------------


pollutant_ranking = _served(serving.pollutant_ranking, one_year=True)
pollutant_ranking_boxstats = _served(serving.pollutant_ranking_boxstats, one_year=True)
risk_stats_table = _served(serving.risk_stats_table, one_year=True, stored=False)
risk_stats_page = _served(serving.risk_stats_page, one_year=True, stored=False)
pollutant_ranking_all_years = _served(serving.pollutant_ranking_all_years)
sites_with_all_species = _served(serving.sites_with_all_species)
sites_with_all_species_page = _served(serving.sites_with_all_species_page)
sites_with_all_species_by_year = _served(serving.sites_with_all_species_by_year)
risk_values = _served(serving.risk_values)
risk_totals = _served(serving.risk_totals)
year_risk = _served(serving.year_risk, one_year=True, stored=False)
context_sites = _served(serving.context_sites, one_year=True)
context_sites_page = _served(serving.context_sites_page, one_year=True)
site_risk = _served(serving.site_risk, one_year=True)
site_in_context = _served(serving.site_in_context, one_year=True)
site_context_boxstats = _served(serving.site_context_boxstats, one_year=True)
site_risk_all_years = _served(serving.site_risk_all_years)
pollutant_choices = _served(serving.pollutant_choices)
year_choices = _served(serving.year_choices)
method_choices = _served(serving.method_choices)
trend_series = _served(serving.trend_series)
trend_series_by_method = _served(serving.trend_series_by_method)
trend_top5_sites = _served(serving.trend_top5_sites)
trend_chart = _served(serving.trend_chart)
trend_site_map = _served(serving.trend_site_map)
trend_top5_all_pollutants = _served(serving.trend_top5_all_pollutants)
published_trend_view = _served(serving.published_trend_view)


def site_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.site_trend_slopes(_chain(spark, data_dir).trend_data)


def unbroken_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.unbroken_trend_series(_chain(spark, data_dir).trend_data)


def trend_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trend_significance(_chain(spark, data_dir).trend_data)


def annual_means_with_nondetects(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = _chain(spark, data_dir)
    return nondetects.annual_means_with_nondetects(chain.annual_method, chain.daily_tidy, chain.ppbc_converter)


def site_national_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.site_national_standing(_chain(spark, data_dir).annual_risk)


def unmeasured_risk_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated cancer risk of the pollutants that a site did not measure in a year."""
    return estimates.unmeasured_risks(risk.site_risk(_chain(spark, data_dir).annual_risk))


def annual_risk_with_agency_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.annual_risk_with_agency_means(annual_mean_reconciliation(spark, data_dir), _chain(spark, data_dir).parameter_risk)


def risk_stats_by_year_span(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Publish one summary per carcinogen and year in ``out_dir``, then answer every span of years from these."""
    chain = _chain(spark, data_dir)
    publish_run(spark, out_dir, {"risk_summaries": spans.yearly_summaries(chain.annual_risk), "year_list": chain.year_list})
    years = [r.yr for r in read_published(spark, out_dir, "year_list").collect()]
    return spans.stats_by_span(read_published(spark, out_dir, "risk_summaries"), years)


def nearest_site_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = _chain(spark, data_dir)
    places = [t.select(site_code().alias("aqs_sitecode"), "latitude", "longitude") for t in (chain.tables.monitor_sites, chain.tables.air_samples)]
    return neighbors.nearest_site_comparison(chain.annual_risk, neighbors.site_positions(*places))


def comparable_pollutant_sets(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """For every set of up to five carcinogens, how many sites measured all of them in a year."""
    chain = _chain(spark, data_dir).for_year(year)
    carcinogens = chain.parameter_factors.where("carcinogen = 1").select("parameter")
    return pollutant_sets.comparable_sets(chain.annual_risk.where(F.col("yr") == int(year)).join(carcinogens, "parameter", "left_semi"))


def concentration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and 95th percentile of all daily concentrations of a pollutant."""
    shares = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    return ranks.exact_quantiles(_chain(spark, data_dir).daily_tidy, ["parameter_code", "parameter"], "concentration", shares)


def national_risk_positions(spark: SparkSession, data_dir: str, page_rows: int = 10) -> DataFrame:
    """All annual risk rows from the greatest cancer risk down, with position and page."""
    columns = ["aqs_sitecode", "parameter_code", "parameter", "method_code", "yr"]
    rows = _chain(spark, data_dir).annual_risk.select(*columns, "cancerRisk")
    placed = ranks.with_positions(rows, [F.desc_nulls_last(F.round("cancerRisk", 9)), *map(F.col, columns)])
    return placed.withColumn("page", F.ceil(F.col("position") / page_rows))


def pollutant_hazard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.pollutant_hazard_index(_chain(spark, data_dir).annual_risk)


def collocated_monitor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.collocated_monitor_agreement(_chain(spark, data_dir).daily_tidy)


def monitor_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = _chain(spark, data_dir)
    return rollup.monitor_year_completeness(chain.clean_samples, chain.quarter_tidy)


def annual_mean_release_diff(spark: SparkSession, data_dir: str, release: str = "2020-01-01 00:00:00") -> DataFrame:
    """Annual means added, withdrawn or revised by samples that arrived at or after ``release``.

    Only site, pollutant, method and year combinations with such samples can differ, so
    both releases are computed for these alone.
    """
    chain = _chain(spark, data_dir)
    samples = chain.tables.air_samples
    early = F.col("loaded_at") < F.lit(release).cast("timestamp_ntz")
    year = F.year("date_local")
    touched = daily.routed_samples(samples.where(~early)).groupBy(*daily.SERIES_KEYS).agg(F.collect_set(year).alias("years"))

    def means(rows: DataFrame) -> DataFrame:
        # Joined by the series alone, the samples stay where their de-duplication put them.
        clean = daily.clean_samples(rows).join(touched, list(daily.SERIES_KEYS)).where(F.array_contains("years", year))
        return ToxicsChain(chain.tables).use("clean_samples", clean.select(*daily.CLEAN_COLUMNS)).annual_method

    return rollup.changed_annual_means(means(samples.where(early)), means(samples))


# --- annual summaries and data quality -------------------------------------------------


def annual_mean_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = _chain(spark, data_dir)
    return summaries.annual_mean_reconciliation(
        chain.annual_poc_method, annual_summary_clean(spark, data_dir), chain.ppbc_converter)


def annual_summary_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.annual_summary_clean(_chain(spark, data_dir).tables.annual_summaries)


def event_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.event_counts_by_year(annual_summary_clean(spark, data_dir))


def required_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.required_day_counts(annual_summary_clean(spark, data_dir))


def sample_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sample_revision_merge(_chain(spark, data_dir).tables.air_samples)


def sample_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows that the chain drops or cannot convert; with ``out_dir``, published there as a table."""
    chain = _chain(spark, data_dir)
    rows = quality.sample_quarantine(chain.tables.air_samples, chain.ppbc_converter)
    if out_dir is None:
        return rows
    publish_run(spark, out_dir, {"sample_quarantine": rows})
    return read_published(spark, out_dir, "sample_quarantine")


def ppbc_species_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Species reported in ppb carbon; with ``out_dir``, also exported as one CSV file."""
    species = daily.ppbc_species_list(_chain(spark, data_dir).daily_all)
    if out_dir is None:
        return species
    path = daily.export_single_csv(species, out_dir, "ppbc_species.csv")
    return spark.read.schema("parameter string, parameter_code string").option(
        "header", True).csv(path)


def event_counts_all_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.event_counts_all_treatments(_chain(spark, data_dir).tables.annual_summaries)
