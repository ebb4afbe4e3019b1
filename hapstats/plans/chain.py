"""The table chain from raw samples to the published tables, built lazily.

:class:`ToxicsChain` declares each derived table once as a DataFrame over the
landed tables; queries pick the tables they need and Catalyst prunes the rest.
A table used twice in one plan (for instance annual risk feeding both the
statistics and the join back to site rows) is one identical sub-plan, so Spark
reuses its shuffle output instead of recomputing it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hapstats.functions.materialize import reuse
from hapstats.operators import daily, risk, rollup, sites
from hapstats.sinks.tables import PublishedRun
from hapstats.sources.tables import Tables, load_tables


class ToxicsChain:
    """Derived tables of one set of landed tables, each built on first use."""

    def __init__(self, tables: Tables, materialize: bool = True):
        self.tables = tables
        self.materialize = materialize

    def use(self, name: str, df: DataFrame) -> "ToxicsChain":
        """Take ``df`` as table ``name`` (e.g. a stored copy), so later tables read it."""
        self.__dict__[name] = df
        return self

    def for_year(self, year, materialize: bool = True) -> "ToxicsChain":
        """The same tables built from one year's samples only; the dates reach the Parquet scan."""
        first, after = (F.lit(f"{int(year) + i:04d}-01-01").cast("date") for i in (0, 1))
        days = (F.col("date_local") >= first) & (F.col("date_local") < after)
        return ToxicsChain(self.tables, materialize).use("clean_samples", self.clean_samples.where(days))

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "ToxicsChain":
        """Chain over the Parquet tables in ``data_dir``."""
        return cls(load_tables(spark, data_dir))

    @classmethod
    def from_published(cls, spark: SparkSession, data_dir: str, published_root: str) -> "ToxicsChain":
        """Chain whose derived tables are those that the latest published run holds.

        Served queries then read the stored tables (year-partitioned ones are
        pruned by year filters) instead of recomputing from raw samples;
        ``data_dir`` still provides the landed reference tables.
        """
        chain = cls(load_tables(spark, data_dir), materialize=False)
        run = PublishedRun(spark, published_root)
        for name in run.marker["tables"]:
            chain.use(name, run.read(name))
        return chain

    # --- samples to daily values -------------------------------------------------
    @cached_property
    def clean_samples(self) -> DataFrame:
        return daily.clean_samples(self.tables.air_samples)

    @cached_property
    def daily_24h(self) -> DataFrame:
        return daily.daily_24h(self.clean_samples)

    @cached_property
    def daily_subdaily(self) -> DataFrame:
        return daily.daily_subdaily(self.clean_samples)

    @cached_property
    def daily_all(self) -> DataFrame:
        return daily.daily_all(self.clean_samples)

    @cached_property
    def ppbc_converter(self) -> DataFrame:
        return self.tables.ppbc_species

    @cached_property
    def daily_tidy(self) -> DataFrame:
        return daily.daily_tidy(self.daily_all, self.ppbc_converter)

    # --- quarters and years ------------------------------------------------------
    @cached_property
    def quarter_tidy(self) -> DataFrame:
        return rollup.quarter_tidy(self.daily_tidy)

    @cached_property
    def annual_poc_method(self) -> DataFrame:
        return rollup.annual_poc_method(self.quarter_tidy)

    @cached_property
    def annual_method(self) -> DataFrame:
        return rollup.annual_method(self.quarter_tidy)

    # --- toxicity and risk -------------------------------------------------------
    @cached_property
    def parameter_factors(self) -> DataFrame:
        """Risk factors of every valid parameter code (reference tables only)."""
        params = risk.valid_parameters(self.tables.param_codes)
        return risk.parameter_risk(params, self.tables.tox_factors)

    @cached_property
    def parameter_list(self) -> DataFrame:
        return risk.parameter_list(self.annual_method, self.tables.param_codes)

    @cached_property
    def parameter_risk(self) -> DataFrame:
        """Factors of the measured valid pollutants (measured pairs select the factor rows)."""
        pairs = risk.measured_pairs(self.annual_method)
        return self.parameter_factors.join(pairs, ["parameter", "parameter_code"], "left_semi")

    @cached_property
    def carcinogens(self) -> DataFrame:
        return risk.carcinogens(self.parameter_risk)

    @cached_property
    def annual_risk(self) -> DataFrame:
        """Annual risk rows, materialized once when a checkpoint folder is configured.

        Every annual row's pollutant is measured by definition, so joining the
        factors of all valid codes gives the same rows as joining the measured
        list, without a second pass over the annual chain.
        """
        df = risk.annual_risk(self.annual_method, self.parameter_factors)
        return reuse(df) if self.materialize else df

    @cached_property
    def annual_risk_stats(self) -> DataFrame:
        return risk.annual_risk_stats(self.annual_risk)

    # --- sites and trends --------------------------------------------------------
    @cached_property
    def site_list(self) -> DataFrame:
        return sites.site_list(self.annual_risk, self.tables.monitor_sites)

    @cached_property
    def trend_count(self) -> DataFrame:
        return sites.trend_count(self.annual_risk)

    @cached_property
    def trend_data(self) -> DataFrame:
        return sites.trend_data(self.trend_count, self.annual_risk)

    @cached_property
    def trend_sites(self) -> DataFrame:
        return sites.trend_sites(self.trend_count)

    @cached_property
    def risk_sites(self) -> DataFrame:
        return sites.risk_sites(self.annual_risk)

    @cached_property
    def site_category(self) -> DataFrame:
        return sites.site_category(self.site_list, self.trend_sites, self.risk_sites)

    @cached_property
    def year_list(self) -> DataFrame:
        return sites.year_list(self.annual_risk)


# Tables the batch refresh publishes, in dependency order.
PUBLISHED_TABLES = (
    "clean_samples", "daily_all", "daily_tidy", "quarter_tidy", "annual_poc_method",
    "annual_method", "parameter_list", "parameter_risk", "carcinogens", "annual_risk",
    "site_list", "trend_count", "trend_data", "trend_sites", "risk_sites", "site_category",
    "year_list", "annual_risk_stats",
)
