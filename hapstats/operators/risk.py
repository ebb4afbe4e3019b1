"""Toxicity factors joined to annual means: cancer risk, hazard and national statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hapstats.constants import TOXICITY_OVERRIDES
from hapstats.functions.bins import MDL_CATEGORY_LABELS, pct_bin
from hapstats.functions.nulls import flag, strict_avg, strict_max, strict_sum

PARAMETER_RISK_COLUMNS = (
    "parameter", "parameter_code", "cas_number", "standard_units", "cancer_URE", "hazard_ug",
    "carcinogen", "hazard",
)
STATS_KEYS = ("parameter", "yr")


def valid_parameters(param_codes: DataFrame) -> DataFrame:
    """Parameter codes still valid, with CAS number and standard units."""
    return param_codes.where(F.col("still_valid") == "YES").select(
        "parameter", "parameter_code", "cas_number", "standard_units"
    )


def measured_pairs(annual: DataFrame) -> DataFrame:
    """Distinct (parameter, parameter_code) pairs of the annual means."""
    return annual.select("parameter", "parameter_code").distinct()


def parameter_list(annual: DataFrame, param_codes: DataFrame) -> DataFrame:
    """Measured pollutants valid in the parameter code list, with CAS number and units."""
    return measured_pairs(annual).join(
        valid_parameters(param_codes), ["parameter", "parameter_code"], "inner"
    )


def _override(column: str, position: int) -> F.Column:
    out = F.col(column)
    for code, factors in TOXICITY_OVERRIDES.items():
        out = F.when(F.col("parameter_code") == code, F.lit(factors[position])).otherwise(out)
    return out


def parameter_risk(params: DataFrame, tox_factors: DataFrame) -> DataFrame:
    """Unit risk and reference concentration per pollutant, with overrides and class flags.

    A NULL CAS number matches every toxicity row with a NULL CAS number; repeated
    CAS rows fan out.
    """
    tox = tox_factors.select("cas_no", "mg_m3", "x1_mg_m3")
    joined = params.join(tox, params["cas_number"].eqNullSafe(tox["cas_no"]), "left")
    ure = F.col("cancer_URE")
    return (
        joined.select(
            "parameter", "parameter_code", "cas_number", "standard_units",
            F.col("x1_mg_m3").alias("cancer_URE"),
            (F.col("mg_m3") * 1000).alias("hazard_ug"),
        )
        .withColumns({
            "cancer_URE": _override("cancer_URE", 0),
            "hazard_ug": _override("hazard_ug", 1),
        })
        .withColumns({
            "carcinogen": F.when(ure == 0, F.lit(0)).when(ure != 0, F.lit(1)),
            "hazard": F.when(F.col("hazard_ug").isNull(), F.lit(0)).otherwise(F.lit(1)),
        })
        .select(*PARAMETER_RISK_COLUMNS)
    )


def carcinogens(risk: DataFrame) -> DataFrame:
    """Pollutants classed as carcinogens with their unit risk (repeats kept)."""
    return risk.where(F.col("carcinogen") == 1).select("parameter", "cancer_URE")


ANNUAL_RISK_ADDED = ("cas_number", "standard_units", "cancer_URE", "hazard_ug", "carcinogen")


def annual_risk(annual: DataFrame, risk: DataFrame) -> DataFrame:
    """Annual means weighted into cancer risk per million and a hazard quotient."""
    factors = risk.select("parameter", "parameter_code", *ANNUAL_RISK_ADDED)
    yr_avg = F.col("yr_avg")
    return (
        annual.join(factors, ["parameter", "parameter_code"], "left")
        .withColumns({
            "cancerRisk": F.when(
                F.col("carcinogen") != 0, F.lit(1000000.0) * yr_avg * F.col("cancer_URE")
            ),
            "hazard": F.when(F.col("hazard_ug") != 0, yr_avg / F.col("hazard_ug")),
        })
        .select(*annual.columns, *ANNUAL_RISK_ADDED, "cancerRisk", "hazard")
    )


def _stats_measures(median: F.Column) -> list[F.Column]:
    risk = F.col("cancerRisk")
    return [
        F.count(F.lit(1)).alias("countSites"),
        F.avg(risk).alias("avgRisk"),
        strict_sum(flag(risk >= 1)).cast("bigint").alias("countAbove1"),
        strict_sum(flag(risk >= 100)).cast("bigint").alias("countAbove100"),
        strict_max(risk).alias("maxRisk"),
        median.alias("medRisk"),
        strict_avg("pctBelowMDL").alias("avgPctBelowMDL"),
    ]


def _with_category(stats: DataFrame) -> DataFrame:
    return stats.withColumn(
        "MDL_Category", pct_bin("avgPctBelowMDL", MDL_CATEGORY_LABELS, capped=True)
    )


def annual_risk_stats(risk: DataFrame) -> DataFrame:
    """National cancer-risk statistics per carcinogen and year, with the exact median.

    A group is one pollutant-year over all site-method rows; the exact median keeps
    that group's distinct risk values in one task, a size bounded by the monitor
    network, not by the sample volume (see :func:`annual_risk_stats_approx`).
    """
    carc = risk.where(F.col("carcinogen") == 1)
    stats = carc.groupBy(*STATS_KEYS).agg(*_stats_measures(F.median("cancerRisk")))
    return _with_category(stats)


def annual_risk_stats_approx(risk: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`annual_risk_stats` with a mergeable-sketch median (rank error < 1/accuracy)."""
    carc = risk.where(F.col("carcinogen") == 1)
    med = F.percentile_approx("cancerRisk", 0.5, accuracy)
    return _with_category(carc.groupBy(*STATS_KEYS).agg(*_stats_measures(med)))


def risk_quantiles_approx(risk: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of site-level cancer risk per carcinogen and year."""
    q = F.percentile_approx("cancerRisk", [0.25, 0.5, 0.75], accuracy)
    return (
        risk.where((F.col("carcinogen") == 1) & F.col("cancerRisk").isNotNull())
        .groupBy(*STATS_KEYS)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(*STATS_KEYS, "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p75"))
    )


def distinct_sites_approx(risk: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Row count and HyperLogLog++ estimate of distinct sites per carcinogen and year."""
    return (
        risk.where(F.col("carcinogen") == 1)
        .groupBy(*STATS_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("aqs_sitecode", rsd).alias("n_sites"),
        )
    )


def pollutant_hazard_index(annual_risk: DataFrame) -> DataFrame:
    """Sum of non-cancer hazard quotients per site and year; each pollutant counts once, by its mean."""
    pollutants = annual_risk.groupBy("aqs_sitecode", "yr", "parameter").agg(F.avg("hazard").alias("hazard"))
    return pollutants.groupBy("aqs_sitecode", "yr").agg(
        F.sum("hazard").alias("hazardIndex"), F.count("hazard").alias("countParams"),
        (F.count("*") - F.count("hazard")).alias("countMissing"))


def annual_risk_with_agency_means(reconciled: DataFrame, factors: DataFrame) -> DataFrame:
    """Annual risk per instrument from its own annual mean, or from the agency's where the samples give none.

    ``reconciled`` has both means side by side (``own_avg``, ``agency_avg``).
    """
    best = (
        reconciled.withColumns({"best_avg": F.coalesce("own_avg", "agency_avg"),
                                "source": F.when(F.col("own_avg").isNotNull(), "samples").otherwise("agency")})
        .where(F.col("best_avg").isNotNull())
        .select("aqs_sitecode", "parameter_code", "parameter", "poc", "yr", "source", F.col("best_avg").alias("yr_avg"))
    )
    return annual_risk(best, factors).select(
        *best.columns[:-1], F.col("yr_avg").alias("best_avg"), "cancer_URE", "hazard_ug", "cancerRisk", "hazard")


def site_risk(annual_risk: DataFrame) -> DataFrame:
    """Positive cancer risk per site, pollutant and year; several methods count once, by their mean."""
    return (annual_risk.where(F.col("cancerRisk") > 0).groupBy("aqs_sitecode", "parameter", "yr")
            .agg(F.avg("cancerRisk").alias("siteRisk")))


def site_national_standing(annual_risk: DataFrame) -> DataFrame:
    """Where each site's cancer risk stands among all sites that measured the pollutant in that year.

    Ranks come from counts per distinct value, which are few after rounding compared with
    the rows behind them.
    """
    site = site_risk(annual_risk).withColumn("value", F.round("siteRisk", 9))
    group = ["parameter", "yr"]
    national = site.groupBy(*group).agg(F.count("*").alias("sites"), F.percentile("siteRisk", 0.5).alias("medianRisk"))
    before = Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    places = site.groupBy(*group, "value").agg(F.count("*").alias("same")).withColumn(
        "lower", F.coalesce(F.sum("same").over(before), F.lit(0).cast("long")))
    others = F.col("sites") - 1
    return site.join(places, [*group, "value"]).join(national, group).select(
        "aqs_sitecode", *group, "siteRisk", "sites", (F.col("sites") - F.col("lower") - F.col("same") + 1).alias("national_rank"),
        F.when(others > 0, 100 * F.col("lower") / others).alias("pct_lower"), (F.col("siteRisk") / F.col("medianRisk")).alias("times_median"))
