"""Annual means that treat days below the detection limit as unknown values under that limit.

The published means put half the detection limit in place of a non-detect.  The
Kaplan-Meier mean makes no such guess as long as lower values were detected: it spreads
a non-detect's weight over all values below its limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hapstats.operators.daily import concentration_ug
from hapstats.operators.rollup import METHOD_YEAR_KEYS


def kaplan_meier_means(days: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Counts, plain mean and Kaplan-Meier mean per key of days (``value``, ``limit``, ``below``).

    ``below`` is 1 for a non-detect, which counts with its ``limit``.  From the greatest
    detected value down, each takes the share of the weight still left that its days have
    among all days up to it.  Weight left at the end goes to half the mean limit of the
    non-detects whose limit is above no detected value.
    """
    below = F.coalesce(F.col("below") == 1, F.lit(False))
    by_value = (
        days.withColumn("v", F.when(below, F.col("limit")).otherwise(F.col("value")))
        .groupBy(*keys, "v")
        .agg(F.count("*").alias("n"), F.sum(below.cast("long")).alias("nondetects"), F.sum("value").alias("total"))
    )
    up, down = Window.partitionBy(*keys).orderBy("v"), Window.partitionBy(*keys).orderBy(F.desc("v"))
    detected = F.col("n") - F.col("nondetects")
    before = Window.unboundedPreceding, -1
    shares = by_value.withColumns({
        "share": detected / F.sum("n").over(up),
        "lowest": F.coalesce(F.sum(detected).over(up.rowsBetween(*before)), F.lit(0)) == 0,
    }).withColumn("left", F.coalesce(F.product(1 - F.col("share")).over(down.rowsBetween(*before)), F.lit(1.0)))
    low = F.when(F.col("lowest"), F.col("nondetects"))
    rest = F.min(F.col("left") * (1 - F.col("share")))
    return shares.groupBy(*keys).agg(
        F.sum("n").alias("days"), F.sum("nondetects").alias("nondetects"), (F.sum("total") / F.sum("n")).alias("day_mean"),
        (F.sum(F.col("v") * F.col("left") * F.col("share"))
         + F.coalesce(rest * F.try_divide(F.sum(low * F.col("v")), F.sum(low)) / 2, F.lit(0.0))).alias("km_mean"))


def annual_means_with_nondetects(annual: DataFrame, daily_tidy: DataFrame, converter: DataFrame) -> DataFrame:
    """Published annual means beside the plain and the Kaplan-Meier mean of their days."""
    conv = converter.select("parameter", "parameter_code", "MW", "carbonCount")
    days = (
        daily_tidy.where(F.col("concentration").isNotNull())
        .join(conv, ["parameter", "parameter_code"], "left")
        .select(*METHOD_YEAR_KEYS, F.col("concentration").alias("value"), concentration_ug("avgMDL").alias("limit"),
                F.col("belowMDLday").alias("below"))
    )
    means = kaplan_meier_means(days, METHOD_YEAR_KEYS)
    none = F.lit(0).cast("long")
    return annual.select(*METHOD_YEAR_KEYS, "yr_avg").join(means, list(METHOD_YEAR_KEYS), "left").select(
        *METHOD_YEAR_KEYS, "yr_avg", F.coalesce("days", none).alias("days"), F.coalesce("nondetects", none).alias("nondetects"),
        "day_mean", "km_mean")
