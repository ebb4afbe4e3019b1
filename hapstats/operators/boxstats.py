"""Box-plot statistics on a logarithmic scale, as the risk charts draw them.

Quartiles are exact percentiles of log10 values with linear interpolation at
position (n-1)p; whiskers reach the most extreme values inside 1.5 IQR of the
hinges; values outside are outliers.  Two aggregate passes: quartiles per group,
then fences joined back (one small row per group) for whiskers and outliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOX_COLUMNS = ("n", "lower_whisker", "q1", "median", "q3", "upper_whisker", "n_outliers")


def log_boxstats(values: DataFrame, keys, value_col: str) -> DataFrame:
    """Per ``keys``: n, whiskers, quartiles and outlier count of log10(value), reported as 10^x.

    ``values`` must hold only strictly positive, non-NULL values to be drawn.
    """
    keys = list(keys)
    logs = values.select(*keys, F.log10(F.col(value_col)).alias("v"))
    quart = logs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("v", [0.25, 0.5, 0.75]).alias("q"),
    ).select(
        *keys, "n",
        F.col("q")[0].alias("lq1"), F.col("q")[1].alias("lmed"), F.col("q")[2].alias("lq3"),
    ).withColumns({
        "lo": F.col("lq1") - 1.5 * (F.col("lq3") - F.col("lq1")),
        "hi": F.col("lq3") + 1.5 * (F.col("lq3") - F.col("lq1")),
    })
    v, lo, hi = F.col("v"), F.col("lo"), F.col("hi")
    fenced = logs.join(quart, keys, "inner").groupBy(*keys, "n", "lq1", "lmed", "lq3").agg(
        F.min(F.when(v >= lo, v)).alias("lw"),
        F.max(F.when(v <= hi, v)).alias("uw"),
        F.count(F.when((v < lo) | (v > hi), v)).alias("n_outliers"),
    )
    ten = F.lit(10.0)
    return fenced.select(
        *keys, "n",
        F.pow(ten, "lw").alias("lower_whisker"),
        F.pow(ten, "lq1").alias("q1"),
        F.pow(ten, "lmed").alias("median"),
        F.pow(ten, "lq3").alias("q3"),
        F.pow(ten, "uw").alias("upper_whisker"),
        "n_outliers",
    )
