"""A Spark session configured for the pipeline's workloads.

Settings that matter at scale: adaptive execution (runtime re-planning,
partition coalescing, skew-join splitting), a generous initial shuffle
partition count that adaptive execution coalesces down, UTC session time, and
a shared checkpoint folder for lineage cuts.  Cluster launchers may set all of
these themselves; this helper only fills in what is not set yet.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python line of every expression doubles the time to build a long plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "hapstats", master: str | None = None,
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings.

    ``shuffle_partitions`` sizes the initial shuffle width (adaptive execution
    coalesces it); ``checkpoint_dir`` must be a folder every executor can reach
    (HDFS, object store), used only when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if checkpoint_dir and not (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")):
        sc.setCheckpointDir(checkpoint_dir)
    return spark
