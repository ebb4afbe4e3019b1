"""Materializing shared intermediate tables in the cluster's checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def checkpoint_dir(df: DataFrame) -> str | None:
    """The session's reliable checkpoint folder (``spark.checkpoint.dir``), if any."""
    sc = df.sparkSession.sparkContext
    return sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, when a shared checkpoint folder is set.

    The reliable checkpoint writes to the cluster's shared folder, so a lost
    executor does not force the whole upstream chain to rerun; without a
    checkpoint folder the plan stays lazy and Spark reuses identical exchanges.
    """
    if checkpoint_dir(df) is None:
        return df
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir"))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the checkpoint folder, for steps that build on each other in a loop.

    A local session without a checkpoint folder gets a temporary one; on a cluster the
    setting is required, because executors cannot see each other's local folders.
    """
    sc = df.sparkSession.sparkContext
    if checkpoint_dir(df) is None:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hapstats-ckpt-"))
    return reuse(df)
