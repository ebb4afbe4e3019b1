"""Upsert of resubmitted samples: the stored table keeps the latest version per sample key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hapstats.functions.partitioning import SLOT, gathered
from hapstats.operators import quality
from hapstats.plans.ingest import sample_month
from hapstats.sinks.tables import PartitionedTable

REVISION_DDL = (
    "aqs_sitecode string, parameter_code string, poc int, date_local date, time_local string, "
    "sample_duration string, method_code string, parameter string, units_of_measure string, "
    "detection_limit double, sample_measurement double, date_of_last_change date, "
    "loaded_at timestamp_ntz"
)


class RevisionTable:
    """Sample table keyed by sample, upserted month by month of sampling date.

    An upsert reads the stored rows of the months its input touches, keeps the
    latest version per key over stored and new rows, and writes those months as
    a new version.  The merge depends only on the set of versions seen, so
    repeating an upsert, or splitting its input differently, changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartitionedTable(spark, root, REVISION_DDL, sample_month())

    def upsert(self, air_samples: DataFrame) -> list[int]:
        """Merge raw sample rows (sample files only) into the table; return the months."""
        incoming = quality.revision_rows(air_samples)
        months = self.table.parts_of(incoming)
        if months:
            versions = gathered(self.table.read(months).unionByName(incoming), sample_month(), len(months), quality.REVISION_KEY)
            self.table.replace(quality.latest_revisions(versions, SLOT), months, in_place=True)
        return months

    def read(self) -> DataFrame:
        return self.table.read().select(*quality.REVISION_COLUMNS)
