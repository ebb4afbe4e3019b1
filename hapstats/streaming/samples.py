"""Streams of raw sample rows: deduplicated clean samples and revisable daily values.

Both jobs read a folder of arriving Parquet files with Structured Streaming and
handle each micro-batch in ``foreachBatch``:

* the clean sample table is append-only; a micro-batch stores only rows not yet
  present (looked up in the sampling months the batch touches), so rows arriving
  however late are still recognised as repeats and a replayed micro-batch after
  a restart adds nothing;
* daily values of every sampling month a micro-batch touches are recomputed from
  the stored samples of that month and published as a new version of the month,
  so a day's value appears, changes or disappears as late samples arrive.

No streaming state grows with the history: the stored tables are the state, and
the stream checkpoint only records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hapstats.constants import SUBDAILY_RULES
from hapstats.functions.partitioning import SLOT, gathered
from hapstats.operators.daily import DAILY_COLUMNS, DAILY_KEYS, daily_24h, daily_all, daily_subdaily
from hapstats.plans.ingest import CleanSampleTable, sample_month
from hapstats.sinks.tables import PartitionedTable


def sample_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int = 1):
    """Arriving Parquet files of raw sample rows, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def start_clean_sample_stream(spark: SparkSession, source_dir: str, schema, table_root: str,
                              checkpoint: str, files_per_batch: int = 1,
                              available_now: bool = True) -> StreamingQuery:
    """Start the stream that maintains the deduplicated clean sample table."""
    store = CleanSampleTable(spark, table_root)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        store.add(batch)

    writer = (
        sample_stream(spark, source_dir, schema, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


class DailyValueStore:
    """Daily values kept current from a clean sample store, one version per month set."""

    def __init__(self, spark: SparkSession, root: str):
        self.samples = CleanSampleTable(spark, f"{root.rstrip('/')}/clean")
        self.daily = PartitionedTable(spark, f"{root.rstrip('/')}/daily", daily_all(self.samples.read([])).schema, sample_month())

    def add(self, raw: DataFrame) -> list[int]:
        """Store a batch and republish the daily values of the months it touches."""
        months = self.samples.add(raw)
        if months:
            # Stored samples are distinct and lie in files by month: only sub-daily ones have to meet.
            clean = self.samples.read(months)
            subdaily = clean.where(F.col("sample_duration").isin(list(SUBDAILY_RULES)))
            days = daily_subdaily(gathered(subdaily, sample_month(), len(months), DAILY_KEYS), SLOT)
            self.daily.replace(daily_24h(clean).unionByName(days), months, in_place=True)
        return months

    def read(self) -> DataFrame:
        return self.daily.read().select(*DAILY_COLUMNS)


def start_daily_means_stream(spark: SparkSession, source_dir: str, schema, root: str,
                             checkpoint: str, files_per_batch: int = 1,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps daily values current as (late) samples arrive."""
    store = DailyValueStore(spark, root)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        store.add(batch)

    writer = (
        sample_stream(spark, source_dir, schema, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
