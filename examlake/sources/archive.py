"""The long-term archive: Parquet files partitioned by event day."""

from pyspark.sql import DataFrame, SparkSession

from examlake.schemas import EVENTS
from examlake.sources.days import DayPartitionedTable


def open_archive(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Open the archive table at ``path``. Both backfills and streams can write to it."""
    return DayPartitionedTable(spark, path, EVENTS, "event_time")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived events with their ``event_day``. Filtering on that column prunes partitions."""
    return open_archive(spark, path).read()
