"""Reconcile the warehouse events with the archive and restore the day partitions that differ."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, isnull, lit, xxhash64

from examlake.operators.joins import lookup_join
from examlake.runtime import write_through
from examlake.schemas import PAYLOAD_FIELDS
from examlake.sources.archive import open_archive
from examlake.sources.days import day_partition_value
from examlake.sources.warehouse import EventsTable

_COMPARED_COLUMNS = (*PAYLOAD_FIELDS, "event_time")


def _row_fingerprint() -> list[Column]:
    """Return a 128-bit fingerprint of the compared columns. xxhash64 skips nulls, so a null bitmask is hashed too."""
    null_mask = sum(
        isnull(name).cast("int") * (1 << bit)
        for bit, name in enumerate(_COMPARED_COLUMNS)
    )
    return [
        xxhash64(null_mask, *_COMPARED_COLUMNS).alias("forward"),
        xxhash64(*reversed(_COMPARED_COLUMNS), null_mask).alias("backward"),
    ]


def reconcile_days(archived: DataFrame, stored: DataFrame) -> DataFrame:
    """Count total and unmatched rows on each side per day, shuffling fingerprints instead of full rows."""
    key_columns = "event_day", *_row_fingerprint()
    combined = archived.select(*key_columns, lit(True).alias("is_archived")).union(
        stored.select(*key_columns, lit(False))
    )
    fingerprint_counts = combined.groupBy("event_day", "forward", "backward").agg(
        expr("count_if(is_archived) AS archived"),
        expr("count_if(NOT is_archived) AS stored"),
    )
    return fingerprint_counts.groupBy("event_day").agg(
        expr("sum(archived) AS archive_rows"),
        expr("sum(stored) AS warehouse_rows"),
        expr("sum(greatest(archived - stored, 0)) AS missing_rows"),
        expr("sum(greatest(stored - archived, 0)) AS surplus_rows"),
    )


def restore_warehouse(
    spark: SparkSession, archive_path: str, table: str = "events_fact"
) -> DataFrame:
    """Restore ``table`` from the archive, overwriting only the day partitions that differ.

    Returns the pre-restore :func:`reconcile_days` report, with a ``restored`` flag and ``rows_after`` count per day.
    """
    archive = open_archive(spark, archive_path)
    events = EventsTable(spark, table)
    archive.complete_pending()
    events.complete_pending()
    reconciliation = reconcile_days(archive.read(), events.read())
    report = write_through(
        reconciliation.withColumn("restored", expr("missing_rows + surplus_rows > 0"))
    )
    if mismatched_days := [
        row[0]
        for row in report.filter("restored").select(day_partition_value()).collect()
    ]:
        archived = archive.read(mismatched_days)
        events.replace_days(
            archived, emptied=mismatched_days, gather=events.is_scattered(archived)
        )
    # A previous run may have failed between overwriting the partitions and rebuilding the keys.
    events.rebuild_keys()
    counts_after = (
        spark.table(events.name)
        .groupBy("event_day")
        .agg(count("*").alias("rows_after"))
    )
    return lookup_join(report, counts_after, ["event_day"]).fillna(0, ["rows_after"])
