"""Extracts of the stored events for downstream consumers: the archive, the failure table and the wide table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
)

from examlake.functions.times import DAY, floor_micros, to_micros, utc_date
from examlake.operators.dedup import dedup_events, dedup_with_hash_prefilter
from examlake.operators.enrich import (
    enrich_questions,
    enrich_students,
    enrich_tests_teachers,
)
from examlake.operators.failures import FAILURE_SCHEMA, get_store_failures
from examlake.operators.joins import lookup_join
from examlake.operators.lateness import flag_late_submissions
from examlake.operators.timeline import agg_columns
from examlake.schemas import PAYLOAD_FIELDS
from examlake.sources.archive import open_archive
from examlake.sources.tables import Table

WIDE_EVENTS = {
    **PAYLOAD_FIELDS,
    "event_time": "timestamp",
    "is_late_submission_flag": "boolean",
    "student_name": "string",
    "class_name": "string",
    "question_order": "int",
    "difficulty_tag": "string",
    "test_name": "string",
    "subject": "string",
    "teacher_id": "string",
    "teacher_name": "string",
    "department": "string",
}


def archive_events(events: DataFrame, path: str) -> None:
    """Deduplicate and archive the events, overwriting only the affected day partitions."""
    archive = open_archive(events.sparkSession, path)
    archive.replace_days(
        dedup_with_hash_prefilter(events), gather=archive.is_scattered(events)
    )


def backfill_archive(events: DataFrame, path: str) -> None:
    """Backfill the archive with all rows as is, in one load per processing day. Reruns skip completed loads."""
    archive = open_archive(events.sparkSession, path)
    process_ts = col("process_ts")
    for (day_micros,) in sorted(
        events.select(floor_micros(unix_micros(process_ts), DAY)).distinct().collect()
    ):
        start, end = (
            timestamp_micros(lit(micros))
            for micros in (day_micros, day_micros + to_micros(DAY))
        )
        archive.add_load(
            events.filter((process_ts >= start) & (process_ts < end)),
            f"processed from {day_micros}",
        )


def compact_archive(spark: SparkSession, path: str) -> DataFrame:
    """Compact the archive's small files and return per-day event statistics with file counts before and after."""
    archive = open_archive(spark, path)
    sizes_before = archive.file_sizes()
    archive.compact()
    rows = [
        (day, len(sizes_before.get(day, ())), len(sizes), sum(sizes))
        for day, sizes in archive.file_sizes().items()
    ]
    file_stats = spark.createDataFrame(
        rows, "event_day string, files_before long, files_after long, bytes_after long"
    )
    partials = (
        archive.read()
        .groupBy("event_day", "event_id", utc_date("process_ts").alias("processed"))
        .agg(
            count("*").alias("event_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    event_stats = partials.groupBy("event_day").agg(
        count_distinct("processed").alias("loads"),
        F.sum("event_count").alias("event_count"),
        count_distinct("event_id").alias("event_ids"),
        *agg_columns({"first_time": F.min, "last_time": F.max}),
    )
    return lookup_join(
        event_stats,
        file_stats.withColumn("event_day", col("event_day").try_cast("date")),
        ["event_day"],
    )


def archive_manifest(archived: DataFrame) -> DataFrame:
    """Summarize the archive's contents per event day."""
    partials = archived.groupBy("event_day", "session_id", "student_id").agg(
        count("*").alias("event_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.max("process_ts").alias("last_process_ts"),
    )
    return partials.groupBy("event_day").agg(
        F.sum("event_count").alias("event_count"),
        count_distinct("session_id").alias("sessions"),
        count_distinct("student_id").alias("students"),
        *agg_columns(
            {"first_time": F.min, "last_time": F.max, "last_process_ts": F.max}
        ),
    )


def write_failure_table(events: DataFrame, path: str) -> Table:
    """Overwrite the table of failed store calls. They also remain in the events table, where the views count them."""
    table = Table(events.sparkSession, path, FAILURE_SCHEMA)
    table.replace(get_store_failures(events))
    return table


def write_wide_table(
    events: DataFrame,
    students: DataFrame,
    questions: DataFrame,
    tests: DataFrame,
    teachers: DataFrame,
    path: str,
) -> Table:
    """Overwrite the wide table for ad hoc dashboards: deduplicated events with late flags and all four dimensions."""
    table = Table(events.sparkSession, path, WIDE_EVENTS)
    table.replace(
        dedup_events(events.drop("extras"))
        .transform(flag_late_submissions)
        .transform(enrich_students, students)
        .transform(enrich_questions, questions)
        .transform(enrich_tests_teachers, tests, teachers)
    )
    return table
