"""Queries over the stored events: compaction, exports, session facts, views and KPIs."""

from pyspark.sql import DataFrame, SparkSession

from examlake.functions.events import has_event_time
from examlake.functions.times import format_iso_timestamp, format_timestamp, utc_date
from examlake.operators import dedup, kpis, lateness, sessions
from examlake.operators.views import register_view
from examlake.plans import extracts
from examlake.runtime import create_scratch_dir
from examlake.sources import json_lines
from examlake.sources.archive import read_archive
from examlake.sources.dataset import Dataset


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events without duplicates from separate runs or repeated loads."""
    return dedup.dedup_events(Dataset(spark, data_dir).events)


def filter_timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events that have an event time and therefore contribute to session facts."""
    return Dataset(spark, data_dir).events.filter(has_event_time())


def format_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event time in the three string formats used by the fact exports."""
    return Dataset(spark, data_dir).events.select(
        "event_id",
        "student_id",
        format_iso_timestamp("event_time").alias("iso_time"),
        format_timestamp("event_time").alias("spaced_time"),
        utc_date("event_time").cast("string").alias("event_day"),
    )


def write_events_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored events as JSON lines and read them back."""
    path = f"{create_scratch_dir(spark, 'export')}/events_fact"
    json_lines.write_events_fact(Dataset(spark, data_dir).events, path)
    return json_lines.read_events_fact(spark, path)


def write_sessions_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the session facts of the stored events as JSON lines and read them back."""
    path = f"{create_scratch_dir(spark, 'export')}/sessions_fact"
    json_lines.write_sessions_fact(session_facts(spark, data_dir), path)
    return json_lines.read_sessions_fact(spark, path)


def archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored events and return the daily manifest."""
    path = create_scratch_dir(spark, "archive")
    extracts.archive_events(Dataset(spark, data_dir).events, path)
    return extracts.archive_manifest(read_archive(spark, path))


def route_store_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failed store calls and their error messages to the failure table and return it."""
    return extracts.write_failure_table(
        Dataset(spark, data_dir).events, create_scratch_dir(spark, "failures")
    ).read()


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's duration, question metrics and expiry status from the deduplicated events."""
    return sessions.session_facts(
        dedup.dedup_events(Dataset(spark, data_dir).events.drop("extras"))
    )


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time, test and student of each stored session."""
    return sessions.session_bounds(Dataset(spark, data_dir).events)


def session_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored sessions that contain an inactivity gap of more than 30 minutes."""
    return sessions.session_expiry(Dataset(spark, data_dir).events)


def session_key_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session facts, grouping events without a session id by test and student."""
    return sessions.session_facts_with_fallback(Dataset(spark, data_dir).events)


def split_sessions_at_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session into visits at inactivity gaps of more than 30 minutes."""
    return sessions.visits(Dataset(spark, data_dir).events)


def flag_late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored event with a late-submission flag and how late it was."""
    return lateness.flag_late_submissions(
        Dataset(spark, data_dir).events.select(
            "event_id", "student_id", "session_id", "event_type", "event_time"
        )
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``session_summary`` view: marker timestamps and activity counts per session."""
    return register_view(Dataset(spark, data_dir).events, "session_summary")


def completed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``completed_sessions`` view: sessions with both start and end markers, and their duration."""
    return register_view(Dataset(spark, data_dir).events, "completed_sessions")


def question_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``question_summary`` view: engagement and correctness per question."""
    return register_view(Dataset(spark, data_dir).events, "question_summary")


def test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``test_summary`` view: participation and answer results per test."""
    return register_view(Dataset(spark, data_dir).events, "test_summary")


def kpi_session_starts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session starts by hour of day."""
    return kpis.session_starts_by_hour(Dataset(spark, data_dir).events)


def kpi_session_completions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session completions by hour of day."""
    return kpis.session_completions_by_hour(Dataset(spark, data_dir).events)


def kpi_wrong_answers_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wrong answers per question id across all tests."""
    return kpis.wrong_answers_by_question(Dataset(spark, data_dir).events)
