"""Queries that backfill a streaming job from a stored table and return the job's final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from examlake.operators.ingest import normalize_events
from examlake.runtime import create_scratch_dir
from examlake.schemas import EVENT_KEY
from examlake.sources.dataset import Dataset
from examlake.sources.warehouse import create_scratch_database
from examlake.streaming.boards import (
    ClassActivityStream,
    QuestionSummaryStream,
    StoreAlertsStream,
)
from examlake.streaming.ingest import (
    DedupStream,
    FailureQueueStream,
    FanoutStream,
    HorizonDedupStream,
    IngestStream,
    LateFlagStream,
)
from examlake.streaming.replay import replay
from examlake.streaming.roster import RosterStream
from examlake.streaming.sessions import (
    HourlySessionsStream,
    LateSubmissionsStream,
    SessionFactsStream,
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed events written by the ingestion stream, including duplicates."""
    job = IngestStream(spark, create_scratch_dir(spark, "ingest"))
    return replay(Dataset(spark, data_dir).read("event_feed"), "message_id", job)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping each event's first occurrence regardless of how late duplicates arrive."""
    job = DedupStream(spark, create_scratch_dir(spark, "dedup"))
    return replay(Dataset(spark, data_dir).read("event_feed"), "message_id", job)


def stream_ingest_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events written to the archive and warehouse sinks."""
    table = f"{create_scratch_database(spark)}.events_fact"
    job = FanoutStream(
        spark,
        create_scratch_dir(spark, "fanout"),
        create_scratch_dir(spark, "archive"),
        table,
    )
    return replay(Dataset(spark, data_dir).read("event_feed"), "message_id", job)


def stream_dedup_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each event's occurrences before and after deduplication with a one-hour watermark."""
    dataset = Dataset(spark, data_dir)
    job = HorizonDedupStream(spark, create_scratch_dir(spark, "horizon"))
    emitted = replay(dataset.read("event_feed"), "publish_time", job)
    return (
        normalize_events(dataset.feed)
        .select(*EVENT_KEY, "publish_time")
        .unionByName(emitted.select(*EVENT_KEY, "process_ts"), allowMissingColumns=True)
        .filter(isnotnull("event_id"))
        .groupBy("student_id", "event_id")
        .agg(
            count("publish_time").alias("copies"),
            F.min("publish_time").alias("first_publish_time"),
            count("process_ts").alias("emitted"),
        )
    )


def stream_flag_late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the late-submission flag set during stream processing."""
    job = LateFlagStream(spark, create_scratch_dir(spark, "late-flags"))
    return replay(
        Dataset(spark, data_dir).read("event_feed"), "message_id", job
    ).select(
        "message_id",
        "event_id",
        "student_id",
        "event_type",
        "event_time",
        "is_late_submission_flag",
        "flag_source",
    )


def stream_failure_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter queue of unparseable messages and failed store calls."""
    job = FailureQueueStream(spark, create_scratch_dir(spark, "failure-queue"))
    return replay(Dataset(spark, data_dir).read("event_feed"), "message_id", job)


def stream_question_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question summary view, updated incrementally from raw messages."""
    job = QuestionSummaryStream(spark, create_scratch_dir(spark, "questions"))
    return replay(Dataset(spark, data_dir).read("event_feed"), "message_id", job)


def stream_late_submissions_from_markers(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Detect late submissions by matching streamed events to their session start markers."""
    job = LateSubmissionsStream(spark, create_scratch_dir(spark, "late-submissions"))
    return replay(Dataset(spark, data_dir).events, "process_ts", job)


def stream_session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session fact table, updated incrementally."""
    job = SessionFactsStream(spark, create_scratch_dir(spark, "sessions"))
    return replay(Dataset(spark, data_dir).events, "process_ts", job)


def stream_hourly_session_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return started and completed session counts per clock hour, updated incrementally."""
    job = HourlySessionsStream(spark, create_scratch_dir(spark, "hourly-sessions"))
    return replay(Dataset(spark, data_dir).events, "process_ts", job)


def stream_store_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts for 15-minute windows with a spike in store errors."""
    job = StoreAlertsStream(spark, create_scratch_dir(spark, "alerts"))
    return replay(Dataset(spark, data_dir).events, "process_ts", job)


def stream_class_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity metrics per class and subject, updated incrementally."""
    dataset = Dataset(spark, data_dir)
    job = ClassActivityStream(
        spark,
        create_scratch_dir(spark, "class-activity"),
        dataset.students,
        dataset.tests,
    )
    return replay(dataset.events, "process_ts", job)


def stream_students_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 student dimension, updated incrementally from roster changes."""
    dataset = Dataset(spark, data_dir)
    job = RosterStream(spark, create_scratch_dir(spark, "roster"), dataset.students)
    return replay(dataset.student_updates, "received_ts", job)
