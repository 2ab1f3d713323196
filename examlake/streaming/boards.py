"""Live tables for dashboards and alerting. Late-arriving events update the affected aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, window

from examlake.functions.events import (
    ANSWER_TYPES,
    is_correct_submit,
    has_event_time,
    is_event_type,
)
from examlake.functions.times import utc_date
from examlake.operators.enrich import with_subject
from examlake.operators.failures import (
    MIN_ERRORS,
    store_call_counts,
    is_store_failing,
    filter_store_calls,
)
from examlake.operators.student_history import (
    build_validity_periods,
    with_version_as_of,
)
from examlake.operators.views import (
    ANSWER_COUNTS,
    QUESTION_METRIC_AGGS,
    aggregate_question_metrics,
    select_summary_columns,
)
from examlake.schemas import EVENTS, QUESTION_KEY, select_fields
from examlake.sources.tables import UpsertTable, TotalsTable
from examlake.streaming.ingest import FirstArrivalStream
from examlake.streaming.job import StreamJob

_QUESTION_METRICS_SCHEMA = {
    **dict.fromkeys(QUESTION_KEY, "string"),
    **dict.fromkeys((*ANSWER_COUNTS, "counted_attempts"), "bigint"),
    "first_seen_ts": "timestamp",
    "last_seen_ts": "timestamp",
}
_ALERTS_SCHEMA = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "store_errors": "bigint",
    "submissions": "bigint",
    "error_rate": "double",
    "is_raised": "boolean",
}
_CLASS_KEY = {"event_day": "date", "class_name": "string", "subject": "string"}
_CLASS_COUNTS = ("event_count", "answers", "correct_answers", "test_submits")


class QuestionSummaryStream(FirstArrivalStream):
    """Incrementally maintains the question summary from raw bus messages, counting each event once."""

    event_columns = (
        *QUESTION_KEY,
        "event_type",
        "is_correct_answer",
        "attempt_no",
        "event_time",
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tallies = TotalsTable(
            spark,
            f"{folder}/questions",
            _QUESTION_METRICS_SCHEMA,
            QUESTION_KEY,
            QUESTION_METRIC_AGGS,
        )

    def write_events(self, events: DataFrame, batch_id: int) -> None:
        self.tallies.accumulate(aggregate_question_metrics(events), batch_id)

    def read(self) -> DataFrame:
        return select_summary_columns(self.tallies.read(), QUESTION_KEY)


class StoreAlertsStream(StreamJob):
    """Raises an alert for each sliding window in which the store is failing. Later events can clear the alert."""

    input_schema = select_fields(EVENTS, "event_type", "event_time")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: str = "15 minutes",
        slide_duration: str = "5 minutes",
    ):
        super().__init__(spark, folder)
        self.length = window_duration
        self.slide = slide_duration
        self.alerts = UpsertTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, ["window_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_store_calls(stream)
            .groupBy(window("event_time", self.length, self.slide))
            .agg(*store_call_counts())
            .filter(col("store_errors") >= MIN_ERRORS)
            .select(
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                "store_errors",
                "submissions",
                expr("store_errors / (store_errors + submissions)").alias("error_rate"),
                is_store_failing().alias("is_raised"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read().filter("is_raised").drop("is_raised")


class ClassActivityStream(StreamJob):
    """Maintains daily activity counts per class and subject, using the dimensions as of job start.

    Each batch is pre-aggregated by day, student and test before the dimension joins.
    """

    input_schema = select_fields(
        EVENTS, "student_id", "test_id", "event_type", "is_correct_answer", "event_time"
    )

    def __init__(
        self, spark: SparkSession, folder: str, students: DataFrame, tests: DataFrame
    ):
        super().__init__(spark, folder)
        self.classes = build_validity_periods(students)
        self.tests = tests
        schema = {**_CLASS_KEY, **dict.fromkeys(_CLASS_COUNTS, "bigint")}
        aggregations = dict.fromkeys(_CLASS_COUNTS, F.sum)
        self.board = TotalsTable(
            spark, f"{folder}/board", schema, list(_CLASS_KEY), aggregations
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(has_event_time()).select(
            utc_date("event_time").alias("event_day"),
            "student_id",
            "test_id",
            "event_type",
            "is_correct_answer",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        activity = batch.groupBy("event_day", "student_id", "test_id").agg(
            count("*").alias("event_count"),
            count_if(is_event_type(*ANSWER_TYPES)).alias("answers"),
            count_if(is_correct_submit()).alias("correct_answers"),
            count_if(is_event_type("test_submit")).alias("test_submits"),
        )
        enriched = with_subject(
            with_version_as_of(activity, self.classes, col("event_day")), self.tests
        )
        self.board.accumulate(enriched, batch_id)

    def read(self) -> DataFrame:
        return self.board.read()
