"""Streaming jobs that track sessions. They set no watermark, because events must be counted however late they arrive."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    stack,
    struct,
    unix_micros,
    when,
)

from examlake.functions.events import (
    SESSION_MARKER_TYPES,
    SESSION_TTL,
    SUBMISSION_TYPES,
    TIME_LIMIT,
    has_event_time,
    is_event_type,
    event_time_if_type,
)
from examlake.functions.text import all_non_empty
from examlake.functions.times import (
    HOUR,
    elapsed_micros,
    floor_micros,
    floor_time,
    to_micros,
    micros_to_units,
)
from examlake.operators.joins import anti_join, lookup_join
from examlake.operators.lateness import overrun_micros
from examlake.operators.sessions import QUESTION_SUBMIT_TYPES, with_duration_and_day
from examlake.schemas import EVENTS, SESSION_MEASURES, SESSIONS, select_fields
from examlake.sources.tables import Table, TotalsTable
from examlake.streaming.job import StreamJob

_SESSION_AGGS = {
    "session_start": F.min,
    "session_end": F.max,
    "questions_viewed": F.sum,
    "questions_submitted": F.sum,
    "bridges": F.sum,
}
_SESSION_TOTALS_SCHEMA = select_fields(
    {**SESSIONS, "bridges": "bigint"}, "session_id", *_SESSION_AGGS
)
_HOURLY_SCHEMA = {
    "hour_start": "timestamp",
    "sessions_started": "bigint",
    "sessions_completed": "bigint",
}
_SUBMISSIONS_SCHEMA = select_fields(
    EVENTS, "session_id", "student_id", "event_id", "event_type", "event_time"
)


class SessionFactsStream(StreamJob):
    """Incrementally maintains the sessions fact table. A late event can change a session's bounds or undo its expiry.

    Event time is split into tumbling windows of length ``ttl``. A window boundary is *bridged* once
    the session has events on both sides that are at most ``ttl`` apart, and a session is expired while
    any boundary it spans is unbridged. Bridged boundaries, like distinct questions, are only ever added,
    so all session measures are running aggregates. State is keyed by session, boundary and question,
    which distributes even a very large session across many tasks.
    """

    input_schema = select_fields(
        EVENTS, "session_id", "question_id", "event_type", "event_time"
    )

    def __init__(self, spark: SparkSession, folder: str, ttl: timedelta = SESSION_TTL):
        super().__init__(spark, folder)
        self.ttl = ttl
        self.sessions = TotalsTable(
            spark,
            f"{folder}/sessions",
            _SESSION_TOTALS_SCHEMA,
            ["session_id"],
            _SESSION_AGGS,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.filter(has_event_time())
        return events.drop("question_id").unionByName(
            self._new_questions_and_bridges(events), allowMissingColumns=True
        )

    def _new_questions_and_bridges(self, events: DataFrame) -> DataFrame:
        role = col("role")
        event_time = col("event_time")
        window_start = floor_micros(unix_micros(event_time), self.ttl)
        boundary = when(role == "after_border", window_start).when(
            role == "before_border", window_start + to_micros(self.ttl)
        )
        gap = elapsed_micros(
            F.max(when(role == "before_border", event_time)),
            F.min(when(role == "after_border", event_time)),
        )
        return (
            events.withColumn(
                "role", explode(lit(["after_border", "before_border", "question"]))
            )
            .withColumns(
                {
                    "border": boundary,
                    "question_id": when(role == "question", col("question_id")),
                }
            )
            .groupBy("session_id", "border", "question_id")
            .agg(gap.alias("gap"))
            .filter(all_non_empty("question_id") | (col("gap") <= to_micros(self.ttl)))
            # Deduplicating on a new key forces a separate stage, which the RocksDB state store requires.
            .select(struct("session_id", "border", "question_id").alias("found"))
            .dropDuplicates()
            .select("found.*")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        deltas = batch.groupBy("session_id").agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("question_id").alias("questions_viewed"),
            count_if(is_event_type(*QUESTION_SUBMIT_TYPES)).alias(
                "questions_submitted"
            ),
            count("border").alias("bridges"),
        )
        self.sessions.accumulate(deltas, batch_id)

    def read(self) -> DataFrame:
        first_window = floor_time("session_start", self.ttl)
        last_window = floor_time("session_end", self.ttl)
        is_expired = col("bridges") < micros_to_units(
            elapsed_micros(first_window, last_window), self.ttl
        )
        facts = with_duration_and_day(
            self.sessions.read().withColumn("expired", is_expired.cast("int"))
        )
        return facts.select("session_id", *SESSION_MEASURES)


class HourlySessionsStream(StreamJob):
    """Counts started and completed sessions per clock hour. A new marker can move a session to another hour.

    The state is the set of hours in which each session has markers, and each micro-batch identifies the new ones.
    This gives a session's previous and current hourly buckets without reading any table.
    """

    input_schema = select_fields(EVENTS, "session_id", "event_type", "event_time")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        aggs = {"sessions_started": F.sum, "sessions_completed": F.sum}
        self.hours = TotalsTable(
            spark, f"{folder}/hours", _HOURLY_SCHEMA, ["hour_start"], aggs
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        marker = struct(
            is_event_type("session_start").alias("is_start"),
            floor_time("event_time", HOUR).alias("hour"),
        )
        marker_events = stream.filter(
            is_event_type(*SESSION_MARKER_TYPES) & has_event_time()
        )
        # Emit each distinct marker once, plus a summary row with the full set whenever the set grows.
        is_summary = isnull("mark")
        dedup_key = struct(
            "session_id", "mark", when(is_summary, size("marks")).alias("n_marks")
        )
        return (
            marker_events.groupBy("session_id")
            .agg(collect_set(marker).alias("marks"))
            .withColumn("mark", explode(array_append("marks", get("marks", -1))))
            .select(
                dedup_key.alias("found"), when(is_summary, col("marks")).alias("marks")
            )
            .dropDuplicates(["found"])
            .select("found.session_id", "found.mark", "marks")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        sessions = batch.groupBy("session_id").agg(
            F.max("marks").alias("now"), collect_list("mark").alias("new")
        )
        delta_values = [
            *_hourly_count_deltas(col("now"), 1),
            *_hourly_count_deltas(array_except("now", "new"), -1),
        ]
        deltas = sessions.select(stack(lit(4), *delta_values).alias(*_HOURLY_SCHEMA))
        self.hours.accumulate(deltas.filter(isnotnull("hour_start")), batch_id)

    def read(self) -> DataFrame:
        return self.hours.read().filter(
            "sessions_started > 0 OR sessions_completed > 0"
        )


def _hourly_count_deltas(markers: Column, sign: int) -> list[Column]:
    """Return the deltas for a session's start and completion hours as two ``_HOURLY_SCHEMA`` rows, flattened for ``stack``."""
    start_hour = array_min(F.filter(markers, lambda marker: marker["is_start"]))["hour"]
    end_hour = array_max(F.filter(markers, lambda marker: ~marker["is_start"]))["hour"]
    return [
        start_hour,
        lit(sign),
        lit(0),
        when(isnotnull(start_hour), end_hour),
        lit(0),
        lit(sign),
    ]


class LateSubmissionsStream(StreamJob):
    """Reports each late submission once, as soon as both it and a start marker have arrived.

    The state is each session's earliest start time. A stream-stream join would instead pair every
    marker of a session with every submission. Submissions are also persisted to a table, so they
    can be re-evaluated if an earlier marker arrives out of order.
    """

    input_schema = _SUBMISSIONS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, limit: timedelta = TIME_LIMIT):
        super().__init__(spark, folder)
        self.limit = limit
        self.submissions = Table(
            spark, f"{folder}/submissions", {**_SUBMISSIONS_SCHEMA, "at": "bigint"}
        )
        self.late = Table(spark, f"{folder}/late_submissions", self.submissions.schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.filter(
            has_event_time()
            & all_non_empty("session_id")
            & is_event_type("session_start", *SUBMISSION_TYPES)
        )
        session_starts = events.groupBy("session_id").agg(
            F.min(event_time_if_type("session_start")).alias("session_start_time")
        )
        return events.withColumn("at", unix_micros("event_time")).unionByName(
            session_starts, allowMissingColumns=True
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        candidates = batch.filter(is_event_type(*SUBMISSION_TYPES)).select(
            *self.submissions.schema
        )
        self.submissions.append(candidates, batch_id)
        # Only a new start marker can make a stored submission late, so scan only those past the earliest new deadline.
        min_start_micros, min_event_micros = batch.agg(
            F.min(when(is_event_type("session_start"), col("at"))), F.min("at")
        ).first()
        if min_start_micros is not None:
            stored_submissions = self.submissions.read(before=batch_id)
            candidates = candidates.union(
                stored_submissions.filter(
                    col("at") > min_start_micros + to_micros(self.limit)
                )
            )
        session_starts = batch.filter(isnotnull("session_start_time")).select(
            "session_id", "session_start_time"
        )
        late_submissions = lookup_join(
            candidates,
            session_starts,
            ["session_id"],
            "left_semi",
            where=overrun_micros(self.limit) > 0,
        ).distinct()
        already_reported = self.late.read(before=batch_id).filter(
            col("at") >= min_event_micros
        )
        self.late.append(
            anti_join(late_submissions, already_reported, list(_SUBMISSIONS_SCHEMA)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.late.read().drop("at")
