"""Session facts. A session is all events sharing a client-generated ID, regardless of inactivity gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    struct,
    when,
)

from examlake.functions.events import SESSION_TTL, has_event_time, is_event_type
from examlake.functions.text import is_null_or_empty, all_non_empty
from examlake.functions.times import (
    SECOND,
    elapsed_seconds,
    floor_time,
    to_micros,
    utc_date,
    micros_to_units,
)
from examlake.operators.timeline import (
    agg_columns,
    aggregate_time_slots,
    with_inactivity_gaps,
)
from examlake.schemas import SESSION_MEASURES

# Event types counted as a submitted question in the sessions fact table.
QUESTION_SUBMIT_TYPES = ("answer_submit", "question_submit")

# Tie-breaker columns for choosing a session's first event when timestamps are equal.
ID_TIE_BREAKERS = ("event_id", "student_id", "test_id")

# Partial aggregate schema. Each row covers either one time slot or one distinct question of a session.
SESSION_PARTIALS = {
    "session_id": "string",
    "slot": "timestamp",
    "question_id": "string",
    "first_event": (
        "struct<event_time:timestamp,event_id:string,student_id:string,test_id:string,"
        "ids:struct<test_id:string,student_id:string>>"
    ),
    "last_time": "timestamp",
    "questions_submitted": "bigint",
}
_PARTIAL_AGGS = {"first_event": F.min, "last_time": F.max, "questions_submitted": F.sum}


def _first_event_struct(tie_break: Sequence[str]) -> Column:
    """Build a struct whose minimum is the earliest event, with its test and student IDs under ``ids``."""
    return struct(
        "event_time", *tie_break, struct("test_id", "student_id").alias("ids")
    )


def _expired_flag(ttl: timedelta) -> Column:
    """Aggregate a session's time slots to 1 if any inactivity gap exceeds ``ttl``, else 0."""
    return (count_if(col("pause") > to_micros(ttl)) > 0).cast("int").alias("expired")


def with_duration_and_day(sessions: DataFrame) -> DataFrame:
    """Add ``duration_seconds`` and ``event_day``, derived from ``session_start`` and ``session_end``."""
    return sessions.withColumns(
        {
            "duration_seconds": elapsed_seconds("session_start", "session_end"),
            "event_day": utc_date("session_start"),
        }
    )


def session_facts(
    events: DataFrame,
    ttl: timedelta = SESSION_TTL,
    key: str = "session_id",
    tie_break: Sequence[str] = ID_TIE_BREAKERS,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Build one fact row per session with its start, end, duration, question counts and expiry flag.

    Events without a timestamp are ignored. Test and student IDs come from the earliest event. A session
    is expired if it has an inactivity gap longer than ``ttl``. Each boolean column in ``flags`` is
    true if it is true for any of the session's events.
    """
    return facts_from_partials(
        session_parts(events, ttl, [key], tie_break, flags), ttl, key, flags
    )


def session_parts(
    events: DataFrame,
    ttl: timedelta = SESSION_TTL,
    keys: Sequence[str] = ("session_id",),
    tie_break: Sequence[str] = ID_TIE_BREAKERS,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Compute the partial aggregates (``SESSION_PARTIALS``) for session facts in a single pass.

    Distinct counts are not additive across slots, so each question gets its own row.
    """
    is_slot = col("is_slot")
    timestamped_events = events.filter(has_event_time())
    is_slot_values = when(all_non_empty("question_id"), lit([True, False])).otherwise(
        lit([True])
    )
    measures = {
        "slot": floor_time("event_time", ttl),
        "first_event": _first_event_struct(tie_break),
        "last_time": col("event_time"),
        "questions_submitted": when(is_event_type(*QUESTION_SUBMIT_TYPES), 1).otherwise(
            0
        ),
    }
    event_partials = timestamped_events.withColumn(
        "is_slot", explode(is_slot_values)
    ).select(
        *keys,
        *flags,
        when(~is_slot, col("question_id")).alias("question_id"),
        *(when(is_slot, value).alias(name) for name, value in measures.items()),
    )
    return merge_partials(event_partials, flags, keys)


def merge_partials(
    partials: DataFrame,
    flags: Sequence[str] = (),
    keys: Sequence[str] = ("session_id",),
) -> DataFrame:
    """Merge partial aggregates computed over disjoint sets of events."""
    return partials.groupBy(*keys, "slot", "question_id").agg(
        *agg_columns(_PARTIAL_AGGS | dict.fromkeys(flags, F.max))
    )


def facts_from_partials(
    partials: DataFrame,
    ttl: timedelta = SESSION_TTL,
    key: str = "session_id",
    flags: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`session_facts` from merged partial aggregates."""
    agg_exprs = agg_columns(_PARTIAL_AGGS | dict.fromkeys(flags, F.max))
    slots = partials.groupBy(key, "slot").agg(
        *agg_exprs, count("question_id").alias("questions_viewed")
    )
    return (
        with_inactivity_gaps(
            slots.withColumn("first_time", col("first_event.event_time")), [key]
        )
        .groupBy(key)
        .agg(
            *agg_exprs,
            F.sum("questions_viewed").alias("questions_viewed"),
            _expired_flag(ttl),
        )
        .withColumns(
            {
                "session_start": col("first_event.event_time"),
                "session_end": col("last_time"),
            }
        )
        .transform(with_duration_and_day)
        .select(key, *flags, "first_event.ids.*", *SESSION_MEASURES)
    )


def session_bounds(events: DataFrame) -> DataFrame:
    """Return each session's start, end and duration, with the test and student IDs of its first event."""
    return (
        events.filter(has_event_time())
        .groupBy("session_id")
        .agg(
            F.min(_first_event_struct(ID_TIE_BREAKERS)).alias("first_event"),
            F.max("event_time").alias("session_end"),
        )
        .select(
            "session_id",
            "first_event.ids.*",
            col("first_event.event_time").alias("session_start"),
            "session_end",
            elapsed_seconds("first_event.event_time", "session_end").alias(
                "duration_seconds"
            ),
        )
    )


def session_expiry(events: DataFrame, ttl: timedelta = SESSION_TTL) -> DataFrame:
    """Return ``expired`` per session: 1 if any inactivity gap exceeds ``ttl``, else 0."""
    slots = aggregate_time_slots(events, ["session_id"], ttl)
    return (
        with_inactivity_gaps(slots, ["session_id"])
        .groupBy("session_id")
        .agg(_expired_flag(ttl))
    )


def with_session_key(events: DataFrame) -> DataFrame:
    """Add ``session_key`` (the session ID, or else a composite test and student key) and ``used_fallback``."""
    key_parts = [coalesce(name, lit("None")) for name in ("test_id", "student_id")]
    fallback_key = format_string("test:%s_student:%s", *key_parts)
    is_id_missing = is_null_or_empty("session_id")
    return events.withColumns(
        {
            "session_key": when(is_id_missing, fallback_key).otherwise(
                col("session_id")
            ),
            "used_fallback": is_id_missing,
        }
    )


def session_facts_with_fallback(
    events: DataFrame, ttl: timedelta = SESSION_TTL
) -> DataFrame:
    """Build session facts, grouping events without a session ID by test and student."""
    return session_facts(
        with_session_key(events), ttl, key="session_key", flags=["used_fallback"]
    )


def visits(events: DataFrame, ttl: timedelta = SESSION_TTL) -> DataFrame:
    """Split each session at inactivity gaps longer than ``ttl`` and return one row per visit."""
    slots = aggregate_time_slots(
        events.filter(all_non_empty("session_id")),
        ["session_id"],
        ttl,
        count("*").alias("event_count"),
    )
    is_new_visit = col("pause") > to_micros(ttl)
    visit_index = count_if(is_new_visit).over(
        Window.partitionBy("session_id").orderBy("slot")
    )
    return (
        with_inactivity_gaps(slots, ["session_id"])
        .withColumn("visit_no", (visit_index + 1).cast("int"))
        .groupBy("session_id", "visit_no")
        .agg(
            F.min("first_time").alias("visit_start"),
            F.max("last_time").alias("visit_end"),
            F.sum("event_count").alias("event_count"),
            elapsed_seconds(F.min("first_time"), F.max("last_time")).alias(
                "active_seconds"
            ),
            F.max(when(is_new_visit, micros_to_units("pause", SECOND))).alias(
                "idle_seconds_before"
            ),
        )
    )
