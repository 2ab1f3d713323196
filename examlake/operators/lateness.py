"""Flag answer and test submissions that the app accepted after the session's time limit."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from examlake.functions.events import (
    SUBMISSION_TYPES,
    TIME_LIMIT,
    has_event_time,
    is_event_type,
)
from examlake.functions.text import all_non_empty, to_flag
from examlake.functions.times import (
    SECOND,
    elapsed_micros,
    to_micros,
    parse_iso_timestamp,
    micros_to_units,
)
from examlake.operators.joins import lookup_join

# An app bug allows submissions for this long after the time limit. They still count as late.
BUG_WINDOW = timedelta(minutes=15)

# Optional payload keys that :func:`flag_late_from_payload` requires as string columns.
LATENESS_KEYS = ("session_start_time", "is_late_submission_flag")


def overrun_micros(limit: timedelta = TIME_LIMIT) -> Column:
    """Return the microseconds by which ``event_time`` exceeds ``session_start_time`` plus ``limit``."""
    return elapsed_micros("session_start_time", "event_time") - to_micros(limit)


def with_session_start(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``session_start_time`` to ``df`` from each session's earliest start marker in ``events``."""
    session_starts = (
        events.filter(
            is_event_type("session_start")
            & has_event_time()
            & all_non_empty("session_id")
        )
        .groupBy("session_id")
        .agg(F.min("event_time").alias("session_start_time"))
    )
    return lookup_join(df, session_starts, ["session_id"])


def flag_late_submissions(
    events: DataFrame, limit: timedelta = TIME_LIMIT, bug_window: timedelta = BUG_WINDOW
) -> DataFrame:
    """Flag stored submissions made more than ``limit`` after their session's start marker.

    The flag is null for a submission if either timestamp is missing, and false for other events. Late
    submissions also get ``late_by_seconds`` and ``within_bug_window``.
    """
    overrun = overrun_micros(limit)
    is_late = when(is_event_type(*SUBMISSION_TYPES), overrun > 0).otherwise(False)
    return with_session_start(events, events).withColumns(
        {
            "is_late_submission_flag": is_late,
            "late_by_seconds": when(is_late, micros_to_units(overrun, SECOND)),
            "within_bug_window": when(is_late, overrun <= to_micros(bug_window)),
        }
    )


def flag_late_from_payload(
    events: DataFrame, limit: timedelta = TIME_LIMIT
) -> DataFrame:
    """Flag late submissions using only each event's payload, so no streaming state is needed.

    A flag computed from the payload's session start takes precedence over the client's flag;
    ``flag_source`` records which was used.
    """
    computed_flag = overrun_micros(limit) > 0
    client_flag = to_flag(col("is_late_submission_flag"))
    source = (
        when(isnotnull(computed_flag), "computed")
        .when(isnotnull(client_flag), "client")
        .otherwise("unknown")
    )
    is_submission = is_event_type(*SUBMISSION_TYPES)
    return events.withColumn(
        "session_start_time", parse_iso_timestamp(col("session_start_time"))
    ).withColumns(
        {
            "is_late_submission_flag": when(
                is_submission, coalesce(computed_flag, client_flag)
            ).otherwise(False),
            "flag_source": when(is_submission, source).otherwise("not_submission"),
        }
    )
