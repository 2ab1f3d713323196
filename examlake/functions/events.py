"""Event type constants and predicates on the standard event columns."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, when

# The event types that clients are expected to send. Other types are stored too.
EVENT_TYPES = (
    "session_start",
    "session_end",
    "page_view",
    "answer_submit",
    "answer_resubmit",
    "test_submit",
    "store_error",
)
SESSION_MARKER_TYPES = ("session_start", "session_end")
ANSWER_TYPES = ("answer_submit", "answer_resubmit")
SUBMISSION_TYPES = (*ANSWER_TYPES, "test_submit")
STORE_FAILURE_TYPES = ("store_error", "error")

# A session expires when it is inactive for longer than this.
SESSION_TTL = timedelta(minutes=30)
# Submissions are late once this much time has passed since the session's start.
TIME_LIMIT = timedelta(minutes=30)


def is_event_type(*event_types: str) -> Column:
    """Return whether the event has one of the given types, or null if its type is null."""
    return col("event_type").isin(*event_types)


def has_event_time() -> Column:
    """Return whether the event has a client timestamp."""
    return isnotnull("event_time")


def event_time_if_type(*event_types: str) -> Column:
    """Return ``event_time`` if the event has one of the given types, otherwise null."""
    return when(is_event_type(*event_types), col("event_time"))


def is_correct_submit() -> Column:
    """Return whether the event is an answer submission the app marked correct. Excludes resubmits."""
    return is_event_type("answer_submit") & col("is_correct_answer")


def is_incorrect_submit() -> Column:
    """Return whether the event is an answer submission the app marked incorrect. Excludes resubmits."""
    return is_event_type("answer_submit") & ~col("is_correct_answer")


def is_earliest_answer_correct(timestamp: Column) -> Column:
    """Return an aggregate that checks whether any answer at the earliest ``timestamp`` is correct.

    Comparing two timestamps breaks ties in favour of the correct answer and, unlike taking the minimum
    of a struct, lets Spark use hash aggregation.
    """
    return equal_null(
        F.min(when(col("is_correct_answer"), timestamp)), F.min(timestamp)
    )


def is_latest_answer_correct(timestamp: Column) -> Column:
    """Return an aggregate that checks whether any answer at the latest ``timestamp`` is correct."""
    return equal_null(
        F.max(when(col("is_correct_answer"), timestamp)), F.max(timestamp)
    )
