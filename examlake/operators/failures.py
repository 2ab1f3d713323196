"""Events that report a failed call to the answer store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from examlake.functions.events import (
    STORE_FAILURE_TYPES,
    SUBMISSION_TYPES,
    has_event_time,
    is_event_type,
)
from examlake.operators.ingest import member, with_json_members

FAILURE_SCHEMA = {
    "event_id": "string",
    "event_type": "string",
    "test_id": "string",
    "student_id": "string",
    "question_id": "string",
    "session_id": "string",
    "event_time": "timestamp",
    "error_payload": "string",
}

# The store is considered failing in a period with at least this many errors and an error rate of at least 1 in 5.
MIN_ERRORS = 3
CALLS_PER_ERROR = 5


def get_store_failures(events: DataFrame) -> DataFrame:
    """Return store failure events, with ``error_payload`` extracted from ``extras``."""
    failures = with_json_members(
        events.filter(is_event_type(*STORE_FAILURE_TYPES)), "extras"
    )
    return failures.withColumn("error_payload", member("error_payload")).select(
        *FAILURE_SCHEMA
    )


def filter_store_calls(events: DataFrame) -> DataFrame:
    """Filter to timestamped events that represent a store call, whether successful or failed."""
    return events.filter(
        has_event_time() & is_event_type(*STORE_FAILURE_TYPES, *SUBMISSION_TYPES)
    )


def store_call_counts() -> list[Column]:
    """Return aggregate expressions that count ``store_errors`` and ``submissions``."""
    return [
        count_if(is_event_type(*STORE_FAILURE_TYPES)).alias("store_errors"),
        count_if(is_event_type(*SUBMISSION_TYPES)).alias("submissions"),
    ]


def is_store_failing() -> Column:
    """Check whether a period's :func:`store_call_counts` meet the error count and error rate thresholds."""
    errors = col("store_errors")
    return (errors >= MIN_ERRORS) & (
        errors * CALLS_PER_ERROR >= errors + col("submissions")
    )
