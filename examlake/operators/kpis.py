"""Aggregations for the three dashboard KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnotnull

from examlake.functions.events import (
    SESSION_MARKER_TYPES,
    has_event_time,
    is_event_type,
    is_incorrect_submit,
)
from examlake.functions.times import HOUR, floor_time, utc_hour
from examlake.operators.views import is_completed, marker_times


def session_markers(events: DataFrame) -> DataFrame:
    """Return session start and end times from timestamped markers. Other events are filtered out at the scan."""
    return (
        events.filter(is_event_type(*SESSION_MARKER_TYPES) & has_event_time())
        .groupBy("session_id")
        .agg(*marker_times())
    )


def _count_by_hour(sessions: DataFrame, time_col: str, calendar: bool) -> DataFrame:
    hour = (
        floor_time(time_col, HOUR).alias("hour_start")
        if calendar
        else utc_hour(time_col).alias("hour_of_day")
    )
    return sessions.groupBy(hour).agg(count("*").alias("sessions"))


def session_starts_by_hour(events: DataFrame, calendar: bool = False) -> DataFrame:
    """Count sessions by the hour of day of their first start marker, or by calendar hour if ``calendar``."""
    return _count_by_hour(
        session_markers(events.filter(is_event_type("session_start"))),
        "session_start_time",
        calendar,
    )


def session_completions_by_hour(events: DataFrame, calendar: bool = False) -> DataFrame:
    """Count completed sessions by the hour of day of their last end marker, or by calendar hour if ``calendar``."""
    return _count_by_hour(
        session_markers(events).filter(is_completed()), "session_end_time", calendar
    )


def wrong_answers_by_question(events: DataFrame) -> DataFrame:
    """Count incorrect submissions per question ID across all tests."""
    return (
        events.filter(isnotnull("question_id"))
        .groupBy("question_id")
        .agg(count_if(is_incorrect_submit()).alias("wrong_answers"))
    )
