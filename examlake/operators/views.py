"""Session, question and test views for the dashboards, computed over all stored rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from examlake.functions.events import ANSWER_TYPES
from examlake.operators.timeline import agg_columns
from examlake.schemas import QUESTION_KEY

ANSWER_COUNTS = (
    "total_page_views",
    "total_attempts",
    "total_resubmits",
    "correct_answers",
    "wrong_answers",
)

# Aggregate functions for merging question metrics computed over disjoint sets of events.
QUESTION_METRIC_AGGS = {
    **dict.fromkeys((*ANSWER_COUNTS, "counted_attempts"), F.sum),
    "first_seen_ts": F.min,
    "last_seen_ts": F.max,
}

# Measures are SQL strings so that DataFrames and persistent catalog views share one definition.
_MARKER_TIMES = {
    "session_start_time": "min(if(event_type = 'session_start', event_time, NULL))",
    "session_end_time": "max(if(event_type = 'session_end', event_time, NULL))",
}
_QUESTION_METRICS = {
    "total_page_views": "count_if(event_type = 'page_view')",
    "total_attempts": f"count_if(event_type IN {ANSWER_TYPES})",
    "total_resubmits": "count_if(event_type = 'answer_resubmit')",
    "correct_answers": "count_if(event_type = 'answer_submit' AND is_correct_answer)",
    "wrong_answers": "count_if(event_type = 'answer_submit' AND NOT is_correct_answer)",
    "counted_attempts": "count(attempt_no)",
    "first_seen_ts": "min(event_time)",
    "last_seen_ts": "max(event_time)",
}
_TEST_COUNTS = {
    "test_submits": "count_if(event_type = 'test_submit')",
    "total_store_errors": "count_if(event_type = 'store_error')",
}
_PARTICIPANT_COUNTS = {
    "students": "count(DISTINCT student_id)",
    "sessions": "count(DISTINCT session_id)",
}
_SESSION_MEASURES = {
    "test_id": "min(test_id)",
    "student_id": "min(student_id)",
    **_MARKER_TIMES,
    "effective_session_end_time": f"coalesce({_MARKER_TIMES['session_end_time']}, max(event_time))",
    "total_page_views": _QUESTION_METRICS["total_page_views"],
    "total_answers_submitted": _QUESTION_METRICS["total_attempts"],
    "total_resubmits": _QUESTION_METRICS["total_resubmits"],
    "total_store_errors": _TEST_COUNTS["total_store_errors"],
    "test_submit_flag": _TEST_COUNTS["test_submits"],
    "correct_answers": _QUESTION_METRICS["correct_answers"],
    "wrong_answers": _QUESTION_METRICS["wrong_answers"],
}
_IS_COMPLETED = "session_start_time IS NOT NULL AND session_end_time IS NOT NULL"
_DURATION_SECONDS = (
    "(unix_micros(session_end_time) - unix_micros(session_start_time)) div 1000000"
)
_DURATIONS = {
    "duration": f"-({_DURATION_SECONDS})",
    "duration_seconds": _DURATION_SECONDS,
}
_WRONG_ANSWER_RATE = (
    "coalesce(try_divide(wrong_answers, counted_attempts), 0D) AS wrong_answer_rate"
)
_TEST_METRIC_AGGS = dict.fromkeys(_TEST_COUNTS, F.sum) | QUESTION_METRIC_AGGS


def _to_columns(measures: Mapping[str, str]) -> list[Column]:
    return [expr(sql).alias(name) for name, sql in measures.items()]


def _to_select_list(measures: Mapping[str, str]) -> str:
    return ", ".join(f"{sql} AS {name}" for name, sql in measures.items())


def marker_times() -> list[Column]:
    """Return aggregate expressions for the times of a session's earliest start marker and latest end marker."""
    return _to_columns(_MARKER_TIMES)


def is_completed() -> Column:
    """Check that a session has both a start and an end marker time, in either order."""
    return expr(_IS_COMPLETED)


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's marker times, counts and effective end time, which falls back to the last event."""
    return events.groupBy("session_id").agg(*_to_columns(_SESSION_MEASURES))


def completed_sessions(events: DataFrame) -> DataFrame:
    """Return the sessions that have both markers, with their length in ``duration_seconds``.

    ``duration`` is start minus end, so it is negative for a normal session. Existing dashboards
    expect that sign.
    """
    return (
        session_summary(events)
        .filter(is_completed())
        .select("*", *_to_columns(_DURATIONS))
    )


def wrong_answer_rate() -> Column:
    """Return wrong submissions per event with an attempt number, or 0 if there are no such events.

    A wrong resubmission counts only toward the denominator, so it lowers the rate.
    """
    return expr(_WRONG_ANSWER_RATE)


def aggregate_question_metrics(events: DataFrame) -> DataFrame:
    """Compute the mergeable metrics in ``QUESTION_METRIC_AGGS`` per test and question."""
    return (
        events.filter(isnotnull("question_id"))
        .groupBy(*QUESTION_KEY)
        .agg(*_to_columns(_QUESTION_METRICS))
    )


def select_summary_columns(
    metrics: DataFrame, leading_cols: Sequence[str]
) -> DataFrame:
    """Select ``leading_cols``, the answer counts, the wrong answer rate and the first and last seen times."""
    return metrics.select(
        *leading_cols,
        *ANSWER_COUNTS,
        wrong_answer_rate(),
        "first_seen_ts",
        "last_seen_ts",
    )


def question_summary(events: DataFrame) -> DataFrame:
    """Return engagement, correctness and first and last seen times per test and question."""
    return select_summary_columns(aggregate_question_metrics(events), QUESTION_KEY)


def test_summary(events: DataFrame) -> DataFrame:
    """Return participation, test submissions, store errors and the question view's metrics per test."""
    # Two distinct counts expand the input threefold, so pre-aggregate by test, student and session.
    partials = events.groupBy("test_id", "student_id", "session_id").agg(
        *_to_columns(_TEST_COUNTS | _QUESTION_METRICS)
    )
    metrics = partials.groupBy("test_id").agg(
        *_to_columns(_PARTICIPANT_COUNTS), *agg_columns(_TEST_METRIC_AGGS)
    )
    return select_summary_columns(
        metrics, ["test_id", *_PARTICIPANT_COUNTS, *_TEST_COUNTS]
    )


VIEWS = {
    "session_summary": session_summary,
    "completed_sessions": completed_sessions,
    "question_summary": question_summary,
    "test_summary": test_summary,
}


def register_view(events: DataFrame, name: str) -> DataFrame:
    """Build ``VIEWS[name]`` over ``events``, register it as a temporary view and return it."""
    view = VIEWS[name](events)
    view.createOrReplaceTempView(name)
    return view


def register_views(events: DataFrame) -> None:
    """Register ``events_fact`` and all ``VIEWS`` as temporary views in the current Spark session."""
    events.createOrReplaceTempView("events_fact")
    for name in VIEWS:
        register_view(events, name)


def publish_views(
    spark: SparkSession, events_table: str = "events_fact"
) -> dict[str, str]:
    """Create or replace all ``VIEWS`` in the database of ``events_table`` and return their qualified names.

    The views persist in the catalog across Spark sessions and always reflect the table's current data.
    """
    database, _, table = events_table.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    quoted_table = ".".join(
        f"`{part.replace('`', '``')}`" for part in (*database.split("."), table)
    )
    summary_cols = ", ".join(
        (*ANSWER_COUNTS, _WRONG_ANSWER_RATE, "first_seen_ts", "last_seen_ts")
    )
    test_totals = _PARTICIPANT_COUNTS | {
        name: f"{agg_func.__name__}({name})"
        for name, agg_func in _TEST_METRIC_AGGS.items()
    }
    sessions_sql = f"SELECT session_id, {_to_select_list(_SESSION_MEASURES)} FROM {quoted_table} GROUP BY session_id"
    definitions = {
        "session_summary": sessions_sql,
        "completed_sessions": f"SELECT *, {_to_select_list(_DURATIONS)} FROM ({sessions_sql}) WHERE {_IS_COMPLETED}",
        "question_summary": f"""
            SELECT test_id, question_id, {summary_cols} FROM (
                SELECT test_id, question_id, {_to_select_list(_QUESTION_METRICS)}
                FROM {quoted_table} WHERE question_id IS NOT NULL GROUP BY test_id, question_id
            )""",
        "test_summary": f"""
            SELECT test_id, {", ".join(_PARTICIPANT_COUNTS | _TEST_COUNTS)}, {summary_cols} FROM (
                SELECT test_id, {_to_select_list(test_totals)} FROM (
                    SELECT test_id, student_id, session_id, {_to_select_list(_TEST_COUNTS | _QUESTION_METRICS)}
                    FROM {quoted_table} GROUP BY test_id, student_id, session_id
                ) GROUP BY test_id
            )""",
    }
    for name, sql in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_table.rpartition('.')[0]}.{name} AS {sql}"
        )
    return {name: f"{database}.{name}" for name in definitions}
