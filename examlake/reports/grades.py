"""The grade book and the reports built on it. Only a student's latest answer to a question is graded."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lag,
    median,
    when,
)

from examlake.functions.events import (
    ANSWER_TYPES,
    TIME_LIMIT,
    has_event_time,
    is_event_type,
    is_latest_answer_correct,
)
from examlake.functions.text import all_non_empty
from examlake.functions.times import utc_date, utc_week
from examlake.operators.histograms import build_histogram
from examlake.operators.joins import lookup_join
from examlake.operators.lateness import overrun_micros, with_session_start
from examlake.operators.student_history import (
    build_validity_periods,
    with_version_as_of,
)
from examlake.schemas import TAKER_KEY

_MARK_KEY = (*TAKER_KEY, "question_id")


def _gradable_answers(events: DataFrame) -> DataFrame:
    return events.filter(
        is_event_type(*ANSWER_TYPES) & has_event_time() & all_non_empty(*_MARK_KEY)
    )


def final_marks(events: DataFrame) -> DataFrame:
    """Return ``correct`` and ``answer_time`` of the latest answer per test, student and question."""
    return (
        _gradable_answers(events)
        .groupBy(*_MARK_KEY)
        .agg(
            is_latest_answer_correct(col("event_time")).alias("correct"),
            F.max("event_time").alias("answer_time"),
        )
    )


def taker_totals(marks: DataFrame) -> DataFrame:
    """Aggregate :func:`final_marks` per test and student."""
    return marks.groupBy(*TAKER_KEY).agg(
        count("*").alias("questions_answered"),
        count_if("correct").alias("questions_correct"),
        F.max("answer_time").alias("last_answer_time"),
    )


def _compute_scores(events: DataFrame, tests: DataFrame) -> DataFrame:
    score = col("questions_correct") / greatest("questions_answered", "total_questions")
    return lookup_join(
        taker_totals(final_marks(events)), tests, ["test_id"]
    ).withColumn("score", score)


def student_test_scores(events: DataFrame, tests: DataFrame) -> DataFrame:
    """Return each student's score per test, as the fraction of its questions answered correctly."""
    return _compute_scores(events, tests).select(
        *TAKER_KEY,
        "questions_answered",
        "questions_correct",
        "score",
        "last_answer_time",
    )


def late_submission_score_impact(
    events: DataFrame, time_limit: timedelta = TIME_LIMIT
) -> DataFrame:
    """Compare correct answer counts with and without late answers, for each test taker who submitted late."""
    is_late = overrun_micros(time_limit) > 0
    on_time_ts = when(is_late, None).otherwise(col("event_time"))
    return (
        with_session_start(_gradable_answers(events), events)
        .groupBy(*_MARK_KEY)
        .agg(
            F.max(is_late).alias("late"),
            is_latest_answer_correct(col("event_time")).alias("with_late"),
            (is_latest_answer_correct(on_time_ts) & isnotnull(F.max(on_time_ts))).alias(
                "on_time"
            ),
        )
        .groupBy(*TAKER_KEY)
        .agg(
            count_if("late").alias("late_questions"),
            count_if("with_late").alias("correct_with_late"),
            count_if("on_time").alias("correct_on_time"),
        )
        .filter("late_questions > 0")
        .withColumn("points_gained", col("correct_with_late") - col("correct_on_time"))
    )


def test_rankings(events: DataFrame) -> DataFrame:
    """Compute each student's rank and percentile per test from the test's histogram of total scores."""
    totals = taker_totals(final_marks(events))
    histogram = build_histogram(totals, ["test_id"], "questions_correct")
    return lookup_join(totals, histogram, ["test_id", "questions_correct"]).selectExpr(
        *TAKER_KEY,
        "questions_correct",
        "total AS takers",
        "total - below - frequency + 1 AS rank_in_test",
        "100 * (below + frequency / 2) / total AS percentile_in_test",
    )


def class_subject_report(
    events: DataFrame, tests: DataFrame, students: DataFrame
) -> DataFrame:
    """Aggregate scores per class and subject, using the student's class as of their last answer in each test."""
    results = with_version_as_of(
        _compute_scores(events, tests),
        build_validity_periods(students),
        utc_date("last_answer_time"),
    )
    return results.groupBy("class_name", "subject").agg(
        count("*").alias("results"),
        count_distinct("student_id").alias("students"),
        count_distinct("test_id").alias("tests"),
        avg("score").alias("mean_score"),
        # The exact median keeps one counter per distinct value, which is cheap as scores have low cardinality.
        median("score").alias("median_score"),
    )


def student_weekly_progress(events: DataFrame, tests: DataFrame) -> DataFrame:
    """Return each student's weekly mean score, with the previous active week's mean and the running mean."""
    week_window = Window.partitionBy("student_id").orderBy("week_start")
    return (
        _compute_scores(events, tests)
        .groupBy("student_id", utc_week("last_answer_time").alias("week_start"))
        .agg(
            count("*").alias("tests"),
            avg("score").alias("mean_score"),
            F.sum("score").alias("points"),
        )
        .withColumns(
            {
                "previous_mean_score": lag("mean_score").over(week_window),
                "running_mean_score": F.sum("points").over(week_window)
                / F.sum("tests").over(week_window),
            }
        )
        .drop("points")
    )
