"""Early prediction of whether a student will abandon a test without submitting it."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, get, isnull, lit, ln, when

from examlake.functions.events import (
    STORE_FAILURE_TYPES,
    is_correct_submit,
    is_event_type,
    is_incorrect_submit,
    event_time_if_type,
)
from examlake.functions.text import all_non_empty
from examlake.functions.times import elapsed_micros, to_micros
from examlake.models.classifier import clip_probability, with_class_probabilities
from examlake.operators.joins import lookup_join
from examlake.runtime import materialize

CASE_KEY = ("session_id", "test_id", "student_id")

# Pseudocounts of abandoned and finished cases, used to smooth the historical log-odds.
_PRIOR_ABANDONED, _PRIOR_FINISHED = 0.75, 3.0

_FEATURES = (
    "student_record",
    "test_record",
    "active_share",
    "int(handed_in > 0)",
    "int(ended > 0 AND handed_in = 0)",
    "ln(1 + views)",
    "ln(1 + right_answers)",
    "ln(1 + wrong_answers)",
    "ln(1 + store_errors)",
    "coalesce(ln(total_questions), 0)",
    "int(ln(total_questions) IS NULL)",
)


def _build_cases(events: DataFrame, observation_window: timedelta) -> DataFrame:
    """Return one row per case with its outcome and its activity up to ``observation_window`` after its start."""
    valid_events = events.filter(all_non_empty(*CASE_KEY))
    cases = (
        valid_events.filter(is_event_type("session_start", "test_submit"))
        .groupBy(*CASE_KEY)
        .agg(
            F.min(event_time_if_type("session_start")).alias("start_time"),
            (count_if(is_event_type("test_submit")) == 0).alias("abandoned"),
        )
    )
    elapsed = elapsed_micros("start_time", "event_time")
    return (
        lookup_join(
            valid_events,
            cases,
            CASE_KEY,
            "inner",
            where=elapsed <= to_micros(observation_window),
        )
        .groupBy(*CASE_KEY, "start_time", "abandoned")
        .agg(
            (F.max(elapsed) / to_micros(observation_window)).alias("active_share"),
            count_if(is_event_type("test_submit")).alias("handed_in"),
            count_if(is_event_type("session_end")).alias("ended"),
            count_if(is_event_type("page_view")).alias("views"),
            count_if(is_correct_submit()).alias("right_answers"),
            count_if(is_incorrect_submit()).alias("wrong_answers"),
            count_if(is_event_type(*STORE_FAILURE_TYPES)).alias("store_errors"),
        )
    )


def _with_leave_one_out_log_odds(
    rows: DataFrame, cases: DataFrame, key: str, name: str
) -> DataFrame:
    """Add the log-odds of abandonment among labelled cases with the same ``key``, excluding the row's own label."""
    label_counts = cases.groupBy(key).agg(
        count("known").alias("cases"), count_if("known").alias("quits")
    )
    n_abandoned = expr("quits - int(known <=> true)") + _PRIOR_ABANDONED
    n_finished = expr("cases - quits - int(known <=> false)") + _PRIOR_FINISHED
    return (
        lookup_join(rows, label_counts, [key])
        .withColumn(name, ln(n_abandoned / n_finished))
        .drop("cases", "quits")
    )


def predict_session_abandonment(
    events: DataFrame,
    tests: DataFrame,
    cutoff: datetime,
    observation_window: timedelta = timedelta(minutes=3),
) -> DataFrame:
    """Train on cases that start before ``cutoff`` and predict ``p_abandon`` for those that start at or after it.

    A case is one student's session in one test. Features come from its events up to ``observation_window``
    after its start, the test length, and the historical abandonment rates of the student and the test.
    """
    label = when(col("start_time") < lit(cutoff), col("abandoned"))
    cases = materialize(
        _build_cases(events, observation_window).withColumn("known", label)
    )
    features_df = materialize(
        lookup_join(cases, tests.select("test_id", "total_questions"), ["test_id"])
        .transform(_with_leave_one_out_log_odds, cases, "student_id", "student_record")
        .transform(_with_leave_one_out_log_odds, cases, "test_id", "test_record")
    )
    return (
        with_class_probabilities(
            features_df,
            [expr(feature) for feature in _FEATURES],
            col("known"),
            classes=2,
        )
        .filter(isnull("known"))
        .select(
            *CASE_KEY,
            "start_time",
            "abandoned",
            clip_probability(get("chances", 1)).alias("p_abandon")
        )
    )
