"""Session anomaly scores for detecting bots and faulty clients."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unix_micros,
)

from examlake.functions.events import (
    ANSWER_TYPES,
    EVENT_TYPES,
    SESSION_TTL,
    has_event_time,
    is_event_type,
)
from examlake.functions.text import all_non_empty
from examlake.functions.times import SECOND, to_micros
from examlake.operators.timeline import aggregate_following_rows
from examlake.runtime import materialize

_OPTIONS = "ABCDE"

# Maps each feature group to its sample count column and its feature columns.
_FEATURE_GROUPS = {
    "pace": ("steps", ("mean_log_gap", "log_gap_spread")),
    "order": ("steps", ("mean_surprise",)),
    "answer": ("answers", ("accuracy", "top_option_share", "resubmit_share")),
}
# Sample count at which shrinkage halves a session's score.
_SHRINKAGE_PRIOR_COUNT = 4


def _compute_transition_features(events: DataFrame) -> DataFrame:
    """Compute each session's inter-event gap statistics and mean transition surprisal.

    Surprisal is the negative log probability of the next event type given the current one, estimated
    across all sessions. Timestamp ties are broken by the order of ``EVENT_TYPES``.
    """
    type_index = coalesce(
        array_position(lit(list(EVENT_TYPES)), col("event_type")), lit(0)
    )
    sort_key = unix_micros("event_time") + type_index
    timed_events = events.filter(has_event_time()).select(
        "session_id", sort_key.alias("at"), type_index.alias("kind")
    )
    gap_seconds = least(
        col("next.at") - col("at"), lit(to_micros(SESSION_TTL))
    ) / to_micros(SECOND)
    transitions = materialize(
        aggregate_following_rows(
            timed_events.distinct().withColumn("next", struct("at", "kind")),
            ["session_id"],
            {"next": F.min},
        )
        .filter(isnotnull("next"))
        .select(
            "session_id",
            "kind",
            col("next.kind").alias("next_kind"),
            log1p(gap_seconds).alias("log_gap"),
        )
    )
    surprisal = ln(F.sum("count").over(Window.partitionBy("kind")) / col("count"))
    surprisal_lookup = (
        transitions.groupBy("kind", "next_kind")
        .count()
        .withColumn("surprise", surprisal)
    )
    # Safe to broadcast: seven known event types plus a catch-all give at most 64 rows.
    return (
        transitions.join(broadcast(surprisal_lookup), ["kind", "next_kind"])
        .groupBy("session_id")
        .agg(
            count("*").alias("steps"),
            avg("log_gap").alias("mean_log_gap"),
            stddev_pop("log_gap").alias("log_gap_spread"),
            avg("surprise").alias("mean_surprise"),
        )
    )


def _compute_answer_features(events: DataFrame) -> DataFrame:
    """Compute each session's accuracy, share of the most frequent option and resubmit rate."""
    is_answer = is_event_type(*ANSWER_TYPES)
    answer_count = count_if(is_answer)
    top_option_count = greatest(
        *(count_if(is_answer & (col("answer") == option)) for option in _OPTIONS)
    )
    return events.groupBy("session_id").agg(
        count("*").alias("event_count"),
        answer_count.alias("answers"),
        try_divide(count_if(is_answer & col("is_correct_answer")), answer_count).alias(
            "accuracy"
        ),
        try_divide(top_option_count, answer_count).alias("top_option_share"),
        try_divide(count_if(is_event_type("answer_resubmit")), answer_count).alias(
            "resubmit_share"
        ),
    )


def _l2_norm(components: list[Column]) -> Column:
    return sqrt(reduce(add, (component * component for component in components)))


def session_anomaly_scores(events: DataFrame) -> DataFrame:
    """Score each session's pace, event order and answers, and combine the scores into ``anomaly_score``.

    Each score is the L2 norm of a feature group's z-scores, shrunk toward zero for sessions with few
    events. Typical sessions score about 1 to 2. ``main_reason`` names the highest-scoring group.
    """
    session_events = events.filter(all_non_empty("session_id"))
    sessions = materialize(
        _compute_answer_features(session_events).join(
            _compute_transition_features(session_events), "session_id", "left"
        )
    )
    all_feature_cols = [name for _, names in _FEATURE_GROUPS.values() for name in names]
    feature_stats = sessions.agg(
        *(array(avg(name), stddev_pop(name)).alias(name) for name in all_feature_cols)
    ).first()

    def z_score(name: str) -> Column:
        mean, stddev = feature_stats[name]
        return coalesce((col(name) - mean) / stddev, lit(0.0)) if stddev else lit(0.0)

    def score_group(count_col: str, feature_cols: tuple[str, ...]) -> Column:
        shrinkage_factor = coalesce(
            col(count_col) / (col(count_col) + _SHRINKAGE_PRIOR_COUNT), lit(0.0)
        )
        return shrinkage_factor * _l2_norm([z_score(name) for name in feature_cols])

    scores = {
        f"{group}_score": score_group(*definition)
        for group, definition in _FEATURE_GROUPS.items()
    }
    top_score_index = array_position(array(*scores), greatest(*scores)).cast("int")
    return sessions.withColumns(scores).select(
        "session_id",
        "event_count",
        *scores,
        _l2_norm([col(name) for name in scores]).alias("anomaly_score"),
        element_at(lit(list(_FEATURE_GROUPS)), top_score_index).alias("main_reason"),
    )
