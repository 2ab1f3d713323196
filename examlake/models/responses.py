"""First-attempt responses and fast estimates of group effects on their correctness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, isnotnull

from examlake.functions.events import (
    is_earliest_answer_correct,
    has_event_time,
    is_event_type,
)
from examlake.functions.text import all_non_empty
from examlake.operators.joins import lookup_join
from examlake.schemas import QUESTION_KEY

RESPONSE_KEY = ("student_id", *QUESTION_KEY)


def first_responses(events: DataFrame) -> DataFrame:
    """Return ``is_correct`` and ``response_time`` for the earliest graded submission per student and question."""
    return (
        events.filter(
            is_event_type("answer_submit")
            & has_event_time()
            & isnotnull("is_correct_answer")
            & all_non_empty(*RESPONSE_KEY)
        )
        .groupBy(*RESPONSE_KEY)
        .agg(
            is_earliest_answer_correct(col("event_time")).alias("is_correct"),
            F.min("event_time").alias("response_time"),
        )
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def estimate_group_effects(
    responses: DataFrame, keys: Sequence[str], prior_weight: float = 1.0
) -> DataFrame:
    """Count each group's ``responses`` and estimate its ``effect``, an additive correction to ``log_odds``.

    The effect is one Newton step of an L2-regularized logistic fit, so it shrinks toward zero for small groups.
    """
    p_correct = sigmoid(col("log_odds"))
    residual_sum = F.sum(col("is_correct").cast("double") - p_correct)
    effect = residual_sum / (F.sum(p_correct * (1 - p_correct)) + prior_weight)
    return responses.groupBy(*keys).agg(
        count("*").alias("responses"), effect.alias("effect")
    )


def add_effects(df: DataFrame, effects: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's effect to the ``log_odds`` of its rows. Unmatched rows are unchanged."""
    joined = lookup_join(df, effects.select(*keys, "effect"), keys)
    return joined.withColumn("log_odds", expr("log_odds + coalesce(effect, 0)")).drop(
        "effect"
    )
