"""Predict the probability that a student answers a question correctly on the first attempt."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from examlake.functions.text import normalize_difficulty
from examlake.models.classifier import clip_probability
from examlake.models.responses import (
    RESPONSE_KEY,
    add_effects,
    sigmoid,
    first_responses,
    estimate_group_effects,
)
from examlake.operators.joins import lookup_join
from examlake.runtime import materialize, write_through
from examlake.schemas import QUESTION_KEY


def predict_answer_correctness(
    events: DataFrame, questions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on first attempts before ``cutoff`` and predict ``p_correct`` for those at or after it.

    The log-odds are the sum of difficulty tag, question and student effects, each fitted to the
    residuals of the previous ones. On cold start, a new question falls back to its tag's effect and
    a new student is treated as average.
    """
    tags = questions.select(
        *QUESTION_KEY, normalize_difficulty("difficulty_tag").alias("tag")
    )
    responses = materialize(
        lookup_join(first_responses(events), tags, QUESTION_KEY)
    ).withColumn("log_odds", lit(0.0))
    is_training = col("response_time") < lit(cutoff)
    for keys in (["tag"], QUESTION_KEY, ["student_id"]):
        effects = write_through(
            estimate_group_effects(responses.filter(is_training), keys)
        )
        responses = add_effects(responses, effects, keys)
    p_correct = clip_probability(sigmoid(col("log_odds")))
    return responses.filter(~is_training).select(
        *RESPONSE_KEY, "is_correct", p_correct.alias("p_correct")
    )
