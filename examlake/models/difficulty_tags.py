"""Predict difficulty tags for all questions, using author-assigned tags as training labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    expr,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from examlake.functions.text import DIFFICULTY_TAGS, normalize_difficulty
from examlake.models.classifier import with_class_probabilities
from examlake.models.responses import (
    add_effects,
    first_responses,
    estimate_group_effects,
)
from examlake.operators.joins import lookup_join
from examlake.runtime import materialize
from examlake.schemas import QUESTION_KEY

_FEATURES = ("effect", "abs(effect)", "responses / (responses + 4)")


def predict_difficulty_tag(
    events: DataFrame, questions: DataFrame, held_out_share: float = 0.2
) -> DataFrame:
    """Predict each question's difficulty tag from student performance, adjusted for student ability.

    Entire tests, selected by a hash of their id, are ``held_out`` from training so that predictions
    can be evaluated against their known tags.
    """
    responses = materialize(first_responses(events)).withColumn("log_odds", lit(0.0))
    ability_adjusted = add_effects(
        responses, estimate_group_effects(responses, ["student_id"]), ["student_id"]
    )
    hash_fraction = shiftrightunsigned(xxhash64("test_id"), 32) / 2**32
    question_tags = questions.select(
        *QUESTION_KEY,
        normalize_difficulty("difficulty_tag").alias("known_tag"),
        (hash_fraction < held_out_share).alias("held_out")
    )
    question_features = materialize(
        lookup_join(
            question_tags,
            estimate_group_effects(ability_adjusted, QUESTION_KEY),
            QUESTION_KEY,
        ).fillna(0)
    )

    tags = lit(list(DIFFICULTY_TAGS))
    label = when(~col("held_out"), array_position(tags, col("known_tag")) - 1)
    predicted_tag = element_at(
        tags, array_position("chances", array_max("chances")).cast("int")
    )
    scored = with_class_probabilities(
        question_features,
        [expr(feature) for feature in _FEATURES],
        label,
        len(DIFFICULTY_TAGS),
    )
    return scored.select(*question_tags.columns, predicted_tag.alias("predicted_tag"))
