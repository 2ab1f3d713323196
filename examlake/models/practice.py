"""Practice question recommendations using item-based collaborative filtering on mistakes.

Two questions from different tests co-occur when the same student missed both. Each student is recommended the
questions that co-occur with their own mistakes. If there are too few, the list is padded with the hardest unseen
questions. This avoids both pairwise student comparisons and a cross join with the question bank.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, floor, lit, row_number, sequence

from examlake.functions.text import normalize_text, all_non_empty
from examlake.models.links import compute_top_k_evidence
from examlake.models.responses import (
    RESPONSE_KEY,
    add_effects,
    sigmoid,
    first_responses,
    estimate_group_effects,
)
from examlake.operators.enrich import with_subject
from examlake.operators.histograms import with_group_position
from examlake.operators.joins import lookup_join
from examlake.runtime import write_through
from examlake.schemas import QUESTION_KEY

# Smooths co-occurrence rates as if this many more students had missed only the source question.
_PRIOR_MISSERS = 5
# Exponent on difficulty, to offset popular questions having many co-occurrences even when they are easy.
_DIFFICULTY_POWER = 4
# Number of miss rate buckets used to partition the difficulty ranking.
_RATE_RANGES = 10_000


def _top_k_per_group(
    df: DataFrame, keys: tuple[str, ...], order: list[Column], count: int
) -> DataFrame:
    """Return the top ``count`` questions per group, ranked in ``place``. Spark limits the groups before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order, *QUESTION_KEY))
    return df.withColumn("place", rank).filter(col("place") <= count)


def _linked_questions(
    responses: DataFrame, bank: DataFrame, seen: DataFrame, count: int
) -> DataFrame:
    """Return unseen questions that co-occur with a student's mistakes, including the top ``count`` by ``evidence``."""
    mistakes = responses.filter("NOT is_correct").select(*RESPONSE_KEY)
    difficulty = (sigmoid(-col("log_odds")) ** _DIFFICULTY_POWER).alias("difficulty")
    return compute_top_k_evidence(
        mistakes, bank.select(*QUESTION_KEY, difficulty), seen, count, _PRIOR_MISSERS
    )


def _find_hardest_unseen(
    students: DataFrame, seen: DataFrame, bank: DataFrame, count: int
) -> DataFrame:
    """Return unseen candidate questions for each student, including the ``count`` hardest.

    In the global difficulty ranking, each of those is within ``count`` positions after the top or a seen question,
    and its position is at most ``count`` plus the number of seen questions.
    """
    rate_bucket = floor(sigmoid(col("log_odds")) * _RATE_RANGES)
    ranking = with_group_position(
        bank.withColumn("all", lit(True)),
        ["all"],
        rate_bucket,
        ["log_odds", *QUESTION_KEY],
    )
    ranking = write_through(ranking.select(*QUESTION_KEY, "position"))
    seen_positions = lookup_join(seen, ranking, QUESTION_KEY, "inner").select(
        "student_id", "position"
    )
    seen_counts = seen_positions.groupBy("student_id").agg(F.count("*").alias("seen"))
    top_seen_positions = lookup_join(
        seen_positions,
        seen_counts,
        ["student_id"],
        "left_semi",
        where=col("position") <= col("seen") + count,
    )
    unseen_positions = (
        students.withColumn("position", lit(0))
        .unionByName(top_seen_positions)
        .withColumn("step", explode(sequence(lit(0), lit(count))))
        .groupBy("student_id", (col("position") + col("step")).alias("position"))
        .agg(F.min("step").alias("step"))
        .filter("step > 0")
    )
    return lookup_join(unseen_positions, ranking, ["position"], "inner").select(
        *RESPONSE_KEY
    )


def recommend_practice_questions(
    events: DataFrame, questions: DataFrame, tests: DataFrame, count: int = 5
) -> DataFrame:
    """Recommend ``count`` unseen questions to each student with an event, or all of them if fewer remain.

    Scores use all of a student's mistakes and all co-occurrences. Seen questions, meaning those the student has any
    event on, are excluded before ranking. ``evidence`` is the co-occurrence score, or 0 for a fallback chosen only
    for its difficulty. ``miss_rate`` is the estimated probability that the student answers incorrectly.
    """
    initial_log_odds = lit(0.0).alias("log_odds")
    responses = write_through(first_responses(events).select("*", initial_log_odds))
    question_effects = write_through(estimate_group_effects(responses, QUESTION_KEY))
    question_subjects = with_subject(questions, tests).select(
        *QUESTION_KEY, normalize_text("subject").alias("subject"), initial_log_odds
    )
    bank = write_through(add_effects(question_subjects, question_effects, QUESTION_KEY))
    student_effects = estimate_group_effects(
        add_effects(responses, question_effects, QUESTION_KEY), ["student_id"]
    )

    seen = write_through(
        events.filter(all_non_empty("student_id")).select(*RESPONSE_KEY).distinct()
    )
    personalized = _linked_questions(responses, bank, seen, count)
    hardest_unseen = _find_hardest_unseen(
        seen.select("student_id").distinct(), seen, bank, count
    )
    candidates = personalized.union(hardest_unseen.select("*", lit(0.0))).groupBy(
        *RESPONSE_KEY
    )
    enriched_candidates = lookup_join(
        candidates.agg(F.max("evidence").alias("evidence")), bank, QUESTION_KEY
    )
    recommendations = _top_k_per_group(
        enriched_candidates, ("student_id",), [desc("evidence"), col("log_odds")], count
    )
    miss_rate = F.round(sigmoid(-col("log_odds")), 6).alias("miss_rate")
    return add_effects(recommendations, student_effects, ["student_id"]).select(
        "student_id", "place", *QUESTION_KEY, "subject", "evidence", miss_rate
    )
