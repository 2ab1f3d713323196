"""Question quality reports for test authors."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    expr,
    isnotnull,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
    unix_micros,
    when,
)

from examlake.functions.events import (
    ANSWER_TYPES,
    SESSION_TTL,
    is_earliest_answer_correct,
    has_event_time,
    is_event_type,
    is_latest_answer_correct,
    event_time_if_type,
)
from examlake.functions.text import (
    normalize_text,
    normalize_difficulty,
    parse_option_number,
    all_non_empty,
)
from examlake.functions.times import SECOND, to_micros
from examlake.operators.enrich import with_subject
from examlake.operators.histograms import (
    build_histogram,
    histogram_median,
    with_median_clamp,
)
from examlake.operators.joins import anti_join, lookup_join
from examlake.operators.timeline import aggregate_following_rows
from examlake.operators.views import aggregate_question_metrics, wrong_answer_rate
from examlake.runtime import materialize
from examlake.schemas import QUESTION_KEY, SITTING_KEY


def hardest_questions(
    events: DataFrame,
    tests: DataFrame,
    questions: DataFrame,
    top_n: int = 10,
    min_attempts: int = 10,
) -> DataFrame:
    """Return each subject's ``top_n`` questions by wrong-answer rate, among those with at least ``min_attempts``."""
    metrics = aggregate_question_metrics(events).filter(
        col("counted_attempts") >= min_attempts
    )
    enriched = lookup_join(metrics, questions, QUESTION_KEY, "inner").select(
        "*", wrong_answer_rate()
    )
    rank_order = [desc("wrong_answer_rate"), desc("counted_attempts"), *QUESTION_KEY]
    return (
        with_subject(enriched, tests)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("subject").orderBy(*rank_order)),
        )
        .filter(col("place") <= top_n)
        .select(
            "subject",
            "place",
            *QUESTION_KEY,
            "question_text",
            "difficulty_tag",
            "counted_attempts",
            "wrong_answers",
            "wrong_answer_rate",
        )
    )


def difficulty_tag_calibration(
    events: DataFrame, tests: DataFrame, questions: DataFrame
) -> DataFrame:
    """Compute the wrong-answer rate per subject and difficulty tag, to compare tags with observed difficulty."""
    return (
        with_subject(
            lookup_join(questions, aggregate_question_metrics(events), QUESTION_KEY),
            tests,
        )
        .groupBy("subject", normalize_difficulty("difficulty_tag").alias("tag"))
        .agg(
            count("*").alias("questions"),
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("counted_attempts", "wrong_answers")
            ),
        )
        .select("*", wrong_answer_rate())
    )


def regrade_against_key(events: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute, per question, how often the app's grading disagrees with the stored answer key."""
    answer_keys = questions.select(
        *QUESTION_KEY, normalize_text("correct_answer").alias("key")
    ).filter(all_non_empty("key"))
    answer_counts = (
        events.filter(is_event_type(*ANSWER_TYPES))
        .groupBy(
            *QUESTION_KEY, normalize_text("answer").alias("given"), "is_correct_answer"
        )
        .count()
        .filter(all_non_empty("given"))
    )
    conditions = {
        "right_by_key": "given = key",
        "wrongly_accepted": "given <> key AND is_correct_answer",
        "wrongly_refused": "given = key AND NOT is_correct_answer",
        "unflagged": "is_correct_answer IS NULL",
    }
    return (
        lookup_join(answer_counts, answer_keys, QUESTION_KEY, "inner")
        .groupBy(*QUESTION_KEY)
        .agg(
            F.sum("count").alias("graded"),
            *(
                F.sum(when(expr(cond), col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
        )
        .withColumn(
            "disagreement_rate",
            expr("try_divide(wrongly_accepted + wrongly_refused, graded - unflagged)"),
        )
    )


def answer_option_distribution(events: DataFrame, questions: DataFrame) -> DataFrame:
    """Count how often each option of each question was selected, including options with no selections."""
    options = questions.select(
        *QUESTION_KEY, "correct_answer", posexplode("answer_options")
    ).select(
        *QUESTION_KEY,
        (col("pos") + 1).alias("option_no"),
        col("col").alias("option_text"),
        equal_null(parse_option_number("correct_answer"), col("pos") + 1).alias(
            "is_key"
        ),
    )
    selection_counts = (
        events.filter(is_event_type("answer_submit"))
        .groupBy(*QUESTION_KEY, parse_option_number("answer").alias("option_no"))
        .agg(count("*").alias("picks"))
    )
    return (
        lookup_join(options, selection_counts, [*QUESTION_KEY, "option_no"])
        .fillna(0, ["picks"])
        .withColumn(
            "pick_share",
            try_divide("picks", F.sum("picks").over(Window.partitionBy(*QUESTION_KEY))),
        )
    )


def answer_changes(events: DataFrame) -> DataFrame:
    """Count, per question, the correctness transitions from a session's first submit to its last resubmit."""
    submit_time = event_time_if_type("answer_submit")
    resubmit_time = event_time_if_type("answer_resubmit")
    revisions = (
        events.filter(
            is_event_type(*ANSWER_TYPES)
            & has_event_time()
            & isnotnull("is_correct_answer")
        )
        .filter(all_non_empty("session_id", *QUESTION_KEY))
        .groupBy("session_id", *QUESTION_KEY)
        .agg(
            (isnotnull(F.min(submit_time)) & isnotnull(F.max(resubmit_time))).alias(
                "revised"
            ),
            is_earliest_answer_correct(submit_time).alias("was_right"),
            is_latest_answer_correct(resubmit_time).alias("is_right"),
        )
        .filter("revised")
    )
    was_correct = col("was_right")
    is_correct = col("is_right")
    return revisions.groupBy(*QUESTION_KEY).agg(
        count("*").alias("revisions"),
        count_if(~was_correct & is_correct).alias("wrong_to_right"),
        count_if(was_correct & ~is_correct).alias("right_to_wrong"),
        count_if(was_correct & is_correct).alias("stayed_right"),
        count_if(~was_correct & ~is_correct).alias("stayed_wrong"),
    )


def view_dwells(events: DataFrame, longest: timedelta = SESSION_TTL) -> DataFrame:
    """Return one row per question view with its ``dwell``: microseconds until the session's next navigation event."""
    is_view = is_event_type("page_view") & all_non_empty(*QUESTION_KEY)
    navigation_events = (
        events.filter(
            has_event_time()
            & all_non_empty("session_id")
            & is_event_type("page_view", "test_submit", "session_end")
        )
        .select(
            "session_id",
            unix_micros("event_time").alias("at"),
            *(when(is_view, col(name)).alias(name) for name in QUESTION_KEY),
        )
        .distinct()
        .withColumn("next_move", col("at"))
    )
    return (
        aggregate_following_rows(
            navigation_events, ["session_id"], {"next_move": F.min}
        )
        .select(*QUESTION_KEY, (col("next_move") - col("at")).alias("dwell"))
        .filter(isnotnull("question_id") & (col("dwell") <= to_micros(longest)))
    )


def question_dwell_time(events: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum dwell time per question."""
    dwell_times = with_median_clamp(
        materialize(view_dwells(events)), QUESTION_KEY, "dwell"
    )
    seconds = col("dwell") / to_micros(SECOND)
    return (
        build_histogram(
            dwell_times,
            QUESTION_KEY,
            "clamped",
            F.sum(seconds).alias("seconds"),
            F.max(seconds).alias("longest"),
        )
        .groupBy(*QUESTION_KEY)
        .agg(
            F.sum("frequency").alias("view_count"),
            (F.sum("seconds") / F.sum("frequency")).alias("mean_seconds"),
            (histogram_median("clamped") / to_micros(SECOND)).alias("median_seconds"),
            F.max("longest").alias("max_seconds"),
        )
    )


def question_dropoff(events: DataFrame, questions: DataFrame) -> DataFrame:
    """Count, per question, the sittings that reached it and those that ended there without a test submission."""
    question_id = when(
        has_event_time() & all_non_empty("question_id"), col("question_id")
    ).alias("question_id")
    sitting_activity = materialize(
        events.filter(all_non_empty(*SITTING_KEY))
        .groupBy(*SITTING_KEY, question_id)
        .agg(
            F.max("event_time").alias("last_seen"),
            F.max(is_event_type("test_submit")).alias("handed_in"),
        )
    )
    question_visits = sitting_activity.filter(isnotnull("question_id"))
    reached_counts = question_visits.groupBy(*QUESTION_KEY).agg(
        count("last_seen").alias("reached")
    )
    abandoned_counts = (
        anti_join(question_visits, sitting_activity.filter("handed_in"), SITTING_KEY)
        .groupBy(*SITTING_KEY)
        .agg(
            F.max(struct("last_seen", "question_id"))["question_id"].alias(
                "question_id"
            )
        )
        .groupBy(*QUESTION_KEY)
        .agg(count("*").alias("abandoned_here"))
    )
    return (
        reached_counts.join(abandoned_counts, list(QUESTION_KEY), "left")
        .join(questions, list(QUESTION_KEY), "left")
        .fillna(0, ["abandoned_here"])
        .select(*QUESTION_KEY, "question_order", "reached", "abandoned_here")
        .withColumn("dropoff_rate", col("abandoned_here") / col("reached"))
    )
