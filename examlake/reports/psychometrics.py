"""Classical item analysis.

Every test taker scores 0 or 1 on each question. Unanswered questions score 0 and do not affect any
sum, so the statistics use only submitted answers and the dense taker-by-question matrix is never
built. Variances use integer arithmetic so that zero variance is detected exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, try_divide, when

from examlake.operators.joins import lookup_join
from examlake.reports.grades import final_marks, taker_totals
from examlake.schemas import QUESTION_KEY, TAKER_KEY

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def _scaled_covariance(sum_xy: Column, sum_x: Column, sum_y: Column) -> Column:
    """Compute the population covariance of x and y, multiplied by the squared number of test takers."""
    return (
        col("takers").cast(_EXACT_DECIMAL_TYPE) * sum_xy
        - sum_x.cast(_EXACT_DECIMAL_TYPE) * sum_y
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= 1e-9, 0.0).otherwise(value)


def _test_moments(totals: DataFrame) -> DataFrame:
    total = col("questions_correct")
    return totals.groupBy("test_id").agg(
        count("*").alias("takers"),
        F.sum(total).alias("sum_totals"),
        F.sum(total.cast(_EXACT_DECIMAL_TYPE) * total).alias("sum_squared_totals"),
    )


def question_discrimination(events: DataFrame) -> DataFrame:
    """Compute each question's proportion correct and discrimination (item-rest correlation) over all test takers."""
    marks = final_marks(events)
    totals = taker_totals(marks)
    question_stats = (
        lookup_join(marks, totals, TAKER_KEY)
        .groupBy(*QUESTION_KEY)
        .agg(
            count_if("correct").alias("solvers"),
            F.sum(when(col("correct"), col("questions_correct")).otherwise(0)).alias(
                "solver_totals"
            ),
        )
    )
    num_correct = col("solvers")
    sum_totals_if_correct = col("solver_totals")
    sum_rest_scores = col("sum_totals") - num_correct
    sum_squared_rest_scores = (
        col("sum_squared_totals") - 2 * sum_totals_if_correct + num_correct
    )
    covariance = _scaled_covariance(
        sum_totals_if_correct - num_correct, num_correct, sum_rest_scores
    )
    item_stddev = sqrt(_scaled_covariance(num_correct, num_correct, num_correct))
    rest_stddev = sqrt(
        _scaled_covariance(sum_squared_rest_scores, sum_rest_scores, sum_rest_scores)
    )
    return lookup_join(question_stats, _test_moments(totals), ["test_id"]).select(
        *QUESTION_KEY,
        "takers",
        (num_correct / col("takers")).alias("share_correct"),
        _snap_to_zero(
            try_divide(covariance.cast("double"), item_stddev * rest_stddev)
        ).alias("discrimination"),
    )


def test_reliability(events: DataFrame) -> DataFrame:
    """Compute the mean and variance of total scores and the Kuder-Richardson reliability (KR-20) per test."""
    marks = final_marks(events)
    num_correct, num_takers, num_questions, sum_totals = map(
        col, ("solvers", "takers", "questions", "sum_totals")
    )
    item_stats = (
        marks.groupBy(*QUESTION_KEY)
        .agg(count_if("correct").alias("solvers"))
        .groupBy("test_id")
        .agg(
            count("*").alias("questions"),
            F.sum(num_correct.cast(_EXACT_DECIMAL_TYPE) * num_correct).alias(
                "sum_squared_solvers"
            ),
        )
    )
    total_variance = _scaled_covariance(
        col("sum_squared_totals"), sum_totals, sum_totals
    ).cast("double")
    sum_item_variances = (
        num_takers.cast(_EXACT_DECIMAL_TYPE) * sum_totals - col("sum_squared_solvers")
    ).cast("double")
    reliability = try_divide(num_questions, num_questions - 1) * (
        1 - try_divide(sum_item_variances, total_variance)
    )
    return (
        _test_moments(taker_totals(marks))
        .join(item_stats, "test_id")
        .select(
            "test_id",
            "takers",
            "questions",
            (sum_totals / num_takers).alias("mean_total"),
            (total_variance / num_takers / num_takers).alias("total_variance"),
            _snap_to_zero(reliability).alias("reliability"),
        )
    )
