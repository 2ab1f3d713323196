"""Approximate aggregations using mergeable, bounded-memory sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    from_json,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
    unix_date,
)

from examlake.functions.events import (
    SESSION_MARKER_TYPES,
    has_event_time,
    is_event_type,
    is_incorrect_submit,
)
from examlake.functions.text import all_non_empty
from examlake.functions.times import (
    HOUR,
    MILLISECOND,
    elapsed_micros,
    elapsed_seconds,
    utc_date,
    micros_to_units,
)
from examlake.operators.views import marker_times
from examlake.schemas import QUESTION_KEY, SITTING_KEY

DAILY_SKETCHES = {"event_day": "date", "students": "binary"}

# 2**14 registers take 8 KB and have a standard error of 0.8 percent.
_HLL_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000
# A frequent-items sketch of this size overcounts by less than 1/2000 of the total.
_MAX_TRACKED_QUESTIONS = 6000
# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def daily_student_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active students per day."""
    return (
        events.filter(has_event_time() & all_non_empty("student_id"))
        .groupBy(utc_date("event_time").alias("event_day"))
        .agg(hll_sketch_agg("student_id", _HLL_PRECISION).alias("students"))
    )


def estimate_students_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of distinct ``students`` in an inclusive date range."""
    sketches_in_range = sketches.filter(col("event_day").between(start_date, end_date))
    return sketches_in_range.agg(
        hll_sketch_estimate(hll_union_agg("students")).alias("students")
    )


def estimate_active_students(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct student counts."""
    # An unpartitioned window is safe here because there is only one small sketch per day.
    date_window = Window.orderBy(unix_date("event_day"))
    merged_sketch = hll_union_agg("students")
    return sketches.select(
        "event_day",
        hll_sketch_estimate("students").alias("daily_students"),
        hll_sketch_estimate(merged_sketch.over(date_window.rangeBetween(-6, 0))).alias(
            "weekly_students"
        ),
        hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(Window.unboundedPreceding, 0))
        ).alias("students_to_date"),
    )


def _approx_quantiles(column: str, percentiles: tuple[int, ...]) -> Column:
    return percentile_approx(
        column, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    ).alias("quantiles")


def _unpack_quantiles(
    df: DataFrame, percentiles: tuple[int, ...], unit: str
) -> DataFrame:
    quantile_columns = {
        f"p{percent}_{unit}": get("quantiles", index)
        for index, percent in enumerate(percentiles)
    }
    return df.withColumns(quantile_columns).drop("quantiles")


def session_duration_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate duration quantiles of completed sessions per test, plus an overall row with a null ``test_id``."""
    duration_stats = (
        events.filter(
            is_event_type(*SESSION_MARKER_TYPES) & all_non_empty(*SITTING_KEY)
        )
        .groupBy(*SITTING_KEY)
        .agg(*marker_times())
        .filter("session_end_time >= session_start_time")
        .withColumn(
            "duration", elapsed_seconds("session_start_time", "session_end_time")
        )
        .rollup("test_id")
        .agg(count("*").alias("sittings"), _approx_quantiles("duration", percentiles))
    )
    return _unpack_quantiles(duration_stats, percentiles, "seconds")


def arrival_delay_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate quantiles of the delay from client event time to processing time, per load day."""
    delay_stats = (
        events.filter(has_event_time())
        .withColumn(
            "delay",
            micros_to_units(elapsed_micros("event_time", "process_ts"), MILLISECOND),
        )
        .groupBy(utc_date("process_ts").alias("load_day"))
        .agg(
            count("*").alias("event_count"),
            count_if(col("delay") < 0).alias("negative_delays"),
            count_if(col("delay") > HOUR // MILLISECOND).alias("over_one_hour"),
            _approx_quantiles("delay", percentiles),
        )
    )
    return _unpack_quantiles(delay_stats, percentiles, "ms")


def most_missed_questions(events: DataFrame) -> DataFrame:
    """Return the questions with the most wrong answers, with approximate counts.

    Every question with at least 0.2% of all wrong answers is reported, and none with less
    than 0.1%.
    """
    return (
        events.filter(is_incorrect_submit())
        .dropna(subset=QUESTION_KEY)
        .withColumn("question", to_json(array(*QUESTION_KEY)))
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            expr(
                f"approx_top_k_accumulate(question, {_MAX_TRACKED_QUESTIONS}) AS sketch"
            ),
            count("*").alias("wrong"),
        )
        # Group by a constant so that empty input yields no rows, since Spark can't combine zero sketches.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_QUESTIONS}) AS sketch"),
            F.sum("wrong").alias("total_wrong"),
        )
        .selectExpr("inline(approx_top_k_estimate(sketch, 1000))", "total_wrong")
        .filter("count * 2000 >= total_wrong * 3")
        .withColumn("question", from_json("item", "array<string>"))
        .selectExpr(
            "question[0] AS test_id",
            "question[1] AS question_id",
            "count AS wrong_answers",
            "total_wrong",
        )
    )
