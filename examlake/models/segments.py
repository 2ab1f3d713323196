"""Behavioural segmentation of students using k-means clustering."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    try_divide,
    when,
)

from examlake.functions.events import SESSION_TTL, is_correct_submit, is_event_type
from examlake.functions.text import all_non_empty
from examlake.functions.times import SECOND, elapsed_micros, to_micros
from examlake.operators.timeline import aggregate_time_slots, with_inactivity_gaps
from examlake.runtime import materialize


def student_behaviour(events: DataFrame) -> DataFrame:
    """Compute accuracy, resubmit rate and active seconds per answer for each student with a submission."""
    slots = aggregate_time_slots(
        events.filter(all_non_empty("student_id")),
        ["student_id"],
        SESSION_TTL,
        count_if(is_event_type("answer_submit")).alias("submits"),
        count_if(is_event_type("answer_resubmit")).alias("resubmits"),
        count_if(is_correct_submit()).alias("right_submits"),
    )
    in_session_gap = when(
        col("pause") <= to_micros(SESSION_TTL), col("pause")
    ).otherwise(0)
    active_seconds = F.sum(
        elapsed_micros("first_time", "last_time") + in_session_gap
    ) / to_micros(SECOND)
    submits = F.sum("submits")
    resubmits = F.sum("resubmits")
    return (
        with_inactivity_gaps(slots, ["student_id"])
        .groupBy("student_id")
        .agg(
            try_divide(F.sum("right_submits"), submits).alias("accuracy"),
            try_divide(resubmits, submits + resubmits).alias("resubmit_share"),
            try_divide(active_seconds, submits).alias("seconds_per_answer"),
        )
        .filter(isnotnull("accuracy"))
    )


def student_behaviour_segments(
    events: DataFrame, segments: int = 4, restarts: int = 4
) -> DataFrame:
    """Return :func:`student_behaviour` with each student's ``segment`` from the lowest-cost k-means run.

    Seconds per answer is log-transformed, and all three features are scaled to unit variance.
    """
    students = materialize(student_behaviour(events))
    features = [col("accuracy"), col("resubmit_share"), log1p("seconds_per_answer")]
    stddevs = students.agg(
        *(
            when(F.max(feature) > F.min(feature), stddev_pop(feature))
            for feature in features
        )
    ).first()
    scaled_features = [
        feature / stddev
        for feature, stddev in zip(features, stddevs, strict=True)
        if stddev
    ]
    if not scaled_features:
        return students.withColumn("segment", lit(0))
    student_features = students.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    @inheritable_thread_target(events.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, seed=seed, maxIter=200, tol=2e-3, predictionCol="segment"
        ).fit(student_features)

    with ThreadPoolExecutor(restarts) as pool:
        best_model = min(
            pool.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost
        )
    return best_model.transform(student_features).drop("features")
