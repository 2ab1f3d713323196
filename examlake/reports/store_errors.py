"""Reports on the impact of answer store failures: lost calls and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnull,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from examlake.functions.events import ANSWER_TYPES, STORE_FAILURE_TYPES, is_event_type
from examlake.functions.text import all_non_empty
from examlake.functions.times import elapsed_seconds, floor_micros, to_micros
from examlake.operators.failures import (
    store_call_counts,
    is_store_failing,
    filter_store_calls,
)
from examlake.operators.joins import lookup_join, prefilter_by_keys
from examlake.operators.timeline import aggregate_following_rows
from examlake.runtime import materialize

INCIDENT_SLOT = timedelta(minutes=10)


def store_error_recovery(events: DataFrame) -> DataFrame:
    """For each failed store call, find when the same answer or test submission next succeeded, or flag it as lost."""
    # A call's target is its question id, or an empty string for a submission of the whole test.
    target = when(is_event_type("test_submit"), "").otherwise(
        coalesce("question_id", lit(""))
    )
    join_keys = ["session_id", "target"]
    calls = (
        filter_store_calls(events)
        .filter(
            all_non_empty("session_id")
            & (all_non_empty("question_id") | ~is_event_type(*ANSWER_TYPES))
        )
        .withColumns({"target": target, "at": unix_micros("event_time")})
    )
    id_cols = ["event_id", "student_id", "session_id", "question_id"]
    errors = materialize(
        calls.filter(is_event_type(*STORE_FAILURE_TYPES)).select(
            *id_cols, "event_time", "target", "at"
        )
    )
    calls_by_timestamp = (
        prefilter_by_keys(calls, errors, join_keys)
        .groupBy(*join_keys, "at")
        .agg(
            F.min(when(~is_event_type(*STORE_FAILURE_TYPES), col("event_time"))).alias(
                "success"
            )
        )
        .withColumn("next_success", col("success"))
    )
    recoveries = aggregate_following_rows(
        calls_by_timestamp, join_keys, {"next_success": F.min}
    ).select(
        *join_keys, "at", coalesce("success", "next_success").alias("recovered_time")
    )
    return lookup_join(errors, recoveries, [*join_keys, "at"]).select(
        *id_cols,
        col("event_time").alias("error_time"),
        when(col("target") == "", "test").otherwise("answer").alias("failed_call"),
        "recovered_time",
        elapsed_seconds("event_time", "recovered_time").alias("seconds_to_recover"),
        isnull("recovered_time").alias("lost"),
    )


def store_error_incidents(
    events: DataFrame, slot_width: timedelta = INCIDENT_SLOT
) -> DataFrame:
    """Group consecutive time slots in which the store was failing into incidents, and count affected students."""
    slot_micros = to_micros(slot_width)
    sum_exprs = [F.sum(name).alias(name) for name in ("store_errors", "submissions")]
    call_counts = (
        filter_store_calls(events)
        .groupBy(
            floor_micros(unix_micros("event_time"), slot_width).alias("slot"),
            when(is_event_type(*STORE_FAILURE_TYPES), col("student_id")).alias(
                "student_hit"
            ),
        )
        .agg(*store_call_counts())
    )
    # This unpartitioned window has one row per failing slot, so the time range bounds its size.
    # Gaps and islands: slot - rank * slot_micros is constant across consecutive slots.
    rank = row_number().over(Window.orderBy("slot")).cast("bigint")
    failing_slots = (
        call_counts.groupBy("slot")
        .agg(*sum_exprs)
        .filter(is_store_failing())
        .select("slot", (col("slot") - rank * slot_micros).alias("incident"))
    )
    return (
        lookup_join(call_counts, failing_slots, ["slot"], "inner")
        .groupBy("incident")
        .agg(
            timestamp_micros(F.min("slot")).alias("incident_start"),
            timestamp_micros(F.max("slot") + slot_micros).alias("incident_end"),
            *sum_exprs,
            count_distinct("student_hit").alias("students_hit"),
        )
        .drop("incident")
    )
