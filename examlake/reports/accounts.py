"""Reports that detect shared and duplicate accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, unix_micros, when

from examlake.functions.events import has_event_time
from examlake.functions.text import normalize_text, all_non_empty
from examlake.operators.components import find_connected_components
from examlake.operators.joins import lookup_join
from examlake.operators.timeline import aggregate_following_rows
from examlake.runtime import materialize

_SPAN_COLUMNS = ("student_id", "session_id", "span_start", "span_end")


def overlapping_student_sessions(events: DataFrame) -> DataFrame:
    """Return sessions that overlap others of the same student, with the overlap count and first overlap time.

    A sweep line avoids pairwise comparison. The number of sessions overlapping a span is the number
    ending at or after its start minus the number starting after its end. Both are running counts
    over the distinct timestamps.
    """
    spans = materialize(
        events.filter(has_event_time() & all_non_empty("student_id", "session_id"))
        .groupBy("student_id", "session_id")
        .agg(
            F.min("event_time").alias("span_start"),
            F.max("event_time").alias("span_end"),
        )
    )
    is_start = col("is_start")
    # Encode starts as 2t and ends as 2t + 1 so that ends sort after starts with the same timestamp.
    sort_key = when(is_start, 2 * unix_micros("span_start")).otherwise(
        2 * unix_micros("span_end") + 1
    )
    endpoints = spans.withColumn("is_start", explode(lit([True, False]))).withColumn(
        "at", sort_key
    )
    endpoint_counts = endpoints.groupBy("student_id", "at").agg(
        count_if(is_start).alias("later_starts"),
        count_if(~is_start).alias("later_ends"),
        F.min(when(is_start, col("span_start"))).alias("next_start"),
    )
    following_stats = aggregate_following_rows(
        endpoint_counts,
        ["student_id"],
        {"later_starts": F.sum, "later_ends": F.sum, "next_start": F.min},
    )
    signed_count = when(is_start, col("later_ends")).otherwise(-col("later_starts"))
    has_concurrent_session = col("later_ends") - col("later_starts") > 1
    first_overlap = when(has_concurrent_session, col("span_start")).otherwise(
        col("next_start")
    )
    return (
        lookup_join(endpoints, following_stats, ["student_id", "at"])
        .groupBy(*_SPAN_COLUMNS)
        .agg(
            (F.sum(signed_count) - 1).alias("overlapping_sessions"),
            F.min(when(is_start, first_overlap)).alias("first_overlap_time"),
        )
        .filter("overlapping_sessions > 0")
    )


def linked_student_accounts(events: DataFrame, students: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by shared session ids or email addresses."""
    sessions = events.select(
        "student_id", lit("session").alias("kind"), col("session_id").alias("token")
    )
    emails = students.select(
        "student_id", lit("email").alias("kind"), normalize_text("email").alias("token")
    )
    student_tokens = (
        sessions.unionByName(emails)
        .filter(all_non_empty("student_id", "token"))
        .distinct()
    )
    # Link students who share a token to its minimum student id, which connects them without generating all pairs.
    hubs = (
        student_tokens.groupBy("kind", "token")
        .agg(F.min("student_id").alias("hub"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    components = find_connected_components(
        lookup_join(student_tokens, hubs, ["kind", "token"], "inner"),
        ("student_id", "hub"),
    )
    return components.select(
        col("member").alias("student_id"), "group_id", "group_size"
    )
