"""Data quality audits of the stored events and dimension tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
)

from examlake.functions.events import (
    ANSWER_TYPES,
    EVENT_TYPES,
    SUBMISSION_TYPES,
    is_event_type,
    event_time_if_type,
)
from examlake.functions.text import is_null_or_empty, all_non_empty
from examlake.functions.times import utc_date
from examlake.operators.joins import anti_join, lookup_join
from examlake.operators.timeline import agg_columns
from examlake.schemas import EVENT_KEY, PAYLOAD_FIELDS, QUESTION_KEY


def _null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def event_contract_audit(events: DataFrame) -> DataFrame:
    """Count violations of each payload contract rule, and the total invalid events, per load day."""
    violations = {
        "missing_event_id": is_null_or_empty("event_id"),
        "missing_student_id": is_null_or_empty("student_id"),
        "missing_test_id": is_null_or_empty("test_id"),
        "missing_session_id": is_null_or_empty("session_id"),
        "missing_time": isnull("event_time"),
        "unknown_type": ~_null_as_false(is_event_type(*EVENT_TYPES)),
        "incomplete_answer": is_event_type(*ANSWER_TYPES)
        & (is_null_or_empty("question_id") | ~_null_as_false(col("attempt_no") >= 1)),
    }
    return events.groupBy(utc_date("process_ts").alias("load_day")).agg(
        count("*").alias("event_count"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
        count_if(reduce(or_, violations.values())).alias("invalid_events"),
    )


def event_id_conflicts(events: DataFrame) -> DataFrame:
    """Find event ids with conflicting payloads, where results depend on which row deduplication keeps."""
    # Duplicate ids are rare, so filter to their rows before comparing full payloads.
    events_with_id = events.filter(isnotnull("event_id"))
    duplicate_ids = events_with_id.groupBy("event_id").count().filter("count > 1")
    agg_exprs = agg_columns(
        {
            "copies": F.sum,
            "variants": F.sum,
            "first_process_ts": F.min,
            "last_process_ts": F.max,
        }
    )
    return (
        lookup_join(events_with_id, duplicate_ids, ["event_id"], "left_semi")
        .groupBy(*PAYLOAD_FIELDS, "event_time")
        .agg(
            count("*").alias("copies"),
            lit(1).alias("variants"),
            F.min("process_ts").alias("first_process_ts"),
            F.max("process_ts").alias("last_process_ts"),
        )
        .groupBy(*EVENT_KEY)
        .agg(*agg_exprs)
        .groupBy("event_id")
        .agg(*agg_exprs, count("*").alias("students"))
        .filter("variants > 1")
        .select(
            "event_id",
            "copies",
            "variants",
            "students",
            "first_process_ts",
            "last_process_ts",
        )
    )


def _find_orphans(
    dimension_name: str, df: DataFrame, dimension: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    *parent_keys, id_column = join_keys
    reference_counts = (
        df.filter(all_non_empty(*join_keys))
        .groupBy(*join_keys)
        .agg(count("*").alias("referring_rows"))
    )
    return anti_join(reference_counts, dimension, join_keys).select(
        lit(dimension_name).alias("dimension"),
        col(id_column).alias("missing_id"),
        (col(*parent_keys) if parent_keys else lit(None).cast("string")).alias(
            "parent_test_id"
        ),
        "referring_rows",
    )


def orphan_keys(
    events: DataFrame,
    students: DataFrame,
    tests: DataFrame,
    questions: DataFrame,
    teachers: DataFrame,
) -> DataFrame:
    """Return student, test, question and teacher foreign keys that are missing from their dimension table."""
    orphan_dfs = [
        _find_orphans("students", events, students, ["student_id"]),
        _find_orphans("tests", events, tests, ["test_id"]),
        _find_orphans("questions", events, questions, QUESTION_KEY),
        _find_orphans("teachers", tests, teachers, ["teacher_id"]),
    ]
    return reduce(DataFrame.unionByName, orphan_dfs)


def students_history_audit(students: DataFrame) -> DataFrame:
    """Return one row per student version and SCD Type 2 violation: empty range, gap, overlap or wrong current flag."""
    violations = {
        "empty_range": "end_date <= start_date",
        "gap": "end_date < next_start_date",
        "overlap": "next_start_date IS NOT NULL AND (end_date IS NULL OR end_date > next_start_date)",
        "wrong_current_flag": "is_current <> (next_start_date IS NULL AND end_date IS NULL)",
    }
    failed_checks = array_compact(
        array(*(when(expr(condition), name) for name, condition in violations.items()))
    )
    next_start = lead("start_date").over(
        Window.partitionBy("student_id").orderBy("start_date")
    )
    return students.withColumn("next_start_date", next_start).select(
        "student_id",
        "start_date",
        explode(failed_checks).alias("fault"),
        "end_date",
        "next_start_date",
    )


def session_integrity_audit(events: DataFrame) -> DataFrame:
    """Return sessions with inconsistent markers or ids, with a flag for each violation type."""
    start = F.min(event_time_if_type("session_start"))
    end = F.max(event_time_if_type("session_end"))
    flags = {
        "no_start": isnull(start),
        "no_end": isnull(end),
        "restarted": F.max(event_time_if_type("session_start")) > start,
        "end_before_start": end < start,
        "submitted_after_end": F.max(event_time_if_type(*SUBMISSION_TYPES)) > end,
        "mixed_students": F.min("student_id") != F.max("student_id"),
        "mixed_tests": F.min("test_id") != F.max("test_id"),
    }
    return (
        events.filter(all_non_empty("session_id"))
        .groupBy("session_id")
        .agg(*(_null_as_false(flag).alias(name) for name, flag in flags.items()))
        .filter(" OR ".join(flags))
    )
