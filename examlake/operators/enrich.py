"""Event enrichment from dimension tables. These joins never drop or duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from examlake.functions.times import utc_date
from examlake.operators.joins import lookup_join
from examlake.operators.student_history import (
    build_validity_periods,
    with_version_as_of,
)
from examlake.schemas import QUESTION_KEY


def enrich_students(events: DataFrame, students: DataFrame) -> DataFrame:
    """Add the student's name, class and email as of the event date."""
    return with_version_as_of(
        events, build_validity_periods(students), utc_date("event_time")
    )


def enrich_questions(events: DataFrame, questions: DataFrame) -> DataFrame:
    """Add the question columns and a ``question_found`` flag to each event."""
    flagged_questions = questions.withColumn("question_found", lit(True))
    return lookup_join(events, flagged_questions, QUESTION_KEY).withColumn(
        "question_found", isnotnull("question_found")
    )


def enrich_tests_teachers(
    events: DataFrame, tests: DataFrame, teachers: DataFrame
) -> DataFrame:
    """Add the columns of the event's test and of that test's teacher. The events are joined only once."""
    return lookup_join(
        events, lookup_join(tests, teachers, ["teacher_id"]), ["test_id"]
    )


def with_subject(df: DataFrame, tests: DataFrame) -> DataFrame:
    """Add the subject of each row's test."""
    return lookup_join(df, tests.select("test_id", "subject"), ["test_id"])
