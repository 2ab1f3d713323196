"""Queries that maintain the dimensions and join them to the events."""

from pyspark.sql import DataFrame, SparkSession

from examlake.operators import enrich
from examlake.plans.extracts import write_wide_table
from examlake.plans.roster import Roster
from examlake.runtime import create_scratch_dir
from examlake.sources.dataset import Dataset

_EVENT_COLUMNS = ("event_id", "student_id", "event_type")


def students_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the roster updates into the SCD Type 2 student dimension and return the result."""
    data = Dataset(spark, data_dir)
    roster = Roster(spark, create_scratch_dir(spark, "roster"))
    roster.merge(data.students, data.student_updates)
    return roster.students.read()


def enrich_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events with the student's name, class and email as of the event day."""
    data = Dataset(spark, data_dir)
    return enrich.enrich_students(data.events, data.students).select(
        *_EVENT_COLUMNS,
        "event_time",
        "student_name",
        "class_name",
        "email",
        "version_start"
    )


def enrich_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events with the question's text, options, position, answer key and difficulty tag."""
    data = Dataset(spark, data_dir)
    question_columns = (
        "question_text",
        "answer_options",
        "question_order",
        "correct_answer",
        "difficulty_tag",
    )
    return enrich.enrich_questions(data.events, data.questions).select(
        *_EVENT_COLUMNS,
        "test_id",
        "question_id",
        "answer",
        "question_found",
        *question_columns
    )


def enrich_tests_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events with the test's attributes, teacher and department."""
    data = Dataset(spark, data_dir)
    test_columns = (
        "test_name",
        "title",
        "subject",
        "total_questions",
        "creation_date",
        "deadline_date",
    )
    return enrich.enrich_tests_teachers(data.events, data.tests, data.teachers).select(
        *_EVENT_COLUMNS,
        "test_id",
        *test_columns,
        "teacher_id",
        "teacher_name",
        "department"
    )


def star_schema_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table: deduplicated events with late flags and attributes from all four dimensions."""
    data = Dataset(spark, data_dir)
    path = create_scratch_dir(spark, "wide-events")
    return write_wide_table(
        data.events, data.students, data.questions, data.tests, data.teachers, path
    ).read()
