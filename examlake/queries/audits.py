"""Queries that detect data quality issues, store failures and cheating."""

from pyspark.sql import DataFrame, SparkSession

from examlake.reports import accounts, copying, quality, store_errors
from examlake.sources.dataset import Dataset


def event_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload contract violations per load day."""
    return quality.event_contract_audit(Dataset(spark, data_dir).events)


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids shared by events with different content."""
    return quality.event_id_conflicts(Dataset(spark, data_dir).events)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching dimension row."""
    data = Dataset(spark, data_dir)
    return quality.orphan_keys(
        data.events, data.students, data.tests, data.questions, data.teachers
    )


def students_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps, empty ranges and incorrect current flags in the student history."""
    return quality.students_history_audit(Dataset(spark, data_dir).students)


def session_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with inconsistent markers or ids."""
    return quality.session_integrity_audit(Dataset(spark, data_dir).events)


def store_error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each failed store call was retried successfully."""
    return store_errors.store_error_recovery(Dataset(spark, data_dir).events)


def store_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which the answer store was failing."""
    return store_errors.store_error_incidents(Dataset(spark, data_dir).events)


def overlapping_student_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that overlap another session of the same student."""
    return accounts.overlapping_student_sessions(Dataset(spark, data_dir).events)


def linked_student_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by shared session ids or email addresses."""
    data = Dataset(spark, data_dir)
    return accounts.linked_student_accounts(data.events, data.students)


def answer_copying_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of students who repeatedly gave the same wrong answers at nearly the same time."""
    return copying.answer_copying_pairs(Dataset(spark, data_dir).events)


def answer_copying_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of students connected by suspected copying within a test."""
    return copying.answer_copying_groups(answer_copying_pairs(spark, data_dir))
