"""Exact and approximate queries on usage, grades and questions."""

from pyspark.sql import DataFrame, SparkSession

from examlake.reports import (
    activity,
    estimates,
    grades,
    psychometrics,
    questions,
    sampling,
)
from examlake.runtime import create_scratch_dir
from examlake.sources.dataset import Dataset
from examlake.sources.tables import Table


def daily_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily session durations and counts of sessions that expired, hit store errors or submitted late."""
    return activity.daily_session_report(Dataset(spark, data_dir).events)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per hour."""
    return activity.peak_concurrent_sessions(Dataset(spark, data_dir).events)


def test_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sittings per test that reach each funnel stage: start, view, answer, submission and end."""
    return activity.test_funnel(Dataset(spark, data_dir).events)


def deadline_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students per test who submitted on time, late or not at all."""
    data = Dataset(spark, data_dir)
    return activity.deadline_compliance(data.events, data.tests)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute student retention by week since first activity."""
    return activity.weekly_retention(Dataset(spark, data_dir).events)


def teacher_department_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity and answer results by test, teacher and department, with a grand total."""
    data = Dataset(spark, data_dir)
    return activity.teacher_department_rollup(data.events, data.tests, data.teachers)


def student_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's score on each test."""
    data = Dataset(spark, data_dir)
    return grades.student_test_scores(data.events, data.tests)


def late_submission_score_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each affected student's score with and without their late answers."""
    return grades.late_submission_score_impact(Dataset(spark, data_dir).events)


def test_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's rank and percentile within each test."""
    return grades.test_rankings(Dataset(spark, data_dir).events)


def class_subject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores by class and subject."""
    data = Dataset(spark, data_dir)
    return grades.class_subject_report(data.events, data.tests, data.students)


def student_weekly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's week-over-week scores."""
    data = Dataset(spark, data_dir)
    return grades.student_weekly_progress(data.events, data.tests)


def question_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each question's easiness and its discrimination between high- and low-scoring students."""
    return psychometrics.question_discrimination(Dataset(spark, data_dir).events)


def test_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the internal consistency of each test."""
    return psychometrics.test_reliability(Dataset(spark, data_dir).events)


def hardest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten questions per subject by wrong-answer rate."""
    data = Dataset(spark, data_dir)
    return questions.hardest_questions(data.events, data.tests, data.questions)


def difficulty_tag_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wrong-answer rate per subject and difficulty tag."""
    data = Dataset(spark, data_dir)
    return questions.difficulty_tag_calibration(data.events, data.tests, data.questions)


def regrade_against_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the app's grading and the answer key per question."""
    data = Dataset(spark, data_dir)
    return questions.regrade_against_key(data.events, data.questions)


def answer_option_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of selected options per question."""
    data = Dataset(spark, data_dir)
    return questions.answer_option_distribution(data.events, data.questions)


def answer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of resubmissions on correctness per question."""
    return questions.answer_changes(Dataset(spark, data_dir).events)


def question_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long students spend on each question."""
    return questions.question_dwell_time(Dataset(spark, data_dir).events)


def question_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the questions at which students abandon a test."""
    data = Dataset(spark, data_dir)
    return questions.question_dropoff(data.events, data.questions)


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, seven-day and cumulative distinct students from a persisted table of daily sketches."""
    sketches = Table(
        spark, create_scratch_dir(spark, "student-sketches"), estimates.DAILY_SKETCHES
    )
    sketches.replace(estimates.daily_student_sketches(Dataset(spark, data_dir).events))
    return estimates.estimate_active_students(sketches.read())


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles of completed sittings, per test and overall."""
    return estimates.session_duration_quantiles(Dataset(spark, data_dir).events)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of warehouse ingestion latency per load day."""
    return estimates.arrival_delay_quantiles(Dataset(spark, data_dir).events)


def approx_most_missed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which questions have the most wrong answers."""
    return estimates.most_missed_questions(Dataset(spark, data_dir).events)


def sample_sessions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Write a 10% sample of sittings, stratified by test, and return the sampled sittings."""
    sample = Table(spark, create_scratch_dir(spark, "sample"), sampling.SAMPLED_EVENTS)
    sample.replace(sampling.sample_events(Dataset(spark, data_dir).events, seed))
    return sampling.sampled_sittings(sample.read())
