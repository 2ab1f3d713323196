"""Queries that fit a model and return its estimates."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from examlake.models import (
    abandonment,
    ability,
    anomalies,
    correctness,
    difficulty_tags,
    practice,
    segments,
)
from examlake.sources.dataset import Dataset

# Default time-based split: models train on data before this timestamp and predict on the rest.
TRAINING_CUTOFF = datetime(2026, 3, 23, tzinfo=UTC)


def ability_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate student ability and question difficulty."""
    return ability.ability_difficulty_fit(Dataset(spark, data_dir).events)


def predict_answer_correctness(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each first attempt from ``cutoff`` onward is correct."""
    data = Dataset(spark, data_dir)
    return correctness.predict_answer_correctness(data.events, data.questions, cutoff)


def predict_session_abandonment(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability, three minutes in, that each session from ``cutoff`` onward ends unsubmitted."""
    data = Dataset(spark, data_dir)
    return abandonment.predict_session_abandonment(data.events, data.tests, cutoff)


def predict_difficulty_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a difficulty tag for each question."""
    data = Dataset(spark, data_dir)
    return difficulty_tags.predict_difficulty_tag(data.events, data.questions)


def student_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into four segments by accuracy, resubmissions and pace."""
    return segments.student_behaviour_segments(Dataset(spark, data_dir).events)


def recommend_practice_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen questions per student that similar students often answered incorrectly."""
    data = Dataset(spark, data_dir)
    return practice.recommend_practice_questions(
        data.events, data.questions, data.tests
    )


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session for anomalies in pace, event order and answers."""
    return anomalies.session_anomaly_scores(Dataset(spark, data_dir).events)
