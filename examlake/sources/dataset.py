"""The input tables of the test service, stored as ``<name>.parquet`` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from examlake import schemas
from examlake.runtime import ensure_min_partitions

INPUT_TABLES = {
    "event_feed": schemas.MESSAGES,
    "exam_events": schemas.EVENTS,
    "students_dim": schemas.STUDENTS,
    "student_updates": schemas.STUDENT_UPDATES,
    "tests_dim": schemas.TESTS,
    "questions_dim": schemas.QUESTIONS,
    "teachers_dim": schemas.TEACHERS,
}


def read_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read Parquet files with an explicit schema."""
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read one of ``INPUT_TABLES`` by name."""
        return read_parquet(
            self.spark, f"{self.folder}/{name}.parquet", INPUT_TABLES[name]
        )

    @property
    def feed(self) -> DataFrame:
        """Raw bus messages awaiting ingestion, repartitioned if needed because parsing them is expensive."""
        return ensure_min_partitions(self.read("event_feed"))

    @property
    def events(self) -> DataFrame:
        """The typed events written by previous runs."""
        return self.read("exam_events")

    @property
    def students(self) -> DataFrame:
        """The SCD Type 2 student dimension."""
        return self.read("students_dim")

    @property
    def student_updates(self) -> DataFrame:
        """Roster updates that haven't been merged into the student dimension."""
        return self.read("student_updates")

    @property
    def tests(self) -> DataFrame:
        """The test dimension, with one row per test."""
        return self.read("tests_dim")

    @property
    def questions(self) -> DataFrame:
        """The question dimension, with one row per question of each test."""
        return self.read("questions_dim")

    @property
    def teachers(self) -> DataFrame:
        """The teacher dimension, with one row per teacher."""
        return self.read("teachers_dim")
