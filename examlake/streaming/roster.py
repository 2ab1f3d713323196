"""Incrementally maintain the student dimension from a stream of roster updates."""

from pyspark.sql import DataFrame, SparkSession

from examlake.operators.joins import semi_join, prefilter_by_keys
from examlake.operators.student_history import is_valid_update, merge_updates
from examlake.runtime import empty_dataframe
from examlake.schemas import STUDENT_UPDATES, STUDENTS
from examlake.sources.tables import UpsertTable, Table
from examlake.streaming.job import StreamJob


class RosterStream(StreamJob):
    """Applies roster updates to the ``initial`` dimension, which must be the same across restarts.

    All updates are retained, because a no-op update can create a new version once a backdated
    update precedes it. Each batch rebuilds the history of the affected students.
    """

    input_schema = STUDENT_UPDATES

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame):
        super().__init__(spark, folder)
        self.initial = initial
        self.updates = Table(spark, f"{folder}/updates", STUDENT_UPDATES)
        self.rejected_updates = Table(
            spark, f"{folder}/rejected_updates", STUDENT_UPDATES
        )
        self.students = UpsertTable(
            spark, f"{folder}/students", STUDENTS, ["student_id"]
        )
        if not self.students.exists():
            self.students.replace(
                merge_updates(initial, empty_dataframe(spark, STUDENT_UPDATES)),
                commit=0,
            )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        valid_updates = batch.filter(is_valid_update())
        self.rejected_updates.append(batch.filter(~is_valid_update()), batch_id)
        self.updates.append(valid_updates, batch_id)
        initial, updates = (
            semi_join(
                prefilter_by_keys(df, valid_updates, ["student_id"]),
                valid_updates,
                ["student_id"],
            )
            for df in (self.initial, self.updates.read())
        )
        versions = merge_updates(initial, updates)
        self.students.upsert(versions, commit=batch_id + 1)

    def read(self) -> DataFrame:
        return self.students.read()
