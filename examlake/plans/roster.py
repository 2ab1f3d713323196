"""Keep the student dimension in sync with the roster."""

from pyspark.sql import DataFrame, SparkSession

from examlake.operators.joins import anti_join
from examlake.operators.student_history import is_valid_update, merge_updates
from examlake.schemas import STUDENT_UPDATES, STUDENTS
from examlake.sources.tables import Table


class Roster:
    """The student dimension and its rejected updates, stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.students = Table(spark, f"{folder}/students", STUDENTS)
        self.rejected_updates = Table(
            spark, f"{folder}/rejected_updates", STUDENT_UPDATES
        )

    def merge(self, students: DataFrame, updates: DataFrame) -> None:
        """Merge ``updates`` into ``students`` and publish the result. Readers see the previous version until then."""
        invalid_updates = updates.filter(~is_valid_update())
        self.rejected_updates.append(
            anti_join(invalid_updates, self.rejected_updates.read(), ["update_id"])
        )
        self.students.replace(merge_updates(students, updates))
