"""Day-partitioned Parquet tables: the storage layout shared by the archive and the warehouse.

Rows are stored in ``event_day=D/version=V``, and only a partition's latest committed version is read. A load
appends files to that version, while overwriting or compacting the partition creates the next one. Older
versions are left to the storage retention policy.

Every load is fully staged under ``_pending`` before its files are moved into place. If the move is interrupted,
the next writer completes it. The emptied staging directory remains as a commit record (``Load.receipt``), which
makes loads idempotent, even after a compaction. Concurrent writers are not supported.
"""

import hashlib
import uuid
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    str_to_map,
    xxhash64,
)

from examlake.functions.times import utc_date
from examlake.runtime import empty_dataframe, limit_task_size
from examlake.schemas import Schema, to_ddl
from examlake.sources.files import COMPRESSION, Folder

# Spark's partition value for rows with a null day.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Compact a partition if its files, not counting one, average under LEAST_FILE_BYTES. Aim for TARGET_FILE_BYTES.
LEAST_FILE_BYTES = 32 << 20
TARGET_FILE_BYTES = 256 << 20
# Copy stored rows without a shuffle if the output files, not counting one per day, average at least this many rows.
MIN_FILE_ROWS = 4096
# A row group is the smallest unit of a file that a task can read, regardless of partition size.
ROW_GROUP_BYTES = 8 << 20

_FINISHED = "_new", "_done"
_REWRITES = _REPLACEMENT, _COMPACTION = "replacement-", "compaction-"


class Load(NamedTuple):
    """A committed load: its commit id, the affected day partitions, and whether it overwrote them."""

    receipt: str
    days: set[str]
    replaced: bool


def day_partition_value() -> Column:
    """Format the nullable ``event_day`` as the partition value used in paths and by :class:`DayPartitionedTable`."""
    return coalesce(col("event_day").cast("string"), lit(NULL_DAY_PARTITION))


def path_safe_load_id(load_id: str) -> str:
    """Hash a load id into a name that is safe to use in paths."""
    return hashlib.sha256(load_id.encode()).hexdigest()[:32]


def _parse_partition_value(name: str, key: str) -> str:
    return name.partition(f"{key}=")[2].partition("/")[0]


class DayPartitionedTable:
    """A table with the given ``schema`` under ``path``, partitioned by the UTC date of its ``time`` column."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema, time: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.time = time
        self.schema = {
            name: dtype for name, dtype in schema.items() if name != "event_day"
        }

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the given days, or all days, including ``event_day``. Filtering on that column prunes partitions."""
        schema = {**self.schema, "event_day": "date"}
        if not (locations := self.locations(days)):
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *(f"{self.folder.path}/{name}" for name in locations.values())
        ).drop("version")

    def locations(self, days: Iterable[str] | None = None) -> dict[str, str]:
        """Map each existing day to its current version directory. Version 0 needs no ``_SUCCESS`` marker."""
        patterns = (
            ["event_day=*"] if days is None else [f"event_day={day}" for day in days]
        )
        matches = [
            name
            for pattern in patterns
            for name in self.folder.find(f"{pattern}/{{version=0,version=*/_SUCCESS}}")
        ]
        oldest_first = sorted(
            matches, key=lambda name: int(_parse_partition_value(name, "version"))
        )
        return {
            _parse_partition_value(name, "event_day"): name.removesuffix("/_SUCCESS")
            for name in oldest_first
        }

    def superseded(self) -> list[str]:
        """List the old version directories that new readers no longer use, for a retention job to clean up."""
        current = {
            day: int(_parse_partition_value(name, "version"))
            for day, name in self.locations().items()
        }
        version_dirs = self.folder.find("event_day=*/version=*")
        stale_dirs = (
            name
            for name in version_dirs
            if int(_parse_partition_value(name, "version"))
            < current.get(_parse_partition_value(name, "event_day"), 0)
        )
        return [f"{self.folder.path}/{name}" for name in stale_dirs]

    def file_sizes(self) -> dict[str, list[int]]:
        """Map each day to the sizes, in bytes, of the data files in its current version."""
        return {
            day: self.folder.sizes(f"{name}/part-*")
            for day, name in self.locations().items()
        }

    def has_load(self, load_id: str) -> bool:
        """Return whether the load is committed. Interrupted commits are completed first."""
        self.complete_pending()
        return any(
            self.folder.exists(f"{state}/{path_safe_load_id(load_id)}")
            for state in _FINISHED
        )

    def is_scattered(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` unshuffled would create many small files. Reads only the time column."""
        task_days = df.select(
            spark_partition_id().alias("task"), utc_date(self.time).alias("event_day")
        )
        too_many_files = (
            F.count("*") - count_distinct(day_partition_value())
            > F.sum("count") / MIN_FILE_ROWS
        )
        with limit_task_size(df.sparkSession):
            return bool(
                task_days.groupBy("task", "event_day")
                .count()
                .agg(too_many_files)
                .first()[0]
            )

    def add_load(self, df: DataFrame, load_id: str, *, gather: bool = True) -> None:
        """Append ``df`` to its day partitions, unless a load with this id is already committed.

        ``gather`` rebalances by day first, which is only needed to avoid small files (see :meth:`is_scattered`).
        """
        self.publish(self.stage_load(df, load_id, gather=gather))

    def stage_load(
        self, df: DataFrame, load_id: str, *, gather: bool = True
    ) -> str | None:
        """Stage ``df``, the expensive step of :meth:`add_load`. Readers see the rows only after :meth:`publish`."""
        return (
            None
            if self.has_load(load_id)
            else self._stage_by_day(df, gather, path_safe_load_id(load_id))
        )

    def publish(self, staging_dir: str | None) -> None:
        """Commit the result of :meth:`stage_load`. ``None`` means the load is already committed and is a no-op."""
        if staging_dir is not None:
            self.folder.mark(f"{staging_dir}/_READY")
            self.complete_pending()

    def replace_days(
        self, df: DataFrame, emptied: Iterable[str] = (), *, gather: bool = True
    ) -> None:
        """Overwrite the day partitions present in ``df``, and truncate any other days listed in ``emptied``."""
        self.complete_pending()
        self.publish(
            self._stage_by_day(df, gather, _REPLACEMENT + uuid.uuid4().hex, emptied)
        )

    def compact(self) -> None:
        """Rewrite partitions that have many small files into fewer large ones, without changing the data."""
        self.complete_pending()
        # Tiny files are mostly overhead, so the first pass may overestimate the number of files needed.
        while files_per_day := {
            day: max(sum(sizes) // TARGET_FILE_BYTES, 1)
            for day, sizes in self.file_sizes().items()
            if len(sizes) > 1 + sum(sizes) // LEAST_FILE_BYTES
        }:
            self.publish(
                self._stage(
                    self._in_files(files_per_day), _COMPACTION + uuid.uuid4().hex
                )
            )

    def new_loads(self) -> list[Load]:
        """List the unacknowledged loads. Intended for a single downstream consumer of the table's changes."""
        commit_ids = (name.removeprefix("_new/") for name in self.folder.find("_new/*"))
        return [
            Load(commit_id, self.days_of(commit_id), commit_id.startswith(_REPLACEMENT))
            for commit_id in commit_ids
        ]

    def days_of(self, commit_id: str) -> set[str]:
        """Return the day partitions affected by a committed load."""
        matches = (
            name
            for state in _FINISHED
            for name in self.folder.find(f"{state}/{commit_id}/*/event_day=*")
        )
        return {_parse_partition_value(name, "event_day") for name in matches}

    def acknowledge(self, loads: Iterable[Load]) -> None:
        """Mark loads as processed so that :meth:`new_loads` no longer returns them."""
        for load in loads:
            self.folder.move(f"_new/{load.receipt}", "_done")

    def complete_pending(self) -> None:
        """Move the files of staged loads marked ``_READY`` into place. Every step is idempotent."""
        for ready_marker in self.folder.find("_pending/*/*/_READY"):
            staging_dir = ready_marker.removesuffix("/_READY")
            commit_id = staging_dir.split("/")[1]
            days = [
                _parse_partition_value(name, "event_day")
                for name in self.folder.find(f"{staging_dir}/event_day=*")
            ]
            locations = {
                day: f"event_day={day}/version=0" for day in days
            } | self.locations(days)
            # A staged _SUCCESS marker signals a new version. It is moved last, which commits that version.
            markers = self.folder.find(f"{staging_dir}/event_day=*/_SUCCESS")
            for day in (
                _parse_partition_value(marker, "event_day") for marker in markers
            ):
                locations[day] = (
                    f"event_day={day}/version={int(_parse_partition_value(locations[day], 'version')) + 1}"
                )
            for name in [
                *self.folder.find(f"{staging_dir}/event_day=*/part-*"),
                *markers,
            ]:
                self.folder.move(
                    name, locations[_parse_partition_value(name, "event_day")]
                )
            self._after_moving(locations, is_rewrite=commit_id.startswith(_REWRITES))
            self.folder.move(
                f"_pending/{commit_id}",
                "_done" if commit_id.startswith(_COMPACTION) else "_new",
            )

    def _after_moving(self, locations: Mapping[str, str], is_rewrite: bool) -> None:
        """Subclass hook, called after the partitions in ``locations`` have changed."""

    def _stage_by_day(
        self, df: DataFrame, gather: bool, commit_id: str, emptied: Iterable[str] = ()
    ) -> str:
        """Stage ``df`` by day. ``gather`` rebalances to coalesce small partitions and split large ones across tasks."""
        dated_df = df.select(*self.schema, utc_date(self.time).alias("event_day"))
        if gather:
            return self._stage(
                dated_df.hint("rebalance", "event_day"), commit_id, emptied
            )
        with limit_task_size(df.sparkSession):
            return self._stage(dated_df, commit_id, emptied)

    def _in_files(self, files_per_day: Mapping[str, int]) -> DataFrame:
        file_counts = str_to_map(
            lit(",".join(f"{day}:{count}" for day, count in files_per_day.items()))
        )
        file_index = xxhash64(monotonically_increasing_id()) % file_counts[
            day_partition_value()
        ].cast("bigint")
        df = self.read(files_per_day).withColumn("file", F.abs(file_index))
        return df.repartition(sum(files_per_day.values()), "event_day", "file").drop(
            "file"
        )

    def _stage(self, df: DataFrame, commit_id: str, emptied: Iterable[str] = ()) -> str:
        staging_dir = f"_pending/{commit_id}/{uuid.uuid4().hex}"
        writer = df.write.options(maxRecordsPerFile=0, **COMPRESSION).option(
            "parquet.block.size", ROW_GROUP_BYTES
        )
        writer.parquet(f"{self.folder.path}/{staging_dir}", partitionBy="event_day")
        if commit_id.startswith(_REWRITES):
            for day in {
                *emptied,
                *(
                    _parse_partition_value(name, "event_day")
                    for name in self.folder.find(f"{staging_dir}/event_day=*")
                ),
            }:
                self.folder.mark(f"{staging_dir}/event_day={day}/_SUCCESS")
        return staging_dir
