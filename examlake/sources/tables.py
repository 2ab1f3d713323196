"""Parquet tables with atomic, idempotent writes.

Each write goes to a numbered directory, ``commit=N/since=M``, and becomes visible once Spark writes its
``_SUCCESS`` marker. The directory covers commits M through N. When the table has ``max_commits`` live directories,
the next write compacts the most recent ones that span a similar number of commits. Each row is therefore rewritten
only a logarithmic number of times, and readers open few directories. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank

from examlake.operators.timeline import Aggregations, agg_columns
from examlake.runtime import empty_dataframe
from examlake.schemas import Schema, to_ddl
from examlake.sources.files import Folder


class Commit(NamedTuple):
    """A completed write covering commits ``since`` through ``number``."""

    number: int
    since: int


@dataclass(frozen=True)
class Table:
    """A table that supports appends and full overwrites.

    Writes default to the next commit number. Streams pass their batch id, so a
    retried batch overwrites its own earlier output.
    """

    spark: SparkSession
    path: str
    schema: Schema
    max_commits: int = field(default=32, kw_only=True)

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return self.next_commit() > 0

    def next_commit(self) -> int:
        """Return the latest completed commit number plus one, or 0 for a new table."""
        return next((commit.number + 1 for commit in self.live_commits()), 0)

    def live_commits(self, before: int | None = None) -> list[Commit]:
        """Return the live commits, newest first. Lists the table once and skips superseded directories."""
        folder = Folder(self.spark, self.path)
        commits = []
        for commit_number in sorted(
            (int(name.partition("=")[2]) for name in folder.find("commit=*")),
            reverse=True,
        ):
            if before is None or commit_number < before:
                for marker in folder.find(f"commit={commit_number}/since=*/_SUCCESS")[
                    :1
                ]:
                    before = int(marker.removesuffix("/_SUCCESS").rpartition("=")[2])
                    commits.append(Commit(commit_number, before))
        return commits

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding commit ``before``."""
        commits = self.live_commits(before)
        df = self._scan(commits)
        return (self._combine(df) if len(commits) > 1 else df).select(*self.schema)

    def append(self, df: DataFrame, commit: int | None = None) -> None:
        """Append ``df``, compacting recent commits once ``max_commits`` is reached."""
        commit_number, base_commits = self._place(commit)
        to_compact = []
        if len(base_commits) >= self.max_commits:
            for candidate in base_commits:
                if (
                    to_compact
                    and candidate.number - candidate.since
                    >= commit_number - candidate.number
                ):
                    break
                to_compact.append(candidate)
            incoming = df.select(*self.schema, lit(commit_number).alias("commit"))
            df = self._combine(self._scan(to_compact).unionByName(incoming))
        self._write(
            df,
            Commit(
                commit_number, to_compact[-1].since if to_compact else commit_number
            ),
        )

    def replace(self, df: DataFrame, commit: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, Commit(self._place(commit)[0], 0))

    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple commits, identified by the ``commit`` column. A no-op by default."""
        return df

    def _place(self, commit_number: int | None) -> tuple[int, list[Commit]]:
        """Resolve the commit number and base commits for a new write."""
        commits = self.live_commits()
        latest = commits[0].number if commits else -1
        if commit_number is None or commit_number > latest:
            return latest + 1 if commit_number is None else commit_number, commits
        if commit_number < latest:
            raise ValueError(
                f"{self.path} is already at commit {latest}; commit {commit_number} would rewrite its history."
            )
        return commit_number, self.live_commits(before=commit_number)

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/commit={commit.number}/since={commit.since}"

    def _scan(self, commits: list[Commit]) -> DataFrame:
        schema = {**self.schema, "commit": "bigint"}
        if not commits:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits)).drop("since")

    def _write(self, df: DataFrame, commit: Commit) -> None:
        writer = df.select(*self.schema).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(commit), mode="overwrite")


@dataclass(frozen=True)
class UpsertTable(Table):
    """A merge-on-read table in which the latest commit for a key replaces all earlier rows for that key."""

    keys: Sequence[str]

    def upsert(self, df: DataFrame, commit: int | None = None) -> None:
        """Replace the rows for existing keys in ``df`` and insert new keys. Only this delta is written."""
        self.append(df, commit)

    def _combine(self, df: DataFrame) -> DataFrame:
        commit_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("commit"))
        )
        return df.withColumn("recency", commit_rank).filter("recency = 1")


@dataclass(frozen=True)
class TotalsTable(Table):
    """Running totals per key. Each write stores partial aggregates, which are merged on read."""

    keys: Sequence[str]
    folds: Aggregations

    def accumulate(self, deltas: DataFrame, commit: int) -> None:
        """Add ``deltas`` to the per-key totals. Retrying a commit does not double-count them."""
        self.append(self._combine(deltas), commit)

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*agg_columns(self.folds))
