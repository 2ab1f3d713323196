"""Typed warehouse tables in the Spark catalog, partitioned by day."""

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from examlake.operators.dedup import dedup_by_keys, find_duplicate_hashes
from examlake.operators.joins import anti_join, semi_join, split_by_hashes
from examlake.runtime import materialize, create_scratch_dir
from examlake.schemas import LANDED_EVENTS, Schema, to_ddl
from examlake.sources.buckets import BucketedKeys
from examlake.sources.days import (
    NULL_DAY_PARTITION,
    DayPartitionedTable,
    path_safe_load_id,
)

# Lineage columns: ``delivery`` identifies the source files, ``writer`` the job, and ``load`` the path-safe load id.
WAREHOUSE_EVENTS = {
    **LANDED_EVENTS,
    "delivery": "string",
    "writer": "string",
    "load": "string",
}
BATCH_WRITER = "batch"
# Indexing is deferred for a frequent writer until this many loads have accumulated.
LOADS_PER_INDEXING = 16


class WarehouseTable(DayPartitionedTable):
    """A day-partitioned table registered in the catalog as ``name``.

    A missing table is created under its database location, recovering any partitions from earlier applications.
    """

    def __init__(self, spark: SparkSession, name: str, schema: Schema, time: str):
        # Qualify the name so that a temporary view cannot shadow it.
        self.name = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
        database, _, table_name = self.name.rpartition(".")
        super().__init__(
            spark,
            f"{spark.catalog.getDatabase(database).locationUri}/{table_name.lower()}",
            schema,
            time,
        )
        if not spark.catalog.tableExists(self.name):
            self.folder.mark("_DAY_FOLDERS")
            spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({to_ddl(self.schema)}, event_day date) "
                "USING parquet PARTITIONED BY (event_day) LOCATION :location",
                args={"name": self.name, "location": self.folder.path},
            )
            self._after_moving(self.locations(), is_rewrite=False)
        elif not self.folder.exists("_DAY_FOLDERS"):
            raise ValueError(
                f"The table {self.name} exists, but was not made by examlake."
            )

    def _after_moving(self, locations: Mapping[str, str], is_rewrite: bool) -> None:
        args, partitions = {"name": self.name}, []
        for index, (day, location) in enumerate(locations.items()):
            args[f"location_{index}"] = f"{self.folder.path}/{location}"
            day_literal = "NULL" if day == NULL_DAY_PARTITION else f"'{day}'"
            partitions.append(
                (
                    f"PARTITION (event_day = {day_literal})",
                    f"LOCATION :location_{index}",
                )
            )
        add_clauses = (
            [f"ADD IF NOT EXISTS {' '.join(map(' '.join, partitions))}"]
            if partitions
            else []
        )
        for clause in add_clauses + [
            " SET ".join(partition) for partition in partitions if is_rewrite
        ]:
            self.spark.sql(f"ALTER TABLE IDENTIFIER(:name) {clause}", args=args)
        self.spark.catalog.refreshTable(self.name)


class EventsTable(WarehouseTable):
    """The source of truth for events. Batch loads, merges and streams all insert here, so each event is stored once.

    A bucketed index table holds each event's deduplication key. Deduplicating against the full history scans only
    that column, regardless of event date, and shuffles only the incoming events. Events without an id are keyed by
    their ``message_id`` or ``delivery``.

    Keys are indexed lazily, so a stream doesn't write one small file per bucket in every micro-batch.
    """

    def __init__(self, spark: SparkSession, name: str = "events_fact"):
        super().__init__(spark, name, WAREHOUSE_EVENTS, "event_time")
        schema = {"key": "string", "writer": "string"}
        self.keys = BucketedKeys(
            spark,
            f"{self.name}_keys",
            f"{self.folder.path}_keys",
            schema,
            split_by="writer",
        )

    def unknown(
        self, events: DataFrame, ignored_writer: str | None = None
    ) -> DataFrame:
        """Return the events that are not yet in the table. ``events`` is read twice.

        A stream that deduplicates using its own state passes its id as ``ignored_writer`` to skip scanning its keys.
        """
        self._index_all_but(ignored_writer)
        if not self.keys.splits() - {ignored_writer}:
            return events
        keyed = _add_missing_columns(events).withColumn("key", _dedup_key())
        existing_keys = self.keys.matching(keyed.filter("key IS NOT NULL")).filter(
            ~col("writer").eqNullSafe(ignored_writer)
        )
        return anti_join(keyed, existing_keys, ["key"]).select(*events.columns)

    def first_unknown(
        self,
        events: DataFrame,
        order: Sequence[Column | str],
        frequent_writer: str | None = None,
    ) -> DataFrame:
        """Return the first occurrence, by ``order``, of each :meth:`unknown` event. ``events`` is read several times.

        Only keys and potential duplicates are shuffled. A stream passes its id as ``frequent_writer`` so that its
        recent loads are scanned directly and their indexing is deferred.
        """
        keyed = _add_missing_columns(events).withColumn("key", _dedup_key())
        key_hash = xxhash64("key")
        existing_keys = materialize(
            self._known_keys(keyed.filter("key IS NOT NULL"), frequent_writer)
        )
        hashes = materialize(
            existing_keys.select(key_hash.alias("hash")).union(
                find_duplicate_hashes(keyed, key_hash)
            )
        )
        possible_duplicates, new_events = split_by_hashes(keyed, key_hash, hashes)
        return new_events.unionByName(
            dedup_by_keys(anti_join(possible_duplicates, existing_keys, ["key"]), order)
        ).select(*events.columns)

    def insert_new(self, events: DataFrame, order: Sequence[Column | str]) -> None:
        """Insert the first occurrence, by ``order``, of each new event. ``events`` is read several times."""
        self.add_load(self.first_unknown(events, order), uuid.uuid4().hex)

    def add_load(
        self,
        df: DataFrame,
        load_id: str,
        writer: str = BATCH_WRITER,
        *,
        gather: bool = True,
    ) -> None:
        """Append ``df`` without deduplication, unless ``load_id`` has already been loaded."""
        self.publish(self.stage_load(df, load_id, writer, gather=gather))

    def stage_load(
        self,
        df: DataFrame,
        load_id: str,
        writer: str = BATCH_WRITER,
        *,
        gather: bool = True,
    ) -> str | None:
        """Stage ``df`` for :meth:`publish` and mark the load as unindexed."""
        if self.has_load(load_id):
            return None
        self.keys.folder.mark(f"_unindexed/{writer}/{path_safe_load_id(load_id)}")
        lineage_columns = {
            "writer": lit(writer),
            "load": lit(path_safe_load_id(load_id)),
        }
        return super().stage_load(
            _add_missing_columns(df).withColumns(lineage_columns),
            load_id,
            gather=gather,
        )

    def rebuild_keys(self) -> None:
        """Rebuild the key index with one file per bucket, preserving existing message and delivery keys."""
        self.complete_pending()
        self.keys.rebuild(
            _select_dedup_keys(self.read()).union(
                self.keys.read().filter("key LIKE '#%'")
            )
        )
        for writer in self._unindexed_writers():
            self._mark_indexed(writer)

    def replace_days(
        self, df: DataFrame, emptied: Iterable[str] = (), *, gather: bool = True
    ) -> None:
        """Overwrite whole day partitions with typed events. Call :meth:`rebuild_keys` afterwards."""
        self._index_all_but(None)
        lineage_columns = {"writer": lit(BATCH_WRITER), "load": lit("replacement")}
        super().replace_days(
            _add_missing_columns(df).withColumns(lineage_columns),
            emptied,
            gather=gather,
        )

    def _known_keys(
        self, lookup_keys: DataFrame, frequent_writer: str | None
    ) -> DataFrame:
        is_deferred = (
            frequent_writer
            and 0 < len(self._unindexed_loads(frequent_writer)) < LOADS_PER_INDEXING
        )
        self._index_all_but(frequent_writer if is_deferred else None)
        existing_keys = self.keys.matching(lookup_keys)
        if is_deferred:
            existing_keys = existing_keys.unionByName(
                semi_join(self._unindexed_keys(frequent_writer), lookup_keys, ["key"])
            )
        return existing_keys.select("key")

    def _index_all_but(self, excluded_writer: str | None) -> None:
        self.complete_pending()
        for writer in self._unindexed_writers() - {excluded_writer}:
            self._index_loads(writer)

    def _unindexed_writers(self) -> set[str]:
        return {
            name.removeprefix("_unindexed/")
            for name in self.keys.folder.find("_unindexed/*")
        }

    def _unindexed_loads(self, writer: str) -> list[str]:
        return [
            name.rpartition("/")[2]
            for name in self.keys.folder.find(f"_unindexed/{writer}/*")
        ]

    def _unindexed_keys(self, writer: str) -> DataFrame:
        load_ids = self._unindexed_loads(writer)
        days = set().union(*map(self.days_of, load_ids))
        return _select_dedup_keys(self.read(days).filter(col("load").isin(load_ids)))

    def _index_loads(self, writer: str) -> None:
        self.keys.append(self._unindexed_keys(writer))
        self._mark_indexed(writer)

    def _mark_indexed(self, writer: str) -> None:
        self.keys.folder.move(f"_unindexed/{writer}", f"_indexed/{uuid.uuid4().hex}")


def _add_missing_columns(events: DataFrame) -> DataFrame:
    missing_columns = {"message_id", "delivery"} - set(events.columns)
    return events.withColumns(
        {name: lit(None).cast(WAREHOUSE_EVENTS[name]) for name in missing_columns}
    )


def _dedup_key() -> Column:
    return expr(
        "coalesce(length(event_id) || ':' || event_id || coalesce(':' || student_id, ''),"
        " '#message ' || message_id, '#delivery ' || delivery)"
    )


def _select_dedup_keys(events: DataFrame) -> DataFrame:
    return events.select(_dedup_key().alias("key"), "writer")


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the shared scratch space and return its name."""
    name = f"examlake_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :folder",
        args={"folder": create_scratch_dir(spark, "warehouse")},
    )
    return name
