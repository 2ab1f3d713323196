"""Jobs that load the source-of-truth events table and keep its session facts up to date."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from examlake.operators.ingest import (
    MALFORMED_JSON,
    filter_accepted,
    add_process_ts,
    parse_lines,
    rejected,
)
from examlake.operators.joins import anti_join, lookup_join
from examlake.operators.sessions import (
    SESSION_PARTIALS,
    facts_from_partials,
    merge_partials,
    session_parts,
)
from examlake.runtime import (
    materialize,
    create_scratch_dir,
    limit_task_size,
    write_through,
)
from examlake.schemas import DEAD_LETTERS, REJECTED_LINES, SESSIONS
from examlake.sources.buckets import BucketedTable
from examlake.sources.days import path_safe_load_id
from examlake.sources.json_lines import LINE_ORDER, read_event_lines, with_line_order
from examlake.sources.tables import UpsertTable, Table
from examlake.sources.warehouse import EventsTable, create_scratch_database

# Session partials use sort-based aggregation, which needs a few hundred bytes of task memory per event.
EVENTS_PER_TASK = 250_000

_IMPORT = "import"


class EventStore:
    """The warehouse events ``table``, with its dead letters and session facts stored in ``folder``.

    Each event records its source bus message or file. Jobs are idempotent: they only add missing
    rows, so they are safe to rerun, even after a partial failure.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str = "events_fact"):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.dead_letters = Table(spark, f"{folder}/dead_letters", DEAD_LETTERS)
        self.rejected_lines = Table(spark, f"{folder}/rejected_lines", REJECTED_LINES)
        schema = {**SESSIONS, "outcome": "string", "refresh": "bigint"}
        self._sessions = UpsertTable(
            spark, f"{folder}/sessions", schema, ["session_id"]
        )

    @cached_property
    def events(self) -> EventsTable:
        """The events table, which is created on first use."""
        return EventsTable(self.spark, self.table)

    @cached_property
    def session_parts(self) -> BucketedTable:
        """Partial aggregates per session and load, used to compute facts without rescanning old events."""
        schema = {"session": "string", "load": "string", **SESSION_PARTIALS}
        return BucketedTable(
            self.spark,
            f"{self.events.name}_session_parts",
            f"{self.folder}/session_parts",
            schema,
        )

    def import_events(self, events: DataFrame) -> None:
        """Initialize the empty events table with already typed events, loaded as is."""
        if self.events.has_load(_IMPORT) or self.events.locations():
            raise ValueError(f"{self.events.name} already holds events.")
        self.events.add_load(events, _IMPORT, gather=self.events.is_scattered(events))

    def set_aside(self, rejects: DataFrame) -> None:
        """Append rejected lines to the dead-letter table, skipping message ids it already contains."""
        if self.dead_letters.exists():
            # Message ids increase in arrival order, so this filter prunes nearly all of the table scan.
            is_recent = col("message_id") >= rejects.agg(F.min("message_id")).first()[0]
            rejects = anti_join(
                rejects, self.dead_letters.read().filter(is_recent), ["message_id"]
            )
        self.dead_letters.append(rejects)

    def merge_feed(self, messages: DataFrame) -> None:
        """Insert new events from the feed and route invalid lines to the dead-letter table."""
        lines = materialize(parse_lines(messages))
        self.set_aside(rejected(lines))
        self.events.insert_new(add_process_ts(filter_accepted(lines)), ["message_id"])

    def load_files(self, path: str) -> None:
        """Like :meth:`merge_feed`, but for JSON-lines files.

        Deduplication keeps the first line in file name order. Reloading a file adds no rows.
        """
        lines = write_through(
            parse_lines(with_line_order(read_event_lines(self.spark, path)))
        )
        rejects = rejected(lines, origin=["delivery"])
        self.rejected_lines.append(
            anti_join(rejects, self.rejected_lines.read(), ["delivery"])
        )
        self.events.insert_new(add_process_ts(filter_accepted(lines)), LINE_ORDER)

    def refresh_sessions(self) -> None:
        """Incrementally refresh session facts from the new loads' day partitions and the stored partial aggregates.

        A full scan of the events is only needed on the first refresh or after partitions were overwritten.
        """
        self.events.complete_pending()
        loads = self.events.new_loads()
        is_new = col("load").isin(
            [
                load.receipt
                for load in loads
                if load.receipt != path_safe_load_id(_IMPORT)
            ]
        )
        if not self._sessions.exists() or any(
            load.replaced or load.receipt == path_safe_load_id(_IMPORT)
            for load in loads
        ):
            events = self.events.read()
            with limit_task_size(self.spark, events.count() // EVENTS_PER_TASK):
                self.session_parts.rebuild(_session_partials_by_load(events))
                self._sessions.replace(
                    self._facts(self.session_parts.read().withColumn("is_new", is_new))
                )
        elif affected_days := {day for load in loads for day in load.days}:
            events = self.events.read(affected_days).filter(is_new)
            with limit_task_size(self.spark, events.count() // EVENTS_PER_TASK):
                new_partials = write_through(_session_partials_by_load(events))
                self.session_parts.append(new_partials)
                partials = self.session_parts.matching(new_partials).distinct()
                self._sessions.upsert(
                    self._facts(partials.withColumn("is_new", is_new))
                )
        self.events.acknowledge(loads)

    def read_sessions(self) -> DataFrame:
        """Return the session facts with their ``outcome`` in the latest commit: inserted, updated or unchanged."""
        is_latest = col("refresh") == self._sessions.next_commit() - 1
        outcome = when(is_latest, col("outcome")).otherwise("unchanged")
        return self._sessions.read().select(*SESSIONS, outcome.alias("outcome"))

    def replay_dead_letters(self) -> None:
        """Replay dead letters rejected only for their client timestamp, using the publish time instead.

        Events without an id are skipped because they might already be stored.
        """
        candidates = self.dead_letters.read().filter(col("reason") != MALFORMED_JSON)
        lines = parse_lines(
            candidates.select("message_id", "publish_time", col("raw").alias("payload"))
        )
        repaired = lines.filter(isnotnull("event_id")).withColumn(
            "event_time", col("publish_time")
        )
        self.events.insert_new(
            add_process_ts(materialize(repaired.drop("raw", "reason"))), ["message_id"]
        )

    def recovered_events(self) -> DataFrame:
        """Return the events recovered from dead letters, with their original rejection ``reason``."""
        reasons = self.dead_letters.read().select("message_id", "reason").distinct()
        return lookup_join(
            self.events.read().filter(isnotnull("message_id")),
            reasons,
            ["message_id"],
            "inner",
        )

    def unrecovered_dead_letters(self) -> DataFrame:
        """Return the dead letters that have not been recovered as events."""
        return anti_join(
            self.dead_letters.read(), self.recovered_events(), ["message_id"]
        )

    def _facts(self, partials: DataFrame) -> DataFrame:
        flags = ["is_new", "is_old"]
        facts = facts_from_partials(
            merge_partials(partials.withColumn("is_old", ~col("is_new")), flags),
            flags=flags,
        )
        outcome = (
            when(~col("is_new"), "unchanged")
            .when(col("is_old"), "updated")
            .otherwise("inserted")
        )
        return facts.withColumns(
            {
                "outcome": outcome,
                "refresh": lit(self._sessions.next_commit()).cast("bigint"),
            }
        )


def create_scratch_store(
    spark: SparkSession, history: DataFrame | None = None
) -> EventStore:
    """Create a store in the shared scratch space, optionally seeded with the events in ``history``."""
    store = EventStore(
        spark,
        create_scratch_dir(spark, "store"),
        f"{create_scratch_database(spark)}.events_fact",
    )
    if history is not None:
        store.import_events(history)
    return store


def _session_partials_by_load(events: DataFrame) -> DataFrame:
    """Compute partial aggregates per session and load. ``session`` is a non-null encoding of the session id."""
    partials = session_parts(events, keys=["session_id", "load"])
    return partials.withColumn("session", expr("coalesce(':' || session_id, '')"))
