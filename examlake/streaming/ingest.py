"""Streaming jobs that ingest bus messages and raw files into event tables."""

from abc import abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from examlake.functions.events import STORE_FAILURE_TYPES, TIME_LIMIT, is_event_type
from examlake.functions.times import HOUR, to_micros
from examlake.operators.ingest import (
    filter_accepted,
    add_process_ts,
    parse_lines,
    rejected,
)
from examlake.operators.joins import anti_join
from examlake.operators.lateness import LATENESS_KEYS, flag_late_from_payload
from examlake.runtime import cached, run_concurrently
from examlake.schemas import (
    DEAD_LETTERS,
    EVENT_KEY,
    EVENTS,
    LANDED_EVENTS,
    MESSAGES,
    REJECTED_LINES,
)
from examlake.sources.archive import open_archive
from examlake.sources.json_lines import LINE_ORDER, with_line_order, with_position
from examlake.sources.tables import Table
from examlake.sources.warehouse import EventsTable
from examlake.streaming.job import StreamJob

_IS_IDENTIFIED_EVENT = "reason IS NULL AND event_id IS NOT NULL"


class IngestStream(StreamJob):
    """Parses messages into an events table without deduplication. Invalid lines go to a dead-letter table."""

    input_schema = MESSAGES

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = Table(spark, f"{folder}/events", LANDED_EVENTS)
        self.dead_letters = Table(spark, f"{folder}/dead_letters", DEAD_LETTERS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return add_process_ts(parse_lines(stream))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.dead_letters.append(rejected(batch), batch_id)
        self.events.append(filter_accepted(batch), batch_id)

    def read(self) -> DataFrame:
        return self.events.read()


class LateFlagStream(IngestStream):
    """Ingests events and flags late submissions statelessly, using only each event's payload."""

    def __init__(
        self, spark: SparkSession, folder: str, time_limit: timedelta = TIME_LIMIT
    ):
        super().__init__(spark, folder)
        self.limit = time_limit
        schema = {
            **LANDED_EVENTS,
            "is_late_submission_flag": "boolean",
            "flag_source": "string",
        }
        self.events = Table(spark, f"{folder}/events", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return flag_late_from_payload(
            add_process_ts(parse_lines(stream, LATENESS_KEYS)), self.limit
        )


class HorizonDedupStream(IngestStream):
    """Ingests events and drops duplicates published within ``watermark_delay`` of an accepted event.

    Older ids expire, so state stays bounded. Only ids pass through the stateful operator, so the watermark never
    drops an event: one that arrives so late that its id may have expired is stored without checking the state.
    """

    def __init__(
        self, spark: SparkSession, folder: str, watermark_delay: timedelta = HOUR
    ):
        super().__init__(spark, folder)
        self.horizon = watermark_delay
        self.clock = Table(spark, f"{folder}/clock", {"published": "bigint"})

    def transform(self, stream: DataFrame) -> DataFrame:
        lines = parse_lines(stream)
        unseen_ids = (
            _deduplicate_arrow_batches(
                lines.filter(_IS_IDENTIFIED_EVENT).select(*EVENT_KEY, "publish_time")
            )
            .withWatermark("publish_time", f"{to_micros(self.horizon)} microseconds")
            .dropDuplicatesWithinWatermark(list(EVENT_KEY))
            .select(*EVENT_KEY, lit(True).alias("is_unseen"))
        )
        return add_process_ts(lines).unionByName(unseen_ids, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        publish_micros = unix_micros("publish_time")
        # Spark triggers empty batches just to evict state. This aggregation is enough to execute them.
        if (max_publish_micros := batch.agg(F.max(publish_micros)).first()[0]) is None:
            return
        keep_condition = F.max("is_unseen")
        if previous_clock := self.clock.read(before=batch_id).first():
            keep_condition |= F.min(
                publish_micros
            ) <= previous_clock.published - to_micros(self.horizon)
            max_publish_micros = max(max_publish_micros, previous_clock.published)
        self.dead_letters.append(rejected(batch), batch_id)
        self.events.append(
            _deduplicate_where(batch, keep_condition, LANDED_EVENTS), batch_id
        )
        self.clock.replace(
            self.spark.range(
                max_publish_micros, max_publish_micros + 1, numPartitions=1
            ).toDF("published"),
            batch_id,
        )


def _running_copy_counts(lines: DataFrame) -> DataFrame:
    """Return a running count per event key. An event is new if all its occurrences are in the current batch."""
    return (
        lines.filter(_IS_IDENTIFIED_EVENT)
        .groupBy(*EVENT_KEY)
        .agg(count("*").alias("copies_so_far"))
    )


def _deduplicate_where(
    batch: DataFrame, keep_condition: Column, columns: Iterable[str]
) -> DataFrame:
    """Keep the first row per event key where the aggregate ``keep_condition`` holds, plus events without an id."""
    first_occurrence = min_by(struct(*columns), "message_id").alias("first_copy")
    events_with_id = (
        batch.filter(_IS_IDENTIFIED_EVENT)
        .groupBy(*EVENT_KEY)
        .agg(first_occurrence, keep_condition.alias("is_kept"))
    )
    events_without_id = (
        filter_accepted(batch).filter(isnull("event_id")).select(*columns)
    )
    return (
        events_with_id.filter("is_kept").select("first_copy.*").union(events_without_id)
    )


def _deduplicate_arrow_batches(ids: DataFrame) -> DataFrame:
    """Deduplicate by event key within each Arrow batch.

    Streaming deduplication has no map-side combine, so every duplicate of a hot key would otherwise
    be shuffled to a single task.
    """
    keys = list(EVENT_KEY)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.arange(0, batch.num_rows)
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return ids.mapInArrow(deduplicate, ids.schema)


class FailureQueueStream(StreamJob):
    """Queues each malformed message and store failure event once. All valid events go to the events table."""

    input_schema = MESSAGES

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = Table(spark, f"{folder}/events", LANDED_EVENTS)
        self.queue = Table(
            spark,
            f"{folder}/failure_queue",
            {**DEAD_LETTERS, "error_payload": "string"},
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        lines = parse_lines(
            stream.withColumn("line", col("payload")), ["error_payload"]
        )
        raw_payload = when(is_event_type(*STORE_FAILURE_TYPES), col("line")).otherwise(
            col("raw")
        )
        return add_process_ts(lines.withColumn("raw", raw_payload).drop("line"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.events.append(filter_accepted(batch), batch_id)
        failures = batch.filter(isnotnull("raw")).select(
            "message_id",
            "publish_time",
            "raw",
            coalesce("reason", lit("store_failure")).alias("reason"),
            when(isnull("reason"), col("error_payload")).alias("error_payload"),
        )
        # Ids increase in arrival order, so predicate pushdown skips nearly all of the queue.
        min_message_id = batch.agg(F.min("message_id")).first()[0]
        queued = self.queue.read(before=batch_id).filter(
            col("message_id") >= min_message_id
        )
        self.queue.append(
            anti_join(failures.distinct(), queued, ["message_id"]), batch_id
        )

    def read(self) -> DataFrame:
        return self.queue.read()


class FirstArrivalStream(StreamJob):
    """Base class for jobs that must process each event once, no matter how late its duplicates arrive.

    The state is one counter per event. An event is new if all its occurrences so far are in the
    current batch. Unlike ``dropDuplicates``, counting pre-aggregates duplicates before the shuffle
    and allows keeping the lowest message id within a batch.
    """

    input_schema = MESSAGES
    # Columns required by :meth:`write_events`. The rest are pruned from parsing.
    event_columns: Sequence[str] = tuple(LANDED_EVENTS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.dead_letters = Table(spark, f"{folder}/dead_letters", DEAD_LETTERS)

    @abstractmethod
    def write_events(self, events: DataFrame, batch_id: int) -> None:
        """Write the events first seen in this batch."""

    def transform(self, stream: DataFrame) -> DataFrame:
        lines = parse_lines(stream)
        unused_columns = LANDED_EVENTS.keys() - {
            *self.event_columns,
            *EVENT_KEY,
            "message_id",
        }
        return (
            add_process_ts(lines)
            .drop(*unused_columns)
            .unionByName(_running_copy_counts(lines), allowMissingColumns=True)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_new = count("message_id") == F.max("copies_so_far")
        run_concurrently(
            self.spark,
            lambda: self.dead_letters.append(rejected(batch), batch_id),
            lambda: self.write_events(
                _deduplicate_where(batch, is_new, self.event_columns), batch_id
            ),
        )


class DedupStream(FirstArrivalStream):
    """Writes the first occurrence of each event to an events table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = Table(spark, f"{folder}/events", LANDED_EVENTS)

    def write_events(self, events: DataFrame, batch_id: int) -> None:
        self.events.append(events, batch_id)

    def read(self) -> DataFrame:
        return self.events.read()


class FanoutStream(FirstArrivalStream):
    """Writes each event exactly once to both the archive and the warehouse events table.

    The stream deduplicates its own events using its state and only looks up other writers' keys in the table,
    so the cost per batch does not grow with the stream's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive_path: str,
        warehouse_table: str = "events_fact",
    ):
        super().__init__(spark, folder)
        self.archive = open_archive(spark, archive_path)
        self.warehouse = EventsTable(spark, warehouse_table)

    def write_events(self, events: DataFrame, batch_id: int) -> None:
        writer_id = self.query_id()
        load_id = f"{writer_id}-{batch_id}"
        with cached(events), cached(
            self.warehouse.unknown(events, ignored_writer=writer_id)
        ) as new_events:
            staged_archive, staged_warehouse = run_concurrently(
                self.spark,
                lambda: self.archive.stage_load(new_events, load_id),
                lambda: self.warehouse.stage_load(new_events, load_id, writer_id),
            )
        # Restores rely on the archive, so the warehouse must never be ahead of it.
        self.archive.publish(staged_archive)
        self.warehouse.publish(staged_warehouse)

    def read(self) -> DataFrame:
        """Return the events from both sinks, labeled by the ``sink`` column."""
        archived = self.archive.read().select(lit("archive").alias("sink"), *EVENTS)
        return archived.union(
            self.spark.table(self.warehouse.name).select(lit("warehouse"), *EVENTS)
        )


class LinesStream(StreamJob):
    """Ingests incoming JSON-lines files into the events table, with the same result as a batch load.

    Deduplication uses the table's key index, so the stream is stateless and parses each line once.
    """

    input_schema = {
        "split": "struct<file:string,start:bigint>",
        "delivery": "string",
        "payload": "string",
    }
    caches_batches = False

    def __init__(self, spark: SparkSession, folder: str, table: str = "events_fact"):
        super().__init__(spark, folder)
        self.events = EventsTable(spark, table)
        self.rejected_lines = Table(spark, f"{folder}/rejected_lines", REJECTED_LINES)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Number lines per micro-batch, since streaming DataFrames don't support monotonically_increasing_id.
        raw_lines = with_line_order(with_position(batch))
        writer_id = self.query_id()
        with cached(add_process_ts(parse_lines(raw_lines))) as lines:
            self.rejected_lines.append(rejected(lines, origin=["delivery"]), batch_id)
            events = self.events.first_unknown(
                filter_accepted(lines), LINE_ORDER, frequent_writer=writer_id
            )
            self.events.add_load(events, f"{writer_id}-{batch_id}", writer_id)

    def read(self) -> DataFrame:
        return self.events.read()
