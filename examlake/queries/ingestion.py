"""Queries for each ingestion stage, from the raw feed to the fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, when

from examlake.operators import ingest
from examlake.plans.batch_facts import build_events_fact, build_facts
from examlake.plans.dashboards import Dashboards
from examlake.plans.event_store import create_scratch_store
from examlake.plans.warehouse_load import load_facts, summarize_warehouse
from examlake.reports import feed
from examlake.runtime import create_scratch_dir
from examlake.schemas import LANDED_EVENTS, PAYLOAD_FIELDS
from examlake.sources import json_lines
from examlake.sources.dataset import Dataset
from examlake.sources.warehouse import create_scratch_database


def _export_feed_files(spark: SparkSession, data_dir: str) -> str:
    path = f"{create_scratch_dir(spark, 'feed')}/lines"
    json_lines.write_event_lines(Dataset(spark, data_dir).read("event_feed"), path)
    return path


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed to JSON-lines files and read every line back."""
    return json_lines.read_event_lines(
        spark, _export_feed_files(spark, data_dir)
    ).select("payload")


def parse_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payload fields of each well-formed line as strings, before casting."""
    lines = ingest.with_json_members(Dataset(spark, data_dir).feed)
    return lines.filter(isnotnull("members")).select(
        "message_id", *map(ingest.member, ingest.PAYLOAD_KEYS)
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse client timestamp strings to UTC and flag unparseable values."""
    return ingest.parse_client_times(Dataset(spark, data_dir).feed).drop("publish_time")


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed's valid lines to typed events."""
    return ingest.normalize_events(Dataset(spark, data_dir).feed).drop("publish_time")


def add_process_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add this run's processing timestamp to the feed's typed events."""
    return ingest.add_process_ts(
        ingest.normalize_events(Dataset(spark, data_dir).feed)
    ).select(*LANDED_EVENTS)


def dead_letter_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route invalid lines to the dead-letter table and return them with their rejection reason."""
    store = create_scratch_store(spark)
    store.set_aside(ingest.rejected(ingest.parse_lines(Dataset(spark, data_dir).feed)))
    return store.dead_letters.read().drop("publish_time")


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead letters rejected only for their client timestamp and return the recovered events."""
    store = create_scratch_store(spark)
    store.merge_feed(Dataset(spark, data_dir).feed)
    store.replay_dead_letters()
    return store.recovered_events().select(
        "message_id", *PAYLOAD_FIELDS, "event_time", "reason"
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion outcomes of the feed's lines per hour."""
    return feed.ingest_reconciliation(Dataset(spark, data_dir).feed)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types observed in client payloads."""
    return feed.payload_schema_drift(Dataset(spark, data_dir).feed)


def batch_events_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the feed and return its event facts."""
    folders = build_events_fact(
        spark, _export_feed_files(spark, data_dir), create_scratch_dir(spark, "facts")
    )
    return json_lines.read_events_fact(spark, folders.events)


def batch_sessions_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the feed and return its session facts."""
    folders = build_facts(
        spark, _export_feed_files(spark, data_dir), create_scratch_dir(spark, "facts")
    )
    return json_lines.read_sessions_fact(spark, folders.sessions)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's facts into new warehouse tables twice to exercise idempotency, then summarize the tables."""
    folders = build_facts(
        spark, _export_feed_files(spark, data_dir), create_scratch_dir(spark, "facts")
    )
    database = create_scratch_database(spark)
    tables = f"{database}.events_fact", f"{database}.sessions_fact"
    load_facts(spark, folders, *tables)
    load_facts(spark, folders, *tables)
    return summarize_warehouse(*map(spark.table, tables))


def events_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the events table and return all rows with their ``origin``."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark, data.events)
    store.merge_feed(data.feed)
    origin = when(isnull("message_id"), "stored").otherwise("feed")
    return store.events.read().select(
        *PAYLOAD_FIELDS, "event_time", origin.alias("origin")
    )


def sessions_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and updated sessions from the feed and return the sessions table."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark, data.events)
    store.refresh_sessions()
    store.merge_feed(data.feed)
    store.refresh_sessions()
    return store.read_sessions()


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the three refreshed KPI tables."""
    data = Dataset(spark, data_dir)
    dashboards = Dashboards(spark, create_scratch_dir(spark, "dashboards"))
    dashboards.refresh(create_scratch_store(spark, data.events), data.feed)
    return dashboards.read()
