"""Command-line interface. Each command is a function whose parameters become its CLI arguments."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from examlake import schemas
from examlake.operators import views
from examlake.plans import extracts
from examlake.plans.batch_facts import FactFolders, build_facts
from examlake.plans.dashboards import Dashboards
from examlake.plans.event_store import EventStore
from examlake.plans.restore import restore_warehouse
from examlake.plans.roster import Roster
from examlake.plans.warehouse_load import load_facts
from examlake.queries.catalog import all_queries
from examlake.runtime import session_builder
from examlake.sources.archive import open_archive
from examlake.sources.dataset import Dataset, read_parquet
from examlake.sources.streams import read_folder_stream, read_lines_stream
from examlake.sources.warehouse import EventsTable
from examlake.streaming import boards, ingest, sessions
from examlake.streaming.job import StreamJob
from examlake.streaming.roster import RosterStream

# The source-of-truth events table, shared by all commands unless another table is specified.
EVENTS_TABLE = "events_fact"

# Streaming jobs that only require a source and a job directory.
STREAM_JOBS = {
    "ingest": ingest.IngestStream,
    "dedup": ingest.DedupStream,
    "dedup-horizon": ingest.HorizonDedupStream,
    "late-flags": ingest.LateFlagStream,
    "failure-queue": ingest.FailureQueueStream,
    "question-summary": boards.QuestionSummaryStream,
    "store-alerts": boards.StoreAlertsStream,
    "session-facts": sessions.SessionFactsStream,
    "hourly-sessions": sessions.HourlySessionsStream,
    "late-submissions": sessions.LateSubmissionsStream,
}


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a dataset, and show the first rows or write the full result to a new directory."""
    result = all_queries()[name](spark, data_dir)
    if output is None:
        result.show()
    else:
        result.write.parquet(output)


def facts(spark: SparkSession, input_path: str, output_dir: str) -> None:
    """Build the event and session fact tables from JSON Lines files of raw events."""
    build_facts(spark, input_path, output_dir)


def load_warehouse(
    spark: SparkSession,
    facts_dir: str,
    table: str = EVENTS_TABLE,
    sessions_table: str = "sessions_fact",
) -> None:
    """Load the output of the facts command into warehouse tables."""
    load_facts(spark, FactFolders.under(facts_dir), table, sessions_table)


def import_events(
    spark: SparkSession, events_path: str, store_dir: str, table: str = EVENTS_TABLE
) -> None:
    """Initialize the events table from a Parquet table of typed events."""
    EventStore(spark, store_dir, table).import_events(
        read_parquet(spark, events_path, schemas.EVENTS)
    )


def merge_feed(
    spark: SparkSession, feed_path: str, store_dir: str, table: str = EVENTS_TABLE
) -> None:
    """Merge bus messages into the events table and refresh its session facts."""
    store = EventStore(spark, store_dir, table)
    store.merge_feed(read_parquet(spark, feed_path, schemas.MESSAGES))
    store.refresh_sessions()


def load_lines(
    spark: SparkSession, input_path: str, store_dir: str, table: str = EVENTS_TABLE
) -> None:
    """Merge JSON Lines files into the events table and refresh its session facts."""
    store = EventStore(spark, store_dir, table)
    store.load_files(input_path)
    store.refresh_sessions()


def replay_dead_letters(
    spark: SparkSession, store_dir: str, table: str = EVENTS_TABLE
) -> None:
    """Replay a store's dead-letter records that were rejected only for their client timestamp."""
    store = EventStore(spark, store_dir, table)
    store.replay_dead_letters()
    store.refresh_sessions()


def publish_views(spark: SparkSession, table: str = EVENTS_TABLE) -> None:
    """Register the session, question and test views over the events table in the catalog."""
    views.publish_views(spark, EventsTable(spark, table).name)


def refresh_dashboards(
    spark: SparkSession,
    feed_path: str,
    store_dir: str,
    output_dir: str,
    table: str = EVENTS_TABLE,
) -> None:
    """Merge bus messages into the events table and publish the views and the KPI tables."""
    messages = read_parquet(spark, feed_path, schemas.MESSAGES)
    Dashboards(spark, output_dir).refresh(EventStore(spark, store_dir, table), messages)


def archive(spark: SparkSession, archive_dir: str, table: str = EVENTS_TABLE) -> None:
    """Write the deduplicated events to a directory partitioned by event date."""
    extracts.archive_events(EventsTable(spark, table).read(), archive_dir)


def compact(spark: SparkSession, archive_dir: str, table: str = EVENTS_TABLE) -> None:
    """Compact small files in the archive and the events table, and list the superseded directories."""
    events_table = EventsTable(spark, table)
    for partitioned_table in (open_archive(spark, archive_dir), events_table):
        partitioned_table.compact()
        print(*partitioned_table.superseded(), sep="\n")
    events_table.rebuild_keys()


def restore(spark: SparkSession, archive_dir: str, table: str = EVENTS_TABLE) -> None:
    """Restore each date partition of the events table that differs from the archive."""
    restore_warehouse(spark, archive_dir, table).filter("restored").show()


def merge_roster(
    spark: SparkSession, updates_path: str, roster_dir: str, initial: str | None = None
) -> None:
    """Merge roster updates into the student dimension, seeding it from the initial Parquet table if one is given."""
    roster = Roster(spark, roster_dir)
    is_initial_load = initial is not None and not roster.students.exists()
    students = (
        read_parquet(spark, initial, schemas.STUDENTS)
        if is_initial_load
        else roster.students.read()
    )
    roster.merge(students, read_parquet(spark, updates_path, schemas.STUDENT_UPDATES))


def _run_stream_job(job: StreamJob, source_dir: str, every: str | None) -> None:
    job.start(
        read_folder_stream(job.spark, source_dir, job.input_schema), every
    ).awaitTermination()


def stream(
    spark: SparkSession,
    job: str,
    source_dir: str,
    job_dir: str,
    every: str | None = None,
) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    _run_stream_job(STREAM_JOBS[job](spark, job_dir), source_dir, every)


def stream_fanout(
    spark: SparkSession,
    source_dir: str,
    job_dir: str,
    archive_dir: str,
    table: str = EVENTS_TABLE,
    every: str | None = None,
) -> None:
    """Write each event from incoming bus messages once to the archive and once to a warehouse table."""
    _run_stream_job(
        ingest.FanoutStream(spark, job_dir, archive_dir, table), source_dir, every
    )


def stream_lines(
    spark: SparkSession,
    source_dir: str,
    job_dir: str,
    table: str = EVENTS_TABLE,
    every: str | None = None,
) -> None:
    """Merge JSON Lines files into the events table as they arrive in a directory."""
    job = ingest.LinesStream(spark, job_dir, table)
    job.start(read_lines_stream(spark, source_dir), every).awaitTermination()


def stream_class_activity(
    spark: SparkSession,
    source_dir: str,
    job_dir: str,
    data_dir: str,
    every: str | None = None,
) -> None:
    """Update the class activity dashboard from incoming events, using a dataset's dimension tables."""
    dataset = Dataset(spark, data_dir)
    _run_stream_job(
        boards.ClassActivityStream(spark, job_dir, dataset.students, dataset.tests),
        source_dir,
        every,
    )


def stream_roster(
    spark: SparkSession,
    source_dir: str,
    job_dir: str,
    initial: str,
    every: str | None = None,
) -> None:
    """Apply incoming roster updates to an initial student dimension."""
    _run_stream_job(
        RosterStream(spark, job_dir, read_parquet(spark, initial, schemas.STUDENTS)),
        source_dir,
        every,
    )


COMMANDS = (
    query,
    facts,
    load_warehouse,
    import_events,
    merge_feed,
    load_lines,
    replay_dead_letters,
    publish_views,
    refresh_dashboards,
    archive,
    compact,
    restore,
    merge_roster,
    stream,
    stream_fanout,
    stream_lines,
    stream_class_activity,
    stream_roster,
)


def _build_parser() -> argparse.ArgumentParser:
    arg_options = {
        "name": {
            "choices": all_queries(),
            "metavar": "name",
            "help": "one of the names that 'queries' lists",
        },
        "job": {"choices": STREAM_JOBS},
        "every": {
            "help": "keep running with a batch at this interval, such as '1 minute'; else stop when caught up"
        },
    }
    parser = argparse.ArgumentParser(
        prog="examlake", description="Event analytics for online multiple-choice tests."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    for func in COMMANDS:
        command = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        command.set_defaults(run=func)
        for name, param in list(inspect.signature(func).parameters.items())[1:]:
            if param.default is param.empty:
                command.add_argument(name, **arg_options.get(name, {}))
            else:
                command.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=param.default,
                    **arg_options.get(name, {}),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = vars(_build_parser().parse_args(argv))
    func = args.pop("run")
    if func is None:
        for name, query_func in all_queries().items():
            print(f"{name}: {query_func.__doc__}")
    else:
        func(SparkSession.getActiveSession() or session_builder().getOrCreate(), **args)
