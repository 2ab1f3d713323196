"""End-to-end CLI tests on the smallest sample dataset."""

import pytest

from examlake.cli import STREAM_JOBS, main
from examlake.plans.roster import Roster
from examlake.queries.equivalent_sql import load_sql
from examlake.sources.dataset import Dataset
from examlake.sources.json_lines import write_event_lines
from examlake.sources.warehouse import create_scratch_database
from examlake.streaming.boards import ClassActivityStream
from examlake.streaming.roster import RosterStream
from tests.comparing import assert_tables_equal, run_sql


@pytest.fixture
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.001"))


def run_cli(*args):
    main([str(arg) for arg in args])


def run_reference_query(dataset, query_name):
    return run_sql(dataset.folder, load_sql(query_name))


def test_loads_json_lines_into_warehouse(spark, data, tmp_path):
    database = create_scratch_database(spark)
    write_event_lines(data.feed, str(tmp_path / "lines"))
    run_cli("facts", tmp_path / "lines", tmp_path / "facts")
    table_args = ["--table", f"{database}.e", "--sessions-table", f"{database}.s"]
    run_cli("load-warehouse", tmp_path / "facts", *table_args)
    assert_tables_equal(
        spark.table(f"{database}.s"), run_reference_query(data, "batch_sessions_fact")
    )


def test_batch_and_streaming_roster_merges_match_reference(spark, data, tmp_path):
    initial_path = f"{data.folder}/students_dim.parquet"
    data.student_updates.write.parquet(str(tmp_path / "updates"))
    run_cli(
        "merge-roster",
        tmp_path / "updates",
        tmp_path / "roster",
        "--initial",
        initial_path,
    )
    run_cli("stream-roster", tmp_path / "updates", tmp_path / "job", initial_path)
    assert_tables_equal(
        Roster(spark, str(tmp_path / "roster")).students.read(),
        run_reference_query(data, "students_scd2"),
    )
    assert_tables_equal(
        RosterStream(spark, str(tmp_path / "job"), data.students).read(),
        run_reference_query(data, "students_scd2"),
    )


def test_streaming_commands_match_reference(spark, data, tmp_path):
    data.feed.write.parquet(str(tmp_path / "bus"))
    data.events.write.parquet(str(tmp_path / "events"))
    table = f"{create_scratch_database(spark)}.events_fact"
    run_cli("stream", "failure-queue", tmp_path / "bus", tmp_path / "queue")
    run_cli(
        "stream-fanout",
        tmp_path / "bus",
        tmp_path / "fanout",
        tmp_path / "archive",
        "--table",
        table,
    )
    run_cli(
        "stream-class-activity", tmp_path / "events", tmp_path / "board", data.folder
    )
    failure_queue = STREAM_JOBS["failure-queue"](spark, str(tmp_path / "queue"))
    class_activity = ClassActivityStream(
        spark, str(tmp_path / "board"), data.students, data.tests
    )
    assert_tables_equal(
        failure_queue.read(), run_reference_query(data, "stream_failure_queue")
    )
    assert_tables_equal(
        class_activity.read(), run_reference_query(data, "stream_class_activity")
    )
    assert (
        spark.table(table).count()
        == run_reference_query(data, "kept_feed_events").num_rows
    )
