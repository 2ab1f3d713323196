"""Tests for table commits, the event archive and scratch directories."""

from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from examlake.plans.extracts import archive_events, write_failure_table
from examlake.runtime import create_scratch_dir
from examlake.sources.archive import read_archive
from examlake.sources.tables import Commit, UpsertTable, Table, TotalsTable
from tests.building import at, event, make_events_df, make_df
from tests.comparing import assert_rows

TABLE_SCHEMA = {"key": "string", "value": "bigint"}


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, TABLE_SCHEMA, list(pairs))


def test_append_and_replace(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), TABLE_SCHEMA)
    assert not table.exists()
    assert_rows(table.read(), [])
    table.append(rows(("a", 1)))
    table.append(rows(("a", 1), ("b", 2)))
    table.replace(table.read().distinct())
    assert_rows(table.read(), [("a", 1), ("b", 2)])
    assert_rows(table.read(before=2), [("a", 1), ("a", 1), ("b", 2)])


def test_failed_write_preserves_existing_rows(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), TABLE_SCHEMA)
    table.replace(rows(("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "'b' AS key", "if(id = 7, raise_error('lost'), id) AS value"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_df)
    assert_rows(table.read(), [("a", 1)])


def test_uncommitted_files_are_ignored(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), TABLE_SCHEMA)
    writer_without_marker = rows(("half", 0)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(str(tmp_path / "commit=0" / "since=0"))
    assert_rows(table.read(), [])
    table.append(rows(("whole", 1)))
    assert_rows(table.read(), [("whole", 1)])


def test_only_latest_commit_can_be_retried(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), TABLE_SCHEMA)
    for commit in (0, 1, 1):
        table.append(rows(("a", commit)), commit)
    assert_rows(table.read(), [("a", 0), ("a", 1)])
    with pytest.raises(ValueError, match="history"):
        table.append(rows(("a", 9)), 0)


def test_upsert_replaces_all_rows_for_key_across_compaction(spark, tmp_path, rows):
    table = UpsertTable(spark, str(tmp_path), TABLE_SCHEMA, ["key"], max_commits=2)
    table.upsert(rows(("a", 1), ("a", 2), (None, 1), ("kept", 1)))
    table.upsert(rows((None, 2)))
    table.upsert(rows(("a", 3)))
    table.upsert(rows((None, 4), (None, 5)))
    assert (tmp_path / "commit=2" / "since=0").is_dir()
    assert_rows(table.read(), [("a", 3), (None, 4), (None, 5), ("kept", 1)])


def test_accumulate_is_idempotent_per_commit(spark, tmp_path, rows):
    table = TotalsTable(
        spark, str(tmp_path), TABLE_SCHEMA, ["key"], {"value": F.sum}, max_commits=2
    )
    for commit in (0, 1, 1, 2, 2, 3):
        table.accumulate(rows(("all", 1), ("all", 1), (str(commit), 1)), commit)
    assert_rows(table.read(), [("all", 8), ("0", 1), ("1", 1), ("2", 1), ("3", 1)])


def test_failed_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), TABLE_SCHEMA, max_commits=2)
    failing_df = spark.range(8).selectExpr(
        "'b' AS key", "if(id = 7, raise_error('lost'), id) AS value"
    )
    for commit in range(5):
        if commit == 2:
            with pytest.raises((PySparkException, Py4JJavaError)):
                table.append(failing_df, commit)
            assert table.read().count() == 2
        table.append(rows(("a", commit)), commit)
    assert_rows(table.read(), [("a", commit) for commit in range(5)])


def test_compaction_bounds_read_and_write_amplification(spark, rows, monkeypatch):
    live_commits, write_stats = [], []

    def record_write(_, __, commit: Commit):
        live_commits[:] = [
            commit,
            *(older for older in live_commits if older.number < commit.since),
        ]
        write_stats.append((len(live_commits), commit.number - commit.since + 1))

    batch = rows(("a", 1))
    monkeypatch.setattr(Table, "_write", record_write)
    monkeypatch.setattr(Table, "live_commits", lambda _: list(live_commits))
    monkeypatch.setattr(Table, "_scan", lambda *_: batch.withColumn("commit", lit(0)))
    for _ in range(2000):
        Table(spark, "unused", TABLE_SCHEMA).append(batch)
    assert max(dir_count for dir_count, _ in write_stats) <= 32
    assert sum(commits_written for _, commits_written in write_stats) < 8 * 2000


def test_archive_overwrites_only_partitions_in_input(spark, tmp_path):
    def write_archive(*days_and_ids):
        rows = [
            event("page_view", None if day is None else at(days=day), event_id=event_id)
            for day, event_id in days_and_ids
        ]
        archive_events(make_events_df(spark, rows), str(tmp_path))

    write_archive((0, "old"), (1, "replaced"), (None, "untimed"))
    write_archive((1, "new"), (1, "new"))
    expected = [("old", date(2026, 3, 2)), ("new", date(2026, 3, 3)), ("untimed", None)]
    assert_rows(read_archive(spark, str(tmp_path)), expected, "event_id", "event_day")


def test_write_failure_table_extracts_only_valid_payloads_and_is_idempotent(
    spark, tmp_path
):
    payloads = {
        '{"error_payload":"a\\nb"}': "a\nb",
        '{"error_payload":[1]}': "[1]",
        '{"error_payload":"null"}': "null",
    }
    invalid_extras = [
        None,
        "junk",
        '[{"error_payload":"x"}]',
        '{"error_payload":"x"} y',
        '{"a":{"error_payload":"x"}}',
    ]
    payloads |= dict.fromkeys([*invalid_extras, '{"error_payload":null}'])
    events = make_events_df(
        spark, [event("error", None, extras=extras) for extras in payloads]
    )
    write_failure_table(events, str(tmp_path))
    table = write_failure_table(events, str(tmp_path))
    assert_rows(
        table.read(), [(payload,) for payload in payloads.values()], "error_payload"
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
