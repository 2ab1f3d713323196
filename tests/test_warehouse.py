"""Tests for day partitions in the archive and warehouse, the events table, and its persistent views."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from examlake.operators.sessions import session_facts
from examlake.operators.views import VIEWS, publish_views
from examlake.plans.event_store import create_scratch_store
from examlake.plans.extracts import archive_events
from examlake.plans.restore import reconcile_days, restore_warehouse
from examlake.schemas import EVENTS
from examlake.sources import days, warehouse
from examlake.sources.archive import open_archive
from examlake.sources.files import Folder
from examlake.sources.streams import read_folder_stream, read_lines_stream
from examlake.sources.warehouse import EventsTable, create_scratch_database
from examlake.streaming.ingest import FanoutStream, LinesStream
from tests.building import at, event, make_events_df, make_messages_df, make_payload
from tests.comparing import assert_rows, assert_tables_equal
from tests.failing import Interrupted, fail_on_calls
from tests.measuring import measured


def make_events_on_days(spark, *days_and_ids):
    rows = [
        event("page_view", None if day is None else at(days=day), event_id=event_id)
        for day, event_id in days_and_ids
    ]
    return make_events_df(spark, rows)


def assert_event_ids(events, *ids):
    assert_rows(events, [(event_id,) for event_id in ids], "event_id")


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")


@pytest.fixture
def table(spark):
    return EventsTable(spark, f"{create_scratch_database(spark)}.events_fact")


def test_archive_compaction_preserves_backfilled_and_loaded_events(spark, tmp_path):
    archive = open_archive(spark, str(tmp_path))
    archive.replace_days(make_events_on_days(spark, (0, "a"), (1, "b"), (None, "c")))
    archive.add_load(make_events_on_days(spark, (1, None), (None, "d")), "it's a/load*")
    locations_before = archive.locations()
    archive.compact()
    archive.add_load(make_events_on_days(spark, (1, None), (None, "d")), "it's a/load*")
    assert [len(sizes) for sizes in archive.file_sizes().values()] == [1, 1, 1]
    assert [
        day
        for day, location in archive.locations().items()
        if location == locations_before[day]
    ] == ["2026-03-02"]
    assert len(archive.superseded()) == 2
    archive.add_load(make_events_on_days(spark, (1, "e")), "later")
    assert_event_ids(archive.read(), *"abcde", None)


def test_large_partition_is_compacted_into_multiple_files(
    spark, awkward, tmp_path, monkeypatch
):
    archive = open_archive(spark, str(tmp_path))
    events = awkward.events.filter("event_time IS NOT NULL")
    for load_id in range(6):
        archive.add_load(events, str(load_id))
    day, sizes = max(archive.file_sizes().items(), key=lambda item: sum(item[1]))
    monkeypatch.setattr(days, "TARGET_FILE_BYTES", sum(sizes) // 3)
    monkeypatch.setattr(days, "LEAST_FILE_BYTES", sum(sizes) // 4)
    archive.compact()
    assert len(archive.file_sizes()[day]) <= 3
    assert archive.read().count() == 6 * events.count()


@pytest.mark.parametrize(
    ("step", "number"), [("mark", 3), ("move", 2), ("move", 4), ("move", 5)]
)
def test_interrupted_compaction_resumes_without_losing_or_duplicating_rows(
    spark, table, monkeypatch, step, number
):
    for load_id in "ab":
        table.add_load(
            make_events_on_days(spark, (0, load_id), (None, load_id.upper())), load_id
        )
    fail_on_calls(monkeypatch, Folder, step, number)
    with pytest.raises(Interrupted):
        table.compact()
    for _ in range(2):
        assert_event_ids(table.read(), *"abAB")
        assert_event_ids(spark.table(table.name), *"abAB")
        table.compact()
    assert len(spark.table(table.name).inputFiles()) == 2


def test_day_filter_prunes_partitions(spark, table):
    table.add_load(make_events_on_days(spark, (0, "a"), (1, "b")), "load")
    for events in (table.read(), spark.table(table.name)):
        filtered_events = events.filter("event_day = '2026-03-03'")
        assert (
            "PartitionFilters: [isnotnull(event_day"
            in filtered_events._jdf.queryExecution().executedPlan().toString()
        )
        assert_event_ids(filtered_events, "b")


def test_table_dropped_from_catalog_is_recovered_with_events_and_keys(spark, table):
    table.add_load(make_events_on_days(spark, (0, "a"), (None, "b")), "load")
    # This insert indexes the first load's keys and defers indexing its own to the next job.
    table.insert_new(make_events_on_days(spark, (1, "c")), ["event_time"])
    assert table.keys.read().count() == 2
    for table_name in (table.name, table.keys.name):
        spark.sql(f"DROP TABLE {table_name}")
    EventsTable(spark, table.name).insert_new(
        make_events_on_days(spark, (5, "a"), (5, "c"), (5, "d")), ["event_time"]
    )
    assert_event_ids(spark.table(table.name), *"abcd")


def test_similar_composite_keys_do_not_collide(spark, table):
    ids = [("a", None), ("a", ""), ("a:", None), ("a:b", "c"), ("a", "b:c"), ("", None)]
    rows = [
        event("error", None, event_id=event_id, student_id=student_id)
        for event_id, student_id in ids
    ]
    table.add_load(make_events_df(spark, rows[::2]), "load")
    assert_tables_equal(
        table.unknown(make_events_df(spark, rows)), make_events_df(spark, rows[1::2])
    )


@pytest.mark.parametrize(
    ("failing_move", "kept_minute"),
    [(1, 2), (2, 1)],
    ids=["stopped while indexing", "stopped after writing"],
)
def test_events_are_deduplicated_across_ingestion_paths(
    spark, tmp_path, monkeypatch, failing_move, kept_minute
):
    store = create_scratch_store(spark, make_events_on_days(spark, (0, "stored")))
    write_lines(
        tmp_path / "batch" / "1",
        make_payload("stored"),
        make_payload("batch"),
        make_payload(None),
        "broken on purpose",
    )
    store.load_files(str(tmp_path / "batch"))

    fanout = FanoutStream(
        spark, str(tmp_path / "fanout"), str(tmp_path / "archive"), store.table
    )
    make_messages_df(
        spark, [make_payload("batch", 5000), make_payload("bus")]
    ).write.parquet(str(tmp_path / "bus"))
    fanout.start(
        read_folder_stream(spark, str(tmp_path / "bus"), fanout.input_schema)
    ).awaitTermination()

    job = LinesStream(spark, str(tmp_path / "job"), store.table)

    def run_lines_stream():
        job.start(read_lines_stream(spark, str(tmp_path / "lines"))).awaitTermination()

    write_lines(
        tmp_path / "lines" / "1",
        make_payload("bus"),
        make_payload("lines", 1),
        make_payload("lines", 0),
        make_payload(None),
        "{",
    )
    fail_on_calls(monkeypatch, Folder, "move", failing_move)
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        run_lines_stream()
    write_lines(
        tmp_path / "batch" / "2", make_payload("lines", 2), make_payload("last")
    )
    store.load_files(str(tmp_path / "batch"))
    write_lines(
        tmp_path / "lines" / "2", make_payload("lines", 3), make_payload("last")
    )
    run_lines_stream()
    run_lines_stream()
    assert_event_ids(
        spark.table(store.table), "stored", "batch", "bus", "lines", "last", None, None
    )
    assert_rows(
        store.events.read().filter("event_id = 'lines'"),
        [(at(kept_minute),)],
        "event_time",
    )
    assert_rows(
        store.rejected_lines.read().union(job.rejected_lines.read()),
        [("broken on purpose",), ("{",)],
        "raw",
    )


def test_new_session_reads_persistent_views_with_all_columns(spark, awkward, table):
    publish_views(spark, table.name)
    published_names = publish_views(spark, table.name)
    table.add_load(awkward.events, "load")
    for name, view in VIEWS.items():
        assert_tables_equal(
            spark.newSession().table(published_names[name]), view(awkward.events)
        )


def test_interrupted_restore_repairs_only_mismatched_partitions(
    spark, tmp_path, monkeypatch
):
    archived_events = make_events_on_days(
        spark, (0, "same"), (1, "right"), (3, "missing"), (None, None)
    )
    store = create_scratch_store(
        spark,
        make_events_on_days(
            spark, (0, "same"), (1, "wrong"), (2, "surplus"), (None, None), (None, None)
        ),
    )
    store.refresh_sessions()
    open_archive(spark, str(tmp_path)).replace_days(archived_events)
    fail_on_calls(monkeypatch, Folder, "move", 5)
    with pytest.raises(Interrupted):
        restore_warehouse(spark, str(tmp_path), store.table)
    assert (
        restore_warehouse(spark, str(tmp_path), store.table)
        .filter("restored")
        .isEmpty()
    )
    assert_tables_equal(spark.table(store.table).select(*EVENTS), archived_events)
    assert store.events.locations()["2026-03-02"].endswith("version=0")

    store.merge_feed(
        make_messages_df(spark, [make_payload("surplus"), make_payload("missing")])
    )
    store.refresh_sessions()
    assert_event_ids(store.events.read(), "same", "right", "missing", "surplus", None)
    assert_tables_equal(
        store.read_sessions().drop("outcome"), session_facts(store.events.read())
    )


def test_import_archive_and_restore_shuffle_few_full_rows(spark, tmp_path):
    wide_column_expr = "array_join(transform(sequence(1, 16), n -> sha2(string(id % 4950 * 16 + n), 256)), '') AS answer"
    rows = spark.range(5000, numPartitions=1).selectExpr(
        "string(id % 4950) AS event_id", wide_column_expr
    )
    events = make_events_df(spark, []).unionByName(rows, allowMissingColumns=True)
    with measured(spark) as stages:
        store = create_scratch_store(spark, events)
        archive_events(events, str(tmp_path))
        report = restore_warehouse(spark, str(tmp_path), store.table)
        assert_rows(
            report, [(0, 50, 4950)], "missing_rows", "surplus_rows", "rows_after"
        )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 5000 * 1024 / 2


def test_reconciliation_distinguishes_column_boundaries_and_nulls(spark):
    def make_undated_events(*ids):
        rows = [
            event("error", None, event_id="e", test_id=test_id, student_id=student_id)
            for test_id, student_id in ids
        ]
        return make_events_df(spark, rows).selectExpr("*", "date(NULL) AS event_day")

    report = reconcile_days(
        make_undated_events(("a", None), ("ab", "c"), ("", None)),
        make_undated_events((None, "a"), ("a", "bc"), (None, None)),
    )
    assert_rows(report, [(3, 3)], "missing_rows", "surplus_rows")


def test_repartitioned_events_are_written_to_one_file_per_day(spark):
    events = make_events_on_days(
        spark, *((i % 2, str(i)) for i in range(40))
    ).repartition(5, "event_id")
    assert len(create_scratch_store(spark, events).events.read().inputFiles()) == 2


def test_lines_stream_deduplicates_without_state_store(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse, "LOADS_PER_INDEXING", 2)
    job = LinesStream(spark, str(tmp_path / "job"), table.name)
    indexed_key_counts = []
    for i, event_ids in enumerate(["a", "ab", "abc"]):
        write_lines(
            tmp_path / "lines" / str(i),
            *(make_payload(event_id, i) for event_id in [*event_ids, None]),
        )
        write_lines(tmp_path / "lines" / f"{i}!", make_payload(event_ids[-1], 9))
        query = job.start(read_lines_stream(spark, str(tmp_path / "lines")))
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        indexed_key_counts.append(table.keys.read().filter("key NOT LIKE '#%'").count())
    assert indexed_key_counts == [0, 0, 2]
    expected = [
        (event_id, at(i))
        for i, new_id in enumerate("abc")
        for event_id in (new_id, None)
    ]
    assert_rows(table.read(), expected, "event_id", "event_time")
