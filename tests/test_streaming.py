"""Check that streaming jobs match batch results regardless of micro-batch boundaries and recover from interruptions."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from examlake import schemas
from examlake.sources import warehouse
from examlake.sources.streams import read_folder_stream
from examlake.streaming import boards, ingest, sessions
from examlake.streaming.replay import replay
from examlake.streaming.roster import RosterStream
from tests.building import at, event, make_df, make_payload
from tests.comparing import assert_rows, sorted_rows
from tests.failing import fail_on_calls


def run_job(job):
    query = job.start(
        read_folder_stream(job.spark, f"{job.folder}/inbox", job.input_schema)
    )
    query.awaitTermination()
    return query


def process_batch(job, rows):
    """Append a batch (a DataFrame or a list of rows) to the job's input and process all available data."""
    batch = (
        make_df(job.spark, job.input_schema, rows) if isinstance(rows, list) else rows
    )
    batch.write.parquet(f"{job.folder}/inbox", mode="append")
    return run_job(job)


FEED = ("event_feed", "message_id < 700")
EVENTS = ("exam_events", "hash(event_time, session_id) < 0")
UPDATES = ("student_updates", "hash(update_id) < 0")


@pytest.mark.parametrize(("step", "n_archived"), [("stage_load", 2), ("publish", 4)])
def test_fanout_recovers_from_failure_between_sink_writes(
    spark, tmp_path, monkeypatch, step, n_archived
):
    table = f"{warehouse.create_scratch_database(spark)}.events_fact"
    job = ingest.FanoutStream(
        spark, str(tmp_path / "job"), str(tmp_path / "archive"), table
    )
    fail_on_calls(monkeypatch, job.warehouse, step, 2)
    redelivered = [(1, at(), make_payload("e1", 1)), (3, at(), make_payload(None, 3))]
    process_batch(job, [(2, at(), make_payload("e1", 2)), *redelivered])
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        process_batch(
            job, [*redelivered, (4, at(), make_payload("e2", client_ts=None))]
        )
    assert_rows(
        job.read().groupBy("sink").count(), [("archive", n_archived), ("warehouse", 2)]
    )
    run_job(job)
    events = [("e1", at(1)), (None, at(3)), (None, at(3)), ("e2", None)]
    expected = [(sink, *row) for sink in ("archive", "warehouse") for row in events]
    assert_rows(job.read(), expected, "sink", "event_id", "event_time")
    assert (tmp_path / "archive" / "event_day=2026-03-02").is_dir()


def test_fanout_preserves_state_when_retrying_fully_written_batch(
    spark, tmp_path, monkeypatch
):
    table = f"{warehouse.create_scratch_database(spark)}.events_fact"
    job = ingest.FanoutStream(
        spark, str(tmp_path / "job"), str(tmp_path / "archive"), table
    )
    fail_on_calls(monkeypatch, job, "write_batch", 1, after=True)
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        process_batch(
            job, [(1, at(), make_payload("e1")), (2, at(), make_payload(None))]
        )
    run_job(job)
    process_batch(job, [(3, at(), make_payload("e1")), (4, at(), make_payload("e2"))])
    assert_rows(job.read(), [("e1",), (None,), ("e2",)] * 2, "event_id")
    assert job.warehouse.keys.read().isEmpty()


def test_second_stream_appends_only_new_events_to_shared_sinks(spark, tmp_path):
    table = f"{warehouse.create_scratch_database(spark)}.events_fact"
    for name in ("first", "second"):
        job = ingest.FanoutStream(
            spark, str(tmp_path / name), str(tmp_path / "archive"), table
        )
        process_batch(
            job, [(1, at(), make_payload(name)), (2, at(), make_payload("both"))]
        )
    expected = [
        (sink, name)
        for sink in ("archive", "warehouse")
        for name in ("first", "second", "both")
    ]
    assert_rows(job.read(), expected, "sink", "event_id")


def test_replay_delivers_all_rows_in_order_across_batches(
    spark, awkward, tmp_path, monkeypatch
):
    job = ingest.IngestStream(spark, str(tmp_path))
    batches = []
    monkeypatch.setattr(
        job,
        "write_batch",
        lambda batch, _: batches.append(sorted(sorted_rows(batch, "message_id"))),
    )
    replay(awkward.feed, "publish_time", job, deliveries=4)
    assert len(batches) == 4
    assert min(map(len, batches)) > 250
    assert [row for batch in batches for row in batch] == sorted(
        sorted_rows(awkward.feed, "message_id")
    )


def test_dedup_state_is_retained_within_watermark_delay_then_evicted(spark, tmp_path):
    job = ingest.HorizonDedupStream(spark, str(tmp_path))
    old_payload = make_payload("old", -100_000)
    process_batch(
        job,
        [
            (1, at(0), make_payload("e1")),
            (2, at(1), make_payload("e1")),
            (3, at(2), make_payload(None)),
        ],
    )
    process_batch(
        job,
        [
            (4, at(59), make_payload("e1")),
            (5, at(59), make_payload(None)),
            (6, at(59), "broken on purpose"),
        ],
    )
    query = process_batch(job, [(7, at(600), old_payload)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    process_batch(job, [(8, at(601), make_payload("e1"))])
    assert_rows(job.read(), [("e1",), ("e1",), (None,), (None,), ("old",)], "event_id")
    assert_rows(job.dead_letters.read(), [(6,)], "message_id")


def test_event_older_than_watermark_is_not_dropped(spark, tmp_path):
    job = ingest.HorizonDedupStream(spark, str(tmp_path))
    process_batch(job, [(1, at(600), make_payload("newest"))])
    late_messages = [
        (2, at(480), make_payload("lagging")),
        (3, at(481), make_payload("lagging")),
        (4, at(540), make_payload("on the edge")),
    ]
    process_batch(job, [*late_messages, (5, at(541), make_payload("newest"))])
    process_batch(job, [(6, at(500), make_payload("lagging too"))])
    assert_rows(job.read(), [(1,), (2,), (4,), (6,)], "message_id")


def test_replay_does_not_modify_spark_session_config(
    spark, settings, awkward, tmp_path, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "999"})
    job = ingest.IngestStream(spark, str(tmp_path))
    observed = set()
    monkeypatch.setattr(
        job,
        "write_batch",
        lambda *_: observed.add(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    replay(awkward.feed, "message_id", job, deliveries=1)
    assert observed == {"999"}


def test_late_arriving_event_reverts_session_expiry(spark, tmp_path):
    job = sessions.SessionFactsStream(spark, str(tmp_path))
    process_batch(job, [event("page_view", at(0)), event("page_view", at(60))])
    assert_rows(job.read(), [(1,)], "expired")
    process_batch(job, [event("page_view", at(30))])
    assert_rows(job.read(), [(0,)], "expired")


def test_earlier_start_event_moves_session_to_another_hour(spark, tmp_path):
    job = sessions.HourlySessionsStream(spark, str(tmp_path))
    process_batch(job, [event("session_start", at(70))])
    assert_rows(job.read(), [(at(60), 1, 0)])
    process_batch(job, [event("session_start", at(5)), event("session_end", at(130))])
    assert_rows(job.read(), [(at(0), 1, 0), (at(120), 0, 1)])


def test_submission_is_reported_once_when_earlier_start_event_makes_it_late(
    spark, tmp_path
):
    job = sessions.LateSubmissionsStream(spark, str(tmp_path))
    submission = event("test_submit", at(40))
    process_batch(job, [submission, event("session_start", at(10))])
    assert_rows(job.read(), [])
    process_batch(job, [event("session_start", at(9))])
    process_batch(job, [event("session_start", at(8)), submission])
    assert_rows(job.read(), [(at(40),)], "event_time")


def test_late_arriving_submissions_retract_alerts(spark, tmp_path):
    job = boards.StoreAlertsStream(spark, str(tmp_path))
    process_batch(job, [event("error", at(0))] * 3 + [event("test_submit", at(0))] * 12)
    assert_rows(
        job.read(),
        [(at(-10), 0.2), (at(-5), 0.2), (at(0), 0.2)],
        "window_start",
        "error_rate",
    )
    process_batch(job, [event("test_submit", at(5))])
    assert_rows(job.read(), [(at(-10), 0.2)], "window_start", "error_rate")


def test_noop_update_creates_version_when_backdated_update_precedes_it(spark, tmp_path):
    initial_students = make_df(
        spark,
        schemas.STUDENTS,
        [("S1", "Ann", "7A", None, True, date(2026, 1, 1), None)],
    )
    job = RosterStream(spark, str(tmp_path), initial_students)
    process_batch(
        job,
        [
            (1, "S1", "Ann", "7A", None, date(2026, 3, 1), at()),
            (2, None, "Bo", "7A", None, None, at()),
        ],
    )
    assert job.read().count() == 1
    process_batch(job, [(3, "S1", "Ann", "7B", None, date(2026, 2, 1), at())])
    expected = [
        ("7A", date(2026, 1, 1)),
        ("7B", date(2026, 2, 1)),
        ("7A", date(2026, 3, 1)),
    ]
    assert_rows(job.read(), expected, "class_name", "start_date")
    assert_rows(job.rejected_updates.read(), [(2,)], "update_id")


def test_running_job_writes_batches_with_aqe_enabled(spark, tmp_path, monkeypatch):
    job = boards.StoreAlertsStream(spark, str(tmp_path))
    make_df(spark, job.input_schema, [event("error", at(0))] * 3).write.parquet(
        str(tmp_path / "inbox")
    )
    observed = []

    def record_batch(batch, batch_id):
        observed.append(
            (batch.count(), batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        )

    monkeypatch.setattr(job, "write_batch", record_batch)
    query = job.start(
        read_folder_stream(spark, str(tmp_path / "inbox"), job.input_schema, 10**9),
        every="1 second",
    )
    query.processAllAvailable()
    query.stop()
    assert observed == [(3, "true")]
