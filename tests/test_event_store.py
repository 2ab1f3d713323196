"""Tests that feed and roster merges are idempotent, including when retried after an interruption."""

import random
from datetime import date, timedelta

import pytest

from examlake import schemas
from examlake.operators.dedup import dedup_events
from examlake.operators.enrich import enrich_students
from examlake.operators.sessions import session_facts
from examlake.plans import event_store
from examlake.plans.dashboards import Dashboards
from examlake.plans.event_store import EventStore
from examlake.plans.roster import Roster
from examlake.reports.quality import students_history_audit
from examlake.sources.buckets import BucketedTable
from examlake.sources.days import DayPartitionedTable
from examlake.sources.files import Folder
from examlake.sources.tables import Table
from examlake.sources.warehouse import create_scratch_database
from tests.building import (
    at,
    event,
    make_events_df,
    make_df,
    make_messages_df,
    make_payload,
)
from tests.comparing import assert_rows, assert_tables_equal, sorted_rows
from tests.failing import Interrupted, fail_on_calls

STORED_EVENTS = [
    event("session_start", at(0), event_id="e1"),
    event("session_start", at(0), event_id="e1"),
    event("session_end", at(50), event_id="e2", student_id=None),
    event("page_view", at(0), event_id=None, session_id="untouched"),
]
FEED_PAYLOADS = [
    make_payload("e1", 999),
    make_payload("e2", 999, student_id=None),
    make_payload("e3", 25),
    make_payload("e3", 26),
    make_payload(None, 1, session_id=None),
    make_payload(None, 1, session_id=None),
    "a line that is broken on purpose",
    make_payload("e3", client_ts="yesterday"),
    make_payload("e4", client_ts="yesterday"),
    make_payload("e4", client_ts="today"),
    make_payload(None, client_ts="yesterday"),
]
EXPECTED_MERGED_ROWS = [
    ("e1", at(0)),
    ("e1", at(0)),
    ("e2", at(50)),
    (None, at(0)),
    ("e3", at(25)),
    (None, at(1)),
    (None, at(1)),
]


@pytest.fixture
def store(spark, tmp_path):
    store = EventStore(
        spark, str(tmp_path / "store"), f"{create_scratch_database(spark)}.events_fact"
    )
    store.import_events(make_events_df(spark, STORED_EVENTS))
    return store


def test_overlapping_feeds_insert_each_event_and_dead_letter_once(spark, store):
    for payloads in (FEED_PAYLOADS[:7], FEED_PAYLOADS, FEED_PAYLOADS):
        store.merge_feed(make_messages_df(spark, payloads))
    assert_rows(store.events.read(), EXPECTED_MERGED_ROWS, "event_id", "event_time")
    assert_rows(
        store.dead_letters.read(), [(payload,) for payload in FEED_PAYLOADS[6:]], "raw"
    )


def test_import_into_non_empty_store_raises(spark, store):
    with pytest.raises(ValueError, match="already holds"):
        store.import_events(make_events_df(spark, STORED_EVENTS))


@pytest.mark.parametrize(
    "last_step",
    [
        *(
            (table_cls, "append", call_number)
            for table_cls in (Table, BucketedTable)
            for call_number in (1, 2)
        ),
        (Folder, "move", 1),
    ],
)
def test_upsert_retried_after_interruption_matches_full_rebuild(
    spark, store, monkeypatch, last_step
):
    store.refresh_sessions()
    fail_on_calls(monkeypatch, *last_step, after=True)

    def upsert():
        store.merge_feed(make_messages_df(spark, FEED_PAYLOADS))
        store.refresh_sessions()

    with pytest.raises(Interrupted):
        upsert()
    upsert()
    assert_rows(store.events.read(), EXPECTED_MERGED_ROWS, "event_id", "event_time")
    assert_tables_equal(
        store.read_sessions().drop("outcome"), session_facts(store.events.read())
    )
    expected = [
        ("A", 0, "updated"),
        ("untouched", 0, "unchanged"),
        (None, 0, "inserted"),
    ]
    assert_rows(store.read_sessions(), expected, "session_id", "expired", "outcome")


def test_incremental_refresh_updates_existing_sessions_and_reads_only_affected_partitions(
    spark, store, monkeypatch
):
    store.merge_feed(
        make_messages_df(
            spark,
            [
                make_payload("n1", session_id="new"),
                make_payload("n2", session_id="idle"),
            ],
        )
    )
    store.refresh_sessions()
    store.merge_feed(
        make_messages_df(
            spark, [make_payload("n3", 3 * 24 * 60, session_id="new")], first_id=2
        )
    )
    days_read = []
    original_read = DayPartitionedTable.read
    monkeypatch.setattr(
        DayPartitionedTable,
        "read",
        lambda table, days=None: days_read.append(days) or original_read(table, days),
    )
    store.refresh_sessions()
    assert days_read == [{"2026-03-05"}]
    changed_df = store.read_sessions().filter("outcome <> 'unchanged'")
    assert_rows(
        changed_df,
        [("new", at(0), "updated")],
        "session_id",
        "session_start",
        "outcome",
    )
    assert_tables_equal(
        store.read_sessions().drop("outcome"), session_facts(store.events.read())
    )


def test_session_tasks_scale_with_event_count_without_changing_spark_conf(
    spark, monkeypatch
):
    monkeypatch.setattr(event_store, "EVENTS_PER_TASK", 50)
    events_df = make_events_df(
        spark, [event("page_view", at(i), session_id=str(i)) for i in range(500)]
    )
    store = event_store.create_scratch_store(spark, events_df)
    original_conf = spark.conf.getAll
    store.refresh_sessions()
    assert len(store.session_parts.read().inputFiles()) == 10
    assert spark.conf.getAll == original_conf
    assert_tables_equal(store.read_sessions().drop("outcome"), session_facts(events_df))


def test_replay_recovers_each_event_once_and_retains_unrecovered_dead_letters(
    spark, store
):
    store.merge_feed(make_messages_df(spark, FEED_PAYLOADS))
    store.refresh_sessions()
    store.replay_dead_letters()
    store.replay_dead_letters()
    store.refresh_sessions()
    assert_rows(
        store.events.read(),
        [*EXPECTED_MERGED_ROWS, ("e4", at(seconds=8))],
        "event_id",
        "event_time",
    )
    assert_rows(
        store.recovered_events(), [(8, "bad_client_ts")], "message_id", "reason"
    )
    assert_rows(
        store.unrecovered_dead_letters(), [(6,), (7,), (9,), (10,)], "message_id"
    )
    assert_tables_equal(
        store.read_sessions().drop("outcome"), session_facts(store.events.read())
    )


def test_dashboard_refresh_is_idempotent(spark, store, tmp_path):
    dashboards = Dashboards(spark, str(tmp_path / "dashboards"))
    wrong_answer = make_payload(
        None, event_type="answer_submit", question_id="Q1", is_correct_answer=False
    )
    for _ in range(2):
        dashboards.refresh(
            store, make_messages_df(spark, [*FEED_PAYLOADS, wrong_answer])
        )
    expected = [("session_starts_by_hour", "10"), ("session_completions_by_hour", "10")]
    expected.append(("wrong_answers_by_question", "Q1"))
    assert_rows(dashboards.read(), [(*key, 1) for key in expected])
    summary_df = spark.newSession().table(
        store.table.replace("events_fact", "test_summary")
    )
    assert_rows(summary_df, [("T1", 1)], "test_id", "wrong_answers")


def test_deduplication_is_idempotent_and_ignores_row_order(awkward):
    deduped_df = dedup_events(awkward.events)
    assert_tables_equal(dedup_events(deduped_df), deduped_df)
    assert_tables_equal(
        dedup_events(
            awkward.events.repartition(7, "answer").sortWithinPartitions("attempt_no")
        ),
        deduped_df,
    )


def test_deduplication_by_event_id_only(spark):
    events_df = make_events_df(
        spark,
        [event("page_view", at(n), event_id="e", student_id=f"S{n}") for n in (2, 1)],
    )
    assert dedup_events(events_df).count() == 2
    assert_rows(dedup_events(events_df, ["event_id"]), [("S1",)], "student_id")


def test_roster_merge_passes_audit_and_is_idempotent(spark, awkward, tmp_path):
    roster = Roster(spark, str(tmp_path))
    roster.merge(awkward.students, awkward.student_updates)
    merged_rows = sorted_rows(roster.students.read())
    roster.merge(roster.students.read(), awkward.student_updates)
    assert_rows(roster.students.read(), merged_rows)
    assert_rows(students_history_audit(roster.students.read()), [])
    invalid_df = awkward.student_updates.filter(
        "student_id IS NULL OR effective_date IS NULL"
    )
    assert_tables_equal(roster.rejected_updates.read(), invalid_df)


def test_enrichment_falls_back_to_older_version_after_newer_one_expires(spark):
    versions = [("outer", 1, 9), ("inner", 3, 5), ("empty", 6, 6), ("last", 10, None)]
    rows = [
        (
            "S1",
            None,
            name,
            None,
            False,
            date(2026, 3, start),
            end and date(2026, 3, end),
        )
        for name, start, end in versions
    ]
    events_df = make_events_df(
        spark,
        [
            event("page_view", at(days=day - 2), attempt_no=day)
            for day in (2, 3, 5, 6, 9, 10)
        ],
    )
    expected = [
        (2, "outer"),
        (3, "inner"),
        (5, "outer"),
        (6, "outer"),
        (9, None),
        (10, "last"),
    ]
    assert_rows(
        enrich_students(events_df, make_df(spark, schemas.STUDENTS, rows)),
        expected,
        "attempt_no",
        "class_name",
    )


def test_enrichment_selects_latest_valid_version_in_long_overlapping_histories(spark):
    rng = random.Random(8)
    days = range(-21_500, -19_500)
    versions = []
    for student_id, count, durations in [
        ("S1", 500, [-1, 1, 1, 2, 3, 17, 300]),
        ("S2", 200, [None, 1, 5]),
        ("S3", 3, [90]),
    ]:
        for day in rng.sample(days, count):
            start = at(days=day).date()
            duration = rng.choice(durations)
            versions.append(
                (
                    student_id,
                    None,
                    None,
                    None,
                    False,
                    start,
                    duration and start + timedelta(duration),
                )
            )
    rows = [
        event("page_view", at(days=day), student_id=student_id)
        for student_id in ("S1", "S2", "S3")
        for day in days
    ]

    def get_latest_version_start(student_id, day):
        starts = [
            row[5]
            for row in versions
            if row[0] == student_id and row[5] <= day < (row[6] or date.max)
        ]
        return max(starts, default=None)

    event_keys = [(row["student_id"], row["event_time"]) for row in rows]
    expected = [
        (student_id, ts, get_latest_version_start(student_id, ts.date()))
        for student_id, ts in event_keys
    ]
    enriched_df = enrich_students(
        make_events_df(spark, rows), make_df(spark, schemas.STUDENTS, versions)
    )
    assert_rows(enriched_df, expected, "student_id", "event_time", "version_start")
