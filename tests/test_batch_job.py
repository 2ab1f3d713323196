"""Tests for the batch job and views, using a small feed with hand-computed expected results."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from examlake.operators import kpis, lateness, sessions, views
from examlake.plans.batch_facts import FactFolders, build_events_fact, build_facts
from examlake.plans.extracts import archive_events
from examlake.plans.warehouse_load import load_facts
from examlake.sources.archive import read_archive
from examlake.sources.json_lines import (
    read_events_fact,
    read_sessions_fact,
    write_event_lines,
    write_events_fact,
)
from examlake.sources.warehouse import create_scratch_database
from tests.building import START, event, make_events_df, make_messages_df, make_payload
from tests.comparing import assert_rows, assert_tables_equal


def make_event_line(
    event_id, event_type, test_id, student_id, session_id, client_ts, **fields
):
    ids = {
        "event_id": event_id,
        "test_id": test_id,
        "student_id": student_id,
        "session_id": session_id,
    }
    return json.dumps(
        {
            **ids,
            "event_type": event_type,
            "client_ts": client_ts and f"2025-09-{client_ts}",
            **fields,
        }
    )


def time(day_and_time):
    return datetime.fromisoformat(f"2025-09-{day_and_time}").replace(tzinfo=UTC)


WRONG_ANSWER = {
    "question_id": "Q1",
    "answer": "B",
    "is_correct_answer": False,
    "attempt_no": 1,
}
CORRECT_ANSWER = {"question_id": "Q1", "answer": "C", "is_correct_answer": 1}

# Session A has a gap of exactly 30 minutes, B has a longer gap across midnight, and C has no timestamped events.
# The last four lines are intentionally invalid.
EVENT_LINES = [
    make_event_line("e01", "session_start", "T1", "S1", "A", "01T10:00:00"),
    make_event_line(
        "e02",
        "page_view",
        "T1",
        "S1",
        "A",
        "01T10:01:00.900Z",
        question_id="Q1",
        device={"os": "x"},
    ),
    make_event_line(
        "e03", "answer_submit", "T1", "S1", "A", "01T10:02:00", **WRONG_ANSWER
    ),
    make_event_line(
        "e03", "answer_submit", "T1", "S1", "A", "01T10:02:00", **WRONG_ANSWER
    ),
    make_event_line(
        "e04",
        "answer_resubmit",
        "T1",
        "S1",
        "A",
        "01T10:03:00",
        **CORRECT_ANSWER,
        attempt_no=2,
    ),
    make_event_line("e05", "test_submit", "T1", "S1", "A", "01T10:33:00"),
    make_event_line("e06", "test_submit", "T1", "S1", "A", "01T10:46:00"),
    make_event_line("e07", "session_end", "T1", "S1", "A", "01T10:47:00"),
    make_event_line("e08", "session_start", "T1", "S2", "B", "01T23:50:00.900"),
    make_event_line(
        "e03",
        "answer_submit",
        "T1",
        "S2",
        "B",
        "02T00:20:01",
        **CORRECT_ANSWER,
        attempt_no=1,
    ),
    make_event_line(
        "e09",
        "store_error",
        "T1",
        "S2",
        "B",
        "02T00:21:00.100",
        question_id="Q2",
        error_payload="db_store_failed",
    ),
    make_event_line("e10", "page_view", "T2", "S3", "C", None, question_id="Q1"),
    make_event_line(
        "e11", "question_submit", "T2", "S4", None, "01T12:00:00", question_id=""
    ),
    make_event_line(
        "e12", "page_view", "T1", "S5", None, "01T12:05:00", question_id="Q2"
    ),
    '{"event_id":"e13","event_type":',
    "[1, 2]",
    '{"event_id":"e14","student_id":"S1"}',
    '{"event_id":"e15","student_id":"S1","client_ts":"10:00:00"}',
]


def write_lines(path: Path, lines: list[str]) -> str:
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_json_records(directory: str) -> list[dict]:
    return [
        json.loads(line)
        for file in Path(directory).glob("part-*")
        for line in file.read_text("utf-8").splitlines()
    ]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("batch")
    return build_facts(
        spark,
        write_lines(root / "feed.jsonl", EVENT_LINES),
        str(root / "out"),
        now=START,
    )


@pytest.fixture(scope="module")
def events(spark, folders):
    return read_events_fact(spark, folders.events)


def test_events_are_written_with_explicit_nulls_and_unknown_keys_at_top_level(folders):
    records = read_json_records(folders.events)
    assert len(records) == 13
    assert next(row for row in records if row["event_id"] == "e02") == {
        **json.loads(EVENT_LINES[1].replace('"client_ts"', '"event_time"')),
        **dict.fromkeys(["answer", "is_correct_answer", "attempt_no"]),
        "event_time": "2025-09-01 10:01:00.900000",
        "process_ts": "2026-03-02 10:00:00",
    }


def test_rejected_lines_are_written_with_reason(folders):
    reasons = ["malformed_json", "malformed_json", "missing_client_ts", "bad_client_ts"]
    assert {
        row["raw"]: row["reason"] for row in read_json_records(folders.rejected)
    } == dict(zip(EVENT_LINES[-4:], reasons))


def test_session_facts(spark, folders):
    session_date = date(2025, 9, 1)
    expected = [
        (
            "A",
            "T1",
            "S1",
            time("01T10:00"),
            time("01T10:47"),
            2820,
            1,
            1,
            0,
            session_date,
        ),
        (
            "B",
            "T1",
            "S2",
            time("01T23:50:00.9"),
            time("02T00:21:00.1"),
            1859,
            2,
            1,
            1,
            session_date,
        ),
        (
            None,
            "T2",
            "S4",
            time("01T12:00"),
            time("01T12:05"),
            300,
            1,
            1,
            0,
            session_date,
        ),
    ]
    assert_rows(read_sessions_fact(spark, folders.sessions), expected)
    start_times = {
        row["session_id"]: row["session_start"]
        for row in read_json_records(folders.sessions)
    }
    assert start_times == {
        "A": "2025-09-01T10:00:00",
        "B": "2025-09-01T23:50:00.900000",
        None: "2025-09-01T12:00:00",
    }


def test_views_can_be_queried_by_name(spark, events):
    views.register_views(events)
    assert_rows(
        spark.sql("SELECT * FROM session_summary"),
        [
            (
                "A",
                "T1",
                "S1",
                time("01T10:00"),
                time("01T10:47"),
                time("01T10:47"),
                1,
                2,
                1,
                0,
                2,
                0,
                1,
            ),
            (
                "B",
                "T1",
                "S2",
                time("01T23:50:00.9"),
                None,
                time("02T00:21:00.1"),
                0,
                1,
                0,
                1,
                0,
                1,
                0,
            ),
            ("C", "T2", "S3", None, None, None, 1, 0, 0, 0, 0, 0, 0),
            (None, "T1", "S4", None, None, time("01T12:05"), 1, 0, 0, 0, 0, 0, 0),
        ],
    )
    assert_rows(
        spark.table("completed_sessions"),
        [("A", -2820, 2820)],
        "session_id",
        "duration",
        "duration_seconds",
    )
    assert_rows(
        spark.sql("SELECT * FROM question_summary"),
        [
            (
                "T1",
                "Q1",
                1,
                3,
                1,
                1,
                1,
                1 / 3,
                time("01T10:01:00.9"),
                time("02T00:20:01"),
            ),
            ("T1", "Q2", 1, 0, 0, 0, 0, 0.0, time("01T12:05"), time("02T00:21:00.1")),
            ("T2", "Q1", 1, 0, 0, 0, 0, 0.0, None, None),
            ("T2", "", 0, 0, 0, 0, 0, 0.0, time("01T12:00"), time("01T12:00")),
        ],
    )
    assert_rows(
        spark.sql("SELECT test_id, students, sessions FROM test_summary"),
        [("T1", 3, 2), ("T2", 2, 1)],
    )


def test_hourly_kpis_by_hour_of_day_and_by_calendar_hour(events):
    assert_rows(kpis.session_starts_by_hour(events), [(10, 1), (23, 1)])
    assert_rows(
        kpis.session_completions_by_hour(events, calendar=True), [(time("01T10:00"), 1)]
    )


def test_flags_late_submissions(events):
    late_df = lateness.flag_late_submissions(events).filter("is_late_submission_flag")
    expected = [
        ("S1", "e05", 180, True),
        ("S1", "e06", 960, False),
        ("S2", "e03", 0, True),
    ]
    assert_rows(
        late_df,
        expected,
        "student_id",
        "event_id",
        "late_by_seconds",
        "within_bug_window",
    )


def test_fallback_key_separates_events_without_session_id(events):
    expected = [
        ("A", False),
        ("B", False),
        ("test:T2_student:S4", True),
        ("test:T1_student:S5", True),
    ]
    assert_rows(
        sessions.session_facts_with_fallback(events),
        expected,
        "session_key",
        "used_fallback",
    )


def test_load_is_idempotent(spark, folders, events):
    database = create_scratch_database(spark)
    tables = f"{database}.events_fact", f"{database}.sessions_fact"
    load_facts(spark, folders, *tables)
    load_facts(
        spark, FactFolders.under(f"file:{Path(folders.events).parent}/"), *tables
    )
    assert_tables_equal(spark.table(tables[0]).select(events.columns), events)
    assert_tables_equal(
        spark.table(tables[1]), read_sessions_fact(spark, folders.sessions)
    )


def test_incremental_loads_from_same_output_dir_retain_both_days(spark, tmp_path):
    database = create_scratch_database(spark)
    daily_feeds = [
        [
            make_payload(f"day {day}", day * 1440),
            make_payload(None, day * 1440),
            make_payload("on both days"),
        ]
        for day in (0, 1)
    ]
    paths = [
        write_lines(tmp_path / f"{day}.jsonl", lines)
        for day, lines in enumerate(daily_feeds)
    ]
    for path in (*paths, paths[0]):
        load_facts(
            spark,
            build_facts(spark, path, str(tmp_path / "out")),
            f"{database}.events",
            f"{database}.sessions",
        )
    expected = [("day 0",), ("day 1",), (None,), (None,), ("on both days",)]
    assert_rows(spark.table(f"{database}.events"), expected, "event_id")
    assert spark.table(f"{database}.sessions").count() == 2


def test_views_do_not_shadow_default_tables(spark, folders, events):
    views.register_views(events)
    load_facts(spark, folders)
    assert spark.table("default.events_fact").count() == 13


def test_rerun_overwrites_output_and_leaves_no_empty_session_files(spark, tmp_path):
    build_facts(
        spark, write_lines(tmp_path / "first.jsonl", EVENT_LINES), str(tmp_path / "out")
    )
    folders = build_facts(
        spark,
        write_lines(tmp_path / "second.jsonl", [EVENT_LINES[11]]),
        str(tmp_path / "out"),
    )
    assert [
        (row["event_id"], row["event_time"])
        for row in read_json_records(folders.events)
    ] == [("e10", None)]
    assert read_json_records(folders.rejected) == []
    assert list(Path(folders.sessions).rglob("part-*")) == []


def test_deduplication_keeps_first_line_across_files_and_splits(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    (tmp_path / "feed").mkdir()
    lines = [make_payload(f"e{i % 7}", -i, attempt_no=i) for i in range(300)] + [
        make_payload(None)
    ] * 2
    write_lines(tmp_path / "feed" / "b.jsonl", lines[100:])
    write_lines(tmp_path / "feed" / "a.jsonl", lines[:100])
    folders = build_events_fact(spark, str(tmp_path / "feed"), str(tmp_path / "out"))
    expected = [(f"e{i}", i) for i in range(7)] + [(None, None)] * 2
    assert_rows(
        read_events_fact(spark, folders.events), expected, "event_id", "attempt_no"
    )


def test_round_trip_preserves_edge_case_extras(spark, tmp_path):
    extras = [
        '{"event_time":1,"_event_time":"2","x":{"process_ts":3}}',
        '{"\\u0070rocess_ts":null}',
    ]
    extras += [' {\n"a": {}} ', "{}"]
    events_df = make_events_df(
        spark,
        [
            event("error", START, attempt_no=n, extras=text)
            for n, text in enumerate(extras)
        ],
    )
    write_events_fact(events_df, str(tmp_path / "fact"))
    actual = (
        read_events_fact(spark, str(tmp_path / "fact")).orderBy("attempt_no").toArrow()
    )
    assert [json.loads(text or "{}") for text in actual["extras"].to_pylist()] == [
        json.loads(text) for text in extras
    ]
    assert_tables_equal(actual.drop_columns("extras"), events_df.drop("extras"))


def test_corrupt_extras_are_preserved_without_overwriting_columns(spark, tmp_path):
    # These extras are intentionally corrupt.
    extras = [
        '{"student_id":"other"}',
        '{"attempt_no":"two","extras":1.10,"_extras":null}',
        '{"device":{"os":"x"}',
    ]
    extras += [
        "[1,2]",
        '{"a":1',
        '{"a":1}{"b":2}',
        "",
        "{}",
        "null",
        'two\nlines "}',
        None,
    ]
    events_df = make_events_df(
        spark,
        [
            event("error", START, attempt_no=n, extras=text)
            for n, text in enumerate(extras)
        ],
    )
    write_events_fact(events_df, str(tmp_path / "fact"))
    assert len(read_json_records(str(tmp_path / "fact"))) == len(extras)
    assert_tables_equal(read_events_fact(spark, str(tmp_path / "fact")), events_df)


def test_export_writes_one_line_per_message(spark, tmp_path):
    write_event_lines(
        make_messages_df(spark, ['{"event_id":"e",\r\n"client_ts":null}']),
        str(tmp_path / "feed"),
    )
    folders = build_events_fact(spark, str(tmp_path / "feed"), str(tmp_path / "out"))
    assert [row["event_id"] for row in read_json_records(folders.events)] == ["e"]


def test_extreme_input_does_not_fail_job_or_downstream_loads(spark, tmp_path):
    # These synthetic lines represent the most extreme input a client could send.
    valid_lines = [
        make_payload("earliest", client_ts="0001-01-01T00:00+18:00"),
        make_payload("latest", client_ts="9999-12-31T23:59:59.999999-18:00"),
        make_payload("far future", client_ts="9999-12-31T23:59-18:00", session_id="B"),
        make_payload("calendar gap", client_ts="1582-10-10", session_id="C"),
        make_payload("odd text", answer="\x00 \ud83d", note="x" * 3_000_000),
        make_payload("odd number")[:-1] + ',"size":1e999999999}',
        make_payload("nested")[:-1] + ',"tree":' + "[" * 500 + "]" * 500 + "}",
    ]
    invalid_lines = [b"\xff\xfe\x00{", b"[" * 100_000, b'{"a":' * 100_000]
    (tmp_path / "feed").write_bytes(
        b"\n".join([*(line.encode() for line in valid_lines), *invalid_lines])
    )
    folders = build_facts(spark, str(tmp_path / "feed"), str(tmp_path / "out"))
    database = create_scratch_database(spark)
    load_facts(spark, folders, f"{database}.events", f"{database}.sessions")
    archive_events(spark.table(f"{database}.events"), str(tmp_path / "archive"))
    assert spark.read.text(folders.rejected).count() == len(invalid_lines)
    assert spark.table(f"{database}.sessions").dropna().count() == 3
    assert read_archive(spark, str(tmp_path / "archive")).dropna(
        subset="event_day"
    ).count() == len(valid_lines)
