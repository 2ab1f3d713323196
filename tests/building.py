"""Builders for small test inputs. All ids, names and payloads are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from examlake import schemas
from examlake.sources.dataset import INPUT_TABLES

START = datetime(2026, 3, 2, 10, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def make_arrow_table(schema: schemas.Schema, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: list[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from rows in the format accepted by :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def event(event_type: str | None, event_time: datetime | None, **overrides) -> dict:
    """Build a stored event row, defaulting to student S1, session A and test T1."""
    defaults = {
        "test_id": "T1",
        "student_id": "S1",
        "session_id": "A",
        "process_ts": event_time or START,
    }
    return {"event_type": event_type, "event_time": event_time, **defaults, **overrides}


def make_events_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of stored events."""
    return make_df(spark, schemas.EVENTS, rows)


def make_payload(event_id: str | None, minutes: float = 0, **overrides) -> str:
    """Build a JSON event payload, defaulting to a page view by student S1 in session A."""
    defaults = {
        "event_type": "page_view",
        "test_id": "T1",
        "student_id": "S1",
        "session_id": "A",
    }
    return json.dumps(
        {
            "event_id": event_id,
            **defaults,
            "client_ts": at(minutes).isoformat(),
            **overrides,
        }
    )


def make_messages_df(
    spark: SparkSession, payloads: list[str], first_id: int = 0
) -> DataFrame:
    """Build a DataFrame of bus messages with consecutive ids, published one second apart."""
    rows = [
        (message_id, at(seconds=message_id), payload)
        for message_id, payload in enumerate(payloads, first_id)
    ]
    return make_df(spark, schemas.MESSAGES, rows)


def write_dataset(data_dir: Path, **tables: list[dict | tuple]) -> str:
    """Write every input table as Parquet and return the dataset path. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _edge_case_event(rng: random.Random) -> dict:
    choice = rng.choice
    # The base times fall just before the Unix epoch, a DST transition, a week boundary and a day boundary.
    base_time = choice(
        [
            "1969-12-31T23:30",
            "2026-03-08T05:00",
            "2026-03-22T23:00",
            "2026-03-22T23:00",
            "2026-03-24T23:30",
        ]
    )
    offset = timedelta(
        minutes=choice([0, 0, 0, 10, 15, 30, 45, 60, 90, 135]),
        seconds=choice([0, 0, 0, 15, 30, 60]),
    )
    event_time = (
        datetime.fromisoformat(base_time + "Z")
        + offset
        + timedelta(microseconds=choice([0, 0, 0, 1, -1, 900_000]))
    )
    session_index = rng.randrange(60)
    common_types = [
        "session_start",
        "session_end",
        "test_submit",
        "store_error",
        "answer_resubmit",
        "page_view",
    ] * 2
    return {
        "event_id": choice([None, "", *[f"e{rng.randrange(500)}"] * 18]),
        "event_type": choice(
            [
                *common_types,
                *["answer_submit"] * 10,
                "error",
                "question_submit",
                "PAGE_VIEW",
                "",
                None,
            ]
        ),
        "test_id": choice([None, "", "T9", *[f"T{session_index % 3}"] * 30]),
        "student_id": choice(
            [
                None,
                "",
                "None",
                "Ｓ",
                "😀",
                f"S{rng.randrange(14)}",
                *[f"S{session_index % 14}"] * 30,
            ]
        ),
        "question_id": choice([None, "", *["Q1", "Q2", "Q3", "Q4", "Q5", "q1"] * 2]),
        "session_id": choice(
            [
                None,
                "",
                f"short{rng.randrange(150)}",
                "test:T1_student:S1",
                *[f"A{session_index}"] * 12,
            ]
        ),
        "answer": choice(
            [
                None,
                "",
                " ",
                "a",
                " B ",
                "Ｂ",
                "É",
                "é",
                "AB",
                "Z",
                "[",
                "\tA",
                *["A"] * 20,
            ]
        ),
        "is_correct_answer": choice([None, True, True, False, False, False]),
        "attempt_no": choice([None, -1, 0, 1, 1, 2]),
        "event_time": choice([None, *[event_time] * 15]),
        "process_ts": at(days=rng.randrange(4), hours=choice([0, 14])),
        "extras": choice(
            [
                None,
                None,
                '{"error_payload":"a\\nb ✗"}',
                '{"error_payload":{"code":[1,"2"]}}',
                '{"x":null}',
            ]
        ),
    }


def _edge_case_payload(rng: random.Random) -> str:
    fields = _edge_case_event(rng)
    event_time = fields.pop("event_time")
    extras = json.loads(fields.pop("extras") or "{}")
    del fields["process_ts"]
    fields |= extras | {
        "client_ts": rng.choice(
            [*[event_time and event_time.isoformat()] * 12, "2026", "2026-02-30", 17]
        )
    }
    if rng.random() < 0.5:
        fields["session_start_time"] = rng.choice(
            [None, "unknown", "2026-03-22T23:00Z", "20260322T231500"]
        )
        fields["is_late_submission_flag"] = rng.choice(
            [None, True, "false", 1, "0", "yes"]
        )
        fields["attempt_no"] = rng.choice(["2", "first", 2**40, 1.0, "-3"])
    fields.pop(rng.choice([*fields, *["nothing"] * 10]), None)
    line = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [
            *[line] * 40,
            f" {line} ",
            line[:40],
            line + line,
            line + ",",
            f"[{line}]",
            "",
            "null",
        ]
    )


def write_edge_case_dataset(data_dir: Path, seed: int) -> str:
    """Write a small, low-cardinality random dataset with many ties, nulls, duplicates and boundary cases."""
    rng = random.Random(seed)
    choice = rng.choice
    dates = [
        date(1969, 12, 31),
        *(date(2026, 3, day) for day in (1, 8, 9, 22, 23, 24, 25)),
    ]

    def make_student_attributes() -> tuple:
        email = choice(
            [None, "", " ", "a@x.example", " A@X.example", "É@x.example", "é@x.example"]
        )
        return choice([None, "Ann", "Ann"]), choice([None, "7A", "7a", "7A"]), email

    events = [_edge_case_event(rng) for _ in range(2500)]
    feed = [(3 * i, at(2 * i), _edge_case_payload(rng)) for i in range(1200)]
    updates = [
        (
            i,
            choice([None, *(f"S{n}" for n in range(16))]),
            *make_student_attributes(),
            choice([None, *dates]),
            at(rng.randrange(500)),
        )
        for i in range(120)
    ]
    options = [None, [], ["x", None, "x"], [str(i) for i in range(28)]]
    return write_dataset(
        data_dir,
        exam_events=events + rng.sample(events, 200),
        event_feed=rng.sample(feed + rng.sample(feed, 100), 1300),
        student_updates=updates + rng.sample(updates, 10),
        students_dim=[
            (
                student_id,
                *make_student_attributes(),
                choice([True, False]),
                start_date,
                choice([None, None, *dates]),
            )
            for student_id in [
                "",
                "😀",
                "idle1",
                "idle2",
                "idle3",
                *(f"S{i}" for i in range(12)),
            ]
            for start_date in rng.sample(dates, choice([1, 1, 3, 6]))
        ],
        tests_dim=[
            ("T0", "zero", "P1", "Zero", 8, "Algebra", dates[1], dates[0]),
            ("T1", None, "P9", None, 0, None, None, None),
            ("T2", "two", None, "Two", None, "Algebra", dates[1], dates[2]),
            ("T3", "unused", "P1", "Unused", 5, " algebra", dates[1], dates[4]),
        ],
        questions_dim=[
            (
                question_id,
                test_id,
                choice([None, "Why?\nExplain."]),
                choice(options),
                choice([None, 1, 2]),
            )
            + (
                choice([None, " ", "A", " a", "b", "É", "z"]),
                choice([None, "easy", " HARD ", "Medium", "tbd"]),
            )
            for test_id in ("T0", "T1", "T2", "T3", "T9")
            for question_id in ("", "Q1", "Q2", "Q3", "Q4", "Q5", "Q7")
        ],
        teachers_dim=[("P1", "Pat", "Maths"), ("P2", "Sam", None)],
    )
