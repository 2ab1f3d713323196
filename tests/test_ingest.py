"""Tests for ingest parsing against Python's JSON and datetime parsers. All corrupt records are synthetic."""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from examlake.functions.times import (
    format_iso_timestamp,
    parse_iso_timestamp,
    format_timestamp,
)
from examlake.operators.ingest import (
    PAYLOAD_KEYS,
    add_process_ts,
    parse_client_times,
    normalize_events,
    parse_lines,
)
from examlake.reports.feed import payload_schema_drift
from examlake.sources.streams import from_kafka_records
from tests.building import START, make_df, make_messages_df, make_payload
from tests.comparing import assert_rows

VALID_TIMES = [
    "2026-03-08",
    "2024-02-29T02:30",
    "2026-03-08 02:30Z",
    "2026-03-08T02:30-03:30",
    "2026-03-08T02:30:15",
    "2026-03-08 02:30:15.5",
    "2026-11-01T01:30:00.123456789Z",
    "2026-03-08T02:30:15.000001+18:00",
    "2026-03-08T02:30:15-18:00",
    "2026-03-08T02:30:15-00:00",
    "20260308T023015",
    "20260308T023015.25+01:00",
    "1969-12-31T23:59:59.9999999",
    "1582-10-10T00:00:00",
    "0001-01-01",
    "9999-12-31T23:59:59.999999",
]
INVALID_TIMES = [
    *(
        "",
        "2026",
        "2026-03",
        "10:00:00",
        "20260308",
        "2026-W10-7",
        "2026-3-8",
        "now",
        "epoch",
        "0000-01-01",
    ),
    *(
        "2026-02-29",
        "2026-13-01",
        "2026-03-08T24:00:00",
        "2026-03-08T10:60",
        "2026-03-08T10:00:60",
        "2026-03-08T10",
    ),
    *(
        "2026-03-08Z",
        "2026-03-08T",
        "2026-03-08t10:00:00",
        "2026-03-08T10:00:00z",
        "2026-03-08  10:00:00",
    ),
    *(
        " 2026-03-08",
        "2026-03-08 ",
        "2026-03-08\n",
        "２０２６-03-08",
        "20260308 023015",
        "20260308T0230",
    ),
    *(
        "2026-03-08T10:00.5",
        "2026-03-08T10:00:00.",
        "2026-03-08T10:00:00,5",
        "2026-03-08T10:00:00.1234567890",
    ),
    *(
        "2026-03-08T10:00:00+18:01",
        "2026-03-08T10:00:00+01:60",
        "2026-03-08T10:00:00+0100",
        "2026-03-08T10:00:00+01",
    ),
]


def parse_json_lossless(text):
    """Parse JSON and return a repr that preserves numeric precision and value types."""
    return repr(json.loads(text, parse_float=Decimal, parse_int=Decimal))


def parse(spark, lines):
    return (
        parse_lines(make_messages_df(spark, lines))
        .orderBy("message_id")
        .toArrow()
        .to_pylist()
    )


def test_timestamp_parsing_matches_python(spark):
    text_df = make_df(
        spark, {"text": "string"}, [(text,) for text in VALID_TIMES + INVALID_TIMES]
    )
    expected = [(text, datetime.fromisoformat(text)) for text in VALID_TIMES]
    expected = [
        (text, ts.replace(tzinfo=ts.tzinfo or UTC).astimezone(UTC))
        for text, ts in expected
    ]
    assert_rows(
        text_df.select("text", parse_iso_timestamp(col("text"))),
        expected + [(text, None) for text in INVALID_TIMES],
    )


def test_timestamp_formatting_matches_python(spark):
    timestamps_df = make_df(
        spark, {"text": "string"}, [(text,) for text in VALID_TIMES]
    ).select(parse_iso_timestamp(col("text")).alias("time"))
    formatted_df = timestamps_df.withColumns(
        {"iso": format_iso_timestamp("time"), "spaced": format_timestamp("time")}
    )
    for row in formatted_df.toArrow().to_pylist():
        naive_ts = row["time"].replace(tzinfo=None)
        assert (row["iso"], row["spaced"]) == (naive_ts.isoformat(), str(naive_ts))


def test_invalid_lines_get_first_matching_rejection_reason(spark):
    valid = make_payload("e1")
    lines_by_reason = {
        "malformed_json": [
            *(
                "",
                "  ",
                "null",
                "17",
                '""',
                '"text"',
                f"[{valid}]",
                json.dumps(valid),
                valid.replace('"', "'"),
            ),
            *(
                valid[:-1],
                valid + valid,
                valid + ",",
                valid + "]",
                valid + "]}",
                f"{valid},{valid}",
                valid + " x",
            ),
            *(
                '{"client_ts":null,}',
                '{"client_ts":null,"a":NaN}',
                '{"client_ts":null,"a":01}',
                "{client_ts:null}",
            ),
            *(
                '{"answer":"tab\t,"client_ts":null}',
                '{"answer":[tru],"client_ts":null}',
                '{"client_ts":null}//',
            ),
        ],
        "missing_client_ts": [
            "{}",
            '{"Client_TS":null}',
            '{"a":{"client_ts":null}}',
            '{"a":"client_ts"}',
        ],
        "bad_client_ts": [
            f'{{"client_ts":{x}}}'
            for x in ('""', "1775209740909", "true", "{}", '["2026-03-08"]')
        ],
        None: [
            *(valid, f" \t{valid}\r\n", '{"client_ts":null}'),
            *('{"client\\u005fts":null}', '{"client_ts":1,"client_ts":null}'),
        ],
    }
    cases = [
        (line, reason) for reason, lines in lines_by_reason.items() for line in lines
    ]
    parsed = parse(spark, [line for line, _ in cases])
    assert [(row["raw"], row["reason"]) for row in parsed] == [
        (reason and line, reason) for line, reason in cases
    ]


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        ("answer", {'" a"': " a", '""': "", "null": None}),
        ("answer", {"3": "3", "1.0": "1.0", "true": "true", '[1,"b"]': '[1,"b"]'}),
        (
            "event_id",
            {
                text: text
                for text in (
                    "12345678901234567890.5",
                    "1e400",
                    "-0",
                    '{"b":1.10,"a":"2"}',
                )
            },
        ),
        (
            "is_correct_answer",
            {"true": True, '"true"': True, "1": True, '"0"': False, "false": False},
        ),
        (
            "is_correct_answer",
            dict.fromkeys(['"TRUE"', '"yes"', "2", "1.0", '" 1"', "[true]"]),
        ),
        (
            "attempt_no",
            {"2": 2, '"007"': 7, "-2147483648": -(2**31), '"2147483647"': 2**31 - 1},
        ),
        (
            "attempt_no",
            dict.fromkeys(
                [
                    "2147483648",
                    "2.0",
                    "1e0",
                    '"+2"',
                    '" 2"',
                    '"2\\n"',
                    '"２"',
                    "true",
                    '""',
                ]
            ),
        ),
        (
            "test_id",
            {'"first","test_id":"last"': "last", '"first","test_id":null': None},
        ),
    ],
)
def test_fields_are_cast_without_rejecting_event(spark, field, cases):
    parsed = parse(
        spark, [f'{{"client_ts":null,"{field}":{value}}}' for value in cases]
    )
    assert [(row[field], row["reason"]) for row in parsed] == [
        (value, None) for value in cases.values()
    ]


def test_extras_preserve_values_and_types(spark):
    extra_fields = [
        '"a":1,"b":"1","c":null,"d":true,"e":"{\\"x\\":1}","f":{"event_id":[1.25,{}]},"":""',
        '"Answer":"é \\" \\\\ \\n 📝","k\\"ey":"[x]"',
        '"zoom":2.0,"note":"[2.0]"',
        '"big":' + "9" * 50,
        '"x":1774864800.123456789,"v":2.0,"y":[1e400,-0,{"z":-0.10E-3}],"huge":'
        + "7" * 2000,
        '"a":"true","b":"-12","c":"1.50","d":"\\u005b1]","e":"tru\\u0065","f":"null","7":["1","",{"true":"{"}]',
        '"a":1,"a":"last"',
        '"a":{"b":1,"b":2},"c":"3","d":null',
        '"stack":' + json.dumps('at "frame"\n' * 20_000) + ',"zoom":1.0',
    ]
    lines = [f'{{"event_id":"e",{text},"client_ts":null}}' for text in extra_fields]
    *parsed, row_without_extras = parse(spark, [*lines, make_payload("e1")])
    assert [parse_json_lossless(row["extras"]) for row in parsed] == [
        parse_json_lossless(f"{{{text}}}") for text in extra_fields
    ]
    assert row_without_extras["extras"] is None


def test_fuzzed_json_parsing_matches_python(spark):
    rng = random.Random(7)
    original = '{"event_id":"e\\n1","answer":[1,{"a":"b"}],"x":{"y":[true,-1.5]},"z":"\\"","client_ts":null}'
    lines = []
    for _ in range(20_000):
        line = original
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *"{}[]\",:\\ \t0.'x"])
                + line[pos + rng.choice([0, 0, 1, 1, 4]) :]
            )
        lines.append(line)

    for line, row in zip(lines, parse(spark, lines), strict=True):
        try:
            value = json.loads(line)
        except ValueError:
            value = None
        assert (row["reason"] == "malformed_json") == (
            not isinstance(value, dict)
        ), line
        if row["reason"] is None:
            assert json.loads(row["extras"] or "{}") == {
                key: value[key] for key in value.keys() - PAYLOAD_KEYS
            }, line


def test_parse_client_times_distinguishes_numbers_from_strings(spark):
    lines = [
        '{"client_ts":2026}',
        '{"client_ts":"2026"}',
        '{"client_ts":"x","client_ts":null}',
        "{}",
        make_payload("e"),
    ]
    expected = [
        (0, None, None, "bad"),
        (1, "2026", None, "bad"),
        (2, None, None, "untimed"),
    ]
    expected.append((4, START.isoformat(), START, "valid"))
    assert_rows(
        parse_client_times(make_messages_df(spark, lines)).drop("publish_time"),
        expected,
    )


def test_schema_drift_counts_duplicate_key_once(spark):
    lines = [
        '{"a":1,"a":"1","answer":[{"n":0}]}',
        '{ "a" : -0.5e3 , "answer":{}, "b":"null"}',
        '{"b":null,"c":false}',
    ]
    expected = [
        ("a", "string"),
        ("a", "number"),
        ("answer", "array"),
        ("answer", "object"),
    ]
    expected += [("b", "string"), ("b", "null"), ("c", "boolean")]
    drift_df = payload_schema_drift(make_messages_df(spark, [*lines, '{"a":1}{"a":1}']))
    assert_rows(
        drift_df.drop("first_seen", "last_seen"),
        [(name, json_type, 1, name == "answer") for name, json_type in expected],
    )


def test_add_process_ts_accepts_explicit_timestamp(spark):
    events_df = normalize_events(make_messages_df(spark, [make_payload("e1")]))
    assert_rows(add_process_ts(events_df, START), [(START,)], "process_ts")


def test_converts_kafka_records_to_messages(spark):
    schema = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "string",
    }
    records_df = make_df(spark, schema, [(1, 0, START, "{}"), (0, 1, START, None)])
    messages_df = from_kafka_records(
        records_df.withColumn("value", col("value").cast("binary"))
    )
    assert_rows(messages_df, [(1, START, "{}"), (4096, START, "")])
    with pytest.raises(PySparkException, match="max_partitions"):
        from_kafka_records(records_df, max_partitions=1).collect()
