"""Tests that copying detection returns the same pairs as a brute-force comparison of all answers."""

import random

import pytest
from pyspark.sql.functions import col, explode, greatest, lit, timestamp_add, when

from examlake.queries.equivalent_sql import load_sql
from examlake.reports.copying import answer_copying_groups, answer_copying_pairs
from examlake.sources.dataset import Dataset
from tests.building import START, at, event, make_events_df, write_dataset
from tests.comparing import assert_rows, assert_tables_equal, run_sql


def make_wrong_answer(student_id, question_id, event_time, **fields):
    fields = {
        "student_id": student_id,
        "question_id": question_id,
        "answer": "A",
        "is_correct_answer": False,
        **fields,
    }
    return event("answer_submit", event_time, **fields)


@pytest.fixture(scope="module")
def busy_room(spark, tmp_path_factory):
    rng = random.Random(5)
    rows = [
        make_wrong_answer(
            rng.choice(["shared", *[f"S{rng.randrange(70)}"] * 12]),
            f"Q{rng.randrange(8)}",
            at(
                seconds=15 * rng.randrange(rng.choice([3, 40])),
                microseconds=rng.choice([0, 0, 1, -1]),
            ),
            answer=rng.choice("AAAB"),
            test_id=rng.choice(["T1", "T2"]),
        )
        for _ in range(1500)
    ]
    return Dataset(
        spark, write_dataset(tmp_path_factory.mktemp("busy"), exam_events=rows)
    )


@pytest.mark.parametrize("crowd_size", [1, 6, 10_000])
def test_pairs_are_independent_of_crowd_size(busy_room, crowd_size):
    expected = run_sql(busy_room.folder, load_sql("answer_copying_pairs"))
    assert expected.num_rows > 50
    assert_tables_equal(
        answer_copying_pairs(busy_room.events, crowd_size=crowd_size), expected
    )


def test_groups_match_reference_on_dense_data(busy_room):
    groups_df = answer_copying_groups(answer_copying_pairs(busy_room.events))
    assert_tables_equal(
        groups_df, run_sql(busy_room.folder, load_sql("answer_copying_groups"))
    )


def test_students_matching_only_on_three_hot_questions_are_not_paired(spark):
    # A self-join of the 50,000 students on each hot question would require billions of comparisons.
    student_questions_df = spark.range(50_000).select(
        "id", explode(lit(["Q1", "Q2", "Q3", "Q4"])).alias("question_id")
    )
    offset_minutes = when(col("question_id") == "Q4", greatest("id", lit(1))).otherwise(
        0
    )
    events_df = student_questions_df.select(
        lit("answer_submit").alias("event_type"),
        lit("T1").alias("test_id"),
        col("id").cast("string").alias("student_id"),
        "question_id",
        lit("A").alias("answer"),
        lit(False).alias("is_correct_answer"),
        timestamp_add("MINUTE", offset_minutes, lit(START)).alias("event_time"),
    )
    assert_rows(answer_copying_pairs(events_df), [("T1", "0", "1", 4, START, at(1))])


def test_pair_timestamps_use_only_answers_within_match_window(spark):
    rows = [
        make_wrong_answer(student_id, f"Q{i}", at(seconds=50))
        for student_id in "ab"
        for i in range(4)
    ]
    rows += [
        make_wrong_answer("a", "Q0", at(seconds=seconds))
        for seconds in (19, 20, 80, 81)
    ]
    assert_rows(
        answer_copying_pairs(make_events_df(spark, rows)),
        [("T1", "a", "b", 4, at(seconds=20), at(seconds=80))],
    )


def test_two_high_volume_accounts_do_not_cause_join_explosion(spark):
    # The 400,000 answers span 50 seconds per account, so a naive self-join would produce billions of pairs.
    events_df = spark.range(400_000).selectExpr(
        "'answer_submit' AS event_type",
        "'T1' AS test_id",
        "if(id % 2 = 0, 'a', 'b') AS student_id",
        "string(id div 2 % 4) AS question_id",
        "'A' AS answer",
        "false AS is_correct_answer",
        f"timestamp_millis({START.timestamp():.0f}000 + id div 8 + id % 2 * 40000) AS event_time",
    )
    assert_rows(
        answer_copying_pairs(events_df),
        [("T1", "a", "b", 4, at(seconds=10), at(milliseconds=79_999))],
    )
