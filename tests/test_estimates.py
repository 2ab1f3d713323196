"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from examlake.queries import analytics
from examlake.reports import estimates, sampling
from tests.comparing import assert_rows, assert_tables_equal, sorted_rows, run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def collect_groups(dataset, sql):
    groups = defaultdict(list)
    for key, value in zip(
        *run_sql(dataset.folder, sql).to_pydict().values(), strict=True
    ):
        groups[key].append(value)
    return groups


def assert_quantiles(quantiles, probabilities, values, rank_error):
    assert list(quantiles) == sorted(quantiles)
    for estimate, probability in zip(quantiles, probabilities, strict=True):
        assert min(values) <= estimate <= max(values)
        assert (
            sum(value < estimate for value in values)
            <= (probability + rank_error) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (probability - rank_error) * len(values) - 1
        )


def test_approx_active_students(spark, data):
    sql = "SELECT event_time::DATE AS day, student_id FROM exam_events WHERE student_id <> '' AND day NOT NULL"
    students_by_day = collect_groups(data, sql)
    rows = sorted_rows(analytics.approx_active_students(spark, data.folder))
    assert [row[0] for row in rows] == sorted(students_by_day)
    distinct_students = {
        day: set(student_ids) for day, student_ids in students_by_day.items()
    }
    for day, *approx_counts in rows:
        for estimate, start_date in zip(
            approx_counts, [day, day - timedelta(days=6), date.min], strict=True
        ):
            exact = len(
                set().union(
                    *(
                        distinct_students[d]
                        for d in students_by_day
                        if start_date <= d <= day
                    )
                )
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_daily_sketches_support_arbitrary_date_ranges(large):
    start_date = date(2026, 3, 5)
    end_date = date(2026, 3, 17)
    sql = f"SELECT count(DISTINCT student_id) FROM exam_events WHERE event_time::DATE BETWEEN '{start_date}' AND '{end_date}'"
    estimate = estimates.estimate_students_between(
        estimates.daily_student_sketches(large.events), start_date, end_date
    ).first()[0]
    assert estimate == pytest.approx(
        sorted_rows(run_sql(large.folder, sql))[0][0], rel=0.05
    )


def test_approx_session_duration_quantiles(spark, data):
    durations = collect_groups(
        data,
        """SELECT test_id, span // 1000000 FROM (
               SELECT test_id, epoch_us(max(event_time) FILTER (event_type = 'session_end'))
                             - epoch_us(min(event_time) FILTER (event_type = 'session_start')) AS span
               FROM exam_events WHERE test_id <> '' AND session_id <> '' GROUP BY test_id, session_id
           ) WHERE span >= 0""",
    )
    if durations:
        durations[None] = [value for values in durations.values() for value in values]
    rows = sorted_rows(analytics.approx_session_duration_quantiles(spark, data.folder))
    assert Counter(row[:2] for row in rows) == Counter(
        (test_id, len(values)) for test_id, values in durations.items()
    )
    for test_id, _, *quantiles in rows:
        assert_quantiles(quantiles, [0.5, 0.9, 0.99], durations[test_id], 0.005)


def test_approx_arrival_delay(spark, data):
    delays = collect_groups(
        data,
        """SELECT process_ts::DATE, (epoch_us(process_ts) - epoch_us(event_time)) // 1000
           FROM exam_events WHERE event_time NOT NULL""",
    )
    rows = sorted_rows(analytics.approx_arrival_delay(spark, data.folder))
    assert [row[0] for row in rows] == sorted(delays)
    for day, count, negative_count, slow_count, *quantiles in rows:
        values = delays[day]
        assert (count, negative_count, slow_count) == (
            len(values),
            sum(x < 0 for x in values),
            sum(x > 3_600_000 for x in values),
        )
        assert_quantiles(quantiles, [0.5, 0.95, 0.99], values, 0.002)


def assert_most_missed(events_df):
    wrong_answers_df = events_df.filter(
        "event_type = 'answer_submit' AND NOT is_correct_answer"
    ).select("test_id", "question_id")
    exact_counts = {
        row[:2]: row[2]
        for row in sorted_rows(
            wrong_answers_df.dropna().groupBy(*wrong_answers_df.columns).count()
        )
    }
    total = sum(exact_counts.values())
    rows = sorted_rows(estimates.most_missed_questions(events_df))
    assert {key for key, count in exact_counts.items() if count >= total / 500} <= {
        row[:2] for row in rows
    }
    for test_id, question_id, estimate, total_wrong in rows:
        assert total_wrong == total
        assert exact_counts[test_id, question_id] >= total / 1000
        assert abs(estimate - exact_counts[test_id, question_id]) <= total / 1000


def test_most_missed_questions(data):
    assert_most_missed(data.events)


def test_most_missed_questions_when_cardinality_far_exceeds_sketch_size(spark):
    question_id = when(
        col("id") % 3 == 0, floor(sqrt(col("id") * 7919 % 50_021))
    ).otherwise(-col("id"))
    events_df = spark.range(300_000).select(
        lit('T"1').alias("test_id"), question_id.cast("string").alias("question_id")
    )
    assert_most_missed(
        events_df.selectExpr(
            "*", "'answer_submit' AS event_type", "false AS is_correct_answer"
        )
    )


def test_stratified_sample_contains_ten_percent_of_sessions_per_test(spark, data):
    sql = """SELECT test_id, session_id, count(*), count(*) FILTER (event_type = 'test_submit') > 0
             FROM exam_events WHERE test_id <> '' AND session_id <> '' GROUP BY ALL"""
    sessions = sorted_rows(run_sql(data.folder, sql))
    sample = sorted_rows(analytics.sample_sessions(spark, data.folder))
    stratum_sizes = Counter(row[0] for row in sessions)
    assert {row[:4] for row in sample} <= set(sessions)
    assert Counter(row[0] for row in sample) == {
        test_id: math.ceil(size / 10) for test_id, size in stratum_sizes.items()
    }
    assert all(
        row[4] == stratum_sizes[row[0]] / math.ceil(stratum_sizes[row[0]] / 10)
        for row in sample
    )
    if len(sample) >= 100:
        error = (
            sum(row[4] for row in sample if row[3]) - sum(row[3] for row in sessions)
        ) / len(sessions)
        assert abs(error) <= 2 / math.sqrt(len(sample))


def test_sample_depends_on_seed_not_row_order_or_session_length(awkward):
    def sample_session_keys(events_df, seed):
        return (
            sampling.sample_events(events_df, seed)
            .select("test_id", "session_id")
            .distinct()
        )

    reordered_df = awkward.events.union(
        awkward.events.filter("attempt_no = 1")
    ).repartition(7)
    assert_tables_equal(
        sample_session_keys(reordered_df, seed=1),
        sample_session_keys(awkward.events, seed=1),
    )
    with pytest.raises(AssertionError):
        assert_rows(
            sample_session_keys(awkward.events, seed=2),
            sorted_rows(sample_session_keys(awkward.events, seed=1)),
        )
