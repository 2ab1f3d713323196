"""Tests for the skew-resistant operators against brute-force reference results."""

import random
import statistics
import threading
from collections import defaultdict
from datetime import timedelta
from time import sleep

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from examlake.operators import joins
from examlake.operators.components import find_connected_components
from examlake.operators.histograms import (
    build_histogram,
    histogram_median,
    with_median_clamp,
    with_group_position,
)
from examlake.operators.timeline import aggregate_following_rows
from examlake.runtime import run_concurrently
from tests.building import make_df
from tests.comparing import assert_rows
from tests.failing import Interrupted


def test_aggregate_following_rows_uses_only_strictly_later_rows(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, "a", "b"]),
            rng.randrange(-60, 60),
            rng.choice([None, 1, 5, -2]),
        )
        for _ in range(200)
    ]
    expected = []
    for key, ts, _ in rows:
        following = [
            value
            for other_key, other_ts, value in rows
            if other_key == key and other_ts > ts and value is not None
        ]
        expected.append(
            (
                key,
                ts,
                sum(following) if following else None,
                min(following, default=None),
            )
        )
    df = make_df(
        spark, {"key": "string", "at": "bigint", "total": "bigint"}, rows
    ).withColumn("least", col("total"))
    bucket_widths = timedelta(microseconds=7), timedelta(microseconds=30)
    assert_rows(
        aggregate_following_rows(
            df, ["key"], {"total": F.sum, "least": F.min}, bucket_widths
        ),
        expected,
    )


def test_clamping_reduces_histogram_size_and_preserves_exact_median(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(-40, 40) for _ in range(size)] for size in range(1, 40)
    }
    groups |= {
        size: rng.sample(range(10**9), size)
        for size in (499, 500, 1000, 5001, 10_000, 200_000)
    }
    df = make_df(
        spark,
        {"key": "int", "value": "bigint"},
        [(key, x) for key, values in groups.items() for x in values],
    )
    histogram_df = build_histogram(
        with_median_clamp(df.repartition(16), ["key"], "value"), ["key"], "clamped"
    )
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_rows(histogram_df.groupBy("key").agg(histogram_median("clamped")), expected)
    assert histogram_df.count() < 1000


def test_group_positions_are_consecutive_across_buckets(spark):
    values = random.Random(3).sample(range(-500, 500), 120)
    df = make_df(
        spark,
        {"key": "string", "value": "int"},
        [(key, value) for key in (None, "a") for value in values],
    )
    expected = [
        (key, value, position, 120)
        for key in (None, "a")
        for position, value in enumerate(sorted(values), 1)
    ]
    ranked_df = with_group_position(df, ["key"], floor(col("value") / 64), ["value"])
    assert_rows(ranked_df, expected, "key", "value", "position", "total")


def test_connected_components_handle_chains_of_any_length(spark):
    rng = random.Random(4)
    shuffled = rng.sample(range(300), 300)
    graphs = {
        "ordered chain": [(node, node + 1) for node in range(200)],
        "shuffled chain": list(zip(shuffled, shuffled[1:])),
        "hub with the greatest id": [(node, 999) for node in range(100)] * 2,
        "sparse": [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
        + [(500, 500), (501, None)],
    }
    expected = []
    for name, edges in graphs.items():
        components = defaultdict(set)
        for a, b in edges:
            if b not in (a, None):
                merged = components[a] | components[b] | {a, b}
                components.update(dict.fromkeys(merged, merged))
        expected += [
            (name, node, min(component), len(component))
            for node, component in components.items()
        ]
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    components_df = find_connected_components(
        make_df(spark, {"graph": "string", "a": "int", "b": "int"}, rows),
        ("a", "b"),
        ["graph"],
    )
    assert_rows(components_df, expected, "graph", "member", "group_id", "group_size")


@pytest.mark.parametrize(("limit", "kept"), [(2, [None, "a"]), (1, [None, "a", "b"])])
def test_prefilter_applies_only_within_broadcast_limit(spark, monkeypatch, limit, kept):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    df = make_df(spark, {"key": "string"}, [(None,), ("a",), ("b",)])
    assert_rows(
        joins.prefilter_by_keys(df, df.filter("key IS DISTINCT FROM 'b'"), ["key"]),
        [(key,) for key in kept],
    )


def test_concurrent_steps_overlap_and_inherit_local_properties(spark):
    barrier = threading.Barrier(2, timeout=60)
    sc = spark.sparkContext

    def wait_and_get_owner():
        barrier.wait()
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    assert run_concurrently(spark, wait_and_get_owner, wait_and_get_owner) == [
        "caller",
        "caller",
    ]
    sc.setLocalProperty("owner", None)


def test_step_failure_is_raised_only_after_other_steps_finish(spark):
    finished = []

    def fail():
        raise Interrupted

    with pytest.raises(Interrupted):
        run_concurrently(spark, fail, lambda: sleep(0.3) or finished.append(True))
    assert finished
