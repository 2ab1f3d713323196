"""Tests that dependent rounding meets each source's target and preserves each document's sampling probability."""

from fractions import Fraction
from random import Random

import pandas as pd
import pytest

from examlake.llm import mixing, queries
from examlake.llm.mixing import fixed_weights, mix_sources, plan_mix, repeating_weights
from tests.building import make_df
from tests.comparing import assert_rows, assert_tables_equal
from tests.llm.building import (
    DOCUMENTS,
    make_documents_df,
    plan_uses_operator,
    with_conflicting_columns,
)


def table(spark, rows: list[tuple]):
    """Build a documents DataFrame from (doc_id, source, word count) tuples."""
    return make_df(
        spark,
        DOCUMENTS,
        [
            {"doc_id": i, "source": source, "text": "w " * size}
            for i, source, size in rows
        ],
    )


def compute_exact_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    budget = Fraction(3, 2) * sum(sizes.values())
    while capped_sources := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]
    return targets | {
        name: budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_meets_targets(plan_df):
    rows_by_source = {
        None if pd.isna(name) else name: rows
        for name, rows in plan_df.toPandas().groupby("source", dropna=False)
    }
    targets = compute_exact_targets(
        {name: int(rows["size"].sum()) for name, rows in rows_by_source.items()}
    )
    for name, rows in rows_by_source.items():
        assert set(rows.source_size) == {rows["size"].sum()}
        assert list(rows.target.unique()) == [pytest.approx(float(targets[name]))]
        assert abs(rows.taken.sum() - targets[name]) <= rows["size"].max() / 2 + 1e-6
        assert (rows.taken == rows.copies * rows["size"]).all()
        non_empty_rows = rows[rows["size"] > 0]
        assert (
            (
                non_empty_rows.copies
                - non_empty_rows.target / non_empty_rows.source_size
            ).abs()
            < 1
        ).all()


def test_deep_reduction_tree_meets_targets_deterministically(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = Random(1)
    sources = [None, "", "Z", "a", "é", "\uffff", "😀", *(f"s{n}" for n in range(30))]
    rows = [
        (
            n,
            rng.choice(["hot", sources[int(37 * rng.random() ** 2)]]),
            rng.randrange(30),
        )
        for n in range(6000)
    ]
    docs_df = table(spark, [*rows, (-1, "wordless", 0)])
    plan_df = plan_mix(docs_df, **queries.MIX_CONFIG)
    assert_meets_targets(plan_df)
    assert_tables_equal(plan_mix(docs_df.repartition(7), **queries.MIX_CONFIG), plan_df)


def test_sampling_probability_is_independent_of_document_size(spark):
    docs_df = table(spark, [(n, "only", (1, 7, 60)[n % 3]) for n in range(12_000)])
    first_plan, second_plan = (
        plan_mix(docs_df, repeating_weights([1]), 1.3, 2, seed).toPandas()
        for seed in (1, 2)
    )
    assert list(first_plan.groupby("size").copies.mean()) == pytest.approx(
        [1.3] * 3, abs=0.025
    )
    merged = first_plan.merge(second_plan, on="doc_id")
    assert ((merged.copies_x == 2) & (merged.copies_y == 2)).mean() == pytest.approx(
        0.3 * 0.3, abs=0.015
    )


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    rows = [
        (None, "a", 2),
        (None, "a", 3),
        (1, "a", 4),
        (1, "a", 4),
        (2, "a", 0),
        (3, "a", 500_000),
        (1, None, 4),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows).union(make_documents_df(spark, [None])),
        "size unit copies row weight col",
    )
    mixed_df = mix_sources(docs_df, fixed_weights({"a": 1}), budget=10, max_epochs=3)
    assert mixed_df.columns == docs_df.columns
    expected = [
        (doc_id, 2 * size, "clash") for doc_id, source, size in rows if source and size
    ] * 3
    assert_rows(mixed_df.selectExpr("doc_id", "length(text)", "copies"), expected)
    assert mix_sources(make_documents_df(spark, []), **queries.MIX_CONFIG).count() == 0


def test_meets_targets_with_many_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_UNIT", 100)
    docs_df = table(
        spark, [(7, "a", 3)] * 1000 + [(None, "a", 2)] * 501 + [(8, "b", 9)] * 2000
    )
    plan_df = plan_mix(docs_df, **queries.MIX_CONFIG)
    assert_meets_targets(plan_df)
    expected_df = plan_df.groupBy("doc_id").sum("copies").toDF("doc_id", "count")
    assert_tables_equal(
        mix_sources(docs_df, **queries.MIX_CONFIG).groupBy("doc_id").count(),
        expected_df,
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="0 or more"):
        plan_mix(table(spark, [(1, "a", 1)]), fixed_weights({"a": -1}), 1, 1)


def test_sample_corpus_meets_targets(spark, corpus_dir, corpus):
    plan_df = queries.source_mix(spark, corpus_dir)
    assert not plan_uses_operator(plan_df, "Python", "Arrow", "Pandas")
    assert_rows(
        plan_df,
        [(doc["doc_id"], len(doc["text"].encode().split())) for doc in corpus],
        "doc_id",
        "size",
    )
    assert_meets_targets(plan_df)
