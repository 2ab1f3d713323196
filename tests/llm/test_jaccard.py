"""Tests that the Jaccard join finds the same components and links as a brute-force all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from examlake.llm import queries
from examlake.llm.jaccard import join, shingles
from examlake.llm.jaccard.join import drop_near_duplicates, jaccard_join
from examlake.llm.jaccard.prefixes import MAX_LEVEL, BlockIndex, PrefixScheme
from tests.building import make_df
from tests.comparing import assert_rows, assert_tables_equal
from tests.llm.building import (
    DOCUMENTS,
    make_documents_df,
    run_corpus_sql,
    with_conflicting_columns,
    words,
)

SCHEME = PrefixScheme(Fraction(4, 5))


def get_shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def cluster_brute_force(
    texts: list[str | None], percent: int = 80, width: int = 5
) -> list[tuple]:
    shingle_sets = [get_shingle_set(text, width) for text in texts]
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= percent * (len(set_a) + len(set_b) - overlap):
            link_counts[a] += 1
            link_counts[b] += 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = (
                [low if label == high else label for label in component_ids]
                if low != high
                else component_ids
            )
    return [
        (i, len(shingle_set), component_ids[i], link_counts[i])
        for i, shingle_set in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate sliding-window chains, a near-threshold cluster, shared boilerplate, exact duplicates and edge cases."""
    rng = Random(seed)
    texts = [None, None, "", " \n", "one", "ONE ", "É", "é"]
    texts += ["a b c d", "a\tb\x0bc\rd", "a b c d e", "a\xa0b", "x " * 50]
    for length in (6, 9, 14, 30, 60, 200):
        tokens = words(rng, 3 * length + 40)
        starts = np.cumsum([rng.randint(0, 1 + length // 8) for _ in range(15)])
        texts += [
            " ".join(tokens[start : start + length + rng.randrange(3)])
            for start in starts
        ]
    template = words(rng, 60)
    boilerplate = words(rng, 25)
    texts += [
        " ".join(template[rng.randrange(4) :] + words(rng, rng.randrange(18)))
        for _ in range(120)
    ]
    texts += [
        " ".join(boilerplate + words(rng, rng.randrange(1, 9), 3)) for _ in range(120)
    ]
    texts += [" ".join(words(rng, rng.randrange(5, 70), 2)) for _ in range(60)]
    texts += rng.choices(texts, k=40)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("seed", "block_shingles"), [(1, join.BLOCK_SHINGLES), (2, 1500)]
)
def test_components_match_brute_force(spark, seed, block_shingles):
    texts = make_near_duplicate_texts(seed)
    result_df = jaccard_join(
        make_documents_df(spark, texts), block_shingles=block_shingles
    )
    assert_rows(result_df, [row[:3] for row in cluster_brute_force(texts)])


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (50, 2)])
def test_link_counts_with_split_blocks_and_hot_list_overflow(
    spark, monkeypatch, percent, width
):
    monkeypatch.setattr(join, "GUESTS_PER_TASK", 25)
    monkeypatch.setattr(shingles, "MAX_HOT_SHINGLES", 10)
    monkeypatch.setattr(shingles, "MAX_HOT_SETS", 10)
    texts = make_near_duplicate_texts(3)
    result_df = jaccard_join(
        make_documents_df(spark, texts),
        percent / 100,
        width,
        count_links=True,
        block_shingles=3000,
    )
    assert_rows(result_df, cluster_brute_force(texts, percent, width))


def test_large_near_duplicate_cluster_needs_few_probes(spark, monkeypatch):
    rng = Random(4)
    probe_counts = []
    original_compare = join._compare
    base_words = words(rng, 150)
    edit_positions = (rng.randrange(150) for _ in range(3000))
    texts = [
        " ".join([*base_words[:i], *words(rng, 1), *base_words[i + 1 :]])
        for i in edit_positions
    ]

    def compare_spy(sets_df, assignments_df, probes_df, *args, **kwargs):
        probe_counts.append(probes_df.distinct().count())
        return original_compare(sets_df, assignments_df, probes_df, *args, **kwargs)

    monkeypatch.setattr(join, "_compare", compare_spy)
    result_df = jaccard_join(
        make_documents_df(spark, texts), block_shingles=50 * join.MIN_SET_WEIGHT
    )
    assert_rows(result_df.groupBy("component_id").count(), [(0, 3000)])
    assert sum(probe_counts) < 3000


def test_prefix_level_increases_only_while_added_posting_lists_are_short():
    assert SCHEME.cheapest_level(100, np.full(100, 3.0)) == MAX_LEVEL
    assert SCHEME.cheapest_level(100, np.array([2.0] * 23 + [1e6] * 77)) == 3
    assert SCHEME.cheapest_level(100, np.array([2.0] * 21 + [1e6] * 79)) == 1
    assert SCHEME.cheapest_level(1, np.array([9.0])) == 1


def test_higher_prefix_level_prunes_false_positives_and_keeps_similar_candidates():
    probe = np.arange(20)
    similar = np.arange(2, 22)
    false_positive = np.array([0, *range(100, 119)])
    sizes = np.array([20, 20])
    index = BlockIndex(SCHEME, sizes, np.concatenate([similar, false_positive]), sizes)
    codes = index.vocabulary.get_indexer(probe)
    assert index.candidates(codes, 20, level=1).tolist() == [0, 1]
    assert all(
        index.candidates(codes, 20, level).tolist() == [0]
        for level in range(2, MAX_LEVEL + 1)
    )


def test_handles_edge_case_rows(spark):
    tokens = words(Random(5), 400_000)
    texts = [
        (None, "a b"),
        (None, "alone"),
        (7, "A b"),
        (7, "A b"),
        (7, "other"),
        (8, None),
        (8, None),
        (9, ""),
    ]
    texts += [
        (11, " ".join(tokens)),
        (10, " ".join(["new", *tokens[:330_000]])),
        (12, " ".join(tokens[:250_000])),
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS, rows),
        "key class component_id text_hash row id position",
    )
    expected = [
        (None, 1, 7),
        (None, 1, None),
        *[(7, 1, 7)] * 3,
        (8, 0, 8),
        (8, 0, 8),
        (9, 0, 9),
    ]
    assert_rows(
        jaccard_join(docs_df),
        [*expected, (11, 399_996, 10), (10, 329_997, 10), (12, 249_996, 12)],
    )

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df,
        [(rows[i]["doc_id"], rows[i]["n_chars"]) for i in (1, 2, 4, 5, 7, 9, 10)],
        "doc_id",
        "n_chars",
    )


def test_handles_empty_input(spark):
    assert_rows(jaccard_join(make_documents_df(spark, []), count_links=True), [])


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    expected = run_corpus_sql(
        corpus_dir, queries.NEAR_DUPLICATE_COMPONENTS_SQL, "documents"
    )
    assert_tables_equal(queries.near_duplicate_components(spark, corpus_dir), expected)
