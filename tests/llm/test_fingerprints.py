"""Tests that fingerprints give unbiased Jaccard similarity estimates, even for texts with far fewer shingles than bins."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from examlake.llm.fingerprints import (
    OnePermutationMinHash,
    fingerprint_documents,
    fingerprint_hex,
)
from tests.building import make_df
from tests.llm.building import (
    by_id,
    make_documents_df,
    plan_uses_operator,
    with_conflicting_columns,
    words,
)


def estimate_similarities(
    spark, minhash: OnePermutationMinHash, pairs: list[tuple[str, str]]
) -> np.ndarray:
    texts = make_df(spark, {"one": "string", "other": "string"}, pairs)
    fingerprints = texts.select(
        *(minhash.fingerprint(col(name)).alias(name) for name in texts.columns)
    )
    return (
        fingerprints.select(minhash.similarity(col("one"), col("other")))
        .toArrow()[0]
        .to_numpy()
    )


def make_overlapping_texts(
    rng: Random, n_shingles: int, n_shared: int
) -> tuple[str, str]:
    tokens = words(rng, 2 * n_shingles - n_shared + 4)
    return " ".join(tokens[: n_shingles + 4]), " ".join(tokens[n_shingles - n_shared :])


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize("n_shingles", [3, 30, 600])
def test_similarity_estimate_is_unbiased(spark, bits, n_shingles):
    rng = Random(n_shingles)
    pairs = [
        make_overlapping_texts(rng, n_shingles, 2 * n_shingles // 3) for _ in range(200)
    ]
    estimates = estimate_similarities(spark, OnePermutationMinHash(bits=bits), pairs)
    assert estimates.mean() == pytest.approx(0.5, abs=0.02)
    assert estimates.std() < (0.1 if bits == 1 else 0.07)


def test_unrelated_short_texts_have_low_similarity(spark):
    rng = Random(1)
    estimates = estimate_similarities(
        spark, OnePermutationMinHash(), [tuple(words(rng, 2)) for _ in range(300)]
    )
    assert 0 <= estimates.min() and estimates.max() < 0.15


def test_very_long_texts_are_not_truncated(spark):
    estimates = estimate_similarities(
        spark,
        OnePermutationMinHash(bins=1024),
        [make_overlapping_texts(Random(2), 300_000, 200_000)],
    )
    assert estimates[0] == pytest.approx(0.5, abs=0.06)


def test_handles_edge_case_rows(spark):
    minhash = OnePermutationMinHash()
    docs = with_conflicting_columns(
        make_documents_df(spark, [None, "", " \n", "One  two", "one two", "two one"]),
        "Fingerprint",
    )
    fingerprint = col("fingerprint")
    null_similarity = minhash.similarity(fingerprint, lit(None).cast("array<long>"))
    derived_columns = {
        "hex": fingerprint_hex(fingerprint),
        "own": minhash.similarity(fingerprint, fingerprint),
        "none": null_similarity,
    }
    rows = by_id(
        fingerprint_documents(docs.union(docs), minhash).withColumns(derived_columns)
    )
    hex_values = [row["hex"] for row in rows]
    assert [hex_values.index(value) for value in hex_values] == [0] * 6 + [6] * 4 + [
        10
    ] * 2
    assert {(len(row["fingerprint"]), len(row["hex"])) for row in rows} == {(8, 128)}
    assert {(row["own"], row["none"]) for row in rows} == {(1.0, None)}
    assert fingerprint_documents(make_documents_df(spark, []), minhash).count() == 0


def test_plan_has_no_python_udf_or_shuffle(spark, corpus_dir):
    result = fingerprint_documents(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), OnePermutationMinHash()
    )
    assert not plan_uses_operator(result, "Python", "Arrow", "Pandas", "Exchange")


@pytest.mark.parametrize(("bins", "bits"), [(100, 4), (128, 3), (16, 2)])
def test_rejects_bins_and_bits_that_cannot_be_packed(bins, bits):
    with pytest.raises(ValueError, match="power of two"):
        OnePermutationMinHash(bins, bits)
