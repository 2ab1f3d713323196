"""Tests for language identification, evaluated by held-out accuracy. The toy languages here are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from examlake.llm import language_id, queries
from examlake.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.building import make_df
from tests.llm.building import (
    DOCUMENTS,
    by_id,
    make_documents_df,
    plan_uses_operator,
    with_conflicting_columns,
)

# Related languages share most of their syllables.
SYLLABLES = {
    "es": "la de co ma te ción ñu",
    "pt-BR": "la de co ma te ção nho",
    "it": "la de co ma te zio gli",
    "ru": "по на ко ст ы э",
    "uk": "по на ко ст ї є",
    "made-up": "语 言 文 字",
}


def make_sentence(rng: Random, language: str, n_words: int = 12) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


def make_labelled_documents(spark, seed: int, docs_per_language: int):
    rng = Random(seed)
    rows = [
        {"lang": language, "text": make_sentence(rng, language)}
        for language in SYLLABLES
        for _ in range(docs_per_language)
    ]
    return make_df(spark, DOCUMENTS, rows)


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = make_df(
        spark,
        DOCUMENTS,
        [{"text": "unlabelled"}, {"lang": "xx"}, {"lang": "xx", "text": "123"}],
    )
    return fit_language_model(
        make_labelled_documents(spark, 1, 300).union(invalid_df), per_class=90
    )


def test_distinguishes_related_languages_within_family(spark, model):
    expected_families = {
        "romance": ["es", "it", "pt-BR"],
        "other": ["made-up"],
        "slavic": ["ru", "uk"],
    }
    assert {
        family: classifier.classes for family, classifier in model.languages.items()
    } == expected_families
    assert [
        len(classifier.weights)
        for classifier in (model.families, *model.languages.values())
    ] == [3, 3, 0, 1]
    predictions = identify_languages(
        make_labelled_documents(spark, 2, 100), model
    ).toPandas()
    assert (predictions.lang == predictions.lang_pred).mean() > 0.99
    assert predictions.score.between(0, 1).all()


def test_training_ignores_row_order_and_duplicates(spark, model):
    train_df = make_labelled_documents(spark, 1, 300)
    retrained_model = fit_language_model(
        train_df.union(train_df.limit(400)).repartition(5), per_class=90
    )
    assert np.array_equal(retrained_model.families.weights, model.families.weights)


def test_long_text_features_are_independent_of_window_size(monkeypatch):
    text = make_sentence(Random(3), "es", 500)
    expected = language_id.features(text)
    monkeypatch.setattr(language_id, "_WINDOW_BYTES", 97)
    assert np.array_equal(language_id.features(text), expected)


def test_handles_edge_case_rows(spark, model):
    rng = Random(4)
    mixed_language_text = make_sentence(rng, "es", 2000) + make_sentence(
        rng, "uk", 150_000
    )
    texts = [
        None,
        "",
        " 12 ?! 😀",
        mixed_language_text,
        *[make_sentence(rng, "it")] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "score lang_pred row"
    )
    rows = by_id(identify_languages(docs_df, model))
    assert [row["lang_pred"] for row in rows] == ["und", "und", "und", "uk", "it", "it"]
    assert [row["score"] for row in rows[:3]] == [0, 0, 0]
    filtered_df = filter_by_language_score(docs_df, model)
    assert by_id(filtered_df) == by_id(docs_df)[3:]
    assert not plan_uses_operator(filtered_df, "Exchange")


def test_handles_empty_and_single_language_training_sets(spark):
    docs_df = make_df(spark, DOCUMENTS, [{"doc_id": 1, "text": "word", "lang": "en"}])
    for train_df, expected in ((docs_df.limit(0), ("und", 0)), (docs_df, ("en", 1))):
        model = fit_language_model(train_df)
        assert (
            tuple(
                identify_languages(docs_df, model).select("lang_pred", "score").first()
            )
            == expected
        )
        assert identify_languages(docs_df.limit(0), model).count() == 0
        assert (
            filter_by_language_score(
                docs_df.union(make_documents_df(spark, ["1", None])), model
            ).count()
            == 1
        )


def test_held_out_accuracy_without_label_leakage(spark, corpus, tmp_path):
    is_held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in corpus]
    masked_docs = [
        doc | {"lang": "leak"} if held_out else doc
        for doc, held_out in zip(corpus, is_held_out, strict=True)
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    rows = by_id(queries.language_predictions(spark, str(tmp_path)))
    assert [row["held_out"] for row in rows] == is_held_out
    assert {row["lang_pred"] for row in rows} <= {"en", "de", "fr", "es", "und"}
    assert (
        np.mean(
            [
                row["lang_pred"] == doc["lang"]
                for doc, row in zip(corpus, rows)
                if row["held_out"]
            ]
        )
        > 0.97
    )
