"""Tests that every stage of the corpus pipeline is applied. The injected credential is a fake test value."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

import corpus_pipeline
from examlake.llm.bpe.codec import Codec
from examlake.llm.queries import VOCABULARY_FILE
from examlake.runtime import write_through
from tests.building import make_arrow_table, make_df
from tests.llm.building import DOCUMENTS, by_id, with_conflicting_columns

SECRET = "7d20c9e4b1f85a36c0"


def run_pipeline(spark, input_dir, rows: list[dict]):
    pq.write_table(make_arrow_table(DOCUMENTS, rows), input_dir / "documents.parquet")
    return corpus_pipeline.run(spark, str(input_dir))


def test_each_stage_consumes_previous_stage_output(
    spark, corpus, tmp_path, monkeypatch
):
    stage_outputs = []

    def write_through_spy(df):
        stage_outputs.append(write_through(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "write_through", write_through_spy)
    base_doc = max(corpus, key=lambda doc: len(set(doc["text"].split())))
    reversed_text = " ".join(base_doc["text"].split()[:-100:-1])
    texts = [
        None,
        "12 34",
        base_doc["text"],
        base_doc["text"] + " and more",
        f"{reversed_text} password={SECRET}",
    ]
    injected_docs = [
        base_doc | {"doc_id": 10**6 + i, "text": text, "source": "rare"}
        for i, text in enumerate(texts)
    ]
    encoded = by_id(run_pipeline(spark, tmp_path, corpus + injected_docs))
    assert all(df.dtypes == list(DOCUMENTS.items()) for df in stage_outputs[:4])
    language_filtered, deduped, redacted, mixed = map(by_id, stage_outputs[:4])

    assert [
        doc["text"] for doc in language_filtered if doc["source"] == "rare"
    ] == texts[2:]
    assert len(language_filtered) > 0.99 * len(corpus)
    assert [doc["text"] for doc in deduped if doc["source"] == "rare"] == texts[4:]
    assert len({doc["text"] for doc in deduped}) == len(deduped) > 0.85 * len(corpus)
    assert [doc["doc_id"] for doc in redacted] == [doc["doc_id"] for doc in deduped]
    assert redacted[-1]["text"].endswith("password=[REDACTED]")
    assert all(doc["n_chars"] == len(doc["text"]) for doc in redacted)
    assert set(Counter(doc["doc_id"] for doc in mixed).values()) == {1, 2}
    n_words_before, n_words_after = (
        sum(len(doc["text"].split()) for doc in docs) for docs in (redacted, mixed)
    )
    assert 1.48 < n_words_after / n_words_before < 1.52
    expected = (
        Codec.load(VOCABULARY_FILE)
        .encode(pa.array(doc["text"] for doc in mixed))
        .to_pylist()
    )
    assert [(row["token_ids"], row["n_tokens"]) for row in encoded] == [
        (ids, len(ids)) for ids in expected
    ]


def test_every_stage_handles_edge_case_rows(spark):
    one_word_doc = {"doc_id": 3, "text": "word", "lang": "en"}
    rows = [
        {},
        {"doc_id": 2, "text": ""},
        one_word_doc,
        one_word_doc,
        {"text": "long " * 200_000},
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS, rows), "row score copies token_ids n_tokens"
    )
    # Intentionally append an invalid UTF-8 byte to the long text.
    docs_df = docs_df.withColumn(
        "text", expr("if(doc_id IS NULL, text || string(X'FF'), text)")
    )
    stage_outputs = [stage(spark, docs_df, "") for _, stage in corpus_pipeline.STAGES]
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs[:-1])
    ids_by_stage = [
        [row["doc_id"] for row in by_id(df.select("doc_id"))] for df in stage_outputs
    ]
    assert ids_by_stage[:3] == [[None, 3, 3], [None, None, 2, 3], [None, None, 2, 3, 3]]
    assert set(ids_by_stage[3]) == {None, 3}
    assert ids_by_stage[4] == ids_by_stage[2]


def test_handles_empty_corpus(spark, tmp_path):
    result_df = run_pipeline(spark, tmp_path, [])
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "token_ids", "n_tokens"],
        0,
    )


def test_handles_all_null_columns(spark, tmp_path):
    pq.write_table(
        pa.table(dict.fromkeys(DOCUMENTS, [None, None])), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_limit_arrow_batch_size_for_long_texts(spark, settings):
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    docs_df = spark.range(300, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) || id AS text"
    )
    corpus_pipeline.encode(spark, docs_df, "")
    sizes_df = docs_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    max_batch_bytes, total_bytes = sizes_df.agg(F.max("n"), F.sum("n")).first()
    assert max_batch_bytes < 5 << 20
    assert total_bytes > 300 * 100_000
