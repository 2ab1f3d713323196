"""Convert raw documents to training tokens: identify languages, deduplicate, redact, mix and encode.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
return the ``documents`` columns and pass through any extra columns, regardless of name. Empty input produces
empty output, and texts are never truncated.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from examlake.llm.bpe.codec import Codec
from examlake.llm.bpe.encoding import encode_documents
from examlake.llm.jaccard.join import drop_near_duplicates
from examlake.llm.language_id import fit_language_model, filter_by_language_score
from examlake.llm.memory import limit_arrow_batches
from examlake.llm.mixing import mix_sources
from examlake.llm.queries import MIX_CONFIG, VOCABULARY_FILE
from examlake.llm.secrets.forest import fit_secret_model
from examlake.llm.secrets.scan import redact_secrets
from examlake.llm.secrets.starter import generate_starter_findings
from examlake.llm.tables import read_table
from examlake.runtime import session_builder, write_through


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no text, no letters or no clear language. Duplicate rows are all kept or all dropped.

    The model is trained on the documents' own labels and scores labeled and unlabeled documents alike.
    """
    limit_arrow_batches(spark)
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates.

    Null IDs sort last, texts with no words do not match each other, and identical rows are reduced to one.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for redacted documents. No rows are dropped."""
    limit_arrow_batches(spark)
    return redact_secrets(docs, fit_secret_model(generate_starter_findings(spark)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to meet its target. Upsampled copies keep their original ID.

    Null is treated as its own source, every duplicate row is counted, and documents with no words are dropped.
    """
    return mix_sources(docs, **MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each input row. Null text produces no tokens."""
    limit_arrow_batches(spark)
    return encode_documents(docs, Codec.load(VOCABULARY_FILE)).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written as Parquet to shared scratch storage and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents.parquet into training tokens."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(
        session_builder("corpus-pipeline").getOrCreate(), arguments.data_dir
    ).write.parquet(arguments.output_dir)
