"""BPE encoding and decoding of DataFrames, each in a single pass without a shuffle.

Every input row produces one output row, including duplicate rows and rows with null ids. A null text or token
id list is treated as empty, texts are never truncated, and all other columns are dropped.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from examlake.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    split_batch_by_weight,
    split_batches_by_text_size,
    to_binary_array,
)
from examlake.llm.bpe.codec import Codec
from examlake.llm.columns import sanitize_utf8
from examlake.llm.memory import with_memory_release

# Larger slices benefit more from word deduplication, but working memory is about 30x the slice size.
SLICE_BYTES = 3 << 20
SLICE_TOKENS = 1 << 20


def _schema_with_doc_id(df: DataFrame, columns_ddl: str) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}, {columns_ddl}"


def encode_documents(docs: DataFrame, codec: Codec) -> DataFrame:
    """Encode each document's ``text``, returning ``doc_id`` and ``token_ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": codec.encode(batch["text"])}
            )

    return docs.select("doc_id", sanitize_utf8()).mapInArrow(
        with_memory_release(encode), _schema_with_doc_id(docs, "token_ids array<int>")
    )


def decode_documents(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Decode each document's ``token_ids``, returning ``doc_id`` and ``text``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in split_batch_by_weight(
                input_batch, list_lengths(input_batch["token_ids"]), SLICE_TOKENS
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "text": codec.decode(batch["token_ids"]),
                    }
                )

    return encoded.select("doc_id", "token_ids").mapInArrow(
        with_memory_release(decode), _schema_with_doc_id(encoded, "text string")
    )


def round_trip_documents(docs: DataFrame, codec: Codec) -> DataFrame:
    """Encode each text and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit integers, the format
    used by training shards) and ``decoded``, the text as a model would see it.
    """

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, SLICE_BYTES):
            token_ids = codec.encode(batch["text"])
            token_counts = list_lengths(token_ids)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": pa.array(token_counts, pa.int64()),
                    "packed_ids": to_binary_array(
                        token_ids.flatten().to_numpy().astype("<u4"),
                        lengths_to_offsets(token_counts),
                    ),
                    "decoded": codec.decode(token_ids),
                }
            )

    schema = _schema_with_doc_id(
        docs, "n_tokens long, packed_ids binary, decoded string"
    )
    return docs.select("doc_id", sanitize_utf8()).mapInArrow(
        with_memory_release(encode_and_decode), schema
    )
