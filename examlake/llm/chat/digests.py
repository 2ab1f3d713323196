"""Digests of formatted conversations, used to validate a training set against its source."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

ROWS_PER_BATCH = 10_000

DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_COUNT_COLUMNS = "n_turns", "loss_chars", "formatted_chars"
_DIGEST_COLUMNS = {"turns_text": "turns_sha256", "loss_text": "loss_sha256"}


def digest_conversations(parts_df: DataFrame) -> DataFrame:
    """Aggregate ``read_conversations`` output into one ``DIGEST_SCHEMA`` row per ``conv_id``, including null.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes all text
    selected by the loss mask. Single-part conversations are hashed before the shuffle, so only multi-part text is
    shuffled. That text is hashed incrementally, part by part, so no conversation has to fit in memory.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    is_single_part = F.col("n_parts") == 1
    part_stats_df = parts_df.withColumn("turns_text", array_join(lines, "")).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        length("loss_text").alias("loss_chars"),
        length("formatted").alias("formatted_chars"),
        *(
            when(is_single_part, sha2(col, 256)).alias(digest_col)
            for col, digest_col in _DIGEST_COLUMNS.items()
        ),
        *(
            when(~is_single_part, F.col(col).cast("binary")).alias(col)
            for col in _DIGEST_COLUMNS
        ),
    )
    sorted_df = part_stats_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(_digest_batches, from_arrow_schema(DIGEST_SCHEMA))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    totals = Counter()
    hashers = {col: hashlib.sha256() for col in _DIGEST_COLUMNS}
    for part in parts:
        if part["turns_sha256"]:
            return part
        totals.update({col: part[col] for col in _COUNT_COLUMNS})
        for col, hasher in hashers.items():
            hasher.update(part[col])
    return {"conv_id": conv_id, **totals} | {
        _DIGEST_COLUMNS[col]: hasher.hexdigest() for col, hasher in hashers.items()
    }
