"""Convert texts to distinct shingle sets and count each shingle's frequency across the corpus.

Shingles are 64-bit hashes. A set is keyed by an 80-bit digest and its size, so duplicate texts map to one set.
Texts are read twice and never shuffled. Shingles are packed, many per row, and shuffled to buckets for
counting. Only those shared by multiple sets are shuffled back. The rest cannot appear in any intersection,
so the join only needs their count.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, xxhash64
from pyspark.sql.types import StructType

from examlake.llm.arrays import (
    from_binary_array,
    list_lengths,
    lengths_to_offsets,
    find_run_boundaries,
    iter_sorted_groups,
    split_batches_by_text_size,
    to_binary_array,
)
from examlake.llm.memory import with_memory_release
from examlake.runtime import write_through

SET_KEY_DTYPE = np.dtype([("home", "<u4"), ("digest", "V6"), ("size", "<u4")])
SLICE_BYTES = 2 << 20
# Target number of shingles that one task counts at a time.
BUCKET_SHINGLES = 3_000_000
# Shingles that occur at least this often in one slice are hot key candidates. Only the most frequent are kept.
HOT_SHINGLES_PER_SLICE = 8
MAX_HOT_SHINGLES = 1 << 18
# The most duplicated texts are deduplicated before the shuffle. The rest are deduplicated within each bucket.
MAX_HOT_SETS = 1 << 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PACKED_SCHEMA = "bucket long, keys binary, counts binary, shingles binary"


class SharedShingles(NamedTuple):
    """The shingles that a set shares with others. A shingle has the same frequency in every set."""

    key: bytes
    size: int
    shingles: np.ndarray
    frequencies: np.ndarray


ProfileFunction = Callable[[Iterator[SharedShingles]], Iterator[pa.RecordBatch]]


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-blank text under ``width`` words has one shingle."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = tokens.dictionary.to_numpy(zero_copy_only=False)
    indices = tokens.indices.to_numpy()
    is_word = (vocabulary != b"")[indices]
    word_counts = np.diff(
        lengths_to_offsets(is_word)[lengths_to_offsets(list_lengths(token_lists))]
    )

    # Zero-pad each text so that shingles never cross document boundaries.
    padded = np.zeros(word_counts.sum() + (len(word_counts) + 1) * width, np.uint64)
    positions = np.arange(word_counts.sum()) + np.repeat(
        np.arange(len(word_counts)) * width, word_counts
    )
    padded[positions] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
    )[indices[is_word]]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    starts = lengths_to_offsets(word_counts + width)[:-1]
    sorted_shingles = (
        np.sort(hashes[start : start + size].view(np.int64))
        for start, size in zip(starts, sizes, strict=True)
    )
    return [
        shingles[find_run_boundaries(shingles)[:-1]] for shingles in sorted_shingles
    ]


def _compute_set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())[
        : SET_KEY_DTYPE.itemsize - 4
    ] + len(shingles).to_bytes(4, "little")


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return keys["home"].astype(np.int64) % n_buckets


def _pack(
    buckets: np.ndarray, set_indices: np.ndarray, keys: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per bucket, with the set keys, the entry count per set and the entry values."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    set_indices = set_indices[order]
    bucket_offsets = find_run_boundaries(buckets)
    run_offsets = find_run_boundaries(buckets * len(keys) + set_indices)
    bucket_run_offsets = np.searchsorted(run_offsets, bucket_offsets)
    columns = {
        "bucket": buckets[bucket_offsets[:-1]],
        "keys": to_binary_array(
            keys[set_indices[run_offsets[:-1]]], bucket_run_offsets
        ),
        "counts": to_binary_array(
            np.diff(run_offsets).astype(np.int32), bucket_run_offsets
        ),
    }
    return pa.record_batch(
        columns
        | {
            name: to_binary_array(column[order], bucket_offsets)
            for name, column in values.items()
        }
    )


def _unpack_bucket(
    batches: Iterable[pa.RecordBatch], **dtypes: type
) -> tuple[np.ndarray, ...]:
    """Return a bucket's distinct set keys, the key index of each entry and the value columns."""
    dtypes = {"keys": SET_KEY_DTYPE, "counts": np.int32} | dtypes
    chunks = [
        [from_binary_array(batch[name], dtype)[0] for name, dtype in dtypes.items()]
        for batch in batches
    ]
    keys, counts, *columns = map(np.concatenate, zip(*chunks, strict=True))
    keys = to_binary_array(keys, np.arange(len(keys) + 1)).dictionary_encode()
    return (
        from_binary_array(keys.dictionary, SET_KEY_DTYPE)[0],
        np.repeat(keys.indices.to_numpy(), counts),
        *columns,
    )


def _summarize_slices(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice, with its documents' set keys and sizes and its hot shingle candidates."""
    for batch in split_batches_by_text_size(batches, SLICE_BYTES):
        sets = compute_shingle_sets(batch["text"], width)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        is_frequent = counts >= HOT_SHINGLES_PER_SLICE
        keys = pa.array(map(_compute_set_key, sets), pa.binary())
        sizes = pa.array(map(len, sets), pa.int64())
        members = (
            batch.drop_columns("text")
            .append_column("key", keys)
            .append_column("n_shingles", sizes)
        )
        list_columns = {
            "members": members.to_struct_array(),
            "crowded": pa.StructArray.from_arrays(
                [shingles[is_frequent], counts[is_frequent]], ["shingle", "frequency"]
            ),
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(rows)], rows)
                for name, rows in list_columns.items()
            }
        )


@dataclass(frozen=True)
class _ShingleCounter:
    """Map and reduce sides of the shingle count. Hot shingles are precounted and partitioned by set to avoid skew."""

    width: int
    n_buckets: int
    hot: pd.Index
    hot_frequencies: np.ndarray
    senders: dict[bytes, int | None]

    def _sets_to_send(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict[bytes, np.ndarray]]:
        emitted_keys = set()
        for batch in split_batches_by_text_size(batches, SLICE_BYTES):
            sets, doc_ids = {}, batch["doc_id"].tolist()
            for doc_id, shingles in zip(
                doc_ids, compute_shingle_sets(batch["text"], self.width), strict=True
            ):
                if (
                    key := _compute_set_key(shingles)
                ) not in emitted_keys and self.senders.get(key, doc_id) == doc_id:
                    sets[key] = shingles
            emitted_keys.update(key for key in sets if key in self.senders)
            yield sets

    def scatter(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in filter(None, self._sets_to_send(batches)):
            keys = np.frombuffer(b"".join(sets), SET_KEY_DTYPE)
            shingles = np.concatenate(list(sets.values()))
            set_indices = np.repeat(
                np.arange(len(sets)),
                [len(shingle_set) for shingle_set in sets.values()],
            )
            buckets = shingles % self.n_buckets
            is_hot = self.hot.get_indexer(shingles) >= 0
            buckets[is_hot] = _assign_buckets(keys, self.n_buckets)[set_indices[is_hot]]
            yield _pack(buckets, set_indices, keys, shingles=shingles)

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in iter_sorted_groups(batches, "bucket"):
            keys, set_indices, shingles = _unpack_bucket(bucket, shingles=np.int64)
            repeated_shingles = pd.Index(
                pd.unique(np.concatenate([self.hot, _find_duplicates(shingles)]))
            )
            codes = repeated_shingles.get_indexer(shingles)
            repeated_positions = np.flatnonzero(codes >= 0)
            entries = np.sort(
                set_indices[repeated_positions].astype(np.int64) << 32
                | codes[repeated_positions]
            )
            entries = entries[find_run_boundaries(entries)[:-1]]
            set_indices = entries >> 32
            codes = entries & 0xFFFFFFFF
            frequencies = np.bincount(codes, minlength=len(repeated_shingles)).astype(
                np.float32
            )
            frequencies[: len(self.hot)] = self.hot_frequencies
            is_shared = frequencies[codes] > 1
            set_indices = set_indices[is_shared]
            codes = codes[is_shared]
            target_buckets = _assign_buckets(keys, self.n_buckets)[set_indices]
            yield _pack(
                target_buckets,
                set_indices,
                keys,
                shingles=repeated_shingles.to_numpy()[codes],
                frequencies=frequencies[codes],
            )


def _collect_shared_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[SharedShingles]:
    for bucket in iter_sorted_groups(batches, "bucket"):
        keys, set_indices, shingles, frequencies = _unpack_bucket(
            bucket, shingles=np.int64, frequencies=np.float32
        )
        order = np.argsort(set_indices, kind="stable")
        for key, (start, end) in zip(
            keys, pairwise(find_run_boundaries(set_indices[order])), strict=True
        ):
            positions = order[start:end]
            yield SharedShingles(
                key.tobytes(),
                int(key["size"]),
                shingles[positions],
                frequencies[positions],
            )


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]


def _partition_by_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition into one partition per bucket."""
    return df.repartitionById(n_buckets, col("bucket").cast("int"))


def count_shingles(
    docs: DataFrame, width: int, profile_fn: ProfileFunction, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each row's ``doc_id``, ``text_hash``, ``key`` and ``n_shingles``, and the set profiles.

    ``profile_fn`` builds the profiles from the sets that share shingles, as record batches matching ``schema``.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    slice_summaries = write_through(
        docs.select("doc_id", xxhash64("text").alias("text_hash"), "text").mapInArrow(
            with_memory_release(partial(_summarize_slices, width=width)),
            "members array<struct<doc_id long, text_hash long, key binary, n_shingles long>>, "
            "crowded array<struct<shingle long, frequency long>>",
        )
    )
    members = slice_summaries.select(inline("members"))
    hot_candidates = (
        slice_summaries.select(inline("crowded"))
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
    )
    hot_shingles = (
        hot_candidates.orderBy(desc("frequency"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        math.ceil(total_shingles / BUCKET_SHINGLES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    duplicate_sets = (
        members.groupBy("key")
        .agg(F.min("doc_id").alias("sender"), F.count("*").alias("n"))
        .where("n > 1")
    )
    canonical_ids = {
        bytes(key): doc_id
        for key, doc_id, _ in duplicate_sets.orderBy(desc("n"), "key").take(
            MAX_HOT_SETS
        )
    }
    counter = _ShingleCounter(
        width,
        n_buckets,
        pd.Index(hot_shingles["shingle"].to_numpy()),
        hot_shingles["frequency"].to_numpy(),
        canonical_ids,
    )

    scattered = docs.mapInArrow(with_memory_release(counter.scatter), _PACKED_SCHEMA)
    shared_shingles = _partition_by_bucket(scattered, n_buckets).mapInArrow(
        with_memory_release(counter.count), f"{_PACKED_SCHEMA}, frequencies binary"
    )
    build_profiles = with_memory_release(
        lambda batches: profile_fn(_collect_shared_shingles(batches))
    )
    return members, _partition_by_bucket(shared_shingles, n_buckets).mapInArrow(
        build_profiles, schema
    )
