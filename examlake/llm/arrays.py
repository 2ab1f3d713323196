"""NumPy and Arrow helpers for tasks. A ragged array is a flat array of values and the lengths of its rows."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row of a ragged array starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """A ragged array as Arrow lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list, with 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate the first ``counts[0]`` lists, then the next ``counts[1]``, and so on."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(counts)), lists.values
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``values`` between consecutive ``offsets``, without a copy."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def from_binary_array(
    blobs: pa.Array, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binary values without nulls as a ragged array of ``dtype``, without a copy."""
    if not len(blobs):
        return np.empty(0, dtype), np.empty(0, np.int64)
    blobs = blobs.cast(pa.large_binary())
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def split_batch_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, budget: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices that exceed ``budget`` by at most their last row."""
    for start, end in pairwise(
        find_run_boundaries(lengths_to_offsets(weights)[:-1] // budget)
    ):
        yield batch.slice(start, end - start)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of ``text``, which bounds a task's working memory."""
    for batch in batches:
        yield from split_batch_by_weight(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Stream the batches of each value of an integer column by which the partition is sorted."""

    def runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(find_run_boundaries(keys)):
                yield keys[start], batch.slice(start, end - start)

    for _, group in groupby(runs(), itemgetter(0)):
        yield map(itemgetter(1), group)
