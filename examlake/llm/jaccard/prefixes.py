"""Adaptive prefix filtering, based on Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012).

Sort every set by the same global order, rarest shingle first. Two sets that overlap in at least ``a``
shingles share ``l`` of their first ``size - a + l``. A higher level ``l`` reads more posting lists but
leaves fewer candidates to verify. Each set uses the level with the lowest estimated cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from examlake.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    iter_sorted_groups,
    concat_ranges,
)
from examlake.llm.jaccard.shingles import SharedShingles

MAX_LEVEL = 8
BATCH_SHINGLES = 1 << 20

PROFILE_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "size": pa.int64(),
        "level": pa.int64(),
        "shingles": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "n_leading": pa.int64(),
        "anchor": pa.int64(),
        "typicality": pa.float64(),
    }
)
LINK_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64(), "links": pa.int64()})


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix lengths and the similarity check for one threshold, using exact integer arithmetic."""

    threshold: Fraction

    def prefix_length(self, size):
        """Return the level-1 prefix length, which guarantees an overlap with every similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
            + 1
        )

    def leading_length(self, size):
        """Return the shorter prefix length that guarantees an overlap with similar sets of equal or greater size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // (denominator + numerator) + 1

    def is_similar(self, overlap, size, other_size):
        """Return whether sets with these sizes and this overlap meet the threshold."""
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def cheapest_level(self, size: int, frequencies: np.ndarray) -> int:
        """Return the lowest-cost level for a set, given its shared shingles' ``frequencies`` in ascending order.

        Filtering reads every posting of the prefix. Each candidate requires ``level`` postings, and verifying it
        takes about ``size`` steps.
        """
        n_shared_in_prefix = self.prefix_length(size) - (size - len(frequencies))
        posting_counts = np.cumsum(
            frequencies[: n_shared_in_prefix + MAX_LEVEL - 1] - 1, dtype=np.float64
        )[n_shared_in_prefix - 1 :]
        levels = np.arange(1, len(posting_counts) + 1)
        return int(levels[np.argmin(posting_counts + posting_counts / levels * size)])

    def profile(self, sets: Iterator[SharedShingles]) -> Iterator[pa.RecordBatch]:
        """Sort each set and choose its level. Sets with no shared prefix shingle cannot match and are skipped."""
        rows, n_buffered_shingles = [], 0
        for key, size, shingles, frequencies in sets:
            n_unique = size - len(shingles)
            n_shared_in_prefix = self.prefix_length(size) - n_unique
            if n_shared_in_prefix <= 0:
                continue
            order = np.lexsort((shingles, frequencies))
            shingles = shingles[order]
            frequencies = frequencies[order]
            rows.append(
                {
                    "key": key,
                    "size": size,
                    "level": self.cheapest_level(size, frequencies),
                    "shingles": shingles.tobytes(),
                    "prefix": shingles[:n_shared_in_prefix],
                    "n_leading": self.leading_length(size) - n_unique,
                    "anchor": shingles.min(),
                    "typicality": float(np.log(frequencies).sum()) / size,
                }
            )
            n_buffered_shingles += len(shingles)
            if n_buffered_shingles >= BATCH_SHINGLES:
                yield pa.RecordBatch.from_pylist(rows, PROFILE_SCHEMA)
                rows, n_buffered_shingles = [], 0
        yield pa.RecordBatch.from_pylist(rows, PROFILE_SCHEMA)


class BlockIndex:
    """An inverted index over the prefixes of one block's sets. Each posting stores the minimum level that uses it."""

    def __init__(
        self,
        scheme: PrefixScheme,
        sizes: np.ndarray,
        shingles: np.ndarray,
        counts: np.ndarray,
    ):
        self.scheme = scheme
        self.sizes = sizes
        self.counts = counts
        self.starts = lengths_to_offsets(counts)[:-1]
        self.codes, vocabulary = pd.factorize(shingles)
        self.vocabulary = pd.Index(vocabulary)
        n_shared_in_prefix = scheme.prefix_length(sizes) - (sizes - counts)
        n_indexed = np.minimum(n_shared_in_prefix + MAX_LEVEL - 1, counts)
        positions = concat_ranges(self.starts, n_indexed)
        set_indices = np.repeat(np.arange(len(sizes)), n_indexed)
        order = np.argsort(self.codes[positions], kind="stable")
        self.owners = set_indices[order]
        self.levels = (positions - (self.starts + n_shared_in_prefix)[set_indices] + 2)[
            order
        ]
        # Add one extra slot so that code -1 (an unknown shingle) maps to an empty posting list.
        self.list_sizes = np.bincount(
            self.codes[positions], minlength=len(vocabulary) + 1
        )
        self.list_starts = lengths_to_offsets(self.list_sizes)[:-1]
        self.marks = np.zeros(len(vocabulary) + 1, bool)

    def candidates(self, codes: np.ndarray, size: int, level: int) -> np.ndarray:
        """Return the sets that pass the length filter and share at least ``level`` prefix shingles with the probe."""
        prefix = codes[
            : self.scheme.prefix_length(size) - (size - len(codes)) + level - 1
        ]
        postings = concat_ranges(self.list_starts[prefix], self.list_sizes[prefix])
        prefix_matches = np.flatnonzero(
            np.bincount(self.owners[postings[self.levels[postings] <= level]]) >= level
        )
        return prefix_matches[
            self.scheme.is_similar(
                np.minimum(size, self.sizes[prefix_matches]),
                size,
                self.sizes[prefix_matches],
            )
        ]

    def verified(
        self, codes: np.ndarray, size: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to the probe meets the threshold."""
        if not len(candidates):
            return candidates
        counts = self.counts[candidates]
        self.marks[codes] = True
        hits = self.marks[self.codes[concat_ranges(self.starts[candidates], counts)]]
        self.marks[codes] = False
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(counts)[:-1], dtype=np.int64
        )
        return candidates[
            self.scheme.is_similar(overlaps, size, self.sizes[candidates])
        ]


class BlockJoin:
    """Probes one block's sets and emits a spanning forest of the matches instead of all matching pairs.

    If ``exhaustive``, every pair is verified once, from its smaller set, and the matches are counted.
    Otherwise, sets already known to be in the same component are not compared.
    """

    def __init__(
        self, scheme: PrefixScheme, build_side: pa.RecordBatch, exhaustive: bool
    ):
        self.index = BlockIndex(
            scheme,
            build_side["size"].to_numpy(),
            *from_binary_array(build_side["shingles"], np.int64)
        )
        self.exhaustive = exhaustive
        self.nodes = build_side["node"].to_numpy()
        self.copies = build_side["copies"].to_numpy()
        self.first_labels = build_side["label"].to_numpy()
        self.labels = self.first_labels.copy()
        self.links = np.zeros(len(self.nodes), np.int64)

    def probe(self, probes: pa.RecordBatch, are_residents: bool) -> pa.RecordBatch:
        """Probe the index and return label edges (``node``, ``other``) and partial counts (``node``, ``links``)."""
        shingles, counts = from_binary_array(probes["shingles"], np.int64)
        probe_codes = np.split(
            self.index.vocabulary.get_indexer(shingles),
            lengths_to_offsets(counts)[1:-1],
        )
        results = []
        for i, (row, codes) in enumerate(
            zip(probes.drop_columns("shingles").to_pylist(), probe_codes, strict=True)
        ):
            label = self.labels[i] if are_residents else row["label"]
            candidates = self.index.candidates(codes, row["size"], row["level"])
            matches = self.index.verified(
                codes, row["size"], candidates[self._needed(candidates, row, label)]
            )
            if not len(matches):
                continue
            labels_to_merge = self.labels[
                np.append(matches, i) if are_residents else matches
            ]
            self.labels[np.isin(self.labels, labels_to_merge)] = labels_to_merge.min()
            if not are_residents:
                results.append({"node": label, "other": labels_to_merge.min()})
            if self.exhaustive:
                self.links[matches] += row["copies"]
                results.append(
                    {"node": row["node"], "links": self.copies[matches].sum()}
                )
        return pa.RecordBatch.from_pylist(results, LINK_SCHEMA)

    def _needed(self, candidates: np.ndarray, probe: dict, label: int) -> np.ndarray:
        if not self.exhaustive:
            return self.labels[candidates] != label
        sizes = self.index.sizes[candidates]
        return (sizes > probe["size"]) | (sizes == probe["size"]) & (
            self.nodes[candidates] > probe["node"]
        )

    def summary(self) -> pa.RecordBatch:
        """Return the label changes and match counts accumulated for the build side."""
        label_changes = {
            pair
            for pair in zip(self.first_labels, self.labels, strict=True)
            if pair[0] != pair[1]
        }
        rows = [
            {"node": old_label, "other": new_label}
            for old_label, new_label in label_changes
        ]
        rows += [
            {"node": self.nodes[i], "links": self.links[i]}
            for i in np.flatnonzero(self.links)
        ]
        return pa.RecordBatch.from_pylist(rows, LINK_SCHEMA)


def join_blocks(
    batches: Iterator[pa.RecordBatch], scheme: PrefixScheme, exhaustive: bool
) -> Iterator[pa.RecordBatch]:
    """Index each task's build rows, then stream the probe rows that follow them against the index.

    The build side is also self-joined in the one task per block that has ``is_self_join`` set.
    """
    for task_batches in iter_sorted_groups(batches, "task"):
        sides = iter_sorted_groups(task_batches, "is_guest")
        build_side = pa.concat_batches(list(next(sides)))
        block_join = BlockJoin(scheme, build_side, exhaustive)
        if build_side["is_self_join"][0].as_py():
            yield block_join.probe(build_side, are_residents=True)
        for probe_batch in next(sides, ()):
            yield block_join.probe(probe_batch, are_residents=False)
        yield block_join.summary()
