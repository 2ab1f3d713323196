"""One-permutation MinHash document fingerprints, implemented with built-in Spark SQL expressions.

Each word shingle is hashed once. The high bits select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin takes the value of the first non-empty bin in its own random probe sequence
(Shrivastava, "Optimal Densification", 2017). Only a few low bits per bin are stored, and the similarity
estimate is corrected for the resulting random collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_position,
    bit_count,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from examlake.llm.columns import WORD_PATTERN, evaluate_once

# After this many probes hit empty bins, fall back to a random ranking, which only needs to scan non-empty bins.
DIRECT_PROBES = 6


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Computes fingerprints of ``bins`` values with ``bits`` bits each, from shingles of ``width`` lowercased words."""

    bins: int = 128
    bits: int = 4
    width: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "Bits must be 1, 2, 4, 8 or 16, and bins a power of two that fills 64 bits or more."
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text, packed into an array of 64-bit words.

        A text with fewer than ``width`` words forms one shingle, so null, empty and blank texts share a fingerprint.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
        hashes = evaluate_once(
            transform(words, lambda word: xxhash64(word)), self._shingle_hashes
        )
        return evaluate_once(
            evaluate_once(
                evaluate_once(sort_array(hashes), self._minima), self._densify
            ),
            self._pack,
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints' shingle sets. Return null if either is null."""
        low_bit_mask = lit(
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        ).cast("long")

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            shifted = (
                shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return bit_count(reduce(Column.bitwiseOR, shifted).bitwiseAND(low_bit_mask))

        n_mismatches = aggregate(
            zip_with(left, right, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - n_mismatches / (self.bins * (1 - 0.5**self.bits))
        return evaluate_once(
            estimate, lambda value: when(value < 0, 0.0).otherwise(value)
        )

    def _bin(self, value: Column) -> Column:
        return shiftrightunsigned(value, 65 - self.bins.bit_length()).cast("int")

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        starts = sequence(lit(0), greatest(size(word_hashes) - self.width, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(word_hashes, start + i) for i in range(self.width))
            ),
        )

    def _minima(self, sorted_hashes: Column) -> Column:
        """Return the minimum hash of each non-empty bin. The input is sorted, so each bin's hashes are contiguous."""
        return F.filter(
            sorted_hashes,
            lambda value, i: ~self._bin(value).eqNullSafe(
                self._bin(get(sorted_hashes, i - 1))
            ),
        )

    def _densify(self, minima: Column) -> Column:
        def index_by_bin(filled_bin_ids: Column) -> Column:
            bin_ids = sequence(lit(0), lit(self.bins - 1))
            return transform(
                bin_ids,
                lambda i: get(
                    minima, (array_position(filled_bin_ids, i) - 1).cast("int")
                ),
            )

        def fill_empty_bin(bins: Column, bin_id: Column) -> Column:
            probes = (
                get(bins, self._bin(xxhash64(bin_id, lit(attempt))))
                for attempt in range(DIRECT_PROBES)
            )
            ranks = transform(
                minima, lambda value: xxhash64(bin_id, self._bin(value) + DIRECT_PROBES)
            )
            min_rank_idx = evaluate_once(
                ranks, lambda values: array_position(values, array_min(values)) - 1
            )
            return coalesce(*probes, get(minima, min_rank_idx.cast("int")))

        sparse = evaluate_once(
            transform(minima, lambda value: self._bin(value)), index_by_bin
        )
        return evaluate_once(
            sparse,
            lambda bins: transform(
                bins, lambda value, i: coalesce(value, fill_empty_bin(bins, i))
            ),
        )

    def _pack(self, values: Column) -> Column:
        """Rehash each value with its bin index and pack the low bits into 64-bit words.

        Without the bin index, bins filled from the same source bin would all collide together.
        """
        bins_per_word = 64 // self.bits

        def append_bits(word: Column, bin_id: Column) -> Column:
            low_bits = xxhash64(get(values, bin_id), bin_id).bitwiseAND(
                (1 << self.bits) - 1
            )
            return shiftleft(word, self.bits).bitwiseOR(low_bits)

        starts = sequence(lit(0), lit(self.bins - 1), lit(bins_per_word))
        zero = lit(0).cast("long")
        return transform(
            starts,
            lambda start: aggregate(
                sequence(start, start + bins_per_word - 1), zero, append_bits
            ),
        )


def fingerprint_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def fingerprint_documents(
    docs_df: DataFrame,
    minhash: OnePermutationMinHash,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of ``text_col`` to every row as ``output_col``, without a shuffle.

    Null text is treated as empty, duplicate rows are preserved, and an existing ``output_col`` is overwritten.
    """
    return docs_df.withColumn(output_col, minhash.fingerprint(col(text_col)))
