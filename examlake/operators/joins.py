"""Skew-tolerant many-to-one joins.

Spark broadcasts a side that is below the broadcast threshold. Otherwise it shuffles both sides, and
adaptive query execution (AQE) splits skewed partitions. AQE can only do so when both inputs come directly
from their own shuffles and no downstream operator relies on the join's partitioning. A plain equi-join with
an aggregate on the same key doesn't qualify. A null-safe join does, as it partitions by derived expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 8-byte key hashes to broadcast (about 100 MB as a hash table).
MAX_BROADCAST_KEYS = 2_000_000
# Maximum number of 64-bit words in a broadcast bitmap of key hashes.
BITMAP_WORDS = 1 << 19


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``table`` on ``keys`` and the optional extra condition ``where``.

    Keys are compared with null-safe equality. Only the key columns from ``df`` are kept.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    if where is not None:
        condition &= where
    return df.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` have a match in ``other_df``."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` have no match in ``other_df``."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def prefilter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` before a shuffle, keeping at least the rows whose ``keys`` occur in ``other_df``.

    Triggers a count of ``other_df``. If it is small enough, its key hashes are broadcast as a filter;
    otherwise ``df`` is returned unchanged.
    """
    if other_df.count() > MAX_BROADCAST_KEYS:
        return df
    key_hashes = other_df.select(xxhash64(*keys).alias("wanted_hash"))
    return df.join(
        broadcast(key_hashes), xxhash64(*keys) == col("wanted_hash"), "left_semi"
    )


def split_by_hashes(
    df: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``key_hash`` against ``hashes["hash"]``.

    Broadcasts a bounded-size bitmap to avoid shuffling ``df``. False positives increase with the number of hashes.
    """

    def word_index(value: Column) -> Column:
        return pmod(shiftright(value, 6), lit(BITMAP_WORDS))

    def bit_mask(value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )

    bitmap = hashes.groupBy(word_index(col("hash")).alias("_word")).agg(
        bit_or(bit_mask(col("hash"))).alias("_bits")
    )
    joined = df.join(broadcast(bitmap), word_index(key_hash) == col("_word"), "left")
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask(key_hash)) != 0
    return joined.filter(is_set).drop("_word", "_bits"), joined.filter(~is_set).drop(
        "_word", "_bits"
    )
