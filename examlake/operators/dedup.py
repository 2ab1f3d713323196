"""Event deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, isnull, when, xxhash64

from examlake.operators.joins import split_by_hashes
from examlake.schemas import EVENT_KEY


def dedup_by_keys(
    events: DataFrame, order_by: Sequence[Column | str], keys: Sequence[str] = EVENT_KEY
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Events with a null id can't be identified as duplicates, so they are all kept and bypass the shuffle.
    Spark also applies the rank filter before the shuffle, so each task emits at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    deduped = (
        events.filter(isnotnull("event_id"))
        .withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .drop("copy_no")
    )
    return deduped.unionByName(events.filter(isnull("event_id")))


def dedup_parsed_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate parsed lines, keeping the first by ``position``. Rejected lines and null ids are all kept.

    Unlike :func:`dedup_by_keys`, this scans its input only once, which avoids parsing it twice.
    """
    passthrough_key = when(isnotnull("reason") | isnull("event_id"), col("position"))
    row_number = F.row_number().over(
        Window.partitionBy(*EVENT_KEY, passthrough_key).orderBy("position")
    )
    return lines.withColumn("copy_no", row_number).filter("copy_no = 1").drop("copy_no")


def dedup_events(events: DataFrame, keys: Sequence[str] = EVENT_KEY) -> DataFrame:
    """Deduplicate stored events, keeping the row with the earliest processing time.

    Ties are broken by event time and then by the remaining columns, all ascending, so the result
    doesn't depend on input row order.
    """
    time_cols = ["process_ts", "event_time"]
    tiebreak_cols = [name for name in events.columns if name not in (*time_cols, *keys)]
    return dedup_by_keys(
        events, [asc_nulls_last(name) for name in (*time_cols, *tiebreak_cols)], keys
    )


def find_duplicate_hashes(events: DataFrame, key_hash: Column) -> DataFrame:
    """Return each ``hash`` shared by multiple events with a non-null id."""
    counts = (
        events.filter(isnotnull("event_id")).groupBy(key_hash.alias("hash")).count()
    )
    return counts.filter("count > 1").select("hash")


def dedup_with_hash_prefilter(events: DataFrame) -> DataFrame:
    """Like :func:`dedup_events`, but shuffle only key hashes and candidate duplicates. Rescans ``events``."""
    key_hash = xxhash64(*EVENT_KEY)
    candidate_duplicates, unique_events = split_by_hashes(
        events, key_hash, find_duplicate_hashes(events, key_hash)
    )
    return unique_events.unionByName(dedup_events(candidate_duplicates))
