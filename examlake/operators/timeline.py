"""Skew-tolerant time-ordered computations that avoid sending all rows of a key to one task.

Rows are pre-aggregated by key and time slot. A key's window partition contains only its slot aggregates,
so its size is bounded by the time range regardless of the key's row count.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag

from examlake.functions.events import has_event_time
from examlake.functions.times import (
    HOUR,
    SECOND,
    elapsed_micros,
    floor_micros,
    floor_time,
    to_micros,
)

# Maps column names to aggregate functions that can also merge their partial results: sum, min or max.
Aggregations = Mapping[str, Callable[[str], Column]]


def agg_columns(aggs: Aggregations) -> list[Column]:
    """Build aggregate expressions from ``aggs``, each aliased to its input column name."""
    return [agg_func(name).alias(name) for name, agg_func in aggs.items()]


def aggregate_time_slots(
    events: DataFrame, keys: Sequence[str], width: timedelta, *measures: Column
) -> DataFrame:
    """Aggregate timestamped events by key and ``slot`` into ``first_time``, ``last_time`` and ``measures``.

    Events in a slot are less than ``width`` apart, so longer inactivity gaps can only occur between slots.
    """
    return (
        events.filter(has_event_time())
        .groupBy(*keys, floor_time("event_time", width).alias("slot"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            *measures
        )
    )


def with_inactivity_gaps(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``pause``: the inactivity gap before each slot in microseconds, or null for a key's first slot."""
    previous_end = lag("last_time").over(Window.partitionBy(*keys).orderBy("slot"))
    return slots.withColumn("pause", elapsed_micros(previous_end, "first_time"))


def aggregate_following_rows(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Aggregations,
    widths: Sequence[timedelta] = (SECOND, HOUR),
) -> DataFrame:
    """Replace each column in ``aggs`` with its aggregate over strictly later rows with the same key.

    Rows are ordered by the column ``at``, in microseconds. Each slot of the first width is a separate window
    partition, ending in a carry row that holds the aggregate of all later slots. Carry rows are computed
    recursively from the slot aggregates, using the remaining ``widths``. Callers should collapse duplicate
    rows first, because rows with equal ``at`` share a slot.
    """
    if not widths:
        following_window = (
            Window.partitionBy(*keys)
            .orderBy(desc("at"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                name: agg_func(name).over(following_window)
                for name, agg_func in aggs.items()
            }
        )
    slotted = df.withColumn(
        "slot_end", floor_micros(col("at"), widths[0]) + to_micros(widths[0])
    )
    slot_aggregates = slotted.groupBy(*keys, col("slot_end").alias("at")).agg(
        *agg_columns(aggs)
    )
    carry_rows = aggregate_following_rows(
        slot_aggregates, keys, aggs, widths[1:]
    ).withColumn("slot_end", col("at"))
    aggregated = aggregate_following_rows(
        slotted.unionByName(carry_rows, allowMissingColumns=True),
        [*keys, "slot_end"],
        aggs,
        (),
    )
    return aggregated.filter("at < slot_end").drop("slot_end")
