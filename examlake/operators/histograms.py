"""Exact ranks and medians computed from histograms, avoiding a full sort of each group.

A histogram has one row per group and value, with the number of occurrences in ``frequency``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    percentile_approx,
    row_number,
    when,
)

from examlake.operators.joins import lookup_join


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count the rows per group and value, and add cumulative counts.

    ``below`` is the number of rows in the group with a smaller value, and ``total`` is the group's row count.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_count = F.sum("frequency").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("frequency").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("frequency"), *extra_aggs)
        .withColumns({"below": cumulative_count - col("frequency"), "total": total})
    )


def histogram_median(value_col: str) -> Column:
    """Return an aggregate expression for a histogram's median, averaging the middle two values for an even count."""
    is_middle_value = expr("total BETWEEN 2 * below AND 2 * (below + frequency)")
    return avg(when(is_middle_value, col(value_col)))


def with_median_clamp(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``clamped``, a low-cardinality column with exactly the same median per group as ``value_col``.

    A histogram of a high-cardinality column would be as large as the group itself. To avoid that, values
    are clamped to a narrow range around the median, found with a quantile sketch and ten times as wide
    as the sketch's error. ``df`` is scanned twice.
    """
    median_bounds = df.groupBy(*keys).agg(
        percentile_approx(value_col, [0.499, 0.501], 10_000).alias("middle")
    )
    clamped = least(greatest(value_col, get("middle", 0)), get("middle", 1))
    return (
        lookup_join(df, median_bounds, keys)
        .withColumn("clamped", clamped)
        .drop("middle")
    )


def with_group_position(
    df: DataFrame, keys: Sequence[str], bucket: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the group's ``total`` row count.

    ``bucket`` must range-partition each group consistently with ``order_by``. Each bucket is sorted
    independently, and a histogram of the buckets supplies its offset. ``df`` is scanned twice.
    """
    bucketed = df.withColumn("section", bucket)
    position_in_bucket = row_number().over(
        Window.partitionBy(*keys, "section").orderBy(*order_by)
    )
    return (
        lookup_join(
            bucketed, build_histogram(bucketed, keys, "section"), [*keys, "section"]
        )
        .withColumn("position", col("below") + position_in_bucket)
        .drop("section", "below", "frequency")
    )
