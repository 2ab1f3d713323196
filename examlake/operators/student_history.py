"""SCD Type 2 student dimension. Each version is valid over ``[start_date, end_date)``.

A student has at most one version per day, so per-student window partitions are bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    unix_date,
)

from examlake.operators.joins import lookup_join
from examlake.runtime import write_through
from examlake.schemas import STUDENT_RECORD

# Blocks of up to 2**22 days cover dates beyond the year 9999.
_MAX_BLOCK_LEVEL = 22
# Long histories are searched in chunks of this many periods, identified by the ``chapter`` column.
_PERIODS_PER_CHUNK = 64


def is_valid_update() -> Column:
    """Check that a roster update has both a student ID and an effective date."""
    return isnotnull("student_id") & isnotnull("effective_date")


def merge_updates(students: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge valid ``updates`` into the dimension, producing a history without gaps or overlaps.

    For each student and date, the highest update ID wins, and any update overrides the stored version.
    Unchanged records don't create a new version. Backdated updates are inserted by effective date.
    """
    record = struct(*STUDENT_RECORD).alias("record")
    stored = students.select("student_id", "start_date", record)
    incoming = updates.filter(is_valid_update()).select(
        "student_id", col("effective_date").alias("start_date"), record, "update_id"
    )
    version_window = Window.partitionBy("student_id").orderBy("start_date")
    return (
        stored.unionByName(incoming, allowMissingColumns=True)
        .groupBy("student_id", "start_date")
        .agg(F.max(struct("update_id", "record"))["record"].alias("record"))
        .withColumn("previous", lag("record").over(version_window))
        .filter(~equal_null("record", "previous"))
        .withColumn("end_date", lead("start_date").over(version_window))
        .select(
            "student_id",
            "record.*",
            isnull("end_date").alias("is_current"),
            "start_date",
            "end_date",
        )
    )


def _find_successor_versions(end_dates: DataFrame, versions: DataFrame) -> DataFrame:
    """For each date in ``end_dates``, find the latest version of each block of days that contains it.

    A version is covered by its first and last aligned blocks of 1, 2, 4, ... days, and a date falls in
    one block of each size. An equi-join on blocks avoids comparing every date with every version.
    """
    levels = explode(sequence(lit(0), lit(_MAX_BLOCK_LEVEL))).alias("level")
    first_block = expr("-shiftright(-unix_date(start_date), level)")
    last_block = expr("shiftright(end_day, level) - 1")
    blocks = (
        versions.select("*", levels)
        .filter(first_block <= last_block)
        .withColumn("block", explode(array(first_block, last_block)))
        .groupBy("student_id", "level", "block")
        .agg(F.max("version").alias("version"))
    )
    probes = end_dates.select("*", levels).withColumn(
        "block", expr("shiftright(unix_date(valid_from), level)")
    )
    return lookup_join(probes, blocks, ["student_id", "level", "block"]).drop(
        "level", "block"
    )


def build_validity_periods(students: DataFrame) -> DataFrame:
    """Resolve possibly overlapping versions into a materialized table of disjoint ``[valid_from, valid_to)`` periods.

    Where versions overlap, the one with the latest start date applies, and an older one applies again
    once it ends. Resolving overlaps in the dimension prevents fan-out when events are joined to it.
    """
    version_window = Window.partitionBy("student_id").orderBy("start_date")
    end_day = coalesce(unix_date("end_date"), lit(2**_MAX_BLOCK_LEVEL))
    ends_after_next = end_day > lead(end_day).over(version_window)
    max_previous_end = F.max("end_date").over(
        version_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = students.filter("end_date IS NULL OR end_date > start_date").withColumns(
        {
            "version": struct(
                col("start_date").alias("version_start"), *STUDENT_RECORD
            ),
            "end_day": end_day,
            "has_loose_end": isnotnull("end_date")
            & ~equal_null("end_date", lead("start_date").over(version_window)),
            "may_hold_at_an_end": ends_after_next
            | (max_previous_end > col("start_date")),
        }
    )
    # In a contiguous history each version ends where the next one starts, so no successor lookup is needed.
    end_dates = versions.filter("has_loose_end").selectExpr(
        "student_id", "end_date AS valid_from"
    )
    period_window = Window.partitionBy("student_id").orderBy("valid_from")
    return write_through(
        versions.selectExpr("student_id", "start_date AS valid_from", "version")
        .unionByName(
            _find_successor_versions(end_dates, versions.filter("may_hold_at_an_end"))
        )
        .groupBy("student_id", "valid_from")
        .agg(F.max("version").alias("version"))
        .withColumn("valid_to", lead("valid_from").over(period_window))
        .withColumn(
            "chapter", floor(row_number().over(period_window) / _PERIODS_PER_CHUNK)
        )
        .filter(isnotnull("version"))
        .select("student_id", "chapter", "valid_from", "valid_to", "version.*")
    )


def with_version_as_of(
    df: DataFrame, periods: DataFrame, as_of_date: Column
) -> DataFrame:
    """Join the student record and ``version_start`` valid on ``as_of_date``, from :func:`build_validity_periods`."""
    in_period = expr(
        "valid_from <= version_day AND (valid_to IS NULL OR version_day < valid_to)"
    )
    dated_df = df.withColumn("version_day", as_of_date)
    join_keys = ["student_id"]
    later_periods = periods.filter("chapter > 0")
    if not later_periods.isEmpty():
        chunk_bounds = later_periods.groupBy("student_id", "chapter").agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        dated_df = lookup_join(
            dated_df, write_through(chunk_bounds), join_keys, where=in_period
        ).drop("valid_from", "valid_to")
        dated_df = dated_df.fillna(0, ["chapter"])
        join_keys = [*join_keys, "chapter"]
    return lookup_join(dated_df, periods, join_keys, where=in_period).drop(
        "version_day", "chapter", "valid_from", "valid_to"
    )
