"""Backfill a streaming job by replaying a stored table in arrival order."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from examlake.sources.streams import read_folder_stream
from examlake.streaming.job import StreamJob

# Lower bound on the target rows per file. Above it, files are sized to use every core.
_MIN_FILE_ROWS = 8_000


def _plan_deliveries(
    df: DataFrame, order_column: str, deliveries: int
) -> tuple[list[Column], int]:
    """Return filters for similar-sized ranges of an integer or timestamp column, and the total row count."""
    is_timestamp = dict(df.dtypes)[order_column] == "timestamp"
    percentiles = [index / deliveries for index in range(1, deliveries + 1)]
    sort_key = unix_micros(order_column) if is_timestamp else col(order_column)
    boundaries, row_count = df.agg(
        percentile_approx(sort_key, percentiles, 100), count("*")
    ).first()
    upper_bounds = [
        timestamp_micros(lit(value)) if is_timestamp else lit(value)
        for value in sorted(set(boundaries or []))[:-1]
    ]
    cumulative_filters = [
        lit(False),
        *(col(order_column) <= bound for bound in upper_bounds),
        lit(True),
    ]
    return [
        current & ~previous for previous, current in pairwise(cumulative_filters)
    ], row_count


def replay(
    df: DataFrame, order_column: str, job: StreamJob, deliveries: int = 3
) -> DataFrame:
    """Replay ``df`` through a new ``job``, ordered by the non-null ``order_column``, and return its output.

    Rows are written to the job's ``inbox`` directory in chunks. After each chunk, the job resumes
    from its checkpoint, processes the available data and stops, as a scheduled job would.
    """
    inbox_path = f"{job.folder}/inbox"
    chunk_filters, row_count = _plan_deliveries(df, order_column, deliveries)
    parallelism = job.spark.sparkContext.defaultParallelism
    rows_per_file = max(_MIN_FILE_ROWS, row_count // (len(chunk_filters) * parallelism))
    writer = None
    for chunk_filter in chunk_filters:
        chunk = df.filter(chunk_filter).select(*job.input_schema)
        chunk.write.option("maxRecordsPerFile", rows_per_file).parquet(
            inbox_path, mode="append"
        )
        writer = writer or job.writer(
            read_folder_stream(job.spark, inbox_path, job.input_schema)
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    return job.read()
