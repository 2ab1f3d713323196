"""Streaming sources with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, raise_error, when

from examlake.schemas import Schema, to_ddl
from examlake.sources.json_lines import with_source_metadata

# By default Spark ignores files that are a week older than the newest one, such as a restored backlog.
_MAX_FILE_AGE = "36500d"


def read_folder_stream(
    spark: SparkSession, path: str, schema: Schema, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first.

    ``max_batch_bytes`` spreads a backlog over several micro-batches.
    """
    reader = spark.readStream.schema(to_ddl(schema)).option("maxFileAge", _MAX_FILE_AGE)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def read_lines_stream(
    spark: SparkSession, path: str, max_batch_files: int | None = None
) -> DataFrame:
    """Stream JSON-lines files from a directory, regardless of their age. Files must be complete on arrival."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_batch_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_batch_files)
    return with_source_metadata(reader.text(path))


def from_kafka_records(records: DataFrame, max_partitions: int = 4096) -> DataFrame:
    """Convert Kafka source records from a single topic to bus messages.

    Message ids increase with the offset, so duplicates of an event are ordered if producers key them by student.
    A partition number of ``max_partitions`` or more fails the query, because it would cause id collisions.
    """
    partition_error = raise_error(
        f"The topic has more than max_partitions={max_partitions} partitions."
    )
    partition = when(col("partition") < max_partitions, col("partition")).otherwise(
        partition_error
    )
    return records.select(
        (col("offset") * max_partitions + partition).alias("message_id"),
        col("timestamp").alias("publish_time"),
        coalesce(make_valid_utf8(col("value").cast("string")), lit("")).alias(
            "payload"
        ),
    )
