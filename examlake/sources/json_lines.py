"""JSON-lines files: the raw input of the batch job and its two fact outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    struct,
    to_json,
    when,
)

from examlake.functions.json_objects import extract_unknown_members
from examlake.functions.times import format_iso_timestamp, format_timestamp
from examlake.operators.ingest import member, payload_fields, with_json_members
from examlake.runtime import materialize
from examlake.schemas import EVENTS, PAYLOAD_FIELDS, SESSIONS, to_ddl

# ``delivery`` starts with the file path, so these columns give the same sort order as ``position``.
LINE_ORDER = ("delivery", "start", "line")

_EXPLICIT_NULLS = {"ignoreNullFields": "false"}
_TIMES = ("event_time", "process_ts")
# Part file numbers have five digits, so file names stop sorting in order beyond this limit.
_MAX_ORDERED_FILES = 100_000

# Client keys matching this pattern could collide with a fact column, so they are escaped
# with an extra leading underscore on write.
_RESERVED_NAME = f"_*(?:{'|'.join(EVENTS)})"


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``split``, ``delivery`` and ``payload`` for each line of a batch or streaming text source.

    ``delivery`` identifies a file version by its path, size and modification time.
    """
    return text_df.selectExpr(
        "struct(_metadata.file_path AS file, _metadata.file_block_start AS start) AS split",
        "concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_millis(_metadata.file_modification_time))"
        " AS delivery",
        "value AS payload",
    )


def with_position(lines: DataFrame) -> DataFrame:
    """Replace ``split`` with a ``position`` that sorts by file name and line. Must run before any shuffle."""
    position = col("split").withField("line", monotonically_increasing_id())
    return lines.select(position.alias("position"), "delivery", "payload")


def with_line_order(lines: DataFrame) -> DataFrame:
    """Replace ``position`` with the ``LINE_ORDER`` columns to avoid storing the file path twice per row."""
    return lines.select("delivery", "position.start", "position.line", "payload")


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``payload``, along with its ``position`` and ``delivery``."""
    return with_position(with_source_metadata(spark.read.text(path)))


def input_id(spark: SparkSession, path: str) -> str:
    """Fingerprint the input files by path, size and modification time, without reading their content."""
    hash_template = "xxhash64({}, path, length, modificationTime)"
    files = spark.read.format("binaryFile").load(path)
    return (
        files.selectExpr(
            f"hex(bit_xor({hash_template.format(1)})) || hex(bit_xor({hash_template.format(2)}))"
        ).first()[0]
        or "0"
    )


def write_event_lines(messages: DataFrame, path: str) -> None:
    """Export bus messages to a new directory, one per line, ordered by message id.

    Line breaks are replaced with tabs, which JSON allows in exactly the same places.
    """
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    num_files = min(
        max(parallelism, messages.rdd.getNumPartitions()), _MAX_ORDERED_FILES
    )
    # The second range column avoids skew by spreading a heavily duplicated message across files.
    salted = messages.withColumn("copy", monotonically_increasing_id())
    sorted_messages = salted.repartitionByRange(
        num_files, "message_id", "copy"
    ).sortWithinPartitions("message_id")
    sorted_messages.select(regexp_replace("payload", r"[\r\n]", "\t")).write.text(path)


def write_events_fact(events: DataFrame, path: str) -> None:
    """Overwrite the events fact, with explicit nulls, space-separated timestamps and ``extras`` flattened.

    Keys in ``extras`` never overwrite a column. Anything but a non-empty JSON object is kept as is under ``extras``.
    """
    escaped_extras = extract_unknown_members(
        col("members"),
        rename=lambda name: _replace_full_match(name, _RESERVED_NAME, "_$0"),
    )
    extras_json = coalesce(
        escaped_extras, when(isnotnull("extras"), to_json(struct("extras")))
    )
    timestamp_columns = [format_timestamp(name).alias(name) for name in _TIMES]
    columns_json = to_json(struct(*PAYLOAD_FIELDS, *timestamp_columns), _EXPLICIT_NULLS)
    (
        with_json_members(events, "extras")
        .select(columns_json.alias("columns"), extras_json.alias("rest"))
        .selectExpr(
            "coalesce(trim(TRAILING '}' FROM columns) || ',' || trim(LEADING '{' FROM rest), columns)"
        )
        .write.mode("overwrite")
        .text(path)
    )


def read_events_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read the events fact with its declared schema, collecting all other keys into ``extras``."""
    parse_check = when(
        isnull("members"),
        raise_error(concat(lit("Not a line of the events fact: "), "value")),
    )
    timestamp_columns = [
        concat(member(name), lit("Z")).cast("timestamp").alias(name) for name in _TIMES
    ]
    extra_fields = extract_unknown_members(
        col("members"),
        list(EVENTS),
        lambda name: _replace_full_match(name, f"_({_RESERVED_NAME})", "$1"),
    )
    lines = with_json_members(spark.read.text(path), "value").filter(
        isnull(parse_check)
    )
    return lines.select(
        *payload_fields(),
        *timestamp_columns,
        coalesce(extra_fields, member("extras")).alias("extras"),
    )


def _replace_full_match(name: Column, pattern: str, replacement: str) -> Column:
    return regexp_replace(name, rf"\A{pattern}\z", replacement)


def write_sessions_fact(sessions: DataFrame, path: str) -> None:
    """Overwrite the sessions fact, with explicit nulls and ISO timestamps. Empty input leaves no data files."""
    timestamp_columns = {
        name: format_iso_timestamp(name) for name in ("session_start", "session_end")
    }
    facts = materialize(sessions.select(*SESSIONS).withColumns(timestamp_columns))
    # An unpartitioned write of an empty DataFrame would still create an empty file.
    writer = facts.write.partitionBy("event_day") if facts.isEmpty() else facts.write
    writer.options(**_EXPLICIT_NULLS).json(path, mode="overwrite")


def read_sessions_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read the sessions fact with its declared schema."""
    return (
        spark.read.schema(to_ddl(SESSIONS))
        .options(timeZone="UTC", mode="FAILFAST")
        .json(path)
    )
