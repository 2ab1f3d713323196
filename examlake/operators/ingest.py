"""Parse raw text lines into typed events. All transformations are stateless and support streaming."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from examlake.functions.json_objects import (
    has_member,
    is_string_member,
    get_member_text,
    extract_unknown_members,
    parse_object,
)
from examlake.functions.text import to_flag, to_int
from examlake.functions.times import parse_iso_timestamp
from examlake.schemas import PAYLOAD_FIELDS

PAYLOAD_KEYS = [*PAYLOAD_FIELDS, "client_ts"]

MALFORMED_JSON = "malformed_json"
MISSING_CLIENT_TS = "missing_client_ts"
BAD_CLIENT_TS = "bad_client_ts"
REJECTION_REASONS = (MALFORMED_JSON, MISSING_CLIENT_TS, BAD_CLIENT_TS)

_CONVERSIONS = {"is_correct_answer": to_flag, "attempt_no": to_int}


def _prevent_filter_pushdown(column: Column) -> Column:
    """Block filter pushdown on an expensive column so it isn't re-evaluated in every predicate."""
    return explode(array(column))


def with_json_members(lines: DataFrame, json_col: str = "payload") -> DataFrame:
    """Parse ``json_col`` into a ``members`` column, which is null unless the text is a single JSON object."""
    return lines.withColumn("members", _prevent_filter_pushdown(parse_object(json_col)))


def member(name: str) -> Column:
    """Extract the JSON key ``name`` as a string column of the same name. Requires :func:`with_json_members`."""
    return get_member_text(col("members"), name).alias(name)


def payload_fields() -> list[Column]:
    """Return the nine payload fields as typed columns. Requires :func:`with_json_members`."""
    return [
        _CONVERSIONS.get(name, lambda text: text)(member(name)).alias(name)
        for name in PAYLOAD_FIELDS
    ]


def _with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` and, for invalid lines, the rejection ``reason``."""
    client_ts = member("client_ts")
    reason = (
        when(isnotnull("event_time"), None)
        .when(isnull("members"), MALFORMED_JSON)
        .when(isnotnull(client_ts), BAD_CLIENT_TS)
        .when(~has_member(col("members"), "client_ts"), MISSING_CLIENT_TS)
    )
    return df.withColumn(
        "event_time", _prevent_filter_pushdown(parse_iso_timestamp(client_ts))
    ).withColumn("reason", reason)


def parse_lines(lines: DataFrame, optional_keys: Sequence[str] = ()) -> DataFrame:
    """Parse each ``payload`` as an event. Invalid lines are retained and never fail the job.

    Adds the nine payload fields, ``event_time``, ``extras`` (a JSON object of all unknown keys), a
    string column for each of ``optional_keys``, and ``reason``, which is null for accepted lines. The
    original payload is kept only for rejected lines, as ``raw``.
    """
    return _with_event_time(with_json_members(lines)).select(
        *(name for name in lines.columns if name != "payload"),
        *payload_fields(),
        "event_time",
        extract_unknown_members(col("members"), PAYLOAD_KEYS).alias("extras"),
        *map(member, optional_keys),
        when(isnotnull("reason"), col("payload")).alias("raw"),
        "reason",
    )


def filter_accepted(parsed_lines: DataFrame) -> DataFrame:
    """Return the accepted events from the output of :func:`parse_lines`."""
    return parsed_lines.filter(isnull("reason")).drop("raw", "reason")


def rejected(
    parsed_lines: DataFrame, origin: Sequence[str] = ("message_id", "publish_time")
) -> DataFrame:
    """Return the rejected lines with their ``origin`` columns, ``raw`` text and ``reason``."""
    return parsed_lines.filter(isnotnull("reason")).select(*origin, "raw", "reason")


def normalize_events(lines: DataFrame, optional_keys: Sequence[str] = ()) -> DataFrame:
    """Return typed events for all accepted lines, without deduplicating."""
    return filter_accepted(parse_lines(lines, optional_keys))


def add_process_ts(events: DataFrame, now: datetime | None = None) -> DataFrame:
    """Set ``process_ts`` to ``now``, defaulting to the start time of the query or micro-batch."""
    return events.withColumn(
        "process_ts", current_timestamp() if now is None else lit(now)
    )


def parse_client_times(lines: DataFrame) -> DataFrame:
    """Return the text, parsed timestamp and status (valid, untimed or bad) of each ``client_ts`` key present."""
    is_string = is_string_member(col("members"), "client_ts")
    status = (
        when(isnotnull("reason"), "bad")
        .when(isnull("event_time"), "untimed")
        .otherwise("valid")
    )
    return (
        _with_event_time(with_json_members(lines))
        .filter(isnull("reason") | (col("reason") == BAD_CLIENT_TS))
        .select(
            *(name for name in lines.columns if name != "payload"),
            when(is_string, member("client_ts")).alias("client_ts"),
            "event_time",
            status.alias("status"),
        )
    )
