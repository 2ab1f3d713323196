"""Batch job that builds the events and sessions fact tables from raw JSON Lines event files."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from examlake.operators.dedup import dedup_parsed_lines
from examlake.operators.ingest import (
    filter_accepted,
    add_process_ts,
    parse_lines,
    rejected,
)
from examlake.operators.sessions import session_facts
from examlake.runtime import materialize, run_concurrently
from examlake.sources.files import Folder
from examlake.sources.json_lines import (
    input_id,
    read_event_lines,
    write_events_fact,
    write_sessions_fact,
)

_INPUT_MARKER = "_INPUT_"


@dataclass(frozen=True)
class FactFolders:
    """Paths of the batch job's three JSON Lines outputs."""

    events: str
    sessions: str
    rejected: str

    @classmethod
    def under(cls, output_dir: str) -> "FactFolders":
        """Build the output paths under ``output_dir``."""
        return cls(
            f"{output_dir}/events_fact",
            f"{output_dir}/sessions_fact",
            f"{output_dir}/rejected_lines",
        )

    def input_id(self, spark: SparkSession) -> str:
        """Return the ID of the input files from which both fact tables were built."""
        events_markers, sessions_markers = (
            Folder(spark, path).find(f"{_INPUT_MARKER}*")
            for path in (self.events, self.sessions)
        )
        if not events_markers or events_markers != sessions_markers:
            raise ValueError(
                f"{self.events} and {self.sessions} don't come from one finished run."
            )
        return events_markers[0].removeprefix(_INPUT_MARKER)


def _parse_and_deduplicate(spark: SparkSession, input_path: str) -> DataFrame:
    """Parse and checkpoint the input once, keeping rejected lines and the first occurrence of each event."""
    return materialize(
        dedup_parsed_lines(
            parse_lines(read_event_lines(spark, input_path).drop("delivery"))
        )
    )


def _write_rejected(lines: DataFrame, path: str) -> None:
    rejected(lines, origin=["position.file"]).write.json(path, mode="overwrite")


def build_events_fact(
    spark: SparkSession, input_path: str, output_dir: str, now: datetime | None = None
) -> FactFolders:
    """Write the events fact table and the rejected lines, overwriting any previous output."""
    folders = FactFolders.under(output_dir)
    lines = _parse_and_deduplicate(spark, input_path)
    run_concurrently(
        spark,
        lambda: write_events_fact(
            add_process_ts(filter_accepted(lines), now), folders.events
        ),
        lambda: _write_rejected(lines, folders.rejected),
    )
    return folders


def build_facts(
    spark: SparkSession, input_path: str, output_dir: str, now: datetime | None = None
) -> FactFolders:
    """Write both fact tables from the same events, plus the rejected lines, overwriting any previous output.

    Each fact table gets a marker with its input ID, which the warehouse uses to detect duplicate loads.
    """
    folders = FactFolders.under(output_dir)
    marker = _INPUT_MARKER + input_id(spark, input_path)
    lines = _parse_and_deduplicate(spark, input_path)
    events = add_process_ts(filter_accepted(lines), now)
    run_concurrently(
        spark,
        lambda: write_events_fact(events, folders.events),
        lambda: write_sessions_fact(
            session_facts(events, tie_break=["position"]), folders.sessions
        ),
        lambda: _write_rejected(lines, folders.rejected),
    )
    for path in (folders.events, folders.sessions):
        Folder(spark, path).mark(marker)
    return folders
