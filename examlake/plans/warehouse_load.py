"""Load the batch job's fact files into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from examlake.functions.times import utc_date
from examlake.plans.batch_facts import FactFolders
from examlake.runtime import cached
from examlake.schemas import SESSIONS
from examlake.sources.json_lines import read_events_fact, read_sessions_fact
from examlake.sources.warehouse import EventsTable, WarehouseTable


def load_facts(
    spark: SparkSession,
    folders: FactFolders,
    events_table: str = "events_fact",
    sessions_table: str = "sessions_fact",
) -> None:
    """Append the event and session facts to their tables, unless the same input files were already loaded.

    Events already in the table are skipped, regardless of their source. A session whose events span
    multiple loads gets one row per load.
    """
    load_id = folders.input_id(spark)
    table = EventsTable(spark, events_table)
    if not table.has_load(load_id):
        with cached(read_events_fact(spark, folders.events)) as events:
            table.add_load(table.unknown(events), load_id)
    sessions = WarehouseTable(spark, sessions_table, SESSIONS, "session_start")
    sessions.add_load(read_sessions_fact(spark, folders.sessions), load_id)


def _summarize_by_day(
    df: DataFrame, table_name: str, start_col: str, end_col: str
) -> DataFrame:
    return df.groupBy(
        lit(table_name).alias("table_name"), utc_date(start_col).alias("event_day")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("student_id").alias("students"),
        F.min(start_col).alias("first_time"),
        F.max(end_col).alias("last_time"),
    )


def summarize_warehouse(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Summarize both warehouse tables per day for load validation."""
    return _summarize_by_day(
        events, "events_fact", "event_time", "event_time"
    ).unionByName(
        _summarize_by_day(sessions, "sessions_fact", "session_start", "session_end")
    )
