"""End-to-end pipeline from an incoming feed to the dashboard tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit

from examlake.operators import kpis
from examlake.operators.views import publish_views
from examlake.plans.event_store import EventStore
from examlake.sources.tables import Table

_HOURLY_SCHEMA = {"hour_of_day": "int", "sessions": "bigint"}
_PER_QUESTION_SCHEMA = {"question_id": "string", "wrong_answers": "bigint"}


class Dashboards:
    """The three KPI tables in one folder. Each stays readable while it is being replaced."""

    def __init__(self, spark: SparkSession, folder: str):
        self.starts = Table(spark, f"{folder}/session_starts_by_hour", _HOURLY_SCHEMA)
        self.completions = Table(
            spark, f"{folder}/session_completions_by_hour", _HOURLY_SCHEMA
        )
        self.wrong_answers = Table(
            spark, f"{folder}/wrong_answers_by_question", _PER_QUESTION_SCHEMA
        )

    def refresh(self, store: EventStore, messages: DataFrame) -> None:
        """Merge ``messages`` into ``store``, then publish views and KPIs over all stored events from any source."""
        store.merge_feed(messages)
        publish_views(store.spark, store.events.name)
        events = store.events.read()
        self.starts.replace(kpis.session_starts_by_hour(events))
        self.completions.replace(kpis.session_completions_by_hour(events))
        self.wrong_answers.replace(kpis.wrong_answers_by_question(events))

    def read(self) -> DataFrame:
        """Return all published KPIs in long format, with columns ``kpi``, ``bucket`` and ``total``."""
        hour = format_string("%02d", "hour_of_day")
        kpi_dfs = [
            self.starts.read().select(lit("session_starts_by_hour"), hour, "sessions"),
            self.completions.read().select(
                lit("session_completions_by_hour"), hour, "sessions"
            ),
            self.wrong_answers.read().select(
                lit("wrong_answers_by_question"), "question_id", "wrong_answers"
            ),
        ]
        return reduce(DataFrame.union, kpi_dfs).toDF("kpi", "bucket", "total")
