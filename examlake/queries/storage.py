"""Queries that publish the warehouse's views and compact the archive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from examlake.operators.views import publish_views
from examlake.plans import extracts
from examlake.plans.event_store import create_scratch_store
from examlake.runtime import create_scratch_dir
from examlake.sources.dataset import Dataset


def warehouse_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals from the persistent views, read in new Spark sessions before and after merging the feed."""
    data = Dataset(spark, data_dir)
    totals_dir = create_scratch_dir(spark, "view-totals")
    store = create_scratch_store(spark, data.events)
    views = publish_views(spark, store.events.name)
    _view_totals(spark.newSession(), views, "before").write.parquet(
        f"{totals_dir}/before"
    )
    store.merge_feed(data.feed)
    _view_totals(spark.newSession(), views, "after").write.parquet(
        f"{totals_dir}/after"
    )
    return spark.read.parquet(f"{totals_dir}/before", f"{totals_dir}/after")


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an archive with daily loads, compact it and return per-day event and file statistics."""
    archive_path = create_scratch_dir(spark, "archive")
    extracts.backfill_archive(Dataset(spark, data_dir).events, archive_path)
    return extracts.compact_archive(spark, archive_path)


def _view_totals(spark: SparkSession, views: dict[str, str], stage: str) -> DataFrame:
    def aggregate_view(name: str) -> DataFrame:
        is_session_view = "session" in name
        answers_col = "total_answers_submitted" if is_session_view else "total_attempts"
        count_columns = (
            "total_page_views",
            "total_answers",
            "total_resubmits",
            "correct_answers",
            "wrong_answers",
        )
        view = spark.table(views[name]).withColumnRenamed(answers_col, "total_answers")
        return view.select(
            lit(stage).alias("stage"),
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            *(
                coalesce(F.sum(column), lit(0)).alias(column)
                for column in count_columns
            ),
            F.max(
                "effective_session_end_time" if is_session_view else "last_seen_ts"
            ).alias("last_time"),
        )

    return reduce(DataFrame.union, map(aggregate_view, views))
