"""Check the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, when

from examlake import schemas
from examlake.operators import dedup, ingest, kpis, sessions, views
from examlake.plans.event_store import create_scratch_store
from examlake.reports import accounts, grades, quality, questions, store_errors
from examlake.sources.dataset import read_parquet


def get_final_plan(df: DataFrame):
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    plan = execution.executedPlan()
    return plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def get_shuffle_partition_sizes(plan) -> list[list[int]]:
    """Return the partition sizes in bytes for each shuffle in an executed plan."""
    node_name = plan.nodeName()
    if node_name.endswith("QueryStage"):
        stage_sizes = (
            [list(plan.mapStats().get().bytesByPartitionId())]
            if node_name == "ShuffleQueryStage"
            else []
        )
        return stage_sizes + get_shuffle_partition_sizes(plan.plan())
    children = plan.children()
    return [
        sizes
        for index in range(children.size())
        for sizes in get_shuffle_partition_sizes(children.apply(index))
    ]


@pytest.fixture(scope="module")
def hot_events(spark, large, tmp_path_factory):
    """Skewed events: a third share one student, session and test, and another third are duplicates of one event."""
    bucket = F.abs(F.hash("event_id")) % 3
    hot_key_columns = {
        name: when(bucket == 0, "hot").otherwise(col(name))
        for name in ("session_id", "student_id", "test_id")
    }
    source_row = (
        large.events.dropna()
        .where("event_type = 'answer_submit'")
        .toArrow()
        .to_pylist()[0]
    )
    duplicate_event_columns = {
        name: when(bucket == 1, lit(value)).otherwise(col(name))
        for name, value in source_row.items()
    }
    path = str(tmp_path_factory.mktemp("hot") / "events")
    large.events.withColumns(hot_key_columns).withColumns(
        duplicate_event_columns
    ).repartitionByRange(8, rand(0)).write.parquet(path)
    return read_parquet(spark, path, schemas.EVENTS)


@pytest.mark.parametrize(
    "operator",
    [
        dedup.dedup_events,
        sessions.session_facts,
        sessions.visits,
        views.session_summary,
        views.test_summary,
        accounts.overlapping_student_sessions,
        grades.test_rankings,
        quality.session_integrity_audit,
        questions.answer_changes,
        questions.view_dwells,
        store_errors.store_error_recovery,
    ],
)
def test_hot_key_does_not_skew_shuffle_partitions(settings, hot_events, operator):
    settings({"spark.sql.shuffle.partitions": "24"})
    shuffles = get_shuffle_partition_sizes(get_final_plan(operator(hot_events)))
    assert (
        max(max(sizes) for sizes in shuffles)
        < max(sum(sizes) for sizes in shuffles) / 8
    )


def test_session_burst_on_one_account_does_not_skew_shuffle_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "24"})
    within_five_minutes = (
        "timestamp_micros(pmod(xxhash64(id), 300000000)) AS event_time"
    )
    id_exprs = "'guest' AS student_id", "string(id div 2) AS session_id"
    events = spark.range(200_000).selectExpr(*id_exprs, within_five_minutes)
    shuffles = get_shuffle_partition_sizes(
        get_final_plan(accounts.overlapping_student_sessions(events))
    )
    assert (
        max(max(sizes) for sizes in shuffles)
        < max(sum(sizes) for sizes in shuffles) / 8
    )


def test_merge_does_not_shuffle_or_sort_stored_keys(settings, spark, awkward):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    table = create_scratch_store(spark, awkward.events).events
    settings({"spark.sql.shuffle.partitions": "24"})

    def find_key_scan_paths(plan) -> list[list[str]]:
        if "events_fact" in plan.nodeName():
            return [[plan.nodeName()]]
        children = map(plan.children().apply, range(plan.children().size()))
        return [
            [*path, plan.nodeName()]
            for child in children
            for path in find_key_scan_paths(child)
        ]

    (path,) = find_key_scan_paths(
        get_final_plan(table.unknown(ingest.normalize_events(awkward.feed)))
    )
    assert path[0].endswith("events_fact_keys")
    assert not {"Exchange", "Sort"} & set(path[: path.index("ShuffledHashJoin")])


def test_session_facts_scan_events_once(large):
    assert (
        get_final_plan(sessions.session_facts(large.events))
        .toString()
        .count("FileScan")
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(large):
    plan = get_final_plan(kpis.session_completions_by_hour(large.events)).toString()
    assert "In(event_type, [session_end,session_start])" in plan
    assert (
        "ReadSchema: struct<event_type:string,session_id:string,event_time:timestamp>"
        in plan
    )


def test_json_is_parsed_once_in_jvm_despite_filters(large):
    events = ingest.normalize_events(large.feed).where(
        "event_id IS NOT NULL AND event_type = 'page_view'"
    )
    plan = get_final_plan(events).toString()
    assert plan.count("from_json") == 1
    assert not re.search("Python|Arrow|Pandas", plan)
