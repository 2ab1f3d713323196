"""Check that every query with equivalent SQL matches its result on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pytest

from examlake.queries.catalog import all_queries
from examlake.queries.equivalent_sql import load_sql, sql_names
from tests.building import write_edge_case_dataset, write_dataset
from tests.comparing import assert_tables_equal, run_sql

QUERIES = all_queries()

# These queries also return a processing timestamp, which the SQL can't reproduce.
TIMESTAMPED_QUERIES = {
    "add_process_ts": "normalize_events",
    "stream_ingest": "normalize_events",
    "batch_events_fact": "kept_feed_events",
    "stream_dedup": "kept_feed_events",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    path = tmp_path_factory.mktemp(request.param)
    return (
        write_edge_case_dataset(path, seed=1)
        if request.param == "awkward"
        else write_dataset(path)
    )


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Yield a result lookup by query name. Queries run concurrently because one small query leaves most cores idle."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in dict.fromkeys(selected_names)
        }
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


def assert_timestamped_events(events, expected):
    assert events["process_ts"].null_count == 0
    events = events.drop_columns("process_ts")
    assert_tables_equal(events, expected.select(events.column_names))


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql_names()])
def test_query_matches_sql(result_of, data_dir, name):
    assert_tables_equal(result_of(name), run_sql(data_dir, load_sql(name)))


@pytest.mark.parametrize("name", TIMESTAMPED_QUERIES)
def test_timestamped_query_matches_sql(result_of, data_dir, name):
    assert_timestamped_events(
        result_of(name), run_sql(data_dir, load_sql(TIMESTAMPED_QUERIES[name]))
    )


@pytest.mark.parametrize("name", ["stream_ingest_fanout"])
def test_fanout_writes_deduplicated_events_to_both_sinks(result_of, data_dir, name):
    expected = run_sql(data_dir, load_sql("kept_feed_events"))
    for sink in ("archive", "warehouse"):
        assert_timestamped_events(
            result_of(name).filter(pc.field("sink") == sink).drop_columns("sink"),
            expected,
        )


@pytest.mark.parametrize("name", ["stream_dedup_horizon"])
def test_dedup_emits_duplicates_only_beyond_watermark_delay(result_of, data_dir, name):
    report = result_of(name)
    expected = run_sql(data_dir, load_sql("feed_copies"))
    assert_tables_equal(
        report.drop_columns("emitted"), expected.drop_columns("distant_copies")
    )
    allowed_duplicates = {
        (row["student_id"], row["event_id"]): row["distant_copies"]
        for row in expected.to_pylist()
    }
    assert all(
        1
        <= row["emitted"]
        <= 1 + allowed_duplicates[row["student_id"], row["event_id"]]
        for row in report.to_pylist()
    )


@pytest.mark.parametrize("name", ["archive_compaction"])
def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    result_of, data_dir, name
):
    report = result_of(name)
    expected = run_sql(data_dir, load_sql("archived_days"))
    assert_tables_equal(report.select(expected.column_names), expected)
    assert all(
        row["files_before"] >= row["loads"] and row["files_after"] == 1
        for row in report.to_pylist()
    )
