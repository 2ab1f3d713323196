"""Test helper for collecting stage metrics from the Spark jobs run in a `with` block."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with Spark's metrics for each stage run inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, sorted(stage_ids))
    stage_metrics.extend(
        map(sc._jsc.sc().statusStore().lastStageAttempt, tracked_stage_ids)
    )
    assert stage_metrics
