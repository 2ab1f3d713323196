"""Spark session configuration and shared scratch storage for intermediate results."""

import gc
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from examlake.schemas import Schema

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state off-heap and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Micro-batches and iterative fits repeat their query plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Skip compression because data is cached for only one micro-batch.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Compressed input bytes per task under :func:`limit_task_size`.
TASK_BYTES = 8 << 20

_SETTINGS_LOCK = threading.RLock()


def session_builder(app_name: str = "examlake") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Results don't depend on them."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def _create_temp_dir(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when Spark exits."""
    temp_dir = f"{parent}/examlake-{label}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return temp_dir


def _get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = _create_temp_dir(spark, tempfile.gettempdir(), "session")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named directory in shared storage that is deleted when Spark exits."""
    return _create_temp_dir(spark, _get_shared_dir(spark), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, which survives executor loss."""
    _get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_through(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but write ``rows`` to Parquet in shared storage and read them back.

    A checkpoint inherits Spark's size estimate, which every join multiplies. A table reports its actual
    size, so loops don't inflate the estimate and a small result is broadcast in the initial plan.
    Filters on the ``partition_by`` column benefit from partition pruning.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection so Spark can clean up unreferenced shuffle files promptly."""
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block for reuse across writes. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Override session settings within the block and restore them on exit. A lock serializes concurrent callers.

    Jobs in other threads also see the overrides, so use this only for settings that control task size.
    """
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, str(value))
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_capped_bytes_setting(spark: SparkSession, key: str, at_most: int) -> int:
    """Return the size setting ``key`` in bytes, capped at ``at_most``. Defaults to ``at_most`` if unset."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return min(parse_bytes(spark.conf.get(key, str(at_most))), at_most)


def limit_task_size(
    spark: SparkSession, min_partitions: int = 1
) -> AbstractContextManager[None]:
    """Cap the input size per task, for steps whose rows are much larger in memory than on disk.

    Within the block, shuffles use at least ``min_partitions``, and file and shuffle reads target ``TASK_BYTES``
    per task. Session settings that already produce smaller tasks are preserved.
    """
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        key: get_capped_bytes_setting(spark, key, at_most=TASK_BYTES)
        for key in size_keys
    }
    partitions_key = "spark.sql.shuffle.partitions"
    return with_settings(
        spark,
        settings
        | {partitions_key: max(int(spark.conf.get(partitions_key)), min_partitions)},
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently in the caller's job group and return their results.

    If a step fails, the others finish before its error is raised, so none overlaps with a retry.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimizer knows to be empty."""
    return spark.sql(
        f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in schema.items())} LIMIT 0"
    )


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` to the default parallelism if it has fewer partitions, otherwise return it unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )
