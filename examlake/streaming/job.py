"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from examlake.runtime import cached, empty_dataframe
from examlake.schemas import Schema


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory on shared storage.

    Spark retries a micro-batch if the job stopped before committing it. To stay idempotent, every write in
    :meth:`write_batch` is keyed by batch id and depends only on earlier batches.
    """

    # The columns that the job reads from its stream.
    input_schema: Schema
    # Stateless jobs that read each batch only once can disable caching.
    caches_batches = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the groups updated by each batch."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a reusable writer for ``stream``. The caller sets the trigger and starts it."""
        return (
            self.transform(stream.select(*self.input_schema))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every``, e.g. ``"1 minute"``. If omitted, process available data and stop."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return self.writer(stream).trigger(**trigger).start()

    def query_id(self) -> str:
        """Return the query id, stable for the life of the checkpoint and state. Only valid in :meth:`write_batch`."""
        return self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A stateful stream's session disables adaptive query execution, including its skew
        # handling. The union rebinds the batch to the job's session.
        rebound_batch = empty_dataframe(self.spark, dict(batch.dtypes)).union(batch)
        if not self.caches_batches:
            self.write_batch(rebound_batch, batch_id)
            return
        with cached(rebound_batch):
            # Force evaluation so that state is committed even if a retry has nothing left to write.
            rebound_batch.count()
            self.write_batch(rebound_batch, batch_id)
