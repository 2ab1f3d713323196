"""Narrow tables bucketed by key, so that a lookup shuffles only the lookup keys."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from examlake.runtime import with_settings
from examlake.schemas import Schema, to_ddl
from examlake.sources.files import COMPRESSION, Folder


class BucketedTable:
    """A catalog table under ``path`` that is bucketed by its first column, which must never be null.

    The bucket count is taken from the session's shuffle partitions on creation and on each rebuild.
    Appends are not atomic, so readers must tolerate duplicate rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: Schema,
        split_by: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.split_by = split_by
        self.folder = Folder(spark, path)
        self.key = next(iter(schema))

    def read(self) -> DataFrame:
        """Read all rows of the current version."""
        self._open()
        return self.spark.table(self.name)

    def splits(self) -> set[str]:
        """Return the values of the partition column ``split_by`` across all versions."""
        return {
            name.rpartition("=")[2] for name in self.folder.find(f"*/{self.split_by}=*")
        }

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys``. The semi join streams the table without a shuffle or a sort."""
        n_buckets = self._open()[1]
        lookup_keys = keys.select(self.key).distinct().repartition(n_buckets, self.key)
        return self.spark.table(self.name).join(
            lookup_keys.hint("shuffle_hash"), self.key, "left_semi"
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, writing one file per bucket."""
        self._insert(df, self.name, self._open()[1])

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        version_number = self._open()[0] + 1
        n_buckets = self._configured_buckets()
        staging_table = f"{self.name}_{uuid.uuid4().hex}"
        version = f"{version_number}-{n_buckets}-{uuid.uuid4().hex}"
        self._declare(staging_table, version)
        self._insert(df, staging_table, n_buckets)
        # Both tables are external, so dropping them only removes their catalog entries.
        for name in (staging_table, self.name):
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
        self.folder.mark(f"{version}/_READY")

    def _configured_buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _open(self) -> tuple[int, int]:
        """Register the latest committed version in the catalog and return its version number and bucket count."""
        if not (markers := self.folder.find("*/_READY")):
            markers = [f"0-{self._configured_buckets()}-first/_READY"]
            self.folder.mark(markers[0])
        version = max(markers, key=_parse_version).removesuffix("/_READY")
        self._declare(self.name, version)
        self.spark.catalog.refreshTable(self.name)
        return _parse_version(version)

    def _declare(self, name: str, version: str) -> None:
        if self.spark.catalog.tableExists(name):
            return
        partition_clause = f"PARTITIONED BY ({self.split_by})" if self.split_by else ""
        options = ", ".join(
            f"'{key}' = '{value}'" for key, value in COMPRESSION.items()
        )
        self.folder.mark(f"{version}/_STARTED")
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({to_ddl(self.schema)}) USING parquet OPTIONS ({options}) {partition_clause} "
            f"CLUSTERED BY ({self.key}) INTO {_parse_version(version)[1]} BUCKETS LOCATION :location",
            args={"name": name, "location": f"{self.folder.path}/{version}"},
        )
        if self.split_by and self.folder.find(f"{version}/{self.split_by}=*"):
            self.spark.catalog.recoverPartitions(name)

    def _insert(self, df: DataFrame, name: str, n_buckets: int) -> None:
        df.select(*self.schema).repartition(n_buckets, self.key).write.insertInto(name)


class BucketedKeys(BucketedTable):
    """A key-only table with a few ``split_by`` partitions. Each write drops null keys and deduplicates its input."""

    def _insert(self, df: DataFrame, name: str, n_buckets: int) -> None:
        # With one shuffle partition per bucket, the deduplication shuffle also distributes the keys by bucket.
        with with_settings(
            df.sparkSession, {"spark.sql.shuffle.partitions": n_buckets}
        ):
            for (partition_value,) in df.select(self.split_by).distinct().collect():
                keys = (
                    df.filter(col(self.split_by).eqNullSafe(partition_value))
                    .select(self.key)
                    .dropna()
                    .distinct()
                )
                keys.withColumn(self.split_by, lit(partition_value)).write.insertInto(
                    name
                )


def _parse_version(version: str) -> tuple[int, int]:
    version_number, n_buckets, _ = version.split("-")
    return int(version_number), int(n_buckets)
