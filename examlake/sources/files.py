"""Helpers to list and move files on any Hadoop-compatible file system. They never delete anything."""

from pyspark.sql import SparkSession

# Random ids make up most of the stored data and compress poorly with the default codec.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class Folder:
    """File system operations on paths relative to a base directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._system.makeQualified(self._new_path(path)).toString()

    def _at(self, relative_path: str):
        return self._new_path(f"{self.path}/{relative_path}")

    def find(self, pattern: str) -> list[str]:
        """List the relative paths matching a glob, fetched as one string to avoid a JVM call per path."""
        statuses = self._system.globStatus(self._at(pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{joined_paths[1:-1]}".split(f",{self.path}/")[1:]

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file matching a glob pattern."""
        return [
            status.getLen()
            for status in self._system.globStatus(self._at(pattern)) or []
        ]

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._at(relative_path))

    def mark(self, relative_path: str) -> None:
        """Create an empty marker file if it doesn't already exist."""
        self._system.createNewFile(self._at(relative_path))

    def move(self, source: str, target_dir: str) -> None:
        """Move a file or directory into ``target_dir``, which is created if it doesn't exist."""
        self._system.mkdirs(self._at(target_dir))
        if not self._system.rename(
            self._at(source), self._at(f"{target_dir}/{source.rpartition('/')[2]}")
        ):
            raise OSError(f"Could not move {source} into {target_dir}, in {self.path}.")
