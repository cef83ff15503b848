"""Marker file and listing utilities for any file system Spark can read: HDFS, object stores or local disk."""

from contextlib import closing
from functools import cache
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession

# Paths newly created by this application. No other paths are ever deleted.
_CREATED_IN_CURRENT_RUN: set[str] = set()


@cache
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


class SharedPath:
    """A path on shared storage, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
        self._spark = spark
        self._location = location
        self._path = path_class(location)
        self._store = self._path.getFileSystem(hadoop_conf)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        return sorted(
            status.getPath().toString()
            for status in self._store.globStatus(self._path) or []
        )

    def has_matches(self) -> bool:
        return bool(self._store.globStatus(self._path))

    def sizes(self) -> dict[str, int]:
        """Expand this path as a glob pattern and return the size in bytes of each matching file."""
        return {
            status.getPath().toString(): status.getLen()
            for status in self._store.globStatus(self._path) or []
        }

    def size(self) -> int:
        """Return the total size in bytes of this path, including subdirectories."""
        return self._store.getContentSummary(self._path).getLength()

    def modified_at(self) -> float:
        """Return the last modification time in seconds since the epoch."""
        return self._store.getFileStatus(self._path).getModificationTime() / 1000

    def read_text(self) -> str:
        with closing(self._store.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def claim(self) -> bool:
        """Create an empty file if it does not exist. Return whether this call created it."""
        try:
            self._store.create(self._path, False).close()
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        return True

    def write_bytes(self, content: bytes) -> None:
        with closing(self._store.create(self._path, True)) as stream:
            stream.write(content)

    def publish_text(self, text: str) -> bool:
        """Atomically create a text file by renaming a temporary file. Return whether this call created it."""
        temp_path = SharedPath(self._spark, f"{self._location}.{uuid4().hex}.draft")
        temp_path.write_text(text)
        return not self.exists() and self._store.rename(temp_path._path, self._path)

    def reserve(self) -> "SharedPath":
        """Register the path as owned by this run, unless it already exists. Call this before creating it."""
        if not self.exists():
            _CREATED_IN_CURRENT_RUN.add(self._location)
        return self

    def remove_if_own(self) -> bool:
        """Delete the path if this run created it or its parent directory. Return whether it was deleted."""
        if _CREATED_IN_CURRENT_RUN.isdisjoint(
            [self._location, self._location.rpartition("/")[0]]
        ):
            return False
        _CREATED_IN_CURRENT_RUN.discard(self._location)
        return self._store.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.reserve()
        self._store.mkdirs(self._path)
        self._store.deleteOnExit(self._path)
