"""A small commit log on shared storage, used to publish changes to multiple directories atomically."""

import json
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tallyhouse.errors import RunActiveError
from tallyhouse.sources.filesystem import SharedPath

_RETAINED_VERSIONS = 8


@dataclass(frozen=True)
class CommitLog:
    """A versioned JSON record. The highest version is current; a hint file locates it without a directory listing."""

    spark: SparkSession
    path: str

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if nothing has been committed."""
        version = self._last_number()
        return json.loads(self._version(version).read_text()) if version else {}

    def commit(self, record: dict) -> None:
        """Commit a record as the next version."""
        version = self._last_number() + 1
        version_path = self._version(version).reserve()
        if not version_path.publish_text(json.dumps(record)):
            raise RunActiveError(f"Another writer has just committed to {self.path}")
        self._hint().write_text(str(version))
        self._version(version - _RETAINED_VERSIONS).remove_if_own()

    def _last_number(self) -> int:
        version = 0
        # The hint file may be missing, partially written or stale.
        with suppress(Py4JJavaError, ValueError):
            version = int(self._hint().read_text()) if self._hint().exists() else 0
        if not self._version(version).exists():
            names = [
                path.rpartition("/")[2]
                for path in SharedPath(self.spark, f"{self.path}/*.json").matches()
            ]
            return max((int(name.removesuffix(".json")) for name in names), default=0)
        while self._version(version + 1).exists():
            version += 1
        return version

    def _version(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{version}.json")

    def _hint(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/latest")
