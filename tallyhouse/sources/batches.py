"""Parquet tables written in numbered batches, for incremental jobs and streaming sinks.

A table's commit log tracks its committed batches and live directories. Data is written before it is committed, so
interrupted batches are invisible to readers, replays are idempotent, and readers list only live directories.

Superseded directories are deleted only if the current run created them. Those from earlier runs are recorded in
`_superseded` for a retention job to delete.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import BatchOrderError, MissingInputError
from tallyhouse.session import run_concurrently
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.filesystem import SharedPath
from tallyhouse.sources.layers import read_layer, overwrite_layer, verify_row_count
from tallyhouse.sources.scratch import make_unique_name

SMALL_FILE_BYTES = 16_000_000
TARGET_FILE_BYTES = 128_000_000
# The partition value that Spark writes for nulls.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_new_batch(batch_id: int, stored: Sequence[int]) -> bool:
    """Return whether a batch has yet to be applied. Raise `BatchOrderError` if a new batch is out of order."""
    if batch_id in stored:
        return False
    if batch_id < max(stored, default=0):
        raise BatchOrderError(
            f"Batch {batch_id} is out of order; give it a number above {max(stored, default=-1)}"
        )
    return True


def is_among(column: str, values: Sequence[object]) -> Column:
    """Build a null-safe IN predicate for partition pruning. None in `values` matches null."""
    in_values = F.col(column).isin([value for value in values if value is not None])
    return in_values | F.isnull(column) if None in values else in_values


def _to_contiguous_ranges(numbers: Iterable[int]) -> list[tuple[int, int]]:
    groups = [
        list(group)
        for _, group in groupby(
            enumerate(sorted(set(numbers))), lambda pair: pair[1] - pair[0]
        )
    ]
    return [(group[0][1], group[-1][1]) for group in groups]


@dataclass(frozen=True)
class _BatchTable:
    spark: SparkSession
    path: str

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            batch_id
            for batch_id in self._batches_of(self._log.latest())
            if before is None or batch_id < before
        ]

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_commits")

    @staticmethod
    def _batches_of(state: dict) -> list[int]:
        return [
            batch_id
            for first, last in state.get("batches", [])
            for batch_id in range(first, last + 1)
        ]

    def _commit(
        self, state: dict, new_batches: Sequence[int], **changes: object
    ) -> None:
        self._log.commit(
            {
                **state,
                **changes,
                "batches": _to_contiguous_ranges(
                    [*self._batches_of(state), *new_batches]
                ),
            }
        )

    def _at(self, folder: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{folder}")

    def _retire(self, folders: Sequence[str]) -> list[str]:
        """Delete the directories created by this run. Record the rest in `_superseded` and return them."""
        remaining = [
            folder for folder in folders if not self._at(folder).remove_if_own()
        ]
        if remaining:
            self._at(f"_superseded/{make_unique_name('folders')}.txt").write_text(
                "\n".join(remaining)
            )
        return remaining


@dataclass(frozen=True)
class AppendTable(_BatchTable):
    """An append-only table, optionally partitioned by the `partition_by` column.

    A partition is compacted once its file count exceeds what its size requires by more than `max_small_files`, so the
    directory count scales with data volume rather than with the number of batches.
    """

    partition_by: str | None = None
    max_small_files: int = 16

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append a batch unless it is already committed, and return its rows read back from the table."""
        state = self._log.latest()
        if batch_id not in self._batches_of(state):
            batch_df = rows.withColumn("batch", F.lit(batch_id).cast("bigint"))
            folders = state.get("folders", {}) | self._write(
                batch_df, batch_id, batch_id
            )
            self._commit(
                state, [batch_id], columns=rows.schema.toDDL(), folders=folders
            )
            self.compact(self.max_small_files)
        return self.read([batch_id]).drop("batch")

    def append_backlog(
        self,
        batch_ids: Sequence[int],
        rows: DataFrame,
        add_derived_columns: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append several new batches, identified by the `batch` column, in a single job without compaction.

        `add_derived_columns` runs after the rebalance, so the columns it adds are never shuffled.
        """
        state = self._log.latest()
        prefix = make_unique_name("backlog")
        segments = {batch_id: f"segment={prefix}_{batch_id}" for batch_id in batch_ids}
        for segment in segments.values():
            self._at(segment).reserve()
        rows = add_derived_columns(rows.hint("rebalance", "batch", *self._partitioning))
        segmented_df = rows.withColumn(
            "segment", F.concat_ws("_", F.lit(prefix), "batch")
        )
        segmented_df.write.parquet(
            self.path, mode="append", partitionBy=["segment", *self._partitioning]
        )
        folders = state.get("folders", {})
        for batch_id, segment in segments.items():
            folders |= self._describe(segment, batch_id, batch_id)
        self._commit(
            state, batch_ids, columns=rows.drop("batch").schema.toDDL(), folders=folders
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with each row's batch ID in the `batch` column."""
        state = self._log.latest()
        if not state or batch_ids == []:
            raise MissingInputError(f"No complete batch at {self.path}")
        if batch_ids is None:
            return self._read(state, state["folders"])
        min_id, max_id = min(batch_ids), max(batch_ids)
        folders = [
            name
            for name, stats in state["folders"].items()
            if stats["first"] <= max_id and stats["last"] >= min_id
        ]
        batch_filter = " OR ".join(
            f"batch BETWEEN {first} AND {last}"
            for first, last in _to_contiguous_ranges(batch_ids)
        )
        return self._read(state, folders).filter(batch_filter)

    def file_sizes(self) -> dict[str, tuple[int, int]]:
        """Return the data file count and total bytes, keyed by partition value as a string."""
        return {
            value: self._size_of(folders)
            for value, folders in self._partitions(self._log.latest()).items()
        }

    def compact(self, max_extra_files: int = 1) -> None:
        """Compact small files in partitions that exceed one file per `SMALL_FILE_BYTES` by more than `max_extra_files`.

        The new files are committed atomically after their row count is verified. The old files are retained for
        in-flight readers until the next compaction or `remove_superseded`.
        """
        state = self._log.latest()
        partitions_to_compact = []
        for folders in self._partitions(state).values():
            file_count, total_bytes = self._size_of(folders)
            if file_count > max_extra_files + total_bytes / SMALL_FILE_BYTES:
                candidates = {
                    name: stats
                    for name, stats in folders.items()
                    if stats["bytes"] < stats["files"] * SMALL_FILE_BYTES
                }
                partitions_to_compact.append(candidates)
        source_folders = {
            name: stats
            for folders in partitions_to_compact
            for name, stats in folders.items()
        }
        if not source_folders:
            return
        source_df = self._read(state, source_folders)
        compacted = self._merge_files(state, partitions_to_compact)
        verify_row_count(
            f"The compacted {self.path}",
            expected=source_df.count(),
            actual=self._read(state, compacted).count(),
        )
        retained = {
            name: stats
            for name, stats in state["folders"].items()
            if name not in source_folders
        }
        live_segments = {name.partition("/")[0] for name in retained}
        superseded = {
            name if (segment := name.partition("/")[0]) in live_segments else segment
            for name in source_folders
        }
        self._commit(
            state, [], folders=retained | compacted, superseded=sorted(superseded)
        )
        self._retire(state.get("superseded", []))

    def remove_superseded(self) -> list[str]:
        """Delete the directories superseded by the last compaction if this run created them, and return the rest."""
        state = self._log.latest()
        if not state.get("superseded"):
            return []
        remaining = self._retire(state["superseded"])
        self._commit(state, [], superseded=[])
        return remaining

    @property
    def _partitioning(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def _write(
        self,
        rows: DataFrame,
        first_batch: int,
        last_batch: int,
        folder: str | None = None,
    ) -> dict[str, dict]:
        """Write rows as a new segment, or write a single partition's rows to `folder` within a new segment."""
        if folder:
            overwrite_layer(rows.drop(*self._partitioning), f"{self.path}/{folder}")
        else:
            folder = self._new_segment(last_batch)
            overwrite_layer(rows, f"{self.path}/{folder}", self._partitioning)
        return self._describe(folder, first_batch, last_batch)

    def _merge_files(
        self, state: dict, partitions: Sequence[dict[str, dict]]
    ) -> dict[str, dict]:
        """Coalesce each partition's directories into a few files in a new segment, without a shuffle or sort."""
        batch_ids = [
            stats[bound]
            for folders in partitions
            for stats in folders.values()
            for bound in ("first", "last")
        ]
        segment = self._new_segment(max(batch_ids))

        def compact_partition(index: int) -> dict[str, dict]:
            folders = partitions[index]
            df = self._read(state, folders).coalesce(
                max(self._size_of(folders)[1] // TARGET_FILE_BYTES, 1)
            )
            return self._write(
                df,
                min(batch_ids),
                max(batch_ids),
                "/".join([segment, *min(folders).split("/")[1:]]),
            )

        results = run_concurrently(
            self.spark, compact_partition, range(len(partitions))
        )
        return {
            name: stats
            for folders in results.values()
            for name, stats in folders.items()
        }

    def _new_segment(self, last_batch: int) -> str:
        segment = f"segment={make_unique_name(f'batch{last_batch}')}"
        self._at(segment).reserve()
        return segment

    def _describe(
        self, folder: str, first_batch: int, last_batch: int
    ) -> dict[str, dict]:
        """Return the batch range, file count and total bytes for each data directory in a segment or partition."""
        folders = defaultdict(
            lambda: {"first": first_batch, "last": last_batch, "files": 0, "bytes": 0}
        )
        depth = len(self._partitioning) - folder.count("/")
        for path, size in self._at(f"{folder}/{'*/' * depth}part-*").sizes().items():
            stats = folders[path[path.rindex(folder) : path.rindex("/")]]
            stats.update(files=stats["files"] + 1, bytes=stats["bytes"] + size)
        return dict(folders)

    def _read(self, state: dict, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{state['columns']}, batch bigint, segment string"
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.option("basePath", self.path).parquet(*paths).drop("segment")

    def _partitions(self, state: dict) -> dict[str, dict[str, dict]]:
        partitions = defaultdict(dict)
        for name, stats in state.get("folders", {}).items():
            partitions[
                (
                    unquote(name.rpartition("=")[2])
                    if self.partition_by
                    else NULL_PARTITION
                )
            ][name] = stats
        return partitions

    @staticmethod
    def _size_of(folders: dict[str, dict]) -> tuple[int, int]:
        return sum(stats["files"] for stats in folders.values()), sum(
            stats["bytes"] for stats in folders.values()
        )


@dataclass(frozen=True)
class UpsertTable(_BatchTable):
    """A merge-on-read table in which each batch replaces all rows with matching keys. Keys must not be null.

    Each batch writes only its changes, so write cost is independent of table size. After `max_changes` change
    batches, they are compacted into a new snapshot, so read cost is independent of history length. Anything older
    than the second most recent snapshot is superseded.
    """

    keys: Sequence[str]
    max_changes: int = 8

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, unless this batch already has a committed snapshot."""
        state = self._log.latest()
        if batch_id in state.get("snapshot", []):
            return
        self._write("snapshot", batch_id, rows)
        ids_by_kind = {
            "snapshot": [*state.get("snapshot", []), batch_id],
            "changes": state.get("changes", []),
        }
        cutoff_id = min(ids_by_kind["snapshot"][-2:])
        self._commit(
            state,
            [batch_id],
            **{
                kind: [n for n in ids_by_kind[kind] if n >= cutoff_id]
                for kind in ids_by_kind
            },
        )
        self._retire(
            [
                f"{kind}={n}"
                for kind in ids_by_kind
                for n in ids_by_kind[kind]
                if n < cutoff_id
            ]
        )

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert `rows` by key, unless this batch is already committed."""
        state = self._log.latest()
        if not state:
            self.replace(batch_id, rows)
        elif batch_id not in self._batches_of(state):
            self._write(
                "changes",
                batch_id,
                rows.withColumn("_batch", F.lit(batch_id).cast("bigint")),
            )
            self._commit(state, [batch_id], changes=[*state["changes"], batch_id])
            if len(self._live_batches(None)[1]) >= self.max_changes:
                self.replace(batch_id, self.read())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before the recent batch with ID `before`."""
        snapshot_id, change_ids = self._live_batches(before)
        snapshot_df = self.spark.read.parquet(f"{self.path}/snapshot={snapshot_id}")
        if not change_ids:
            return snapshot_df
        keys = list(self.keys)
        reader = self.spark.read.schema(f"{snapshot_df.schema.toDDL()}, _batch bigint")
        changes_df = reader.parquet(
            *[f"{self.path}/changes={batch_id}" for batch_id in change_ids]
        )
        unchanged_df = snapshot_df.join(changes_df, keys, "left_anti")
        if len(change_ids) > 1:
            latest_batch_df = changes_df.groupBy(keys).agg(
                F.max("_batch").alias("_batch")
            )
            changes_df = changes_df.join(
                latest_batch_df, [*keys, "_batch"], "left_semi"
            )
        return changes_df.select(snapshot_df.columns).unionByName(unchanged_df)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows that a recent batch upserted into the existing table."""
        return read_layer(self.spark, f"{self.path}/changes={batch_id}").drop("_batch")

    def _write(self, kind: str, batch_id: int, rows: DataFrame) -> None:
        self._at(f"{kind}={batch_id}").reserve()
        overwrite_layer(rows, f"{self.path}/{kind}={batch_id}")

    def _live_batches(self, before: int | None) -> tuple[int, list[int]]:
        """Return the batch IDs of the latest snapshot and of the changes committed after it."""
        state = self._log.latest()
        upper_bound = float("inf") if before is None else before
        snapshot_id = max(
            (
                batch_id
                for batch_id in state.get("snapshot", [])
                if batch_id < upper_bound
            ),
            default=None,
        )
        if snapshot_id is None:
            raise MissingInputError(f"No complete batch at {self.path}")
        return snapshot_id, [
            batch_id
            for batch_id in state["changes"]
            if snapshot_id < batch_id < upper_bound
        ]
