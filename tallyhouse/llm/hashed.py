"""Distributed counting and matching of hashes, for workloads with hundreds of hashes per document.

One Spark row per hash would take several times the space of the text. Instead, each task pre-aggregates its hashes and
shuffles them as one packed array per shard. The shard count scales with the input to keep shards small. At very high
shard counts the arrays become short, and the cost approaches that of one row per hash.
"""

from collections.abc import Callable, Iterable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import mix64, find_runs, to_binaries
from tallyhouse.llm.tasks import Batches, batch_by_weight, map_batches, map_groups

ENTRIES_PER_BATCH = 1 << 20
_MATCH_BATCH_SIZE = 1 << 18
PACKED_SCHEMA = "shard long, entries binary"

Extractor = Callable[[Batches], Iterable[np.ndarray]]


def pack(shard_ids: np.ndarray, entries: np.ndarray) -> pa.RecordBatch:
    """Group the columns of the 64-bit matrix `entries` by shard and serialize them into one row per shard."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts, counts = find_runs(shard_ids[order])
    packed = to_binaries(entries.T[order], counts * len(entries))
    return pa.record_batch(
        {"shard": shard_ids[order[starts]].astype(np.int64), "entries": packed}
    )


def unpack(packed: pa.Table | pa.RecordBatch, num_fields: int) -> np.ndarray:
    """Deserialize packed rows into a single matrix with one row per field and one column per entry."""
    return (
        np.frombuffer(b"".join(packed["entries"].to_numpy(False)), np.int64)
        .reshape(-1, num_fields)
        .T
    )


def count_values(df: DataFrame, extract: Extractor, expected: int) -> DataFrame:
    """Return the exact `count` of each 64-bit `value` that `extract` yields from the DataFrame's batches.

    `expected` is the estimated number of distinct values per task, summed over all tasks.
    """
    num_shards = _shard_count(df, expected, ENTRIES_PER_BATCH)

    def emit_partial_counts(batches: Batches) -> Batches:
        totals = np.empty((2, 0), np.int64)
        for chunk in batch_by_weight(extract(batches), len, 2 * ENTRIES_PER_BATCH):
            value_counts = np.stack(
                np.unique(np.concatenate(chunk).view(np.int64), return_counts=True)
            )
            totals = merge_counts(np.hstack([totals, value_counts]))
            if totals.shape[1] > ENTRIES_PER_BATCH:
                yield pack(_assign_shards(totals[0], num_shards), totals)
                totals = np.empty((2, 0), np.int64)
        yield pack(_assign_shards(totals[0], num_shards), totals)

    def sum_counts(packed: pa.Table) -> pa.Table:
        return pa.table(list(merge_counts(unpack(packed, 2))), ["value", "count"])

    return map_groups(
        map_batches(df, emit_partial_counts, PACKED_SCHEMA),
        ["shard"],
        sum_counts,
        "value long, count long",
    )


def merge_counts(value_counts: np.ndarray) -> np.ndarray:
    """Sum the counts of equal values in a matrix with values in row 0 and counts in row 1."""
    values, counts = value_counts.take(
        np.argsort(value_counts[0], kind="stable"), axis=1
    )
    starts, _ = find_runs(values)
    return np.stack([values[starts], np.add.reduceat(counts, starts)])


def find_shared_entries(
    df: DataFrame, extract: Extractor, fields: Sequence[str], expected: int
) -> DataFrame:
    """Return entries whose hash has multiple owners, with `first` set on those with the minimum owner id.

    `extract` yields about `expected` entries in total, as matrices with one row per field: hash, owner, then any others.
    Within each chunk, only the minimum and maximum owners of a hash are shuffled to that hash's shard. The remaining
    entries are already known to be shared and not first, so they are sharded by owner to avoid skew from hot hashes.
    Retried tasks must produce the same chunks, so the input partitions must be materialized or sorted.
    """
    num_shards = _shard_count(df, expected, _MATCH_BATCH_SIZE)

    def shard_entries(batches: Batches) -> Batches:
        for chunk in batch_by_weight(
            extract(batches), lambda entries: entries.shape[1], _MATCH_BATCH_SIZE
        ):
            entries = np.hstack(chunk)
            is_resolved = ~np.logical_or(*_min_max_owner_masks(entries))
            for resolved, key_field in ((False, 0), (True, 1)):
                selected = entries.compress(is_resolved == resolved, axis=1)
                packed = pack(_assign_shards(selected[key_field], num_shards), selected)
                yield packed.append_column("settled", pa.repeat(resolved, len(packed)))

    def match_entries(packed: pa.Table) -> pa.Table:
        is_resolved = packed["settled"].to_numpy()
        entries = unpack(packed.filter(~is_resolved), len(fields))
        resolved_entries = unpack(packed.filter(is_resolved), len(fields))
        is_min_owner, is_max_owner = _min_max_owner_masks(entries)
        is_shared = ~(is_min_owner & is_max_owner)
        is_first = np.concatenate(
            [is_min_owner[is_shared], np.zeros(resolved_entries.shape[1], bool)]
        )
        return pa.table(
            [*np.hstack([entries[:, is_shared], resolved_entries]), is_first],
            [*fields, "first"],
        )

    schema = ", ".join(f"{name} long" for name in fields) + ", first boolean"
    return map_groups(
        map_batches(df, shard_entries, f"{PACKED_SCHEMA}, settled boolean"),
        ["shard"],
        match_entries,
        schema,
    )


def _min_max_owner_masks(entries: np.ndarray) -> np.ndarray:
    """Return two boolean masks selecting the entries with the minimum and maximum owner id for each hash."""
    order = np.argsort(entries[0])
    owners, (starts, counts) = entries[1][order], find_runs(entries[0][order])
    masks = np.empty((2, len(order)), bool)
    for mask, ufunc in zip(masks, (np.minimum, np.maximum), strict=True):
        mask[order] = owners == np.repeat(ufunc.reduceat(owners, starts), counts)
    return masks


def _shard_count(df: DataFrame, expected: int, entries_per_shard: int) -> int:
    return max(
        ceil(expected / entries_per_shard),
        2 * df.sparkSession.sparkContext.defaultParallelism,
    )


def _assign_shards(values: np.ndarray, num_shards: int) -> np.ndarray:
    return (mix64(values.view(np.uint64)) >> 32) * num_shards >> 32
