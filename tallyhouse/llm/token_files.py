"""Read and write a corpus's token ids as entropy-coded binary files, sorted by ascending doc_id.

The output directory holds two Parquet tables, so that Spark can commit them safely on any storage backend:

- `blocks` has one row per independent rANS block of whole documents: its `part`, its token `offset` within that part,
  its documents' `doc_ids` and `lengths`, the encoded `stream`, a checkpoint (`states`, `positions`) and a `checksums`
  entry per segment, and the `frequencies`. Each frequency table is computed over a group of blocks and shared by
  them; Parquet dictionary encoding deduplicates it across rows.
- `parts` has the global token offset (`start`) of each part. It is written last, so it marks the output as complete.
"""

from collections.abc import Iterator
from functools import lru_cache
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm import rans
from tallyhouse.llm.arrays import prefix_sums, to_binaries, to_lists
from tallyhouse.llm.tasks import (
    Batches,
    batch_by_weight,
    map_batches,
    slice_text_batches,
)
from tallyhouse.llm.tokenizing import TextEncoder
from tallyhouse.llm.words import total_text_bytes
from tallyhouse.operators.joins import broadcast_if_small

IDS_PER_BLOCK = 1_900_000
BLOCKS_PER_TABLE = 4
TEXT_BYTES_PER_PART = 1 << 27
_BLOCKS_SCHEMA = (
    "offset long, size long, doc_ids array<long>, lengths array<long>,"
    " frequencies binary, stream binary, states binary, positions array<long>, checksums array<long>"
)
# Each row holds megabytes of incompressible data, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 1 << 24,
    "parquet.page.size.row.check.min": 1,
}


class _TokenizedDocuments(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    ids_per_block: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each row's text, append `end_id`, and write the token ids to the new directory `path`.

    Null or empty text produces only `end_id`. Duplicate rows are preserved. Rows with the same doc_id are ordered by
    the CRC-32 of their text, and null doc_ids sort first.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path))

    def encode_partition(batches: Batches) -> Batches:
        chunks = (
            _tokenize_batch(batch, encoder.value, end_id)
            for batch in slice_text_batches(batches)
        )
        blocks = map(
            _concat_documents,
            batch_by_weight(
                chunks, lambda documents: len(documents.ids), ids_per_block
            ),
        )
        offset = 0
        for block_group in batch_by_weight(blocks, lambda _: 1, BLOCKS_PER_TABLE):
            num_symbols = 1 + max(int(block.ids.max()) for block in block_group)
            table = rans.FrequencyTable.of(
                sum(
                    np.bincount(block.ids, minlength=num_symbols)
                    for block in block_group
                )
            )
            while block_group:
                yield _encode_block_row(block := block_group.pop(0), table, offset)
                offset += len(block.ids)

    sort_keys = ["doc_id", F.crc32(F.col("text").cast("binary"))]
    num_partitions = max(
        ceil(total_text_bytes(docs) / TEXT_BYTES_PER_PART),
        2 * spark.sparkContext.defaultParallelism,
    )
    blocks = map_batches(
        docs.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        ),
        encode_partition,
        _BLOCKS_SCHEMA,
    )
    blocks.withColumn("part", F.spark_partition_id()).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/blocks")

    part_sizes = (
        _read_blocks(spark, path).groupBy("part").agg(F.sum("size").alias("size"))
    )
    start_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", start_offset.alias("start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Decode and verify blocks in parallel, returning each document's doc_id, global offset (`start`) and `ids`.

    `ids` is an array or, with `as_bytes`, little-endian uint32 bytes that a training job can memory-map.
    """

    def decode_partition(batches: Batches) -> Batches:
        for documents, block_start in _decode_blocks(batches):
            ids = (to_binaries if as_bytes else to_lists)(
                documents.ids.view(np.int32), documents.lengths
            )
            doc_starts = block_start + prefix_sums(documents.lengths)[:-1]
            yield pa.record_batch(
                {"doc_id": documents.doc_ids, "start": doc_starts, "ids": ids}
            )

    part_offsets = broadcast_if_small(
        spark.read.schema("part int, start long").parquet(f"{path}/parts")
    )
    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    return map_batches(
        _read_blocks(spark, path).join(part_offsets, "part"), decode_partition, schema
    )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode the token files and return doc_id, start, n_tokens and ids_crc32 for each document."""
    documents = read_token_files(spark, path, as_bytes=True)
    return documents.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def _tokenize_batch(
    batch: pa.RecordBatch, encoder: TextEncoder, end_id: int
) -> _TokenizedDocuments:
    ids, counts = encoder.encode(batch["text"])
    ids = np.insert(ids, np.cumsum(counts), end_id)
    # Copy the doc_ids so that the batch holding the texts can be freed.
    return _TokenizedDocuments(
        pa.concat_arrays([batch["doc_id"]]),
        counts + 1,
        ids.astype(np.min_scalar_type(ids.max())),
    )


def _concat_documents(portions: list[_TokenizedDocuments]) -> _TokenizedDocuments:
    doc_ids, lengths, ids = zip(*portions, strict=True)
    return _TokenizedDocuments(
        pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)
    )


def _encode_block_row(
    documents: _TokenizedDocuments, table: rans.FrequencyTable, offset: int
) -> pa.RecordBatch:
    block = rans.encode(documents.ids, table)
    row = {
        "offset": [offset],
        "size": [block.size],
        "doc_ids": pa.ListArray.from_arrays(
            [0, len(documents.doc_ids)], documents.doc_ids
        ),
        "lengths": [documents.lengths],
        "frequencies": [table.to_bytes()],
        "stream": [block.stream.tobytes()],
        "states": [block.states.astype("<u8").tobytes()],
        "positions": [block.positions],
        "checksums": [block.checksums],
    }
    return pa.record_batch(row)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCKS_SCHEMA}, part int").parquet(f"{path}/blocks")


def _decode_blocks(batches: Batches) -> Iterator[tuple[_TokenizedDocuments, int]]:
    """Yield each block's decoded documents and its global token offset."""
    read_table = lru_cache(1)(rans.FrequencyTable.from_bytes)
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        states = np.frombuffer(row["states"], "<u8").reshape(len(row["positions"]), -1)
        block = rans.Block(
            row["size"],
            np.frombuffer(row["stream"], "<u4"),
            states,
            row["positions"],
            row["checksums"],
        )
        ids = rans.decode(block, read_table(row["frequencies"]))
        documents = _TokenizedDocuments(
            pa.array(row["doc_ids"], pa.int64()), np.array(row["lengths"]), ids
        )
        yield documents, row["start"] + row["offset"]
