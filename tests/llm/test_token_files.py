"""Test rANS round trips and compare token files with the tokenizers library's output."""

import os
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.errors import LoadMismatchError
from tallyhouse.llm import queries, rans
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    sample_dir,
    read_sample_rows,
)
from tests.support import assert_rows_equal, collect_rows

PUNCTUATED_TEXT = (
    "Yes. a, B! it 's; it's? x.. y., 3. é. .a . <|endoftext|>. end<|startoftext|>z:"
)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_encodings(rows: list[tuple], tokenizer_name: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    offset = 0
    expected = []
    for doc_id, text in sorted(
        rows,
        key=lambda row: (row[0] is not None, row[0], crc32((row[1] or "").encode())),
    ):
        expected.append(
            (
                doc_id,
                offset,
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            )
        )
        offset += len(expected[-1][2])
    return expected


def skewed_symbols(count: int) -> np.ndarray:
    return np.random.default_rng(count).zipf(1.3, count) % 70_000


@pytest.mark.parametrize(
    "symbols",
    [np.array([5]), np.full(5000, 9), *map(skewed_symbols, (63, 129, 300_001))],
)
def test_rans_round_trips_with_size_near_entropy(symbols):
    counts = np.bincount(symbols)
    table = rans.FrequencyTable.of(counts)
    block = rans.encode(symbols, table, max_lanes=100)
    assert np.array_equal(
        rans.decode(block, rans.FrequencyTable.from_bytes(table.to_bytes())), symbols
    )
    assert (
        32 * len(block.stream) <= 1.02 * -np.log2(counts[symbols] / len(symbols)).sum()
    )


def test_segments_decode_independently_and_isolate_corruption():
    symbols = skewed_symbols(3000)
    table = rans.FrequencyTable.of(np.bincount(symbols))
    block = rans.encode(symbols, table, max_lanes=4)
    # Deliberately flip one bit in the middle segment.
    corrupted = replace(
        block,
        stream=block.stream ^ (np.arange(len(block.stream)) == block.positions[1] + 9),
    )
    assert np.array_equal(
        rans.decode_from_checkpoint(corrupted, table, 2), symbols[2048:]
    )
    assert np.array_equal(
        rans.decode_from_checkpoint(corrupted, table, 0), symbols[:1024]
    )
    with pytest.raises(LoadMismatchError):
        rans.decode(corrupted, table)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_match_reference_ids_in_order(strained, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        PUNCTUATED_TEXT,
        *[" ".join(generate_words(seed, 40)) for seed in range(30)],
    ]
    rows = [(17 * i % 41 - 5, text) for i, text in enumerate(texts)]
    rows += [(99, "tie"), (99, "tie"), (99, "b"), (None, "a")]
    write_token_files(
        documents(strained, rows),
        f"{tmp_path}/tokens",
        tokenizer_path(name),
        end_id=1,
        ids_per_block=50,
    )
    assert_rows_equal(
        read_token_files(strained, f"{tmp_path}/tokens"),
        compute_expected_encodings(rows, name),
    )


def test_token_file_index_on_sample_documents(spark):
    expected = compute_expected_encodings(
        read_sample_rows("documents", "doc_id", "text"), queries.TOKENIZER_NAME
    )
    actual = collect_rows(queries.token_file_index(spark, sample_dir()))
    assert_rows_equal(
        actual,
        [
            (doc_id, offset, len(ids), crc32(np.array(ids, "<u4")))
            for doc_id, offset, ids in expected
        ],
    )
