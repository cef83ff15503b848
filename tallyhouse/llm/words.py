"""Vectorised word tokenization, and hashing of words and word spans."""

from dataclasses import dataclass
from functools import cache, cached_property
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    mix64,
    prefix_sums,
    concat_ranges,
)

SPACE = 0x20
LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_PADDING = b" " * 8
_TEXT_SEPARATOR = b"  "
_WHITESPACE_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
_WHITESPACE_LOWER_TABLE = _WHITESPACE_TABLE.lower()
_ALPHANUMERIC_LOWER_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the text column in bytes, used to size shuffles."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words.

    `original` holds the concatenated bytes, and `data` the same bytes with separators replaced by spaces. Text i starts
    at byte `offsets[i]`, is followed by two spaces, and has the words in `bounds[i]:bounds[i + 1]`. Word j spans the
    bytes `starts[j]:ends[j]`.
    """

    original: bytes
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Word count of each text."""
        return np.diff(self.bounds)

    @property
    def line_breaks(self) -> np.ndarray:
        """Byte offsets of the line feeds."""
        return np.flatnonzero(np.frombuffer(self.original, np.uint8) == ord("\n"))

    @cached_property
    def rows(self) -> np.ndarray:
        """Index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """64-bit hash of each word, computed in 8-byte chunks."""
        uint64_view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(uint64_view[self.starts] & LOW_BYTES.take(lengths, mode="clip"))
        long_idx = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_chunk_counts)
        offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = uint64_view[self.starts[word_idx] + offsets] & LOW_BYTES.take(
            lengths[word_idx] - offsets, mode="clip"
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(mix64(chunks) + offsets.view(np.uint64)),
            prefix_sums(extra_chunk_counts)[:-1],
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64

    def character_spans(
        self, span_starts: np.ndarray, span_stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word spans to start and end code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.offsets[self.rows[span_starts]],
                self.starts[span_starts],
                self.ends[span_stops - 1],
            )
        )
        return start - text_start, end - text_start


def tokenize_whitespace(texts: pa.Array, lower: bool = True) -> TokenizedTexts:
    """Split texts on ASCII whitespace, optionally lowercasing ASCII letters."""
    content, offsets = _concatenate(texts)
    data = np.frombuffer(
        content.translate(_WHITESPACE_LOWER_TABLE if lower else _WHITESPACE_TABLE),
        np.uint8,
    )
    return _find_words(content, data, offsets)


def tokenize_alphanumeric(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Split texts into lowercased Unicode alphanumeric words, and return a mask of those that were in title case."""
    content, offsets = _concatenate(texts)
    original = np.frombuffer(content, np.uint8)
    data = np.frombuffer(
        bytearray(content.translate(_ALPHANUMERIC_LOWER_TABLE)), np.uint8
    )
    is_upper = original - np.uint8(ord("A")) < 26
    lead_offsets = np.flatnonzero(original >= 0xC2)
    widths = 2 + (original[lead_offsets] >= 0xE0) + (original[lead_offsets] >= 0xF0)
    for width in (2, 3):
        positions = lead_offsets[widths == width]
        code_points = original[positions].astype(np.int32) & (0x7F >> width)
        for i in range(1, width):
            is_valid = original[positions + i] & 0xC0 == 0x80
            positions, code_points = (
                positions[is_valid],
                (code_points << 6 | original[positions + i] & 0x3F)[is_valid],
            )
        fold_table, upper_table = _case_folding_table(width)
        is_upper[positions] = upper_table[code_points]
        for i in range(width):
            data[positions + i] = fold_table[code_points, i]
    words = _find_words(content, data, offsets)
    first_bytes = original[words.starts]
    second_char_offsets = (
        words.starts + 1 + (first_bytes >= 0xC0) + (first_bytes >= 0xE0)
    )
    return (
        words,
        is_upper[words.starts]
        & (second_char_offsets < words.ends)
        & ~is_upper[second_char_offsets],
    )


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a position-independent polynomial hash of each span `hashes[start:stop]`."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
    )
    sums = prefix_sums(hashes * powers, np.uint64)
    return mix64((sums[stops] - sums[starts]) * inverse_powers[starts])


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every sliding window of `width` items that does not cross a boundary."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def _concatenate(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    contents = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = len(_PADDING) + prefix_sums(
        pc.binary_length(contents).to_numpy() + len(_TEXT_SEPARATOR)
    )
    return (
        _TEXT_SEPARATOR.join(
            [_PADDING.removesuffix(_TEXT_SEPARATOR), *contents.to_pylist(), _PADDING]
        ),
        offsets,
    )


def _find_words(
    original: bytes, data: np.ndarray, offsets: np.ndarray
) -> TokenizedTexts:
    is_word_byte = data != SPACE
    starts, ends = (
        (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
        .reshape(-1, 2)
        .T.copy()
    )
    return TokenizedTexts(
        original, data, offsets, starts, ends, np.searchsorted(starts, offsets)
    )


@cache
def _case_folding_table(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase bytes (spaces for separators) and uppercase flags by code point, for `width`-byte characters."""
    code_points = range(0x80, 0x800) if width == 2 else range(0x800, 0x10000)
    fold_table = [b" " * width] * code_points.stop
    for code_point in code_points:
        if category(character := chr(code_point))[0] in "LMN":
            lower = character.lower().encode()
            fold_table[code_point] = (
                lower if len(lower) == width else character.encode()
            )
    upper_table = np.array(
        [chr(code_point).isupper() for code_point in range(code_points.stop)]
    )
    return np.frombuffer(b"".join(fold_table), np.uint8).reshape(-1, width), upper_table
