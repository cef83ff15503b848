"""Static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved 64-bit states and a 32-bit stream.

Symbol i of a block is assigned to lane i modulo the lane count, so each vectorized NumPy step codes one symbol per
lane. Blocks are split into segments. Each segment has a checkpoint (the lane states and stream offset at its start)
and a CRC-32, so it can be decoded and verified independently.
"""

from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np

from tallyhouse.errors import LoadMismatchError
from tallyhouse.llm.arrays import prefix_sums, concat_ranges

MAX_LANES = 4096
STEPS_PER_CHECKPOINT = 256
_STATE_LOWER_BOUND = 1 << 31
_MIN_STEPS = 64


@dataclass(frozen=True)
class FrequencyTable:
    """The observed `symbols` and their positive `frequencies`, which sum to a power of two."""

    symbols: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize symbol counts to a table with at least 16 slots per observed symbol, giving each at least one."""
        symbols = np.flatnonzero(counts)
        num_slots = 16 << len(symbols).bit_length()
        frequencies = 1 + counts[symbols] * (num_slots - len(symbols)) // counts.sum()
        frequencies[frequencies.argmax()] += num_slots - frequencies.sum()
        return cls(symbols, frequencies)

    @classmethod
    def from_bytes(cls, content: bytes) -> "FrequencyTable":
        return cls(*np.frombuffer(content, "<u4").astype(np.int64).reshape(2, -1))

    def to_bytes(self) -> bytes:
        return np.stack([self.symbols, self.frequencies]).astype("<u4").tobytes()

    @cached_property
    def bits(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    @cached_property
    def by_symbol(self) -> np.ndarray:
        """Encoding lookup table: each symbol's frequency in the high 32 bits and its first slot in the low 32 bits."""
        entries = np.zeros(self.symbols[-1] + 1, np.uint64)
        entries[self.symbols] = (
            self.frequencies << 32 | prefix_sums(self.frequencies)[:-1]
        )
        return entries

    @cached_property
    def by_slot(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding lookup tables: the symbol and a packed entry for each slot.

        The high 32 bits hold the symbol's frequency, and the low 32 bits the slot's offset within the symbol's range.
        """
        entries = np.repeat(self.frequencies, self.frequencies) << 32 | concat_ranges(
            0, self.frequencies
        )
        return np.repeat(self.symbols.astype("<u4"), self.frequencies), entries.view(
            np.uint64
        )


@dataclass(frozen=True)
class Block:
    """An encoded `stream` of `size` symbols, with the lane `states`, stream offset and checksum of each segment."""

    size: int
    stream: np.ndarray
    states: np.ndarray
    positions: np.ndarray
    checksums: np.ndarray


def encode(
    symbols: np.ndarray, table: FrequencyTable, max_lanes: int = MAX_LANES
) -> Block:
    """Encode a non-empty array of symbols from `table`. Encoding runs in reverse so that decoding runs forward."""
    num_lanes = int(np.clip(len(symbols) // _MIN_STEPS, 1, max_lanes))
    segment_size = num_lanes * STEPS_PER_CHECKPOINT
    states = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
    emitted = []
    checkpoints = []
    offsets_from_end = []
    word_count = 0
    for start in reversed(range(0, len(symbols), num_lanes)):
        entries = table.by_symbol.take(symbols[start : start + num_lanes])
        active_states = states[: len(entries)]
        frequencies = entries >> 32
        overflow_lanes = np.flatnonzero(
            active_states >> (63 - table.bits) >= frequencies
        )
        emitted.append(active_states[overflow_lanes].astype("<u4"))
        active_states[overflow_lanes] >>= 32
        active_states += active_states // frequencies * (
            (1 << table.bits) - frequencies
        ) + (entries & 0xFFFFFFFF)
        word_count += len(overflow_lanes)
        if start % segment_size == 0:
            checkpoints.append(states.copy())
            offsets_from_end.append(word_count)
    checksums = np.array(
        [
            crc32(symbols[i : i + segment_size].astype("<u4"))
            for i in range(0, len(symbols), segment_size)
        ]
    )
    positions = word_count - np.array(offsets_from_end[::-1])
    return Block(
        len(symbols),
        np.concatenate(emitted[::-1]),
        np.stack(checkpoints[::-1]),
        positions,
        checksums,
    )


def decode(block: Block, table: FrequencyTable) -> np.ndarray:
    """Decode all symbols in a block as little-endian 32-bit integers."""
    return np.concatenate(
        [
            decode_from_checkpoint(block, table, segment)
            for segment in range(len(block.states))
        ]
    )


def decode_from_checkpoint(
    block: Block, table: FrequencyTable, segment: int
) -> np.ndarray:
    """Decode the symbols from one checkpoint to the next. Raise `LoadMismatchError` if the data is corrupt."""
    states = block.states[segment].copy()
    position = block.positions[segment]
    num_lanes, (slot_symbols, slot_entries) = len(states), table.by_slot
    symbols = np.empty(
        min(
            num_lanes * STEPS_PER_CHECKPOINT,
            block.size - segment * num_lanes * STEPS_PER_CHECKPOINT,
        ),
        "<u4",
    )
    for start in range(0, len(symbols), num_lanes):
        active_states = states[: len(symbols) - start]
        slots = (active_states & (1 << table.bits) - 1).view(np.int64)
        symbols[start : start + num_lanes], entries = slot_symbols.take(
            slots
        ), slot_entries.take(slots)
        active_states[:] = (active_states >> table.bits) * (entries >> 32) + (
            entries & 0xFFFFFFFF
        )
        underflow_lanes = np.flatnonzero(active_states < _STATE_LOWER_BOUND)
        if position + len(underflow_lanes) > len(block.stream):
            raise LoadMismatchError("A block of token ids ends too early")
        active_states[underflow_lanes] = (
            active_states[underflow_lanes] << 32
            | block.stream[position : position + len(underflow_lanes)]
        )
        position += len(underflow_lanes)
    if crc32(symbols) != block.checksums[segment]:
        raise LoadMismatchError("A block of token ids does not match its checksum")
    return symbols
