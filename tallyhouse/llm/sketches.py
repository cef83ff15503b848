"""Word shingle sets and their signatures: fingerprints, MinHash LSH bands and odd sketches."""

from dataclasses import dataclass
from math import ceil, exp, log, sqrt

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    prefix_sums,
    concat_ranges,
    find_runs,
)
from tallyhouse.llm.words import span_hashes

SKETCH_BITS = 1024
SKETCH_SAMPLES = 1024
_SET_NUMBER_BITS = 10
SETS_PER_BATCH = 1 << _SET_NUMBER_BITS


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets are a candidate pair if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity do not collide in any band."""
        return (1 - similarity**self.rows) ** self.bands


def tune_banding(
    threshold: float, max_false_negative_rate: float, max_permutations: int
) -> Banding:
    """Return the most selective banding that stays within `max_false_negative_rate` for pairs at the threshold."""
    if not 0 < threshold < 1:
        raise ValueError("The similarity threshold must lie between 0 and 1")
    for rows in range(min(max_permutations, 16), 0, -1):
        bands = ceil(log(max_false_negative_rate) / np.log1p(-(threshold**rows)))
        if bands * rows <= max_permutations:
            break
    return Banding(bands, rows)


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 54-bit shingle hashes stored contiguously in `values`, where set i has `sizes[i]` sorted elements."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls,
        hashes: np.ndarray,
        word_starts: np.ndarray,
        word_ends: np.ndarray,
        shingle_size: int,
    ) -> "ShingleSets":
        """Build shingle sets for up to `SETS_PER_BATCH` word ranges, given in ascending order.

        A non-empty range shorter than `shingle_size` yields a single shingle.
        """
        counts = np.where(
            word_ends > word_starts,
            np.maximum(word_ends - word_starts - shingle_size + 1, 1),
            0,
        )
        starts = concat_ranges(word_starts, counts)
        ends = np.minimum(starts + shingle_size, np.repeat(word_ends, counts))
        shingles = span_hashes(
            hashes[word_starts[0] : word_ends[-1]],
            starts - word_starts[0],
            ends - word_starts[0],
        )
        # Pack the set index into the high bits so that a single sort makes duplicates within each set adjacent.
        set_prefixes = np.arange(len(counts), dtype=np.uint64) << (
            64 - _SET_NUMBER_BITS
        )
        packed = np.sort(np.repeat(set_prefixes, counts) | shingles >> _SET_NUMBER_BITS)
        packed = packed[find_runs(packed)[0]]
        sizes = np.diff(np.searchsorted(packed, set_prefixes), append=len(packed))
        return cls(packed << _SET_NUMBER_BITS >> _SET_NUMBER_BITS, sizes)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        """Return the sets at the given indices."""
        return ShingleSets(
            self.values[
                concat_ranges(prefix_sums(self.sizes)[indices], self.sizes[indices])
            ],
            self.sizes[indices],
        )

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit hashes per set, used together to test sets for equality."""
        element_hashes = mix64(self.values + GOLDEN_RATIO_64)
        offsets = prefix_sums(self.sizes)
        return tuple(
            np.diff(prefix_sums(hashes, np.uint64)[offsets]).view(np.int64)
            for hashes in (element_hashes, mix64(element_hashes))
        )

    def minhashes(self, num_permutations: int) -> np.ndarray:
        """Return MinHash values with one row per permutation and one column per set. Empty sets use a minimum of 0."""
        elements = self.values.astype(np.uint32)
        non_empty = self.sizes > 0
        starts = prefix_sums(self.sizes)[:-1][non_empty]
        permuted = np.empty(len(elements), np.uint32)
        min_values = np.zeros((num_permutations, len(self.sizes)), np.uint64)
        for row, multiplier in zip(
            min_values,
            _generate_salts(num_permutations).astype(np.uint32) | 1,
            strict=True,
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts
            )
        return mix64(min_values + _generate_salts(num_permutations)[:, None])

    def band_hashes(self, banding: Banding) -> np.ndarray:
        """Return LSH bucket hashes with one row per set and one column per band."""
        signatures = self.minhashes(banding.bands * banding.rows)
        return (
            signatures.reshape(banding.bands, banding.rows, -1)
            .sum(axis=1)
            .T.view(np.int64)
        )

    def odd_sketches(self) -> np.ndarray:
        """Build a parity bitmap of each set's MinHash values (Mitzenmacher, Pagh and Pham, 2014).

        Values shared by two sets cancel when their bitmaps are XORed, so every bit measures their difference.
        """
        return _build_parity_bitmaps(
            self.minhashes(SKETCH_SAMPLES).T.ravel(),
            np.full(len(self.sizes), SKETCH_SAMPLES),
        )

    def member_parities(self) -> np.ndarray:
        """Build a parity bitmap of each set's elements.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        return _build_parity_bitmaps(mix64(self.values), self.sizes)


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Return the number of bits that differ between two bitmap columns."""
    return F.expr(
        " + ".join(
            f"bit_count({left_col}[{i}] ^ {right_col}[{i}])"
            for i in range(SKETCH_BITS // 64)
        )
    )


def sketch_similarity(left_col: str, right_col: str) -> Column:
    """Estimate Jaccard similarity from two odd sketches. Return null if they differ too much for an estimate."""
    return 1 + SKETCH_BITS / (4 * SKETCH_SAMPLES) * F.log(
        1 - 2 * hamming_distance(left_col, right_col) / SKETCH_BITS
    )


def sketch_error(similarity: float) -> float:
    """Return the standard error of `sketch_similarity`, accounting for MinHash sampling and bit collisions."""
    load_factor = 8 * SKETCH_SAMPLES * (1 - similarity) / SKETCH_BITS
    collision_variance = (
        SKETCH_BITS * (exp(load_factor) - 1 - load_factor) / (4 * SKETCH_SAMPLES) ** 2
    )
    return sqrt(similarity * (1 - similarity) / SKETCH_SAMPLES + collision_variance)


def _generate_salts(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def _build_parity_bitmaps(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bit_indices = np.repeat(np.arange(len(counts)) * SKETCH_BITS, counts) + (
        hashes % SKETCH_BITS
    ).view(np.int64)
    parities = (
        np.bincount(bit_indices, minlength=len(counts) * SKETCH_BITS).astype(np.uint8)
        & 1
    )
    return np.packbits(parities).view(np.int64).reshape(len(counts), SKETCH_BITS // 64)
