"""Byte-level language model using logistic context mixing (Mahoney, 2005), with distributed training.

Each bit is predicted from hashed contexts of several orders. A gated mixer sums the predicted log-odds, selecting
weights by the bit's position in its byte, the byte's position in its word and each predictor's confidence. An adaptive
probability map (APM) then refines the sum. The mixer and APM are trained online with mini-batch gradient steps.

A byte and its context are packed into a single 64-bit n-gram. The corpus is first aggregated to n-gram counts, so
repeated n-grams share the cost of counting, training and scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    DirectMappedCache,
    sliding_uint64_view,
    mix64,
    prefix_sums,
)
from tallyhouse.llm.hashed import (
    ENTRIES_PER_BATCH,
    PACKED_SCHEMA,
    merge_counts,
    count_values,
    pack,
    unpack,
)
from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    Batches,
    batch_by_weight,
    map_batches,
    map_groups,
    slice_text_batches,
)
from tallyhouse.llm.words import LOW_BYTES, SPACE, TokenizedTexts, tokenize_whitespace
from tallyhouse.sources.scratch import materialize_with_metrics, release

# Maps each predictor's order (context length in bytes) to its maximum number of table segments at capacity 1.
SEGMENTS_BY_ORDER = {1: 1, 2: 8, 3: 16, 4: 32, 5: 48, 7: 128}
_SEGMENT_SLOTS = 1 << 16
_END_OF_TEXT = ord("\n")
_CROSS_WORD_CONTEXT_BYTES = 4
_MAX_CONTEXT_BYTES = 7
_CONFIDENCE_LEVELS = 16
_MAP_KNOTS = 25
_NGRAMS_PER_STREAM = 400_000
_BYTES_PER_STEP = 256
_LEARNING_RATE = 0.05
_SCORING_BATCH_SIZE = 2048
_BIT_POSITIONS = np.arange(8)
# Each slot's counts of zeros and ones are quantized to these levels: exact up to 63, then in steps of 12.5%.
_COUNT_LEVELS = np.concatenate([np.arange(64.0), 64 * 1.125 ** np.arange(192)])


@dataclass(frozen=True)
class ContextMixer:
    """Model state: concatenated predictor tables (sized by `segments`), mixer `weights` and the APM (`refinement`)."""

    segments: tuple[int, ...]
    table: np.ndarray
    weights: np.ndarray
    refinement: np.ndarray

    def text_bits(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its byte count, including a space per word and an end marker."""
        chunks, bounds = _extract_byte_ngrams(words)
        costs = [
            self._memo.lookup(
                chunk, lambda misses, ngrams=chunk: self.bits(ngrams[misses])
            )
            for chunk in chunks
        ]
        return np.add.reduceat(
            np.concatenate(costs), bounds[:-1], dtype=np.float64
        ), np.diff(bounds)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte."""
        costs = []
        for start in range(0, len(ngrams), _SCORING_BATCH_SIZE):
            batch = ngrams[start : start + _SCORING_BATCH_SIZE]
            inputs, gates = self._inputs(batch, leave_out=False)
            logits, _, _ = self._refined(
                batch, (inputs * self.weights.take(gates)).sum(axis=0)
            )
            error_logits = logits * (1 - 2 * _last_byte_bits(batch)).astype(np.float32)
            costs.append(
                (
                    np.maximum(error_logits, 0)
                    + np.log1p(np.exp(-np.abs(error_logits)))
                ).sum(axis=0)
            )
        return np.concatenate(costs) / np.float32(np.log(2))

    def learn(self, ngrams: np.ndarray, sample_weights: np.ndarray) -> "ContextMixer":
        """Return a new model trained by one online pass over `ngrams`, with per-weight AdaGrad learning rates."""
        model = replace(
            self, weights=self.weights.copy(), refinement=self.refinement.copy()
        )
        mixer_grad_sq_sum = np.ones(len(model.weights))
        apm_grad_sq_sum = np.ones(len(model.refinement))
        for start in range(0, len(ngrams), _BYTES_PER_STEP):
            batch, batch_weights = (
                ngrams[start : start + _BYTES_PER_STEP],
                sample_weights[start : start + _BYTES_PER_STEP],
            )
            inputs, gates = model._inputs(batch, leave_out=True)
            mixed = (inputs * model.weights.take(gates)).sum(axis=0)
            refined, knots, upper_weight = model._refined(batch, mixed)
            mixer_error, apm_error = (
                (_last_byte_bits(batch) - 0.5 - np.tanh(x / 2) / 2) * batch_weights
                for x in (mixed, refined)
            )
            _adagrad_step(model.weights, mixer_grad_sq_sum, gates, inputs * mixer_error)
            knot_weights = np.stack([1 - upper_weight, upper_weight])
            _adagrad_step(
                model.refinement,
                apm_grad_sq_sum,
                np.stack([knots, knots + 1]),
                apm_error * knot_weights,
            )
        return model

    @cached_property
    def _memo(self) -> DirectMappedCache:
        return DirectMappedCache(np.float32)

    def _inputs(
        self, ngrams: np.ndarray, leave_out: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds of a 1 bit and the gated weight indices, both shaped (predictor, bit, n-gram).

        The count tables already include the training text, so training sets `leave_out` to exclude each bit from its
        own prediction (leave-one-out).
        """
        log_odds, confidences = _build_state_tables()
        context_lengths = ((ngrams[None, :] & LOW_BYTES[1:8, None]) != 0).sum(axis=0)
        weight_offsets = (
            (context_lengths * 8 + _BIT_POSITIONS[:, None])
            * len(self.segments)
            * _CONFIDENCE_LEVELS
        )
        state_offsets = (
            (1 + _last_byte_bits(ngrams)) << 16 if leave_out else np.int64(0)
        )
        inputs = np.empty((len(self.segments), 8, len(ngrams)), np.float32)
        gates = np.empty(inputs.shape, np.int64)
        for predictor, order in enumerate(SEGMENTS_BY_ORDER):
            truncated = _truncate_to_order(ngrams, order)
            states = (
                self.table.take(
                    _segment_index(truncated, self.segments, predictor) * _SEGMENT_SLOTS
                    + _slot_indices(truncated)
                )
                + state_offsets
            )
            inputs[predictor] = log_odds.take(states)
            gates[predictor] = weight_offsets + (
                confidences.take(states) + predictor * _CONFIDENCE_LEVELS
            )
        return inputs, gates

    def _refined(
        self, ngrams: np.ndarray, logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the APM curve selected by the preceding bits of the current byte.

        Return the refined log-odds, the lower knot's index and the upper knot's interpolation weight.
        """
        position = np.clip(logits + _MAP_KNOTS // 2, 0, _MAP_KNOTS - 1.001)
        lower_knot = np.floor(position)
        bit_prefix = (_last_byte(ngrams) | 256) >> (8 - _BIT_POSITIONS[:, None])
        knots = bit_prefix * _MAP_KNOTS + lower_knot.astype(np.int64)
        upper_weight = position - lower_knot
        lower_value = self.refinement.take(knots)
        upper_value = self.refinement.take(knots + 1)
        return (
            logits + lower_value + (upper_value - lower_value) * upper_weight,
            knots,
            upper_weight,
        )


def train_context_mixer(
    texts: DataFrame, estimated_bytes: int, capacity: int = 1
) -> ContextMixer:
    """Train a model on every byte of the `text` column, whose total size is about `estimated_bytes`.

    The count tables grow with the corpus up to 31 MB times `capacity`; counts of colliding contexts are summed.
    Bounded-length streams are trained in parallel and their weights averaged. Results are independent of partitioning.
    """

    def extract_ngrams(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_text_batches(batches):
            yield from _extract_byte_ngrams(tokenize_whitespace(batch["text"]))[0]

    counts, metrics = materialize_with_metrics(
        count_values(texts, extract_ngrams, estimated_bytes // 12),
        distinct=F.count("*"),
    )
    required_segments = max(ceil(16 * metrics["distinct"] / _SEGMENT_SLOTS), 1)
    segments = tuple(
        min(required_segments, max_segments * capacity)
        for max_segments in SEGMENTS_BY_ORDER.values()
    )
    weights = np.full(
        (_MAX_CONTEXT_BYTES + 1) * 8 * len(segments) * _CONFIDENCE_LEVELS,
        1 / len(segments),
        np.float32,
    )
    model = ContextMixer(
        segments,
        _count_bits(counts, segments),
        weights,
        np.zeros(256 * _MAP_KNOTS, np.float32),
    )
    if metrics["distinct"]:
        model = _train_in_streams(
            counts, model, ceil(metrics["distinct"] / _NGRAMS_PER_STREAM)
        )
    release(counts)
    return model


def _extract_byte_ngrams(
    words: TokenizedTexts,
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return chunks of n-grams, one n-gram per encoded byte, and the boundary offsets of each text.

    An n-gram stores the current byte in its most significant byte, with the context below it. The context is up to
    seven bytes within a word or four across words, and never crosses a text boundary.
    """
    in_word = words.data != SPACE
    is_encoded = in_word | np.roll(in_word, 1)
    is_encoded[: words.offsets[0]] = is_encoded[words.offsets - 1] = True
    bounds = prefix_sums(words.ends - words.starts + 1)[words.bounds] + np.arange(
        len(words.bounds)
    )
    data = words.data[is_encoded][words.offsets[0] - _MAX_CONTEXT_BYTES :]
    data[bounds + _MAX_CONTEXT_BYTES - 1] = _END_OF_TEXT

    num_masked = np.zeros(bounds[-1], np.uint8)
    is_separator = (data == SPACE) | (data == _END_OF_TEXT)
    for lag in range(1, _MAX_CONTEXT_BYTES):
        excess_bytes = np.uint8(
            _MAX_CONTEXT_BYTES - max(lag, _CROSS_WORD_CONTEXT_BYTES)
        )
        np.maximum(
            num_masked,
            is_separator[_MAX_CONTEXT_BYTES - lag : -lag] * excess_bytes,
            out=num_masked,
        )
    for lag in range(1, _CROSS_WORD_CONTEXT_BYTES):
        num_masked[bounds[:-1][np.diff(bounds) >= lag] + lag - 1] = (
            _MAX_CONTEXT_BYTES - lag
        )
    windows = sliding_uint64_view(data)
    chunks = [
        slice(start, start + SLICE_BYTES) for start in range(0, bounds[-1], SLICE_BYTES)
    ]
    return (
        windows[chunk] & (~LOW_BYTES).take(num_masked[chunk]) for chunk in chunks
    ), bounds


def _truncate_to_order(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ~LOW_BYTES[_MAX_CONTEXT_BYTES - order]


def _last_byte(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> 56).view(np.int64)


def _last_byte_bits(ngrams: np.ndarray) -> np.ndarray:
    return _last_byte(ngrams) >> (7 - _BIT_POSITIONS[:, None]) & 1


def _segment_index(
    ngrams: np.ndarray, segments: tuple[int, ...], predictor: int
) -> np.ndarray:
    """Return the segment of the concatenated table that holds the predictor's slots for each context."""
    local_index = (mix64((ngrams << 8) + GOLDEN_RATIO_64) >> 32) * segments[
        predictor
    ] >> 32
    return sum(segments[:predictor]) + local_index.view(np.int64)


def _slot_indices(ngrams: np.ndarray) -> np.ndarray:
    """Return slot indices within the segment, shaped (bit, n-gram). A nibble's slots are adjacent for cache locality."""
    return mix64(ngrams << 8).astype(np.uint16) + _build_slot_offsets().take(
        _last_byte(ngrams), axis=1
    )


@cache
def _build_slot_offsets() -> np.ndarray:
    byte = np.arange(256)
    shifts = 4 - _BIT_POSITIONS[:4, None]
    upper = (byte >> 4 | 16) >> shifts
    lower = (byte & 15 | 16) >> shifts
    return np.vstack([upper, lower + 3851 * (1 + (byte >> 4))]).astype(np.uint16)


@cache
def _build_state_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build log-odds and confidence lookups by slot state, in three variants: as is, minus a 0 bit and minus a 1 bit."""
    zeros = np.tile(_COUNT_LEVELS, 256)
    ones = np.repeat(_COUNT_LEVELS, 256)
    zeros = np.hstack([zeros, zeros - 1, zeros]).clip(0)
    ones = np.hstack([ones, ones, ones - 1]).clip(0)
    count_buckets = np.searchsorted([1, 2, 4, 8, 24, 128, 2048], zeros + ones)
    confidences = 2 * count_buckets + (np.minimum(zeros, ones) == 0)
    return np.log((ones + 0.4) / (zeros + 0.4)).clip(-12, 12).astype(
        np.float32
    ), confidences.astype(np.uint8)


def _adagrad_step(
    parameters: np.ndarray,
    grad_sq_sum: np.ndarray,
    indices: np.ndarray,
    sample_grads: np.ndarray,
) -> None:
    gradient = np.bincount(indices.ravel(), sample_grads.ravel(), len(parameters))
    grad_sq_sum += gradient**2
    parameters += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)


def _count_bits(counts: DataFrame, segments: tuple[int, ...]) -> np.ndarray:
    """Build the predictors' count tables. Each segment is built by one task from the contexts that hash to it."""

    def partition_by_segment(batches: Batches) -> Batches:
        for chunk in batch_by_weight(batches, len, ENTRIES_PER_BATCH):
            ngrams, freqs = (
                np.concatenate([batch[name] for batch in chunk])
                for name in ("value", "count")
            )
            for predictor, order in reversed(list(enumerate(SEGMENTS_BY_ORDER))):
                truncated = _truncate_to_order(ngrams.view(np.uint64), order).view(
                    np.int64
                )
                ngrams, freqs = ngram_counts = merge_counts(
                    np.stack([truncated, freqs])
                )
                yield pack(
                    _segment_index(ngrams.view(np.uint64), segments, predictor),
                    ngram_counts,
                )

    def build_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * _SEGMENT_SLOTS)
        for ngram_counts in (unpack(batch, 2) for batch in batches):
            for ngrams, freqs in np.array_split(
                ngram_counts, ceil(ngram_counts.shape[1] / _SEGMENT_SLOTS), axis=1
            ):
                bins = 2 * _slot_indices(ngrams.view(np.uint64)).astype(
                    np.int64
                ) + _last_byte_bits(ngrams.view(np.uint64))
                totals += np.bincount(bins.ravel(), np.tile(freqs, 8), len(totals))
        levels = np.searchsorted(
            (_COUNT_LEVELS[1:] + _COUNT_LEVELS[:-1]) / 2, totals
        ).astype(np.uint8)
        yield pa.record_batch(
            {"segment": [key[0].as_py()], "states": [levels.tobytes()]}
        )

    table = np.zeros((sum(segments), _SEGMENT_SLOTS), "<u2")
    for row in map_groups(
        map_batches(counts, partition_by_segment, PACKED_SCHEMA),
        ["shard"],
        build_segment,
        "segment long, states binary",
    ).collect():
        table[row.segment] = np.frombuffer(row.states, "<u2")
    return table.ravel()


def _train_in_streams(
    counts: DataFrame, model: ContextMixer, num_streams: int
) -> ContextMixer:
    broadcast_model = counts.sparkSession.sparkContext.broadcast(model)

    def train_stream(stream: pa.Table) -> pa.Table:
        stream = stream.sort_by("value")
        ngrams = stream["value"].to_numpy().view(np.uint64)
        freqs = stream["count"].to_numpy()
        # Repeat frequent n-grams and split their sample weight evenly across the repeats.
        repeats = np.ceil(freqs / freqs.mean()).astype(np.int64)
        order = np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(freqs)), repeats)
        )
        trained_model = broadcast_model.value.learn(
            ngrams[order], (freqs / freqs.mean() / repeats)[order]
        )
        parameters = np.concatenate([trained_model.weights, trained_model.refinement])
        return pa.table({"place": np.arange(len(parameters)), "parameter": parameters})

    with_stream = counts.withColumn(
        "stream", F.pmod(F.xxhash64("value"), F.lit(num_streams))
    )
    stream_parameters = map_groups(
        with_stream, ["stream"], train_stream, "place long, parameter float"
    )
    mean = F.avg(F.col("parameter").cast("decimal(14,8)")).cast("float").alias("mean")
    parameters = (
        stream_parameters.groupBy("place")
        .agg(mean)
        .toArrow()
        .sort_by("place")["mean"]
        .to_numpy()
    )
    broadcast_model.destroy()
    return replace(
        model,
        weights=parameters[: len(model.weights)],
        refinement=parameters[len(model.weights) :],
    )
