"""Detect benchmark contamination in documents, including items whose numbers, names or units were changed.

Documents and benchmark items are normalized to templates, then joined on the hashes of their token windows. Windows
that match at the same relative offset form an alignment. An alignment is accepted if its slots are consistent, meaning
each value has the same replacement throughout, as when a question is repeated with different parameters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import concat_ranges, to_lists
from tallyhouse.llm.tasks import Batches, map_batches, slice_text_batches
from tallyhouse.llm.templates import LITERAL, Templates, parse_templates
from tallyhouse.llm.words import window_starts
from tallyhouse.operators.joins import broadcast_if_small

_FILTER_BITS_PER_WINDOW = 512
_MAX_FILTER_BITS = 1 << 28
_FILTER_SHIFTS = (0, 32)

# Yields the start token indices, widths and hashes of the selected windows.
_WindowSelector = Callable[
    [Templates], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A document must match at least `min_tokens` of the item's tokens, or a `min_coverage` fraction of them, in windows
    of `window` tokens. Items shorter than a window must match in full, and items shorter than `min_item_tokens` are
    skipped as too generic. An alignment's consistency is the number of distinct slot values in the item divided by the
    number of distinct substitutions; below `min_consistency`, only verbatim windows count.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.5
    min_item_tokens: int = 4
    min_consistency: float = 0.8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per matching (doc_id, item_id) pair, with matched_tokens, coverage and a `reparameterised` flag.

    `benchmark` must have an integer item_id column and a text column. Rows with a null id or text are ignored, and rows
    with the same id are treated as one document or item.
    """
    item_windows = _extract_windows(
        benchmark, "item_id", lambda templates: _select_item_windows(templates, rule)
    )
    item_windows = broadcast_if_small(item_windows.distinct(), 96 + 8 * F.size("slots"))
    num_windows, widths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("slots"))
    ).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, num_windows)
    )
    doc_windows = _extract_windows(
        docs,
        "doc_id",
        lambda templates: _select_candidate_windows(
            templates, widths, bloom_filter.value
        ),
    )

    matches = (
        doc_windows.alias("doc")
        .join(item_windows.alias("item"), ["template", "reading"])
        .selectExpr(
            "doc_id",
            "item_id",
            "reading",
            "item.tokens",
            "doc.position - item.position AS shift",
            "item.position",
            "item.slots AS asked",
            "doc.slots AS given",
        )
    )
    match_stats = (
        _align_matches(matches.distinct(), rule)
        .groupBy("doc_id", "item_id", "reading", "tokens")
        .agg(
            F.expr(
                "size(array_distinct(flatten(collect_set(positions)))) AS matched_tokens"
            ),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    contaminated = match_stats.withColumn(
        "coverage", F.col("matched_tokens") / F.col("tokens")
    ).filter(
        (F.col("matched_tokens") >= rule.min_tokens)
        | (F.col("coverage") >= rule.min_coverage)
    )
    best_match = F.max(F.struct("coverage", "matched_tokens", "reparameterised")).alias(
        "best"
    )
    return (
        contaminated.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's doc_id, contaminated flag, item count, max coverage and whether any item was reparameterised."""
    per_document = (
        find_contamination(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return (
        docs.select("doc_id")
        .join(broadcast_if_small(per_document), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "nvl(n_items, 0) AS n_items",
            "nvl(coverage, 0) AS coverage",
            "nvl(reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item."""
    contaminated_ids = broadcast_if_small(
        find_contamination(docs, benchmark, rule).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def _extract_windows(
    texts: DataFrame, id_column: str, select_windows: _WindowSelector
) -> DataFrame:
    """Extract the selected windows from both template variants, with `position`, `slots` and text length (`tokens`)."""

    def emit_windows(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            for variant, templates in enumerate(parse_templates(batch["text"])):
                for starts, widths, hashes in select_windows(templates):
                    rows = np.searchsorted(templates.bounds, starts, "right") - 1
                    token_indices = concat_ranges(starts, widths)
                    slots = templates.values[token_indices].view(np.int64) * (
                        templates.kinds[token_indices] != LITERAL
                    )
                    columns = {
                        id_column: batch[id_column].take(rows),
                        "reading": np.full(len(rows), variant, np.int32),
                        "tokens": np.diff(templates.bounds)[rows],
                        "position": starts - templates.bounds[rows],
                        "template": hashes.view(np.int64),
                        "slots": to_lists(slots, widths),
                    }
                    yield pa.record_batch(columns)

    schema = f"{id_column} long, reading int, tokens long, position long, template long, slots array<long>"
    return map_batches(
        texts.select(
            F.col(id_column).cast("long"), F.col("text").cast("string")
        ).dropna(),
        emit_windows,
        schema,
    )


def _select_item_windows(
    templates: Templates, rule: ContaminationRule
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    token_counts = np.diff(templates.bounds)
    item_widths = np.minimum(token_counts, rule.window)
    window_counts = np.where(
        token_counts >= rule.min_item_tokens, token_counts - item_widths + 1, 0
    )
    starts = concat_ranges(templates.bounds[:-1], window_counts)
    widths = np.repeat(item_widths, window_counts)
    yield starts, widths, templates.window_hashes(starts, widths)


def _select_candidate_windows(
    templates: Templates, widths: list[int], bloom_filter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield windows that pass the benchmark's Bloom filter. The rest are dropped map-side, before the join."""
    for width in widths:
        starts = window_starts(templates.bounds, width)
        hashes = templates.window_hashes(starts, width)
        for shift in _FILTER_SHIFTS:
            bits = hashes >> shift & 64 * len(bloom_filter) - 1
            hits = np.flatnonzero(
                bloom_filter[(bits >> 6).view(np.int64)] >> (bits & 63) & 1
            )
            starts, hashes = starts[hits], hashes[hits]
        yield starts, np.full(len(starts), width), hashes


def _build_bloom_filter(item_windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a Bloom filter of the item windows, capped at 32 MB. False positives only add input rows to the join."""
    num_bits = min(
        1 << (max(num_windows, 1) * _FILTER_BITS_PER_WINDOW - 1).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = ", ".join(
        f"shiftright(template, {shift}) & {num_bits - 1}" for shift in _FILTER_SHIFTS
    )
    bits = item_windows.selectExpr(f"explode(array({probes})) AS bit")
    by_word = bits.groupBy(F.expr("bit DIV 64 AS word"))
    nonzero_words = by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint64)


def _align_matches(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Group matches by relative offset (`shift`) and return the accepted item token `positions` per alignment."""
    tokens_expr = """flatten(collect_list(transform(asked, (value, at) -> named_struct(
        'position', position + at, 'asked', value, 'given', get(given, at), 'verbatim', asked = given))))"""
    aligned = matches.groupBy("doc_id", "item_id", "reading", "tokens", "shift").agg(
        F.expr(tokens_expr).alias("matched")
    )
    pairs_expr = "transform(filter(matched, token -> token.asked != 0), slot -> struct(slot.asked, slot.given))"
    with_consistency = aligned.withColumn(
        "pairs", F.array_distinct(F.expr(pairs_expr))
    ).withColumn(
        "consistent",
        F.size(F.array_distinct("pairs.asked"))
        >= F.size("pairs") * rule.min_consistency,
    )
    return with_consistency.selectExpr(
        "doc_id",
        "item_id",
        "reading",
        "tokens",
        "array_distinct(filter(matched, token -> consistent OR token.verbatim).position) AS positions",
        "consistent AND exists(pairs, pair -> pair.asked != pair.given) AS reparameterised",
    )
