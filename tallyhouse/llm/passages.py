"""Passage-level deduplication: remove repeated passages while keeping the rest of each document.

Paragraphs are clustered with MinHash LSH banding, which also detects edited copies. A passage pasted into the middle of
a paragraph, or spread over several short ones, does not make any paragraph similar enough to match, so word n-grams
that appear verbatim in an earlier document are detected as well.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import flatten_lists, find_runs
from tallyhouse.llm.hashed import find_shared_entries
from tallyhouse.llm.similarity import SimilarityConfig, cluster_similar_chunks
from tallyhouse.llm.sketches import tune_banding
from tallyhouse.llm.tasks import Batches, slice_text_batches
from tallyhouse.llm.words import (
    TokenizedTexts,
    span_hashes,
    tokenize_whitespace,
    total_text_bytes,
    window_starts,
)
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import materialize_result

_MAX_BAND_SAMPLES = 64
_BYTES_PER_WORD = 6


def remove_repeated_passages(
    docs: DataFrame, threshold: float = 0.8, min_words: int = 50
) -> DataFrame:
    """Remove repeated passages, returning doc_id, the cleaned `text`, `spans`, removed_chars and has_repeats per row.

    A repeat is a paragraph that is not the first in its cluster, or an n-gram of `min_words` words that also occurs in
    a document with a smaller doc_id. Shorter shared lines are kept. `spans` holds the removed ranges as 0-based,
    end-exclusive code point offsets into the original text. Null texts stay null, and rows with a null doc_id are
    unchanged. Rows that share a doc_id have the same spans removed.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    paragraphs = materialize_result(
        lambda: cluster_paragraphs(docs, threshold, min_words).filter("NOT kept")
    )
    spans = _merge_overlapping_spans(
        paragraphs.select("doc_id", "start", "end").union(
            find_repeated_ngrams(docs, min_words)
        )
    )
    docs_with_spans = docs.join(
        broadcast_if_small(spans, 64 + 32 * F.size("spans")), "doc_id", "left"
    )
    # Keep the gaps between consecutive spans, plus the text before the first span and after the last.
    kept_parts_sql = """zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(text)),
                             (since, until) -> substr(text, since + 1, until - since))"""
    return docs_with_spans.selectExpr(
        "doc_id",
        f"if(spans IS NULL OR text IS NULL, text, array_join({kept_parts_sql}, '')) AS text",
        "nvl(spans, array()) AS spans",
        "nvl(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0) AS removed_chars",
        "spans IS NOT NULL AS has_repeats",
    )


def cluster_paragraphs(
    docs: DataFrame,
    threshold: float = 0.8,
    min_words: int = 50,
    shingle_words: int = 5,
    false_negative_rate: float = 1e-3,
) -> DataFrame:
    """Cluster lines of at least `min_words` words, returning doc_id, start, end, first_doc_id, first_start and kept.

    Clusters are the connected components of paragraphs whose shingle sets have an exact Jaccard similarity of at least
    `threshold`. first_doc_id and first_start identify the cluster's first paragraph. Banding is tuned so that a pair
    exactly at the threshold is missed with probability at most `false_negative_rate`.
    """
    config = SimilarityConfig(
        threshold,
        shingle_words,
        tune_banding(threshold, false_negative_rate, _MAX_BAND_SAMPLES),
    )
    return cluster_similar_chunks(
        docs, partial(_find_long_lines, min_words=min_words), config
    ).selectExpr(
        "doc_id",
        "start",
        "end",
        "first.doc_id AS first_doc_id",
        "first.start AS first_start",
        "doc_id <=> first.doc_id AND start = first.start AS kept",
    )


def find_repeated_ngrams(docs: DataFrame, ngram_size: int = 50) -> DataFrame:
    """Return doc_id, start and end for every n-gram of `ngram_size` words that also occurs under a smaller doc_id.

    An n-gram's anchor (minimizer) is the smallest hash among its half-length windows. Identical n-grams have the same
    anchor, and adjacent n-grams usually do too. Anchors are therefore matched first, and only n-grams with a shared
    anchor are shuffled.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()

    def extract_anchors(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_text_batches(batches):
            words, word_starts, anchors = _compute_ngram_anchors(
                batch["text"], ngram_size
            )
            doc_ids = batch["doc_id"].to_numpy()[words.rows[word_starts]]
            yield np.stack([anchors, doc_ids])[:, find_runs(anchors ^ doc_ids)[0]]

    def extract_ngrams(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_text_batches(batches):
            words, word_starts, anchors = _compute_ngram_anchors(
                batch["text"], ngram_size
            )
            word_starts = word_starts[
                pc.is_in(
                    anchors, pa.array(flatten_lists(batch["anchors"])[0])
                ).to_numpy(False)
            ]
            hashes = span_hashes(
                words.hashes, word_starts, word_starts + ngram_size
            ).view(np.int64)
            starts, ends = words.character_spans(word_starts, word_starts + ngram_size)
            yield np.stack(
                [
                    hashes,
                    batch["doc_id"].to_numpy()[words.rows[word_starts]],
                    starts << 32 | ends,
                ]
            )

    expected_entries = 4 * total_text_bytes(docs) // (_BYTES_PER_WORD * ngram_size)
    shared_anchors = find_shared_entries(
        docs.sortWithinPartitions("doc_id"),
        extract_anchors,
        ["anchor", "doc_id"],
        expected_entries,
    )
    candidates = shared_anchors.groupBy("doc_id").agg(
        F.collect_set("anchor").alias("anchors")
    )
    candidates = broadcast_if_small(candidates, 64 + 8 * F.size("anchors"))
    expected_entries = (
        (candidates.agg(F.sum(F.size("anchors"))).first()[0] or 0) * ngram_size // 2
    )
    candidate_docs = docs.join(candidates, "doc_id").sortWithinPartitions("doc_id")
    duplicates = find_shared_entries(
        candidate_docs, extract_ngrams, ["run", "doc_id", "span"], expected_entries
    ).filter("NOT first")
    return duplicates.selectExpr(
        "doc_id", "shiftright(span, 32) AS start", f"span % {1 << 32} AS end"
    )


def _find_long_lines(words: TokenizedTexts, min_words: int) -> np.ndarray:
    line_bounds = np.unique(
        np.concatenate([words.bounds, np.searchsorted(words.starts, words.line_breaks)])
    )
    is_long = np.diff(line_bounds) >= min_words
    word_starts = line_bounds[:-1][is_long]
    word_ends = line_bounds[1:][is_long]
    return np.stack(
        [
            words.rows[word_starts],
            word_starts,
            word_ends,
            *words.character_spans(word_starts, word_ends),
        ]
    )


def _compute_ngram_anchors(
    texts: pa.Array, ngram_size: int
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokenized texts, the index of each n-gram's first word, and each n-gram's anchor hash."""
    words = tokenize_whitespace(texts)
    window_size = (ngram_size + 1) // 2
    offsets = np.arange(max(len(words.starts) - window_size + 1, 0))
    min_hashes = span_hashes(words.hashes, offsets, offsets + window_size).view(
        np.int64
    )
    covered = 1
    while step := min(covered, ngram_size - window_size + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    word_starts = window_starts(words.bounds, ngram_size)
    return words, word_starts, min_hashes[word_starts]


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans and collect them into a sorted `spans` array per document."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    numbered = flagged.withColumn(
        "span",
        F.count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    merged = numbered.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
