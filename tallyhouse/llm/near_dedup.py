"""Near-duplicate detection using MinHash LSH banding, odd-sketch filtering and exact Jaccard verification."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.similarity import SimilarityConfig, cluster_similar_chunks
from tallyhouse.llm.sketches import tune_banding
from tallyhouse.llm.words import TokenizedTexts
from tallyhouse.operators.joins import broadcast_if_small

_MAX_BAND_SAMPLES = 256


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Cluster near-duplicate documents, returning doc_id, n_shingles, component_id and kept for each row.

    component_id is the smallest doc_id in the cluster, and kept is true for rows with that id.

    Documents match if the Jaccard similarity of their ASCII-lowercased word shingle sets is at least `threshold`.
    There are no false positives. A pair exactly at the threshold is missed with probability at most
    `false_negative_rate`, and more similar pairs far less often. A text shorter than a shingle forms a single shingle,
    and a text with no words matches nothing. Duplicate input rows each get an output row. Rows with a null doc_id are
    kept and have a null component_id.
    """
    config = SimilarityConfig(
        threshold,
        shingle_words,
        tune_banding(threshold, false_negative_rate, _MAX_BAND_SAMPLES),
    )
    return cluster_similar_chunks(docs, whole_texts, config).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest doc_id in each cluster, deduplicated on doc_id and text."""
    clusters = cluster_near_duplicates(docs, threshold, shingle_words).dropna(
        subset="doc_id"
    )
    id_stats = clusters.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = broadcast_if_small(id_stats.filter("NOT kept OR rows > 1"))
    unaffected = docs.join(
        affected_ids, docs["doc_id"] == affected_ids["doc_id"], "left_anti"
    )
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected
    return unaffected.unionByName(
        docs.join(duplicate_ids, "doc_id", "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def whole_texts(words: TokenizedTexts) -> np.ndarray:
    """Return one chunk per text. Character offsets are not needed and are set to 0."""
    rows = np.arange(len(words.counts))
    return np.stack([rows, words.bounds[:-1], words.bounds[1:], 0 * rows, 0 * rows])
