"""Score documents with a context-mixing language model and an add-one smoothed unigram baseline."""

from collections.abc import Iterator
from math import ceil, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_lists
from tallyhouse.llm.context_mixing import train_context_mixer
from tallyhouse.llm.hashed import count_values
from tallyhouse.llm.tasks import Batches, map_batches, slice_text_batches
from tallyhouse.llm.words import tokenize_whitespace
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

MAX_COMMON_WORDS = 1 << 21
_SCORED_SCHEMA = (
    "doc_id long, n_words long, common_words long, common_score double, rare_words array<long>,"
    " bits double, n_bytes long"
)


def score_documents(
    docs: DataFrame,
    train_docs: DataFrame,
    capacity: int = 1,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train both models on all texts in `train_docs` and score every row of `docs`.

    Each text is tokenized into ASCII-lowercased words plus an end token; a null text has only the end token. All rows
    are counted and scored, including duplicates and rows with a null doc_id. The output columns are:

    - doc_id, n_tokens, n_known (tokens seen in training) and train_tokens;
    - base_score, the log10 probability under the unigram model;
    - score, the log10 probability under the context mixer, also expressed as `bits` and bits_per_byte.

    Counts for at most `max_common_words` frequent words are broadcast, and rarer words are looked up with a join. This
    keeps counts exact for any vocabulary size and avoids join skew from frequent words.
    """
    texts = train_docs.select(F.col("text").cast("string"))
    num_texts, total_bytes = texts.selectExpr(
        "count(*)", "nvl(sum(octet_length(text)), 0)"
    ).first()
    vocabulary, metrics = materialize_with_metrics(
        count_values(texts, _word_hashes, total_bytes // 32),
        distinct=F.count("*"),
        words=F.sum("count"),
    )
    train_tokens = (metrics["words"] or 0) + num_texts
    vocab_size = metrics["distinct"] + (num_texts > 0)
    common = vocabulary.where(
        F.col("count") >= ceil(train_tokens / max_common_words)
    ).toArrow()
    mixer = train_context_mixer(texts, total_bytes, capacity)
    models = docs.sparkSession.sparkContext.broadcast(
        (mixer, common["value"].to_numpy(), common["count"].to_numpy())
    )

    def score_batches(batches: Batches) -> Batches:
        mixer, hashes, counts = models.value
        index = pd.Index(hashes)
        log_counts = np.append(np.log10(counts + 1), 0)
        for batch in slice_text_batches(batches):
            words = tokenize_whitespace(batch["text"])
            positions = index.get_indexer(words.hashes.view(np.int64))
            rare_counts = np.bincount(words.rows[positions < 0], minlength=len(batch))
            bits, coded_bytes = mixer.text_bits(words)
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "common_words": words.counts - rare_counts,
                "common_score": np.bincount(
                    words.rows, log_counts[positions], len(batch)
                ).astype(np.float64),
                "rare_words": to_lists(
                    words.hashes[positions < 0].view(np.int64), rare_counts
                ),
                "bits": bits,
                "n_bytes": coded_bytes,
            }
            yield pa.record_batch(columns)

    scored = map_batches(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        score_batches,
        _SCORED_SCHEMA,
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    n_tokens = F.col("n_words") + 1
    log_numerator = F.col("common_score") + F.col("rare_score") + log10(num_texts + 1)
    return _with_rare_word_scores(scored, vocabulary).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("common_words") + F.col("known_rare_words") + int(num_texts > 0)).alias(
            "n_known"
        ),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_numerator - n_tokens * log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        (F.col("bits") * -log10(2)).alias("score"),
        "bits",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _word_hashes(batches: Batches) -> Iterator[np.ndarray]:
    return (
        tokenize_whitespace(batch["text"]).hashes
        for batch in slice_text_batches(batches)
    )


def _with_rare_word_scores(scored: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each row's number of in-vocabulary rare words and their sum of log10(count + 1).

    The sum uses decimals, so it does not depend on aggregation order.
    """
    known_words = scored.select("row", F.explode("rare_words").alias("value")).join(
        vocabulary.hint("merge"), "value"
    )
    rare_score = F.sum(F.log10(F.col("count") + 1).cast("decimal(18,15)")).cast(
        "double"
    )
    row_totals = known_words.groupBy("row").agg(
        F.count("*").alias("known_rare_words"), rare_score.alias("rare_score")
    )
    return scored.join(row_totals, "row", "left").fillna(
        0, ["known_rare_words", "rare_score"]
    )
