"""Toxicity classifier trained on confirmed toxic and unlabelled documents, with no negative examples.

Training minimises the non-negative positive-unlabelled (nnPU) risk of Kiryo et al. (2017). Given a known class prior,
the risk on clean text is estimated as the negative-class loss on unlabelled examples minus the prior-weighted
negative-class loss on toxic examples. The estimate is clipped at zero, since a negative value indicates overfitting.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    sliding_uint64_view,
    flatten_lists,
    mix64,
    find_runs,
    to_lists,
)
from tallyhouse.llm.sampling import bounded_sample
from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    prepare_session,
    slice_text_batches,
)
from tallyhouse.llm.words import LOW_BYTES, tokenize_alphanumeric
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import materialize_with_metrics, release

_STEM_BYTES = range(4, 11)
_MIN_EVIDENCE = 5.0
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1
_WEIGHT_PENALTY = 1e-5
_MIN_TEXT_WORDS = 100
_MIN_PRIOR = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over `terms`, the hashes of words and word prefixes."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features in COO format: text index, term index and sqrt(occurrences per 100 words)."""
        rows, terms, word_counts = _extract_terms(texts)
        columns = self._index.get_indexer(terms)
        doc_term_keys, term_counts = np.unique(
            (rows << 32 | columns)[columns >= 0], return_counts=True
        )
        rows = doc_term_keys >> 32
        columns = doc_term_keys & 0xFFFFFFFF
        return (
            rows,
            columns,
            np.sqrt(100 * term_counts / np.maximum(word_counts[rows], _MIN_TEXT_WORDS)),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values = self.features(texts)
        return _sigmoid(
            self.bias + np.bincount(rows, self.weights[columns] * values, len(texts))
        )

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return each text's toxicity probability. Null or empty text scores the same as text with no known terms."""
        prepare_session(spark)

        @F.arrow_udf("double")
        def toxicity(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_arrays:
                batches = slice_text_batches([pa.record_batch({"text": texts})])
                yield pa.array(
                    np.concatenate(
                        [[], *[self.probabilities(batch["text"]) for batch in batches]]
                    )
                )

        return toxicity(F.col(text_col).cast("string"))


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 30_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Train a model using the doc_ids in `confirmed` as positives and all documents as unlabelled examples.

    `prior` is the overall fraction of toxic documents. Training uses deterministic samples of about `max_confirmed`
    and `max_unlabelled` documents, each deduplicated by text, and the `max_terms` terms most associated with the
    positives. If either sample is empty or no term is informative, the model predicts the prior for every text.
    """
    prior = float(np.clip(prior, _MIN_PRIOR, 1 - _MIN_PRIOR))
    docs = docs.select("doc_id", F.col("text").cast("string"))
    positive_ids = broadcast_if_small(
        bounded_sample(confirmed.select("doc_id"), max_confirmed, "doc_id")
    )
    toxic = docs.join(positive_ids, "doc_id", "left_semi").select(
        "text", F.lit(True).alias("confirmed")
    )
    unlabelled = bounded_sample(
        docs.dropna(subset="doc_id"), max_unlabelled, "doc_id"
    ).select("text", F.lit(False))
    sample, counts = materialize_with_metrics(
        toxic.union(unlabelled).distinct(),
        toxic=F.count_if("confirmed"),
        unlabelled=F.count_if(~F.col("confirmed")),
    )
    terms = (
        _select_informative_terms(sample, prior, max_terms, **counts)
        if all(counts.values())
        else np.empty(0, np.int64)
    )
    model = ToxicityModel(terms, np.zeros(len(terms)), np.log(prior / (1 - prior)))
    if len(terms):
        model = _minimise_risk(model, _collect_features(sample, model), prior)
    release(sample)
    return model


def train_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model from review labels with columns doc_id and toxic (1, 0 or null for unknown).

    The prior is the toxic fraction of reviewed documents. Documents labelled clean are otherwise treated as unlabelled.
    """
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return train_toxicity(docs, labels.where("toxic = 1"), prior)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows that score below the threshold. Each row is scored independently on its text."""
    return docs.where(model.score(docs.sparkSession) < threshold)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and word prefix, plus the word count of each text."""
    words, _ = tokenize_alphanumeric(texts)
    rows = [words.rows]
    terms = [words.hashes]
    starts = words.starts
    lengths = words.ends - words.starts
    prefix_hashes = (
        sliding_uint64_view(words.data)[starts] & LOW_BYTES[_STEM_BYTES.start - 1]
    )
    for prefix_length in _STEM_BYTES:
        eligible_idx = np.flatnonzero(lengths >= prefix_length)
        starts = starts[eligible_idx]
        lengths = lengths[eligible_idx]
        prefix_hashes = mix64(
            prefix_hashes[eligible_idx] * 257 + words.data[starts + prefix_length - 1]
        )
        rows.append(rows[-1][eligible_idx])
        terms.append(prefix_hashes)
    return np.concatenate(rows), np.concatenate(terms).view(np.int64), words.counts


def _select_informative_terms(
    sample: DataFrame, prior: float, limit: int, toxic: int, unlabelled: int
) -> np.ndarray:
    """Select terms that are overrepresented in confirmed toxic documents, ranked by log-likelihood ratio.

    A term exclusive to toxic text has a lift of 1 / prior. Terms with less than a quarter of that excess lift reflect
    language or document length rather than toxicity, and are excluded regardless of significance.
    """

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
            rows, hashes, _ = _extract_terms(batch["text"])
            term_idx, terms = pd.factorize(hashes)
            doc_term_keys = np.sort(rows << 32 | term_idx)
            doc_term_keys = doc_term_keys[find_runs(doc_term_keys)[0]]
            term_idx, is_positive = (
                doc_term_keys & 0xFFFFFFFF,
                batch["confirmed"].to_numpy(False)[doc_term_keys >> 32],
            )
            counts = [
                np.bincount(term_idx[mask], minlength=len(terms))
                for mask in (is_positive, ~is_positive)
            ]
            yield pa.record_batch([terms, *counts], ["term", "toxic", "unlabelled"])

    batch_freqs = map_batches(
        sample, count_doc_frequencies, "term long, toxic long, unlabelled long"
    )
    doc_freqs = batch_freqs.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled")
    )
    pooled_rate = (F.col("toxic") + F.col("unlabelled")) / (toxic + unlabelled)
    llr = sum(
        F.coalesce(
            F.col(group) * F.log(F.col(group) / group_size / pooled_rate), F.lit(0.0)
        )
        for group, group_size in (("toxic", toxic), ("unlabelled", unlabelled))
    )
    has_min_lift = F.col("toxic") / toxic > F.col("unlabelled") / unlabelled * (
        1 + (1 / prior - 1) / 4
    )
    informative = doc_freqs.where(has_min_lift & (llr >= _MIN_EVIDENCE))
    return np.array(
        [
            row.term
            for row in informative.orderBy(llr.desc(), "term").limit(limit).collect()
        ],
        np.int64,
    )


def _collect_features(sample: DataFrame, model: ToxicityModel) -> pa.Table:
    """Collect the bounded sample's sparse features to the driver, in an order independent of partitioning."""

    def extract_features(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            rows, columns, values = model.features(batch["text"])
            counts = np.bincount(rows, minlength=len(batch))
            terms = to_lists(columns.astype(np.int32), counts)
            values = to_lists(values.astype(np.float32), counts)
            yield batch.select(["key", "confirmed"]).append_column(
                "terms", terms
            ).append_column("values", values)

    schema = "key long, confirmed boolean, terms array<int>, values array<float>"
    keyed_sample = sample.withColumn("key", F.xxhash64("text", "confirmed"))
    return map_batches(keyed_sample, extract_features, schema).toArrow().sort_by("key")


def _minimise_risk(
    model: ToxicityModel, examples: pa.Table, prior: float
) -> ToxicityModel:
    """Minimise the nnPU risk with Adam, starting from `model`. Uses the Brier loss, which is calibrated and bounded.

    The risk on clean text cannot be negative in any region, so it is clipped separately for each predicted class.
    Otherwise the model would compensate for a slightly overestimated prior by raising the score of every clean text.
    """
    is_positive = examples["confirmed"].to_numpy()
    (columns, counts), (values, _) = flatten_lists(examples["terms"]), flatten_lists(
        examples["values"]
    )
    rows = np.repeat(np.arange(len(counts)), counts)
    columns = columns.astype(np.int64)
    toxic_weights = is_positive * prior / is_positive.sum()
    clean_weights = ~is_positive / (~is_positive).sum() - toxic_weights

    params = np.append(model.weights, model.bias)
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _TRAINING_STEPS + 1):
        probs = _sigmoid(
            params[-1] + np.bincount(rows, params[columns] * values, len(counts))
        )
        predictions = (probs >= 0.5).astype(np.int64)
        clean_risks = np.bincount(predictions, clean_weights * probs**2)
        errors = toxic_weights * (probs - 1) + clean_weights * probs * (
            clean_risks[predictions] >= 0
        )
        logit_grad = errors * probs * (1 - probs)
        weight_grad = (
            np.bincount(columns, logit_grad[rows] * values, len(model.terms))
            + _WEIGHT_PENALTY * params[:-1]
        )
        gradient = np.append(weight_grad, logit_grad.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return ToxicityModel(model.terms, params[:-1], params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
