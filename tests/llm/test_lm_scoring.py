"""Test unigram scores against the reference formula, and the context mixer's invariants and held-out performance."""

from collections import Counter
from math import log2, log10
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.context_mixing import train_context_mixer
from tallyhouse.llm.lm_scoring import score_documents
from tallyhouse.llm.words import tokenize_whitespace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    sample_dir,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
VOCABULARY = generate_words(1, 150)


def sentences(seed: int) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, word_index, words = Random(seed), seed, []
    for _ in range(300):
        word_index = (7 * word_index + rng.randint(1, 2)) % len(VOCABULARY)
        words.append(VOCABULARY[word_index])
    return " ".join(words)


def compute_expected_unigram_rows(
    rows: list[tuple], train_rows: list[tuple]
) -> list[tuple]:
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), None]
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        tokens = [*split_words(text), None]
        score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                score,
            )
        )
    return expected


@pytest.fixture(scope="module")
def mixer(spark):
    return train_context_mixer(
        documents(spark, enumerate(map(sentences, range(200)))).select("text"), 400_000
    )


def test_unigram_scores_match_reference_when_most_words_use_join(strained):
    train_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, sentences(1)),
        (20, sentences(1)),
        (None, sentences(2)),
    ]
    rows = [*train_rows, (30, sentences(3) + " unseen ONE"), (None, "one")]
    actual = score_documents(
        documents(strained, rows),
        documents(strained, train_rows),
        max_common_words=10_000,
    )
    actual = collect_rows(actual, *BASE_COLUMNS, "score")
    assert_rows_equal(
        [row[:-1] for row in actual], compute_expected_unigram_rows(rows, train_rows)
    )
    assert all(-np.inf < row[-1] < 0 for row in actual)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    empty_df = documents(spark, [])
    scores_df = score_documents(documents(spark, [(1, "two words")]), empty_df)
    assert collect_rows(scores_df, *BASE_COLUMNS, "bits_per_byte") == [
        (1, 3, 0, 0, 0.0, pytest.approx(8))
    ]
    assert score_documents(empty_df, empty_df).isEmpty()


def test_next_byte_probabilities_sum_to_one(mixer):
    for context in (
        b"\0\0\0\0\0\0\n",
        b"\0\0\0\0" + VOCABULARY[0][-2:].encode() + b" ",
        b"zzzzzzz",
    ):
        byte_ngrams = np.frombuffer(
            b"".join(context + bytes([byte]) for byte in range(256)), "<u8"
        )
        assert np.exp2(-mixer.bits(byte_ngrams)).sum() == pytest.approx(1, abs=1e-4)


def test_text_bits_equal_sum_of_conditional_byte_bits(mixer):
    texts = [
        sentences(500),
        None,
        "a",
        *EDGE_CASE_TEXTS[2:7],
        "Incomprehensibilities  of a b",
    ]
    bits, sizes = mixer.text_bits(tokenize_whitespace(pa.array(texts)))
    for text, actual_bits, size in zip(texts, bits, sizes, strict=True):
        encoded = (
            b"\n" + "".join(word + " " for word in split_words(text)).encode() + b"\n"
        )
        byte_ngrams = []
        for i in range(1, len(encoded)):
            word_start = max(encoded.rfind(b" ", 0, i), 0)
            byte_ngrams.append(
                encoded[max(min(word_start, i - 4), i - 7, 0) : i + 1].rjust(8, b"\0")
            )
        assert size == len(byte_ngrams)
        assert actual_bits == pytest.approx(
            mixer.bits(np.frombuffer(b"".join(byte_ngrams), "<u8")).sum(), rel=1e-5
        )


def test_held_out_text_has_lower_cross_entropy_than_shuffled_or_out_of_domain_text(
    mixer,
):
    text = sentences(999)
    shuffled = " ".join(Random(1).sample(text.split(), 300))
    bits, sizes = mixer.text_bits(
        tokenize_whitespace(
            pa.array([text, shuffled, " ".join(generate_words(77, 300))])
        )
    )
    assert list(bits / sizes) == sorted(bits / sizes)
    # The text's empirical unigram entropy is a lower bound for any model that ignores context.
    assert bits[0] < -sum(
        count * log2(count / 300) for count in Counter(text.split()).values()
    )


def test_scores_sample_documents(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    train_rows = [row for row in rows if crc32(str(row[0]).encode()) % 7 != 2]
    scores_pdf = queries.language_model_scores(spark, sample_dir()).toPandas()
    assert_rows_equal(
        list(scores_pdf[list(BASE_COLUMNS)].itertuples(index=False)),
        compute_expected_unigram_rows(rows, train_rows),
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert len(held_out_pdf) == len(rows) - len(train_rows)
    assert held_out_pdf.bits_per_byte.median() < 2.5
