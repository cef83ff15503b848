"""Test the positive-unlabelled toxicity classifier on held-out documents. The insults are synthetic."""

from random import Random
from zlib import crc32

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.toxicity import drop_toxic, train_from_labels, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    sample_dir,
    read_sample_rows,
)
from tests.support import assert_rows_equal, make_df, collect_rows

INSULTS = ["grox", "Wazzig!", "quxhead", "quxface", "yechy,"]
VOCABULARY = generate_words(1, 800)


def text(seed: int, toxic: bool) -> str:
    random = Random(seed)
    words = random.choices(VOCABULARY, k=random.choice([15, 80, 400]))
    return " ".join(words + random.choices(INSULTS, k=(2 + len(words) // 60) * toxic))


@pytest.fixture(scope="module")
def model(strained):
    docs = documents(
        strained,
        [
            *[(seed, text(seed, seed % 5 == 0)) for seed in range(1500)],
            (-1, None),
            (None, "x"),
        ],
    )
    # Only a third of the toxic documents are labelled positive; the rest remain unlabelled.
    positives_df = make_df(
        strained,
        [*[(seed,) for seed in range(0, 1500, 15)], (0,), (None,)],
        "doc_id long",
    )
    return train_toxicity(docs, positives_df, prior=0.2, max_unlabelled=1200)


def test_classifies_held_out_and_unlabelled_documents(model):
    for seeds in (range(2000, 2500), [seed for seed in range(1500) if seed % 15]):
        scores = model.probabilities(
            pa.array([text(seed, seed % 5 == 0) for seed in seeds])
        )
        assert ((scores >= 0.3) != [seed % 5 == 0 for seed in seeds]).mean() <= 0.01


def test_drop_toxic_keeps_clean_and_edge_case_rows_with_all_columns(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text(1, False)),
        (20, text(1, False)),
        (None, text(2, False)),
    ]
    text_with_toxic_suffix = " ".join([*VOCABULARY * 10, *INSULTS * 40])
    docs = documents(
        spark, [*clean_rows, (30, text(3, True)), (None, text_with_toxic_suffix)]
    )
    filtered_df = drop_toxic(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(collect_rows(filtered_df, "doc_id", "text"), clean_rows)


def test_drops_nothing_without_positive_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    untrained = train_from_labels(
        docs, make_df(spark, [(1, 0), (2, None)], "doc_id long, toxic int")
    )
    assert drop_toxic(docs, untrained, 0.3).count() == 2


def test_toxicity_scores_on_sample_documents(spark):
    actual = {
        doc_id: rest
        for doc_id, *rest in collect_rows(queries.toxicity_scores(spark, sample_dir()))
    }
    assert sorted(actual) == sorted(
        doc_id for (doc_id,) in read_sample_rows("documents", "doc_id")
    )
    for doc_id, (held_out, score, predicted) in actual.items():
        assert (held_out, predicted) == (
            crc32(str(doc_id).encode()) % 4 == 2,
            int(score >= 0.3),
        )
    labels = read_sample_rows("labels", "doc_id", "toxic")
    outcomes = [
        (toxic, actual[doc_id][2]) for doc_id, toxic in labels if actual[doc_id][0]
    ]
    assert outcomes.count((0, 1)) <= 2
    assert outcomes.count((1, 1)) >= outcomes.count((1, 0))
