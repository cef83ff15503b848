"""Tests for candidate extraction, the random forest and secret scanning. All credentials are fake."""

from random import Random
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.random_forest import train_random_forest
from tallyhouse.llm.secret_scan import (
    PLAIN_WORDS,
    find_candidates,
    scan_secrets,
    train_secret_filter,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_rows_equal, make_df, get_physical_plan, collect_rows

FILE_SCHEMA = "doc_id long, text string, path string"
FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
FAKE_SECRET = "q7Zp0LmX4vB9tRk2Wc8NyH3d"


def findings(seed: int, count: int) -> list[tuple]:
    random, rows = Random(seed), []
    for i in range(count):
        alphabet = random.choice([ascii_letters + digits, "0123456789abcdef"])
        key = "".join(random.choices(alphabet, k=random.randint(20, 44)))
        value, prefix, path, is_secret = random.choice(
            [
                (key, 'token = "', "app/settings.py", True),
                (key, "password: ", None, True),
                (key, 'token = "', "tests/data.py", False),
                (key, "checksum: ", "app/settings.py", False),
                (
                    "_".join(random.sample(PLAIN_WORDS, 4)),
                    'token = "',
                    "app/settings.py",
                    False,
                ),
                ("".join(generate_words(i, 4)), "", None, False),
            ]
        )
        rows.append(
            (value, f"{' '.join(generate_words(i, 3))} {prefix}", None, path, is_secret)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, None, None, False), (FAKE_SECRET, "", "", "", None)]
    return train_secret_filter(
        make_df(spark, [*findings(1, 700), *invalid_rows], FINDING_SCHEMA),
        max_findings=600,
    )


def test_finds_candidates_with_offsets_and_context(strained):
    text = f"é🙂\x00 my_service_access_key={FAKE_SECRET}== and pwd: 'p@ss w' or 'p@ssw0rd!' pwd='p@ssw0rd!'"
    rows = [
        (1, text, "a"),
        (1, text, "a"),
        (2, FAKE_SECRET, None),
        (None, f"{FAKE_SECRET}\n", None),
        (3, None, None),
        (4, "", "b"),
    ]
    actual = collect_rows(find_candidates(documents(strained, rows, FILE_SCHEMA)))
    matches = [
        (4, "my_service_access_key"),
        (26, f"{FAKE_SECRET}=="),
        (text.rindex("p@ss"), "p@ssw0rd!"),
    ]
    assert_rows_equal(
        [row[:3] for row in actual],
        [
            *[(1, *match) for match in matches],
            (2, 0, FAKE_SECRET),
            (None, 0, FAKE_SECRET),
        ],
    )
    assert [row[3] for row in actual if row[1] == 26] == ["my_service_access_key="]


def test_classifies_held_out_findings(spark, model):
    scored = collect_rows(
        model.score(make_df(spark, findings(2, 300), FINDING_SCHEMA)),
        "score",
        "is_secret",
    )
    assert sum((score >= 0.5) == is_secret for score, is_secret in scored) >= 294


def test_scan_reports_only_secrets(spark, model):
    files = [
        (f'token = "{FAKE_SECRET}"\nchecksum: {FAKE_SECRET}', "app/settings.py"),
        (f'token = "{FAKE_SECRET}"', "tests/data.py"),
        ('token = "your_access_token_here"', "app/settings.py"),
        *[(text, None) for text in EDGE_CASE_TEXTS],
    ]
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    docs = documents(
        spark, [*rows, rows[0], (None, *files[0]), (None, *files[1])], FILE_SCHEMA
    )
    report = collect_rows(
        scan_secrets(docs, model), "doc_id", "secrets.start", "secrets.end"
    )
    clean_rows = [(doc_id, [], []) for doc_id in [None, *range(1, len(rows))]]
    assert_rows_equal(
        report, [*[(doc_id, [9], [33]) for doc_id in (0, 0, None)], *clean_rows]
    )
    assert not any(
        name in get_physical_plan(model.score(find_candidates(docs)))
        for name in ("Python", "InArrow", "UDF")
    )
    assert scan_secrets(documents(spark, [], FILE_SCHEMA), model).isEmpty()


def test_random_forest_learns_feature_interaction(spark):
    rows = [
        (
            key,
            (key % 20 > 9) != (key // 20 % 20 > 4),
            [key % 20, key // 20 % 20, key % 7],
        )
        for key in range(1200)
    ]
    examples_df = make_df(spark, rows, "key long, label boolean, features array<int>")
    forest = train_random_forest(
        examples_df.filter("key % 11 != 0"), width=3, trees=9, depth=4
    )
    is_correct = (forest.probability(F.col("features")) >= 0.5) == F.col("label")
    assert (
        examples_df.filter("key % 11 = 0").agg(F.avg(is_correct.cast("int"))).first()[0]
        > 0.95
    )


def test_filter_keeps_all_candidates_without_training_data(spark):
    untrained = train_secret_filter(
        make_df(spark, [], FINDING_SCHEMA), trees=2, depth=1
    )
    assert collect_rows(
        scan_secrets(
            documents(spark, [(1, FAKE_SECRET, None)], FILE_SCHEMA), untrained
        ),
        "n_secrets",
    ) == [(1,)]
