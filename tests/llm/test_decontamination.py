"""Test detection of verbatim and reparameterised benchmark contamination. All questions are synthetic."""

import re

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    sample_dir,
    read_sample_rows,
)
from tests.support import assert_rows_equal, make_df, collect_rows

QUESTION_TEMPLATE = "{} walks {} to school and meets {} halfway. If {} rests for {} on the way, how far has {} gone when {} waves?"
QUESTION = QUESTION_TEMPLATE.format(
    "Nora", "12 km", "Ivo", "Nora", "5 minutes", "Ivo", "Nora"
)
LONG_ITEM_WORDS = generate_words(1, 60)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, "Which river runs through Quillon?"),
    (3, "17 + 4 * 29 - 3 = x, so x / 8 = y"),
    (4, " ".join(LONG_ITEM_WORDS)),
    (4, " ".join(LONG_ITEM_WORDS)),
    (5, "Él comió más pan que su tía aquella mañana de otoño"),
    (6, "yes or no"),
    (7, None),
    (None, "an item that nobody gave a number to"),
]
CONTAMINATED_CASES = [
    (f"Homework. {QUESTION} Good luck!", 1, False),
    ("so, " + QUESTION.upper().replace(" ", "!!\n"), 1, False),
    (
        QUESTION_TEMPLATE.format(
            "Mary Jo",
            "1,250.5 yards",
            "Édouard",
            "Mary Jo",
            "two hours",
            "Édouard",
            "Mary Jo",
        ),
        1,
        True,
    ),
    ("quiz: “which river runs through Ardenne?” she asked", 2, True),
    ("we got 17+4*29-3 = x so x/8 = y", 3, False),
    (" ".join([*generate_words(2, 30_000), *LONG_ITEM_WORDS[20:33]]), 4, False),
    (
        " ".join([*LONG_ITEM_WORDS[:10], "and", "also", *LONG_ITEM_WORDS[10:20]]),
        4,
        False,
    ),
    ("ÉL COMIÓ MÁS PAN QUE SU TÍA AQUELLA MAÑANA DE OTOÑO", 5, False),
]
CLEAN_TEXTS = [
    *EDGE_CASE_TEXTS,
    QUESTION_TEMPLATE.format("Ana", "3 miles", "Ben", "Cleo", "9 hours", "Dan", "Eve"),
    "we got 11 + 5 * 2 - 9 = z, so z / 7 = w",
    " ".join([*generate_words(3, 50), *LONG_ITEM_WORDS[20:32]]),
    "say yes or no to an item that nobody gave a number to",
]
ROWS = list(enumerate([*[text for text, _, _ in CONTAMINATED_CASES], *CLEAN_TEXTS]))


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, "item_id long, text string")


def test_detects_contamination_without_false_positives(strained):
    result_df = find_contamination(
        documents(strained, [*ROWS, ROWS[0]]), benchmark(strained)
    )
    expected = [
        (doc_id, item_id, reparameterised)
        for doc_id, (_, item_id, reparameterised) in enumerate(CONTAMINATED_CASES)
    ]
    assert_rows_equal(
        collect_rows(result_df, "doc_id", "item_id", "reparameterised"), expected
    )


def test_preserves_clean_rows_and_all_columns(spark):
    clean_rows = [*ROWS[len(CONTAMINATED_CASES) :], ROWS[-1], (None, "no id")]
    docs_df = documents(spark, [*ROWS[: len(CONTAMINATED_CASES)], *clean_rows])
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(collect_rows(clean_df, "doc_id", "text"), clean_rows)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = flag_contaminated(documents(spark, ROWS[:2]), benchmark(spark, []))
    assert_rows_equal(result_df, [(0, False, 0, 0.0, False), (1, False, 0, 0.0, False)])


def test_sample_contamination_is_bounded_by_ngram_overlap(spark):
    def build_ngrams(text: str, n: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    def find_overlapping_ids(n: int) -> set[int]:
        benchmark_ngrams = set().union(
            *[
                build_ngrams(text, n)
                for (text,) in read_sample_rows("benchmark", "text")
            ]
        )
        return {
            doc_id
            for doc_id, text in read_sample_rows("documents", "doc_id", "text")
            if build_ngrams(text, n) & benchmark_ngrams
        }

    result_df = queries.benchmark_contamination(spark, sample_dir()).filter(
        "contaminated"
    )
    assert (
        set()
        < find_overlapping_ids(13)
        <= {doc_id for (doc_id,) in collect_rows(result_df, "doc_id")}
        <= find_overlapping_ids(8)
    )
