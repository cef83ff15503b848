"""Test source mixing targets against iterative redistribution, and verify the sampling guarantees."""

from collections import Counter
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sample_dir,
    read_sample_rows,
    split_words,
)
from tests.support import get_physical_plan, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_capped_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def assert_valid_mixing_plan(plan: list[tuple], rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    assert Counter(row[:3] for row in plan) == Counter(doc_sizes)
    source_sizes = {
        source: sum(row[2] for row in plan if row[1] == source)
        for source in {row[1] for row in plan}
    }
    for source, target in compute_capped_targets(source_sizes).items():
        source_rows = [row[2:] for row in plan if row[1] == source]
        assert all(
            row[1:3] == (source_sizes[source], pytest.approx(target))
            and 0 <= row[3] <= 3
            for row in source_rows
        )
        assert (
            abs(sum(size * copies for size, _, _, copies in source_rows) - target)
            <= max(source_rows)[0] / 2
        )


def make_edge_case_rows() -> list[tuple]:
    rng = Random(1)
    sources = ["hot"] * 300 + ["Zed", "a", "é", "🙂", "￿", "", None] * 20 + ["tiny"]
    rows = [
        (doc_id, "w " * rng.randint(1, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (1000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    return [
        *rows,
        *edge_case_rows,
        (2000, None, "wordless"),
        (None, "no id", "hot"),
        *[(2001, "twice", "hot")] * 2,
    ]


def test_mixed_rows_match_plan_across_session_configs(spark, strained):
    rows = make_edge_case_rows()
    plan = collect_rows(
        plan_mix(documents(strained, rows, DOCUMENT_SCHEMA), queries.SOURCE_MIX)
    )
    assert_valid_mixing_plan(plan, rows)
    docs_df = documents(spark, rows[::-1], DOCUMENT_SCHEMA)
    mixed_df = mix_sources(docs_df, queries.SOURCE_MIX)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(collect_rows(mixed_df, "doc_id")) == Counter(
        row[:1] for row in plan for _ in range(row[-1])
    )
    assert not any(
        name in get_physical_plan(mixed_df) for name in ("Python", "InArrow", "UDF")
    )


def test_sample_has_exact_size_and_requested_inclusion_probabilities(spark):
    docs_df = spark.range(8000).selectExpr(
        "id AS doc_id", "if(id < 7500, 'kept', 'other') AS source", "id % 5 AS quality"
    )
    plan_df = plan_mix(
        docs_df,
        MixConfig({"kept": 1}, share=3000 / 8000, size="1", preference="quality"),
    )
    sample_counts = Counter(
        doc_id % 5
        for (doc_id,) in collect_rows(
            plan_df.filter("copies = 1 AND source = 'kept'"), "doc_id"
        )
    )
    assert sample_counts.total() == plan_df.groupBy().sum("copies").first()[0] == 3000
    assert [sample_counts[quality] / 1500 for quality in range(5)] == pytest.approx(
        [0, 0.2, 0.4, 0.6, 0.8], abs=0.035
    )


def test_mixing_plan_is_valid_for_sample_documents(spark):
    plan_df = queries.source_mix(spark, sample_dir())
    plan = collect_rows(
        plan_df, "doc_id", "source", "size", "source_size", "target", "copies"
    )
    assert_valid_mixing_plan(
        plan, read_sample_rows("documents", "doc_id", "text", "source")
    )
    assert [dtype for _, dtype in plan_df.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
