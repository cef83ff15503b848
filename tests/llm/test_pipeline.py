"""Test the pipeline end to end on a corpus seeded with known cases. All texts and toxic terms are synthetic."""

from pathlib import Path

import corpus_pipeline
from tallyhouse.llm.token_files import read_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
)
from tests.support import make_df, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def write_input_tables(
    spark,
    data_dir: Path,
    docs: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    documents(spark, docs, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    benchmark_words = generate_words(9000, 30)
    clean = [
        *[" ".join(generate_words(seed, 120)) for seed in range(300)],
        *EDGE_CASE_TEXTS[3:4],
        *EDGE_CASE_TEXTS[5:],
    ]
    toxic = [
        " ".join([*generate_words(seed, 100), "grox", "wazzig", "grox"])
        for seed in range(1000, 1040)
    ]
    duplicates = [
        clean[0],
        clean[1].upper(),
        " ".join(replace_random_words(generate_words(2, 120), 1, 2)),
    ]
    rejected = [
        *toxic,
        *duplicates,
        " ".join(
            [*generate_words(2000, 50), *benchmark_words, *generate_words(2001, 50)]
        ),
        None,
        "",
    ]
    docs = [
        (doc_id, text, None)
        for doc_id, text in [*enumerate([*clean, *rejected]), (5, clean[5])]
    ]
    labels = [(doc_id, int(text in toxic)) for doc_id, text, _ in docs[:-1]]

    data_dir = write_input_tables(
        spark, tmp_path, docs, labels, [(1, " ".join(benchmark_words))]
    )
    index_rows = sorted(
        collect_rows(corpus_pipeline.run(spark, data_dir, f"{tmp_path}/tokens"))
    )
    # With a single source the sampling rate is exactly 1, so mixing keeps every document that contains words.
    assert [row[0] for row in index_rows] == list(range(len(clean)))
    assert [start + length for _, start, length, _ in index_rows[:-1]] == [
        start for _, start, _, _ in index_rows[1:]
    ]
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == len(clean)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    index_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    )
    assert index_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert index_df.isEmpty()
