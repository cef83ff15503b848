"""From raw documents to token files for training: filter, deduplicate, decontaminate, mix and encode.

Every stage takes the documents that its predecessor kept, and the data folder that holds `documents`, `labels` and
`benchmark`. All but the last return the columns that they were given.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import materialize_result, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their doc_id."""
    return mix_sources(docs, queries.SOURCE_MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return each document's location and checksum."""
    return queries.encode_and_verify(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's result as Parquet.

    Token files are written to the new directory `output`. If it is omitted, they are temporary and last only
    as long as the application.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous_results = []
    for _, stage in transform_stages:
        docs = materialize_result(stage, spark, docs, sf_dir)
        release(*previous_results)
        previous_results = [docs]
    token_index = materialize_result(write_stage, spark, docs, sf_dir, output)
    release(docs)
    return token_index


def main() -> None:
    """Run the pipeline from a shell or `spark-submit` and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="the folder with the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token files"
    )
    args = parser.parse_args()
    token_index = run(build_session("corpus pipeline"), args.data_dir, args.output)
    token_index.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
