"""Queries that run the corpus operators on the full tables in a data directory, using production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    lm_scoring,
    mixing,
    near_dedup,
    neighbours,
    passages,
    token_files,
)
from tallyhouse.llm.sampling import in_fold
from tallyhouse.llm.toxicity import ToxicityModel, train_from_labels
from tallyhouse.sources.scratch import make_scratch_path
from tallyhouse.sources.tables import table_path

HELD_OUT_FOLD = 2
LANGUAGE_MODEL_FOLDS = 7
TOXICITY_FOLDS = 4
TOXICITY_THRESHOLD = 0.3
NEAR_COPY_SIMILARITY = 0.85
QUERY_ID_STEP = 20
NUM_NEIGHBOURS = 20
SOURCE_MIX = mixing.MixConfig(weights=(5, 2, 1), share=1.0, max_copies=3)
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, conversations or embeddings."""
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the documents and labels in `data_dir`, excluding the held-out fold."""
    is_train = ~in_fold(TOXICITY_FOLDS, HELD_OUT_FOLD)
    docs, labels = (
        read_corpus_table(spark, data_dir, name).filter(is_train)
        for name in ("documents", "labels")
    )
    return train_from_labels(docs, labels)


def encode_and_verify(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to `path` (a scratch directory by default) and return the index read back from them."""
    path = path or make_scratch_path(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    token_files.write_token_files(docs, path, tokenizer_path, END_OF_DOCUMENT_ID)
    return token_files.read_token_index(docs.sparkSession, path)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with different parameters."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on six of the seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_FOLDS, HELD_OUT_FOLD)
    scores = lm_scoring.score_documents(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long repeated passages from the documents, keeping the first occurrence."""
    return passages.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 approximate nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), queries, NUM_NEIGHBOURS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_dedup.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), NEAR_COPY_SIMILARITY
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a classifier trained on three of the four folds."""
    score = toxicity_model(spark, data_dir).score(spark)
    held_out = in_fold(TOXICITY_FOLDS, HELD_OUT_FOLD)
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source mix plan, where `taken` is the number of words each document contributes."""
    plan = mixing.plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's location, length and checksum."""
    return encode_and_verify(read_corpus_table(spark, data_dir, "documents"))
