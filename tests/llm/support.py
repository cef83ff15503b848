"""Synthetic documents and pure Python reference implementations of the operators."""

import os
import re
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Edge cases: null, blank, shorter than any window, unusual separators, non-Latin scripts and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "no break space \x00 nul\x00 nul",
    "École STRASSE Ünï 東京 タワー 🙂🙂 é ́x İ Σς",
    "x" * 70_000,
    " ".join(f"long{i}" for i in range(80_000)),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "size",
    "key",
    "first",
    "kept",
    "rows",
    "row",
    "copies",
    "target",
    "start",
    "count",
    "a.b",
)


def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def read_sample_rows(table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir()}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate synthetic lowercase words."""
    rng = Random(seed)
    syllables = [consonant + vowel for consonant in "bdfklmnprstv" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def replace_random_words(words: list[str], seed: int, count: int) -> list[str]:
    """Return a copy of `words` with `count` randomly chosen words replaced."""
    replacements = dict(
        zip(
            Random(seed).sample(range(len(words)), count),
            generate_words(-seed * 7919, count),
            strict=True,
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions and extra columns to expose column name collisions."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def build_shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(sets: Mapping[Hashable, set], threshold: str) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    clusters = {key: {key} for key in sets}
    for left, right in combinations([key for key in sets if sets[key]], 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= Fraction(threshold) * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {key: min(cluster) for key, cluster in clusters.items()}
