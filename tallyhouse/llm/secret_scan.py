"""Detect credentials in text using only built-in DataFrame functions.

A high-recall regex extracts candidates. A random forest trained on reviewed findings then filters out false positives
such as checksums, identifiers, placeholders and long words.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.random_forest import (
    FEATURE_LEVELS,
    RandomForest,
    train_random_forest,
)
from tallyhouse.llm.sampling import bounded_sample
from tallyhouse.operators.frames import with_column_evaluated_once
from tallyhouse.operators.joins import broadcast_if_small, join_null_safe
from tallyhouse.sources.scratch import materialize, release

CONTEXT_CHARACTERS = 48
# Matches a quoted value in an assignment, or a long run of characters typical of keys.
CANDIDATE_PATTERN = (
    r"""(?<=["'])(?<=[=:].|[=:] .)[^\s"']{8,}+(?=["'])"""
    r"|(?<![\w+/-])[\w+/-]{16,}+(?:==?(?![\w\"']))?"
)
# Common words in source code and documentation, which are not expected in real keys.
PLAIN_WORDS = """
access account add admin api application auth build cache change class client code config connection count create data
database default delete dummy error example factory fake field file get handler here index input insert item key list
load local manager message method model name none null number object output password path placeholder private public
read redacted replace request response result sample secret server service set string test the this time todo token
type update user value write your
""".split()
# Patterns for features based on a candidate's surrounding text and path.
CREDENTIAL_WORDS = "secret|token|passw|pwd|key|auth|bearer|credential"
HARMLESS_WORDS = (
    r"sha\d|md5|hash|checksum|digest|commit|revision|uuid|integrity|etag|[\W_]id\b"
)
PLACEHOLDER_WORDS = "example|sample|dummy|fake|placeholder|replace|mock"
SENSITIVE_PATHS = r"\.env|config|secret|credential|deploy|prod|settings"
HARMLESS_PATHS = r"test|example|sample|fixture|mock|docs?/|readme|lock|\.sum"

_FINDING_COLUMNS = ("value", "before", "after", "path")
_SHORTEST_WORD, _LONGEST_WORD = 3, 11
_SEPARATOR = "\x00"


@dataclass(frozen=True)
class SecretFilter:
    """A random forest that separates secrets from false positives, with the dictionary used for its features."""

    forest: RandomForest
    dictionary: tuple[str, ...]

    def score(self, findings_df: DataFrame) -> DataFrame:
        """Add `score`, the probability of a secret given value, before, after and path. Nulls are treated as empty."""
        features_df = with_column_evaluated_once(
            findings_df, "score", F.array(*_build_features(self.dictionary).values())
        )
        return with_column_evaluated_once(
            features_df, "score", self.forest.probability(F.col("score"))
        )


def train_secret_filter(
    labeled_df: DataFrame,
    max_findings: int = 8000,
    max_context_words: int = 2000,
    trees: int = 24,
    depth: int = 7,
) -> SecretFilter:
    """Train a secret filter on `find_candidates` output labeled with an is_secret column.

    Training uses a deterministic sample of about `max_findings` rows, excluding duplicates and null labels. The
    dictionary combines `PLAIN_WORDS` with the sample's `max_context_words` most frequent context words, in any language.
    """
    labeled_df = materialize(
        labeled_df.select(*_FINDING_COLUMNS, F.col("is_secret").cast("boolean")).dropna(
            subset="is_secret"
        )
    )
    sample_df = materialize(
        bounded_sample(labeled_df, max_findings, *_FINDING_COLUMNS).distinct()
    )
    words_df = sample_df.selectExpr(
        "explode(split(lower(concat_ws(' ', before, after)), '[^a-z]+')) AS word"
    )
    word_counts_df = (
        words_df.filter(F.length("word").between(_SHORTEST_WORD, _LONGEST_WORD))
        .groupBy("word")
        .count()
    )
    top_words = [
        row.word
        for row in word_counts_df.orderBy(F.desc("count"), "word")
        .limit(max_context_words)
        .collect()
    ]
    dictionary = tuple(sorted({*PLAIN_WORDS, *top_words}))

    features = _build_features(dictionary)
    training_df = sample_df.select(
        F.xxhash64(*_FINDING_COLUMNS).alias("key"),
        F.col("is_secret").alias("label"),
        F.array(*features.values()).alias("features"),
    )
    training_df = materialize(
        training_df.repartition(sample_df.sparkSession.sparkContext.defaultParallelism)
    )
    forest = train_random_forest(training_df, len(features), trees, depth)
    release(labeled_df, sample_df, training_df)
    return SecretFilter(forest, dictionary)


def find_candidates(docs_df: DataFrame, path_col: str = "path") -> DataFrame:
    """Extract candidate secrets with their doc_id, `start`, `value`, `before` and `after` context, and path.

    `start` is a zero-based code point offset. `path_col` names the column holding each document's source path. Null
    and empty texts yield no candidates, and duplicate rows are deduplicated. `version`, a hash of path and text,
    distinguishes rows with the same or a null doc_id.
    """
    delimited_text = F.regexp_replace(
        F.replace("text", F.lit(_SEPARATOR), F.lit(" ")),
        CANDIDATE_PATTERN,
        f"{_SEPARATOR}$0{_SEPARATOR}",
    )
    # After splitting on the separator, the odd-indexed segments are the candidates.
    segments_df = _with_version_hash(docs_df, path_col).select(
        "doc_id",
        "path",
        "version",
        F.posexplode(F.split(delimited_text, _SEPARATOR)).alias("number", "piece"),
    )
    truncated_df = segments_df.selectExpr(
        "doc_id",
        "path",
        "version",
        "number",
        "length(piece) AS length",
        f"if(number % 2 = 1, piece, left(piece, {CONTEXT_CHARACTERS})) AS head",
        f"right(piece, {CONTEXT_CHARACTERS}) AS tail",
    )
    doc_window = Window.partitionBy("doc_id", "path", "version").orderBy("number")
    before = F.concat_ws(
        "", F.lag("tail", 2).over(doc_window), F.lag("tail").over(doc_window)
    )
    with_context_df = truncated_df.distinct().select(
        "doc_id",
        (F.sum("length").over(doc_window) - F.col("length")).alias("start"),
        F.col("head").alias("value"),
        F.right(before, F.lit(CONTEXT_CHARACTERS)).alias("before"),
        F.lead("head").over(doc_window).alias("after"),
        "path",
        "version",
        "number",
    )
    return with_context_df.filter("number % 2 = 1").drop("number")


def scan_secrets(
    docs_df: DataFrame,
    model: SecretFilter,
    path_col: str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Return doc_id, n_candidates, n_secrets, has_secret and `secrets` (start, end, score) for each input row.

    Secret values are omitted so the report can be shared. Each row is scored using only its own path and text.
    """
    scored_df = model.score(find_candidates(docs_df, path_col))
    secret_span = F.struct(
        "start", (F.col("start") + F.length("value")).alias("end"), "score"
    )
    doc_summary_df = scored_df.groupBy("doc_id", "version").agg(
        F.count("*").alias("n_candidates"),
        F.sort_array(
            F.collect_list(F.when(F.col("score") >= threshold, secret_span))
        ).alias("secrets"),
    )
    findings_df = broadcast_if_small(doc_summary_df, 64 + 40 * F.size("secrets"))
    return join_null_safe(
        _with_version_hash(docs_df, path_col),
        findings_df,
        ["doc_id", "version"],
        "left",
    ).selectExpr(
        "doc_id",
        "nvl(n_candidates, 0) AS n_candidates",
        "bigint(nvl(array_size(secrets), 0)) AS n_secrets",
        "n_secrets > 0 AS has_secret",
        "nvl(secrets, array()) AS secrets",
    )


def _with_version_hash(docs_df: DataFrame, path_col: str) -> DataFrame:
    typed_df = docs_df.select(
        "doc_id",
        docs_df[path_col].cast("string").alias("path"),
        F.col("text").cast("string"),
    )
    return typed_df.withColumn("version", F.xxhash64("path", "text"))


def _build_features(dictionary: tuple[str, ...]) -> dict[str, Column]:
    """Build a candidate's feature columns, each discretized to an integer below `FEATURE_LEVELS`."""
    value, before, after, path = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in _FINDING_COLUMNS
    )

    def scaled_ratio(char_count: Column) -> Column:
        return 20 * char_count / F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return scaled_ratio(F.regexp_count(value, F.lit(pattern)))

    preceding_text = F.right(before, F.lit(CONTEXT_CHARACTERS // 2))
    features = {
        "length": 3 * F.log2(F.length(value) + 1),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "signs": match_ratio("[^A-Za-z0-9]"),
        "class_transitions": match_ratio(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"
        ),
        "consonant_transitions": match_ratio(
            "(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"
        ),
        "repeated_characters": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": scaled_ratio(
            _count_dictionary_characters(value, dictionary)
        ),
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "credential_word_before": preceding_text.rlike(f"(?i){CREDENTIAL_WORDS}"),
        "harmless_word_before": preceding_text.rlike(f"(?i){HARMLESS_WORDS}"),
        "placeholder_word_nearby": F.concat(before, after).rlike(
            f"(?i){PLACEHOLDER_WORDS}"
        ),
        "sensitive_path": path.rlike(f"(?i){SENSITIVE_PATHS}"),
        "harmless_path": path.rlike(f"(?i){HARMLESS_PATHS}"),
    }
    return {
        name: F.least(feature.cast("int"), F.lit(FEATURE_LEVELS - 1))
        for name, feature in features.items()
    }


def _count_dictionary_characters(value: Column, dictionary: tuple[str, ...]) -> Column:
    """Count the characters in `value` that are covered by dictionary words."""
    lookaheads = F.regexp_extract_all(
        F.lower(value), F.lit(f"(?s)(?=([a-z]{{0,{_LONGEST_WORD}}})).")
    )
    dictionary_sql = ", ".join(f"'{word}'" for word in dictionary)
    longest_match_lengths = F.call_function(
        "transform",
        lookaheads,
        F.expr(
            f"""letters -> aggregate(sequence({_SHORTEST_WORD}, greatest(length(letters), {_SHORTEST_WORD})), 0,
                                     (longest, size) -> if(left(letters, size) IN ({dictionary_sql}), size, longest))"""
        ),
    )

    def update_coverage(acc: Column, match_length: Column) -> Column:
        remaining_chars = F.greatest(acc.reach - 1, match_length)
        return F.struct(
            remaining_chars.alias("reach"),
            (acc.covered + (remaining_chars > 0).cast("int")).alias("covered"),
        )

    return F.aggregate(
        longest_match_lengths,
        F.expr("named_struct('reach', 0, 'covered', 0)"),
        update_coverage,
    ).covered
