"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame functions.

A source with a sampling rate of 2.4 contributes two full copies of every document. For the remaining 0.4, each document
gets an inclusion probability and is ranked by the odds of a uniform draw divided by the odds of that probability. The
sample has a fixed size: it is the prefix of the ranking whose word count is closest to the remaining target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.sampling import deterministic_uniform
from tallyhouse.operators.joins import broadcast_if_small, join_null_safe
from tallyhouse.operators.ordering import running_totals
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources.

    `weights` is either a mapping from source name to weight (unlisted sources get 0) or a sequence cycled over the
    sources in code point order, nulls last. The total target size is `share` times the size of all documents. Each
    source is capped at `max_copies` times its own size, and any shortfall is redistributed to the others by weight.

    `size` and `preference` are SQL expressions over a document's columns. The size defaults to the word count. The
    probability of an extra copy is proportional to the preference, which defaults to log(1 + size) to slightly
    downweight short fragments. A null or negative value of either is treated as 0.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_copies: int = 3
    size: str | None = None
    preference: str | None = None
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's doc_id, source, size, source_size, source `target` and number of `copies` in the mix.

    A source's sampled size is within half a document of its target. Null is treated as its own source, and documents
    of size 0 are never sampled. The draw depends only on doc_id and the seed, so reruns are deterministic and
    duplicate rows get the same result.
    """
    measured = materialize(_measure_documents(docs, config))
    plan = _with_copies(measured, _compute_quotas(measured, config), config)
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row as many times as `plan_mix` specifies. Texts are joined to per-source quotas, not to the plan."""
    quotas = _compute_quotas(materialize(_measure_documents(docs, config)), config)
    with_copies = _with_copies(
        _measure_documents(docs, config, F.struct("*").alias("row")), quotas, config
    )
    return with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` size column to a DataFrame of source and source_size.

    Uses water-filling: sources reach their ceilings in order of ceiling / weight. For each source, assuming all earlier
    ones are capped gives a size per unit of weight for the rest. The largest of these uses the whole budget.
    """
    weighted = _with_weights(sources, config.weights).withColumn(
        "ceiling", F.col("source_size") * config.max_copies
    )
    order = [F.try_divide("ceiling", "weight").asc_nulls_last(), "source"]
    cumulative = running_totals(
        weighted, [], order, {"ceiling": "ceiling", "weight": "weight"}
    )
    remaining_budget = F.col(
        "ceiling_total"
    ) / config.max_copies * config.share - F.col("ceiling_before")
    level = F.when(
        F.col("weight") > 0,
        F.try_divide(remaining_budget, F.col("weight_total") - F.col("weight_before")),
    )
    materialized, metrics = materialize_with_metrics(cumulative, level=F.max(level))
    target = F.least("ceiling", F.col("weight") * (metrics["level"] or 0.0))
    return materialized.select(*sources.columns, target.alias("target"))


def _measure_documents(
    docs: DataFrame, config: MixConfig, *extra_cols: Column
) -> DataFrame:
    size = F.greatest(
        (
            F.expr(config.size)
            if config.size
            else F.regexp_count("text", F.lit(_WORD_PATTERN))
        ),
        F.lit(0),
    ).cast("long")
    preference = F.greatest(
        F.nanvl(F.expr(config.preference or "0").cast("double"), F.lit(0.0)), F.lit(0.0)
    )
    source = F.col("source").cast("string")
    measured = docs.select(
        "doc_id",
        source,
        size.alias("size"),
        preference.alias("preference"),
        *extra_cols
    )
    return (
        measured
        if config.preference
        else measured.withColumn("preference", F.log1p("size"))
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    numbered = running_totals(
        sources, [], [F.col("source").asc_nulls_last()], {"sources": F.lit(1)}
    )
    weight = F.lit([float(weight) for weight in weights])[
        F.col("sources_before") % len(weights)
    ]
    return materialize(numbered.select(*sources.columns, weight.alias("weight")))


def _compute_quotas(measured: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's sampling quota.

    A quota holds the `target` size, the number of full copies (`whole`), the inclusion probability per unit of
    preference (`chance`) and the inclusive cutoff rank (`last`).
    """
    mass = F.sum((F.col("size") * F.col("preference")).cast("decimal(38,12)")).cast(
        "double"
    )
    sources = materialize(
        measured.groupBy("source").agg(
            F.sum("size").alias("source_size"), mass.alias("mass")
        )
    )
    quotas = compute_source_targets(sources, config).selectExpr(
        "source",
        "source_size",
        "target",
        "int(nvl(try_divide(target, source_size), 0)) AS whole",
        "target - whole * source_size AS missing",
        "nvl(try_divide(missing, mass), 0) AS chance",
    )
    quotas = _broadcast_sources_if_small(quotas)
    eligible = join_null_safe(measured, quotas, ["source"]).filter(
        "size > 0 AND missing > 0"
    )
    ranks = eligible.groupBy(
        "source", "missing", _pareto_rank(config.seed).alias("rank")
    ).agg(F.sum("size").alias("size"))
    cumulative = running_totals(ranks, ["source"], ["rank"], {"size": "size"})
    cutoffs = (
        cumulative.filter("size_before + size / 2 < missing")
        .groupBy("source")
        .agg(F.max("rank").alias("last"))
    )
    return _broadcast_sources_if_small(
        join_null_safe(quotas, cutoffs, ["source"], "left")
    )


def _pareto_rank(seed: int) -> Column:
    """Build the sort key: draw odds / inclusion odds, with ties broken by the draw. Probability 1 ranks first."""
    draw = deterministic_uniform(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("size"))
    )
    inclusion_prob = F.least(F.col("chance") * F.col("preference"), F.lit(1.0))
    odds_ratio = F.coalesce(
        F.try_divide(draw * (1 - inclusion_prob), (1 - draw) * inclusion_prob),
        F.lit(float("inf")),
    )
    return F.struct(odds_ratio.alias("odds_ratio"), draw.alias("draw"))


def _with_copies(
    measured: DataFrame, quotas: DataFrame, config: MixConfig
) -> DataFrame:
    extra_copy = F.coalesce(
        _pareto_rank(config.seed) <= F.col("last"), F.lit(False)
    ).cast("int")
    copies = F.when(F.col("size") > 0, F.col("whole") + extra_copy).otherwise(0)
    return join_null_safe(measured, quotas, ["source"]).withColumn("copies", copies)


def _broadcast_sources_if_small(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df, 128 + F.coalesce(F.octet_length("source"), F.lit(0)))
