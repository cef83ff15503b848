"""Exact frequent itemset mining over distinct (basket, item) rows.

Per-basket pairs are never shuffled. Each pair is counted under its less frequent item, the *anchor*: a basket
emits a list of more frequent items (*partners*) for each anchor, and the anchor's task counts them and filters
by minimum support. The most frequent items therefore need the least work. Larger itemsets are generated only
by extending frequent ones.

Wide baskets are never collected into a single row, and the widest are not expanded at all: a frequent pair
occurs in at least `min_count` baskets, so each anchor can skip `min_count - 1` of them without missing a
frequent partner. The skipped baskets are then probed only for the candidate partners found elsewhere.
"""

from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import sum_by_key
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import top_k_per_group
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

WIDE_BASKET = 500
BASKETS_PER_SHARD = 200_000
PAIRS_PER_TASK = 2_000_000

# Item ids store ceil(log2(support)) in the high bits, starting at this offset. Ids therefore sort by approximate
# support, and an anchor's workload can be estimated without a join.
_SUPPORT_BIT = 56
_ROUGH_SUPPORT = f"shiftleft(1L, int(shiftright(anchor_id, {_SUPPORT_BIT})))"
_PAIR = ["anchor_id", "partner_id"]


@dataclass(frozen=True)
class _EncodedBaskets:
    """Baskets encoded as the ids of their frequent `items`.

    `narrow` has one row of sorted `ids` per basket. `wide` has one row per basket and anchor_id, or is None if
    there are no wide baskets. `tasks` is the estimated parallelism for pair counting, which Spark cannot infer
    from the size of the unexploded arrays.
    """

    items: DataFrame
    narrow: DataFrame
    wide: DataFrame | None
    width_limit: int
    tasks: int

    def holding_partner(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose wide basket contains their partner_id."""
        wide_items = self.wide.selectExpr("basket", "anchor_id AS partner_id")
        return rows.join(wide_items, ["basket", "partner_id"], "left_semi")


def frequent_pairs(
    basket_items: DataFrame,
    min_count: int,
    wide_basket: int = WIDE_BASKET,
    baskets_per_shard: int = BASKETS_PER_SHARD,
) -> DataFrame:
    """Return the item pairs that occur in at least `min_count` baskets.

    The output columns are anchor, partner, baskets, anchor_baskets and partner_baskets. `basket_items` is read
    several times and should be materialized. The last two arguments only affect how the work is partitioned.
    """
    baskets = _encode(basket_items, min_count, wide_basket)
    pairs = _count_pairs(baskets, min_count, baskets_per_shard)
    for role in ("anchor", "partner"):
        item_lookup = baskets.items.selectExpr(
            f"id AS {role}_id", f"item AS {role}", f"support AS {role}_baskets"
        )
        pairs = pairs.join(item_lookup, f"{role}_id")
    return pairs.select(
        "anchor", "partner", "baskets", "anchor_baskets", "partner_baskets"
    )


def frequent_itemsets(
    basket_items: DataFrame,
    min_count: int,
    max_size: int,
    wide_basket: int = WIDE_BASKET,
) -> DataFrame:
    """Return the itemsets of 2 to `max_size` items that occur in at least `min_count` baskets.

    Each row has the sorted `items` and their support count, `baskets`. Internally, an itemset consists of a prefix,
    an anchor and a partner. Each iteration appends the anchor to the prefix and prunes baskets to the partners
    that were frequent with it.
    """
    baskets = _encode(basket_items, min_count, wide_basket)
    baskets = replace(baskets, narrow=materialize(baskets.narrow))
    itemsets = materialize(_count_pairs(baskets, min_count, BASKETS_PER_SHARD))
    results = [_decode(itemsets, _PAIR, baskets.items)]
    prefix, narrow = [], baskets.narrow
    wide_matches = (
        None
        if baskets.wide is None
        else baskets.holding_partner(baskets.wide.join(itemsets, "anchor_id"))
    )

    for level in range(1, max_size - 1):
        prefix = [*prefix, f"id_{level}"]
        renames = {"anchor_id": prefix[-1]}
        extensions = itemsets.withColumnsRenamed(renames).drop("baskets")
        candidates = extensions.groupBy(prefix).agg(
            F.collect_list("partner_id").alias("options")
        )
        lists = lookup(
            _build_partner_lists(narrow)
            .withColumnsRenamed(renames)
            .filter("size(partners) > 1"),
            candidates,
            prefix,
        )
        narrow = lists.select(
            *prefix, F.sort_array(F.array_intersect("partners", "options")).alias("ids")
        )
        occurrences = _build_partner_lists(narrow).select(
            *prefix, "anchor_id", F.explode("partners").alias("partner_id")
        )
        if wide_matches is not None:
            pruned = wide_matches.withColumnsRenamed(renames).join(
                extensions, [*prefix, "partner_id"], "left_semi"
            )
            wide_candidates = pruned.selectExpr(
                "basket", *prefix, "partner_id AS anchor_id"
            ).join(extensions, prefix)
            wide_matches = materialize(
                baskets.holding_partner(
                    wide_candidates.filter("partner_id > anchor_id")
                )
            )
            occurrences = occurrences.unionByName(
                wide_matches.select(occurrences.columns)
            )
        counts = occurrences.groupBy(occurrences.columns).agg(
            F.count("*").alias("baskets")
        )
        itemsets = materialize(counts.filter(f"baskets >= {min_count}"))
        results.append(_decode(itemsets, occurrences.columns, baskets.items))
    return reduce(DataFrame.union, results)


def _encode(
    basket_items: DataFrame, min_count: int, width_limit: int
) -> _EncodedBaskets:
    supports = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("support"))
        .filter(f"support >= {min_count}")
    )
    item_id = (
        F.shiftleft(F.ceil(F.log2("support")), _SUPPORT_BIT)
        + F.monotonically_increasing_id()
    )
    items = materialize(supports.withColumn("id", item_id))
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    pair_count = F.expr(f"sum(size * least(size - 1, {width_limit})) / 2")
    sizes, metrics = materialize_with_metrics(
        sizes, wide=F.count_if(F.col("size") > width_limit), pairs=pair_count
    )
    num_tasks = max(
        ceil((metrics["pairs"] or 0) / PAIRS_PER_TASK),
        sizes.sparkSession.sparkContext.defaultParallelism,
    )

    encoded = basket_items.join(items, "item").selectExpr("basket", "id AS anchor_id")
    wide = None
    if metrics["wide"]:
        oversized = materialize(sizes.filter(f"size > {width_limit}"))
        encoded, wide = encoded.join(oversized, "basket", "left_anti"), materialize(
            encoded.join(oversized, "basket")
        )
    narrow = encoded.groupBy("basket").agg(
        F.sort_array(F.collect_list("anchor_id")).alias("ids")
    )
    return _EncodedBaskets(items, narrow, wide, width_limit, num_tasks)


def _decode(itemsets: DataFrame, id_columns: list[str], items: DataFrame) -> DataFrame:
    for name in id_columns:
        itemsets = itemsets.join(
            items.selectExpr(f"id AS {name}", f"item AS {name}_item"), name
        )
    return itemsets.select(
        F.sort_array(F.array([f"{name}_item" for name in id_columns])).alias("items"),
        "baskets",
    )


def _build_partner_lists(narrow: DataFrame) -> DataFrame:
    """Explode `ids` into one row per anchor_id, with the ids that sort after it as `partners`."""
    exploded = narrow.selectExpr("*", "posexplode(ids) AS (at, anchor_id)").filter(
        "at + 1 < size(ids)"
    )
    return exploded.selectExpr(
        "* EXCEPT (ids, at)", "slice(ids, at + 2, size(ids)) AS partners"
    )


def _count_pairs(
    baskets: _EncodedBaskets, min_count: int, baskets_per_shard: int
) -> DataFrame:
    lists = _build_partner_lists(baskets.narrow)
    if baskets.wide is None:
        return _count_partners(
            lists.withColumn("needed", F.lit(min_count)),
            baskets_per_shard,
            baskets.tasks,
        )

    # Probing is cheaper than expanding only when the basket is large relative to the anchor's candidate set.
    skippable = baskets.wide.filter(f"size > {_ROUGH_SUPPORT}")
    skipped = materialize(
        top_k_per_group(skippable, ["anchor_id"], [F.desc("size")], min_count - 1)
    )
    lists = lists.unionByName(
        _build_segmented_partner_lists(
            baskets, baskets.wide.join(skipped, ["anchor_id", "basket"], "left_anti")
        )
    )
    lists = lookup(lists, skipped.groupBy("anchor_id").count(), ["anchor_id"], "left")
    lists = lists.withColumn("needed", min_count - F.zeroifnull("count"))
    candidates = materialize(_count_partners(lists, baskets_per_shard, baskets.tasks))
    skipped_matches = baskets.holding_partner(
        candidates.join(skipped, "anchor_id")
    ).selectExpr(*_PAIR, "1L AS baskets")
    return sum_by_key(candidates.unionByName(skipped_matches), _PAIR).filter(
        f"baskets >= {min_count}"
    )


def _build_segmented_partner_lists(
    baskets: _EncodedBaskets, anchors: DataFrame
) -> DataFrame:
    """Build partner lists for anchors in wide baskets, one per segment of roughly `width_limit` items."""
    segment_count = f"int(ceil(size / {baskets.width_limit}))"
    segments = baskets.wide.groupBy(
        "basket", F.expr(f"pmod(hash(anchor_id), {segment_count}) AS segment")
    )
    replicated = anchors.selectExpr(
        "basket", "anchor_id", f"explode(sequence(0, {segment_count} - 1)) AS segment"
    )
    return lookup(
        replicated,
        segments.agg(F.collect_list("anchor_id").alias("ids")),
        ["basket", "segment"],
    ).selectExpr("basket", "anchor_id", "filter(ids, id -> id > anchor_id) AS partners")


def _count_partners(
    lists: DataFrame, baskets_per_shard: int, num_tasks: int
) -> DataFrame:
    """Repartition by anchor and shard, count partners, and keep pairs that occur at least `needed` times."""
    num_shards = F.expr(f"ceil({_ROUGH_SUPPORT} / {baskets_per_shard})")
    shard_counts = (
        lists.select(
            "anchor_id",
            F.pmod(F.hash("basket"), num_shards).alias("shard"),
            "needed",
            "partners",
        )
        .repartition(num_tasks, "anchor_id", "shard")
        .withColumn("partner_id", F.explode("partners"))
        .groupBy(*_PAIR, "shard", "needed")
        .agg(F.count("*").alias("baskets"))
    )
    candidates = shard_counts.filter(
        (num_shards > 1) | F.expr("baskets >= needed")
    ).drop("shard")
    return (
        sum_by_key(candidates, [*_PAIR, "needed"])
        .filter("baskets >= needed")
        .drop("needed")
    )
