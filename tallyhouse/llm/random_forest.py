"""Random forest classifier (Breiman, 2001), trained with aggregations and evaluated as a column expression."""

import json
from dataclasses import dataclass
from itertools import groupby
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.llm.sampling import deterministic_uniform

FEATURE_LEVELS = 32
# CDF of Poisson(1), which models how many times a row appears in a bootstrap sample.
_POISSON_CDF = (0.3679, 0.7358, 0.9197, 0.9810, 0.9963)


@dataclass(frozen=True)
class RandomForest:
    """A forest of complete binary trees stored in flat lists, with 2 ** (depth + 1) slots per tree.

    Node 1 is the root. A row moves from node n to 2n + 1 if its feature exceeds the threshold, and to 2n otherwise.
    Unsplit nodes send all rows left. `chances` holds the positive-class probability of each node at maximum depth.
    """

    trees: int
    depth: int
    features: list[int]
    thresholds: list[int]
    chances: list[float]

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array, averaged over all trees."""
        leaf_probs = _array_literal(self.chances, "double")

        def add_tree_probability(acc: Column, tree: Column) -> Column:
            return (
                acc
                + leaf_probs[self.place(tree, self.node(tree, features, self.depth))]
            )

        return (
            F.aggregate(
                F.sequence(F.lit(0), F.lit(self.trees - 1)),
                F.lit(0.0),
                add_tree_probability,
            )
            / self.trees
        )

    def node(self, tree: Column, features: Column, steps: int) -> Column:
        """Return the node a row reaches after descending `steps` levels of a tree."""
        split_features = _array_literal(self.features, "int")
        thresholds = _array_literal(self.thresholds, "int")

        def descend(node: Column, _: Column) -> Column:
            node_index = self.place(tree, node)
            return 2 * node + (
                features[split_features[node_index]] > thresholds[node_index]
            ).cast("int")

        return F.aggregate(F.array_repeat(F.lit(0), steps), F.lit(1), descend)

    def place(self, tree: Column | int, node: Column | int) -> Column | int:
        return tree * (2 << self.depth) + node


def train_random_forest(
    training_df: DataFrame, width: int, trees: int, depth: int
) -> RandomForest:
    """Train a random forest on rows with a sampling seed `key`, a boolean `label` and a `features` array.

    Each array must hold `width` values below `FEATURE_LEVELS`. All trees are trained together, one level per pass.
    Each tree weights rows by its own bootstrap sample, and each node considers sqrt(`width`) features. A pass collects
    a histogram whose size depends only on the forest. A tree with an empty bootstrap sample predicts 0.5.
    """
    num_slots = trees * (2 << depth)
    forest = RandomForest(
        trees, depth, [0] * num_slots, [FEATURE_LEVELS] * num_slots, [0.5] * num_slots
    )
    sample_weight = sum(
        (deterministic_uniform("key", "tree") > bound).cast("int")
        for bound in _POISSON_CDF
    )
    bagged_df = training_df.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    )
    bagged_df = bagged_df.withColumn("draws", sample_weight).filter("draws > 0")
    shuffled_features = f"sort_array(transform(sequence(0, {width - 1}), at -> struct(xxhash64(tree, node, at), at AS at))).at"
    for level in range(depth):
        with_node_df = bagged_df.withColumn(
            "node", forest.node(F.col("tree"), F.col("features"), level)
        )
        sampled_features_df = with_node_df.selectExpr(
            "*",
            f"explode(slice({shuffled_features}, 1, {ceil(sqrt(width))})) AS feature",
        )
        histogram_df = sampled_features_df.groupBy(
            "tree", "node", "feature", F.expr("features[feature] AS value")
        ).agg(
            F.sum("draws").alias("rows"),
            F.expr("sum(if(label, draws, 0)) AS positives"),
        )
        for (tree, node), bins in groupby(
            sorted(histogram_df.collect()), lambda row: row[:2]
        ):
            _split_node(
                forest,
                tree,
                node,
                depth - level,
                [list(group) for _, group in groupby(bins, lambda row: row.feature)],
            )
    return forest


def _split_node(
    forest: RandomForest,
    tree: int,
    node: int,
    remaining_depth: int,
    histograms: list[list[Row]],
) -> None:
    """Set a node's split to minimize Gini impurity, and store its children's probabilities as if they were leaves."""
    total_count, positives = (
        sum(bin_row[name] for bin_row in histograms[0])
        for name in ("rows", "positives")
    )
    leftmost_leaf = forest.place(tree, node << remaining_depth)
    forest.chances[leftmost_leaf], min_impurity = positives / total_count, _impurity(
        total_count, positives
    )
    for bins in histograms:
        left_count = left_positives = 0
        for current_bin, next_bin in zip(bins, bins[1:], strict=False):
            left_count = left_count + current_bin.rows
            left_positives = left_positives + current_bin.positives
            impurity = _impurity(left_count, left_positives) + _impurity(
                total_count - left_count, positives - left_positives
            )
            if impurity < min_impurity:
                min_impurity = impurity
                node_index = forest.place(tree, node)
                forest.features[node_index], forest.thresholds[node_index] = (
                    current_bin.feature,
                    (current_bin.value + next_bin.value) // 2,
                )
                forest.chances[leftmost_leaf] = left_positives / left_count
                forest.chances[leftmost_leaf + (1 << remaining_depth - 1)] = (
                    positives - left_positives
                ) / (total_count - left_count)


def _impurity(total_count: int, positives: int) -> float:
    return positives * (total_count - positives) / total_count


def _array_literal(values: list, element_type: str) -> Column:
    """Build a large array literal, passing all values to Spark in a single call."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
