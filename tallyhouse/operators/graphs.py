"""Connected components and PageRank as iterative joins over an undirected edge list with columns a and b."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import JobError
from tallyhouse.sources.scratch import materialize, materialize_with_metrics, release

LINKS_PER_SHARD = 100_000
_STEPS_PER_PLAN = 6
_MAX_PLANS = 100


def _symmetrise_edges(edges: DataFrame, *passthrough_cols: str) -> DataFrame:
    return edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", *passthrough_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by the component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until each component is a star.
    The iteration count is logarithmic in the length of the longest path, and the edge count never grows.
    """
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    for star_filter in cycle(["neighbour > node", "neighbour < node"]):
        links = _symmetrise_edges(edges)
        neighbourhoods = links.groupBy("node").agg(
            F.expr("least(node, min(neighbour)) AS component"),
            F.expr("count(*) > 1 AND min(neighbour) < node AS unsettled"),
        )
        nodes, metrics = materialize_with_metrics(
            neighbourhoods, unsettled=F.bool_or("unsettled")
        )
        if not metrics["unsettled"]:
            break
        # Rewiring the edge to the smallest neighbour would create a self-loop, so use it to keep the node connected.
        rewire_exprs = (
            "if(neighbour = component, node, neighbour) AS a",
            "component AS b",
        )
        previous_edges = edges
        edges = materialize(
            links.filter(star_filter)
            .join(nodes, "node")
            .selectExpr(*rewire_exprs)
            .distinct()
        )
        release(previous_edges, nodes)
    release(edges)
    return nodes.select("node", "component")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Return each `node` in the edge list with its degree (`neighbours`) and PageRank `score`. Edges need a `weight`.

    Stops when no score's relative change per iteration exceeds `tolerance`. An undirected graph has real
    eigenvalues, so Chebyshev acceleration applies and saves about two thirds of the iterations.
    """
    edges = materialize(edges.select("a", "b", "weight"))
    directed_edges = _symmetrise_edges(edges, "weight")
    degrees = directed_edges.groupBy("node").agg(
        F.count("*").alias("neighbours"),
        F.sum("weight").alias("strength"),
        F.ceil(F.count("*") / links_per_shard).cast("int").alias("shards"),
    )
    indexed_nodes = degrees.withColumn("id", F.monotonically_increasing_id())
    nodes, graph_metrics = materialize_with_metrics(
        indexed_nodes, size=F.count("*"), strength=F.sum("strength")
    )
    if not graph_metrics["size"]:
        return nodes.select("node", "neighbours", F.lit(0.0).alias("score"))

    links = materialize(_build_adjacency_shards(directed_edges, nodes))
    initial_score = f"strength / {graph_metrics['strength']}D"
    scores = nodes.selectExpr(
        "id",
        "shards",
        f"{initial_score} AS score",
        f"{initial_score} AS previous",
        "1D AS boost",
    )
    previous_df = edges
    for _ in range(_MAX_PLANS):
        for _ in range(_STEPS_PER_PLAN):
            scores = _rank_step(
                scores, links, damping, (1 - damping) / graph_metrics["size"]
            )
        scores, metrics = materialize_with_metrics(scores, change=F.max("change"))
        release(previous_df)
        previous_df = scores
        if metrics["change"] <= tolerance:
            release(links)
            return nodes.join(scores, "id").select("node", "neighbours", "score")
    raise JobError(
        f"PageRank did not converge: scores still move by a share of {metrics['change']}"
    )


def _build_adjacency_shards(directed_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build adjacency lists with normalised weights, sharded to avoid join skew on high-degree nodes.

    Each shard is one row with arrays of target ids (`targets`) and weights (`shares`), so an iteration sorts and
    joins one row per shard rather than per edge. An extra zero-weight self-loop carries each node's state through
    the iteration, which saves a join.
    """
    targets = nodes.selectExpr("node AS neighbour", "id AS target")
    out_edges = (
        directed_edges.join(targets, "neighbour")
        .join(nodes, "node")
        .selectExpr(
            "id",
            "pmod(hash(target), shards) AS shard",
            "target",
            "weight / strength AS share",
        )
    )
    links = out_edges.union(nodes.selectExpr("id", "0", "id", "0D")).repartition(
        "id", "shard"
    )
    adjacency_lists = links.groupBy("id", "shard").agg(
        F.collect_list(F.struct("target", "share")).alias("links")
    )
    return adjacency_lists.selectExpr(
        "id", "shard", "links.target AS targets", "links.share AS shares"
    )


def _rank_step(
    scores: DataFrame, links: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Run one PageRank iteration and extrapolate the result by the Chebyshev factor `boost`.

    The factor is a column rather than a literal, so that every iteration reuses the same generated code.
    """
    scored_shards = scores.selectExpr(
        "*", "explode(sequence(0, shards - 1)) AS shard"
    ).join(links, ["id", "shard"])
    contributions = scored_shards.selectExpr(
        "*", "posexplode(targets) AS (at, target)"
    ).selectExpr("*", "shares[at] AS share", "target = id AS own")
    aggregated = contributions.groupBy("target").agg(
        F.expr(f"{teleport}D + {damping}D * sum(score * share) AS plain"),
        *[
            F.expr(f"max(if(own, {name}, NULL)) AS {name}")
            for name in ("shards", "score", "previous", "boost")
        ],
    )
    return aggregated.selectExpr(
        "target AS id",
        "shards",
        "previous + boost * (plain - previous) AS score",
        "score AS previous",
        f"1 / (1 - {damping**2 / 4}D * if(boost = 1, 2, boost)) AS boost",
        f"abs(plain - score) / greatest(plain, {teleport}D) AS change",
    )
