"""Connected components and community detection using graph contraction.

Each iteration assigns every node to a group, then contracts each group into a single node. Hubs
absorb their single-use wallets immediately, so the first iteration dominates the cost.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from chaintally.graph.edges import (
    ENDPOINT_COLUMNS,
    to_bidirectional,
    build_undirected_edges,
    to_undirected,
    with_node_columns,
)
from chaintally.operators.skew import skew_join
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import Scratch


def _contract_edges(links: DataFrame, groups: DataFrame) -> DataFrame:
    endpoints = (
        col(f"{endpoint}_label").alias(endpoint) for endpoint in ENDPOINT_COLUMNS
    )
    return to_undirected(with_node_columns(links, groups).select(*endpoints, "weight"))


def _aggregate_by_node(links: DataFrame, agg_expr: Column) -> DataFrame:
    return to_bidirectional(links).groupBy(col("source").alias("address")).agg(agg_expr)


def _resolve_final_groups(
    label_history: list[DataFrame], name: str, scratch: Scratch
) -> DataFrame:
    """Resolve each address's label across iterations, using the minimum address as the group id."""
    labels = label_history[-1]
    for previous_labels in reversed(label_history[:-1]):
        label_mapping = labels.selectExpr("address AS label", "label AS later")
        joined = skew_join(previous_labels, label_mapping, "label", "left")
        merged = scratch.save(
            joined.selectExpr("address", "coalesce(later, label) AS label")
        )
        scratch.discard(previous_labels, labels)
        labels = merged
    groups = labels.groupBy("label").agg(
        F.min("address").alias(name), count("*").alias(f"{name}_size")
    )
    return scratch.keep(skew_join(labels, groups, "label").drop("label"))


def _label_by_max_degree(links: DataFrame, seed: int) -> DataFrame:
    """Label each node with the highest-degree node among itself and its neighbours.

    Ties are broken by a hash reseeded on each iteration, which halves the length of a chain each time.
    """

    def rank_key(endpoint: str) -> Column:
        degree = col(f"{endpoint}_degree")
        tiebreaker = xxhash64(lit(seed), endpoint)
        return struct(
            degree.alias("degree"),
            tiebreaker.alias("draw"),
            col(endpoint).alias("label"),
        )

    with_degrees = with_node_columns(
        links, _aggregate_by_node(links, count("*").alias("degree"))
    )
    best = F.max(greatest(*map(rank_key, ENDPOINT_COLUMNS)))
    return _aggregate_by_node(with_degrees, best["label"].alias("label"))


def find_components(transactions: DataFrame) -> DataFrame:
    """Assign each address to a connected ``component``, ignoring payment direction and time."""
    with Scratch(transactions.sparkSession) as scratch:
        edges = scratch.save(build_undirected_edges(transactions))
        label_history: list[DataFrame] = []
        while True:
            label_history.append(
                scratch.save(_label_by_max_degree(edges, len(label_history)))
            )
            edges = scratch.replace(
                edges,
                _contract_edges(edges, label_history[-1]).where("source != target"),
            )
            if edges.isEmpty():
                return _resolve_final_groups(label_history, "component", scratch)


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the native payment graph."""
    return find_components(Ledger(spark, data_dir).transactions)


def _find_best_merges(
    links: DataFrame, total_weight: int, resolution: float
) -> DataFrame:
    """Set each node's ``choice`` to the neighbour with the highest modularity gain.

    The choice is null unless the gain is positive and the neighbour is larger by (volume, address).
    """
    volumes = _aggregate_by_node(links, F.sum("weight").cast("double").alias("volume"))
    expected_weight = (
        col("source_volume") * col("target_volume") * resolution / (2 * total_weight)
    )
    gain = when(col("source") == col("target"), 0.0).otherwise(
        col("weight") - expected_weight
    )
    target_is_larger = expr("(source_volume, source) < (target_volume, target)")
    best = F.max(struct(gain.alias("gain"), target_is_larger.alias("upward"), "target"))
    merge_target = when((best["gain"] > 0) & best["upward"], best["target"])
    return _aggregate_by_node(
        with_node_columns(links, volumes), merge_target.alias("choice")
    )


def _filter_accepted_merges(proposed_merges: DataFrame) -> DataFrame:
    """Accept a merge only if its target proposes none. Other nodes keep their label and retry later."""
    stable_nodes = proposed_merges.where("choice IS NULL").selectExpr(
        "address AS choice", "address AS host"
    )
    joined = skew_join(proposed_merges, stable_nodes, "choice", "left")
    return joined.selectExpr("address", "coalesce(host, address) AS label")


def detect_communities(transactions: DataFrame, resolution: float) -> DataFrame:
    """Assign each address to a ``community`` by merging neighbours while modularity increases.

    Modularity counts only payments in excess of those expected from two groups' volumes. An
    exchange is expected to pay everyone, so it absorbs its one-time customers but not groups that
    mostly pay each other. A higher ``resolution`` gives smaller communities. Each iteration reduces
    the number of groups, until no labels change.
    """
    with Scratch(transactions.sparkSession) as scratch:
        edges, total_weight = scratch.save_measuring(
            build_undirected_edges(transactions), F.sum("weight")
        )
        label_history: list[DataFrame] = []
        while True:
            proposed_merges = scratch.save(
                _find_best_merges(edges, total_weight or 1, resolution)
            )
            merge_count_expr = count_if(col("label") != col("address"))
            labels, merge_count = scratch.save_measuring(
                _filter_accepted_merges(proposed_merges), merge_count_expr
            )
            label_history.append(labels)
            scratch.discard(proposed_merges)
            if not merge_count:
                return _resolve_final_groups(label_history, "community", scratch)
            edges = scratch.replace(edges, _contract_edges(edges, labels))


def address_communities(
    spark: SparkSession, data_dir: str, *, resolution: float = 1.0
) -> DataFrame:
    """Divide the payment graph into communities of addresses that mostly pay each other."""
    return detect_communities(Ledger(spark, data_dir).transactions, resolution)
