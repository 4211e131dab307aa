"""K-core and directed triangle detection on the payment graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, least

from chaintally.graph.edges import (
    ENDPOINT_COLUMNS,
    to_bidirectional,
    build_undirected_edges,
    build_payment_edges,
    with_node_columns,
)
from chaintally.operators.membership import KeyBloomFilter
from chaintally.operators.sizing import choose_partition_count
from chaintally.operators.skew import ReusedRows, SkewedRows
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import Scratch


def find_k_core(transactions: DataFrame, min_neighbours: int) -> DataFrame:
    """Find the k-core: the largest subgraph where every address has degree >= ``min_neighbours``.

    Nodes below the threshold are pruned until none remain. Edges are partitioned once and nodes
    stay bucketed, so each iteration shuffles only the neighbours of pruned nodes.
    """
    is_low_degree = col("core_neighbours") < min_neighbours
    with Scratch(transactions.sparkSession) as scratch:
        edges = scratch.save(
            to_bidirectional(
                build_undirected_edges(transactions).select(*ENDPOINT_COLUMNS)
            )
        )
        num_buckets = choose_partition_count(edges)

        def count_in_edges(edge_df: DataFrame, count_col: str) -> DataFrame:
            counts = edge_df.groupBy(col("target").alias("source")).agg(
                count("*").alias(count_col)
            )
            return counts.repartition(num_buckets, "source")

        nodes = scratch.save_bucketed(
            count_in_edges(edges, "core_neighbours"), ["source"], num_buckets
        )
        with ReusedRows(edges, ["source"]) as out_edges:
            while nodes.where(is_low_degree).count():
                degree_decrements = count_in_edges(
                    out_edges.join(nodes.where(is_low_degree), "semi"), "lost"
                )
                remaining = nodes.where(~is_low_degree).join(
                    degree_decrements.hint("merge"), "source", "left"
                )
                remaining = remaining.selectExpr(
                    "source", "core_neighbours - zeroifnull(lost) AS core_neighbours"
                )
                nodes, previous_nodes = (
                    scratch.save_bucketed(remaining, ["source"], num_buckets),
                    nodes,
                )
                scratch.discard(previous_nodes)
        return scratch.keep(nodes.withColumnRenamed("source", "address"))


def address_dense_core(
    spark: SparkSession, data_dir: str, *, min_neighbours: int = 3
) -> DataFrame:
    """Find the k-core of the payment graph by iteratively pruning low-degree addresses."""
    return find_k_core(Ledger(spark, data_dir).transactions, min_neighbours)


def _find_directed_triangles(transactions: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each 3-cycle as a pivot (``corner``), its payee (``source``) and its payer (``target``).

    The pivot is the cycle's lowest-degree node and considers only higher-degree neighbours. With m
    edges, a node has at most about sqrt(2m) of those and an exchange has almost none, so an
    exchange's customers are never paired with each other.
    """
    by_pair = build_payment_edges(transactions).groupBy(*ENDPOINT_COLUMNS)
    flows = scratch.save(by_pair.agg(F.sum("value").alias("flow")))
    candidate_nodes = (
        flows.selectExpr("stack(2, source, true, target, false) AS (address, sends)")
        .groupBy("address")
        .agg(
            count("*").alias("degree"),
            (F.max("sends") & ~F.min("sends")).alias("both_ways"),
        )
        .where("both_ways")
        .drop("both_ways")
    )
    is_ascending = "source_degree < target_degree OR source_degree = target_degree AND source < target"
    edges = scratch.save(
        with_node_columns(flows, candidate_nodes).selectExpr(
            *ENDPOINT_COLUMNS, "flow", f"{is_ascending} AS upward"
        )
    )
    ascending_edges = edges.where("upward")
    descending_edges = edges.where("NOT upward")
    out_edges = ascending_edges.selectExpr(
        "source AS corner", "target AS source", "flow AS paid"
    )
    in_edges = descending_edges.selectExpr(
        "target AS corner", "source AS target", "flow AS got"
    )
    # Generate each pivot's neighbour pairs once, and Bloom-filter to those likely to have a closing edge.
    candidate_triangles = scratch.save(
        KeyBloomFilter(edges, *ENDPOINT_COLUMNS).keep(
            out_edges.join(in_edges, "corner"), *ENDPOINT_COLUMNS
        )
    )
    return SkewedRows(candidate_triangles, ENDPOINT_COLUMNS).join(edges.drop("upward"))


def find_three_cycles(transactions: DataFrame) -> DataFrame:
    """Return every payment cycle through three addresses, with the minimum of its three flows."""
    node_cols = ["corner", "source", "target"]
    min_rotation = least(
        *(array(*node_cols[start:], *node_cols[:start]) for start in range(3))
    )
    addresses = [
        min_rotation[index].alias(f"address_{letter}")
        for index, letter in enumerate("abc")
    ]
    min_flow = least("paid", "flow", "got").alias("circulated")
    with Scratch(transactions.sparkSession) as scratch:
        return scratch.keep(
            _find_directed_triangles(transactions, scratch).select(*addresses, min_flow)
        )


def payment_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circular payments among three addresses, a sign of wash trading."""
    return find_three_cycles(Ledger(spark, data_dir).transactions)
