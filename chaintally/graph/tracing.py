"""Trace funds forward to reachable addresses, and wallets back to their original funders."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, struct, when

from chaintally.graph.edges import build_payment_edges
from chaintally.operators.legs import CREDIT, explode_sides, filter_payments
from chaintally.operators.membership import prefilter_by_keys
from chaintally.operators.sizing import is_broadcastable
from chaintally.operators.skew import (
    ReusedRows,
    SkewedRows,
    sample_for_slices,
    skew_join,
)
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import Scratch

_HOPS_PER_PASS = 4


def find_most_active_sender(transactions: DataFrame) -> str | None:
    """Return the address that sent the most payments (lowest on ties), or None if there are none."""
    sender_counts = build_payment_edges(transactions).groupBy("source").count()
    top_sender = sender_counts.orderBy(desc("count"), "source").first()
    return top_sender.source if top_sender else None


def _aggregate_best_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the minimum ``hops``, the earliest arrival and its hop count for each ``address``."""
    earliest = F.min(struct("first_reached", "earliest_by")).alias("earliest")
    best_arrivals = arrivals.groupBy("address").agg(
        F.min("hops").alias("hops"), earliest
    )
    return best_arrivals.select("address", "hops", "earliest.*")


def _get_earliest_arrivals(edges: DataFrame, hops: Column) -> DataFrame:
    """Return the earliest arrival per target. All edges must end paths of the same length."""
    return edges.groupBy(col("target").alias("address")).agg(
        F.min(hops).alias("hops"),
        F.min("block_timestamp").alias("first_reached"),
        F.min(hops).alias("earliest_by"),
    )


def _prune_edges(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Keep edges that reach an unvisited target or improve on its earliest known arrival."""
    visited_targets = visited.selectExpr("address AS target", "first_reached")
    joined = skew_join(edges, visited_targets, "target", "left")
    return joined.where("(block_timestamp >= first_reached) IS NOT TRUE").drop(
        "first_reached"
    )


def _expand_frontier(out_edges: SkewedRows, frontier: DataFrame) -> DataFrame:
    """Return the earliest arrivals after each of the next ``_HOPS_PER_PASS`` hops."""
    frontiers = []
    for _ in range(_HOPS_PER_PASS):
        next_edges = out_edges.join(frontier.withColumnRenamed("address", "source"))
        frontier = _get_earliest_arrivals(
            next_edges.where("block_timestamp > first_reached"), col("hops") + 1
        )
        frontiers.append(frontier)
    return reduce(DataFrame.unionByName, frontiers)


def _should_prune_edges(edges: DataFrame, visited: DataFrame) -> bool:
    """Estimate from a sample whether at least half of the edges can be pruned."""
    sample = sample_for_slices(edges)
    visited_targets = prefilter_by_keys(
        visited, sample.selectExpr("target AS address"), "address"
    )
    return 2 * _prune_edges(sample, visited_targets).count() <= sample.count()


def trace_funds(transactions: DataFrame, origin: str | None) -> DataFrame:
    """Find all addresses reachable from ``origin`` by payments with strictly increasing timestamps.

    ``hops`` is the length of the shortest such path and ``first_reached`` the earliest arrival,
    which may come from a longer path. The search is breadth-first, so a path is extended only if it
    arrived earlier than all shorter ones. The edges are prepared for joining once, and again only
    when half of them can be pruned.
    """
    edges = (
        build_payment_edges(transactions).where(col("target") != origin).drop("value")
    )
    with Scratch(transactions.sparkSession) as scratch, ExitStack() as exit_stack:
        edges = scratch.save(edges)
        out_edges = exit_stack.enter_context(ReusedRows(edges, ["source"]))
        visited = frontier = scratch.save(
            _get_earliest_arrivals(edges.where(col("source") == origin), lit(1))
        )
        hops = 1
        while not frontier.isEmpty():
            if not is_broadcastable(edges) and _should_prune_edges(edges, visited):
                exit_stack.close()
                edges = scratch.replace(edges, _prune_edges(edges, visited))
                out_edges = exit_stack.enter_context(ReusedRows(edges, ["source"]))
            visited = scratch.replace(
                visited,
                _aggregate_best_arrivals(
                    visited.unionByName(_expand_frontier(out_edges, frontier))
                ),
            )
            hops += _HOPS_PER_PASS
            frontier = visited.where(col("earliest_by") == hops).withColumn(
                "hops", lit(hops)
            )
        return scratch.keep(visited.drop("earliest_by"))


def fund_trace(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Trace where funds from ``source`` may have gone. Defaults to the most active sender."""
    transactions = Ledger(spark, data_dir).transactions
    return trace_funds(
        transactions,
        find_most_active_sender(transactions) if source is None else source,
    )


def _find_first_funders(transactions: DataFrame) -> DataFrame:
    """Find each address's ``funder``: the sender of its first payment, if that was incoming."""
    # Debits sort first on timestamp ties, so a credit counts only if it is strictly earlier.
    first_payment = F.min(struct("block_timestamp", "sign", "from_address"))
    funder = when(first_payment["sign"] == CREDIT, first_payment["from_address"])
    return (
        explode_sides(filter_payments(transactions))
        .groupBy("address")
        .agg(funder.alias("funder"))
    )


def _jump_pointers(chains: DataFrame) -> DataFrame:
    ancestors = chains.selectExpr(
        "address AS root", "root AS further", "depth AS steps", "open AS still_open"
    )
    advanced_chains = skew_join(chains.where("open"), ancestors, "root").selectExpr(
        "address",
        "funder",
        "further AS root",
        "depth + steps AS depth",
        "still_open AS open",
    )
    return chains.where("NOT open").unionByName(advanced_chains)


def find_funder_roots(transactions: DataFrame) -> DataFrame:
    """Find each address's ``funder``, the ``root`` of its funding chain and its ``depth`` in it.

    Pointer jumping doubles the distance covered per pass, so a depth of a million takes about 20.
    """
    initial_chains = _find_first_funders(transactions).selectExpr(
        "*",
        "coalesce(funder, address) AS root",
        "int(funder IS NOT NULL) AS depth",
        "funder IS NOT NULL AS open",
    )
    with Scratch(transactions.sparkSession) as scratch:
        chains, unresolved_count = scratch.save_measuring(
            initial_chains, count_if("open")
        )
        while unresolved_count:
            previous_chains = chains
            chains, unresolved_count = scratch.save_measuring(
                _jump_pointers(previous_chains), count_if("open")
            )
            scratch.discard(previous_chains)
        return scratch.keep(chains.drop("open"))


def first_funder_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wallets by origin, following each one's first funder back to the root of the chain."""
    return find_funder_roots(Ledger(spark, data_dir).transactions)
