"""PageRank of addresses.

In each iteration, teleportation and dangling nodes (addresses with no outgoing payments) distribute
some score uniformly. Scores are linear in that amount, so they are a weighted sum of *walk scores*:
the score at each address after k propagation steps from an initial score of 1 everywhere. A step is
one join and one aggregation and needs no global total from the previous step, so several steps run
as one Spark query. The weights are a few scalars, computed at the end.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from chaintally.graph.edges import (
    ENDPOINT_COLUMNS,
    build_payment_edges,
    with_node_columns,
)
from chaintally.operators.skew import ReusedRows, SkewedRows
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import Scratch

_CHECKPOINT_INTERVAL = 5


def _index_nodes(pairs: DataFrame) -> DataFrame:
    """Return each ``address`` with its ``out_degree`` and a ``node`` ID that is cheap to shuffle."""
    endpoints = pairs.selectExpr("stack(2, source, 1, target, 0) AS (address, sends)")
    nodes = endpoints.groupBy("address").agg(F.sum("sends").alias("out_degree"))
    return nodes.withColumn("node", monotonically_increasing_id())


def _build_weighted_edges(
    pairs: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Weight each edge by the ``share`` of its source's score that it propagates."""
    return with_node_columns(pairs, nodes).select(
        col("source_node").alias("source"),
        col("target_node").alias("target"),
        (damping / col("source_out_degree")).alias("share"),
        (col("target_out_degree") > 0).alias("to_sender"),
    )


def _propagate_scores(
    edges: SkewedRows, scores: DataFrame, *extra_aggs: Column
) -> DataFrame:
    by_target = edges.join(scores).groupBy(col("target").alias("source"))
    return by_target.agg(F.sum(col("share") * col("score")).alias("score"), *extra_aggs)


def _compute_walk_scores(
    edges: DataFrame, nodes: DataFrame, count: int, scratch: Scratch
) -> DataFrame:
    """Compute each sender's ``score`` for every number of ``steps`` below ``count``.

    Between checkpoints, a sender's earlier scores are carried on a self-loop with a null share.
    Each step's result is therefore referenced only once and isn't recomputed for the output.
    """
    self_loops = nodes.where("out_degree > 0").selectExpr(
        "node AS source", "node AS target"
    )
    edges_to_senders = edges.where("to_sender").drop("to_sender")
    transitions = edges_to_senders.unionByName(self_loops, allowMissingColumns=True)
    scores = self_loops.selectExpr("source", "1D AS score")
    step_dfs, pending_cols = [scores.selectExpr("source", "0 AS steps", "score")], []
    with ReusedRows(transitions, ["source"]) as out_edges:
        for step in range(1, count):
            carried_scores = (
                F.max(when(isnull("share"), col(name))).alias(name)
                for name in pending_cols
            )
            scores = _propagate_scores(out_edges, scores, *carried_scores).withColumn(
                str(step), col("score")
            )
            pending_cols.append(str(step))
            if step % _CHECKPOINT_INTERVAL == 0 or step == count - 1:
                checkpoint = scratch.save(scores)
                by_step = checkpoint.unpivot("source", pending_cols, "steps", "score")
                step_dfs.append(by_step.withColumn("steps", col("steps").cast("int")))
                scores, pending_cols = checkpoint.select("source", "score"), []
    return reduce(DataFrame.union, step_dfs).where("score IS NOT NULL")


def _compute_teleport_shares(
    held: dict[int, float], node_count: int, iterations: int, damping: float
) -> list[float]:
    """Return the uniform score each address gets per iteration, from the last back to the start.

    This is the score not propagated along edges. ``held`` maps each walk length to the total walk
    score of all senders.
    """
    shares = [1 / node_count]
    for _ in range(iterations):
        sender_total = sum(
            share * held.get(steps, 0) for steps, share in enumerate(shares)
        )
        shares.insert(0, (1 - damping * sender_total) / node_count)
    return shares


def compute_page_rank(
    transactions: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each address's PageRank ``score`` on the unweighted payment graph. Scores sum to one.

    Dangling nodes and their incoming edges are needed only in the last iteration.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, got {iterations}")
    with Scratch(transactions.sparkSession) as scratch:
        pairs = scratch.save(
            build_payment_edges(transactions).select(*ENDPOINT_COLUMNS).distinct()
        )
        nodes, node_count = scratch.save_measuring(_index_nodes(pairs), F.count("*"))
        edges = scratch.replace(pairs, _build_weighted_edges(pairs, nodes, damping))
        walk_scores = _compute_walk_scores(edges, nodes, iterations, scratch)
        totals_by_step = dict(walk_scores.groupBy("steps").sum("score").collect())
        last_share, *earlier_shares = _compute_teleport_shares(
            totals_by_step, max(node_count, 1), iterations, damping
        )

        weighted_score = col("score") * lit(earlier_shares)[col("steps")]
        sender_scores = walk_scores.groupBy("source").agg(
            F.sum(weighted_score).alias("score")
        )
        final_scores = _propagate_scores(
            SkewedRows(edges, ["source"]), sender_scores
        ).toDF("node", "score")
        score = (zeroifnull("score") + last_share).alias("score")
        return scratch.keep(
            nodes.join(final_scores, "node", "left").select("address", score)
        )


def address_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score the importance of addresses by running PageRank on the payment graph."""
    return compute_page_rank(Ledger(spark, data_dir).transactions, iterations, damping)
