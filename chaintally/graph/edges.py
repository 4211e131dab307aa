"""Edge lists for the payment graph, with ``source`` and ``target`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, least, lit, struct

from chaintally.operators.legs import filter_payments
from chaintally.operators.skew import SkewedRows

ENDPOINT_COLUMNS = ("source", "target")


def build_payment_edges(transactions: DataFrame) -> DataFrame:
    """Build one directed edge per payment, with its ``value`` and ``block_timestamp``."""
    return filter_payments(transactions).selectExpr(
        "from_address AS source", "to_address AS target", "value", "block_timestamp"
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Merge edges into one per endpoint pair, with ``source <= target`` and summed ``weight``."""
    endpoints = least(*ENDPOINT_COLUMNS).alias("source"), greatest(
        *ENDPOINT_COLUMNS
    ).alias("target")
    return edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))


def build_undirected_edges(transactions: DataFrame) -> DataFrame:
    """Build one edge per transacting address pair, weighted by payment count in both directions."""
    return to_undirected(build_payment_edges(transactions).withColumn("weight", lit(1)))


def _swap_endpoint_name(column: str) -> str:
    prefix, separator, suffix = column.partition("_")
    return (
        {"source": "target", "target": "source"}.get(prefix, prefix)
        + separator
        + suffix
    )


def to_bidirectional(edges: DataFrame) -> DataFrame:
    """Emit each edge and its reverse, which has all source and target columns swapped."""
    swapped_cols = (
        col(_swap_endpoint_name(column)).alias(column) for column in edges.columns
    )
    return edges.select(inline(array(struct(*edges.columns), struct(*swapped_cols))))


def with_node_columns(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join ``nodes`` by ``address`` to both endpoints, as ``source_<name>`` and ``target_<name>``."""
    joined = edges
    for endpoint in ENDPOINT_COLUMNS:
        renames = {
            name: endpoint if name == "address" else f"{endpoint}_{name}"
            for name in nodes.columns
        }
        skewed_edges = SkewedRows(
            joined, [endpoint], spread=ENDPOINT_COLUMNS, like=edges
        )
        joined = skewed_edges.join(nodes.withColumnsRenamed(renames))
    return joined
