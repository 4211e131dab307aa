"""Connected components of a graph with integer nodes, computed by iterative contraction."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, greatest, least, lit, min_by, xxhash64

from chaintally.operators.skew import SkewedRows, skew_join
from chaintally.sources.scratch import Scratch

_ENDPOINT_COLUMNS = ("one", "other")


def find_component_min_nodes(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node of each node's component. ``src`` and ``dst`` index ``nodes``."""
    sorted_nodes, ranks = np.unique_inverse(nodes)
    roots = np.arange(len(nodes))
    src = ranks[src]
    dst = ranks[dst]
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return sorted_nodes[roots[ranks]]


def _compress_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite each batch of edges as star graphs, shortening paths but preserving components."""

    def to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique_inverse(np.concatenate(batch.columns))
            roots = find_component_min_nodes(nodes, *endpoints.reshape(2, -1))
            yield pa.record_batch([roots, nodes], list(_ENDPOINT_COLUMNS)).filter(
                roots != nodes
            )

    return edges.distinct().mapInArrow(to_stars, "one long, other long")


def _label_by_min_neighbour(edges: DataFrame, step: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours.

    Even steps compare ids, which collapses a star centred on its minimum node in one pass. Odd
    steps compare reseeded hashes, which shortens a chain by a third regardless of its id order.
    """
    endpoints = array(*_ENDPOINT_COLUMNS)
    pairs = edges.select(
        explode(endpoints).alias("node"), explode(endpoints).alias("near")
    )
    min_node = (
        min_by("near", xxhash64(lit(step), "near")) if step % 2 else F.min("near")
    )
    return pairs.groupBy("node").agg(min_node.alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in _ENDPOINT_COLUMNS:
        skewed_edges = SkewedRows(
            joined, [endpoint], spread=_ENDPOINT_COLUMNS, like=edges
        )
        joined = skewed_edges.join(labels.toDF(endpoint, f"{endpoint}_label"))
    label_cols = [f"{endpoint}_label" for endpoint in _ENDPOINT_COLUMNS]
    merged = joined.select(least(*label_cols), greatest(*label_cols)).toDF(
        *_ENDPOINT_COLUMNS
    )
    return _compress_to_stars(merged.where("one != other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its component's ``label``, a member's id."""
    with Scratch(edges.sparkSession) as scratch:
        edges, label_history = (
            scratch.save(_compress_to_stars(edges.toDF(*_ENDPOINT_COLUMNS))),
            [],
        )
        for step in count():
            label_history.append(scratch.save(_label_by_min_neighbour(edges, step)))
            edges, prev_edges = (
                scratch.save(_contract_edges(edges, label_history[-1])),
                edges,
            )
            scratch.discard(prev_edges)
            if edges.isEmpty():
                break
        labels = label_history.pop()
        for prev_labels in reversed(label_history):
            joined = skew_join(
                prev_labels, labels.toDF("label", "later"), "label", "left"
            )
            labels = joined.selectExpr("node", "coalesce(later, label) AS label")
        return scratch.keep(labels)
