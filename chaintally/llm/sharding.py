"""Shard documents by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as ``ln(u) / weight``, where ``u`` is a hash of the document
id and the child's name, and the highest score is selected. Each child is therefore selected with
probability proportional to its weight, and its score is independent of its siblings. As a result,
changing weights never moves a document between two subtrees whose weights are both unchanged.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    lit,
    ln,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from chaintally.llm.rows import pack_rows, unpack_rows
from chaintally.operators.ordered import RowNumber, with_window_measures

_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shard weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """The shard topology: shards grouped into racks and regions."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        if not self.shards or min(shard.weight for shard in self.shards) <= 0:
            raise ValueError("a tree needs at least one shard, and weights above zero")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be unique")

    @classmethod
    def uniform(
        cls, n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, numbered from 0, filling racks in order."""
        shards_per_region = shards_per_rack * racks_per_region
        return cls(
            tuple(
                Shard(
                    f"region-{shard_id // shards_per_region}",
                    f"rack-{shard_id // shards_per_rack}",
                    shard_id,
                )
                for shard_id in range(n_shards)
            )
        )

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """Return a tree with one more shard, such that documents move only to the new shard.

        To guarantee this, the shard is placed in a new region. Adding it to an existing rack would
        increase its ancestors' weights and also move documents to neighbouring shards.
        """
        regions = {shard.region for shard in self.shards}
        candidate_names = (f"region-{i}" for i in range(len(regions) + 1))
        new_region = next(name for name in candidate_names if name not in regions)
        shard_id = max(shard.number for shard in self.shards) + 1
        return ShardTree((*self.shards, Shard(new_region, "rack-0", shard_id, weight)))

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for an integer key. All null keys map to the same shard."""

        def score_child(child: Column) -> Column:
            hash_bits = shiftrightunsigned(
                xxhash64(key.cast("long"), child["name"]), 11
            )
            return struct(
                (ln((hash_bits + 1) / 2.0**53) / child["weight"]), child.alias("child")
            )

        schema = "int"
        for _ in _LEVELS:
            schema = f"array<struct<name: string, weight: double, below: {schema}>>"
        subtree = from_json(
            lit(json.dumps(_build_child_nodes(self.shards, _LEVELS))), schema
        )
        for _ in _LEVELS:
            subtree = array_max(transform(subtree, score_child))["child"]["below"]
        return subtree


def _build_child_nodes(shards: Sequence[Shard], levels: Sequence[str]) -> list[dict]:
    get_label = attrgetter(levels[0])
    children = []
    for label, members in groupby(sorted(shards, key=get_label), get_label):
        members = list(members)
        children.append(
            {
                "name": f"{levels[0]} {label}",
                "weight": float(sum(shard.weight for shard in members)),
                "below": (
                    _build_child_nodes(members, levels[1:]) if levels[1:] else label
                ),
            }
        )
    return children


def _file_order_columns(documents: DataFrame) -> list[Column]:
    """Return sort columns that restore file order, if any, since Spark reads files largest first."""
    try:
        metadata = documents.metadataColumn("_metadata")
    except AnalysisException:
        return []
    return [metadata["file_path"], metadata["row_index"]]


def assign_shards(
    documents: DataFrame, tree: ShardTree, *, keep_order: bool = False
) -> DataFrame:
    """Add ``shard``, derived from ``doc_id``, and ``slot``, a gapless zero-based index within it.

    By default, slots are ordered pseudorandomly by a hash of the id. With ``keep_order`` they
    follow input order instead: Parquet file order if available, otherwise partition order. Row
    numbers are computed in slices, so no shard has to be processed by a single task.

    Rows with the same id, including null, share a shard and get separate slots in input order.
    Document text is not read. Empty input produces empty output. Existing ``shard`` and ``slot``
    columns are overwritten.
    """
    doc_id = col("doc_id")
    order_cols = (
        _file_order_columns(documents) if keep_order else [xxhash64(doc_id), doc_id]
    )
    order_cols.append(monotonically_increasing_id())
    order_names = [f"order_{i}" for i in range(len(order_cols))]
    sharded_df = pack_rows(documents, tree.shard_of(doc_id).alias("shard"), *order_cols)
    numbered_df = with_window_measures(
        sharded_df.toDF("row", "shard", *order_names),
        ["shard"],
        order_names,
        slot=RowNumber(),
    )
    return unpack_rows(numbered_df.withColumn("slot", col("slot") - 1), "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Within a shard, file name order matches slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
