"""Tests for shard tree load distribution, rebalancing and slot assignment."""

from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from chaintally.llm.sharding import Shard, ShardTree, assign_shards, write_shards

ROWS = 60_000
SHARD_TREE = ShardTree.uniform(24)


def _count_shard_assignments(spark, *trees: ShardTree) -> Counter:
    assignments_df = spark.range(ROWS).select(
        *(tree.shard_of(col("id")) for tree in trees)
    )
    return Counter(map(tuple, assignments_df.collect()))


def test_shard_sizes_are_proportional_to_weights(spark):
    shards = tuple(map(Shard, "aaab", "1121", (0, 1, 2, 7), (1, 2, 3, 4)))
    expected = {(shard.number,): ROWS * shard.weight / 10 for shard in shards}
    assert _count_shard_assignments(spark, ShardTree(shards)) == pytest.approx(
        expected, rel=0.05
    )


@pytest.mark.parametrize("count", [1, 7, 24])
def test_adding_shard_moves_proportional_share_only_to_new_shard(spark, count):
    tree = ShardTree.uniform(count)
    moves = {
        pair: n
        for pair, n in _count_shard_assignments(spark, tree, tree.grown()).items()
        if pair[0] != pair[1]
    }
    assert {new for _, new in moves} == {count}
    assert sum(moves.values()) == pytest.approx(ROWS / (count + 1), rel=0.08)


def test_increasing_shard_weight_moves_rows_only_into_subtrees_containing_it(spark):
    reweighted_tree = ShardTree(
        (replace(SHARD_TREE.shards[0], weight=3), *SHARD_TREE.shards[1:])
    )
    moves = [
        (old, new)
        for old, new in _count_shard_assignments(spark, SHARD_TREE, reweighted_tree)
        if old != new
    ]
    assert moves
    for old, new in moves:
        subtree_size = next(size for size in (12, 4, 1) if old // size != new // size)
        assert new // subtree_size == 0


def test_slots_are_contiguous_with_skewed_ids(large_spark):
    docs = large_spark.range(9000).selectExpr(
        "if(id % 3 = 0, 5, nullif(id, 7)) AS doc_id"
    )
    slots_by_shard = defaultdict(list)
    for row in assign_shards(docs, SHARD_TREE).collect():
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(24))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_written_shards_preserve_input_sort_order(large_spark, tmp_path):
    sorted_df = large_spark.range(0, 3000, 1, 7).selectExpr(
        "id AS doc_id", "repeat(uuid(), id) AS text"
    )
    sorted_df.write.parquet(str(tmp_path / "in"))
    input_df = large_spark.read.parquet(str(tmp_path / "in"))
    write_shards(
        assign_shards(input_df, ShardTree.uniform(3), keep_order=True),
        str(tmp_path / "out"),
    )
    for shard in range(3):
        table = pq.read_table(tmp_path / "out" / f"shard={shard}").to_pydict()
        assert table["doc_id"] == sorted(table["doc_id"])
        assert table["slot"] == list(range(len(table["slot"])))


@pytest.mark.parametrize(
    "shards", [(), (Shard("a", "a", 0, 0),), (Shard("a", "a", 0),) * 2]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
