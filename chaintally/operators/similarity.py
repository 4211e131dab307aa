"""An exact Jaccard similarity join that avoids comparing all sets that share a frequent element.

It uses the prefix, length and position filters of Xiao, Wang, Lin and Yu, "Efficient Similarity
Joins for Near Duplicate Detection" (2008). With each set's elements sorted by ascending frequency,
two similar sets must have overlapping prefixes, so only the prefixes are joined. If many sets still
share one element, they are subdivided by their next shared element, and so on. Identical sets are
deduplicated. No step requires collecting a whole set into one row.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    xxhash64,
)

from chaintally.operators.ordered import RowNumber, with_window_measures
from chaintally.operators.sizing import choose_partition_count
from chaintally.operators.skew import SkewedRows, skew_join
from chaintally.sources.scratch import Scratch

# Sets are compared in shards of about this many elements.
SHARD_SIZE = 2048
# Checking about this many pairs costs as much as materializing one extended signature.
_MAX_SIGNATURE_GROUP_SIZE = 64


def _min_count_sql(fraction: Fraction, count_sql: str, minimum: int) -> str:
    """Build SQL for ``max(minimum, ceil(fraction * count))`` using integer arithmetic."""
    numerator = fraction.numerator
    denominator = fraction.denominator
    return f"greatest({minimum}, ({numerator} * ({count_sql}) + {denominator - 1}) div {denominator})"


def _shard_count_sql(size_col: str) -> str:
    """Build SQL for a set's shard count: a power of two, so that shards of different sets align."""
    return f"shiftleft(1L, int(ceil(log2(greatest(1, {size_col} / {SHARD_SIZE})))))"


def _owners(members: DataFrame, min_size: int) -> DataFrame:
    """Return ``owner``, ``size`` and a 128-bit content hash ``set_id`` for sets >= ``min_size``."""
    digest = struct(*(bit_xor(xxhash64(lit(seed), "element")) for seed in (1, 2)))
    sets = members.groupBy("owner").agg(
        count("*").alias("size"), digest.alias("set_id")
    )
    return sets.where(col("size") >= min_size)


def _rank_shared_elements(
    members: DataFrame, owners: DataFrame, scratch: Scratch
) -> DataFrame:
    """Rank each distinct set's elements by ascending frequency (``place``) and keep shared ones."""
    set_elements = (
        skew_join(members, owners, "owner")
        .select("set_id", "size", "element")
        .distinct()
    )
    set_elements = scratch.save(set_elements)
    frequencies = set_elements.groupBy("element").agg(count("*").alias("frequency"))
    element_ids = scratch.save(
        frequencies.withColumn("number", monotonically_increasing_id())
    )
    encoded = skew_join(set_elements, element_ids, "element").drop("element")
    ranked = with_window_measures(
        encoded, ["set_id"], ["frequency", "number"], place=RowNumber()
    )
    return scratch.save(ranked.where("frequency > 1").drop("frequency"))


def _prefix_columns(df: DataFrame, name: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({column: f"{name}_{column}" for column in columns})


def _extend_signatures(signatures: DataFrame, ranked: DataFrame) -> DataFrame:
    """Extend each signature with every element that could be the next shared one."""
    with_offsets = signatures.withColumn("skip", explode(sequence(lit(0), "slack")))
    next_positions = with_offsets.selectExpr(
        "set_id",
        "signature",
        "matched",
        "place + skip + 1 AS place",
        "slack - skip AS slack",
    )
    return (
        next_positions.join(ranked, ["set_id", "place"])
        .withColumn("signature", xxhash64("signature", "number"))
        .withColumn("matched", col("matched") + 1)
        .drop("number")
    )


def _build_signatures(
    ranked: DataFrame, threshold: Fraction, min_shared: int, scratch: Scratch
) -> DataFrame:
    """Generate signatures such that any two similar sets have a ``signature`` in common.

    A signature identifies the first ``matched`` elements that two sets share, the last of them at
    rank ``place``. ``slack`` is how many more of the set's elements may be unmatched. Signatures
    start as single elements and are extended where that is cheaper than comparing sets pairwise.
    """
    slack = expr(
        f"size - {_min_count_sql(threshold, 'size', min_shared)} - (place - 1)"
    )
    signatures = (
        ranked.withColumns({"slack": slack, "matched": lit(1)})
        .where("slack >= 0")
        .withColumnRenamed("number", "signature")
    )
    finalized = []
    for _ in range(1, min_shared):
        costs = signatures.groupBy("signature").agg(
            count("*").alias("sets"), avg(col("slack") + 1).alias("extensions")
        )
        hot_signatures = scratch.save(
            costs.where(col("sets") > _MAX_SIGNATURE_GROUP_SIZE * col("extensions"))
        )
        if hot_signatures.isEmpty():
            break
        by_signature = SkewedRows(signatures, ["signature"])
        finalized.append(by_signature.join(hot_signatures, "anti"))
        signatures = scratch.save(
            _extend_signatures(by_signature.join(hot_signatures, "semi"), ranked)
        )
    return reduce(DataFrame.unionByName, finalized, signatures)


def _find_candidate_pairs(
    signatures: DataFrame, threshold: Fraction, min_shared: int
) -> DataFrame:
    """Return candidate pairs of distinct sets, with the minimum overlap each pair requires."""
    overlap_ratio = threshold / (1 + threshold)
    overlap_bounds = signatures.selectExpr(
        "signature", "set_id", "size", "matched + size - place AS reach"
    )
    # The smaller set of a pair must share a larger fraction of its elements than the larger set.
    small_candidates = overlap_bounds.where(
        f"reach >= {_min_count_sql(overlap_ratio, '2 * size', min_shared)}"
    )
    large = _prefix_columns(overlap_bounds, "large", "set_id", "size", "reach")
    small = _prefix_columns(small_candidates, "small", "set_id", "size", "reach")
    # The join fans out, so repartition to use all cores even for a small input.
    repartitioned = large.repartition(
        choose_partition_count(overlap_bounds), "large_set_id", "signature"
    )
    return (
        SkewedRows(repartitioned, ["signature"], like=large)
        .join(small)
        .where(
            "small_size < large_size OR small_size = large_size AND small_set_id < large_set_id"
        )
        .withColumn(
            "needed",
            expr(_min_count_sql(overlap_ratio, "large_size + small_size", min_shared)),
        )
        .where("least(large_reach, small_reach) >= needed")
        .select("large_set_id", "large_size", "small_set_id", "small_size", "needed")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, ranked: DataFrame, scratch: Scratch
) -> DataFrame:
    """Keep the candidate pairs that have the required overlap, counted shard by shard."""
    shards = scratch.save(
        ranked.groupBy(
            "set_id",
            expr(f"pmod(xxhash64(number), {_shard_count_sql('size')}) AS shard"),
        ).agg(collect_list("number").alias("numbers"))
    )
    shard_pairs = scratch.save(
        candidates.withColumn(
            "large_shard",
            expr(f"explode(sequence(0L, {_shard_count_sql('large_size')} - 1))"),
        ).withColumn(
            "small_shard", expr(f"large_shard % {_shard_count_sql('small_size')}")
        )
    )
    joined = shard_pairs
    for side in ("small", "large"):
        join_keys = [f"{side}_set_id", f"{side}_shard"]
        by_shard = SkewedRows(
            joined, join_keys, spread=shard_pairs.columns, like=shard_pairs
        )
        joined = by_shard.join(_prefix_columns(shards, side, *shards.columns))
    overlap = F.sum(size(array_intersect("small_numbers", "large_numbers")))
    return (
        joined.groupBy(*candidates.columns)
        .agg(overlap.alias("shared"))
        .where("shared >= needed")
    )


def _expand_to_owner_pairs(
    set_pairs: DataFrame, owners: DataFrame, scratch: Scratch
) -> DataFrame:
    """Expand pairs of sets into all pairs of their owners."""

    def prefix_owners(name: str) -> DataFrame:
        return _prefix_columns(owners.drop("size"), name, "owner", "set_id")

    with_large_owner = scratch.save(
        skew_join(prefix_owners("large"), set_pairs, "large_set_id")
    )
    return (
        skew_join(with_large_owner, prefix_owners("small"), "small_set_id")
        .where("large_set_id != small_set_id OR large_owner < small_owner")
        .select(
            least("large_owner", "small_owner").alias("owner_a"),
            greatest("large_owner", "small_owner").alias("owner_b"),
            "shared",
            "similarity",
        )
    )


def _find_similar_pairs(
    members: DataFrame,
    threshold: Fraction,
    min_size: int,
    min_shared: int,
    scratch: Scratch,
) -> DataFrame:
    members = scratch.save(members.select("owner", "element").distinct())
    owners = scratch.save(_owners(members, max(min_size, min_shared)))
    ranked = _rank_shared_elements(members, owners, scratch)
    signatures = _build_signatures(ranked, threshold, min_shared, scratch)
    candidates = _find_candidate_pairs(signatures, threshold, min_shared)

    similar_pairs = _verify_candidates(candidates, ranked, scratch).selectExpr(
        "large_set_id",
        "small_set_id",
        "shared",
        "shared / (large_size + small_size - shared) AS similarity",
    )
    duplicate_sets = owners.groupBy("set_id", "size").count().where("count > 1")
    identical_pairs = duplicate_sets.selectExpr(
        "set_id AS large_set_id",
        "set_id AS small_set_id",
        "size AS shared",
        "1D AS similarity",
    )
    return _expand_to_owner_pairs(
        scratch.save(similar_pairs.unionByName(identical_pairs)), owners, scratch
    )


def find_similar_sets(
    members: DataFrame, threshold: Fraction, *, min_size: int = 1, min_shared: int = 1
) -> DataFrame:
    """Return all pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``members`` has the non-null columns ``owner`` and ``element``, and may contain duplicates. The
    result has ``owner_a`` < ``owner_b``, the number of ``shared`` elements and the ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    min_shared = max(min_shared, math.ceil(2 * min_size * threshold / (1 + threshold)))
    with Scratch(members.sparkSession) as scratch:
        return scratch.keep(
            _find_similar_pairs(members, threshold, min_size, min_shared, scratch)
        )
