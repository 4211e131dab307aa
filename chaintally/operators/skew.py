"""Skew-resistant joins that salt hot keys."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from chaintally.operators.sizing import (
    is_broadcastable,
    shuffle_partitions,
    source_bytes,
)

# A key is hot when it fills a slice, which is a fraction of an average shuffle partition.
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32
# Salted keys are hash-partitioned, so each must be small enough that collisions don't cause skew.
_SALTS_PER_SLICE = 4
# The hot key sample is sized without a count, by estimating rows from an assumed on-disk row size.
# It is oversampled because file sizes don't reflect filters, so there may be far fewer rows.
_ROW_BYTES, _OVERSAMPLING = 32, 64

_hot_key_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def _slice_count(df: DataFrame) -> int:
    return shuffle_partitions(df.sparkSession) * SLICES_PER_PARTITION


def sample_for_slices(df: DataFrame, fan_out: int = 1) -> DataFrame:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice from a materialized table of any size.

    The sample only affects partitioning, never results. If each row will later expand into
    ``fan_out`` rows, the sample size is divided by that factor.
    """
    sample_size = _slice_count(df) * SAMPLES_PER_SLICE / fan_out
    return df.sample(fraction=min(1.0, sample_size / max(df.count(), 1)), seed=0)


def _find_hot_keys(table: DataFrame, keys: Sequence[str]) -> dict[int, list[int]]:
    """Return hot key hashes grouped by salt count, using a single scan of the key columns."""
    num_slices = _slice_count(table)
    tiers = defaultdict(list)
    fraction = (
        num_slices
        * SAMPLES_PER_SLICE
        * _OVERSAMPLING
        * _ROW_BYTES
        / max(source_bytes(table), 1)
    )
    hashes = table.select(xxhash64(*keys).alias("key_hash"))
    sample = hashes.sample(fraction=min(1.0, fraction), seed=0)
    # There can't be more hot keys than slices. The rollup adds a row with the total sample size.
    top_keys = (
        sample.rollup("key_hash").count().orderBy(desc("count")).limit(num_slices + 1)
    )
    counts = dict(top_keys.collect())
    rows_per_slice = max(SAMPLES_PER_SLICE, counts.pop(None, 0) / num_slices)
    for key_hash, row_count in counts.items():
        if row_count >= rows_per_slice:
            num_salts = 2 ** math.ceil(
                math.log2(_SALTS_PER_SLICE * row_count / rows_per_slice)
            )
            tiers[num_salts].append(key_hash)
    return tiers


def _get_cached_hot_keys(
    table: DataFrame, keys: tuple[str, ...]
) -> dict[int, list[int]]:
    """Return the result of ``_find_hot_keys``, cached per DataFrame and join keys. Thread-safe."""
    cache_entry = _hot_key_cache.setdefault(table, {"lock": Lock()})
    with cache_entry["lock"]:
        if keys not in cache_entry:
            cache_entry[keys] = (
                {} if is_broadcastable(table) else _find_hot_keys(table, keys)
            )
        return cache_entry[keys]


class _KeySalter:
    """Adds a salt column that splits each hot key of a table in proportion to its row count.

    Hot keys are detected lazily on first use. If there are none, no column is added.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], name: str = "_salt"
    ) -> None:
        self._table = table
        self._keys = tuple(keys)
        self._name = name

    @cached_property
    def _count(self) -> Column | None:
        """The number of salts for a row's key (a power of two), or None if no key is hot."""
        tiers = _get_cached_hot_keys(self._table, self._keys)
        key_hash = xxhash64(*self._keys)
        counts = [when(key_hash.isin(hashes), count) for count, hashes in tiers.items()]
        return coalesce(*counts, lit(1)) if counts else None

    @property
    def columns(self) -> list[str]:
        """The salt columns to append to the join keys."""
        return [] if self._count is None else [self._name]

    def assign(self, df: DataFrame, spread: Sequence[str]) -> DataFrame:
        """Assign a deterministic salt to each row.

        The salt is a hash of the ``spread`` columns and the source partition ID, which also splits
        exact duplicates. Unlike a random salt, it is stable across task retries.
        This step blocks predicate pushdown, so apply filters first.
        """
        if self._count is None:
            return df
        row_hash = xxhash64(spark_partition_id(), *spread)
        return df.withColumn(self._name, pmod(row_hash, self._count).cast("int"))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row of the other join side once per salt of its key."""
        if self._count is None:
            return df
        return df.withColumn(self._name, explode(sequence(lit(0), self._count - 1)))


class SkewedRows:
    """The large, potentially skewed side of one or more joins on ``keys``.

    The other side is broadcast if small; otherwise hot keys are salted using the ``spread`` columns
    (all by default). Hot keys are detected once. Pass ``like`` to detect them in a representative
    DataFrame when the input is streaming or expensive to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *,
        spread: Sequence[str] | None = None,
        like: DataFrame | None = None,
    ) -> None:
        self._rows = df
        self._keys = list(keys)
        self._spread = spread
        self._salts = _KeySalter(df if like is None else like, keys)

    def _salted(self) -> DataFrame:
        return self._salts.assign(self._rows, self._spread or self._rows.columns)

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``other`` on the keys; ``how`` is 'inner', 'left', 'semi' or 'anti'."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a salted join can't be of type {how!r}")
        is_filter_join = how in ("semi", "anti")
        other = other.select(*self._keys) if is_filter_join else other
        if is_broadcastable(other):
            return self._rows.join(broadcast(other), self._keys, how)
        replicated = self._salts.repeat(other.distinct() if is_filter_join else other)
        salt_columns = self._salts.columns
        return (
            self._salted()
            .join(replicated, self._keys + salt_columns, how)
            .drop(*salt_columns)
        )


class ReusedRows(SkewedRows):
    """A materialized join input reused across iterations, shuffled and sorted only once if large.

    Use it as a context manager; the cache is unpersisted on exit. Lost cache blocks are recomputed
    from the materialized input.
    """

    _cached: DataFrame | None = None

    def __enter__(self) -> "ReusedRows":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    def _salted(self) -> DataFrame:
        if is_broadcastable(self._rows):
            return super()._salted()
        if self._cached is None:
            join_keys = self._keys + self._salts.columns
            num_partitions = shuffle_partitions(self._rows.sparkSession)
            partitioned = super()._salted().repartition(num_partitions, *join_keys)
            self._cached = partitioned.sortWithinPartitions(*join_keys).persist()
        return self._cached


def skew_join(
    df: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform a single join on a key that may be skewed in ``df``."""
    return SkewedRows(df, [key]).join(other, how)


def two_way_skew_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Perform an inner join on keys that may be skewed on either or both sides."""
    if is_broadcastable(left) or is_broadcastable(right):
        return left.join(right, list(keys))
    left_salter = _KeySalter(left, keys, "_left_salt")
    right_salter = _KeySalter(right, keys, "_right_salt")
    salt_columns = left_salter.columns + right_salter.columns
    left = right_salter.repeat(left_salter.assign(left, left.columns))
    right = left_salter.repeat(right_salter.assign(right, right.columns))
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)
