"""Prefiltering with a bounded-size Bloom filter to drop most non-matching rows before a shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from chaintally.operators.sizing import broadcast_limit, is_broadcastable
from chaintally.operators.skew import SkewedRows

# A filter is capped at this many words, or more if the session's broadcast limit allows. Each word
# is stored as a 16-byte row. With four million keys, the false positive rate is about 1 in 200.
_WORDS, _WORD_BYTES = 1 << 20, 16
_BITS_PER_KEY = 4


class KeyBloomFilter:
    """A blocked Bloom filter, represented as a DataFrame of its non-zero words.

    It has no false negatives. Its size is bounded regardless of the number of keys, so the false
    positive rate grows with the key count and an exact join must follow.
    """

    def __init__(self, keys_df: DataFrame, *keys: str) -> None:
        self._size = max(_WORDS, broadcast_limit(keys_df.sparkSession) // _WORD_BYTES)
        word_index, mask = self._place(*keys)
        self.words = keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )

    def _place(self, *keys: str) -> tuple[Column, Column]:
        digest = f"xxhash64({', '.join(keys)})"
        bits = (
            f"shiftleft(1L, int({digest} >> {6 * n} & 63))"
            for n in range(_BITS_PER_KEY)
        )
        word_index = f"({digest} >>> {6 * _BITS_PER_KEY}) % {self._size}"
        return expr(word_index), expr(" | ".join(bits))

    def _passes(self, *keys: str) -> Column:
        word_index, mask = self._place(*keys)
        return (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)

    def keep(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Return the rows whose keys might be in the filter."""
        return rows.join(broadcast(self.words), self._passes(*keys), "semi")

    def strangers(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Return the rows that ``keep`` drops, whose keys are definitely not in the filter."""
        return rows.join(broadcast(self.words), self._passes(*keys), "anti")

    def keep_any(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Return the rows where the value of at least one of ``columns`` might be in the filter."""
        joined, conditions = rows, []
        for column in columns:
            (word_index, mask), aliases = self._place(column), (
                f"_word_{column}",
                f"_bits_{column}",
            )
            joined = joined.join(
                broadcast(self.words.toDF(*aliases)),
                word_index == col(aliases[0]),
                "left",
            )
            conditions.append(col(aliases[1]).bitwiseAND(mask) == mask)
        return joined.where(reduce(or_, conditions)).select(*rows.columns)


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose keys are in ``keys_df``, plus false positives, without shuffling the rows.

    Input that is small enough to broadcast isn't worth filtering and is returned unchanged.
    """
    return (
        rows
        if is_broadcastable(rows)
        else KeyBloomFilter(keys_df, *keys).keep(rows, *keys)
    )


def without_keys(
    rows: DataFrame,
    listed: DataFrame,
    key: str,
    spread: Sequence[str],
    suspects: DataFrame | None = None,
) -> DataFrame:
    """Perform an exact anti join, shuffling only the rows whose key might be in ``listed``.

    If ``listed`` is too large to broadcast, ``rows`` is scanned twice, unless the caller passes
    ``suspects``: the materialized result of ``prefilter_by_keys`` for the same inputs. Hot keys are
    salted by the ``spread`` columns.
    """
    suspects = rows if suspects is None else suspects

    def anti_join(candidates: DataFrame) -> DataFrame:
        return SkewedRows(candidates, [key], spread=spread, like=suspects).join(
            listed, "anti"
        )

    if is_broadcastable(listed):
        return anti_join(rows)
    bloom_filter = KeyBloomFilter(listed, key)
    return anti_join(bloom_filter.keep(suspects, key)).unionByName(
        bloom_filter.strangers(rows, key)
    )
