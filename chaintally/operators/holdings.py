"""NFT holdings.

The internal representation has one row per address, collection and token id, with a net count.
Counts can be summed in any order and across periods, and a large holder's rows are distributed over
all tasks. Id lists are built only for publishing.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    count_if,
    explode_outer,
    flatten,
    sort_array,
    struct,
    when,
)

from chaintally.functions.token_ids import join_ids, split_ids
from chaintally.operators.legs import CREDIT, DEBIT
from chaintally.operators.ordered import with_slices
from chaintally.operators.sizing import is_broadcastable

HOLDER_KEYS = ("address", "token_address")
POSITION_KEYS = (*HOLDER_KEYS, "token_id")


def _group_by_section(positions: DataFrame) -> GroupedData:
    """Group by holder, splitting large holders into id ranges that can be sorted independently."""
    sections = with_slices(positions, HOLDER_KEYS, ["token_id"], "section")
    return sections.groupBy(*HOLDER_KEYS, "section")


def _collect_in_section_order(column: str) -> Column:
    """Aggregate a holder's ``column`` values into an array ordered by section."""
    return sort_array(collect_list(struct("section", column)))[column]


def net_positions(legs: DataFrame) -> DataFrame:
    """Compute the ``received``, ``sent`` and ``net`` counts per holder and token id."""
    return legs.groupBy(*POSITION_KEYS).agg(
        count_if(col("sign") == CREDIT).alias("received"),
        count_if(col("sign") == DEBIT).alias("sent"),
        F.sum("sign").alias("net"),
    )


def build_id_lists(positions: DataFrame, net_col: str = "net") -> DataFrame:
    """Build each holder's ``deposit`` (positive net) and ``debit`` (negative net) id strings.

    Unless the input is small, a holder's ids are sorted and concatenated per section in parallel,
    so the final aggregation only has to concatenate the sorted sections.
    """
    id_list_aggs = (
        join_ids(when(col(net_col) > 0, col("token_id"))).alias("deposit"),
        join_ids(when(col(net_col) < 0, col("token_id"))).alias("debit"),
    )
    if is_broadcastable(positions):
        return positions.groupBy(*HOLDER_KEYS).agg(*id_list_aggs)
    concat_aggs = (
        array_join(array_remove(_collect_in_section_order(name), ""), " ").alias(name)
        for name in ("deposit", "debit")
    )
    return (
        _group_by_section(positions)
        .agg(*id_list_aggs)
        .groupBy(*HOLDER_KEYS)
        .agg(*concat_aggs)
    )


def explode_id_lists(id_lists: DataFrame) -> DataFrame:
    """Explode id lists back into legs.

    An empty list yields a leg with an empty id and sign 0, which keeps its holder in the result.
    """
    sides = id_lists.selectExpr(
        *HOLDER_KEYS, f"stack(2, deposit, {CREDIT}, debit, {DEBIT}) AS (ids, sign)"
    )
    legs = sides.select(
        *HOLDER_KEYS, "sign", explode_outer(split_ids("ids")).alias("id")
    )
    return legs.selectExpr(
        *HOLDER_KEYS, "coalesce(id, '') AS token_id", "if(id IS NULL, 0, sign) AS sign"
    )


def cancel_offsetting_ids(id_lists: DataFrame) -> DataFrame:
    """Union each holder's lists as sets, then count and remove ids in both deposit and debit."""
    is_held, is_owed = col("held"), col("owed")
    id_flags = (
        explode_id_lists(id_lists)
        .groupBy(*POSITION_KEYS)
        .agg(
            (F.max("sign") == CREDIT).alias("held"),
            (F.min("sign") == DEBIT).alias("owed"),
        )
    )
    sections = _group_by_section(id_flags).agg(
        sort_array(collect_list(when(is_held & ~is_owed, col("token_id")))).alias(
            "deposit"
        ),
        sort_array(collect_list(when(is_owed & ~is_held, col("token_id")))).alias(
            "debit"
        ),
        count_if(is_held & is_owed).alias("cancelled"),
    )
    return sections.groupBy(*HOLDER_KEYS).agg(
        flatten(_collect_in_section_order("deposit")).alias("deposit"),
        flatten(_collect_in_section_order("debit")).alias("debit"),
        F.sum("cancelled").alias("cancelled"),
    )
