"""Contract registry lookups and registry-based filtering of transfers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, lit

from chaintally.operators.membership import KeyBloomFilter
from chaintally.operators.sizing import is_broadcastable, materialize_if_large
from chaintally.operators.skew import SkewedRows

FUNGIBLE_FLAG = "is_erc20"
NFT_FLAG = "is_erc721"

# Every job already reads these transfer or aggregate columns, so salting by them adds no scan cost.
_SALT_COLUMNS = ("from_address", "to_address", "value", "address", "token_id")
_MEMBER_FLAG_BY_SIDE = {"from_address": "from_member", "to_address": "to_member"}


@dataclass(frozen=True)
class Selection:
    """A two-phase filter over log rows that allows aggregating between the phases.

    ``candidates`` is prefiltered without a shuffle and may include false positive tokens.
    ``confirm`` removes them from the candidates or any derived DataFrame with ``token_address``.
    """

    candidates: DataFrame
    confirm: Callable[[DataFrame], DataFrame] = lambda df: df

    def rows(self) -> DataFrame:
        """Return the candidates with false positives removed."""
        return self.confirm(self.candidates)


def prepare_token_join(df: DataFrame, like: DataFrame | None = None) -> SkewedRows:
    """Prepare transfers or aggregates for a skew join with a table unique on ``token_address``."""
    salt_cols = [name for name in _SALT_COLUMNS if name in df.columns]
    return SkewedRows(df, ["token_address"], spread=salt_cols, like=like)


def flagged_tokens(contracts: DataFrame, flag: str) -> DataFrame:
    """Return the ``token_address`` of every registry row where ``flag`` is true."""
    return materialize_if_large(
        contracts.where(flag).select(col("address").alias("token_address"))
    )


def select_registered(
    transfers: DataFrame,
    contracts: DataFrame,
    flag: str,
    *,
    like: DataFrame | None = None
) -> Selection:
    """Build a ``Selection`` of the transfers whose token has ``flag`` set in any registry row."""
    tokens, like = flagged_tokens(contracts, flag), transfers if like is None else like

    def semi_join_tokens(df: DataFrame) -> DataFrame:
        return prepare_token_join(df, like).join(tokens, "semi").select(*df.columns)

    if is_broadcastable(tokens):
        return Selection(semi_join_tokens(transfers))
    return Selection(
        KeyBloomFilter(tokens, "token_address").keep(transfers, "token_address"),
        semi_join_tokens,
    )


def filter_registered(
    transfers: DataFrame,
    contracts: DataFrame,
    flag: str,
    *,
    like: DataFrame | None = None
) -> DataFrame:
    """Apply both phases of ``select_registered`` and return the matching transfers."""
    return select_registered(transfers, contracts, flag, like=like).rows()


def filter_contract_transfers(
    transfers: DataFrame, contracts: DataFrame, flag: str
) -> DataFrame:
    """Keep transfers from or to a flagged contract, adding ``from_member`` and ``to_member``.

    Few transfers match. If the flagged contracts are too large to broadcast, only the transfers
    that pass a Bloom filter are materialized and joined.
    """
    tokens = flagged_tokens(contracts, flag).distinct()
    if not is_broadcastable(tokens):
        transfers = materialize_if_large(
            KeyBloomFilter(tokens, "token_address").keep_any(
                transfers, *_MEMBER_FLAG_BY_SIDE
            )
        )
    annotated = transfers
    for address_col, member_col in _MEMBER_FLAG_BY_SIDE.items():
        lookup = tokens.select(
            col("token_address").alias(address_col), lit(True).alias(member_col)
        )
        skewed_rows = SkewedRows(
            annotated,
            [address_col],
            spread=[*_MEMBER_FLAG_BY_SIDE, "value"],
            like=transfers,
        )
        annotated = skewed_rows.join(lookup, "left").withColumn(
            member_col, col(member_col).isNotNull()
        )
    return annotated.where("from_member OR to_member")


def _any_flag_equals(flag: str, value: bool) -> Column:
    return bool_or(col(flag).eqNullSafe(value))


def registry_sets(contracts: DataFrame) -> DataFrame:
    """Return each address's token types and whether its registry flags are all null or conflict."""
    fungible = _any_flag_equals(FUNGIBLE_FLAG, True)
    not_fungible = _any_flag_equals(FUNGIBLE_FLAG, False)
    nft = _any_flag_equals(NFT_FLAG, True)
    not_nft = _any_flag_equals(NFT_FLAG, False)
    return contracts.groupBy("address").agg(
        fungible.alias("is_fungible"),
        nft.alias("is_nft"),
        (~(fungible | not_fungible | nft | not_nft)).alias("undetermined"),
        ((fungible & not_fungible) | (nft & not_nft)).alias("conflicting"),
        count("*").alias("listings"),
    )


def token_kinds(contracts: DataFrame) -> DataFrame:
    """Return ``is_fungible`` and ``is_nft`` for every ``token_address`` in the registry."""
    registry_flags = registry_sets(contracts)
    return registry_flags.select(
        col("address").alias("token_address"), "is_fungible", "is_nft"
    )
