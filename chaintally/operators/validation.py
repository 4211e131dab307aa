"""Row-level validation of token transfers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode,
    isnull,
    size,
    when,
)

from chaintally.functions.amounts import is_amount
from chaintally.functions.token_ids import has_ids
from chaintally.operators.registry import prepare_token_join, token_kinds
from chaintally.operators.sizing import materialize_if_large


def with_validation_faults(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add a ``faults`` column listing the checks that each transfer fails."""
    has_value = col("value").isNotNull()
    checks = {
        "no_sender": isnull("from_address"),
        "no_receiver": isnull("to_address"),
        "no_value": ~has_value,
        "bad_amount": col("is_fungible") & has_value & ~is_amount("value"),
        "no_ids": col("is_nft") & has_value & ~has_ids("value"),
    }
    faults = array_remove(
        array(*(when(failed, name).otherwise("") for name, failed in checks.items())),
        "",
    )
    token_types = token_kinds(contracts).where("is_fungible OR is_nft")
    enriched = prepare_token_join(transfers).join(token_types, "left")
    return enriched.select(*transfers.columns, faults.alias("faults"))


def split_valid_invalid(
    transfers: DataFrame, contracts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split transfers into valid and invalid rows, adding ``faults`` to the invalid ones."""
    # Both addresses and an integer value suffice for any token type, so most rows skip the join.
    needs_check = isnull("from_address") | isnull("to_address") | ~is_amount("value")
    checked = with_validation_faults(
        materialize_if_large(transfers.where(needs_check)), contracts
    )
    is_invalid = size("faults") > 0
    valid = checked.where(~is_invalid).drop("faults")
    return transfers.where(~needs_check).unionByName(valid), checked.where(is_invalid)


def fault_counts(invalid_transfers: DataFrame) -> DataFrame:
    """Return the number of ``transfers`` per ``fault``."""
    faults = invalid_transfers.select(explode("faults").alias("fault"))
    return faults.groupBy("fault").agg(count("*").alias("transfers"))
