"""Exact balances of the native coin and of fungible tokens."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, when

from chaintally.functions import amounts
from chaintally.functions.addresses import ZERO_ADDRESS
from chaintally.operators.legs import amount_legs


def sum_amounts(legs: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Sum the legs' wide ``amount`` per key, along with any extra aggregates."""
    return legs.groupBy(*keys).agg(amounts.total("amount").alias("amount"), *extra_aggs)


def compute_balances(
    legs: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum the legs' wide ``amount`` per key into a string ``balance``, keeping zero balances."""
    totals = amounts.as_text(sum_amounts(legs, keys, *extra_aggs), "amount")
    return totals.withColumnRenamed("amount", "balance")


def add_to_balances(
    balances: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a wide ``amount`` to a string ``balance``; both inputs must be unique per key.

    Balances without a delta are passed through without being parsed.
    """
    has_delta = col("amount").isNotNull()
    merged = (
        balances.join(deltas, list(keys), "full")
        .withColumn("before", when(has_delta, amounts.from_text("balance")))
        .withColumn("after", amounts.weighted_sum(before=1, amount=1))
    )
    balance = when(has_delta, col("after")).otherwise(col("balance"))
    return amounts.as_text(merged, "after").select(*keys, balance.alias("balance"))


def holder_balances(transfers: DataFrame) -> DataFrame:
    """Return the positive balances per token and address, excluding the zero address.

    Each balance is returned as both a wide ``amount`` and a string ``balance``. Sort by ``digits``
    and then by ``balance`` to get numeric order.
    """
    legs = amount_legs(transfers).where(col("address") != ZERO_ADDRESS)
    return (
        sum_amounts(legs, ["token_address", "address"])
        .where(amounts.is_positive("amount"))
        .withColumn("balance", amounts.to_unsigned_text("amount"))
        .withColumn("digits", octet_length("balance"))
    )
