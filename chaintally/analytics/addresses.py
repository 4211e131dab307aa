"""Per-address aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from chaintally.functions import amounts
from chaintally.operators.legs import (
    CREDIT,
    DEBIT,
    explode_sides,
    explode_non_null_sides,
    filter_payments,
)
from chaintally.operators.ordered import top_per_group
from chaintally.sources.ledger import Ledger


def build_address_overview(
    transactions: DataFrame, transfers: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return counts, first and last seen times and a contract flag per address in either log."""
    seen_aggs = F.min("block_timestamp").alias("first_seen"), F.max(
        "block_timestamp"
    ).alias("last_seen")
    is_credit = col("sign") == CREDIT
    native_stats = (
        explode_non_null_sides(transactions)
        .groupBy("address")
        .agg(
            count_if(~is_credit).alias("sent"),
            count_if(is_credit).alias("received"),
            *seen_aggs,
        )
    )
    is_self_transfer = col("from_address").eqNullSafe(col("to_address"))
    token_stats = (
        explode_non_null_sides(transfers)
        .groupBy("address", "token_address")
        .agg(count_if(is_credit | ~is_self_transfer).alias("transfers"), *seen_aggs)
    )
    summary = (
        native_stats.unionByName(token_stats, allowMissingColumns=True)
        .groupBy("address")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("sent", "received", "transfers")
            ),
            count("token_address").alias("tokens"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    contract_flags = (
        contracts.select("address").distinct().withColumn("is_contract", lit(True))
    )
    return summary.join(contract_flags, "address", "left").fillna(
        {"is_contract": False}
    )


def address_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary shown in the address page header."""
    ledger = Ledger(spark, data_dir)
    return build_address_overview(
        ledger.transactions, ledger.transfers, ledger.contracts
    )


def get_top_counterparties(transactions: DataFrame, size: int) -> DataFrame:
    """Return each address's top ``size`` counterparties by native coin sent plus received."""
    is_debit = col("sign") == DEBIT
    counterparty = when(is_debit, col("to_address")).otherwise(col("from_address"))
    pair_totals = (
        explode_sides(filter_payments(transactions))
        .groupBy("address", counterparty.alias("counterparty"))
        .agg(
            amounts.sum_decimal(when(is_debit, col("value"))).alias("sent"),
            amounts.sum_decimal(when(~is_debit, col("value"))).alias("received"),
        )
    )
    sort_keys = [(col("sent") + col("received")).desc(), "counterparty"]
    top_pairs = top_per_group(pair_totals, ["address"], sort_keys, size)
    return top_pairs.select("address", "position", "counterparty", "sent", "received")


def top_counterparties(
    spark: SparkSession, data_dir: str, *, size: int = 5
) -> DataFrame:
    """Return each address's top counterparties by native coin volume."""
    return get_top_counterparties(Ledger(spark, data_dir).transactions, size)
