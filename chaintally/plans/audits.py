"""Audits of the contract registry, logs and balances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, when

from chaintally.defaults import FULL_RUN_DATE
from chaintally.functions import amounts
from chaintally.functions.addresses import ZERO_ADDRESS
from chaintally.functions.times import Period, as_date
from chaintally.operators.deliveries import deduplicate_transactions
from chaintally.operators.legs import (
    CREDIT,
    DEBIT,
    explode_sides,
    explode_non_null_sides,
    with_amount,
)
from chaintally.operators.registry import (
    FUNGIBLE_FLAG,
    filter_registered,
    registry_sets,
    token_kinds,
    filter_contract_transfers,
)
from chaintally.plans.assets import FUNGIBLE, LEGACY_FUNGIBLE
from chaintally.sources.ledger import Ledger


def contract_registry_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registry address with its token set memberships."""
    return registry_sets(Ledger(spark, data_dir).contracts)


def unregistered_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens excluded from both token snapshots as 'absent' or 'unflagged' in the registry."""
    ledger = Ledger(spark, data_dir)
    activity = ledger.transfers.groupBy("token_address").agg(
        count("*").alias("transfers"),
        count_distinct("to_address").alias("receivers"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
    )
    status = when(isnull("is_fungible"), "absent").otherwise("unflagged")
    return (
        activity.join(token_kinds(ledger.contracts), "token_address", "left")
        .where("(is_fungible OR is_nft) IS NOT TRUE")
        .select("token_address", status.alias("status"), *activity.columns[1:])
    )


def transfers_touching_contracts(
    spark: SparkSession, data_dir: str, run_date: date | str = FULL_RUN_DATE
) -> DataFrame:
    """Return transfers from or to a fungible token contract, where tokens often get stuck."""
    ledger = Ledger(spark, data_dir)
    transfers = Period.before(run_date).of(ledger.transfers)
    flagged = filter_contract_transfers(transfers, ledger.contracts, FUNGIBLE_FLAG)
    from_contract = col("from_member")
    to_contract = col("to_member")
    matched_side = (
        when(from_contract & to_contract, "both")
        .when(from_contract, "from")
        .otherwise("to")
    )
    return flagged.select(
        "transaction_hash",
        "log_index",
        "token_address",
        "from_address",
        "to_address",
        "value",
        matched_side.alias("matched"),
    )


def check_balance_conservation(transfers: DataFrame) -> DataFrame:
    """Return each token's total balance and the one-sided transfer totals to reconcile it with.

    ``balance_sum`` is aggregated from holder balances, while ``from_nobody`` and ``to_nobody``
    are aggregated from the transfers, so comparing them is an independent check.
    """
    # The missing sides of one-sided transfers are also summed, unsigned, under a null address.
    is_one_sided = isnull("from_address") != isnull("to_address")
    missing_side = when(isnull("address") & is_one_sided, col("sign")).alias(
        "missing_side"
    )
    sides = explode_sides(with_amount(transfers)).withColumn(
        "booked", when(isnull("address"), CREDIT).otherwise(col("sign"))
    )
    account_totals = (
        sides.withColumn("amount", amounts.apply_sign("amount", "booked"))
        .groupBy("token_address", "address", missing_side)
        .agg(
            amounts.total("amount").alias("amount"),
            count_if(col("sign") == CREDIT).alias("credits"),
        )
    )
    sum_filters = {
        "balance_sum": "address IS NOT NULL",
        "from_nobody": f"missing_side = {DEBIT}",
        "to_nobody": f"missing_side = {CREDIT}",
    }
    is_overdrawn = amounts.is_negative("amount") & (col("address") != ZERO_ADDRESS)
    token_totals = account_totals.groupBy("token_address").agg(
        F.sum("credits").alias("transfers"),
        *(
            amounts.total("amount", condition).alias(name)
            for name, condition in sum_filters.items()
        ),
        count_if(is_overdrawn).alias("negative_holders"),
    )
    return amounts.as_text(token_totals, *sum_filters)


def token_conservation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile balances per fungible token and count holders with a negative balance."""
    ledger = Ledger(spark, data_dir)
    return check_balance_conservation(
        filter_registered(ledger.transfers, ledger.contracts, FUNGIBLE_FLAG)
    )


def as_written_drift(
    spark: SparkSession, data_dir: str, run_date: date | str = FULL_RUN_DATE
) -> DataFrame:
    """Return fungible balances that migrating from the legacy rules would add, drop or change."""
    ledger = Ledger(spark, data_dir)
    as_of = as_date(run_date)
    corrected = FUNGIBLE.from_history(ledger, as_of).withColumnRenamed(
        "balance", "corrected"
    )
    legacy = LEGACY_FUNGIBLE.from_history(ledger, as_of).withColumnRenamed(
        "balance", "legacy"
    )
    status = (
        when(isnull("legacy"), "missing")
        .when(isnull("corrected"), "extra")
        .otherwise("different")
    )
    return (
        corrected.join(legacy, list(FUNGIBLE.keys), "full")
        .where("corrected IS DISTINCT FROM legacy")
        .withColumn("status", status)
    )


def balances_after_fees(transactions: DataFrame) -> DataFrame:
    """Compute per-address balances as net successful transfers minus fees on all sent transactions."""
    is_successful = ~col("receipt_status").eqNullSafe(0)
    signed_value = when(is_successful, amounts.to_signed_decimal("value", "sign"))
    fee = col("gas_price").cast("decimal(19,0)") * col("receipt_gas_used").cast(
        "decimal(19,0)"
    )
    sides = explode_non_null_sides(transactions)
    totals = sides.groupBy("address").agg(
        amounts.sum_decimal(signed_value).alias("transfer_net"),
        amounts.sum_decimal(when(col("sign") == DEBIT, fee)).alias("fees"),
    )
    return totals.withColumn("balance", col("transfer_net") - col("fees"))


def native_balances_with_fees(
    spark: SparkSession, data_dir: str, run_date: date | str = FULL_RUN_DATE
) -> DataFrame:
    """Compute native balances net of fees, excluding failed transfers and duplicate transactions."""
    transactions = deduplicate_transactions(Ledger(spark, data_dir).transactions)
    return balances_after_fees(Period.before(run_date).of(transactions))
