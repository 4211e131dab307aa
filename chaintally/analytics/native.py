"""Native coin balances over time.

Date windows run on rows pre-aggregated by address and day, so partition size is bounded by the
number of days. Transaction-level windows use ``with_window_measures``, which splits skewed
addresses.
"""

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    datediff,
    desc,
    greatest,
    lead,
    least,
    lit,
    row_number,
    when,
)

from chaintally.defaults import DAILY_RUN_DATE, REPORT_MONTH
from chaintally.functions import amounts
from chaintally.functions.addresses import normalize_address
from chaintally.functions.times import DAY, Period, as_date, utc_date
from chaintally.operators.deliveries import deduplicate_transactions
from chaintally.operators.legs import CREDIT, native_legs, filter_payments
from chaintally.operators.ordered import (
    RowNumber,
    RunningMax,
    RunningSum,
    with_window_measures,
)
from chaintally.operators.skew import skew_join
from chaintally.sources.ledger import Ledger


def build_balance_history(transactions: DataFrame) -> DataFrame:
    """Return one row per address and day with a balance change, valid until the next change."""
    date_window = Window.partitionBy("address").orderBy("valid_from")
    return (
        native_legs(transactions)
        .groupBy("address", utc_date().alias("valid_from"))
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
        .select(
            "address",
            "valid_from",
            lead("valid_from").over(date_window).alias("valid_to"),
            "change",
            F.sum("change").over(date_window).alias("balance"),
        )
    )


def native_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily native balance snapshots as validity periods per address."""
    return build_balance_history(Ledger(spark, data_dir).transactions)


def build_account_statements(transactions: DataFrame) -> DataFrame:
    """Return numbered statement lines per address. A self-transfer is one line with zero change."""
    is_self_transfer = col("from_address").eqNullSafe(col("to_address"))
    sort_keys = ["block_timestamp", "transaction_index", "transaction_hash"]
    change = when(is_self_transfer, 0).otherwise(col("change"))

    def expand_to_entries(df: DataFrame) -> DataFrame:
        legs = native_legs(df).where(~is_self_transfer | (col("sign") == CREDIT))
        return legs.select("address", *sort_keys, change.alias("change"))

    transactions_with_value = deduplicate_transactions(transactions).where(
        "value IS NOT NULL"
    )
    lines = with_window_measures(
        transactions_with_value.select(
            "from_address", "to_address", "value", *sort_keys
        ),
        ["address"],
        sort_keys,
        expand=expand_to_entries,
        fan_out=2,
        line=RowNumber(),
        balance=RunningSum("change"),
    )
    return lines.select(
        "address", "line", "transaction_hash", "block_timestamp", "change", "balance"
    )


def address_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's native transactions with a running balance."""
    return build_account_statements(Ledger(spark, data_dir).transactions)


def get_balances_as_of(transactions: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each ``lookup_id``, return the balance of ``address`` just before the timestamp ``at``.

    Lookups and balance changes are unioned into one timeline per address instead of joined, so an
    address with n changes and m lookups produces n + m rows rather than n * m.
    """
    legs = native_legs(transactions).selectExpr(
        "address", "block_timestamp AS at", "change"
    )
    matched_legs = skew_join(legs, lookups, "address", "semi")
    changes = matched_legs.groupBy("address", "at").agg(
        F.sum("change").alias("change"), lit(True).alias("is_change")
    )
    lookup_events = lookups.withColumns({"change": lit(0), "is_change": lit(False)})
    timeline = with_window_measures(
        lookup_events.unionByName(changes, allowMissingColumns=True),
        ["address"],
        ["at", "is_change", "lookup_id"],
        balance=RunningSum("change"),
        last_activity=RunningMax(when(col("is_change"), col("at"))),
    )
    lookup_results = timeline.where("NOT is_change")
    return lookup_results.select("lookup_id", "address", "balance", "last_activity")


def balance_at_lookup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the native balance for each address lookup as of its request time."""
    ledger = Ledger(spark, data_dir)
    lookups = ledger.table("address_lookups").select(
        "lookup_id",
        normalize_address("search_text").alias("address"),
        col("requested_at").alias("at"),
    )
    return get_balances_as_of(ledger.transactions, lookups)


def get_top_balances(transactions: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` positive balances, each with its share of all positive balances."""
    holders = (
        native_legs(transactions)
        .groupBy("address")
        .agg(F.sum("change").alias("balance"))
        .where("balance > 0")
    )
    circulating_supply = holders.select(F.sum(col("balance").cast("double"))).scalar()
    sort_keys = [desc("balance"), "address"]
    return (
        holders.orderBy(*sort_keys)
        .limit(size)
        .select(
            row_number().over(Window.orderBy(*sort_keys)).alias("position"),
            "address",
            "balance",
            amounts.to_coins("balance").alias("coins"),
            (col("balance").cast("double") / circulating_supply).alias("share"),
        )
    )


def native_rich_list(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DAILY_RUN_DATE,
    *,
    size: int = 1000
) -> DataFrame:
    """Return the largest native coin holders, based on transactions before the run date."""
    return get_top_balances(
        Period.before(run_date).of(Ledger(spark, data_dir).transactions), size
    )


def compute_monthly_balances(transactions: DataFrame, month: date) -> DataFrame:
    """Compute the average, lowest, highest and last daily closing balance in the date's month.

    Each closing balance is weighted by its duration in days, so days without activity need no rows.
    """
    month_start = month.replace(day=1)
    days_in_month = calendar.monthrange(month_start.year, month_start.month)[1]
    next_month_start = month_start + days_in_month * DAY
    date_window = Window.partitionBy("address").orderBy("day")
    closing_balances = (
        native_legs(Period.before(next_month_start).of(transactions))
        .groupBy("address", greatest(utc_date(), lit(month_start)).alias("day"))
        .agg(F.sum("change").alias("change"))
        .withColumn("balance", F.sum("change").over(date_window))
        .withColumn(
            "lasts",
            datediff(
                coalesce(lead("day").over(date_window), lit(next_month_start)), "day"
            ),
        )
    )
    initial_zero_balance = when(F.min("day") > month_start, 0)
    monthly_stats = closing_balances.groupBy("address").agg(
        F.sum(col("balance") * col("lasts")).alias("average"),
        least(F.min("balance"), initial_zero_balance).alias("lowest"),
        greatest(F.max("balance"), initial_zero_balance).alias("highest"),
        F.sum("change").alias("closing"),
    )
    return monthly_stats.withColumn(
        "average", amounts.divide_decimal("average", days_in_month)
    )


def native_monthly_balance(
    spark: SparkSession, data_dir: str, month_date: date | str = REPORT_MONTH
) -> DataFrame:
    """Return each address's average, lowest and highest daily closing balance for one month."""
    return compute_monthly_balances(
        Ledger(spark, data_dir).transactions, as_date(month_date)
    )


def compute_coin_ages(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute the unspent amount and age of each address's daily lots using FIFO accounting."""
    # All debits are aggregated into one row with a null date, which sorts before every lot.
    lot_date = when(col("sign") == CREDIT, utc_date()).alias("received_on")
    fifo_window = Window.partitionBy("address").orderBy(asc_nulls_first("received_on"))
    return (
        native_legs(filter_payments(Period.before(as_of).of(transactions)))
        .groupBy("address", lot_date)
        .agg(F.sum("change").alias("change"))
        .withColumn("remaining", least("change", F.sum("change").over(fifo_window)))
        .where("remaining > 0")
        .withColumn("age_days", datediff(lit(as_of), "received_on"))
        .drop("change")
    )


def native_coin_age(
    spark: SparkSession, data_dir: str, run_date: date | str = DAILY_RUN_DATE
) -> DataFrame:
    """Split each native balance by the day its coins were received, to show dormant holdings."""
    return compute_coin_ages(Ledger(spark, data_dir).transactions, as_date(run_date))
