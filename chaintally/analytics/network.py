"""Network-wide activity reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    isnull,
    sort_array,
    struct,
    when,
)

from chaintally.functions import amounts
from chaintally.functions.times import utc_date, utc_week
from chaintally.operators.deliveries import (
    deduplicate_transactions,
    deduplicate_transfers,
)
from chaintally.operators.legs import explode_non_null_sides
from chaintally.operators.ordered import with_median_flag
from chaintally.sources.ledger import Ledger


def compute_daily_stats(transactions: DataFrame) -> DataFrame:
    """Compute counts, volume, active and new addresses and exact median gas price per UTC date."""
    dated_transactions = transactions.withColumn("block_date", utc_date())
    sum_columns = ("transactions", "failed", "creations", "volume")
    stats_by_price = dated_transactions.groupBy("block_date", "gas_price").agg(
        count("*").alias("transactions"),
        count_if(col("receipt_status") == 0).alias("failed"),
        count_if(isnull("to_address")).alias("creations"),
        amounts.sum_decimal("value").alias("volume"),
        count("gas_price").alias("priced"),
    )
    flagged_stats = with_median_flag(
        stats_by_price, ["block_date"], "gas_price", "priced"
    )
    daily_totals = flagged_stats.groupBy("block_date").agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        F.min(when(col("is_median"), col("gas_price"))).alias("median_gas_price"),
    )
    first_seen_date = F.min("block_date").over(Window.partitionBy("address"))
    address_counts = (
        explode_non_null_sides(dated_transactions)
        .select("address", "block_date")
        .distinct()
        .withColumn("is_new", col("block_date") == first_seen_date)
        .groupBy("block_date")
        .agg(
            count("*").alias("active_addresses"),
            count_if("is_new").alias("new_addresses"),
        )
    )
    return (
        daily_totals.join(address_counts, "block_date", "left")
        .fillna(0, ["active_addresses", "new_addresses"])
        .select(
            "block_date",
            *sum_columns,
            "active_addresses",
            "new_addresses",
            "median_gas_price",
        )
    )


def network_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for the daily network charts."""
    return compute_daily_stats(Ledger(spark, data_dir).transactions)


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Group senders into cohorts by first active week and compute each one's weekly retention."""
    cohort_week = F.min("week").over(Window.partitionBy("from_address"))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        transactions.where("from_address IS NOT NULL")
        .select("from_address", utc_week().alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active"))
        # The whole cohort is active in its first week, so the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max("active").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def address_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many senders stay active in the weeks after their first transaction."""
    return compute_cohort_retention(Ledger(spark, data_dir).transactions)


def join_transactions_with_transfers(
    transactions: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return one row per transaction hash in either log, with a sorted array of its transfers."""
    transfer = struct(
        "log_index", "token_address", "from_address", "to_address", "value"
    )
    nested_transfers = (
        deduplicate_transfers(transfers)
        .groupBy("transaction_hash")
        .agg(sort_array(collect_list(transfer)).alias("transfers"))
    )
    return (
        deduplicate_transactions(transactions)
        .join(nested_transfers, "transaction_hash", "full")
        .select(
            "transaction_hash",
            col("loaded_at").isNotNull().alias("found"),
            "from_address",
            "to_address",
            "value",
            coalesce("transfers", array()).alias("transfers"),
        )
    )


def transaction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its token transfers, for the transaction page."""
    ledger = Ledger(spark, data_dir)
    return join_transactions_with_transfers(ledger.transactions, ledger.transfers)
