"""NFT ownership history and sale prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct, when

from chaintally.functions import amounts
from chaintally.functions.addresses import is_zero_address
from chaintally.functions.times import utc_week
from chaintally.operators.deliveries import (
    deduplicate_transactions,
    deduplicate_transfers,
)
from chaintally.operators.holdings import net_positions
from chaintally.operators.legs import id_legs, explode_token_ids
from chaintally.operators.ordered import (
    Lead,
    Lag,
    RowNumber,
    with_window_measures,
    with_median_flag,
)
from chaintally.operators.registry import (
    NFT_FLAG,
    prepare_token_join,
    flagged_tokens,
    filter_registered,
)
from chaintally.sources.ledger import Ledger

NFT_KEYS = ("token_address", "token_id")
TRANSFER_ORDER = ("block_timestamp", "log_index", "transaction_hash")


def _select_delivery_records(
    transfers: DataFrame, contracts: DataFrame, *columns: str
) -> DataFrame:
    """Select the event key, load time and an ``nft`` struct of ``columns`` (null for non-NFT rows).

    Non-NFT rows can't be filtered out before deduplication, as one of them may be an event's first
    delivery. Leaving their struct null keeps the shuffle small.
    """
    collections = (
        flagged_tokens(contracts, NFT_FLAG).distinct().withColumn("is_nft", lit(True))
    )
    nft_struct = when(col("is_nft"), struct(*columns)).alias("nft")
    flagged_transfers = prepare_token_join(transfers).join(collections, "left")
    return flagged_transfers.select(
        "transaction_hash", "log_index", "loaded_at", nft_struct
    )


def get_nft_transfers(ledger: Ledger) -> DataFrame:
    """Return one row per token ID in each deduplicated transfer of a registered collection."""
    columns = (
        "token_address",
        "from_address",
        "to_address",
        "value",
        "block_timestamp",
    )
    events = deduplicate_transfers(
        _select_delivery_records(ledger.transfers, ledger.contracts, *columns)
    )
    transfers = events.where("nft IS NOT NULL").select(
        "transaction_hash", "log_index", "nft.*"
    )
    return explode_token_ids(transfers).select(
        *NFT_KEYS, *TRANSFER_ORDER, "from_address", "to_address"
    )


def nft_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NFT holdings in long format: received, sent and net per address and token ID."""
    ledger = Ledger(spark, data_dir)
    return net_positions(
        id_legs(filter_registered(ledger.transfers, ledger.contracts, NFT_FLAG))
    )


def get_current_owners(nft_transfers: DataFrame) -> DataFrame:
    """Return the recipient of each NFT's latest transfer."""
    latest_transfer = F.max(struct(*TRANSFER_ORDER, "to_address"))
    latest_per_nft = nft_transfers.groupBy(*NFT_KEYS).agg(
        latest_transfer.alias("last"), count("*").alias("moves")
    )
    return latest_per_nft.select(
        *NFT_KEYS,
        col("last.to_address").alias("owner"),
        col("last.block_timestamp").alias("since"),
        is_zero_address("last.to_address").alias("burned"),
        "moves",
    )


def nft_current_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current owner of every NFT, based on its latest transfer."""
    return get_current_owners(get_nft_transfers(Ledger(spark, data_dir)))


def build_ownership_periods(nft_transfers: DataFrame) -> DataFrame:
    """Build one numbered period per transfer; ``returned`` flags a repeat owner of the NFT."""
    numbered_transfers = with_window_measures(
        nft_transfers.drop("from_address"),
        NFT_KEYS,
        TRANSFER_ORDER,
        period=RowNumber(),
        held_to=Lead("block_timestamp"),
    )
    periods = numbered_transfers.selectExpr(
        *NFT_KEYS,
        "period",
        "to_address AS owner",
        "block_timestamp AS held_from",
        "held_to",
    )
    numbered_by_owner = with_window_measures(
        periods, [*NFT_KEYS, "owner"], ["period"], turn=RowNumber()
    )
    return numbered_by_owner.withColumn(
        "returned", expr("owner IS NOT NULL AND turn > 1")
    ).drop("turn")


def nft_ownership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provenance of every NFT as ownership periods."""
    return build_ownership_periods(get_nft_transfers(Ledger(spark, data_dir)))


def find_custody_breaks(nft_transfers: DataFrame) -> DataFrame:
    """Find transfers whose sender differs from the previous recipient, where both are non-null."""
    with_expected_sender = with_window_measures(
        nft_transfers, NFT_KEYS, TRANSFER_ORDER, expected_sender=Lag("to_address")
    )
    return with_expected_sender.where("from_address != expected_sender").select(
        *NFT_KEYS,
        "transaction_hash",
        "log_index",
        "block_timestamp",
        "expected_sender",
        col("from_address").alias("actual_sender"),
    )


def nft_custody_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the NFT log: transfers not sent by the NFT's previous recipient."""
    return find_custody_breaks(get_nft_transfers(Ledger(spark, data_dir)))


def sales(
    transactions: DataFrame, transfers: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return single-transfer transactions whose sender pays native coin and receives NFTs."""
    single_transfers = (
        _select_delivery_records(transfers, contracts, "token_address", "to_address")
        .groupBy("transaction_hash")
        .agg(
            (F.min("log_index") == F.max("log_index")).alias("is_alone"),
            min_by("nft", "loaded_at").alias("nft"),
        )
        .where("is_alone AND nft IS NOT NULL")
    )
    return (
        deduplicate_transactions(transactions)
        .where("value > 0")
        .join(single_transfers, "transaction_hash")
        .where("nft.to_address = from_address")
        .selectExpr(
            "transaction_hash", "nft.token_address", "block_timestamp", "value AS price"
        )
    )


def compute_weekly_prices(nft_sales: DataFrame) -> DataFrame:
    """Compute sale count, floor price, exact median price and volume per collection and week."""
    group_keys = ["token_address", "week"]
    price_counts = nft_sales.groupBy(
        "token_address", utc_week().alias("week"), "price"
    ).count()
    return (
        with_median_flag(price_counts, group_keys, "price", "count")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("sales"),
            F.min("price").alias("floor_price"),
            F.min(when(col("is_median"), col("price"))).alias("median_price"),
            amounts.sum_decimal(col("price") * col("count")).alias("volume"),
        )
    )


def nft_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly floor price, median price and volume per NFT collection."""
    ledger = Ledger(spark, data_dir)
    return compute_weekly_prices(
        sales(ledger.transactions, ledger.transfers, ledger.contracts)
    )
