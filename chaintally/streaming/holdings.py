"""Streaming aggregations that maintain balances, NFT positions and NFT owners."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from chaintally.analytics.nft import TRANSFER_ORDER, NFT_KEYS
from chaintally.functions.amounts import is_amount
from chaintally.operators.balances import compute_balances
from chaintally.operators.holdings import HOLDER_KEYS, POSITION_KEYS
from chaintally.operators.legs import (
    amount_legs,
    id_legs,
    explode_token_ids,
    native_amount_legs,
)
from chaintally.operators.registry import FUNGIBLE_FLAG, NFT_FLAG, filter_registered
from chaintally.session import run_concurrently
from chaintally.sources.schemas import TRANSFER_RECORD_FIELDS
from chaintally.sources.scratch import leaves_no_scratch
from chaintally.streaming.runner import StreamJob
from chaintally.streaming.sinks import AppendTable, UpsertTable


def _upsert_streaming_aggregate(
    job: StreamJob,
    aggregate: DataFrame,
    keys: tuple[str, ...],
    remove: Column | None = None,
) -> DataFrame:
    """Upsert the rows that each batch changes in a streaming aggregate, and return the table."""
    table = UpsertTable(job.folder / "table", aggregate.schema, keys)
    job.run(aggregate, partial(table.upsert, remove=remove), "update")
    return table.read()


def _read_registered_stream(
    job: StreamJob, flag: str, *extra_columns: str
) -> DataFrame:
    stream = job.source("token_transfers", *TRANSFER_RECORD_FIELDS, *extra_columns)
    return filter_registered(
        stream, job.ledger.contracts, flag, like=job.typical_rows("token_transfers")
    )


def stream_native_balances(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the native balance and last activity timestamp of each address."""
    job = StreamJob(spark, data_dir, output_dir, "live_native_balances")
    columns = ("from_address", "to_address", "value", "block_timestamp")
    legs = native_amount_legs(job.source("native_transactions", *columns))
    balances = compute_balances(
        legs, ["address"], F.max("block_timestamp").alias("last_activity")
    )
    return _upsert_streaming_aggregate(job, balances, ("address",))


@leaves_no_scratch
def stream_fungible_balances(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the balances of registered fungible tokens and quarantine malformed amounts."""
    job = StreamJob(spark, data_dir, output_dir, "live_fungible_balances")
    transfers = _read_registered_stream(
        job, FUNGIBLE_FLAG, "transaction_hash", "log_index"
    )
    malformed = transfers.where(~is_amount("value"))
    quarantine = AppendTable(job.folder / "quarantine", malformed.schema)
    queries = [
        partial(
            _upsert_streaming_aggregate,
            job,
            compute_balances(amount_legs(transfers), HOLDER_KEYS),
            HOLDER_KEYS,
        ),
        partial(job.run, malformed, quarantine.append, name="quarantine"),
    ]
    return run_concurrently(spark, queries)[0]


@leaves_no_scratch
def stream_nft_holdings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the net count per address and NFT, deleting positions that net to zero."""
    job = StreamJob(spark, data_dir, output_dir, "live_nft_holdings")
    legs = id_legs(_read_registered_stream(job, NFT_FLAG))
    net_positions = legs.groupBy(*POSITION_KEYS).agg(F.sum("sign").alias("net"))
    return _upsert_streaming_aggregate(
        job, net_positions, POSITION_KEYS, remove=col("net") == 0
    )


@leaves_no_scratch
def stream_nft_owners(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current owner of each NFT, using on-chain order rather than arrival order."""
    job = StreamJob(spark, data_dir, output_dir, "live_nft_owners")
    latest = F.max(struct(*TRANSFER_ORDER, "loaded_at", "to_address"))
    transfers = explode_token_ids(
        _read_registered_stream(job, NFT_FLAG, *TRANSFER_ORDER, "loaded_at")
    )
    owners = transfers.groupBy(*NFT_KEYS).agg(
        latest["to_address"].alias("owner"), latest["block_timestamp"].alias("since")
    )
    return _upsert_streaming_aggregate(job, owners, NFT_KEYS)
