"""Loading and checking the raw logs before the snapshot jobs read them."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chaintally.defaults import DAILY_RUN_DATE, FULL_RUN_DATE
from chaintally.functions.times import Period, utc_timestamp_literal, utc_date
from chaintally.operators.deliveries import deduplicate_transactions
from chaintally.operators.membership import prefilter_by_keys
from chaintally.operators.sizing import choose_partition_count
from chaintally.operators.validation import fault_counts, split_valid_invalid
from chaintally.session import run_concurrently
from chaintally.sources.buckets import (
    append_bucketed,
    bucket_count,
    read_bucketed,
    write_bucketed,
)
from chaintally.sources.files import read_table, replace_table
from chaintally.sources.folders import Folder, output_folder
from chaintally.sources.ledger import Ledger
from chaintally.sources.schemas import TABLE_SCHEMAS
from chaintally.sources.scratch import leaves_no_scratch
from chaintally.sources.snapshots import VersionedOutput, publish_table

logger = logging.getLogger(__name__)

_DEDUP_KEYS = ["transaction_hash"]
_COVERED_LOAD_MARKER = "_COVERS_LOAD_"
_STORED_COLUMNS = (
    "transaction_hash",
    "block_date",
    "block_timestamp",
    "from_address",
    "to_address",
    "value",
    "loaded_at",
)


class InvalidTransfersError(ValueError):
    """Strict validation found transfers that fail a check."""


def _read_with_load_ids(folder: Folder) -> DataFrame:
    return read_table(
        folder, f"{TABLE_SCHEMAS['native_transactions']}, block_date date, load int"
    )


def read_stored_transactions(folder: Folder) -> DataFrame:
    """The table that ``load_delivery`` fills. A filter on ``block_date`` reads only those days."""
    return _read_with_load_ids(folder).select(*_STORED_COLUMNS)


def _update_key_index(folder: Folder) -> tuple[Folder, int]:
    """The table of the stored hashes, which is bucketed by them, and the last load that it covers.

    That table follows the transactions: it takes up the rows of the loads that it hasn't seen, and
    only then notes those. A stop in between merely lists some hashes twice.
    """
    index = Folder(folder.spark, f"{folder.path}_keys")
    rows = _read_with_load_ids(folder)
    if covered := max(map(int, index.suffixes(_COVERED_LOAD_MARKER)), default=0):
        append_bucketed(
            rows.where(col("load") > covered).select(_DEDUP_KEYS), index, _DEDUP_KEYS
        )
    else:
        buckets = choose_partition_count(rows)
        write_bucketed(
            rows.select(_DEDUP_KEYS).repartition(buckets, *_DEDUP_KEYS),
            index,
            _DEDUP_KEYS,
            buckets,
        )
    index.mark(f"{_COVERED_LOAD_MARKER}{covered + 1}")
    return index, covered + 1


def load_delivery(delivery: DataFrame, folder: Folder) -> None:
    """Add the transactions that the day-partitioned table in ``folder`` doesn't hold yet.

    Stored rows are never rewritten, so a repeated or half-finished load is harmless. The hashes of
    all days are checked, since a transaction that comes again may name another block. They are kept
    in buckets beside the table, so only the delivery is shuffled, however large it is.
    """
    dated = delivery.withColumn("block_date", utc_date()).select(*_STORED_COLUMNS)
    arrived = deduplicate_transactions(dated)
    last_load = 0
    if folder.exists():
        index, last_load = _update_key_index(folder)
        keys = read_bucketed(index, "transaction_hash string", _DEDUP_KEYS)
        arrived = arrived.repartition(bucket_count(index), *_DEDUP_KEYS)
        arrived = arrived.join(
            prefilter_by_keys(keys, delivery, *_DEDUP_KEYS), _DEDUP_KEYS, "anti"
        )
    numbered = arrived.withColumn("load", lit(last_load + 1))
    # Few files per day; unlike a repartition, a rebalance spreads a large day over many tasks.
    numbered.hint("rebalance", "block_date").write.parquet(
        folder.path, "append", "block_date"
    )


def transaction_ingest_upsert(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = FULL_RUN_DATE,
    end_date: date | str = DAILY_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the transaction log, delivery by delivery, into a table with each transaction once.

    The deliveries are the rows that arrived before, during and after the period. The middle one is
    loaded twice, as happens when a sender retries.
    """
    period = Period.between(start_date, end_date)
    log = Ledger(spark, data_dir).transactions
    before = log.where(col("loaded_at") < utc_timestamp_literal(period.start))
    during = log.where(period.contains("loaded_at"))
    after = log.where(col("loaded_at") >= utc_timestamp_literal(period.end))
    folder = output_folder(spark, output_dir) / "transactions"
    for delivery in (before, during, during, after):
        load_delivery(delivery, folder)
    return read_stored_transactions(folder)


@leaves_no_scratch
def transfer_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Split token transfers into a clean table and a quarantine, and return the quarantine.

    With ``strict``, any fault raises ``FaultyTransfersError`` before anything is written.
    """
    ledger = Ledger(spark, data_dir)
    clean, faulty = split_valid_invalid(ledger.transfers, ledger.contracts)
    if strict and (found := dict(fault_counts(faulty).collect())):
        raise InvalidTransfersError(f"transfers per fault: {found}")

    draft = VersionedOutput(
        output_folder(spark, output_dir) / "validated_transfers"
    ).draft()
    writes = [
        partial(replace_table, faulty, draft / "quarantine"),
        partial(replace_table, clean, draft / "clean"),
    ]
    quarantine, _ = run_concurrently(spark, writes)
    counts = publish_table(fault_counts(quarantine), draft, "fault_counts")
    logger.info("transfers per fault: %s", dict(counts.collect()))
    return quarantine.select(
        "transaction_hash", "log_index", "token_address", "value", "faults"
    )
