"""Streaming jobs that deduplicate, join and route incoming records."""

from datetime import timedelta
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, unix_micros, when

from chaintally.functions.times import days_around, to_micros, utc_date
from chaintally.operators.membership import prefilter_by_keys
from chaintally.operators.records import ACCEPTED, decode_records
from chaintally.operators.skew import two_way_skew_join
from chaintally.sources.scratch import Scratch
from chaintally.streaming.runner import StreamJob
from chaintally.streaming.sinks import (
    AppendTable,
    DatePartitionedTable,
    collect_distinct_days,
)

EVENT_COLUMNS = (
    "transaction_hash",
    "log_index",
    "token_address",
    "from_address",
    "to_address",
    "value",
    "block_timestamp",
)

# A transfer and its transaction are matched if they arrive at most this far apart.
MAX_MATCH_INTERVAL = timedelta(hours=24)


def get_new_distinct_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return distinct rows not in ``existing``, using one shuffle with map-side deduplication."""
    combined = df.withColumn("seen", lit(False)).unionByName(
        existing.withColumn("seen", lit(True))
    )
    deduplicated = combined.groupBy(*df.columns).agg(bool_or("seen").alias("seen"))
    return deduplicated.where("NOT seen").drop("seen")


def _append_new_events(
    table: DatePartitionedTable, batch: DataFrame, batch_id: int
) -> None:
    """Append new events. Duplicates share a block date, so only the batch's dates are scanned."""
    days = collect_distinct_days(batch, "block_date")
    existing = table.read(days, before=batch_id).drop("batch_id")
    table.append(
        get_new_distinct_rows(
            batch, prefilter_by_keys(existing, batch, "transaction_hash")
        ),
        batch_id,
        days,
    )


def stream_transfer_dedup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once token transfer stream into a table with one row per event."""
    job = StreamJob(spark, data_dir, output_dir, "transfer_events")
    events = job.source("token_transfers", *EVENT_COLUMNS).withColumn(
        "block_date", utc_date()
    )
    table = DatePartitionedTable(job.folder / "table", events.schema, "block_date")
    job.run(events, partial(_append_new_events, table))
    return table.read().select(*EVENT_COLUMNS)


def _join_transfers_to_transactions(arrivals: DataFrame, batch_id: int) -> DataFrame:
    """Return the transfer-transaction pairs whose later row arrived in the given batch."""
    transfers = arrivals.where("is_transfer").select(
        "transaction_hash", "log_index", "token_address", "loaded_at", "batch_id"
    )
    transactions = arrivals.where("NOT is_transfer").selectExpr(
        "transaction_hash",
        "from_address AS initiator",
        "value AS coin_paid",
        "loaded_at AS other_loaded_at",
        "batch_id AS other_batch_id",
    )
    # Join new transfers to all transactions and stored transfers only to new transactions,
    # so pairs from earlier batches are never joined again.
    is_new_transfer, is_new_transaction = (
        col(name) == batch_id for name in ("batch_id", "other_batch_id")
    )
    join_flags = when(is_new_transaction, lit([True, False])).otherwise(lit([True]))
    arrival_gap_micros = F.abs(
        unix_micros("loaded_at") - unix_micros("other_loaded_at")
    )
    return (
        two_way_skew_join(
            transfers.withColumn("transfer_is_new", is_new_transfer),
            transactions.withColumn("transfer_is_new", explode(join_flags)),
            "transaction_hash",
            "transfer_is_new",
        )
        .where(arrival_gap_micros <= to_micros(MAX_MATCH_INTERVAL))
        .select(
            "transaction_hash", "log_index", "token_address", "initiator", "coin_paid"
        )
    )


def _append_matches(
    waiting: DatePartitionedTable, pairs: AppendTable, batch: DataFrame, batch_id: int
) -> None:
    # Every step reuses the batch. Persist it to disk because it can be arbitrarily large.
    batch.persist(StorageLevel.DISK_ONLY)
    try:
        days = collect_distinct_days(batch, "loaded_on")
        waiting.append(batch, batch_id, days)
        candidates = waiting.read(
            days_around(days, MAX_MATCH_INTERVAL), before=batch_id
        )
        prefiltered = prefilter_by_keys(candidates, batch, "transaction_hash")
        with Scratch(candidates.sparkSession) as scratch:
            # The join scans its input several times, so materialize it to avoid refiltering.
            previous_arrivals = (
                candidates if prefiltered is candidates else scratch.save(prefiltered)
            )
            arrivals = previous_arrivals.unionByName(
                batch.withColumn("batch_id", lit(batch_id))
            )
            pairs.append(_join_transfers_to_transactions(arrivals, batch_id), batch_id)
    finally:
        batch.unpersist()


def stream_transfer_initiators(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join each token transfer to its transaction to find the initiator, in any arrival order."""
    job = StreamJob(spark, data_dir, output_dir, "transfer_initiators")
    common_columns = ("transaction_hash", "loaded_at")
    transfers = job.source(
        "token_transfers", *common_columns, "log_index", "token_address"
    )
    transactions = job.source(
        "native_transactions", *common_columns, "from_address", "value"
    )
    arrivals = (
        transfers.withColumn("is_transfer", lit(True))
        .unionByName(
            transactions.withColumn("is_transfer", lit(False)), allowMissingColumns=True
        )
        .withColumn("loaded_on", utc_date("loaded_at"))
    )
    join_buffer = DatePartitionedTable(
        job.folder / "arrivals", arrivals.schema, "loaded_on"
    )
    pairs = AppendTable(
        job.folder / "table",
        _join_transfers_to_transactions(join_buffer.read(days=[]), 0).schema,
    )
    job.run(arrivals, partial(_append_matches, join_buffer, pairs))
    return pairs.read()


def stream_staged_json_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse exported JSON into a table partitioned by feed, storing rejects as raw dead letters."""
    job = StreamJob(spark, data_dir, output_dir, "ingested_records")
    records = decode_records(
        job.source("staged_records", "record_id", "feed", "record")
    )
    accepted = AppendTable(
        job.folder / "accepted", records.drop("record").schema, ["feed"]
    )
    dead_letters = AppendTable(job.folder / "dead_letters", records.schema)
    is_accepted = col("status") == ACCEPTED

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            accepted.append(batch.where(is_accepted).drop("record"), batch_id)
            dead_letters.append(batch.where(~is_accepted), batch_id)
        finally:
            batch.unpersist()

    job.run(records, route_batch)
    # Empty partition values are read back as null. The feed is never null, so restore them.
    ingested = accepted.read().fillna({"feed": ""})
    ingested = ingested.unionByName(dead_letters.read(), allowMissingColumns=True)
    return ingested.select("record_id", "feed", "status", "subject", "value")
