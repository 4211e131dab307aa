"""Streaming sliding-window and session aggregations that handle late-arriving data."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from chaintally.functions import amounts
from chaintally.functions.addresses import is_zero_address
from chaintally.functions.times import (
    DAY,
    days_around,
    utc_timestamp_literal,
    to_micros,
    time_bucket_index,
    utc_date,
)
from chaintally.operators.membership import prefilter_by_keys
from chaintally.streaming.runner import StreamJob
from chaintally.streaming.sinks import (
    DatePartitionedTable,
    UpsertTable,
    collect_distinct_days,
)

WINDOW_LENGTH = timedelta(hours=24)
WINDOW_SLIDE = timedelta(hours=6)
WINDOW_KEYS = ("token_address", "window_start")

SESSION_GAP = timedelta(minutes=30)
# Table snapshots are sorted by these keys, so a batch can skip sessions that ended long ago.
SESSION_KEYS = ("last_at", "first_at", "address")


def slot_counts(transfers: DataFrame) -> DataFrame:
    """Pre-aggregate transfer and mint counts per token, receiver and slot (one slide interval)."""
    slot = time_bucket_index("block_timestamp", WINDOW_SLIDE).alias("slot")
    block_date = utc_date().alias("block_date")
    return transfers.groupBy("token_address", "to_address", slot, block_date).agg(
        count("*").alias("transfers"),
        count_if(is_zero_address("from_address")).alias("mints"),
    )


def window_counts(slots: DataFrame, batch_id: int) -> DataFrame:
    """Compute the metrics for every window that contains a slot from the given batch.

    Each receiver is counted in its first slot within a window. The receiver's previous slot is
    enough to determine this, which avoids shuffling each receiver once per window.
    """
    receiver_window = Window.partitionBy("token_address", "to_address").orderBy("slot")
    start_slots = sequence(col("slot") - WINDOW_LENGTH // WINDOW_SLIDE + 1, "slot")
    window_start = timestamp_micros(col("first_slot") * to_micros(WINDOW_SLIDE))
    is_first_occurrence = expr(
        "to_address IS NOT NULL AND (previous >= first_slot) IS NOT TRUE"
    )
    return (
        slots.withColumn("previous", lag("slot").over(receiver_window))
        .withColumn("first_slot", explode(start_slots))
        .groupBy("token_address", window_start.alias("window_start"))
        .agg(
            F.sum("transfers").alias("transfers"),
            F.sum("mints").alias("mints"),
            count_if(is_first_occurrence).alias("receivers"),
            F.max("batch_id").alias("batch_id"),
        )
        .where(col("batch_id") == batch_id)
        .drop("batch_id")
    )


def _update_windows(
    slots: DatePartitionedTable, windows: UpsertTable, batch: DataFrame, batch_id: int
) -> None:
    days = collect_distinct_days(batch, utc_date())
    slots.append(slot_counts(batch), batch_id, days)
    candidate_slots = slots.read(days_around(days, WINDOW_LENGTH))
    affected_slots = prefilter_by_keys(
        candidate_slots,
        candidate_slots.where(col("batch_id") == batch_id),
        "token_address",
    )
    windows.upsert(window_counts(affected_slots, batch_id), batch_id)


def stream_token_activity(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count transfers, mints and exact distinct receivers per token and sliding 24-hour window."""
    job = StreamJob(spark, data_dir, output_dir, "token_activity")
    transfers = job.source(
        "token_transfers",
        "token_address",
        "from_address",
        "to_address",
        "block_timestamp",
    )
    slots = DatePartitionedTable(
        job.folder / "slots", slot_counts(transfers).schema, "block_date"
    )
    schema = window_counts(slots.read(days=[]), 0).schema
    windows = UpsertTable(job.folder / "table", schema, WINDOW_KEYS)
    job.run(transfers, partial(_update_windows, slots, windows))
    return windows.read()


def build_partial_sessions(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate per sender and ``SESSION_GAP`` slot, whose rows always share a session."""
    slot = time_bucket_index("block_timestamp", SESSION_GAP).alias("slot")
    partial_sessions = transactions.groupBy(
        col("from_address").alias("address"), slot
    ).agg(
        F.min("block_timestamp").alias("first_at"),
        F.max("block_timestamp").alias("last_at"),
        count("*").alias("transactions"),
        amounts.sum_decimal("value").alias("value_sent"),
    )
    return partial_sessions.drop("slot")


def _assign_session_ids(partial_sessions: DataFrame) -> DataFrame:
    """Assign the same ``session`` ID to partial sessions that overlap or are within the gap.

    Even a high-volume sender has at most a few partial sessions per hour.
    """
    address_window = Window.partitionBy("address").orderBy(
        "first_at", "last_at", "stored"
    )
    max_previous_end = F.max("last_at").over(
        address_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = unix_micros("first_at") - unix_micros(
        max_previous_end
    ) > to_micros(SESSION_GAP)
    session_id = count_if("begins").over(
        address_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return partial_sessions.withColumn("begins", is_session_start).withColumn(
        "session", session_id
    )


def session_changes(
    partial_sessions: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Return new, extended and merged sessions, plus superseded ones flagged as ``replaced``."""
    span = struct("first_at", "last_at")
    combined = partial_sessions.withColumn("stored", lit(False)).unionByName(
        stored_sessions.withColumn("stored", lit(True))
    )
    return (
        _assign_session_ids(combined)
        .groupBy("address", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("transactions").alias("transactions"),
            F.sum("value_sent").alias("value_sent"),
            collect_list(when(col("stored"), span)).alias("old_spans"),
            bool_and("stored").alias("unchanged"),
        )
        .where("NOT unchanged")
        .select(
            "*", posexplode(array_prepend("old_spans", span)).alias("index", "span")
        )
        .selectExpr(
            "address", "span.*", "transactions", "value_sent", "index > 0 AS replaced"
        )
    )


def _update_sessions(sessions: UpsertTable, batch: DataFrame, batch_id: int) -> None:
    days = collect_distinct_days(batch, utc_date())
    if not days:
        return
    candidate_sessions = sessions.read(before=batch_id).where(
        (col("last_at") >= utc_timestamp_literal(min(days)) - SESSION_GAP)
        & (col("first_at") <= utc_timestamp_literal(max(days) + DAY) + SESSION_GAP)
    )
    senders = batch.select(col("from_address").alias("address"))
    changes = session_changes(
        build_partial_sessions(batch),
        prefilter_by_keys(candidate_sessions, senders, "address"),
    )
    sessions.upsert(changes, batch_id, remove=col("replaced"))


def stream_sender_sessions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each sender's transactions with a maximum inactivity gap of 30 minutes."""
    job = StreamJob(spark, data_dir, output_dir, "sender_sessions")
    transactions = job.source(
        "native_transactions", "from_address", "value", "block_timestamp"
    )
    with_sender = transactions.where("from_address IS NOT NULL")
    sessions = UpsertTable(
        job.folder / "table", build_partial_sessions(with_sender).schema, SESSION_KEYS
    )
    job.run(with_sender, partial(_update_sessions, sessions))
    return sessions.read()
