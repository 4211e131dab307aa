"""Deduplication of logs with at-least-once delivery, keeping the first delivery of each event."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chaintally.operators.ordered import top_per_group


def _keep_earliest_loaded(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return top_per_group(events, keys, ["loaded_at"], 1).drop("position")


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the earliest loaded row per transaction hash."""
    return _keep_earliest_loaded(transactions, ["transaction_hash"])


def deduplicate_transfers(transfers: DataFrame) -> DataFrame:
    """Keep the earliest loaded row per transaction hash and log index."""
    return _keep_earliest_loaded(transfers, ["transaction_hash", "log_index"])
