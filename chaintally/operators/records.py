"""Parsing and validation of staging rows exported as JSON records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from chaintally.functions.amounts import is_amount
from chaintally.sources.json_records import decode_objects
from chaintally.sources.schemas import NATIVE_RECORD_FIELDS, TRANSFER_RECORD_FIELDS

ACCEPTED = "accepted"


def decode_records(records: DataFrame) -> DataFrame:
    """Decode and validate records from any feed.

    ``subject`` and ``value`` hold the address and its signed balance change for the native feed,
    and the token address and transfer value for other feeds. ``status`` is the first match among
    'unreadable', 'incomplete', 'bad_amount' and 'accepted'.
    """
    is_native = col("feed") == "native"
    parsed = decode_objects(
        records, "record", [*NATIVE_RECORD_FIELDS, *TRANSFER_RECORD_FIELDS]
    )
    normalized = parsed.withColumns(
        {
            "subject": when(is_native, col("address")).otherwise(col("token_address")),
            "value": when(is_native, col("balance")).otherwise(col("value")),
        }
    )
    status = (
        when(~col("readable"), "unreadable")
        .when(isnull("subject") | isnull("value"), "incomplete")
        .when(
            col("feed").isin("native", "fungible") & ~is_amount("value"), "bad_amount"
        )
        .otherwise(ACCEPTED)
    )
    return normalized.select(
        *records.columns,
        status.alias("status"),
        "subject",
        "value",
        "from_address",
        "to_address"
    )
