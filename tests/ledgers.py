"""Build small test datasets from hand-written rows. All addresses and hashes are synthetic."""

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaintally.sources.schemas import TABLE_SCHEMAS

BEFORE_FULL_RUN = "2019-04-10 12:00"


def utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def _make_movement(
    sender, receiver, value, block_time: str, loaded: str | None
) -> dict:
    return {
        "transaction_hash": uuid.uuid4().hex,
        "from_address": sender,
        "to_address": receiver,
        "value": value,
        "block_timestamp": utc(block_time),
        "block_number": 1,
        "loaded_at": utc(loaded or block_time),
    }


def transaction(
    sender, receiver, value, block_time=BEFORE_FULL_RUN, loaded=None, **overrides
) -> dict:
    return (
        _make_movement(sender, receiver, value, block_time, loaded)
        | {"transaction_index": 0}
        | overrides
    )


def transfer(
    token, sender, receiver, value, block_time=BEFORE_FULL_RUN, loaded=None, **overrides
) -> dict:
    transfer_fields = {"token_address": token, "log_index": 0}
    return (
        _make_movement(sender, receiver, value, block_time, loaded)
        | transfer_fields
        | overrides
    )


def make_contract(
    address, *, fungible=None, nft=None, loaded="2019-01-01", selectors=()
) -> dict:
    return {
        "address": address,
        "is_erc20": fungible,
        "is_erc721": nft,
        "function_sighashes": selectors,
        "block_timestamp": utc("2019-01-01"),
        "loaded_at": utc(loaded),
    }


def _make_arrow_table(schema_ddl: str, rows: Sequence[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Create a DataFrame via Arrow so that it needs no Python workers."""
    return spark.createDataFrame(_make_arrow_table(schema_ddl, rows))


def _write(path: Path, table: str, rows: Sequence[dict | tuple]) -> None:
    pq.write_table(_make_arrow_table(TABLE_SCHEMAS[table], rows), path)


def write_ledger(folder: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    assert set(tables) <= set(TABLE_SCHEMAS)
    for table in TABLE_SCHEMAS:
        _write(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def append_table_files(folder: Path, **tables: Sequence[dict | tuple]) -> None:
    """Append one Parquet file to the folder of each given table."""
    for table, rows in tables.items():
        table_dir = folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        _write(table_dir / f"{uuid.uuid4().hex}.parquet", table, rows)
