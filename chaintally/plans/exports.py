"""File exports for downstream systems. Each job reads its output back and returns it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, size

from chaintally.operators.portfolio import encode_documents, build_portfolio_entries
from chaintally.operators.skew import SkewedRows
from chaintally.sources.files import (
    read_csv,
    read_json_lines,
    write_csv,
    write_json_lines,
)
from chaintally.sources.folders import output_folder
from chaintally.sources.ledger import Ledger
from chaintally.sources.schemas import TRANSFER_RECORD_FIELDS
from chaintally.sources.snapshots import VersionedOutput, publish_table


def transfer_json_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export token transfers as JSON Lines in the staging format, which omits null fields.

    Each line is read back as a string map so that ``members`` counts the fields actually written.
    """
    folder = output_folder(spark, output_dir) / "transfers_json"
    write_json_lines(
        Ledger(spark, data_dir).transfers.select(*TRANSFER_RECORD_FIELDS), folder
    )
    record = from_json("value", "map<string, string>", {"mode": "FAILFAST"}).alias(
        "record"
    )
    columns = (col("record")[name].alias(name) for name in TRANSFER_RECORD_FIELDS)
    records = spark.read.text(folder.path).select(record)
    return records.select(*columns, size("record").alias("members"))


def holdings_csv_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export opening NFT holdings with token names as CSV and load them as a string-typed table."""
    ledger = Ledger(spark, data_dir)
    output = output_folder(spark, output_dir)
    holdings = ledger.table("opening_nft")
    metadata = ledger.metadata.select("token_address", "code", "name")
    columns = [*holdings.columns, "code", "name"]
    enriched = SkewedRows(holdings, ["token_address"], spread=["address"]).join(
        metadata, "left"
    )
    csv_folder = output / "holdings_csv"
    write_csv(enriched.select(*columns), csv_folder)
    draft = VersionedOutput(output / "named_holdings").draft()
    return publish_table(read_csv(csv_folder, columns), draft, "holdings")


def portfolio_json_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the opening snapshots as one JSON document per address and asset class."""
    ledger = Ledger(spark, data_dir)
    snapshots = map(ledger.table, ("opening_native", "opening_fungible", "opening_nft"))
    documents = encode_documents(build_portfolio_entries(*snapshots, ledger.metadata))
    folder = output_folder(spark, output_dir) / "portfolio_json"
    write_json_lines(documents, folder)
    return read_json_lines(folder, documents.schema)
