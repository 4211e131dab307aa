"""Jobs for the second task of a two-task pipeline that reads from and loads into a warehouse.

These jobs consume staged rows exported as JSON records and write the result as CSV files, from
which the snapshot table is loaded. They read the ``staged_records`` table, or JSON Lines files if
``records_dir`` is set.

* The ``staged_json`` jobs start from an empty state, like a full rebuild.
* The **daily batches** start from the published snapshot for the start date, or from the opening
  snapshot if the store is empty, and publish the snapshot for the end date. Retries are idempotent.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from chaintally.defaults import FIRST_BATCH_DATE, OPENING_DATE
from chaintally.functions.times import Period
from chaintally.functions.token_ids import has_ids
from chaintally.operators.legs import with_amount
from chaintally.operators.records import ACCEPTED, decode_records
from chaintally.operators.sizing import choose_partition_count
from chaintally.plans.assets import FUNGIBLE, NATIVE, NFT, AssetClass
from chaintally.plans.runs import QUARANTINE_TABLE, SnapshotRuns
from chaintally.session import run_concurrently
from chaintally.sources.files import (
    log_preview,
    read_csv,
    read_lines,
    replace_table,
    write_csv,
)
from chaintally.sources.folders import Folder, output_folder
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import Scratch, leaves_no_scratch
from chaintally.sources.snapshots import Origin, VersionedOutput, publish_table

# Holds a daily batch's token ID lists as loaded from its CSV files.
LOADED_HOLDINGS_TABLE = "loaded_holdings"


def _read_feed(ledger: Ledger, asset: AssetClass, records_dir: str | None) -> DataFrame:
    if records_dir is None:
        return ledger.table("staged_records").where(col("feed") == asset.name)
    return read_lines(Folder(ledger.spark, str(records_dir))).withColumn(
        "feed", lit(asset.name)
    )


def _records_to_legs(asset: AssetClass, records: DataFrame) -> DataFrame:
    """Convert records to legs. Native records are already signed legs; the rest are transfers."""
    if asset is NATIVE:
        return with_amount(records).withColumnRenamed("subject", "address")
    return asset.legs(records.withColumnRenamed("subject", "token_address"))


def _split_legs_and_rejects(
    feed: DataFrame, asset: AssetClass
) -> tuple[DataFrame, DataFrame]:
    """Return the legs of a feed's valid records, and the rejected records with their ``status``."""
    is_valid = col("status") == ACCEPTED
    status = when(is_valid & ~has_ids("value"), "no_ids").otherwise(col("status"))
    records = decode_records(feed).withColumn("status", status)
    rejected = records.where(~is_valid).select(*feed.columns, "status")
    return _records_to_legs(asset, records.where(is_valid)), rejected


def _round_trip_csv(state: DataFrame, asset: AssetClass, scratch: Scratch) -> DataFrame:
    """Write the state to headerless CSV files and read it back as string columns."""
    export_df = asset.as_text(state)
    csv_folder = scratch.new_folder()
    write_csv(export_df, csv_folder)
    # CSV reads empty strings as null. Keys are never null, so their empty strings can be restored.
    keys = [name for name in export_df.columns if name in asset.keys]
    return read_csv(csv_folder, export_df.columns).fillna("", keys)


def aggregate_records(feed: DataFrame, asset: AssetClass, output: Folder) -> DataFrame:
    """Aggregate a feed's valid records into a published snapshot and quarantine the rest."""
    legs, rejected = _split_legs_and_rejects(feed, asset)
    draft = VersionedOutput(output / f"{asset.name}_from_records").draft()
    with Scratch(output.spark) as scratch:
        writes = [
            partial(_round_trip_csv, asset.settle(legs), asset, scratch),
            partial(replace_table, rejected, draft / QUARANTINE_TABLE),
        ]
        loaded_df, _ = run_concurrently(output.spark, writes)
        snapshot = publish_table(loaded_df, draft, "snapshot")
    log_preview(snapshot, f"{asset.name} snapshot from records")
    return snapshot


def _publish_batch(runs: SnapshotRuns, period: Period, feed: DataFrame) -> None:
    asset, tables = runs.asset, {}
    if runs.store.dates():
        previous_state = runs.state(period.start)
        origin = runs.origin(period.start)
        buckets = runs.buckets(period.start)
    else:
        previous_state = runs.inherited_state()
        origin = Origin(opened_on=period.start)
        buckets = choose_partition_count(runs.ledger.table(asset.opening_table), feed)
        tables = runs.opening_quarantine()
    legs, tables[QUARANTINE_TABLE] = _split_legs_and_rejects(feed, asset)
    state = asset.apply(
        previous_state, asset.net_changes(legs).repartition(buckets, *asset.keys)
    )
    with Scratch(feed.sparkSession) as scratch:
        if asset.text_columns:
            # ID lists omit the count per ID, which the next run needs, so store both.
            state = scratch.save(state)
            tables[LOADED_HOLDINGS_TABLE] = _round_trip_csv(state, asset, scratch)
        else:
            state = _round_trip_csv(state, asset, scratch)
        runs.replace(
            period.end, state, buckets, replace(origin, fed_by_records=True), **tables
        )


def apply_records(
    runs: SnapshotRuns, period: Period, records_dir: str | None
) -> DataFrame:
    """Apply a feed's records to the period's start snapshot and publish its end snapshot.

    Raises ``MissingSnapshotError`` if the store has snapshots but none for the period's start.
    """
    if not runs.store.has(period.end):
        _publish_batch(runs, period, _read_feed(runs.ledger, runs.asset, records_dir))
    holdings = runs.side_tables(period.end, LOADED_HOLDINGS_TABLE).get(
        LOADED_HOLDINGS_TABLE
    )
    if holdings is None:
        return runs.deliver(period.end)
    log_preview(holdings, f"{runs.asset.name} snapshot of {period.end}")
    return holdings


def staged_json_native_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    records_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate exported signed native balance deltas into the balance table."""
    feed = _read_feed(Ledger(spark, data_dir), NATIVE, records_dir)
    return aggregate_records(feed, NATIVE, output_folder(spark, output_dir))


def staged_json_fungible_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    records_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate exported fungible transfer records into the token balance table."""
    feed = _read_feed(Ledger(spark, data_dir), FUNGIBLE, records_dir)
    return aggregate_records(feed, FUNGIBLE, output_folder(spark, output_dir))


def staged_json_nft_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    records_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate exported NFT transfer records into the holdings table. Empty lists load as null."""
    feed = _read_feed(Ledger(spark, data_dir), NFT, records_dir)
    return aggregate_records(feed, NFT, output_folder(spark, output_dir))


@leaves_no_scratch
def native_daily_batch(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = OPENING_DATE,
    end_date: date | str = FIRST_BATCH_DATE,
    *,
    records_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply exported signed native balance deltas to the previous snapshot."""
    runs = SnapshotRuns.open(NATIVE, spark, data_dir, output_dir)
    return apply_records(runs, Period.between(start_date, end_date), records_dir)


@leaves_no_scratch
def fungible_daily_batch(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = OPENING_DATE,
    end_date: date | str = FIRST_BATCH_DATE,
    *,
    records_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply exported fungible transfer records to the previous snapshot."""
    runs = SnapshotRuns.open(FUNGIBLE, spark, data_dir, output_dir)
    return apply_records(runs, Period.between(start_date, end_date), records_dir)


@leaves_no_scratch
def nft_daily_batch(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = OPENING_DATE,
    end_date: date | str = FIRST_BATCH_DATE,
    *,
    records_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply exported NFT transfer records to the previous snapshot. Empty lists load as null."""
    runs = SnapshotRuns.open(NFT, spark, data_dir, output_dir)
    return apply_records(runs, Period.between(start_date, end_date), records_dir)
