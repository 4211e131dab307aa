"""Maintenance jobs that sync snapshots with downstream caches, late rows and the token registry."""

from datetime import date, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from chaintally.defaults import (
    DAILY_RUN_DATE,
    FULL_RUN_DATE,
    FUNGIBLE_RUN_TIME,
    NATIVE_RUN_TIME,
)
from chaintally.functions import amounts
from chaintally.functions.times import (
    Period,
    as_date,
    utc_timestamp_literal,
    missed_daily_run,
    utc_date,
)
from chaintally.operators.balances import sum_amounts
from chaintally.operators.holdings import POSITION_KEYS, cancel_offsetting_ids
from chaintally.operators.legs import amount_legs, id_legs, native_legs
from chaintally.operators.registry import (
    FUNGIBLE_FLAG,
    prepare_token_join,
    filter_registered,
)
from chaintally.plans.assets import FUNGIBLE, NATIVE, NFT, AssetClass
from chaintally.plans.repairs import restate
from chaintally.plans.runs import CHANGES_TABLE, QUARANTINE_TABLE, SnapshotRuns
from chaintally.session import run_concurrently
from chaintally.sources.files import replace_table
from chaintally.sources.folders import output_folder
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import Scratch, leaves_no_scratch, materialize
from chaintally.sources.snapshots import VersionedOutput, publish_table


@leaves_no_scratch
def balance_upsert_changes(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = FULL_RUN_DATE,
    end_date: date | str = DAILY_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply a period to the fungible balances and publish the inserted and updated rows.

    Changes are computed from the period's keys and published atomically with the balances, so a
    retry at any point returns the same rows. If a regular daily run already applied the period,
    changes are computed by diffing its start and end snapshots.
    """
    period = Period.between(start_date, end_date)
    runs = SnapshotRuns.open(FUNGIBLE, spark, data_dir, output_dir)
    runs.advance(period, with_changes=True)
    side_tables = runs.side_tables(period.end, CHANGES_TABLE)
    return (side_tables[CHANGES_TABLE] if side_tables else runs.changes(period)).select(
        *FUNGIBLE.keys,
        when(isnull("old_balance"), "insert").otherwise("update").alias("change"),
        "old_balance",
        col("balance").alias("new_balance"),
    )


def nft_snapshot_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the opening NFT snapshot to one row per holder, removing offsetting token IDs."""
    return cancel_offsetting_ids(Ledger(spark, data_dir).table("opening_nft"))


def corrections_for_late_rows(transactions: DataFrame, run_time: time) -> DataFrame:
    """Sum the rows that arrived after the next day's run, by address and block date.

    ``cumulative`` is the amount to add to any later snapshot that was built without those rows.
    """
    late_transactions = transactions.where(missed_daily_run(run_time))
    grouped = native_legs(late_transactions).groupBy(
        "address", utc_date().alias("block_date")
    )
    cumulative_window = Window.partitionBy("address").orderBy("block_date")
    return grouped.agg(F.sum("change").alias("correction")).withColumn(
        "cumulative", F.sum("correction").over(cumulative_window)
    )


def late_row_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: time = NATIVE_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish corrections for late-arriving rows that the daily native runs missed."""
    corrections = corrections_for_late_rows(
        Ledger(spark, data_dir).transactions, run_time
    )
    draft = VersionedOutput(
        output_folder(spark, output_dir) / "native_corrections"
    ).draft()
    return publish_table(corrections, draft, "corrections")


def native_late_row_repair(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DAILY_RUN_DATE,
    *,
    run_time: time = NATIVE_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Repair a native snapshot to include transactions that arrived after their daily run.

    A missing snapshot is first built without the late rows. Returns each address whose balance
    changed, with a null ``old_balance`` for new addresses. A rerun returns no rows.
    """
    period = Period.before(run_date)
    is_late = missed_daily_run(run_time)
    ledger = Ledger(spark, data_dir)
    output = output_folder(spark, output_dir)
    with Scratch(spark) as scratch:
        SnapshotRuns(NATIVE, ledger.where(~is_late), output).ensure(period.end)
        late_rows = ledger.during(NATIVE.log_table, period).where(is_late)
        affected_keys = scratch.save(
            NATIVE.legs(late_rows).select(*NATIVE.keys).distinct()
        )
        positions = restate(
            SnapshotRuns(NATIVE, ledger, output), period.end, affected_keys
        )
        changed = positions.where("NOT balance <=> old_balance")
        return scratch.keep(
            changed.selectExpr("address", "old_balance", "balance AS new_balance")
        )


def token_corrections(late_transfers: DataFrame) -> DataFrame:
    """Return the net transfer amount and its running total per position and block date, as strings.

    Each input transfer must be tagged with the ``asset_class`` it applies to.
    """
    by_asset = {
        asset: late_transfers.where(col("asset_class") == asset.name)
        for asset in (FUNGIBLE, NFT)
    }
    keys = ["asset_class", *POSITION_KEYS]
    columns = [*keys, utc_date().alias("block_date"), "amount"]
    fungible = amount_legs(by_asset[FUNGIBLE]).withColumn("token_id", lit(""))
    nft = id_legs(by_asset[NFT]).withColumn("amount", amounts.from_decimal("sign"))
    daily = sum_amounts(
        fungible.select(columns).union(nft.select(columns)), [*keys, "block_date"]
    )
    cumulative = amounts.sum_over_window(
        "correction", Window.partitionBy(*keys).orderBy("block_date")
    )
    totals = daily.withColumnRenamed("amount", "correction").withColumn(
        "cumulative", cumulative
    )
    return amounts.as_text(totals, "correction", "cumulative")


@leaves_no_scratch
def fungible_late_row_corrections(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DAILY_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Repair token balances and NFT counts to include transfers that arrived after their daily run.

    Publishes and returns the corrections for all dates, and quarantines invalid rows. The affected
    positions are then restated in the fungible and NFT snapshots for the run date. Missing
    snapshots are first built without the late rows. A rerun leaves the snapshots unchanged.
    """
    period = Period.before(run_date)
    assets = (FUNGIBLE, NFT)
    ledger = Ledger(spark, data_dir)
    output = output_folder(spark, output_dir)

    def find_late_transfers(asset: AssetClass) -> DataFrame:
        is_late = missed_daily_run(asset.run_time)
        SnapshotRuns(asset, ledger.where(~is_late), output).ensure(period.end)
        rows = filter_registered(
            ledger.transfers.where(is_late), ledger.contracts, asset.flag
        )
        return rows.withColumns(
            {"asset_class": lit(asset.name), "unusable": asset.is_unusable()}
        )

    late_rows = materialize(
        DataFrame.union(
            *run_concurrently(spark, [partial(find_late_transfers, a) for a in assets])
        )
    )
    draft = VersionedOutput(output / "token_corrections").draft()
    quarantine = replace_table(
        late_rows.where("unusable").drop("unusable"), draft / QUARANTINE_TABLE
    )
    corrections = publish_table(token_corrections(late_rows), draft, "corrections")

    def repair_snapshot(asset: AssetClass) -> None:
        is_asset = col("asset_class") == asset.name
        affected_keys = corrections.where(is_asset & period.contains_date()).select(
            *asset.keys
        )
        invalid_rows = period.of(quarantine.where(is_asset)).drop("asset_class")
        restate(
            SnapshotRuns(asset, ledger, output),
            period.end,
            affected_keys,
            unusable=invalid_rows,
        )

    run_concurrently(spark, [partial(repair_snapshot, asset) for asset in assets])
    return corrections


def registry_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DAILY_RUN_DATE,
    *,
    run_time: time = FUNGIBLE_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill a fungible snapshot with tokens that were registered after its run.

    A missing snapshot is first built from the registry as of the run time. Returns the amount
    added to each position, with its token's ``registered_at``. A rerun returns no rows. Opening
    balances are preserved, and days already applied by later runs are not double-counted.
    """
    as_of = as_date(run_date)
    ledger = Ledger(spark, data_dir)
    output = output_folder(spark, output_dir)
    run_ts = utc_timestamp_literal(as_of, run_time)
    runs = SnapshotRuns(FUNGIBLE, ledger, output)
    with Scratch(spark) as scratch:
        ledger_at_run = ledger.where(col("loaded_at") <= run_ts, "contracts")
        SnapshotRuns(FUNGIBLE, ledger_at_run, output).ensure(as_of)
        late_tokens = scratch.save(
            ledger.contracts.where(FUNGIBLE_FLAG)
            .groupBy(col("address").alias("token_address"))
            .agg(F.min("loaded_at").alias("registered_at"))
            .where(col("registered_at") > run_ts)
        )
        history = ledger.during(
            FUNGIBLE.log_table, Period(runs.origin(as_of).opened_on, as_of)
        )
        invalid_rows = prepare_token_join(
            history.where(FUNGIBLE.is_unusable()), history
        ).join(late_tokens, "semi")
        positions = restate(
            runs, as_of, late_tokens.select("token_address"), unusable=invalid_rows
        )
        balance_deltas = (
            prepare_token_join(positions.where("NOT balance <=> old_balance"))
            .join(late_tokens)
            .withColumns(
                {name: amounts.from_text(name) for name in ("balance", "old_balance")}
            )
            .withColumn("balance", amounts.weighted_sum(balance=1, old_balance=-1))
            .select(*FUNGIBLE.keys, "balance", "registered_at")
        )
        return scratch.keep(amounts.as_text(balance_deltas, "balance"))
