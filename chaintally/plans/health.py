"""Operational reports on log partition sizes, late-arriving data and snapshot drift."""

from collections.abc import Mapping
from datetime import date, time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from chaintally.defaults import DAILY_RUN_DATE, FULL_RUN_DATE, SPLIT_BYTES
from chaintally.functions.times import (
    Period,
    utc_timestamp_literal,
    missed_daily_run,
    utc_date,
)
from chaintally.operators.sizing import partition_sizes
from chaintally.plans.assets import ASSET_CLASSES, FUNGIBLE, NATIVE, NFT, AssetClass
from chaintally.plans.repairs import recompute_state
from chaintally.plans.runs import SnapshotRuns
from chaintally.session import run_concurrently
from chaintally.sources.folders import output_folder
from chaintally.sources.ledger import LOG_TABLES, Ledger
from chaintally.sources.scratch import Scratch


def _union_with_labels(
    label_column: str, dfs_by_label: dict[str, DataFrame]
) -> DataFrame:
    labelled = (
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def log_partition_sizes(
    spark: SparkSession, data_dir: str, *, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Report each log's rows per input partition at a given split size, to help tune that size.

    The split size is set on a separate session, so the caller's configuration is unchanged.
    """
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    ledger = Ledger(isolated_session, data_dir)
    return _union_with_labels(
        "log", {name: partition_sizes(ledger.table(name)) for name in LOG_TABLES}
    )


def arrival_delays(log_df: DataFrame, run_times: Mapping[str, time]) -> DataFrame:
    """Compute the row count, late row count and maximum delay per daily run and block date."""
    delay_seconds = expr(
        "(unix_micros(loaded_at) - unix_micros(block_timestamp)) div 1000000"
    )
    daily_stats = log_df.groupBy(utc_date().alias("block_date")).agg(
        count("*").alias("deliveries"),
        F.max(delay_seconds).alias("longest_delay_seconds"),
        *(
            count_if(missed_daily_run(run_time)).alias(name)
            for name, run_time in run_times.items()
        ),
    )
    run_stats = daily_stats.unpivot(
        daily_stats.columns[:3], list(run_times), "run", "missed"
    )
    return run_stats.select(
        "run", "block_date", "deliveries", "missed", "longest_delay_seconds"
    )


def log_arrival_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    native_time: time = NATIVE.run_time,
    fungible_time: time = FUNGIBLE.run_time,
    nft_time: time = NFT.run_time,
) -> DataFrame:
    """Report how many log rows arrive too late for each daily run, to help tune the schedule."""
    ledger = Ledger(spark, data_dir)
    schedules = {
        NATIVE.log_table: {NATIVE.name: native_time},
        FUNGIBLE.log_table: {FUNGIBLE.name: fungible_time, NFT.name: nft_time},
    }
    delays = {
        log: arrival_delays(ledger.table(log), times)
        for log, times in schedules.items()
    }
    return _union_with_labels("log", delays)


def snapshot_drift(runs: SnapshotRuns, as_of: date) -> DataFrame:
    """Compare a published snapshot to one recomputed from its origin; return one row of counts."""
    expected = recompute_state(runs, as_of, runs.origin(as_of)).withColumnRenamed(
        "balance", "due"
    )
    joined = runs.state(as_of).join(expected, list(runs.asset.keys), "full")
    return joined.selectExpr(
        "count_if(balance = due) AS equal",
        "count_if(balance != due) AS different",
        "count_if(balance IS NULL) AS missing",
        "count_if(due IS NULL) AS extra",
    )


def snapshot_audit(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = FULL_RUN_DATE,
    end_date: date | str = DAILY_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Measure drift in the ``end_date`` snapshots to determine whether they need a repair.

    Runs never reprocess earlier periods, so late-arriving rows and registry changes cause drift.
    Each snapshot is compared to a recomputation from its own origin, accounting for opening balances
    and voided transactions. Missing runs are backfilled first, using only the rows loaded by their
    scheduled time.
    """
    period = Period.between(start_date, end_date)
    ledger = Ledger(spark, data_dir)
    output = output_folder(spark, output_dir)

    def audit_asset(asset: AssetClass) -> tuple[str, DataFrame]:
        def get_runs_as_of(run_date: date) -> SnapshotRuns:
            is_loaded = col("loaded_at") <= utc_timestamp_literal(
                run_date, asset.run_time
            )
            return SnapshotRuns(
                asset, ledger.where(is_loaded, *LOG_TABLES, "contracts"), output
            )

        runs = SnapshotRuns(asset, ledger, output)
        if not runs.store.dates():
            get_runs_as_of(period.start).rebuild(period.start)
        get_runs_as_of(period.end).update(period)
        return asset.name, snapshot_drift(runs, period.end)

    with Scratch(spark) as scratch:
        reports = run_concurrently(
            spark, [partial(audit_asset, asset) for asset in ASSET_CLASSES]
        )
        return scratch.keep(_union_with_labels("asset_class", dict(reports)))
