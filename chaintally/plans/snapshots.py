"""Jobs that publish holdings snapshots.

Each job returns the published table with all columns as strings. Dates are ``date`` objects or
``YYYY-MM-DD`` strings.

* A **full rebuild** processes every block before the run date.
* A **daily update** applies the blocks in ``[start_date, end_date)`` to the stored snapshot for the
  start date. It is idempotent: a retry is a no-op once the result is published. If the output
  folder is empty, it runs a full rebuild first; otherwise a missing previous snapshot is an error.
* A **snapshot merge** starts from an imported, string-typed opening snapshot, not a stored one.
* The **as written** jobs reproduce the legacy logic so that a migration can be validated.

An NFT holder's token ID list must fit in a single row. With ``skip_lists``, the NFT jobs publish
and return only the count per token ID, which has no such limit.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chaintally.defaults import DAILY_RUN_DATE, FULL_RUN_DATE, OPENING_DATE
from chaintally.functions.times import Period, as_date
from chaintally.plans.assets import (
    FUNGIBLE,
    LEGACY_FUNGIBLE,
    LEGACY_NFT,
    NATIVE,
    NFT,
    NFT_COUNTS,
)
from chaintally.plans.runs import SnapshotRuns
from chaintally.sources.scratch import leaves_no_scratch


def _run_full(runs: SnapshotRuns, run_date: date | str) -> DataFrame:
    as_of = as_date(run_date)
    runs.rebuild(as_of)
    return runs.deliver(as_of)


def _run_daily(
    runs: SnapshotRuns, start_date: date | str, end_date: date | str
) -> DataFrame:
    period = Period.between(start_date, end_date)
    runs.advance(period)
    return runs.deliver(period.end)


def _run_merge(
    runs: SnapshotRuns, start_date: date | str, end_date: date | str
) -> DataFrame:
    period = Period.between(start_date, end_date)
    runs.take_over(period)
    return runs.deliver(period.end)


@leaves_no_scratch
def native_full_rebuild(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = FULL_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild every address's native coin balance as value received minus value sent."""
    return _run_full(SnapshotRuns.open(NATIVE, spark, data_dir, output_dir), run_date)


@leaves_no_scratch
def fungible_full_rebuild(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = FULL_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild every holder's balance of every registered fungible token."""
    return _run_full(SnapshotRuns.open(FUNGIBLE, spark, data_dir, output_dir), run_date)


@leaves_no_scratch
def nft_full_rebuild(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = FULL_RUN_DATE,
    *,
    skip_lists: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the token IDs that each address holds or owes in every registered NFT collection."""
    runs = SnapshotRuns.open(
        NFT_COUNTS if skip_lists else NFT, spark, data_dir, output_dir
    )
    return _run_full(runs, run_date)


@leaves_no_scratch
def native_daily_update(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = FULL_RUN_DATE,
    end_date: date | str = DAILY_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stored native coin balances with a period's transactions."""
    runs = SnapshotRuns.open(NATIVE, spark, data_dir, output_dir)
    return _run_daily(runs, start_date, end_date)


@leaves_no_scratch
def fungible_daily_update(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = FULL_RUN_DATE,
    end_date: date | str = DAILY_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stored fungible token balances with a period's transfers."""
    runs = SnapshotRuns.open(FUNGIBLE, spark, data_dir, output_dir)
    return _run_daily(runs, start_date, end_date)


@leaves_no_scratch
def nft_daily_update(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = FULL_RUN_DATE,
    end_date: date | str = DAILY_RUN_DATE,
    *,
    skip_lists: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stored NFT holdings with a period's transfers."""
    runs = SnapshotRuns.open(
        NFT_COUNTS if skip_lists else NFT, spark, data_dir, output_dir
    )
    return _run_daily(runs, start_date, end_date)


@leaves_no_scratch
def native_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = OPENING_DATE,
    end_date: date | str = DAILY_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the opening native coin balances with a period's transactions."""
    runs = SnapshotRuns.open(NATIVE, spark, data_dir, output_dir)
    return _run_merge(runs, start_date, end_date)


@leaves_no_scratch
def fungible_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = OPENING_DATE,
    end_date: date | str = DAILY_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the opening fungible token balances with a period's transfers."""
    runs = SnapshotRuns.open(FUNGIBLE, spark, data_dir, output_dir)
    return _run_merge(runs, start_date, end_date)


@leaves_no_scratch
def nft_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = OPENING_DATE,
    end_date: date | str = DAILY_RUN_DATE,
    *,
    skip_lists: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the opening NFT ID lists with a period's transfers."""
    runs = SnapshotRuns.open(
        NFT_COUNTS if skip_lists else NFT, spark, data_dir, output_dir
    )
    return _run_merge(runs, start_date, end_date)


@leaves_no_scratch
def fungible_full_as_written(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = FULL_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild fungible totals with the legacy logic: filter by holder and sum credits only."""
    return _run_full(
        SnapshotRuns.open(LEGACY_FUNGIBLE, spark, data_dir, output_dir), run_date
    )


@leaves_no_scratch
def nft_full_as_written(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = FULL_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild NFT ID lists with the legacy logic: filter by holder and keep received IDs only."""
    return _run_full(
        SnapshotRuns.open(LEGACY_NFT, spark, data_dir, output_dir), run_date
    )


@leaves_no_scratch
def fungible_daily_as_written(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = FULL_RUN_DATE,
    end_date: date | str = DAILY_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Update fungible totals with the legacy logic, which re-adds all transfers to contracts."""
    runs = SnapshotRuns.open(LEGACY_FUNGIBLE, spark, data_dir, output_dir)
    return _run_daily(runs, start_date, end_date)


@leaves_no_scratch
def nft_daily_as_written(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = FULL_RUN_DATE,
    end_date: date | str = DAILY_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Update NFT ID lists with the legacy logic, which unions newly received and stored IDs."""
    runs = SnapshotRuns.open(LEGACY_NFT, spark, data_dir, output_dir)
    return _run_daily(runs, start_date, end_date)
