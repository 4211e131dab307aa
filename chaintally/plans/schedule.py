"""Multi-run jobs for scheduled backfills and failure recovery."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chaintally.defaults import CATCH_UP_DATE, FULL_RUN_DATE
from chaintally.functions.times import DAY, as_date, daily_periods
from chaintally.plans.assets import ASSET_CLASSES, NATIVE
from chaintally.plans.runs import SnapshotRuns
from chaintally.session import run_concurrently
from chaintally.sources.folders import output_folder
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import leaves_no_scratch
from chaintally.sources.snapshots import MissingSnapshotError

logger = logging.getLogger(__name__)


def _catch_up(runs: SnapshotRuns, first: date, last: date, deliver: bool) -> DataFrame:
    runs.catch_up(first, last)
    if deliver:
        runs.deliver(last)
    changes = {first: runs.state(first)}
    changes |= {
        period.end: runs.changes(period) for period in daily_periods(first, last)
    }
    balance = col("balance").cast("string")
    positions = (
        rows.select(*runs.asset.position_columns(as_of), balance)
        for as_of, rows in changes.items()
    )
    return reduce(DataFrame.unionByName, positions)


@leaves_no_scratch
def scheduled_catch_up(
    spark: SparkSession,
    data_dir: str,
    first_date: date | str = FULL_RUN_DATE,
    last_date: date | str = CATCH_UP_DATE,
    *,
    id_lists: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill snapshots for all three asset classes with one full run followed by daily runs.

    Published dates are skipped, so a restart resumes from the first incomplete run. Returns, per
    date, the positions that are new or whose balance changed since the previous day. NFTs are
    stored as counts per token ID; ``id_lists`` also publishes the ID lists for the last date.
    """
    first = as_date(first_date)
    last = as_date(last_date)
    ledger = Ledger(spark, data_dir)
    output = output_folder(spark, output_dir)
    backfill_tasks = [
        partial(_catch_up, SnapshotRuns(asset, ledger, output), first, last, id_lists)
        for asset in ASSET_CLASSES
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, backfill_tasks))


@leaves_no_scratch
def daily_update_restart(
    spark: SparkSession,
    data_dir: str,
    first_date: date | str = FULL_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate daily run failures on real storage and return the latest snapshot.

    After a full run, the first daily run is interrupted before publishing and retried, the second
    is retried after succeeding, and the fourth is attempted without the third. The final snapshot
    must match that of two uninterrupted daily runs. Output is isolated in a dedicated subfolder.
    """
    first = as_date(first_date)
    interrupted, repeated, _, out_of_order = daily_periods(first, first + 4 * DAY)
    output = output_folder(spark, output_dir) / "recovery_drill"
    runs = SnapshotRuns(NATIVE, Ledger(spark, data_dir), output)
    runs.ensure(first)

    if not runs.store.has(interrupted.end):
        runs.write_update(interrupted)
        logger.info(
            "stopped before publishing; readers see %s", runs.store.latest_date()
        )
    runs.update(interrupted)

    runs.update(repeated)
    runs.update(repeated)

    try:
        runs.update(out_of_order)
    except MissingSnapshotError as error:
        logger.info("refused the run for %s: %s", out_of_order.end, error)
    else:
        raise RuntimeError(f"the run for {out_of_order.end} wasn't refused")

    run_dates = runs.store.dates()
    logger.info("applied run dates: %s", ", ".join(map(str, run_dates)))
    return runs.state(run_dates[-1]).select(
        "address", lit(run_dates[-1]).alias("as_of"), "balance"
    )
