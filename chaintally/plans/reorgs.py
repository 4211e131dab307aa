"""Roll back transactions from orphaned blocks in published snapshots after a chain reorg."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from chaintally.defaults import DAILY_RUN_DATE, FULL_RUN_DATE
from chaintally.functions.times import DAY, Period, as_date, daily_periods, utc_date
from chaintally.operators.membership import prefilter_by_keys, without_keys
from chaintally.operators.registry import Selection
from chaintally.operators.sizing import is_broadcastable, materialize_if_large
from chaintally.operators.skew import skew_join
from chaintally.plans.assets import ASSET_CLASSES
from chaintally.plans.repairs import select_snapshot_rows, restate
from chaintally.plans.runs import SnapshotRuns
from chaintally.session import run_concurrently
from chaintally.sources.folders import output_folder
from chaintally.sources.ledger import LOG_TABLES, Ledger
from chaintally.sources.scratch import Scratch, leaves_no_scratch, materialize
from chaintally.sources.snapshots import Origin, VersionedOutput, publish_table


def _build_ancestor_jump_tables(
    blocks: DataFrame, scratch: Scratch
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build pointer-jumping tables that map each block to its ancestor 1, 2, 4, ... steps ``up``.

    Jumps stop at the fork's root block. ``least`` is the minimum ``id`` along the path, which
    identifies a fork even if its parent links form a cycle. The last table maps each of its blocks
    to the root, or to a block in the cycle.

    Once most blocks have reached their root, they are pruned from the remaining iterations that
    longer forks need. The second list holds these resolved blocks, with the root as their ``fork``.
    """
    parents = blocks.selectExpr("block_hash AS parent_hash", "id AS parent")
    edges = skew_join(
        blocks.select("id", "parent_hash"), parents, "parent_hash", "left"
    )
    table = edges.selectExpr(
        "id", "coalesce(parent, id) AS up", "id AS least", "parent IS NOT NULL AS open"
    )
    jump_tables = []
    resolved = []
    counts = struct(count_if("open"), count("*"))
    while True:
        table, (unresolved_count, total_count) = scratch.save_measuring(table, counts)
        if not unresolved_count or len(jump_tables) >= total_count.bit_length():
            return [*jump_tables, table], resolved
        # Only unresolved blocks and their jump targets are needed, which at least halves the table.
        if 4 * unresolved_count <= total_count and not is_broadcastable(table):
            resolved.append(table.where("NOT open").selectExpr("id", "up AS fork"))
            required_ids = (
                table.where("open")
                .selectExpr("explode(array(id, up)) AS id")
                .distinct()
            )
            table = scratch.save(table.join(required_ids, "id", "semi"))
        jump_tables.append(table)
        next_hop = table.toDF("up", "further", "least_further", "still_open")
        table = skew_join(table, next_hop, "up", "left").selectExpr(
            "id",
            "coalesce(further, up) AS up",
            "least(least, least_further) AS least",
            "still_open IS TRUE AS open",
        )


def void_transactions(blocks: DataFrame) -> DataFrame:
    """Return the ``transaction_hash`` of each transaction that appears only in orphaned blocks.

    Blocks connected by parent links form a fork. Its head is the highest block, with ties broken
    by the smallest hash. Heads and their ancestors are canonical; all other blocks are orphaned.
    """
    with Scratch(blocks.sparkSession) as scratch:
        # Each iteration shuffles and writes its table, so use surrogate IDs instead of long hashes.
        headers = blocks.where("block_hash IS NOT NULL").select(
            monotonically_increasing_id().alias("id"),
            "block_hash",
            "parent_hash",
            "block_number",
        )
        headers = scratch.save(headers)
        jump_tables, resolved = _build_ancestor_jump_tables(headers, scratch)
        fork_ids = jump_tables[-1].selectExpr("id AS up", "least AS fork")
        labeled = skew_join(jump_tables[-1].select("id", "up"), fork_ids, "up", "left")
        sort_key = struct(
            bitwise_not("block_number").alias("descending"), "block_hash", "id"
        )
        canonical = (
            reduce(
                DataFrame.union,
                resolved,
                labeled.selectExpr("id", "coalesce(fork, up) AS fork"),
            )
            .join(headers, "id")
            .groupBy("fork")
            .agg(F.min(sort_key)["id"].alias("id"))
        )
        for table in jump_tables:
            self_and_ancestor = explode(array("id", coalesce("up", "id"))).alias("id")
            canonical = (
                canonical.join(table, "id", "left").select(self_and_ancestor).distinct()
            )
        canonical = headers.join(canonical, "id", "semi").select("block_hash")
        return scratch.keep(
            blocks.join(canonical.withColumn("stands", lit(True)), "block_hash", "left")
            .select(explode("transaction_hashes").alias("transaction_hash"), "stands")
            .groupBy("transaction_hash")
            .agg(count("stands").alias("listings"))
            .where("listings = 0 AND transaction_hash IS NOT NULL")
            .drop("listings")
        )


def _same_origin(left: Origin, right: Origin) -> bool:
    """Return whether snapshots with these origins include the same rows for overlapping days."""
    if left.voided is None or right.voided is None:
        return left == right
    voided_diff = left.voided.exceptAll(right.voided).union(
        right.voided.exceptAll(left.voided)
    )
    return (
        replace(left, voided=None) == replace(right, voided=None)
        and voided_diff.isEmpty()
    )


def _split_dates_by_origin(
    runs: SnapshotRuns, dates: Sequence[date]
) -> list[list[date]]:
    """Split ascending dates into consecutive groups whose snapshots share an origin."""
    date_groups = [[dates[0]]]
    for previous_date, current_date in pairwise(dates):
        if not _same_origin(runs.origin(previous_date), runs.origin(current_date)):
            date_groups.append([])
        date_groups[-1].append(current_date)
    return date_groups


def _roll_back_snapshots(
    runs: SnapshotRuns,
    dates: Sequence[date],
    void: DataFrame,
    lost: Ledger,
    kept: Ledger,
) -> DataFrame:
    """Restate positions affected by orphaned rows and return their balances before and after.

    The snapshots must share an origin, so the orphaned (``lost``) and remaining (``kept``) rows can
    be aggregated once for all of them, by position and ``day``. All days before the first snapshot
    are collapsed into one.
    """
    asset = runs.asset
    daily_asset = runs.asset.per("day")
    origin = runs.origin(dates[0])
    day = greatest(utc_date(), lit(dates[0] - DAY))

    def with_day(selection: Selection) -> Selection:
        return replace(
            selection, candidates=selection.candidates.withColumn("day", day)
        )

    orphaned_rows = with_day(asset.select(lost, Period(origin.opened_on, dates[-1])))
    orphaned_legs = materialize(asset.as_legs(daily_asset.changes_of(orphaned_rows)))
    # Only positions with orphaned legs are restated, and their tokens were already validated above.
    valid_rows = with_day(
        select_snapshot_rows(asset, kept, dates[-1], origin)
    ).candidates
    candidate_legs = prefilter_by_keys(
        daily_asset.legs(valid_rows), orphaned_legs, *asset.keys
    )
    valid_legs = materialize(asset.as_legs(daily_asset.net_changes(candidate_legs)))

    def roll_back_snapshot(as_of: date) -> DataFrame:
        in_snapshot = Period.before(as_of).contains_date("day")
        reverted_legs = orphaned_legs.where(in_snapshot)
        history = valid_legs.where(in_snapshot)
        affected_keys = reverted_legs.select(*asset.keys)
        restated = restate(
            runs,
            as_of,
            affected_keys,
            voided=void,
            history=history,
            with_old_balance=False,
        )
        before_rollback = asset.apply(restated, asset.net_changes(reverted_legs))
        # A full join adds no rows here and reuses the scan and shuffle of the join in ``apply``.
        return (
            before_rollback.withColumnRenamed("balance", "old_balance")
            .join(restated, list(asset.keys), "full")
            .select(
                *asset.position_columns(as_of),
                col("old_balance").cast("string"),
                col("balance").cast("string").alias("new_balance"),
            )
        )

    return reduce(DataFrame.unionByName, map(roll_back_snapshot, dates))


@leaves_no_scratch
def chain_reorg_rollback(
    spark: SparkSession,
    data_dir: str,
    first_date: date | str = FULL_RUN_DATE,
    last_date: date | str = DAILY_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Roll back orphaned transactions in the snapshots of all asset classes over a date range.

    Missing snapshots are first built from all rows. Returns each position affected by a voided
    transaction, with its old and new balance. A position with no other activity is removed and has
    a null ``new_balance``. Retries are idempotent: they change no snapshot and return the same rows.
    """
    first = as_date(first_date)
    last = as_date(last_date)
    dates = [first, *(period.end for period in daily_periods(first, last))]
    ledger = Ledger(spark, data_dir)
    output = output_folder(spark, output_dir)
    all_runs = [SnapshotRuns(asset, ledger, output) for asset in ASSET_CLASSES]
    find_voided = partial(void_transactions, ledger.table("blocks"))
    voided, *_ = run_concurrently(
        spark, [find_voided, *(partial(r.catch_up, first, last) for r in all_runs)]
    )

    join_key = "transaction_hash"
    valid = ledger.narrowed(Period.before(last).of)
    candidates = valid.narrowed(
        lambda log: materialize_if_large(prefilter_by_keys(log, voided, join_key))
    )
    orphaned = candidates.narrowed(
        lambda log: materialize(skew_join(log, voided, join_key, "semi"))
    )
    exclude_voided = partial(
        without_keys, listed=voided, key=join_key, spread=["value"]
    )
    for log_table in LOG_TABLES:
        valid = valid.narrowed(
            partial(exclude_voided, suspects=candidates.table(log_table)), log_table
        )

    rollback_tasks = [
        partial(_roll_back_snapshots, runs, date_group, voided, orphaned, valid)
        for runs in all_runs
        for date_group in _split_dates_by_origin(runs, dates)
    ]
    changes = reduce(DataFrame.unionByName, run_concurrently(spark, rollback_tasks))
    return publish_table(
        changes, VersionedOutput(output / "rollbacks").draft(), "positions"
    )
