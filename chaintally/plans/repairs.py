"""Recompute positions in a published snapshot from its source data.

Repairs overwrite the affected balances instead of incrementing them, so they are idempotent and
need no record of earlier repairs: a rerun finds no changes and publishes nothing.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from chaintally.functions.times import Period
from chaintally.operators.membership import prefilter_by_keys, without_keys
from chaintally.operators.registry import Selection
from chaintally.operators.sizing import materialize_if_large
from chaintally.operators.skew import SkewedRows
from chaintally.plans.assets import AssetClass
from chaintally.plans.runs import QUARANTINE_TABLE, SnapshotRuns
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import materialize
from chaintally.sources.snapshots import Origin


class UnknownHistoryError(LookupError):
    """Raised when a snapshot has ingested exported records and can't be recomputed from logs."""


def select_snapshot_rows(
    asset: AssetClass, ledger: Ledger, as_of: date, origin: Origin
) -> Selection:
    """Select the log rows included in a snapshot with the given origin."""
    if origin.voided is not None:
        ledger = ledger.narrowed(
            lambda log: without_keys(
                log, origin.voided, "transaction_hash", spread=["value"]
            ),
            asset.log_table,
        )
    return asset.select(ledger, Period(origin.opened_on, as_of))


def recompute_state(
    runs: SnapshotRuns,
    as_of: date,
    origin: Origin,
    filter_legs: Callable[[DataFrame], DataFrame] = lambda legs: legs,
    history: DataFrame | None = None,
) -> DataFrame:
    """Recompute the state of a snapshot with the given origin from the current logs and registry.

    ``filter_legs`` may drop the legs of irrelevant positions. The log scan is skipped if the caller
    passes ``history``: legs whose totals match ``select_snapshot_rows`` for the relevant positions.
    """
    if origin.fed_by_records:
        raise UnknownHistoryError(
            f"the {runs.asset.name} snapshot of {as_of} was fed by records"
        )
    asset, ledger = runs.asset, runs.ledger
    if history is None:
        selection = select_snapshot_rows(asset, ledger, as_of, origin)
        legs = filter_legs(asset.legs(selection.candidates))
    else:
        selection, legs = Selection(history), history
    if origin.opened_on is None:
        return selection.confirm(asset.settle(legs))
    opening_state = asset.settle(
        filter_legs(asset.opening_legs(ledger.table(asset.opening_table)))
    )
    return asset.apply(opening_state, selection.confirm(asset.net_changes(legs)))


def _union_new_rows(
    existing: DataFrame | None, incoming: DataFrame | None
) -> DataFrame | None:
    """Append the incoming rows missing from ``existing``, or return None if there are none."""
    if incoming is None:
        return None
    if existing is None:
        new_rows = materialize_if_large(incoming)
    else:
        new_rows = materialize(incoming.select(*existing.columns).exceptAll(existing))
    if new_rows.isEmpty():
        return None
    return new_rows if existing is None else existing.unionByName(new_rows)


def restate(
    runs: SnapshotRuns,
    as_of: date,
    scope: DataFrame,
    *,
    voided: DataFrame | None = None,
    unusable: DataFrame | None = None,
    history: DataFrame | None = None,
    with_old_balance: bool = True,
) -> DataFrame:
    """Overwrite only the positions in ``scope`` with their balances from ``recompute_state``.

    ``scope`` is a materialized table of some or all key columns. The ``voided`` transactions are
    excluded from the snapshot from now on, and the ``unusable`` rows are added to its quarantine.
    Returns each position's ``balance`` and, if requested, ``old_balance``; either is null if absent.
    """
    keys = list(runs.asset.keys)
    origin = runs.origin(as_of)
    tables = {}
    if (voided := _union_new_rows(origin.voided, voided)) is not None:
        origin = replace(origin, voided=voided)
    quarantine = runs.side_tables(as_of, QUARANTINE_TABLE).get(QUARANTINE_TABLE)
    if (quarantine := _union_new_rows(quarantine, unusable)) is not None:
        tables[QUARANTINE_TABLE] = quarantine

    def prefilter_to_scope(rows: DataFrame) -> DataFrame:
        return prefilter_by_keys(rows, scope, *scope.columns)

    recomputed = recompute_state(runs, as_of, origin, prefilter_to_scope, history)
    needs_new_version = bool(tables) or voided is not None
    if needs_new_version and not with_old_balance and scope.columns == keys:
        # A new version is published regardless, so skip reading the snapshot to diff against it.
        positions = materialize(scope.distinct().join(recomputed, keys, "left"))
        runs.amend(as_of, positions, origin, **tables)
        return positions

    existing = prefilter_to_scope(runs.state(as_of)).withColumnRenamed(
        "balance", "old_balance"
    )
    joined = existing.join(recomputed, keys, "full")
    # Full position keys can't be skewed and need no hot key detection, but a token alone can be.
    skew_source = (
        scope.limit(0)
        if scope.columns == keys
        else runs.ledger.table(runs.asset.log_table)
    )
    positions = materialize(
        SkewedRows(joined, scope.columns, like=skew_source).join(scope, "semi")
    )
    changed = positions.where("NOT balance <=> old_balance")
    if needs_new_version or not changed.isEmpty():
        runs.amend(as_of, changed, origin, **tables)
    return positions if with_old_balance else positions.drop("old_balance")
