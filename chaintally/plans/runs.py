"""Full and incremental daily snapshot runs for a single asset class."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chaintally.functions.times import Period, daily_periods
from chaintally.operators.registry import Selection
from chaintally.operators.sizing import choose_partition_count, materialize_if_large
from chaintally.plans.assets import AssetClass
from chaintally.session import run_concurrently
from chaintally.sources.buckets import bucket_count, read_bucketed, write_bucketed
from chaintally.sources.files import log_preview, read_table, replace_table, text_schema
from chaintally.sources.folders import Folder, output_folder
from chaintally.sources.ledger import Ledger
from chaintally.sources.snapshots import Origin, SnapshotStore

logger = logging.getLogger(__name__)

# Table names within a snapshot folder.
STATE_TABLE = "balances"
TEXT_TABLE = "holdings"
QUARANTINE_TABLE = "quarantine"
OPENING_QUARANTINE_TABLE = "opening_quarantine"
CHANGES_TABLE = "changes"
_CONTENTS = "_CONTENTS"


class SnapshotRuns:
    """Builds and reads the snapshots under ``<output>/<asset name>``.

    The snapshot for a date covers all blocks before that date. Its state is bucketed by key, so a
    daily run shuffles only that day's changes, not the stored balances.
    """

    def __init__(self, asset: AssetClass, ledger: Ledger, output: Folder) -> None:
        self.asset = asset
        self.ledger = ledger
        self.store = SnapshotStore(output / asset.name)

    @classmethod
    def open(
        cls,
        asset: AssetClass,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
    ) -> "SnapshotRuns":
        """Create an instance for the given data and output directories."""
        return cls(asset, Ledger(spark, data_dir), output_folder(spark, output_dir))

    def rebuild(self, run_date: date) -> None:
        """Rebuild and publish a snapshot from the logs alone, replacing any earlier version."""
        selection = self.asset.select(self.ledger, Period.before(run_date))
        state = self.asset.state_of(selection)
        buckets = choose_partition_count(self._log)
        self.replace(run_date, state, buckets, Origin(), **self._quarantine(selection))

    def take_over(self, period: Period) -> None:
        """Bootstrap and publish the period's end snapshot from the opening snapshot at its start."""
        selection = self.asset.select(self.ledger, period)
        self.replace(
            period.end,
            self.asset.apply(self.inherited_state(), self.asset.changes_of(selection)),
            choose_partition_count(self._log, self._opening),
            Origin(opened_on=period.start),
            **self._quarantine(selection),
            **self.opening_quarantine(),
        )

    def inherited_state(self) -> DataFrame:
        """Return the ``balance`` per key in the opening snapshot."""
        return self.asset.settle(self.asset.opening_legs(self._opening))

    def opening_quarantine(self) -> dict[str, DataFrame]:
        """Return invalid opening rows keyed by table name, or an empty dict if no check applies."""
        is_invalid = self.asset.is_unusable_opening()
        return (
            {}
            if is_invalid is None
            else {OPENING_QUARANTINE_TABLE: self._opening.where(is_invalid)}
        )

    def replace(
        self,
        as_of: date,
        state: DataFrame,
        buckets: int,
        origin: Origin,
        **tables: DataFrame,
    ) -> None:
        """Publish ``state`` and any side tables as the snapshot for a date."""
        partitioned_state = state.repartition(buckets, *self.asset.keys)
        self._write(as_of, partitioned_state, buckets, origin, tables).publish()

    def amend(
        self, as_of: date, positions: DataFrame, origin: Origin, **tables: DataFrame
    ) -> None:
        """Upsert ``positions`` into a snapshot and publish the result as a new version.

        A null ``balance`` deletes the position. Side tables that aren't passed are carried forward.
        """
        keys = list(self.asset.keys)
        buckets = self.buckets(as_of)
        updates = positions.selectExpr(*keys, "struct(balance) AS new").repartition(
            buckets, *keys
        )
        state = (
            self.state(as_of)
            .join(updates, keys, "full")
            .selectExpr(*keys, "if(new IS NULL, balance, new.balance) AS balance")
            .where("balance IS NOT NULL")
        )
        existing = self.side_tables(
            as_of, QUARANTINE_TABLE, OPENING_QUARANTINE_TABLE, CHANGES_TABLE
        )
        self._write(as_of, state, buckets, origin, existing | tables).publish()

    def write_update(self, period: Period, *, with_changes: bool = False) -> Folder:
        """Write the period's end snapshot without publishing it, and return the draft folder.

        ``with_changes`` also writes the ``changes`` table, computed from the period's keys only.
        """
        keys = list(self.asset.keys)
        buckets = self.buckets(period.start)
        selection = self.asset.select(self.ledger, period)
        previous_state = self.state(period.start)
        changes = self.asset.changes_of(selection)
        tables = self._quarantine(selection)
        if with_changes:
            changes = materialize_if_large(changes)
            affected = materialize_if_large(previous_state.join(changes, keys, "semi"))
            tables[CHANGES_TABLE] = _diff_balances(
                affected, self.asset.apply(affected, changes), keys
            )
        state = self.asset.apply(previous_state, changes.repartition(buckets, *keys))
        return self._write(
            period.end, state, buckets, self.origin(period.start), tables
        )

    def update(self, period: Period, *, with_changes: bool = False) -> None:
        """Apply the period to its start snapshot, unless its end snapshot is already published.

        Raises ``MissingSnapshotError`` if the start snapshot does not exist.
        """
        if self.store.has(period.end):
            logger.info(
                "the %s snapshot of %s is already published",
                self.asset.name,
                period.end,
            )
        else:
            self.write_update(period, with_changes=with_changes).publish()

    def ensure(self, as_of: date) -> None:
        """Rebuild the snapshot for a date unless one is already published."""
        if not self.store.has(as_of):
            self.rebuild(as_of)

    def catch_up(self, first: date, last: date) -> None:
        """Backfill missing snapshots: a full run for ``first``, then daily runs up to ``last``."""
        periods = daily_periods(first, last)
        self.ensure(first)
        for period in periods:
            self.update(period)

    def advance(self, period: Period, *, with_changes: bool = False) -> None:
        """Run ``update``, first building the period's start snapshot if the store is empty."""
        if not self.store.has(period.start) and not self.store.dates():
            self.rebuild(period.start)
        self.update(period, with_changes=with_changes)

    def state(self, as_of: date) -> DataFrame:
        """Read the ``balance`` per key from a published snapshot."""
        key_schema = ", ".join(f"{key} string" for key in self.asset.keys)
        schema = f"{key_schema}, balance {self.asset.balance_type}"
        return read_bucketed(
            self.store.published(as_of) / STATE_TABLE, schema, self.asset.keys
        )

    def origin(self, as_of: date) -> Origin:
        """Return the lineage metadata of a published snapshot."""
        return Origin.of(self.store.published(as_of))

    def buckets(self, as_of: date) -> int:
        """Return the bucket count of a published snapshot's state table."""
        return bucket_count(self.store.published(as_of) / STATE_TABLE)

    def side_tables(self, as_of: date, *names: str) -> dict[str, DataFrame]:
        """Read the named tables published with a snapshot, ignoring any left by aborted runs."""
        snapshot = self.store.published(as_of)
        read = self.ledger.spark.read.parquet
        manifest_tables = (snapshot.read_note(_CONTENTS) or {}).get("tables", names)
        folders = {name: snapshot / name for name in names if name in manifest_tables}
        return {
            name: read(folder.path)
            for name, folder in folders.items()
            if folder.exists()
        }

    def changes(self, period: Period) -> DataFrame:
        """Return the positions inserted or updated during the period, with ``old_balance``."""
        return _diff_balances(
            self.state(period.start), self.state(period.end), self.asset.keys
        )

    def deliver(self, as_of: date) -> DataFrame:
        """Return a published snapshot with all columns as strings, and log a preview.

        If this requires a table separate from the state, it is published lazily on first request.
        Runs never read that table, so the intermediate dates of a backfill avoid its cost.
        """
        asset = self.asset
        table = (
            self._text_table(as_of)
            if asset.text_columns
            else asset.as_text(self.state(as_of))
        )
        log_preview(table, f"{asset.name} snapshot of {as_of}")
        return table

    def _text_table(self, as_of: date) -> DataFrame:
        folder = self.store.published(as_of) / TEXT_TABLE
        if not folder.is_published():
            replace_table(self.asset.as_text(self.state(as_of)), folder)
            folder.publish()
        return read_table(folder, text_schema(self.asset.text_columns))

    @property
    def _log(self) -> DataFrame:
        return self.ledger.table(self.asset.log_table)

    @property
    def _opening(self) -> DataFrame:
        return self.ledger.table(self.asset.opening_table)

    def _quarantine(self, selection: Selection) -> dict[str, DataFrame]:
        if (is_invalid := self.asset.is_unusable()) is None:
            return {}
        return {
            QUARANTINE_TABLE: selection.confirm(selection.candidates.where(is_invalid))
        }

    def _write(
        self,
        as_of: date,
        state: DataFrame,
        buckets: int,
        origin: Origin,
        tables: dict[str, DataFrame],
    ) -> Folder:
        draft = self.store.draft(as_of)
        writes = [
            partial(
                write_bucketed, state, draft / STATE_TABLE, self.asset.keys, buckets
            )
        ]
        writes += [
            partial(replace_table, rows, draft / name) for name, rows in tables.items()
        ]
        run_concurrently(self.ledger.spark, [*writes, partial(origin.write, draft)])
        draft.write_note(_CONTENTS, {"tables": list(tables)})
        return draft


def _diff_balances(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    joined = new.join(
        old.withColumnRenamed("balance", "old_balance"), list(keys), "left"
    )
    return joined.where(~col("balance").eqNullSafe(col("old_balance")))
