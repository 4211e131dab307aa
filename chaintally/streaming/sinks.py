"""Exactly-once table sinks that write each micro-batch incrementally."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, desc, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from chaintally.operators.ordered import top_per_group
from chaintally.sources.files import read_parts
from chaintally.sources.folders import Folder


def collect_distinct_days(df: DataFrame, date_column: str | Column) -> list[date]:
    """Collect a column's distinct dates. Their number is bounded by date range, not row count."""
    return df.select(collect_set(date_column)).collect()[0][0]


class AppendTable:
    """An append-only table with atomic, idempotent writes to one Parquet folder per batch."""

    def __init__(
        self, folder: Folder, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        self._folder = folder
        self._schema = schema
        self._partition_by = list(partition_by)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        folder = self._folder / f"batch={batch_id}"
        if folder.is_published():
            # Stateful operators commit their state only if their output is consumed.
            df.write.format("noop").mode("overwrite").save()
        else:
            df.write.parquet(folder.path, "overwrite", self._partition_by)
            folder.publish()

    def batches(self, after: int = -1, before: int | None = None) -> dict[int, Folder]:
        """Return committed batch folders by ID, between ``after`` and ``before`` (exclusive)."""
        batch_ids = sorted(map(int, self._folder.suffixes("batch=")))
        ids_in_range = (
            n for n in batch_ids if n > after and (before is None or n < before)
        )
        folders = {n: self._folder / f"batch={n}" for n in ids_in_range}
        return {n: folder for n, folder in folders.items() if folder.is_published()}

    def read(self, after: int = -1, before: int | None = None) -> DataFrame:
        """Read committed batches between ``after`` and ``before`` (exclusive); all by default."""
        return read_parts(
            self._folder, self.batches(after, before).values(), self._schema
        )


class DatePartitionedTable:
    """An append-only table that supports date-based pruning on read.

    Each batch is stored under its maximum date, which avoids a shuffle and extra files for late
    rows. Batches that end before the requested dates are pruned without being listed; in the rest,
    Parquet statistics are used to skip other dates. Rows are returned with their ``batch_id``.
    """

    def __init__(self, folder: Folder, schema: StructType, date_column: str) -> None:
        self._folder = folder
        self._schema = StructType([*schema, StructField("batch_id", LongType())])
        self._day_column = date_column

    def _ending_on(self, end_date: date) -> AppendTable:
        return AppendTable(self._folder / f"until={end_date}", self._schema)

    def append(self, df: DataFrame, batch_id: int, days: Collection[date]) -> None:
        """Write a batch whose rows fall on the given dates, unless it is already committed."""
        if days:
            sorted_df = df.sortWithinPartitions(self._day_column)
            with_batch_id = sorted_df.withColumn(
                "batch_id", lit(batch_id).cast("bigint")
            )
            self._ending_on(max(days)).append(with_batch_id, batch_id)

    def read(
        self, days: Collection[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read rows for the given dates from batches with IDs below ``before``; all by default."""
        min_date = date.min if days is None else min(days, default=date.max)
        batch_folders = [
            folder
            for end_date in map(date.fromisoformat, self._folder.suffixes("until="))
            if end_date >= min_date
            for folder in self._ending_on(end_date).batches(before=before).values()
        ]
        df = read_parts(self._folder, batch_folders, self._schema)
        return df if days is None else df.where(col(self._day_column).isin(*days))


class UpsertTable:
    """A keyed merge-on-read table, stored as a snapshot plus subsequent changes.

    Reads return the latest row per key. Compaction writes a new snapshot every ``compact_every``
    batches, which bounds read cost without rewriting the table on every batch.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        metadata_fields = [
            StructField("_version", LongType()),
            StructField("_removed", BooleanType()),
        ]
        storage_schema = StructType([*schema, *metadata_fields])
        self._columns = schema.names
        self._keys = keys
        self._compact_every = compact_every
        self._changes = AppendTable(folder / "changes", storage_schema)
        self._copies = AppendTable(folder / "copies", storage_schema)

    def upsert(
        self, df: DataFrame, batch_id: int, remove: Column | None = None
    ) -> None:
        """Upsert the rows, deleting the keys of those for which ``remove`` is true.

        If a batch both writes and deletes the same key, the write takes precedence.
        """
        is_removed = lit(False) if remove is None else remove
        version = lit(batch_id).cast("bigint")
        changes = df.select(
            *self._columns, version.alias("_version"), is_removed.alias("_removed")
        )
        self._changes.append(changes, batch_id)
        if (batch_id + 1) % self._compact_every == 0:
            self._copies.append(self._current(batch_id + 1), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state before a batch. Key filters are pushed down."""
        return self._current(before).select(*self._columns)

    def _current(self, before: int | None) -> DataFrame:
        snapshot_batch_id = max(self._copies.batches(before=before), default=-1)
        snapshot = self._copies.read(snapshot_batch_id - 1, snapshot_batch_id + 1)
        row_versions = snapshot.unionByName(
            self._changes.read(snapshot_batch_id, before)
        )
        latest = top_per_group(
            row_versions, self._keys, [desc("_version"), "_removed"], 1
        )
        return latest.where("NOT _removed").drop("position")
