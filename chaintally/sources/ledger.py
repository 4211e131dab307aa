"""Read access to the input tables."""

from collections.abc import Callable
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession

from chaintally.functions.times import Period
from chaintally.sources.folders import Folder
from chaintally.sources.schemas import TABLE_SCHEMAS

LOG_TABLES = ("native_transactions", "token_transfers")


class Ledger:
    """Reader for a data folder that stores each table as a ``<name>.parquet`` file or folder.

    Override ``read`` to read from a catalog or a warehouse connector instead.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, str(data_dir))
        self._opened: dict[str, DataFrame] = {}
        self._periods: dict[tuple[str, Period], DataFrame] = {}

    def location(self, name: str) -> Folder:
        """Return a table's storage location."""
        return self._folder / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its explicit schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self.location(name).path
        )

    def table(self, name: str) -> DataFrame:
        """Return a table by name, memoized so that its files are listed once per ledger."""
        if name not in self._opened:
            self._opened[name] = self.read(name)
        return self._opened[name]

    def during(self, log_table: str, period: Period) -> DataFrame:
        """Filter a log table to a period, memoized so that hot key detection runs only once."""
        return self._periods.setdefault(
            (log_table, period), period.of(self.table(log_table))
        )

    def narrowed(
        self, filter_fn: Callable[[DataFrame], DataFrame], *tables: str
    ) -> "Ledger":
        """Return a copy with ``filter_fn`` applied to ``tables`` (default: ``LOG_TABLES``)."""
        filtered = copy(self)
        filtered._opened = self._opened | {
            name: filter_fn(self.table(name)) for name in tables or LOG_TABLES
        }
        filtered._periods = {}
        return filtered

    def where(self, condition: Column, *tables: str) -> "Ledger":
        """Like ``narrowed``, but filter rows by a column condition."""
        return self.narrowed(lambda df: df.where(condition), *tables)

    @property
    def transactions(self) -> DataFrame:
        """Native coin transactions, including any duplicates from redelivery."""
        return self.table("native_transactions")

    @property
    def transfers(self) -> DataFrame:
        """Fungible and NFT transfers, including any duplicates from redelivery."""
        return self.table("token_transfers")

    @property
    def contracts(self) -> DataFrame:
        """The contract registry, which can have multiple rows per address."""
        return self.table("contracts")

    @property
    def metadata(self) -> DataFrame:
        """Token ticker, name and decimals, with at most one row per token."""
        return self.table("token_metadata")
