"""Temporary storage for intermediate tables in the shared folder.

Materializing a table truncates its lineage, survives executor loss and gives the optimizer accurate
size statistics. Each table is owned by the innermost ``Scratch`` context active when it is written.
A job that publishes its result runs inside one context, which cleans up all its temporary tables. A
job that returns a DataFrame uses ``keep`` to retain only the data that the DataFrame depends on.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from chaintally.sources.buckets import read_bucketed, write_bucketed
from chaintally.sources.files import read_table
from chaintally.sources.folders import Folder, unique_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_current_scratch: ContextVar["Scratch | None"] = ContextVar(
    "innermost_scratch", default=None
)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session already configures it.

    The files are not needed once the result is stored, but would remain until garbage collection.
    """
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


class Scratch:
    """A temporary folder private to this run, created on first use.

    It is deleted when the ``with`` block exits, even on error. If not used as a context manager, it
    is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._outer = _current_scratch.get()
        self._folder = unique_folder(spark, "scratch")
        self._numbers = count()
        self._saved: list[tuple[DataFrame, Folder]] = []
        self._used = False

    def __enter__(self) -> "Scratch":
        self._token = _current_scratch.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _current_scratch.reset(self._token)
        if self._used:
            file_system, path = self._folder.resolve()
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)

    def new_folder(self) -> Folder:
        """Return an unused path inside the scratch folder."""
        if not self._used:
            file_system, path = self._folder.resolve()
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)
            self._used = True
        return self._folder / f"step-{next(self._numbers)}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back."""
        folder = self.new_folder()
        with _enable_shuffle_cleanup(df.sparkSession):
            # Dictionary encoding slows writes and makes repetitive data look broadcastable.
            df.write.option("parquet.enable.dictionary", "false").parquet(folder.path)
        saved_df = read_table(Folder(df.sparkSession, folder.path), df.schema)
        self._saved.append((saved_df, folder))
        return saved_df

    def save_bucketed(
        self, df: DataFrame, keys: Sequence[str], buckets: int
    ) -> DataFrame:
        """Like ``save``, but bucket by ``keys`` to preserve the input's partitioning on read."""
        folder = self.new_folder()
        write_bucketed(df, folder, keys, buckets)
        saved_df = read_bucketed(folder, df.schema.toNullable().toDDL(), keys)
        self._saved.append((saved_df, folder))
        return saved_df

    def save_measuring(self, df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
        """Like ``save``, but also return an aggregate computed over the saved data."""
        saved_df = self.save(df)
        return saved_df, saved_df.agg(agg_expr).collect()[0][0]

    def discard(self, *obsolete_dfs: DataFrame) -> None:
        """Delete the given tables saved by this instance. They must not be read again."""
        remaining = []
        for saved_df, folder in self._saved:
            if any(saved_df is df for df in obsolete_dfs):
                file_system, path = folder.resolve()
                file_system.delete(path, True)
            else:
                remaining.append((saved_df, folder))
        self._saved = remaining

    def replace(self, previous_df: DataFrame, df: DataFrame) -> DataFrame:
        """Materialize the next iteration's state and delete the previous one."""
        saved_df = self.save(df)
        self.discard(previous_df)
        return saved_df

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to outlive this context, owned by the parent context if any."""
        return (self._outer or Scratch(self._spark)).save(df)

    def hand_over(self, df: DataFrame) -> DataFrame:
        """Like ``keep``, but return ``df`` unchanged if this context has written nothing."""
        return self.keep(df) if self._used else df


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame, retaining it until the current context or the application exits."""
    return (_current_scratch.get() or Scratch(df.sparkSession)).save(df)


def leaves_no_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in its own ``Scratch`` context. Its result must read only published tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with Scratch(spark):
            return job(spark, *args, **kwargs)

    return wrapper
