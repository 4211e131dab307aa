"""Read input tables as streams and run queries until all available data is processed."""

import math
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from chaintally.operators.sizing import choose_partition_count
from chaintally.sources.files import read_table
from chaintally.sources.folders import Folder, output_folder
from chaintally.sources.ledger import Ledger
from chaintally.sources.schemas import TABLE_SCHEMAS

BatchHandler = Callable[[DataFrame, int], None]

# Target number of micro-batches for a backlog. More are used if one would exceed the file limit.
NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

_ROWS_PER_LANDED_FILE = 75_000
_TYPICAL_FILES = 64
_SOURCE_MARKER = "_SOURCE"


class ChangedSourceError(RuntimeError):
    """Raised when a single-file source table has changed since a stream first read it."""


def _clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session so a job can change its configuration without affecting the caller."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def _split_into_landing_files(
    df: DataFrame, source: Folder, landing: Folder
) -> DataFrame:
    """Split a source file into landing files, unless an earlier run did, and read them back."""
    if not landing.is_published():
        source_status = source.file_status()
        rows_per_batch = max(df.count(), 1) / NUM_BATCHES
        rows_per_file = math.ceil(
            rows_per_batch / math.ceil(rows_per_batch / _ROWS_PER_LANDED_FILE)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            landing.path, "overwrite"
        )
        landing.write_note(_SOURCE_MARKER, source_status)
        landing.publish()
    if landing.read_note(_SOURCE_MARKER) != source.file_status():
        raise ChangedSourceError(
            f"{source.path} has changed; keep a growing table as a folder of files,"
            " or start again with a new output folder"
        )
    return read_table(landing, df.schema)


class StreamJob:
    """Manages a streaming job's session, sources and output folder for tables and checkpoints."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, name: str
    ) -> None:
        self.spark = _clone_session(spark)
        self.ledger = Ledger(self.spark, data_dir)
        self.folder = output_folder(spark, output_dir) / name

    def source(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns of a table as a stream, using its declared schema.

        A folder is streamed in place, so the next run picks up files that arrive later. A
        single-file table is first split into several files to avoid one arbitrarily large batch.
        That file must not change, or the next run raises ``ChangedSourceError``. Because it cannot
        grow, the number of state partitions is based on its current size.
        """
        df = self.ledger.table(table)
        landing = self.ledger.location(table)
        if landing.is_file():
            source = landing
            landing = self.folder / "landing" / table
            # There is no per-query partition option; a query copies this setting on first start.
            self.spark.conf.set(
                "spark.sql.shuffle.partitions", choose_partition_count(df)
            )
            df = _split_into_landing_files(df.select(*columns), source, landing)
        files_per_batch = max(1, math.ceil(len(df.inputFiles()) / NUM_BATCHES))
        return (
            self.spark.readStream.schema(TABLE_SCHEMAS[table])
            .option("maxFilesPerTrigger", min(files_per_batch, MAX_FILES_PER_BATCH))
            .parquet(landing.path)
            .select(*columns)
        )

    def typical_rows(self, table: str) -> DataFrame:
        """Read a sample of a table's files, for detecting hot keys without a full scan."""
        df = self.ledger.table(table)
        files = sorted(map(unquote, df.inputFiles()))
        if len(files) <= _TYPICAL_FILES:
            return df
        sampled_files = files[:: len(files) // _TYPICAL_FILES]
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(*sampled_files)

    def run(
        self,
        stream: DataFrame,
        batch_handler: BatchHandler,
        mode: str = "append",
        name: str = "main",
    ) -> None:
        """Process all currently available micro-batches with ``batch_handler``, then stop."""
        writer = (
            stream.writeStream.foreachBatch(batch_handler)
            .outputMode(mode)
            .option("checkpointLocation", (self.folder / "checkpoints" / name).path)
            .trigger(availableNow=True)
        )
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
