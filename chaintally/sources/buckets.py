"""Parquet tables bucketed by join key to avoid shuffling them in joins.

Spark supports bucketing only through its catalog, so each read or write registers an external
table and drops it immediately afterwards. The bucket count is stored alongside the data files.
Any session can therefore read the table, and other tools see plain Parquet.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chaintally.sources.folders import Folder

_BUCKET_COUNT_MARKER = "_BUCKETS_"


@contextmanager
def _temp_catalog_entry(spark: SparkSession) -> Iterator[str]:
    name = f"chaintally_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    rows: DataFrame, folder: Folder, keys: Sequence[str], buckets: int
) -> None:
    """Write a bucketed table. Input with matching hash partitioning yields one file per bucket."""
    with _temp_catalog_entry(folder.spark) as name:
        writer = rows.write.bucketBy(buckets, *keys)
        writer.saveAsTable(
            name, format="parquet", mode="overwrite", path=_qualify_path(folder)
        )
    folder.mark(f"{_BUCKET_COUNT_MARKER}{buckets}")


def bucket_count(folder: Folder) -> int:
    """Return the number of buckets the table was written with."""
    (count,) = folder.suffixes(_BUCKET_COUNT_MARKER)
    return int(count)


@contextmanager
def _register_temp_table(
    folder: Folder, schema: str, keys: Sequence[str]
) -> Iterator[str]:
    """Temporarily register an existing bucketed table in the catalog and yield its name."""
    location = _qualify_path(folder).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_entry(folder.spark) as name:
        folder.spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet"
            f" CLUSTERED BY ({', '.join(keys)}) INTO {bucket_count(folder)} BUCKETS"
            f" LOCATION '{location}'"
        )
        yield name


def read_bucketed(folder: Folder, schema: str, keys: Sequence[str]) -> DataFrame:
    """Read a table through the catalog so that the optimizer can use its bucketing."""
    with _register_temp_table(folder, schema, keys) as name:
        return folder.spark.table(name)


def append_bucketed(rows: DataFrame, folder: Folder, keys: Sequence[str]) -> None:
    """Append rows to a bucketed table, adding one file per bucket."""
    with _register_temp_table(folder, rows.schema.toNullable().toDDL(), keys) as name:
        rows.repartition(bucket_count(folder), *keys).write.insertInto(name)


def _qualify_path(folder: Folder) -> str:
    """Return the absolute path, as the catalog resolves relative paths against its warehouse."""
    file_system, path = folder.resolve()
    return file_system.makeQualified(path).toString()
