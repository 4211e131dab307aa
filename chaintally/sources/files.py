"""Read and write Parquet tables and the CSV and JSON files exchanged with a warehouse."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from chaintally.sources.folders import Folder

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5

# RFC 4180 quoting, with Spark's whitespace trimming disabled to preserve values.
_CSV_DIALECT = {
    "header": "false",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def text_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def read_table(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return folder.spark.read.schema(schema).parquet(folder.path)


def read_parts(
    table_folder: Folder, partitions: Iterable[Folder], schema: StructType
) -> DataFrame:
    """Read the given partition folders of a Parquet table without listing the others."""
    paths = [partition.path for partition in partitions]
    if not paths:
        return empty_table(table_folder.spark, schema)
    reader = table_folder.spark.read.schema(schema).option(
        "basePath", table_folder.path
    )
    return reader.parquet(*paths).select(*schema.names)


def replace_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Create or overwrite a Parquet table and read it back."""
    rows.write.mode("overwrite").parquet(folder.path)
    return read_table(folder, rows.schema)


def write_csv(rows: DataFrame, folder: Folder) -> None:
    """Write headerless CSV files, overwriting any existing output."""
    rows.write.mode("overwrite").options(**_CSV_DIALECT).csv(folder.path, quoteAll=True)


def read_csv(folder: Folder, columns: Sequence[str]) -> DataFrame:
    """Read headerless CSV files as string columns. Empty strings are read as null.

    Values can contain line breaks, so files are not splittable and each is read by a single task.
    """
    reader = folder.spark.read.schema(text_schema(columns)).options(**_CSV_DIALECT)
    return reader.csv(folder.path, multiLine=True, mode="FAILFAST")


def write_json_lines(rows: DataFrame, folder: Folder) -> None:
    """Write JSON Lines files, overwriting any existing output. Null fields are omitted."""
    rows.write.mode("overwrite").json(folder.path, ignoreNullFields=True)


def read_json_lines(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read JSON Lines files with an explicit schema. A malformed record fails the job."""
    return folder.spark.read.schema(schema).json(folder.path, mode="FAILFAST")


def read_lines(folder: Folder) -> DataFrame:
    """Read text files as one ``record`` per line, with the source path in ``file``."""
    lines = folder.spark.read.text(folder.path)
    return lines.selectExpr("_metadata.file_path AS file", "value AS record")


def log_preview(df: DataFrame, title: str) -> None:
    """Log the first ``PREVIEW_ROWS`` rows of a stored table."""
    for row in df.take(PREVIEW_ROWS):
        logger.info("%s: %.500s", title, row.asDict())
