"""Read corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.sources.folders import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory from any file system Spark can access.

    ``documents`` has doc_id, text and source; ``labels`` has doc_id and the 0/1 flags quality and
    toxic; ``benchmark`` has item_id and text; and ``pages`` has page_id and url.
    """
    return spark.read.parquet((Folder(spark, str(data_dir)) / f"{name}.parquet").path)
