"""DataFrame size estimation and partition count selection."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, spark_partition_id

from chaintally.sources.scratch import materialize


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    setting = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def _get_optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()


def _size(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes, without running a job."""
    return _size(_get_optimized_plan(rows))


def source_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the plan's leaves. Unlike ``estimated_bytes``, joins don't inflate this."""
    leaves = _get_optimized_plan(rows).collectLeaves()
    return sum(_size(leaves.apply(i)) for i in range(leaves.size()))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold, in bytes."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return estimated_bytes(rows) <= broadcast_limit(rows.sparkSession)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame unless it is broadcastable or already a plain table scan.

    Size estimates ignore filters and aggregations, so only a materialized copy shows the real size.
    """
    is_table = _get_optimized_plan(rows).nodeName() == "LogicalRelation"
    return rows if is_table or is_broadcastable(rows) else materialize(rows)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(*sources: DataFrame) -> int:
    """Choose a partition count for data derived from ``sources`` when AQE can't adjust it later.

    Use the session's shuffle partition count, unless the sources are too small to fill that many.
    """
    spark = sources[0].sparkSession
    split_bytes = _get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    num_splits = sum(map(estimated_bytes, sources)) // split_bytes
    return min(
        shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, num_splits),
    )


def partition_sizes(rows: DataFrame) -> DataFrame:
    """Count the rows in each non-empty partition, to check split sizes and detect skew."""
    return rows.groupBy(spark_partition_id().alias("partition")).agg(
        count("*").alias("rows")
    )
