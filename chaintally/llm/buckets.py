"""Process data in buckets that each fit in memory, using a bounded number of tasks.

A large corpus has millions of buckets, which is more partitions than a shuffle can handle. Each
task then receives many buckets, sorted by Spark, and processes them sequentially.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chaintally.llm.arrays import find_run_offsets
from chaintally.operators.sizing import shuffle_partitions

# Maximum tasks per stage, unless the session is configured with more shuffle partitions.
_MOST_TASKS = 1 << 15

Batches = Iterable[pa.RecordBatch]


def _split_batches_by_bucket(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            find_run_offsets(batch["bucket"].to_numpy()).tolist()
        ):
            yield batch[start:end]


def map_buckets(
    df: DataFrame,
    buckets: int,
    func: Callable[[Batches], Batches],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream the rows of each ``bucket``, an ID below ``buckets``, through one call to ``func``.

    Rows are sorted by the columns in ``order``. ``func`` isn't called for empty buckets.
    """

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, bucket_batches in groupby(
            _split_batches_by_bucket(batches), lambda batch: batch["bucket"][0].as_py()
        ):
            yield from func(bucket_batches)

    num_partitions = min(buckets, max(_MOST_TASKS, shuffle_partitions(df.sparkSession)))
    partitioned = df.repartitionById(
        num_partitions, (col("bucket") % num_partitions).cast("int")
    )
    sort_keys = ["bucket", *order] if num_partitions < buckets else order
    return (
        partitioned.sortWithinPartitions(*sort_keys) if sort_keys else partitioned
    ).mapInArrow(process_partition, schema)
