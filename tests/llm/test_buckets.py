"""Test that processing multiple buckets per task gives the same results as one bucket per task."""

import pyarrow as pa
import pytest
from pyspark import TaskContext

from chaintally.llm import buckets, shingles
from chaintally.llm.jaccard import find_near_duplicates
from chaintally.llm.repeats import remove_repeats
from tests.llm.corpora import TextGenerator, make_documents, collect_in_id_order


@pytest.fixture
def corpus(spark):
    generator = TextGenerator(1)
    originals = [generator.text(150) for _ in range(12)]
    variants = [
        generator.edited(text, num_edits)
        for text in originals[:8]
        for num_edits in (0, 2, 9)
    ]
    return make_documents(spark, [*originals, *variants, "", None])


def test_map_buckets_passes_one_complete_sorted_bucket_per_call(spark, monkeypatch):
    def collect_bucket_ids(batches):
        row_ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        yield pa.record_batch(
            {"task": [TaskContext.get().partitionId()], "numbers": [row_ids]}
        )

    monkeypatch.setattr(buckets, "_MOST_TASKS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(199, -1, -1).selectExpr("id", "id % 20 AS bucket")
    result = buckets.map_buckets(
        df, 25, collect_bucket_ids, "task long, numbers array<long>", ["id"]
    )
    partition_ids, ids_per_bucket = zip(*result.collect())
    assert sorted(ids_per_bucket) == [
        list(range(bucket, 200, 20)) for bucket in range(20)
    ]
    assert set(partition_ids) == {0, 1, 2}


def test_find_near_duplicates_is_unchanged_with_multiple_buckets_per_task(
    corpus, monkeypatch
):
    columns = ("n_shingles", "component_id", "n_links")
    expected = collect_in_id_order(find_near_duplicates(corpus), *columns)
    monkeypatch.setattr(buckets, "_MOST_TASKS", 1)
    monkeypatch.setattr(shingles, "_BUCKET_BYTES", 1000)
    assert collect_in_id_order(find_near_duplicates(corpus), *columns) == expected
    assert sum(num_links for *_, num_links in expected) == 8 * 6


def test_remove_repeats_is_unchanged_with_multiple_shards_per_task(corpus, monkeypatch):
    expected = collect_in_id_order(remove_repeats(corpus), "repeats")
    monkeypatch.setattr(buckets, "_MOST_TASKS", 1)
    assert (
        collect_in_id_order(remove_repeats(corpus, shard_bytes=2000), "repeats")
        == expected
    )
    assert any(len(spans) > 1 for spans in expected)
