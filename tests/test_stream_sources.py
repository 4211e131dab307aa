"""Tests for single-file streaming sources and Spark session isolation."""

import pytest

from chaintally.streaming.holdings import stream_native_balances
from chaintally.streaming.runner import ChangedSourceError, StreamJob
from tests.ledgers import transaction, write_ledger


def test_rejects_modified_single_file_source(spark, tmp_path_factory, output):
    folder = tmp_path_factory.mktemp("data")
    transactions = [transaction("a", "b", 1)]
    data = write_ledger(folder, native_transactions=transactions)
    for _ in range(2):
        assert stream_native_balances(spark, data, output_dir=output).count() == 2
    write_ledger(folder, native_transactions=[*transactions, transaction("c", "d", 1)])
    with pytest.raises(ChangedSourceError):
        stream_native_balances(spark, data, output_dir=output)


def test_stream_inherits_caller_config_without_modifying_it(spark, empty_data):
    caller_spark = spark.newSession()
    partitions_key = "spark.sql.shuffle.partitions"
    caller_spark.conf.set(partitions_key, "5000")
    caller_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "7")
    job = StreamJob(caller_spark, empty_data, None, "trial")
    job.source("native_transactions", "value")
    assert job.spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "7"
    assert (
        int(job.spark.conf.get(partitions_key))
        < int(caller_spark.conf.get(partitions_key))
        == 5000
    )
