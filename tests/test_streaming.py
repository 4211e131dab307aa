"""Tests for streaming jobs and sinks with interruptions, batch replays and late-arriving rows."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from chaintally.sources.folders import Folder
from chaintally.streaming import activity, feeds, holdings
from chaintally.streaming.runner import StreamJob
from chaintally.streaming.sinks import AppendTable, DatePartitionedTable, UpsertTable
from tests.comparing import sorted_rows, read_stored_rows
from tests.ledgers import (
    make_contract,
    make_dataframe,
    append_table_files,
    transaction,
    transfer,
    utc,
)


def test_late_row_merges_two_stored_sessions(spark, tmp_path, output):
    def append_and_sessionize(*times: str) -> list[tuple]:
        append_table_files(
            tmp_path,
            native_transactions=[transaction("a", "b", 1, time) for time in times],
        )
        sessions_df = activity.stream_sender_sessions(
            spark, tmp_path, output_dir=output
        )
        return sorted_rows(sessions_df.select("first_at", "last_at", "transactions"))

    start = "2019-04-09 23:30"
    midpoint = "2019-04-10 00:00"
    end = "2019-04-10 00:30"
    assert append_and_sessionize(start, end) == [
        (utc(start), utc(start), 1),
        (utc(end), utc(end), 1),
    ]
    assert append_and_sessionize(midpoint) == [(utc(start), utc(end), 3)]


def test_reads_single_file_in_batches_and_quarantines_invalid_amounts(
    spark, make_data, output
):
    values = ["1", "2", None, "4", "0x8", "16"]
    transfers = [
        transfer("coin", None, "a", value, f"2019-04-0{day}")
        for day, value in enumerate(values, 1)
    ]
    data = make_data(
        token_transfers=transfers, contracts=[make_contract("coin", fungible=True)]
    )
    balances_df = holdings.stream_fungible_balances(spark, data, output_dir=output)
    assert balances_df.collect() == [("a", "coin", "23")]
    folder = output / "live_fungible_balances"
    assert len(list(folder.glob("table/changes/batch=*"))) == 3
    assert read_stored_rows(folder / "quarantine", "value") == [("0x8",), (None,)]


def test_small_batch_joins_against_large_stored_state(spark, tmp_path, output):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    transactions = [transaction(f"a{n}", "b", n) for n in range(3000)]
    append_table_files(tmp_path, native_transactions=transactions, token_transfers=[])
    assert feeds.stream_transfer_initiators(
        session, tmp_path, output_dir=output
    ).isEmpty()

    late_row = transfer(
        "coin", "x", "y", "1", transaction_hash=transactions[7]["transaction_hash"]
    )
    append_table_files(tmp_path, token_transfers=[late_row])
    joined_df = feeds.stream_transfer_initiators(session, tmp_path, output_dir=output)
    assert joined_df.select("initiator", "coin_paid").collect() == [("a7", 7)]


def test_join_reads_each_input_row_once_and_unpersists_batches(
    large_spark, tmp_path, output, monkeypatch
):
    rows_read, original_stop = [], StreamingQuery.stop

    def record_progress_and_stop(query: StreamingQuery) -> None:
        rows_read.extend(progress.numInputRows for progress in query.recentProgress)
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_progress_and_stop)
    for tx_hash in ("first", "second"):
        append_table_files(
            tmp_path,
            native_transactions=[transaction("a", "b", 1, transaction_hash=tx_hash)],
            token_transfers=[transfer("coin", "a", "b", "1", transaction_hash=tx_hash)],
        )
    cached_rdd_ids = set(large_spark.sparkContext._jsc.getPersistentRDDs())
    assert (
        feeds.stream_transfer_initiators(
            large_spark, tmp_path, output_dir=output
        ).count()
        == 2
    )
    assert rows_read == [2, 2]
    assert set(large_spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_join_matches_duplicates_across_batches_and_ignores_nulls(
    large_spark, tmp_path, output
):
    base_transaction = transaction(None, "b", None, transaction_hash="x")
    base_transfer = transfer("coin", "a", "b", "1", transaction_hash="x")

    def append_and_join(*overrides: dict) -> list[tuple]:
        append_table_files(
            tmp_path,
            native_transactions=[base_transaction | override for override in overrides],
            token_transfers=[base_transfer | override for override in overrides],
        )
        return feeds.stream_transfer_initiators(
            large_spark, tmp_path, output_dir=output
        ).collect()

    expected_row = ("x", 0, "coin", None, None)
    hash_col = "transaction_hash"
    time_col = "loaded_at"
    assert append_and_join() == []
    assert append_and_join({time_col: None}) == []
    assert append_and_join({}, {}, {hash_col: None}) == [expected_row] * 4
    assert append_and_join({}, {hash_col: None}, {time_col: None}) == [expected_row] * 9


def test_hot_key_detection_samples_subset_of_files(spark, tmp_path):
    data = tmp_path / "many files"
    for _ in range(128):
        append_table_files(data, token_transfers=[transfer("coin", "a", "b", "1")])
    assert (
        StreamJob(spark, data, None, "job").typical_rows("token_transfers").count()
        == 64
    )


def test_batch_append_is_atomic_and_idempotent(spark, output):
    folder = Folder(spark, str(output))
    table = AppendTable(folder, spark.range(0).schema)
    (folder / "batch=0").mark("part-of-a-stopped-run.parquet")
    assert table.read().isEmpty()
    table.append(spark.range(2), 0)
    table.append(spark.range(2), 0)
    assert sorted_rows(table.read()) == [(0,), (1,)]


def test_upsert_table_reads_from_latest_compacted_snapshot(spark, output):
    batches = [
        [("a", 1), ("b", 1), ("c", 1)],
        [("a", 2), ("b", 0)],
        [("b", 3), ("c", 0)],
    ]
    batch_dfs = [make_dataframe(spark, "key string, net int", rows) for rows in batches]
    table = UpsertTable(
        Folder(spark, str(output)), batch_dfs[0].schema, ["key"], compact_every=2
    )
    for batch_id, df in enumerate(batch_dfs):
        table.upsert(df, batch_id, remove=col("net") == 0)
    assert sorted_rows(table.read(before=1)) == batches[0]
    assert sorted_rows(table.read()) == [("a", 2), ("b", 3)]
    folders = {Path(file).parts[-3:-1] for file in table.read().inputFiles()}
    assert folders == {("copies", "batch=1"), ("changes", "batch=2")}


@pytest.mark.parametrize(
    "day, batch_ids, files", [(1, [0, 1], 2), (9, [1], 1), (10, [], 0)]
)
def test_partitioned_table_prunes_batches_ending_before_date(
    spark, output, day, batch_ids, files
):
    batches = [
        [date(2019, 4, 1), date(2019, 4, 2)],
        [date(2019, 4, 1), date(2019, 4, 9)],
    ]
    batch_dfs = [
        make_dataframe(spark, "day date", [(day,) for day in days]).coalesce(1)
        for days in batches
    ]
    table = DatePartitionedTable(Folder(spark, str(output)), batch_dfs[0].schema, "day")
    for batch_id, df in enumerate(batch_dfs):
        table.append(df, batch_id, batches[batch_id])
    df = table.read([date(2019, 4, day)])
    assert sorted(row.batch_id for row in df.collect()) == batch_ids
    assert len(df.inputFiles()) == files
