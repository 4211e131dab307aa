"""Tests for the side outputs written by the staging, ingestion and validation jobs."""

import json
from datetime import date

import pytest

from chaintally.plans import fetching, health, ingest, staging
from chaintally.sources.folders import Folder
from chaintally.sources.ledger import Ledger
from tests.comparing import sorted_rows, read_stored_rows
from tests.ledgers import make_contract, append_table_files, transaction, transfer


def test_fetch_overwrites_previously_staged_rows(spark, make_data, output):
    days = ["2019-04-14", "2019-04-15", "2019-04-16"]
    transfers = [transfer("both", "a", "b", day, day) for day in days]
    registry = [make_contract("both", fungible=True, nft=True)]
    data_dir = make_data(token_transfers=transfers, contracts=registry)
    fetching.token_transfers_stage(spark, data_dir, days[0], days[1], output_dir=output)
    fetching.token_transfers_stage(spark, data_dir, days[1], days[2], output_dir=output)
    assert read_stored_rows(output / "fungible_staging", "value") == [(days[1],)]
    assert read_stored_rows(output / "nft_staging", "value") == [(days[1],)]


def test_invalid_records_are_quarantined_with_reason(spark, make_data, output):
    # All records, including the truncated one, are synthetic.
    valid_records = [{"address": "a", "balance": "-4"}, {"address": "", "balance": 9}]
    invalid_records = [{"address": "a"}, {"address": "a", "balance": "1e3"}]
    records = [
        *map(json.dumps, valid_records + invalid_records),
        '{"address": "a", "bal',
    ]
    data_dir = make_data(
        staged_records=[(n, "native", text) for n, text in enumerate(records)]
    )
    staging.staged_json_native_balances(spark, data_dir, output_dir=output)
    version_dir = output / "native_from_records/version=1"
    assert read_stored_rows(version_dir / "snapshot") == [("", "9"), ("a", "-4")]
    assert read_stored_rows(version_dir / "quarantine", "record_id", "status") == [
        (2, "incomplete"),
        (3, "bad_amount"),
        (4, "unreadable"),
    ]


def test_deliveries_are_partitioned_by_block_date_and_deduplicated(
    spark, make_data, output
):
    original = transaction("a", "b", 1, "2019-04-13", transaction_hash="first")
    redelivered = transaction("a", "b", 2, "2019-04-14", transaction_hash="first")
    late = transaction("a", "b", 3, "2019-04-10", "2019-04-14", transaction_hash="late")
    folder = Folder(spark, str(output))
    for rows in ([original, original], [redelivered, late], [redelivered, late]):
        delivery_df = Ledger(spark, make_data(native_transactions=rows)).transactions
        ingest.load_delivery(delivery_df, folder)
    stored_df = ingest.read_stored_transactions(folder).select("block_date", "value")
    assert sorted_rows(stored_df) == [(date(2019, 4, 10), 3), (date(2019, 4, 13), 1)]
    assert read_stored_rows(output / "block_date=2019-04-10", "transaction_hash") == [
        ("late",)
    ]


@pytest.fixture
def partly_faulty(make_data) -> str:
    transfers = [
        transfer("coin", "a", "b", "1"),
        transfer("coin", None, "b", "0x1"),
        transfer("unknown", "a", "b", "0x1"),
    ]
    return make_data(
        token_transfers=transfers, contracts=[make_contract("coin", fungible=True)]
    )


def test_validation_quarantines_invalid_transfers_and_counts_faults(
    spark, partly_faulty, output
):
    ingest.transfer_quarantine(spark, partly_faulty, output_dir=output)
    version_dir = output / "validated_transfers/version=1"
    assert read_stored_rows(version_dir / "quarantine", "faults") == [
        (["no_sender", "bad_amount"],)
    ]
    assert read_stored_rows(version_dir / "clean", "token_address") == [
        ("coin",),
        ("unknown",),
    ]
    assert read_stored_rows(version_dir / "fault_counts") == [
        ("bad_amount", 1),
        ("no_sender", 1),
    ]


def test_strict_validation_fails_before_writing(spark, partly_faulty, output):
    with pytest.raises(ingest.InvalidTransfersError, match="bad_amount"):
        ingest.transfer_quarantine(spark, partly_faulty, strict=True, output_dir=output)
    assert not output.exists()


def test_partition_report_respects_split_size(spark, tmp_path):
    for _ in range(40):
        rows = [transaction("a", "b", 1)] * 3
        append_table_files(
            tmp_path,
            native_transactions=rows,
            token_transfers=[transfer("t", "a", "b", "1")],
        )
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    sizes_df = health.log_partition_sizes(spark, tmp_path, split_bytes=100_000).select(
        "log", "rows"
    )
    assert (
        sorted_rows(sizes_df)
        == [("native_transactions", 3)] * 40 + [("token_transfers", 1)] * 40
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes
