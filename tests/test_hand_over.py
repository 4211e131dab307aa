"""Test JSON and CSV ingestion and export jobs on small inputs against hand-computed results."""

import json

import pytest

from chaintally.plans import exports, staging
from chaintally.streaming import feeds
from tests.comparing import sorted_rows
from tests.ledgers import transfer

SPECIAL_CHARS_TEXT = ' 007,"é"\\\t\n😀 '


@pytest.fixture
def staged_data(make_data) -> str:
    def make_record(value, sender=None, receiver=None, token="t") -> str:
        addresses = {"from_address": sender, "to_address": receiver}
        return json.dumps({"value": value, "token_address": token, **addresses})

    # The last three fungible records are intentionally invalid.
    fungible_records = [
        make_record("+5", "a", "b"),
        make_record(10**30, receiver="b"),
        make_record("2", "c", "c"),
    ]
    fungible_records += [
        make_record(" 7", "a", "b"),
        make_record("7", "a", "b", None),
        make_record("7", "a", "b")[:-1],
    ]
    nft_records = [
        make_record("9 10 10", "a", "b"),
        make_record("9", "b", "c"),
        make_record("1", "d", "d"),
    ]
    rows = [
        *(("fungible", text) for text in fungible_records),
        *(("nft", text) for text in nft_records),
    ]
    return make_data(
        staged_records=[(record_id, *row) for record_id, row in enumerate(rows)],
        opening_fungible=[
            ("a", "t", "3"),
            ("a", "t", "+2"),
            ("", "t", "1"),
            ("e", "t", "many"),
        ],
    )


def test_fungible_balances_can_exceed_64_bits(spark, staged_data):
    assert sorted_rows(staging.staged_json_fungible_balances(spark, staged_data)) == [
        ("a", "t", "-5"),
        ("b", "t", str(10**30 + 5)),
        ("c", "t", "0"),
    ]


def test_daily_batch_adds_records_to_valid_opening_balances(spark, staged_data):
    assert sorted_rows(staging.fungible_daily_batch(spark, staged_data)) == [
        ("", "t", "1"),
        ("a", "t", "0"),
        ("b", "t", str(10**30 + 5)),
        ("c", "t", "0"),
    ]


def test_empty_id_lists_load_as_null(spark, staged_data):
    assert sorted_rows(staging.staged_json_nft_holdings(spark, staged_data)) == [
        ("a", "t", None, "10 9"),
        ("b", "t", "10", None),
        ("c", "t", "9", None),
        ("d", "t", None, None),
    ]


def test_stream_ingest_assigns_first_matching_status(spark, staged_data):
    routed_df = feeds.stream_staged_json_ingest(spark, staged_data).where(
        "record_id BETWEEN 2 AND 6"
    )
    assert sorted_rows(routed_df) == [
        (2, "fungible", "accepted", "t", "2"),
        (3, "fungible", "bad_amount", "t", " 7"),
        (4, "fungible", "incomplete", None, "7"),
        (5, "fungible", "unreadable", None, None),
        (6, "nft", "accepted", "t", "9 10 10"),
    ]


def test_json_export_preserves_empty_strings_and_omits_nulls(spark, make_data):
    data_dir = make_data(
        token_transfers=[transfer("t", None, "", SPECIAL_CHARS_TEXT)] * 2
    )
    round_trip_df = exports.transfer_json_export(spark, data_dir)
    assert sorted_rows(round_trip_df) == [(None, "", "t", SPECIAL_CHARS_TEXT, 3)] * 2


def test_csv_export_preserves_all_values_except_empty_strings(spark, make_data):
    data_dir = make_data(
        opening_nft=[("a", "art", "007 08", ""), ("b", "other", None, " ")],
        token_metadata=[("art", "null", SPECIAL_CHARS_TEXT, None)],
    )
    assert sorted_rows(exports.holdings_csv_export(spark, data_dir)) == [
        ("a", "art", "007 08", None, "null", SPECIAL_CHARS_TEXT),
        ("b", "other", None, " ", None, None),
    ]


def test_portfolio_export_sorts_entries_by_token_then_lexicographically(
    spark, make_data
):
    data_dir = make_data(
        opening_native=[("a", "+1"), ("b", None)],
        opening_fungible=[("a", "u", "1"), ("a", "t", "9"), ("a", "t", "10")],
        opening_nft=[("a", "t", "7 8", "1"), ("b", "t", None, "1")],
        token_metadata=[("t", "T", None, "02")],
    )
    documents = sorted_rows(exports.portfolio_json_export(spark, data_dir))
    entries_with_metadata = [
        {"balance_or_id": balance, "code": "T", "decimal": "02"}
        for balance in ("10", "9")
    ]
    assert [(*fields, json.loads(payload)) for *fields, payload in documents] == [
        ("a", "fungible", 3, [*entries_with_metadata, {"balance_or_id": "1"}]),
        (
            "a",
            "native",
            1,
            [{"balance_or_id": "+1", "code": "COIN", "name": "Native coin"}],
        ),
        ("a", "nft", 1, [{"balance_or_id": "7 8", "code": "T"}]),
    ]
