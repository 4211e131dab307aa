"""Tests for the NFT reports, using small inputs with hand-computed results."""

from datetime import date

import pytest

from chaintally.analytics import nft
from chaintally.plans import maintenance
from chaintally.streaming import holdings
from tests.comparing import sorted_rows
from tests.ledgers import make_contract, transaction, transfer, utc

ZERO_ADDRESS = "0x" + "0" * 40
REGISTRY = [make_contract("art", nft=True)] * 2
FIRST, SECOND, THIRD = (utc(f"2019-04-0{day}") for day in (1, 2, 3))


@pytest.fixture
def history(make_data) -> str:
    """Create a transfer history for token IDs 7 and 07, whose mint is loaded last.

    ID 7 is sent from a to b, then returns to a from c. ID 07 is burned.
    """
    transfers = [
        transfer("art", "a", "b", "7", "2019-04-02"),
        transfer("art", "a", ZERO_ADDRESS, "07", "2019-04-02"),
        transfer("art", "c", "a", "7", "2019-04-03", transaction_hash="gap"),
        transfer("art", "a", "b", None, "2019-04-03"),
        transfer("unlisted", "a", "b", "7", "2019-04-03"),
        transfer("art", None, "a", " 7 07  7", "2019-04-01", loaded="2019-04-20"),
    ]
    return make_data(token_transfers=transfers, contracts=REGISTRY)


def test_net_positions_keep_zero_and_negative_counts(spark, history):
    assert sorted_rows(nft.nft_net_positions(spark, history)) == [
        (ZERO_ADDRESS, "art", "07", 1, 0, 1),
        ("a", "art", "07", 1, 1, 0),
        ("a", "art", "7", 2, 1, 1),
        ("b", "art", "7", 1, 0, 1),
        ("c", "art", "7", 0, 1, -1),
    ]


def test_stream_removes_position_when_send_arrives_before_receipt(spark, history):
    assert sorted_rows(holdings.stream_nft_holdings(spark, history)) == [
        (ZERO_ADDRESS, "art", "07", 1),
        ("a", "art", "7", 1),
        ("b", "art", "7", 1),
        ("c", "art", "7", -1),
    ]


def test_latest_block_determines_owner_regardless_of_arrival_order(spark, history):
    expected = [
        ("art", "07", ZERO_ADDRESS, SECOND, True, 2),
        ("art", "7", "a", THIRD, False, 3),
    ]
    assert sorted_rows(nft.nft_current_owner(spark, history)) == expected
    assert sorted_rows(holdings.stream_nft_owners(spark, history)) == [
        row[:4] for row in expected
    ]


def test_ownership_periods_flag_returning_owner(spark, history):
    assert sorted_rows(nft.nft_ownership_periods(spark, history)) == [
        ("art", "07", 1, "a", FIRST, SECOND, False),
        ("art", "07", 2, ZERO_ADDRESS, SECOND, None, False),
        ("art", "7", 1, "a", FIRST, SECOND, False),
        ("art", "7", 2, "b", SECOND, THIRD, False),
        ("art", "7", 3, "a", THIRD, None, True),
    ]


def test_detects_custody_break_when_sender_never_received_token(spark, history):
    breaks_df = nft.nft_custody_breaks(spark, history)
    assert sorted_rows(breaks_df) == [("art", "7", "gap", 0, THIRD, "b", "c")]


def test_sale_requires_payment_with_exactly_one_transfer_to_payer(spark, make_data):
    amounts = {"cheap": 10, "dear": 30, "free": 0, "gift": 500, "bundle": 700}
    payments = [
        transaction("a", "shop", amounts[tx_hash], transaction_hash=tx_hash)
        for tx_hash in amounts
    ]
    transfers = [
        transfer(
            "art",
            "shop",
            "friend" if tx_hash == "gift" else "a",
            "1 2",
            transaction_hash=tx_hash,
        )
        for tx_hash in [*amounts, "cheap"]
    ]
    transfers.append(
        transfer("unlisted", "shop", "a", "1", transaction_hash="bundle", log_index=1)
    )
    data_dir = make_data(
        native_transactions=payments * 2, token_transfers=transfers, contracts=REGISTRY
    )
    assert sorted_rows(nft.nft_sale_prices(spark, data_dir)) == [
        ("art", date(2019, 4, 8), 2, 10, 10, 40)
    ]


def test_token_ids_in_both_lists_cancel_across_snapshot_rows(spark, make_data):
    snapshot_rows = [
        ("a", "art", "9 10  1 1", "3"),
        ("a", "art", None, "1"),
        ("b", "art", " ", None),
    ]
    assert sorted_rows(
        maintenance.nft_snapshot_cancel(spark, make_data(opening_nft=snapshot_rows))
    ) == [
        ("a", "art", ["10", "9"], ["3"], 1),
        ("b", "art", [], [], 0),
    ]
