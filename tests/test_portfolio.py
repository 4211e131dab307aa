"""Tests for the address portfolio jobs."""

import pytest

from chaintally.plans import portfolio
from tests.comparing import sorted_rows, read_stored_rows
from tests.ledgers import make_contract, transaction, transfer

METADATA = [("cent", "CNT", "Cents", "2")]
EXPECTED_PORTFOLIO_ROWS = [
    ("0xab", "fungible", "cent", "CNT", "Cents", "-0.05"),
    ("0xab", "native", "", "COIN", "Native coin", "1.500000000000000001"),
    ("0xab", "nft", "art", None, None, "10 9"),
]


@pytest.fixture
def data(make_data) -> str:
    return make_data(
        native_transactions=[transaction("bank", "0xab", 15 * 10**17 + 1)],
        token_transfers=[
            transfer("cent", "0xab", "shop", "5"),
            transfer("art", "mint", "0xab", "9 10 11"),
            transfer("art", "0xab", "shop", "11"),
        ],
        contracts=[
            make_contract("cent", fungible=True),
            make_contract("art", nft=True),
        ],
        token_metadata=METADATA,
    )


def test_address_lookup_normalizes_case_and_whitespace(spark, data):
    assert (
        sorted_rows(portfolio.address_portfolio(spark, data, address=" 0xAB\n"))
        == EXPECTED_PORTFOLIO_ROWS
    )


def test_portfolio_reads_published_snapshots_without_source_logs(
    spark, data, make_data, output
):
    assert (
        portfolio.portfolio_from_snapshots(spark, data, output_dir=output).count() == 7
    )
    metadata_only_dir = make_data(token_metadata=METADATA)
    portfolio_df = portfolio.portfolio_from_snapshots(
        spark, metadata_only_dir, address="0XAB", output_dir=output
    )
    assert sorted_rows(portfolio_df) == EXPECTED_PORTFOLIO_ROWS


def test_malformed_documents_are_quarantined(spark, make_data, output):
    # All payloads, including the truncated one, are synthetic.
    payloads = [
        '[{"balance_or_id": "1230", "decimal": "3"}]',
        "[]",
        '[{"code": "X"',
        None,
    ]
    documents = [(n, "a", "fungible", payload) for n, payload in enumerate(payloads)]
    data_dir = make_data(portfolio_documents=documents)
    portfolio_df = portfolio.portfolio_from_documents(
        spark, data_dir, output_dir=output
    )
    assert portfolio_df.select("document_id", "balance_or_id").collect() == [
        (0, "1.230")
    ]
    assert read_stored_rows(output / "unreadable_documents", "document_id") == [
        (2,),
        (3,),
    ]
