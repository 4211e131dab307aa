"""Tests for the registry and token reports on small inputs with hand-computed results."""

from datetime import date

from chaintally.analytics import network, overlap, tokens
from chaintally.plans import audits
from chaintally.streaming import activity, feeds
from tests.comparing import sorted_rows
from tests.ledgers import make_contract, transaction, transfer, utc

ZERO_ADDRESS = "0x" + "0" * 40
REGISTRY = [make_contract("coin", fungible=True)] * 2 + [
    make_contract("gem", fungible=True)
]


def test_registry_entries_conflict_only_if_flag_is_both_true_and_false(
    spark, make_data
):
    contracts = [
        *(make_contract("both", fungible=True), make_contract("both", nft=True)),
        *(make_contract("disputed", nft=True), make_contract("disputed", nft=False)),
        *(
            make_contract("plain", fungible=False),
            make_contract("unknown"),
            make_contract("unknown"),
        ),
    ]
    assert sorted_rows(
        audits.contract_registry_sets(spark, make_data(contracts=contracts))
    ) == [
        ("both", True, True, False, False, 2),
        ("disputed", False, True, False, True, 2),
        ("plain", False, False, False, False, 1),
        ("unknown", False, False, True, False, 2),
    ]


def test_unregistered_tokens_are_classified_as_absent_or_unflagged(spark, make_data):
    first_day, second_day = "2019-04-01", "2019-04-02"
    transfers = [
        *[transfer("lost", "a", "b", "bad", first_day)] * 2,
        transfer("lost", "a", None, "1", second_day),
        transfer("plain", "a", None, "1", first_day),
        transfer("coin", "a", "b", "1"),
    ]
    contracts = [
        *REGISTRY,
        make_contract("coin", fungible=False),
        make_contract("plain"),
        make_contract("plain"),
    ]
    data = make_data(token_transfers=transfers, contracts=contracts)
    assert sorted_rows(audits.unregistered_tokens(spark, data)) == [
        ("lost", "absent", 3, 1, utc(first_day), utc(second_day)),
        ("plain", "unflagged", 1, 0, utc(first_day), utc(first_day)),
    ]


def test_cutoff_applies_whether_contract_is_sender_or_recipient(spark, make_data):
    transfers = [
        transfer("any", "coin", None, "1"),
        *[transfer("any", "a", "coin", "2")] * 2,
        transfer("any", "coin", "gem", "3"),
        transfer("any", "a", "coin", "4", "2019-04-14"),
        transfer("coin", "a", "COIN", "5"),
    ]
    data = make_data(token_transfers=transfers, contracts=REGISTRY)
    matched_df = audits.transfers_touching_contracts(spark, data).select(
        "value", "matched"
    )
    assert sorted_rows(matched_df) == [
        ("1", "from"),
        ("2", "to"),
        ("2", "to"),
        ("3", "both"),
    ]


def test_balance_total_reconciles_with_transfers_missing_an_address(spark, make_data):
    rows = [
        (None, "a", "9" * 78),
        ("b", None, "+9"),
        (ZERO_ADDRESS, "a", "5"),
        (None, None, "7"),
    ]
    transfers = [transfer("coin", *row) for row in [*rows, ("c", "a", "1.5")]]
    data = make_data(token_transfers=transfers, contracts=REGISTRY)
    assert sorted_rows(audits.token_conservation_audit(spark, data)) == [
        ("coin", 4, "9" * 77 + "0", "9" * 78, "9", 1)
    ]


def test_scaled_amounts_keep_trailing_zeros_and_drop_redundant_signs(spark, make_data):
    rows = [
        ("coin", "-50"),
        ("coin", "-0"),
        ("coin", "+001000"),
        ("gem", "7"),
        ("gem", "1e3"),
    ]
    transfers = [
        transfer(token, "a", "b", value, transaction_hash="x", log_index=index)
        for index, (token, value) in enumerate(rows)
    ]
    metadata = [("coin", "CN", "Coin", "3"), ("gem", None, "Gem", "two")]
    data = make_data(
        token_transfers=transfers, contracts=REGISTRY, token_metadata=metadata
    )
    assert sorted_rows(tokens.transfer_amounts_scaled(spark, data)) == [
        ("x", 0, "coin", "CN", 3, "-0.050", -0.05),
        ("x", 1, "coin", "CN", 3, "0.000", 0.0),
        ("x", 2, "coin", "CN", 3, "1.000", 1.0),
        ("x", 3, "gem", None, 0, "7", 7.0),
    ]


def test_holders_are_counted_at_the_end_of_each_day(spark, make_data):
    rows = [
        (ZERO_ADDRESS, "a", 1),
        ("a", "b", 2),
        ("b", "c", 2),
        ("c", "c", 3),
        ("c", ZERO_ADDRESS, 5),
    ]
    transfers = [
        transfer("coin", *addresses, "5", f"2019-04-0{day}") for *addresses, day in rows
    ]
    data = make_data(token_transfers=transfers, contracts=REGISTRY)
    assert sorted_rows(tokens.token_holder_counts_daily(spark, data)) == [
        ("coin", date(2019, 4, 1), 1, 1, 0),
        ("coin", date(2019, 4, 2), 1, 1, 1),
        ("coin", date(2019, 4, 3), 1, 0, 0),
        ("coin", date(2019, 4, 5), 0, 0, 1),
    ]


def test_redelivered_event_is_deduplicated_regardless_of_lateness(spark, make_data):
    event = transfer("coin", None, "a", "bad", "2019-02-11")
    duplicate = event | {"loaded_at": utc("2019-04-20"), "block_number": 2}
    transfers = [event, event | {"log_index": 1}, event | {"value": None}, duplicate]
    events_df = feeds.stream_transfer_dedup(spark, make_data(token_transfers=transfers))
    assert sorted_rows(events_df.select("log_index", "value")) == [
        (0, "bad"),
        (0, None),
        (1, "bad"),
    ]


def test_transfer_falls_in_four_end_exclusive_sliding_windows(spark, make_data):
    transfers = [
        transfer("coin", "a", "b", "1", "2019-04-02 06:00"),
        transfer(
            "coin", ZERO_ADDRESS, "b", None, "2019-04-02 05:59", loaded="2019-04-20"
        ),
    ]
    assert sorted_rows(
        activity.stream_token_activity(spark, make_data(token_transfers=transfers))
    ) == [
        ("coin", utc("2019-04-01 06:00"), 1, 1, 1),
        ("coin", utc("2019-04-01 12:00"), 2, 1, 1),
        ("coin", utc("2019-04-01 18:00"), 2, 1, 1),
        ("coin", utc("2019-04-02 00:00"), 2, 1, 1),
        ("coin", utc("2019-04-02 06:00"), 1, 0, 1),
    ]


def test_rollup_counts_transfers_and_distinct_addresses_at_each_level(spark, make_data):
    transfers = [
        transfer("coin", "a", "b", "1", "2019-03-31 23:59"),
        transfer("coin", "a", None, None, "2019-04-01"),
        transfer("gem", "a", "c", "1", "2019-04-01"),
    ]
    assert sorted_rows(
        tokens.token_activity_rollup(spark, make_data(token_transfers=transfers))
    ) == [
        ("all", "", "", 3, 1, 2),
        ("month", "", "2019-03", 1, 1, 1),
        ("month", "", "2019-04", 2, 1, 1),
        ("token", "coin", "", 2, 1, 1),
        ("token", "gem", "", 1, 1, 1),
        ("token_month", "coin", "2019-03", 1, 1, 1),
        ("token_month", "coin", "2019-04", 1, 1, 0),
        ("token_month", "gem", "2019-04", 1, 1, 1),
    ]


def test_drift_reports_only_balances_a_migration_would_change(spark, make_data):
    transfers = [
        transfer("coin", "a", "gem", "5"),
        transfer("coin", None, "gem", "20", "2019-04-14"),
        transfer("gem", None, "coin", "7"),
        transfer("other", "coin", "b", "0"),
    ]
    data = make_data(token_transfers=transfers, contracts=REGISTRY)
    assert sorted_rows(audits.as_written_drift(spark, data)) == [
        ("a", "coin", "-5", None, "missing"),
        ("b", "other", None, "0", "extra"),
        ("gem", "coin", "5", "25", "different"),
    ]


def test_transaction_details_include_transactions_from_either_source(spark, make_data):
    transfers = [
        transfer("coin", "a", None, value, transaction_hash="lost", log_index=index)
        for index, value in [(10, "bad"), (9, "1"), (9, "1")]
    ]
    native_only_tx = transaction("a", "b", 5, transaction_hash="bare")
    data = make_data(
        native_transactions=[native_only_tx] * 2, token_transfers=transfers
    )
    expected_transfers = [(9, "coin", "a", None, "1"), (10, "coin", "a", None, "bad")]
    assert sorted(network.transaction_details(spark, data).collect()) == [
        ("bare", True, "a", "b", 5, []),
        ("lost", False, None, None, None, expected_transfers),
    ]


def test_audience_overlap_threshold_is_inclusive(spark, make_data):
    audiences = {
        "small": range(5),
        "wide": range(25),
        "wider": range(26),
        "tiny": range(4),
    }
    transfers = [
        transfer(token, None, str(n), None)
        for token in audiences
        for n in audiences[token]
    ]
    assert sorted_rows(
        overlap.token_audience_overlap(spark, make_data(token_transfers=transfers))
    ) == [
        ("small", "wide", 5, 0.2),
        ("wide", "wider", 25, 25 / 26),
    ]


def test_portfolio_similarity_threshold_is_inclusive(spark, make_data):
    portfolios = {
        "a": range(8),
        "b": range(10),
        "c": range(11),
        "d": range(4),
        "e": range(4),
    }
    transfers = [
        transfer(str(token), None, address, None)
        for address in portfolios
        for token in portfolios[address]
    ]
    similar_df = overlap.approx_similar_portfolios(
        spark, make_data(token_transfers=transfers)
    )
    assert sorted_rows(similar_df) == [("a", "b", 0.8), ("b", "c", 10 / 11)]
