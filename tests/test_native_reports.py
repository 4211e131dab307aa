"""Tests for the native coin reports, using small inputs with hand-computed results."""

from datetime import date

from chaintally.analytics import addresses, native, network
from chaintally.plans import audits
from tests.comparing import sorted_rows
from tests.ledgers import make_contract, transaction, transfer, utc


def _april_date(day: int) -> date:
    return date(2019, 4, day)


def test_zero_net_change_does_not_start_balance_period(spark, make_data):
    transactions = [
        *[transaction(None, "a", 5, "2019-04-01 23:59")] * 2,
        transaction("a", "a", 9, "2019-04-02"),
        transaction("a", "b", None, "2019-04-03"),
        transaction("a", "b", 12, "2019-04-04", receipt_status=0),
    ]
    history_df = native.native_balance_history(
        spark, make_data(native_transactions=transactions)
    )
    assert sorted_rows(history_df) == [
        ("a", _april_date(1), _april_date(4), 10, 10),
        ("a", _april_date(4), None, -12, -2),
        ("b", _april_date(4), None, 12, 12),
    ]


def test_statement_lists_deduplicated_transactions_in_block_order(spark, make_data):
    day, next_day = "2019-04-01", "2019-04-02"
    transactions = [
        transaction("a", None, 7, day, transaction_hash="x", transaction_index=2),
        transaction(None, "a", 5, day, transaction_hash="y", transaction_index=1),
        transaction(None, "a", 500, day, "2019-04-09", transaction_hash="y"),
        transaction("a", "a", 9, next_day, transaction_hash="self"),
        transaction("a", "b", None, next_day),
    ]
    assert sorted_rows(
        native.address_statement(spark, make_data(native_transactions=transactions))
    ) == [
        ("a", 1, "y", utc(day), 5, 5),
        ("a", 2, "x", utc(day), -7, -2),
        ("a", 3, "self", utc(next_day), 0, -2),
    ]


def test_balance_includes_only_transactions_strictly_before_lookup_time(
    spark, make_data
):
    transactions = [
        transaction(None, "a", 5, "2019-04-01", "2019-04-20"),
        transaction("a", None, 0, "2019-04-02"),
        transaction("a", None, 7, "2019-04-03"),
    ]
    searches = [("01", "a"), ("03", " A\t"), ("04", "a"), ("04", "other"), ("04", None)]
    lookups = [
        (n, utc(f"2019-04-{day}"), text) for n, (day, text) in enumerate(searches)
    ]
    data_dir = make_data(native_transactions=transactions, address_lookups=lookups)
    assert sorted_rows(native.balance_at_lookup_time(spark, data_dir)) == [
        (0, "a", 0, None),
        (1, "a", 5, utc("2019-04-02")),
        (2, "a", -2, utc("2019-04-03")),
        (3, "other", 0, None),
        (4, None, 0, None),
    ]


def test_monthly_average_includes_inactive_days_and_truncates_toward_zero(
    spark, make_data
):
    transactions = [
        transaction("old", "a", 10, "2019-02-28 23:59"),
        transaction("b", "a", 40, "2019-03-30"),
        transaction("a", "new", 999, "2019-04-01"),
    ]
    balances_df = native.native_monthly_balance(
        spark, make_data(native_transactions=transactions)
    )
    assert sorted_rows(balances_df) == [
        ("a", 12, 10, 50, 50),
        ("b", -2, -40, 0, -40),
        ("old", -10, -10, -10, -10),
    ]


def test_coin_age_spends_coins_in_fifo_order(spark, make_data):
    transactions = [
        transaction("a", "shop", 13, "2019-03-31"),
        *(
            transaction("bank", "a", 10, f"2019-04-{day}")
            for day in ("01", "05", "14", "15")
        ),
        transaction("a", "a", 99),
        transaction("a", None, 99),
    ]
    assert sorted_rows(
        native.native_coin_age(spark, make_data(native_transactions=transactions))
    ) == [
        ("a", _april_date(5), 7, 10),
        ("a", _april_date(14), 10, 1),
        ("shop", date(2019, 3, 31), 13, 15),
    ]


def test_failed_transaction_transfers_no_value_but_incurs_fee(spark, make_data):
    transactions = [
        *[transaction("a", "b", 100, gas_price=2, receipt_gas_used=3)] * 2,
        transaction(
            "a", "c", 50, gas_price=10**18, receipt_gas_used=10**6, receipt_status=0
        ),
        transaction("b", None, 1, gas_price=5),
        transaction("a", "d", 1, "2019-04-14"),
    ]
    balances_df = audits.native_balances_with_fees(
        spark, make_data(native_transactions=transactions)
    )
    assert sorted_rows(balances_df) == [
        ("a", -100, 10**24 + 6, -(10**24) - 106),
        ("b", 99, 0, 99),
        ("c", 0, 0, 0),
    ]


def test_daily_stats_use_lower_median_and_count_new_addresses(spark, make_data):
    transactions = [
        transaction("a", "b", 1, "2019-04-01", gas_price=9, receipt_status=0),
        transaction("a", None, 2, "2019-04-01 23:59", gas_price=4),
        transaction("b", "c", None, "2019-04-02"),
    ]
    assert sorted_rows(
        network.network_daily_stats(spark, make_data(native_transactions=transactions))
    ) == [
        (_april_date(1), 2, 1, 1, 3, 2, 2, 4),
        (_april_date(2), 1, 0, 0, 0, 2, 1, None),
    ]


def test_weekly_cohorts_start_on_monday_and_count_only_senders(spark, make_data):
    sender_days = [
        ("a", "01"),
        ("a", "02"),
        ("b", "07 23:59"),
        ("c", "08"),
        ("a", "15"),
        (None, "15"),
    ]
    transactions = [
        transaction(sender, "b", 1, f"2019-04-{day}") for sender, day in sender_days
    ]
    retention_df = network.address_cohort_retention(
        spark, make_data(native_transactions=transactions)
    )
    assert sorted_rows(retention_df) == [
        (_april_date(1), 0, 2, 2, 1.0),
        (_april_date(1), 2, 1, 2, 0.5),
        (_april_date(8), 0, 1, 1, 1.0),
    ]


def test_address_overview_combines_transactions_and_token_transfers(spark, make_data):
    day1, day2, day3 = (f"2019-04-0{day}" for day in (1, 2, 3))
    data_dir = make_data(
        native_transactions=[
            transaction("a", receiver, None, day2) for receiver in ("a", None)
        ],
        token_transfers=[
            transfer("coin", "a", "a", "1", day1),
            *[transfer("gem", "a", "b", None, day3)] * 2,
        ],
        contracts=[make_contract("b"), make_contract("b"), make_contract("unseen")],
    )
    assert sorted_rows(addresses.address_overview(spark, data_dir)) == [
        ("a", 2, 1, 3, 2, utc(day1), utc(day3), False),
        ("b", 0, 0, 2, 1, utc(day3), utc(day3), True),
    ]
