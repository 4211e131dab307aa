"""Test jobs on small inputs against hand-computed results, independently of the reference SQL."""

from datetime import date

import pytest

from chaintally.analytics import prices, tokens
from chaintally.plans import health, maintenance, portfolio, schedule, snapshots
from chaintally.sources.json_records import decode_arrays, decode_objects
from tests.comparing import sorted_rows
from tests.ledgers import make_contract, make_dataframe, transaction, transfer, utc

REGISTRY = [
    make_contract("coin", fungible=True),
    make_contract("gem", fungible=True),
    make_contract("art", nft=True),
]


@pytest.fixture
def legacy_data(make_data) -> str:
    def make_transfers(holder: str) -> list[dict]:
        return [
            transfer("any", holder, "a", "1", "2019-04-13"),
            transfer("any", holder, "a", "20", "2019-04-14"),
            transfer("any", holder, "a", "300", "2019-04-15"),
            transfer("any", "b", holder, "4000", "2019-04-13"),
            transfer("any", "b", holder, "50000", "2019-04-20"),
            transfer(holder, "b", "a", "600000", "2019-04-13"),
        ]

    return make_data(
        token_transfers=make_transfers("coin") + make_transfers("art"),
        contracts=REGISTRY,
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            snapshots.fungible_full_as_written,
            [("a", "any", "1"), ("coin", "any", "54000")],
        ),
        (
            snapshots.fungible_daily_as_written,
            [("a", "any", "21"), ("coin", "any", "108000")],
        ),
        (
            snapshots.nft_full_as_written,
            [("a", "any", "1", ""), ("art", "any", "4000 50000", "")],
        ),
        (
            snapshots.nft_daily_as_written,
            [("a", "any", "1 20", ""), ("art", "any", "4000 50000", "")],
        ),
    ],
)
def test_legacy_rules_filter_by_holder_and_apply_only_credits(
    spark, legacy_data, job, expected
):
    assert sorted_rows(job(spark, legacy_data)) == expected


def test_daily_update_restart_applies_each_day_exactly_once(spark, make_data):
    transactions = [transaction("a", "b", 10**n, f"2019-04-{13 + n}") for n in range(5)]
    assert sorted_rows(
        schedule.daily_update_restart(
            spark, make_data(native_transactions=transactions)
        )
    ) == [
        ("a", date(2019, 4, 16), "-111"),
        ("b", date(2019, 4, 16), "111"),
    ]


def test_portfolio_lookup_counts_searches_and_returns_only_searched_addresses(
    spark, make_data
):
    searches = [
        (n, utc("2019-04-15"), text)
        for n, text in enumerate([" 0xA\n", "0xa", "0xc", None])
    ]
    data_dir = make_data(
        native_transactions=[transaction("0xb", "0xa", 15 * 10**17)],
        token_transfers=[
            transfer("coin", "0xa", "0xb", "5"),
            transfer("art", "0xb", "0xa", "9 10"),
        ],
        contracts=REGISTRY,
        token_metadata=[("coin", "CN", "Coin", "2")],
        address_lookups=searches,
    )
    assert sorted_rows(portfolio.portfolio_lookup(spark, data_dir)) == [
        ("0xa", 2, "fungible", "coin", "CN", "Coin", "-0.05"),
        ("0xa", 2, "native", "", "COIN", "Native coin", "1.500000000000000000"),
        ("0xa", 2, "nft", "art", None, None, "10 9"),
    ]


def test_corrections_include_only_rows_loaded_after_next_day_run(spark, make_data):
    transactions = [
        transaction("a", None, 1, "2019-04-01 23:59", "2019-04-02 05:30"),
        transaction("a", None, 20, "2019-04-01 00:00", "2019-04-02 05:30:01"),
        transaction(None, "a", 300, "2019-04-03 12:00", "2019-04-09"),
    ]
    assert sorted_rows(
        maintenance.late_row_corrections(
            spark, make_data(native_transactions=transactions)
        )
    ) == [
        ("a", date(2019, 4, 1), -20, -20),
        ("a", date(2019, 4, 3), 300, 280),
    ]


def test_missed_row_counts_use_per_run_cutoff(spark, make_data):
    arrival_times = [
        f"2019-04-02 {time}" for time in ("04:30", "04:45", "05:15", "05:45")
    ]
    data_dir = make_data(
        native_transactions=[
            transaction("a", "b", 1, "2019-04-01", loaded_at)
            for loaded_at in arrival_times
        ],
        token_transfers=[
            transfer("coin", "a", "b", "1", "2019-04-01", loaded_at)
            for loaded_at in arrival_times
        ],
    )
    missed_df = health.log_arrival_delays(spark, data_dir).select("run", "missed")
    assert dict(missed_df.collect()) == {"fungible": 3, "nft": 2, "native": 1}


def test_exactly_half_of_token_supply_is_not_a_majority(spark, make_data):
    transfers = [
        transfer("coin", None, holder, value) for holder, value in zip("abcd", "1135")
    ]
    (row,) = tokens.token_concentration(
        spark, make_data(token_transfers=transfers, contracts=REGISTRY)
    ).collect()
    assert row == ("coin", 4, "10", pytest.approx(0.36), 2)


def test_aggregates_swaps_into_weekly_ohlc_candle(spark, make_data):
    def make_trade(transaction_hash: str, timestamp: str, *legs: tuple) -> list[dict]:
        return [
            transfer(*leg, timestamp, transaction_hash=transaction_hash, log_index=n)
            for n, leg in enumerate(legs)
        ]

    transfers = [
        *make_trade(
            "first", "2019-04-01", ("gem", "a", "b", "6"), ("coin", "b", "a", "+2")
        )
        * 2,
        *make_trade(
            "high", "2019-04-02", ("coin", "a", "b", "1"), ("gem", "b", "a", "9" * 78)
        ),
        *make_trade(
            "last", "2019-04-07 23:59", ("coin", "a", "b", "4"), ("gem", "b", "a", "2")
        ),
        *make_trade(
            "one way", "2019-04-03", ("coin", "a", "b", "1"), ("gem", "a", "b", "1")
        ),
        *make_trade(
            "free", "2019-04-03", ("coin", "a", "b", "0"), ("gem", "b", "a", "1")
        ),
        *make_trade(
            "unlisted", "2019-04-03", ("art", "a", "b", "1"), ("gem", "b", "a", "1")
        ),
    ]
    candles_df = prices.token_swap_prices(
        spark, make_data(token_transfers=transfers, contracts=REGISTRY)
    )
    assert candles_df.collect() == [
        ("coin", "gem", date(2019, 4, 1), 3, 3.0, 1e78, 0.5, 0.5, "7", str(10**78 + 7))
    ]


def test_holdings_are_valued_at_latest_purchase_price(spark, make_data):
    purchases = [
        ("coin", "10", 50, "01"),
        ("coin", "10", 30, "02"),
        ("art", "1 2 2", 14, "03"),
    ]
    purchases.append(("coin", "1", 999, "15"))
    data_dir = make_data(
        native_transactions=[
            transaction(
                "a", "shop", amount_paid, f"2019-04-{day}", transaction_hash=day
            )
            for _, _, amount_paid, day in purchases
        ],
        token_transfers=[
            transfer(token, "shop", "a", value, f"2019-04-{day}", transaction_hash=day)
            for token, value, _, day in purchases
        ]
        + [transfer("gem", None, "a", "1"), transfer("art", None, "a", "1")],
        contracts=REGISTRY,
    )
    assert sorted_rows(prices.portfolio_valuation(spark, data_dir)) == [
        ("a", 0.0, 60.0, 14.0, 1),
        ("shop", 94.0, 0.0, 0.0, 0),
    ]


@pytest.mark.parametrize(
    "number", ["1.50", "1e3", "12345678901234567890.5", "1E400", "-0", "[1.0,2]"]
)
def test_unquoted_json_numbers_keep_original_text(spark, number):
    record = rf'{{"a": "x\": 1.50, \\", "other": 2.50, "b" : {number} }}'
    df = make_dataframe(spark, "object string, array string", [(record, f"[{record}]")])
    expected = ('x": 1.50, \\', number)
    assert decode_objects(df, "object", ["a", "b"]).first()[-2:] == expected
    assert decode_arrays(df, "array", ["a", "b"]).first().entries == [expected]


def test_malformed_json_numbers_are_marked_unreadable(spark):
    # These records are intentionally malformed.
    records = [
        '{"a": 01.5}',
        '{"a": 1.}',
        '{"a": 1.5x}',
        '{"a": 1, 2.5: 3}',
        '{"a": 1.5',
    ]
    df = make_dataframe(spark, "record string", [(record,) for record in records])
    assert decode_objects(df, "record", ["a"]).where("readable").isEmpty()
