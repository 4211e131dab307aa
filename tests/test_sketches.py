"""Tests for sketch estimates against exact results on sample, edge-case and empty data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from chaintally.analytics import prices, sketches
from chaintally.crosscheck import add_shared_definitions
from tests.comparing import list_files_with_mtimes, run_sql, sorted_rows
from tests.ledgers import transaction


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def _query_expected_activity(data: str) -> list[tuple[date, str]]:
    return sorted_rows(run_sql(add_shared_definitions("FROM sightings"), data))


def test_active_address_estimates_are_within_five_percent(spark, data):
    active_by_day = defaultdict(set)
    for day, address in _query_expected_activity(data):
        active_by_day[day].add(address)
    estimates = sketches.approx_active_addresses(spark, data).collect()
    assert sorted(row.block_date for row in estimates) == sorted(active_by_day)
    for day, estimate_1d, estimate_30d in estimates:
        active_30d = set.union(
            *(active_by_day[d] for d in active_by_day if 0 <= (day - d).days < 30)
        )
        assert estimate_1d == pytest.approx(len(active_by_day[day]), rel=0.05, abs=2)
        assert estimate_30d == pytest.approx(len(active_30d), rel=0.05, abs=2)


def test_period_estimate_uses_stored_sketches(spark, data, empty_data, output):
    sketches.approx_active_addresses(spark, data, output_dir=output)
    march = ("2019-03-01", "2019-04-01")
    estimate_df = sketches.approx_active_in_period(
        spark, empty_data, *march, output_dir=output
    )
    expected = {
        address for day, address in _query_expected_activity(data) if day.month == 3
    }
    assert estimate_df.first().active == pytest.approx(len(expected), rel=0.05)


def test_balance_quantile_rank_error_is_within_one_percent(spark, data):
    sql = """
        SELECT token_address, sum(change)::VARCHAR FROM fungible_legs
        WHERE address NOT IN (FROM zero) GROUP BY token_address, address"""
    balances = defaultdict(list)
    for token, balance in sorted_rows(run_sql(add_shared_definitions(sql), data)):
        if int(balance) > 0:
            balances[token].append(int(balance))

    estimates = sketches.approx_balance_quantiles(spark, data).collect()
    assert sorted(row.token_address for row in estimates) == sorted(balances)
    for row in estimates:
        sorted_balances = sorted(balances[row.token_address])
        assert row.holders == len(sorted_balances)
        for name, quantile in sketches.QUANTILES.items():
            lower = sorted_balances[
                max(1, math.floor((quantile - 0.01) * row.holders)) - 1
            ]
            upper = sorted_balances[
                min(row.holders, math.ceil((quantile + 0.01) * row.holders)) - 1
            ]
            assert lower * (1 - 1e-9) <= row[name] <= upper * (1 + 1e-9)


def test_finds_all_heavy_hitters_with_bounded_count_error(spark, data):
    exact_counts = Counter(address for _, address in _query_expected_activity(data))
    total = exact_counts.total()
    estimates = sketches.approx_heavy_addresses(spark, data).collect()
    heavy_hitters = {
        address for address, count in exact_counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters <= {row.address for row in estimates}
    for row in estimates:
        assert row.total == total
        assert exact_counts[row.address] >= 0.004 * total
        assert abs(row.occurrences - exact_counts[row.address]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    addresses_df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 1000 < 5 THEN 'heavy' WHEN id % 1000 < 8 THEN 'light' ELSE string(id) END"
        " AS address"
    )
    (row,) = sketches.find_heavy_hitters(addresses_df, 0.0045).collect()
    assert row == ("heavy", pytest.approx(2000, abs=400), 400_000)


def test_sketches_are_updated_with_new_days_and_late_rows(spark, make_data, output):
    transactions = [transaction("a", "b", 1, "2019-03-10")]

    def estimate_active_addresses() -> int:
        data = make_data(native_transactions=transactions)
        return (
            sketches.approx_active_in_period(spark, data, output_dir=output)
            .first()
            .active
        )

    assert estimate_active_addresses() == 2
    transactions.append(transaction("c", "d", 1, "2019-03-05"))
    assert estimate_active_addresses() == 4
    transactions.append(transaction("a", "e", 1, "2019-03-10", loaded="2019-03-15"))
    assert estimate_active_addresses() == 5
    files_before = list_files_with_mtimes(output)
    assert (
        estimate_active_addresses() == 5
        and list_files_with_mtimes(output) == files_before
    )


def test_gas_price_quantile_rank_error_is_within_one_percent(spark, make_data):
    rng = Random(0)
    blocks = [
        -1,
        0,
        1,
        199,
        200,
        201,
        399,
        400,
        1000,
        *rng.sample(range(600), 60),
        *[150] * 35,
    ]
    transactions = [
        transaction("a", "b", 1, block_number=rng.choice(blocks), gas_price=price)
        for price in [None, 0, *(int(rng.paretovariate(1) * 50) for _ in range(30_000))]
    ]
    results = prices.gas_price_tracker(
        spark, make_data(native_transactions=transactions + transactions[:500])
    ).collect()
    assert sorted(row.block_number for row in results) == sorted(set(blocks))
    for block, count, *estimates in results:
        window_prices = sorted(
            row["gas_price"]
            for row in transactions[2:]
            if 0 <= block - row["block_number"] < 200
        )
        assert count == len(window_prices) and set(estimates) <= set(window_prices)
        for quantile, price in zip(prices.GAS_QUANTILES.values(), estimates):
            assert bisect_left(window_prices, price) <= (quantile + 0.01) * count
            assert bisect_right(window_prices, price) >= (quantile - 0.01) * count
