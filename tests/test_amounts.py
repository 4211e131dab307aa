"""Test big-integer amount arithmetic against Python's arbitrary-precision integers."""

from collections import defaultdict
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from chaintally.functions import amounts
from chaintally.operators.balances import (
    add_to_balances,
    compute_balances,
    holder_balances,
    sum_amounts,
)
from tests.ledgers import make_dataframe
from tests.odd_ledger import AMOUNTS, INVALID_AMOUNTS

# Numbers at and next to the limb boundaries, where carries and borrows happen.
BOUNDARY_VALUES = [
    sign * (10**digits + offset)
    for digits in (0, 26, 52)
    for offset in (-1, 0, 1)
    for sign in (1, -1)
]


@pytest.fixture(scope="module")
def terms() -> list[tuple[int, str]]:
    rng = Random(1)
    groups = [[left, right] for left in BOUNDARY_VALUES for right in BOUNDARY_VALUES]
    groups += [[10**78 - 1] * 1500, [1 - 10**78] * 20, [2**256 - 1, 1 - 2**256]]
    groups += [[10**digits, 1 - 10**digits, -1] for digits in (26, 52)]
    for _ in range(400):
        bounds = [10 ** rng.randint(1, 78) - 1 for _ in range(rng.randint(1, 6))]
        groups.append([rng.randint(-bound, bound) for bound in bounds])
    return [
        (key, str(term))
        for key, group in enumerate([*groups, AMOUNTS])
        for term in group
    ]


def _compute_expected_totals(terms: list[tuple[int, str]]) -> dict[int, int]:
    totals = defaultdict(int)
    for key, text in terms:
        totals[key] += int(text)
    return totals


def _create_amounts_df(spark, terms):
    df = make_dataframe(spark, "key int, text string", terms).repartition(3)
    return df.withColumn("amount", amounts.from_text("text"))


def test_sums_are_exact_at_any_magnitude(spark, terms):
    actual = dict(compute_balances(_create_amounts_df(spark, terms), ["key"]).collect())
    assert actual == {
        key: str(total) for key, total in _compute_expected_totals(terms).items()
    }


def test_holder_balances_sort_numerically(spark, terms):
    schema = (
        "token_address string, from_address string, to_address string, value string"
    )
    transfers_df = make_dataframe(
        spark, schema, [("coin", None, str(key), text) for key, text in terms]
    )
    holders = holder_balances(transfers_df).orderBy("digits", "balance").collect()
    positive_totals = sorted(
        total for total in _compute_expected_totals(terms).values() if total > 0
    )
    assert [row.balance for row in holders] == list(map(str, positive_totals))


def test_sums_have_correct_sign(spark, terms):
    sums_df = sum_amounts(_create_amounts_df(spark, terms), ["key"])
    signs_df = sums_df.select(
        "key", amounts.is_positive("amount"), amounts.is_negative("amount")
    )
    assert set(signs_df.collect()) == {
        (key, n > 0, n < 0) for key, n in _compute_expected_totals(terms).items()
    }


def test_adds_deltas_to_stored_balances_over_78_digits(spark, terms):
    initial_terms, new_terms = terms[::2], terms[1::2]
    totals = [
        (key, str(total))
        for key, total in _compute_expected_totals(initial_terms).items()
    ]
    deltas_df = (
        _create_amounts_df(spark, new_terms)
        .groupBy("key")
        .agg(amounts.total("amount").alias("amount"))
    )
    updated_df = add_to_balances(
        make_dataframe(spark, "key int, balance string", totals), deltas_df, ["key"]
    )
    assert dict(updated_df.collect()) == {
        key: str(total) for key, total in _compute_expected_totals(terms).items()
    }


def test_limbs_hold_sum_of_400_billion_amounts(spark):
    multiplier = 4 * 10**11
    values = [10**78 - 1, 1 - 10**78, 1 - 10**52, 10**26 - 1]
    amounts_df = _create_amounts_df(
        spark, [(key, str(value)) for key, value in enumerate(values)]
    )
    sums_df = amounts.as_text(
        amounts_df.withColumn("amount", amounts.weighted_sum(amount=multiplier)),
        "amount",
    )
    assert dict(sums_df.select("text", "amount").collect()) == {
        str(n): str(n * multiplier) for n in values
    }


def test_limb_overflow_raises(spark):
    amounts_df = _create_amounts_df(spark, [(0, str(1 - 10**52))])
    overflow_df = amounts_df.withColumn(
        "amount", amounts.weighted_sum(amount=6 * 10**11)
    )
    with pytest.raises(PySparkException, match="too many amounts"):
        overflow_df.select(amounts.is_positive("amount")).collect()


def test_decimal_sums_can_exceed_input_precision(spark):
    values = [10**38 - 1, 10**38 - 1, 10**26, -(10**26), -7]
    df = make_dataframe(spark, "value decimal(38,0)", [(value,) for value in values])
    amounts_df = df.withColumn("amount", amounts.from_decimal("value"))
    assert compute_balances(amounts_df, []).first().balance == str(sum(values))


def test_only_plain_integers_are_valid_amounts(spark):
    df = make_dataframe(
        spark, "text string", [(text,) for text in [*AMOUNTS, *INVALID_AMOUNTS]]
    )
    actual = dict(df.select("text", amounts.is_amount("text")).collect())
    assert actual == dict.fromkeys(AMOUNTS, True) | dict.fromkeys(
        INVALID_AMOUNTS, False
    )


def test_scaling_inserts_decimal_point_without_rounding(spark):
    cases = [
        (text, places) for text in AMOUNTS for places in (0, 1, 3, 18, 78, 100, 999)
    ]
    df = make_dataframe(spark, "text string, places int", cases)
    for text, places, scaled_text in df.select(
        "*", amounts.to_scaled_text("text", "places")
    ).collect():
        assert scaled_text == format(Decimal(f"{int(text)}e-{places}"), "f")


def test_decimal_negation_and_division_keep_full_precision(spark):
    values = [0, 30, -30, 31, -32, 10**38 - 1, 1 - 10**38, 31 * 10**20, 31 * 10**20 - 1]
    df = make_dataframe(spark, "value decimal(38,0)", [(value,) for value in values])
    result_df = df.withColumn("sign", lit(-1)).select(
        "value",
        amounts.to_signed_decimal("value", "sign"),
        amounts.divide_decimal("value", 31),
    )
    for value, negated, quotient in (map(int, row) for row in result_df.collect()):
        assert negated == -value
        assert quotient == (value // 31 if value >= 0 else -(-value // 31))
