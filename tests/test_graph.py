"""Test graph jobs on graphs with known results, such as long chains and cliques."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from chaintally.crosscheck import add_shared_definitions
from chaintally.graph import groups, rank, tracing
from tests.comparing import run_sql, sorted_rows
from tests.ledgers import transaction, utc

CHAIN_LENGTH = 200


def _format_timestamp(minute: int) -> str:
    return f"2019-04-01 {minute // 60:02}:{minute % 60:02}"


@pytest.fixture
def chain(make_data) -> str:
    payments = [
        transaction(f"n{n:03}", f"n{n + 1:03}", 1, _format_timestamp(n))
        for n in range(CHAIN_LENGTH)
    ]
    return make_data(native_transactions=[*payments, transaction("x", "n000", 0)])


def test_long_chain_is_one_connected_component(spark, chain):
    actual = groups.address_components(spark, chain).collect()
    assert set(actual) == {
        (f"n{n:03}", "n000", CHAIN_LENGTH + 1) for n in range(CHAIN_LENGTH + 1)
    }


def test_long_funder_chain_resolves_to_root(spark, chain):
    actual = (
        tracing.first_funder_roots(spark, chain)
        .select("address", "root", "depth")
        .collect()
    )
    assert set(actual) == {(f"n{n:03}", "n000", n) for n in range(CHAIN_LENGTH + 1)}


def test_fund_trace_reaches_end_of_chain(spark, chain):
    trace_df = tracing.fund_trace(spark, chain, source=f"n{CHAIN_LENGTH - 13}").select(
        "address", "hops"
    )
    assert set(trace_df.collect()) == {
        (f"n{CHAIN_LENGTH - 13 + hops}", hops) for hops in range(1, 14)
    }


def test_fund_trace_continues_from_earlier_arrival_via_longer_path(spark, make_data):
    payments = [
        transaction("thief", "b", 1, _format_timestamp(10)),
        transaction("thief", "a", 1, _format_timestamp(1)),
        transaction("a", "b", 1, _format_timestamp(2)),
        transaction("b", "c", 1, _format_timestamp(5)),
        transaction("c", "at_the_same_time", 1, _format_timestamp(5)),
        transaction("c", "thief", 1, _format_timestamp(6)),
        *[transaction("exchange", "d", 1)] * 5,
    ]
    trace_df = tracing.fund_trace(
        spark, make_data(native_transactions=payments), source="thief"
    )
    assert sorted_rows(trace_df) == [
        ("a", 1, utc(_format_timestamp(1))),
        ("b", 1, utc(_format_timestamp(2))),
        ("c", 3, utc(_format_timestamp(5))),
    ]


def test_pagerank_single_iteration(spark, make_data):
    data_dir = make_data(native_transactions=[transaction("a", "b", 1)] * 2)
    scores = dict(
        rank.address_rank(spark, data_dir, iterations=1, damping=0.5).collect()
    )
    assert scores == pytest.approx({"a": 0.375, "b": 0.625})


def test_exchange_hub_does_not_merge_cliques(spark, make_data):
    cliques = [{f"{letter}{n}" for n in range(6)} for letter in "abcde"]
    clique_edges = [
        edge for clique in cliques for edge in combinations(sorted(clique), 2)
    ]
    customers = [*set.union(*cliques), *(f"once{n}" for n in range(100))]
    edges = [*clique_edges, *(("exchange", customer) for customer in customers)]
    ignored_transactions = [
        transaction("a0", "a0", 1),
        transaction("a0", None, 1),
        transaction("a0", "unpaid", 0),
    ]
    data_dir = make_data(
        native_transactions=[
            *(transaction(*edge, 1) for edge in edges),
            *ignored_transactions,
        ]
    )

    members = defaultdict(set)
    for row in groups.address_communities(spark, data_dir).collect():
        members[row.community].add(row.address)
    assert [members[min(clique)] for clique in cliques] == cliques
    assert set.union(*members.values()) == {"exchange", *customers}


def test_sample_data_communities_have_high_modularity(spark, medium_data):
    communities_df = groups.address_communities(spark, medium_data).select(
        "address", "community"
    )
    communities = dict(communities_df.collect())
    sql = add_shared_definitions("SELECT from_address, to_address FROM payments")
    payments = sorted_rows(run_sql(sql, medium_data))
    internal_count = sum(
        communities[sender] == communities[receiver] for sender, receiver in payments
    )
    volumes = Counter(
        communities[address] for payment in payments for address in payment
    )
    expected_internal_fraction = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert internal_count / len(payments) > 0.5
    assert internal_count / len(payments) - expected_internal_fraction > 0.4
    assert max(Counter(communities.values()).values()) < len(communities) / 3
    edge_counts = Counter(
        frozenset(map(communities.get, payment)) for payment in payments
    )
    for left, right in (pair for pair in edge_counts if len(pair) == 2):
        expected = volumes[left] * volumes[right] / volumes.total()
        assert (
            edge_counts[frozenset((left, right))] <= expected
        ), "merging them would raise modularity"
