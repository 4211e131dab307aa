"""Tests for the set similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from chaintally.operators.similarity import SHARD_SIZE, find_similar_sets
from tests.ledgers import make_dataframe


def _generate_sets() -> dict[str, set[int]]:
    """Generate small random sets sharing a hot element, identical sets and multi-shard sets."""
    rng = Random(3)
    sets = {f"s{n}": {0, *rng.sample(range(14), rng.randint(1, 12))} for n in range(70)}
    sets |= {f"copy{n}": sets["s0"] | {1, 2, 3, 4} for n in range(5)}
    sizes = (
        SHARD_SIZE - 10,
        SHARD_SIZE + 300,
        4 * SHARD_SIZE,
        5 * SHARD_SIZE,
        5 * SHARD_SIZE + 1,
    )
    return sets | {f"large{size}": set(range(size)) for size in sizes}


def _generate_dense_sets() -> dict[str, set[int]]:
    """Generate many different sets with no rare elements."""
    rng = Random(4)
    return {f"s{n}": set(rng.sample(range(14), rng.randint(5, 9))) for n in range(2000)}


@pytest.mark.parametrize(
    "make_sets, threshold, min_size, min_shared",
    [
        (_generate_sets, Fraction(1, 5), 1, 5),
        (_generate_sets, Fraction(4, 5), 5, 1),
        (_generate_dense_sets, Fraction(4, 5), 5, 1),
    ],
)
def test_similarity_join_matches_brute_force(
    spark, make_sets, threshold, min_size, min_shared
):
    sets = make_sets()
    expected = set()
    for (owner_a, a), (owner_b, b) in combinations(sorted(sets.items()), 2):
        overlap, union_size = len(a & b), len(a | b)
        if min(len(a), len(b)) >= min_size and overlap >= max(
            min_shared, threshold * union_size
        ):
            expected.add((owner_a, owner_b, overlap, overlap / union_size))

    rows = [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]
    members_df = make_dataframe(spark, "owner string, element int", rows + rows[:50])
    pairs = find_similar_sets(
        members_df, threshold, min_size=min_size, min_shared=min_shared
    ).collect()
    assert set(pairs) == expected
    assert len(pairs) == len(expected) > 10
