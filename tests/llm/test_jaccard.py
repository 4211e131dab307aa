"""Tests for the heavy-light similarity join and near-duplicate grouping against brute force."""

import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from chaintally.llm import jaccard
from chaintally.llm.arrays import lengths_to_offsets
from chaintally.llm.components import connected_components
from chaintally.llm.heavy_light import SetSimilarityJoin
from chaintally.llm.jaccard import drop_near_duplicates, find_near_duplicates
from tests.ledgers import make_dataframe
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    make_documents,
    collect_in_id_order,
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def _meets_jaccard_threshold(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def _brute_force_components(
    texts: list, threshold=Fraction(3, 4), width=5
) -> list[tuple]:
    sets = []
    for text in texts:
        words = (text or "").translate(_ASCII_LOWERCASE_TABLE).encode().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        sets.append({tuple(words[start : start + width]) for start in starts})
    labels, degrees = list(range(len(sets))), Counter()
    for pair in combinations(range(len(sets)), 2):
        if _meets_jaccard_threshold(*(sets[doc_id] for doc_id in pair), threshold):
            degrees.update(pair)
            min_label, max_label = sorted(labels[doc_id] for doc_id in pair)
            labels = [min_label if label == max_label else label for label in labels]
    return [(len(shingles), labels[i], degrees[i]) for i, shingles in enumerate(sets)]


def _make_set_join(
    sets: list[set], threshold: Fraction, sides=None
) -> SetSimilarityJoin:
    counts = Counter(element for members in sets for element in members)
    shared = [
        sorted(element for element in members if counts[element] > 1)
        for members in sets
    ]
    elements = np.concatenate(shared)
    offsets = lengths_to_offsets(list(map(len, shared)))
    return SetSimilarityJoin(
        elements, offsets, np.array(list(map(len, sets))), threshold, sides
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
@pytest.mark.parametrize("across", [False, True])
def test_pairs_are_independent_of_size_boundary(threshold, across):
    generator = TextGenerator(1)
    sets = [
        set(generator.sample(range(14), generator.randint(1, 12))) for _ in range(150)
    ]
    sets = sorted(
        sets + [members | {100 + i} for i, members in enumerate(sets[:30])], key=len
    )
    sides = np.array([generator.randint(0, 1) for _ in sets])
    expected = [
        (j, i)
        for i, j in combinations(range(len(sets)), 2)
        if _meets_jaccard_threshold(sets[i], sets[j], threshold)
        and (sides[i] != sides[j] or not across)
    ]
    join = _make_set_join(sets, threshold, sides if across else None)
    for boundary in (0, 1, 60, len(sets), join.boundary()):
        assert sorted(zip(*join.pairs(boundary))) == sorted(expected)


def test_size_boundary_separates_small_and_large_sets():
    small = [set(range(start, start + 8)) for start in range(0, 400, 10)]
    large = [set(range(start, start + 900)) for start in range(1000, 9000, 1000)]
    assert _make_set_join(small * 2 + large * 2, Fraction(3, 4)).boundary() == 2 * len(
        small
    )


def test_grouping_handles_exact_threshold_transitive_matches_and_short_texts(spark):
    words = TextGenerator(2).words(200)

    def make_text(start: int, num_shingles: int) -> str:
        return " ".join(words[start : start + num_shingles + 4])

    at_threshold = [make_text(0, 12), make_text(0, 9)]
    below_threshold = [make_text(30, 15), make_text(30, 11)]
    chain = [make_text(60 + 4 * step, 40) for step in (3, 0, 2, 1)]
    short_texts = [
        "a b",
        "A\tb\n",
        "a b c",
        "É",
        "é",
        "a\u00a0b",
        "x " * 5,
        "x " * 9,
        "",
        " ",
        None,
        None,
    ]
    texts = at_threshold + below_threshold + chain + short_texts
    actual = collect_in_id_order(
        find_near_duplicates(make_documents(spark, texts)), *RESULT_COLUMNS
    )
    assert actual == _brute_force_components(texts)
    assert [component_id for _, component_id, _ in actual[:10]] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
        8,
        8,
    ]


def test_tiling_large_groups_preserves_all_edges(large_spark, monkeypatch):
    generator = TextGenerator(3)
    page = generator.text(120)
    passage = generator.text(40)
    texts = [
        generator.edited(page, generator.randint(0, 4), ["a", "b"]) for _ in range(260)
    ]
    texts += [
        f"{passage} {generator.text(generator.randint(0, 20))}" for _ in range(60)
    ]
    texts += [generator.text(25)] * 100 + [generator.text(30) for _ in range(30)]
    words = generator.words(700)
    texts += [
        " ".join(words[start : start + 50])
        for start in generator.sample(range(650), 150)
    ]
    generator.shuffle(texts)
    docs = make_documents(large_spark, texts)
    expected = _brute_force_components(texts)
    assert (
        collect_in_id_order(
            find_near_duplicates(docs, tile_load=12_000), *RESULT_COLUMNS
        )
        == expected
    )
    monkeypatch.setattr(jaccard, "_TILE_LOAD", 12_000)
    assert collect_in_id_order(drop_near_duplicates(docs), "doc_id") == sorted(
        {row[1] for row in expected}
    )


def test_custom_threshold_and_shingle_width_match_brute_force(spark):
    generator = TextGenerator(4)
    texts = [
        " ".join(generator.choices("abcde", k=generator.randint(0, 7)))
        for _ in range(200)
    ]
    result_df = find_near_duplicates(make_documents(spark, texts), Fraction(1, 2), 2)
    assert collect_in_id_order(result_df, *RESULT_COLUMNS) == _brute_force_components(
        texts, Fraction(1, 2), 2
    )


def test_deduplication_keeps_one_row_per_group_and_prefers_non_null_ids(spark):
    rows = [
        (None, "a", "x"),
        (7, "a", "x"),
        (7, "a", "x"),
        (None, "b", "y"),
        (None, "b", "y"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_dataframe(spark, DOCUMENTS_SCHEMA, rows)
    )
    assert sorted(deduplicated_df.collect(), key=lambda row: row.text) == [
        rows[1],
        rows[3],
    ]


def test_connected_components_on_long_ascending_chain_and_star_graph(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    edges = [(node, node + 1) for node in range(300)] + [
        (999, node) for node in range(500, 600)
    ]
    labels = dict(
        connected_components(make_dataframe(spark, "a long, b long", edges)).collect()
    )
    assert sorted(Counter(labels.values()).values()) == [101, 301]
    assert labels[0] == labels[300] != labels[999]
