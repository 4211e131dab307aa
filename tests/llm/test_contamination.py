"""Tests for phrase search and benchmark contamination against brute-force references."""

import re
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from chaintally.llm.contamination import OverlapRule, find_contamination
from chaintally.llm.phrases import PhraseIndex, extract_terms
from tests.comparing import get_physical_plan
from tests.ledgers import make_dataframe
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    TextGenerator,
    make_documents,
    collect_in_id_order,
)

RESULT_COLUMNS = ("n_words", "n_hit", "items", "contaminated")


def _tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _brute_force_contamination(
    texts: list, items: list[tuple], width: int = 13
) -> list[tuple]:
    results = []
    for words in map(_tokenize, texts):
        hits, matched_ids = set(), set()
        for item_id, item in ((item_id, _tokenize(text)) for item_id, text in items):
            size = min(width, len(item))
            for item_pos, doc_pos in product(
                range(len(item) - size + 1), range(len(words))
            ):
                if (
                    item
                    and words[doc_pos : doc_pos + size]
                    == item[item_pos : item_pos + size]
                ):
                    hits.update(range(doc_pos, doc_pos + size))
                    matched_ids.add(item_id)
        sorted_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (len(words), len(hits), sorted_ids, 0 < len(words) <= 20 * len(hits))
        )
    return results


@pytest.fixture
def search(spark, tmp_path):
    def search(texts: list[str], phrases: list[str], **options) -> list[tuple]:
        PhraseIndex.build(
            make_documents(spark, texts), str(tmp_path / "index"), segment_bytes=200
        )
        phrases_df = make_dataframe(
            spark, "phrase_id int, text string", list(enumerate(phrases))
        )
        index = PhraseIndex.open(spark, str(tmp_path / "index"))
        matches_df = index.search(
            phrases_df.withColumn("terms", extract_terms(col("text"))), **options
        )
        return sorted(map(tuple, matches_df.collect()))

    return search


def test_finds_exact_phrases_across_segments_and_blocks(search):
    generator = TextGenerator(1)
    texts = [generator.choices("aaabbc", k=generator.randint(0, 30)) for _ in range(80)]
    phrases = [generator.choices("abcd", k=generator.randint(1, 5)) for _ in range(40)]
    expected = [
        (doc_id, phrase_id, start, start + len(phrase))
        for (doc_id, words), (phrase_id, phrase) in product(
            enumerate(texts), enumerate(phrases)
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    assert (
        search([*map(" ".join, texts)], [*map(" ".join, phrases), ""], block_bytes=400)
        == expected
    )


def test_proximity_search_respects_term_order_total_slop_and_document_boundaries(
    search,
):
    texts = ["a b c", "a x b x c", "a x x b x c", "c b a", "x a b", "c", "a a b c c"]
    assert search(texts, ["a b c"], slop=2) == [
        (0, 0, 0, 3),
        (1, 0, 0, 5),
        (6, 0, 1, 4),
    ]


def test_search_skips_empty_and_non_matching_segments(search):
    texts = ["." * 300, "x " * 150, None, "a b " + "y " * 150, ""]
    assert search(texts, ["a b"]) == [(3, 0, 0, 2)]


def test_search_uses_one_row_group_per_segment_without_shuffling_postings(
    large_spark, output
):
    docs = make_documents(large_spark, ["a b " * 40] * 6).coalesce(1)
    index = PhraseIndex.build(docs, str(output), segment_bytes=200)
    assert [
        pq.read_metadata(file).num_row_groups for file in output.glob("*.parquet")
    ] == [6]
    phrases_df = make_dataframe(
        large_spark, "phrase_id int, terms array<string>", [(0, ["b", "a"])]
    )
    matches_df = index._search_block(phrases_df, slop=0)
    assert (
        "Exchange" not in get_physical_plan(matches_df) and matches_df.count() == 6 * 39
    )


def test_overlap_matches_brute_force(large_spark):
    generator = TextGenerator(2)
    passage = generator.words(30)
    question = "What is 2+2?"
    items = [
        (10, " ".join(passage)),
        (9, question),
        (9, "other wording"),
        (None, "no id here"),
    ]
    items += [(1, None), (2, "..."), (3, " ".join(passage[5:20])), (4, "Été")]
    texts = [
        " ".join(passage[:13] + generator.words(247)),
        " ".join(passage[:13] + generator.words(248)),
        " ".join(passage[:12] + ["gap"] + passage[12:24]),
        f"WHAT is 2 2 -- {', '.join(passage)} and {' '.join(passage[3:17])}",
        *("other\nwording", "no_id-here", "été", "Été", "", None),
    ]
    result_df = find_contamination(
        make_documents(large_spark, texts),
        make_dataframe(large_spark, BENCHMARK_SCHEMA, items),
    )
    actual = collect_in_id_order(result_df, *RESULT_COLUMNS)
    assert actual == _brute_force_contamination(texts, items)
    assert [row[3] for row in actual[:3]] == [True, False, False]
    assert actual[3][2] == ["10", "3", "9"]


def test_slop_matches_passage_with_inserted_word(spark):
    words = TextGenerator(3).words(13)
    texts = [" ".join([*words[:6], "gap", *words[6:]])]
    items = [(1, " ".join(words))]
    result_df = find_contamination(
        make_documents(spark, texts),
        make_dataframe(spark, BENCHMARK_SCHEMA, items),
        OverlapRule(slop=1),
    )
    assert collect_in_id_order(result_df, *RESULT_COLUMNS) == [(14, 14, ["1"], True)]


def test_empty_benchmark_yields_no_matches(spark):
    result_df = find_contamination(
        make_documents(spark, ["a b"]), make_dataframe(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_in_id_order(result_df, *RESULT_COLUMNS) == [(2, 0, [], False)]
