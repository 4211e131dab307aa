"""Tests for external suffix sorting and repeated substring removal against brute force."""

import os
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintally.llm.repeats import remove_repeats
from chaintally.llm.spilling import TupleQueue, Workspace
from chaintally.llm.suffixes import sorted_suffixes
from tests.llm.corpora import TextGenerator, make_documents, collect_in_id_order

_BYTE_CHUNKS = st.lists(
    st.binary(max_size=12) | st.sampled_from([b"a", b"ab", b"\0"]), min_size=1
)
_REPEATED_CHUNKS = _BYTE_CHUNKS.flatmap(
    lambda chunks: st.lists(st.sampled_from(chunks[:4]), max_size=40)
)


def _build_sorted_suffixes(data: bytes, max_lcp: int, workspace: Workspace):
    spool = workspace.spool(np.uint8)
    for start in range(0, len(data), 1000):
        spool.add(np.frombuffer(data[start : start + 1000], np.uint8))
    return sorted_suffixes(spool, max_lcp, workspace)


def _brute_force_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    starts_by_doc = [range(len(data) - window + 1) for data in encoded]
    counts = Counter(
        data[i : i + window]
        for data, starts in zip(encoded, starts_by_doc)
        for i in starts
    )
    results = []
    for data, starts in zip(encoded, starts_by_doc):
        repeat_mask = [False] * len(data)
        for i in starts:
            if counts[data[i : i + window]] > 1:
                repeat_mask[i : i + window] = [True] * window
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeat
        ]
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


@settings(max_examples=150, deadline=None, database=None)
@given(
    _REPEATED_CHUNKS.map(b"".join),
    st.sampled_from([3, 50, 300]),
    st.sampled_from([64, 4000, 1 << 20]),
)
def test_suffix_order_and_lcp_lengths_match_brute_force(
    tmp_path_factory, data, limit, memory
):
    blocks = _build_sorted_suffixes(
        data, limit, Workspace(str(tmp_path_factory.getbasetemp()), memory)
    )
    actual = [pair for block in blocks for pair in zip(*block)]
    order = sorted(range(len(data)), key=lambda start: data[start:], reverse=True)
    prefixes = (
        os.path.commonprefix([data[a:], data[b:]])
        for a, b in pairwise([len(data), *order])
    )
    assert actual == [
        (start, min(limit, len(prefix))) for start, prefix in zip(order, prefixes)
    ]


def test_suffix_sort_peak_memory_is_below_suffix_array_size(tmp_path):
    data = TextGenerator(1).text(400_000).encode()
    tracemalloc.start()
    previous_prefix, count = b"\xff", 0
    for positions, _ in _build_sorted_suffixes(
        data, 20, Workspace(str(tmp_path), len(data) // 4)
    ):
        assert data[positions[0] :][:30] <= previous_prefix
        previous_prefix = data[positions[-1] :][:30]
        count = count + len(positions)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == len(data)
    assert peak_bytes < 4 * len(data)
    assert not list(tmp_path.iterdir())


def test_queue_preserves_insertion_order_across_spills(tmp_path):
    workspace = Workspace(str(tmp_path), 1024)
    with TupleQueue(
        workspace, np.array([0, 1, 2]), np.empty((0, 2), np.int64)
    ) as queue:
        for i in range(201):
            queue.push(np.array([[0, i], [1, i]]))
        fifo_rows = np.concatenate([queue.pop(0) for _ in range(60)])
        lifo_rows = np.concatenate([queue.pop(1, newest_first=True) for _ in range(60)])
    assert fifo_rows[:, 1].tolist() == lifo_rows[::-1, 1].tolist() == list(range(201))


def test_repeats_respect_minimum_length_and_document_boundaries(spark):
    generator = TextGenerator(2)
    ascii_text = generator.text(300).replace("é", "e")
    long_text = ascii_text[:200]
    short_text = ascii_text[300:499]
    split_text = ascii_text[600:900]
    texts = [
        *(f"1{long_text}2", f"3{long_text}4", f"5{short_text}6", f"7{short_text}8"),
        *(split_text[:150], split_text[150:], split_text),
        *(
            "x" * 200,
            "y" * 201,
            "ü" * 150,
            f"é{ascii_text[1000:1200]}",
            f"©{ascii_text[1000:1200]}",
        ),
        *(f"{long_text}{long_text}-{long_text}", "", None),
    ]
    actual = collect_in_id_order(
        remove_repeats(make_documents(spark, texts)), "repeats", "kept_bytes"
    )
    assert actual == _brute_force_repeats(texts, 200)
    assert (
        actual[0] == ([(1, 201)], b"12")
        and actual[2][0] == actual[6][0] == actual[7][0] == []
    )
    assert actual[10][1] == "é".encode()[:1]


def test_matches_brute_force_with_skewed_anchors_small_shards_and_spills(large_spark):
    generator = TextGenerator(3)
    line, page = generator.text(5), generator.text(60)
    texts = [f"{generator.text(2)} {line} {generator.text(2)}" for _ in range(150)]
    texts += [generator.edited(page, 2) for _ in range(40)] + [generator.text(30)] * 50
    cleaned_df = remove_repeats(
        make_documents(large_spark, texts),
        36,
        crowd=3,
        shard_bytes=20_000,
        memory_bytes=60_000,
    )
    assert collect_in_id_order(
        cleaned_df, "repeats", "kept_bytes"
    ) == _brute_force_repeats(texts, 36)


def test_finds_repeats_in_text_spanning_multiple_chunks(spark):
    long_text = TextGenerator(4).text(200_000)
    texts = [long_text, long_text[500_000:530_000], long_text[-300:]]
    actual = collect_in_id_order(
        remove_repeats(make_documents(spark, texts)), "repeats", "kept_bytes"
    )
    assert actual == _brute_force_repeats(texts, 200)


def test_rejects_window_shorter_than_anchor(spark):
    with pytest.raises(ValueError):
        remove_repeats(make_documents(spark, []), 7)
