"""Tests for license notice detection on synthetic documents."""

import re

import pytest

from chaintally.llm import licenses
from chaintally.llm.license_notices import NOTICES
from chaintally.llm.licenses import Banding, find_licenses
from tests.llm.corpora import TextGenerator, make_documents, collect_in_id_order


def _collect_license_notices(spark, texts, *args, **options) -> list[list[tuple]]:
    return collect_in_id_order(
        find_licenses(make_documents(spark, texts), *args, **options), "notices"
    )


def test_detects_notices_at_each_offset_and_distinguishes_similar_licenses(spark):
    generator = TextGenerator(1)
    cases = [(name, notice, offset) for name, notice in NOTICES for offset in range(6)]
    texts = [
        f"{generator.text(offset)}\n{text}. {generator.text(offset % 2 * 9)}"
        for _, text, offset in cases
    ]
    actual = _collect_license_notices(spark, texts)
    mismatches = [
        case
        for case, notices in zip(cases, actual)
        if notices != [(case[2], case[0], 1.0)]
    ]
    assert len(mismatches) <= 1, mismatches


def test_computes_exact_containment_for_edited_notices(spark):
    generator = TextGenerator(2)
    template = " ".join(f"term{i}" for i in range(41))
    texts = [
        f"{generator.text(20)} {generator.edited(template, i % 8)}" for i in range(48)
    ]

    def compute_containment(text: str) -> float:
        bigrams = [
            set(re.findall(r"(?=\b(\w+ \w+))", content)) for content in (template, text)
        ]
        return len(bigrams[0] & bigrams[1]) / len(bigrams[0])

    expected = [
        [(20, "own", score)] if score >= 0.8 else []
        for score in map(compute_containment, texts)
    ]
    assert (
        _collect_license_notices(spark, texts, [("own", template)], rows_per_band=2)
        == expected
    )
    assert [] in expected


def test_detects_adjacent_notices_and_ignores_scattered_keywords(spark, monkeypatch):
    monkeypatch.setattr(licenses, "_BLOCK_CHARACTERS", 1500)
    texts = [
        "RELEASED UNDER\n * the MIT license. All rights reserved. Licensed under CC BY-NC 4.0",
        "Licensed under a tree, the Apache plume grows. License, Version 9, rights reserved.",
    ]
    adjacent_matches, scattered_matches = _collect_license_notices(spark, texts)
    assert [notice.license for notice in adjacent_matches] == [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
        "CC-BY-NC-4.0",
    ]
    assert scattered_matches == []


@pytest.mark.parametrize("rows", [1, 2, 3])
def test_banding_uses_minimum_bands_for_target_recall(rows):
    banding = Banding.reaching(0.999, 0.25, rows)
    smaller_banding = Banding(rows, banding.bands - 1)
    assert (
        smaller_banding.collision_probability(0.25)
        < 0.999
        <= banding.collision_probability(0.25)
    )


@pytest.mark.parametrize("templates", [[], [("short", "MIT")]])
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        _collect_license_notices(spark, ["a"], templates)
