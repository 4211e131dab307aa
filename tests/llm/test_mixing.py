"""Tests for source targets against reference water-filling and training order against schedules."""

from collections import Counter
from itertools import cycle

import pytest

from chaintally.llm.mixing import Curriculum, mix, plan_mix, training_stream
from chaintally.llm.queries import source_mix
from chaintally.llm.settings import CURRICULUM
from tests.ledgers import make_dataframe
from tests.llm.corpora import DOCUMENTS_SCHEMA, TextGenerator, write_tables


def _expected_target_sizes(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        level = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source for source in weights if level * weights[source] > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_sampled_source_sizes_are_within_half_a_document_of_targets(request, session):
    generator = TextGenerator(1)
    counts = {
        "B": 30,
        "a": 900,
        "a10": 300,
        "a2": 200,
        "é": 5,
        "😀": 400,
        "\uffff": 90,
        None: 150,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, generator.text(generator.randint(0, 20)), source)
        for i, source in enumerate(sources)
    ]
    docs = make_dataframe(
        request.getfixturevalue(session), DOCUMENTS_SCHEMA, [*rows, (-1, None, "")]
    )
    plan = sorted(plan_mix(docs, CURRICULUM).collect())

    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        assert row.size == len((row.text or "").split())
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(
        _expected_target_sizes(sizes)
    )
    assert sampled_sizes == pytest.approx(_expected_target_sizes(sizes), abs=10)
    repartitioned_plan = sorted(plan_mix(docs.repartition(3), CURRICULUM).collect())
    assert [row.taken for row in repartitioned_plan] == [row.taken for row in plan]


def test_source_proportions_follow_weight_schedules(spark):
    docs = make_dataframe(
        spark, DOCUMENTS_SCHEMA, [(i, "w", "ab"[i % 2]) for i in range(2000)]
    )
    curriculum = Curriculum(named={"a": (1, 0), "b": (0, 1)})
    mixed_rows = mix(docs, curriculum).collect()
    for decile in range(10):
        source_b_count = sum(
            row.source == "b" for row in mixed_rows[200 * decile :][:200]
        )
        assert source_b_count == pytest.approx(200 * (decile + 0.5) / 10, abs=2)
    positions = {
        row.doc_id: row.positions for row in plan_mix(docs, curriculum).collect()
    }
    assert [positions[row.doc_id][0] for row in mixed_rows] == pytest.approx(
        range(2000), abs=2
    )


def test_source_is_skipped_at_zero_weight_and_repeats_only_after_full_epoch(spark):
    docs = make_dataframe(
        spark, DOCUMENTS_SCHEMA, [(i, "w", "ab"[i < 50]) for i in range(500)]
    )
    curriculum = Curriculum(schedules=((1, 1, 1), (0, 0, 1)), max_epochs=2)
    mixed_rows = mix(docs, curriculum).collect()
    source_b_ids = [row.doc_id for row in mixed_rows if row.source == "b"]
    assert {row.source for row in mixed_rows[:200]} == {"a"}
    assert (
        sorted(source_b_ids[:50]) == list(range(50))
        and source_b_ids[50:] == source_b_ids[:50]
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_source_mix_report_matches_training_stream(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    rows = [(i, "w " * (i % 7), "abc"[i % 3]) for i in range(300)]
    docs = make_dataframe(spark, DOCUMENTS_SCHEMA, rows)
    mixed_ids = [row.doc_id for row in mix(docs, CURRICULUM).collect()]
    report = source_mix(spark, write_tables(tmp_path, documents=docs)).collect()
    assert sorted(row.doc_id for row in report) == list(range(300))
    for row in report:
        indices = [i for i, doc_id in enumerate(mixed_ids) if doc_id == row.doc_id]
        assert row.taken == row.size * len(indices)
        assert row.first_place == min(indices, default=None)
        assert row.last_place == max(indices, default=None)


def test_stream_indices_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    plan_df = session.range(50).selectExpr(
        "id AS doc_id", "array(49 - id, 50 + id) AS positions"
    )
    stream_df = training_stream(plan_df).select("place", "position")
    assert sorted(stream_df.collect()) == [(i, i) for i in range(100)]
    assert training_stream(plan_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "options",
    [
        {"schedules": ()},
        {"schedules": ((1,),)},
        {"named": {"a": (0, 0)}},
        {"budget": 0},
    ],
)
def test_rejects_invalid_curricula(options):
    with pytest.raises(ValueError):
        Curriculum(**options)
