"""Tests for text statistics against brute force and learned quality rules on held-out data."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr, isnull

from chaintally.llm.decision_lists import DecisionList, learn_decision_list
from chaintally.llm.examples import sample_labelled_documents
from chaintally.llm.quality import (
    STATISTICS,
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from chaintally.llm.tables import read_table
from tests.comparing import get_physical_plan
from tests.ledgers import make_dataframe
from tests.llm.corpora import (
    LABELS_SCHEMA,
    TextGenerator,
    make_documents,
    collect_in_id_order,
)


def _brute_force_quality(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    stats = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *stats, len(words) < 50 or 100 * len(repeated) > 50 * len(words)


def test_statistics_and_base_rules_match_brute_force(spark):
    generator = TextGenerator(1)
    unique_words = [f"w{i}" for i in range(100)]
    texts = [
        "".join(generator.choices("ab  \n\n\t\r#|\u00a0😀", k=length))
        for length in range(0, 400, 7)
    ]
    texts += [" ".join(unique_words[:count]) for count in (49, 50)]
    texts += [" ".join(unique_words[:count] + unique_words[:25]) for count in (74, 75)]
    texts += [None, "a a a", "a a a a", generator.text(60_000)]
    result_df = evaluate_quality(make_documents(spark, texts), DecisionList())
    assert collect_in_id_order(result_df, *STATISTICS, "base_failed") == list(
        map(_brute_force_quality, texts)
    )
    assert result_df.where("kept = base_failed").isEmpty()


def test_learns_compact_sql_rules_from_noisy_labels(spark):
    generator = TextGenerator(2)
    points = [
        (generator.uniform(0, 10), generator.uniform(-5, 5), generator.random())
        for _ in range(4000)
    ]
    rows = [(x, y, z, x > 6 and y < -1 or x < 1) for x, y, z in points]
    noisy_rows = [
        (*row[:3], row[3] != (generator.random() < 0.02)) for row in rows[:3000]
    ]
    schema = "x double, y double, z double, wanted boolean"
    model = learn_decision_list(
        make_dataframe(spark, schema, noisy_rows), ["x", "y", "z"]
    )
    assert 2 <= len(model.rules) <= 5
    sql_predicate = expr(" OR ".join(map(str, model.rules)))
    holdout_df = make_dataframe(spark, schema, rows[3000:]).withColumn(
        "rule", model.first_match()
    )
    assert holdout_df.where("wanted = isnull(rule)").count() <= 20
    assert holdout_df.where(sql_predicate == isnull("rule")).isEmpty()


@pytest.mark.parametrize("wanted", [[], [True] * 9, [False] * 9])
def test_empty_or_single_class_input_yields_no_rules(spark, wanted):
    train_df = make_dataframe(spark, "x int, wanted boolean", list(enumerate(wanted)))
    assert learn_decision_list(train_df, ["x"]) == DecisionList()


def test_learned_rules_separate_low_and_high_quality_holdout_documents(
    spark, medium_data
):
    docs, labels = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    holdout_df = evaluate_quality(docs, rules).where(
        "NOT base_failed AND doc_id % 2 = 1"
    )
    keep_rates = dict(
        holdout_df.join(labels, "doc_id")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
        .collect()
    )
    assert keep_rates[0] <= 0.05 and keep_rates[1] >= 0.99


def test_sample_respects_size_limit_and_excludes_invalid_labels(spark):
    docs = make_documents(spark, ["a", "a", "b", "b", "c", "d", None])
    labels = [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 0),
        (4, 1),
        (5, None),
        (6, 0),
        (None, 1),
        (9, 1),
    ]
    labels = make_dataframe(spark, LABELS_SCHEMA, labels)
    assert sorted(sample_labelled_documents(docs, labels, "quality", 99).collect()) == [
        ("", 0),
        ("a", 1),
    ]
    assert sample_labelled_documents(docs, labels, "quality", 1).count() == 1


def test_filter_splits_text_once_in_jvm_without_shuffle(spark, small_data):
    plan = get_physical_plan(
        drop_low_quality(read_table(spark, small_data, "documents"), DecisionList())
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("split(") == 1
