"""Test all operators and stages on nulls, long texts, duplicates, name conflicts and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from chaintally.llm.contamination import find_contamination
from chaintally.llm.jaccard import find_near_duplicates
from chaintally.llm.licenses import find_licenses
from chaintally.llm.mixing import Curriculum, plan_mix
from chaintally.llm.quality import evaluate_quality, learn_quality_rules
from chaintally.llm.repeats import remove_repeats
from chaintally.llm.secrets import find_secrets
from chaintally.llm.sharding import ShardTree, assign_shards
from chaintally.llm.tables import read_table
from chaintally.llm.toxicity import train_toxicity_model, score_toxicity
from tests.comparing import selected_cases
from tests.ledgers import make_dataframe
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    TextGenerator,
    write_tables,
)

TEXT_GENERATOR = TextGenerator(1)
TWICE = TEXT_GENERATOR.text(60)
OTHER = TEXT_GENERATOR.text(70)
QUESTION = TEXT_GENERATOR.text(50)
# The password is a dummy value.
LONG_TEXT = (
    " ".join(f"w{i}" for i in range(100_000)) + " All rights reserved. passwd=abcdefg"
)
ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, TWICE, "a"),
    (3, TWICE, "a"),
    (3, OTHER, "b"),
    (None, QUESTION, None),
    (None, None, None),
    (-(2**63), LONG_TEXT, "c"),
]
# Names of the operators' output and intermediate columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row key size kept rule n_words score shard slot items class id at positions is_first repeats"
    " secrets notices contaminated _slice _salt Target a.b `"
).split()


def _run_quality(docs, data):
    return evaluate_quality(
        docs, learn_quality_rules(docs, read_table(docs.sparkSession, data, "labels"))
    )


def _run_toxicity(docs, data):
    return score_toxicity(
        docs, train_toxicity_model(docs, read_table(docs.sparkSession, data, "labels"))
    )


def _run_contamination(docs, data):
    return find_contamination(docs, read_table(docs.sparkSession, data, "benchmark"))


# Operator name -> (transform, SQL expression on its output, expected value for each row in ROWS).
OPERATORS = {
    "repeats": (
        lambda docs, _: remove_repeats(docs),
        "size(repeats)",
        [0, 0, 1, 1, 0, 0, 0, 0],
    ),
    "quality": (
        _run_quality,
        "if(kept, n_words, -1)",
        [-1, -1, 60, 60, 70, 50, -1, 100_004],
    ),
    "toxicity": (
        _run_toxicity,
        "score < 0.7 AND (restored = '') = (nvl(text, '') = '')",
        [True] * 8,
    ),
    "shards": (
        lambda docs, _: assign_shards(docs, ShardTree.uniform(1), keep_order=True),
        "slot",
        list(range(8)),
    ),
    "overlap": (_run_contamination, "n_hit", [0, 0, 0, 0, 0, 50, 0, 2]),
    "mix": (
        lambda docs, _: plan_mix(docs, Curriculum()),
        "taken",
        [0, 0, 60, 60, 70, 50, 0, 100_004],
    ),
    "licenses": (
        lambda docs, _: find_licenses(docs),
        "notices.first_word",
        [[]] * 7 + [[100_000]],
    ),
    "groups": (
        lambda docs, _: find_near_duplicates(docs),
        "array(component_id, n_links)",
        [[1, 0], [2, 0], [3, 1], [3, 1], [3, 0], [None, 0], [None, 0], [-(2**63), 0]],
    ),
    "secrets": (
        lambda docs, _: find_secrets(docs),
        "secrets.kind",
        [[]] * 7 + [["assign"]],
    ),
}
# Stage name -> expected number of times each row in ROWS appears in the output.
STAGES = {
    "quality_rules": [0, 0, 1, 1, 1, 1, 0, 1],
    "ngram_jaccard_join": [1, 1, 1, 0, 1, 1, 1, 1],
    "benchmark_decontamination": [1, 1, 1, 1, 1, 0, 1, 1],
    "source_mixing": [0, 0, 2, 2, 2, 2, 0, 1],
    "sharding": [1] * 8,
}


def _assert_expected_output(spark, data: str, name: str, count: int) -> None:
    rows = [(*row, i) for i, row in enumerate(ROWS[:count])]
    docs = make_dataframe(spark, f"{DOCUMENTS_SCHEMA}, number int", rows)
    docs = docs.select(
        "*", *(lit("own").alias(column) for column in CONFLICTING_COLUMNS)
    )
    if name in OPERATORS:
        transform, expression, expected = OPERATORS[name]
        actual = (
            transform(docs, data)
            .selectExpr("number", expression, "row", "key", "`a.b`")
            .collect()
        )
        assert sorted(actual) == [
            (*pair, "own", "own", "own") for pair in enumerate(expected[:count])
        ]
    else:
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data)
        if name == "sharding":
            docs = docs.drop("shard", "slot")
            result_df = result_df.drop("shard", "slot")
        assert result_df.dtypes == docs.dtypes
        assert Counter(result_df.collect()) == Counter(
            dict(zip(docs.collect(), STAGES[name]))
        )
        assert len(result_df.select("doc_id", "source", "key").collect()) == sum(
            STAGES[name][:count]
        )


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since each barely uses one core."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("corpus"),
        labels=make_dataframe(
            spark,
            LABELS_SCHEMA,
            [(None, 1, 1), (1, 0, 0), (2, None, None), (3, 1, 0), (3, 1, 0)],
        ),
        benchmark=make_dataframe(
            spark, BENCHMARK_SCHEMA, [(1, QUESTION), (None, "w99998 w99999"), (2, None)]
        ),
    )
    with ThreadPoolExecutor(6) as pool:
        cases = [(case["name"], case["count"]) for case in selected_cases(request)]
        yield {
            case: pool.submit(_assert_expected_output, spark, data_dir, *case)
            for case in cases
        }


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
@pytest.mark.parametrize("count", [len(ROWS), 0], ids=["odd", "empty"])
def test_edge_cases_produce_expected_output(checks, name, count):
    checks[name, count].result()
