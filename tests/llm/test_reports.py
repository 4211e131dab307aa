"""Tests that reports match their DuckDB reference SQL and the pipeline matches the reports."""

import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from chaintally.crosscheck import read_job_sql
from chaintally.llm import queries
from chaintally.llm.tables import read_table
from tests.comparing import sorted_rows
from tests.llm.corpora import make_documents, collect_in_id_order, write_tables

QUERIES_WITH_SQL = [
    queries.repeated_strings,
    queries.url_verdicts,
    queries.benchmark_overlap,
    queries.near_duplicate_groups,
]


@pytest.mark.parametrize("report", QUERIES_WITH_SQL, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, medium_data, report):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(
                str(Path(medium_data, f"{name}.parquet"))
            ).create_view(name)
        expected = connection.sql(read_job_sql(report)).to_arrow_table()
    actual = report(spark, medium_data).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert sorted_rows(actual) == sorted_rows(expected)


def test_shard_report_measures_utf8_bytes(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=make_documents(spark, ["é😀", None]))
    actual = collect_in_id_order(
        queries.shard_assignments(spark, data_dir), "size", "text_crc32", "law"
    )
    assert actual == [(14, zlib.crc32("é😀".encode()), "key"), (8, 0, "key")]


def test_license_report_flags_exactly_the_documents_with_a_notice(spark, small_data):
    expected_df = read_table(spark, small_data, "documents").where(
        "text LIKE '%the MIT License%'"
    )
    actual_df = queries.license_findings(spark, small_data).where(
        "licenses = 'MIT' AND containment = 1"
    )
    assert (
        collect_in_id_order(actual_df, "doc_id")
        == collect_in_id_order(expected_df, "doc_id")
        != []
    )


def test_pipeline_matches_reports_applied_sequentially(
    spark, medium_data, tmp_path_factory
):
    docs, labels, benchmark = (
        read_table(spark, medium_data, name)
        for name in ("documents", "labels", "benchmark")
    )
    data_dir = medium_data
    for report, keep_condition in (
        (queries.quality_verdicts, "kept"),
        (queries.near_duplicate_groups, "doc_id = component_id"),
        (queries.benchmark_overlap, "NOT contaminated"),
    ):
        filtered_df = docs.join(
            report(spark, data_dir).where(keep_condition), "doc_id", "semi"
        )
        stage_dir = tmp_path_factory.mktemp("stage")
        data_dir = write_tables(
            stage_dir, documents=filtered_df, labels=labels, benchmark=benchmark
        )
        docs, previous_docs = read_table(spark, data_dir, "documents"), docs
        assert 0 < docs.count() < previous_docs.count()
    plan = {row.doc_id: row for row in queries.source_mix(spark, data_dir).collect()}

    sharded_df = corpus_pipeline.run(spark, medium_data)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    rows = sharded_df.orderBy("slot").collect()
    expected_counts = {doc_id: row.taken // row.size for doc_id, row in plan.items()}
    assert Counter(row.doc_id for row in rows) == Counter(expected_counts)
    for shard in range(24):
        first_seen = dict.fromkeys(row.doc_id for row in rows if row.shard == shard)
        positions = [plan[doc_id].first_position for doc_id in first_seen]
        assert positions == sorted(positions)
