"""Pipeline that converts raw documents into training shards.

Each stage takes the session, the previous stage's output and the data folder containing the labels
and the benchmark. Each result is materialized before the next stage starts, so losing an executor
requires recomputing at most part of one stage.

All stages except the last preserve their input columns, regardless of name. They accept nulls in
any column, texts of any length, duplicate rows and empty tables; see each stage's docstring for
how these are handled.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chaintally.llm import settings
from chaintally.llm.contamination import drop_contaminated
from chaintally.llm.jaccard import drop_near_duplicates
from chaintally.llm.mixing import mix
from chaintally.llm.quality import drop_low_quality, learn_quality_rules
from chaintally.llm.sharding import assign_shards, write_shards
from chaintally.llm.tables import read_table
from chaintally.session import build_session
from chaintally.sources.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base or learned quality rules, including null or empty texts."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate group, and all documents with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to the curriculum, in training order.

    Null is treated as a separate source. Documents with no words are never sampled.
    """
    return mix(docs, settings.CURRICULUM)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to each row, preserving training order within each shard.

    Both copies of an upsampled document go to the same shard. Existing ``shard`` and ``slot``
    columns are overwritten.
    """
    return assign_shards(docs, settings.SHARDS, keep_order=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data folder and return the sharded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as stage_outputs:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            materialize = (
                stage_outputs.keep
                if stage_number == len(STAGES)
                else stage_outputs.save
            )
            with Scratch(spark):
                docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
            stage_outputs.discard(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a folder that doesn't exist yet")
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    with Scratch(spark):
        write_shards(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
