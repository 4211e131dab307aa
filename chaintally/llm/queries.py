"""Report queries that run each operator on a data directory's tables with production settings.

Reports have one row per document or page, and replace long values with hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from chaintally.llm import settings
from chaintally.llm.contamination import find_contamination
from chaintally.llm.jaccard import find_near_duplicates
from chaintally.llm.licenses import find_licenses
from chaintally.llm.mixing import plan_mix, training_stream
from chaintally.llm.quality import STATISTICS, evaluate_quality, learn_quality_rules
from chaintally.llm.repeats import remove_repeats
from chaintally.llm.secrets import GENERIC_KINDS, find_secrets
from chaintally.llm.sharding import assign_shards
from chaintally.llm.tables import read_table
from chaintally.llm.toxicity import train_toxicity_model, score_toxicity
from chaintally.llm.urls import apply_url_rules, create_rule_table
from chaintally.sources.scratch import materialize

# A stored record consists of its text and a 64-bit id.
_ID_BYTES = 8


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing all repeated 200-byte substrings."""
    deduplicated_df = remove_repeats(read_table(spark, data_dir, "documents"))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and which rule applied."""
    pages = read_table(spark, data_dir, "pages")
    verdicts_df = apply_url_rules(pages, create_rule_table(spark, settings.URL_RULES))
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and report which rule, if any, rejects each document."""
    documents = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    verdicts_df = evaluate_quality(documents, rules)
    return verdicts_df.select("doc_id", *STATISTICS, "base_failed", "kept", "rule")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One third is held out of training to measure accuracy."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_toxicity_model(documents, labels.where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= settings.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, and its shard if one more shard were added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + _ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    grown_shard = settings.SHARDS.grown().shard_of(col("doc_id"))
    return assign_shards(records, settings.SHARDS).withColumn(
        "grown_shard", grown_shard
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources and report each document's word count and positions in the training stream."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), settings.CURRICULUM)
    # Ids can be null or duplicated, so join stream rows back to documents on a surrogate key.
    surrogate_key = monotonically_increasing_id().alias("number")
    plan = materialize(
        plan.select(
            surrogate_key, "doc_id", "size", "source_size", "target", "positions"
        )
    )
    stream = training_stream(plan)
    stream_stats_df = stream.groupBy("number").agg(
        F.sum("size").alias("taken"),
        F.min("position").cast("long").alias("first_position"),
        F.max("position").cast("long").alias("last_position"),
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
    )
    return (
        plan.join(stream_stats_df, "number", "left")
        .fillna({"taken": 0})
        .drop("number", "positions")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the score of its best-matching notice."""
    license_names = sort_array(array_distinct("notices.license"))
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("notices").cast("long").alias("n_notices"),
        array_join(license_names, ",").alias("licenses"),
        array_min("notices.first_word").alias("first_word"),
        array_max("notices.containment").alias("containment"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count."""
    clusters_df = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values."""

    def filter_by_kind(*kind_names: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kind_names))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    generic_names = [kind.name for kind in GENERIC_KINDS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in generic_names
        ),
        sha2(format_spans(filter_by_kind(*generic_names)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
