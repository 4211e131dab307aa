"""Detect benchmark contamination in training documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from chaintally.llm.phrases import PhraseIndex, extract_terms
from chaintally.llm.rows import (
    pack_with_unique_key,
    evaluate_once,
    row_text,
    unpack_rows,
)
from chaintally.sources.scratch import Scratch


@dataclass(frozen=True)
class OverlapRule:
    """N-gram matching settings and the overlap percentage at which a document is contaminated."""

    window_words: int = 13
    slop: int = 0
    min_percent: int = 5


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    items = benchmark.select(
        "item_id", evaluate_once(extract_terms(col("text"))).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    return items.withColumn("start", explode(starts)).select(
        col("item_id").cast("string").alias("phrase_id"),
        F.slice("words", col("start"), width).alias("terms"),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span."""

    def make_accumulator(covered: Column, max_end: Column) -> Column:
        return struct(covered.alias("covered"), max_end.alias("reached"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reached"], span["end"])
        newly_covered = max_end - greatest(acc["reached"], span["start"])
        return make_accumulator(acc["covered"] + newly_covered, max_end)

    zero = lit(0).cast("long")
    return aggregate(sort_array(spans), make_accumulator(zero, zero), merge_span)[
        "covered"
    ]


def _flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    documents = pack_with_unique_key(documents)
    with Scratch(documents.sparkSession) as scratch:
        texts = documents.select(col("key").alias("doc_id"), row_text().alias("text"))
        index = PhraseIndex.build(texts, scratch.new_folder().path)
        matches = index.search(
            _build_benchmark_ngrams(benchmark, rule.window_words), rule.slop
        )
        hits = matches.groupBy("doc_id").agg(
            _count_covered_words(collect_set(struct("start", "end"))).alias("n_hit"),
            sort_array(collect_set("phrase_id")).alias("items"),
        )
        overlap_stats = scratch.keep(index.lengths().join(hits, "doc_id", "left"))

    meets_threshold = 100 * col("n_hit") >= rule.min_percent * col("n_words")
    return documents.join(
        overlap_stats.withColumnRenamed("doc_id", "key"), "key"
    ).withColumns(
        {
            "n_hit": zeroifnull("n_hit"),
            "items": coalesce("items", array()),
            "contaminated": coalesce(meets_threshold, lit(False)),
        }
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` columns to the documents.

    ``benchmark`` has ``item_id`` and ``text`` columns. Text is tokenized on non-alphanumeric ASCII
    characters, and A-Z is lower-cased. Each item is split into n-grams of ``window_words`` words;
    a shorter item is used whole. A match may contain up to ``slop`` extra words. ``n_hit`` counts
    the document's words that fall inside a match, and ``items`` lists the matched item ids, sorted
    as strings. A document is contaminated if it has matches and they cover at least
    ``min_percent`` percent of its words.

    Null text is treated as empty in both tables. Items that share an id count as one item; items
    with a null id contribute to ``n_hit`` but are omitted from ``items``. Documents with null or
    duplicate ids are evaluated independently. An empty benchmark matches nothing, and empty
    ``documents`` returns no rows. Existing columns with the four output names are overwritten.
    """
    return unpack_rows(
        _flag_contamination(documents, benchmark, rule),
        "n_words",
        "n_hit",
        "items",
        "contaminated",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving the input columns."""
    return unpack_rows(
        _flag_contamination(documents, benchmark, rule).where("NOT contaminated")
    )
