"""Filter low-quality documents by text statistics, using two base rules and a learned decision list.

Everything here is a native Spark expression: no text is sent to Python, and applying the rules
requires no shuffle.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from chaintally.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from chaintally.llm.examples import sample_labelled_documents
from chaintally.llm.rows import (
    WORD_PATTERN,
    let,
    evaluate_once,
    pack_rows,
    row_text,
    unpack_rows,
    extract_words,
)
from chaintally.sources.scratch import Scratch

BASE_RULES = DecisionList(
    (
        Rule((Condition("n_words", above=False, threshold=50),)),
        Rule((Condition("repeated_word_share", above=True, threshold=0.5),)),
    )
)
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Ratio features for rule learning, as (numerator, denominator) count columns.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}
_FEATURES = ("n_words", *_RATIOS)
_WINDOW_WORDS = 3


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""

    def hash_ngram(_: Column, start: Column) -> Column:
        digest = xxhash64(*(words[start + offset] for offset in range(_WINDOW_WORDS)))
        return struct(digest.alias("digest"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["digest"].isin(
                *(get(ngrams, i + offset)["digest"] for offset in (-1, 1))
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        widths = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(widths, lit(0), lambda total, width: total + width)

    start_words = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    return let(
        let(sort_array(transform(start_words, hash_ngram)), find_duplicate_starts),
        count_covered_words,
    )


def _counts(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s]")),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _with_features(packed_df: DataFrame) -> DataFrame:
    """Add text counts and the ratio features derived from them to packed rows."""
    text = row_text()
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        extract_words(text),
        lambda words: let(non_blank_lines, partial(_counts, text, words)),
    )
    return (
        packed_df.select("row", evaluate_once(counts).alias("counts"))
        .select("row", "counts.*")
        .withColumns(
            {
                name: zeroifnull(try_divide(*operands))
                for name, operands in _RATIOS.items()
            }
        )
    )


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules to reject documents that pass the base rules but have ``quality`` 0 in ``labels``.

    The rules are fitted on at most ``max_examples`` labelled documents, sampled by
    ``sample_labelled_documents``. Returns an empty decision list if there are no usable labels.
    """
    sample = sample_labelled_documents(documents, labels, "quality", max_examples)
    base_passed_df = _with_features(pack_rows(sample)).where(
        BASE_RULES.first_match().isNull()
    )
    with Scratch(documents.sparkSession) as scratch:
        examples = base_passed_df.select(
            (col("row.label") == 0).alias("wanted"), *_FEATURES
        )
        return learn_decision_list(scratch.save(examples), _FEATURES)


def _apply_quality_rules(
    documents: DataFrame, learned_rules: DecisionList
) -> DataFrame:
    rule = DecisionList(BASE_RULES.rules + learned_rules.rules).first_match()
    base_failed = BASE_RULES.first_match().isNotNull()
    result_cols = {"base_failed": base_failed, "kept": rule.isNull(), "rule": rule}
    return _with_features(pack_rows(documents)).withColumns(result_cols)


def evaluate_quality(documents: DataFrame, learned_rules: DecisionList) -> DataFrame:
    """Add ``text`` statistics, ``base_failed``, ``kept`` and the ``rule`` that rejected the row.

    Words are runs of characters other than ASCII whitespace. The statistics are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (characters in ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by repeated trigrams). The base rules reject documents with fewer than 50 words, or
    with more than half of their words in repeated trigrams.

    Null or empty text has all-zero statistics and is rejected. Long text is not truncated.
    Duplicate rows get identical results, and empty input produces empty output. Input columns
    that share a name with any of the eight output columns are overwritten.
    """
    return unpack_rows(
        _apply_quality_rules(documents, learned_rules),
        *STATISTICS,
        "base_failed",
        "kept",
        "rule",
    )


def drop_low_quality(documents: DataFrame, learned_rules: DecisionList) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    return unpack_rows(_apply_quality_rules(documents, learned_rules).where("kept"))
