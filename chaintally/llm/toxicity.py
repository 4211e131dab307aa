"""Score the toxicity of deobfuscated text.

A document's *terms* are its deobfuscated words and their prefixes, which let the model generalize
to other forms of a word. Spark counts the terms in labelled documents and selects those that are
significantly more frequent in toxic ones. A logistic regression learns their weights, which are
constrained to be non-negative so that harmless words can't be used to offset an insult.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    ln,
    try_divide,
    xxhash64,
    zeroifnull,
)

from chaintally.llm.arrays import (
    NON_ALPHANUMERIC,
    to_list_column,
    lengths_to_parent_indices,
    rebatch_by_size,
    split_words,
)
from chaintally.llm.deobfuscation import BATCH_BYTES, CharacterModel
from chaintally.llm.examples import sample_labelled_documents
from chaintally.llm.jaccard import find_near_duplicates
from chaintally.llm.rows import pack_rows, row_text, unpack_rows
from chaintally.sources.scratch import Scratch

_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
# Minimum G statistic for a term, and a per-document count cap, as further repeats add no evidence.
_LEAST_SIGNIFICANCE, _SATURATION = 20.0, 3
# Minimum ratio of a term's frequency in toxic to clean documents, which excludes everyday words.
_MIN_LIFT = 3
# Smoothing added to each text's word count so that one word can't dominate a short text's score.
_PRIOR_WORDS = 50
_L1_PENALTY, _L2_PENALTY = 0.01, 0.003
_TOLERANCE, _MOST_SWEEPS = 1e-3, 5000


@dataclass(frozen=True)
class _DocumentTermMatrix:
    """A sparse COO matrix with ``values[i]`` at document ``rows[i]`` and term ``terms[i]``."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class _TokenizedBatch:
    """A batch of deobfuscated texts, tokenized into words."""

    def __init__(self, texts: pa.Array) -> None:
        words, offsets = split_words(texts, NON_ALPHANUMERIC)
        self.lengths = np.diff(offsets)
        self.rows = lengths_to_parent_indices(self.lengths)
        self.numbers = words.indices.to_numpy()
        self._vocabulary = pc.utf8_lower(words.dictionary.cast(pa.string()))

    def terms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary as whole words, then as prefixes of each length.

        Whole words are marked by a trailing space. A prefix is null if the word is too short.
        """
        yield pc.binary_join_element_wise(self._vocabulary, "", " ")
        lengths = pc.utf8_length(self._vocabulary)
        for length in _PREFIX_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(self._vocabulary, 0, length)
            yield pc.if_else(pc.greater_equal(lengths, length), prefixes, None)

    def counts(self, lexicon: pa.Array) -> _DocumentTermMatrix:
        """Count lexicon terms per text, normalized by the square root of its smoothed length."""
        cell_keys = []
        for terms in self.terms():
            term_ids = (
                pc.index_in(terms, lexicon).fill_null(-1).to_numpy().take(self.numbers)
            )
            matches = np.flatnonzero(term_ids >= 0)
            cell_keys.append(self.rows[matches] << 32 | term_ids[matches])
        cells, counts = np.unique_counts(np.concatenate(cell_keys))
        rows, terms = np.divmod(cells, 1 << 32)
        return _DocumentTermMatrix(
            rows, terms, counts / np.sqrt(1 + self.lengths[rows] / _PRIOR_WORDS)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation and a logistic regression over the lexicon terms."""

    characters: CharacterModel
    lexicon: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, restored: pa.Array) -> np.ndarray:
        """Return the probability that each deobfuscated text is toxic."""
        counts = _TokenizedBatch(restored).counts(self.lexicon)
        contributions = counts.values * self.weights[counts.terms]
        return _sigmoid(
            self.bias + np.bincount(counts.rows, contributions, len(restored))
        )


def _count_term_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield capped term counts in ``toxic`` and ``all`` documents, and toxic document frequency."""
    for batch in rebatch_by_size(batches, 2 * BATCH_BYTES):
        words = _TokenizedBatch(batch["text"])
        labels = batch["label"].to_numpy()
        for terms in words.terms():
            terms = terms.dictionary_encode("encode")
            cell_keys = words.rows << 32 | terms.indices.to_numpy().take(words.numbers)
            cells, counts = np.unique_counts(cell_keys)
            (rows, term_ids), capped = np.divmod(cells, 1 << 32), np.minimum(
                counts, _SATURATION
            )
            metrics = {
                "toxic": capped * labels[rows],
                "all": capped,
                "documents": labels[rows],
            }
            sums = {
                name: np.bincount(term_ids, values).astype(np.int64)
                for name, values in metrics.items()
            }
            yield pa.record_batch({"term": terms.dictionary, **sums}).drop_null()


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep one text per label in each near-duplicate group, so its ordinary words don't look toxic.

    Both labels are kept because a toxic text may differ from a clean one only by an added insult.
    """
    groups = find_near_duplicates(
        examples.withColumn("doc_id", xxhash64("text", "label"))
    )
    deduplicated = groups.groupBy("component_id", "label").agg(
        F.min("text").alias("text")
    )
    return deduplicated.select("text", "label")


def _build_lexicon(examples: DataFrame) -> pa.Array:
    """Return all terms that are significantly overrepresented in toxic documents."""
    toxic_rate = examples.agg(avg("label")).collect()[0][0] or 0.0

    def g_test_component(observed: Column, expected_rate: float) -> Column:
        return zeroifnull(
            2 * observed * ln(try_divide(observed, col("all") * expected_rate))
        )

    toxic = col("toxic")
    clean = col("all") - col("toxic")
    g_statistic = g_test_component(toxic, toxic_rate) + g_test_component(
        clean, 1 - toxic_rate
    )
    terms = (
        examples.mapInArrow(
            _count_term_occurrences, "term string, toxic long, all long, documents long"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "all", "documents")))
        .where("documents > 1")
        .where(toxic * (1 - toxic_rate) >= _MIN_LIFT * clean * toxic_rate)
        .where(g_statistic >= _LEAST_SIGNIFICANCE)
        .orderBy(g_statistic.desc(), "term")
    )
    return terms.toArrow()["term"].combine_chunks()


def _fit_logistic_regression(
    counts: _DocumentTermMatrix, labels: np.ndarray, num_terms: int
) -> tuple[np.ndarray, float]:
    """Fit a non-negative elastic-net logistic regression by coordinate descent with Newton steps."""
    order = np.argsort(counts.terms, kind="stable")
    columns = np.split(
        order, np.searchsorted(counts.terms[order], np.arange(1, num_terms))
    )
    weights = np.zeros(num_terms)
    bias = 0.0
    margins = np.zeros(len(labels))
    for _ in range(_MOST_SWEEPS):
        # A pseudo-example with label 0.5 keeps the bias finite when all labels are the same.
        predicted = _sigmoid(np.append(margins, bias))
        errors = predicted - np.append(labels, 0.5)
        step = np.clip(-errors.sum() / (predicted @ (1 - predicted)), -1, 1)
        bias = bias + step
        margins = margins + step
        max_update = abs(step)
        gradients = np.bincount(
            counts.terms, errors[counts.rows] * counts.values, num_terms
        )
        for term in np.flatnonzero((weights > 0) | (gradients < -_L1_PENALTY)):
            rows = counts.rows[columns[term]]
            values = counts.values[columns[term]]
            predicted = _sigmoid(margins[rows])
            gradient = (
                (predicted - labels[rows]) @ values
                + _L1_PENALTY
                + _L2_PENALTY * weights[term]
            )
            hessian = (predicted * (1 - predicted)) @ values**2 + _L2_PENALTY
            step = max(np.clip(-gradient / hessian, -1, 1), -weights[term])
            weights[term] += step
            margins[rows] += step * values
            max_update = max(max_update, abs(step) * hessian)
        if max_update < _TOLERANCE:
            return weights, float(bias)
    raise RuntimeError(f"the toxicity weights didn't settle in {_MOST_SWEEPS} sweeps")


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit the character model on all documents and the classifier on the ``toxic`` labels.

    The classifier is fitted on at most ``max_examples`` labelled documents, drawn by
    ``sample_labelled_documents``; near duplicates with the same label count once. Every significant
    term is used as a feature, and only the sample's counts of those terms are collected to the
    driver. With no labels every text scores 0.5, and with no toxic labels it scores near 0.
    """
    sc = documents.sparkSession.sparkContext
    character_model = CharacterModel.fit(documents)
    costs = sc.broadcast(character_model.costs)

    def deobfuscate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BATCH_BYTES):
            yield batch.set_column(
                0, "text", CharacterModel(costs.value).restore(batch["text"])
            )

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BATCH_BYTES):
            counts = _TokenizedBatch(batch["text"]).counts(lexicon)
            offsets = np.searchsorted(counts.rows, np.arange(len(batch) + 1))
            columns = [
                to_list_column(column, offsets)
                for column in (counts.terms, counts.values)
            ]
            yield pa.record_batch(
                [batch["label"], *columns], ["label", "terms", "values"]
            )

    with Scratch(documents.sparkSession) as scratch:
        sample = sample_labelled_documents(documents, labels, "toxic", max_examples)
        examples = scratch.save(sample.mapInArrow(deobfuscate, sample.schema))
        examples = scratch.replace(examples, _drop_near_duplicates(examples))
        lexicon = _build_lexicon(examples)
        features = examples.mapInArrow(
            vectorize, "label int, terms array<long>, values array<double>"
        )
        # A fixed row order makes the fit's floating-point sums, and so the scores, reproducible.
        table = features.withColumn("draw", xxhash64("*")).toArrow().sort_by("draw")
    terms, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "values")
    )
    counts = _DocumentTermMatrix(
        lengths_to_parent_indices(pc.list_value_length(table["terms"]).to_numpy()),
        terms,
        values,
    )
    return ToxicityModel(
        character_model,
        lexicon,
        *_fit_logistic_regression(counts, table["label"].to_numpy(), len(lexicon)),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the deobfuscated ``text`` as ``restored``, and its toxicity ``score`` from 0 to 1.

    Only the text is used, and no shuffle is needed. Null or empty text is restored to an empty
    string and gets the model's lowest score; long text is not truncated. Duplicate rows get
    identical results, empty input gives empty output, and existing ``restored`` and ``score``
    columns are overwritten.
    """

    @arrow_udf("restored string, score double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_size(
            (pa.record_batch({"text": texts}) for texts in batches), BATCH_BYTES
        ):
            restored = model.characters.restore(batch["text"])
            yield pa.StructArray.from_arrays(
                [restored, model.score(restored)], ["restored", "score"]
            )

    scored = (
        pack_rows(documents)
        .withColumn("result", score_batches(row_text()))
        .select("row", "result.*")
    )
    return unpack_rows(scored, "restored", "score")
