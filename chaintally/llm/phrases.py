"""A positional inverted index for phrase and proximity search over a corpus.

The index is a Parquet table with one row per *segment*, a few megabytes of documents. Each row
holds the document ids, the terms, and each term's posting list of segment-relative positions. This
keeps posting lists from growing with the corpus, even for the most frequent term.

Phrases are broadcast, so neither indexing nor searching shuffles postings. Within each segment, a
search starts from the positions of a phrase's rarest term and intersects them with the other terms'
posting lists in order of increasing frequency, each shifted by its offset in the phrase.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    inline,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from chaintally.llm.arrays import (
    NON_ALPHANUMERIC,
    to_binary_column,
    to_list_column,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_ragged_array,
    concat_ranges,
    rebatch_by_size,
    split_words,
    stable_argsort,
    slice_by_weight,
)
from chaintally.llm.rows import ascii_lower, extract_words
from chaintally.sources.scratch import Scratch

# Every non-alphanumeric ASCII character is a word delimiter.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_POSTINGS_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<binary>, positions array<binary>"
# Write one row group per segment so writers and readers buffer at most one segment.
_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
}
_CANDIDATE_BATCH_SIZE = 1 << 19


def extract_terms(text: Column) -> Column:
    """Tokenize text into terms the same way the index does."""
    return extract_words(ascii_lower(text), _TERM_PATTERN)


def _build_segment_row(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, offsets = split_words(batch["text"], NON_ALPHANUMERIC)
    term_ids = words.indices.to_numpy()
    positions = stable_argsort(term_ids).astype(np.int32)
    columns = {
        "doc_ids": batch["doc_id"],
        "lengths": np.diff(offsets),
        "terms": words.dictionary,
        "positions": to_binary_column(
            positions, lengths_to_offsets(np.bincount(term_ids))
        ),
    }
    return pa.record_batch(
        {
            name: to_list_column(items, np.array([0, len(items)]))
            for name, items in columns.items()
        }
    )


class _PostingLists:
    """Positional posting lists for a subset of the terms in one segment."""

    def __init__(self, terms: pa.Array, positions: pa.Array) -> None:
        self._terms = terms
        self._positions, self._offsets = to_ragged_array(positions, np.int32)
        self._counts = np.diff(self._offsets)
        # Pack all (term, position) pairs into one sorted array with a sentinel at each end.
        entries = lengths_to_parent_indices(self._counts) << 33 | self._positions
        self._entries = np.concatenate([[-1 << 33], entries, [len(self._terms) << 33]])

    def _nearest(
        self, terms: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find each term's next (1) or previous (-1) position, inclusive; out of range if none."""
        indices = np.searchsorted(
            self._entries, (terms << 33) + positions + (direction < 0)
        ) - (direction < 0)
        return self._entries.take(indices) - (terms << 33)

    def matches(self, phrases: pa.ListArray, slop: int) -> Iterator[np.ndarray]:
        """Yield matches as three-row arrays: phrase index, first position and last position."""
        term_ids = np.array(
            pc.index_in(phrases.flatten(), self._terms).fill_null(-1), np.int64
        )
        lengths = phrases.value_lengths().to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        counts = np.append(self._counts, 0)[term_ids]
        by_frequency = np.lexsort((counts, lengths_to_parent_indices(lengths)))
        rarest = by_frequency[starts]
        for batch in slice_by_weight(counts[rarest], _CANDIDATE_BATCH_SIZE):
            offsets = self._offsets[term_ids[rarest[batch]]]
            sizes = counts[rarest[batch]]
            phrase_idx = batch.start + lengths_to_parent_indices(sizes)
            anchors = self._positions[concat_ranges(offsets, sizes)]
            for rank in range(1, lengths[phrase_idx].max(initial=0)):
                word_idx = by_frequency[
                    starts[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
                ]
                expected_pos = anchors + word_idx - rarest[phrase_idx]
                has_term = (
                    self._nearest(term_ids[word_idx], expected_pos - slop, 1)
                    <= expected_pos + slop
                )
                phrase_idx = phrase_idx[has_term]
                anchors = anchors[has_term]
            anchor_offsets = rarest[phrase_idx] - starts[phrase_idx]
            first_pos = self._walk(
                term_ids, rarest[phrase_idx], anchors, anchor_offsets, -1
            )
            last_pos = self._walk(
                term_ids,
                rarest[phrase_idx],
                anchors,
                lengths[phrase_idx] - anchor_offsets - 1,
                1,
            )
            within_slop = last_pos - first_pos < lengths[phrase_idx] + slop
            yield np.unique(
                np.array([phrase_idx, first_pos, last_pos])[:, within_slop], axis=1
            )

    def _walk(
        self,
        terms: np.ndarray,
        word_idx: np.ndarray,
        anchors: np.ndarray,
        steps: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Greedily match successive phrase terms from each anchor and return the final positions."""
        positions = anchors.astype(np.int64)
        for step in range(1, steps.max(initial=0) + 1):
            active = np.flatnonzero((steps >= step) & (abs(positions) < 1 << 31))
            positions[active] = self._nearest(
                terms[word_idx[active] + direction * step],
                positions[active] + direction,
                direction,
            )
        return positions


def _search_segment(
    segment: pa.StructScalar, phrases: pa.Table, slop: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matches in one index segment, in batches of bounded size."""
    doc_ids, lengths, terms, positions = (column.values for column in segment.values())
    phrase_ids, query_terms = (column.combine_chunks() for column in phrases.columns)
    is_query_term = pc.is_in(terms, query_terms.flatten())
    if not is_query_term.true_count:
        return
    posting_lists = _PostingLists(
        terms.filter(is_query_term), positions.filter(is_query_term)
    )
    doc_offsets = lengths_to_offsets(lengths.to_numpy())
    for phrase_idx, first_pos, last_pos in posting_lists.matches(query_terms, slop):
        doc_idx = np.searchsorted(doc_offsets, first_pos, "right") - 1
        matches = {
            "doc_id": doc_ids.take(doc_idx),
            "phrase_id": phrase_ids.take(phrase_idx),
            "start": first_pos - doc_offsets[doc_idx],
            "end": last_pos + 1 - doc_offsets[doc_idx],
        }
        yield pa.record_batch(matches).filter(last_pos < doc_offsets[doc_idx + 1])


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index of a corpus, stored as Parquet."""

    postings: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> "PhraseIndex":
        """Index each document's ``text`` by ``doc_id`` and write the index to a new directory."""

        def build_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_build_segment_row, rebatch_by_size(batches, segment_bytes))

        texts = documents.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
        )
        segments = texts.mapInArrow(build_segments, _POSTINGS_SCHEMA)
        segments.write.options(**_PARQUET_OPTIONS).parquet(path, compression="zstd")
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Open an existing index."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def lengths(self) -> DataFrame:
        """Return the ``doc_id`` and ``n_words`` of every indexed document."""
        documents = inline(arrays_zip("doc_ids", "lengths"))
        return self.postings.select(documents).toDF("doc_id", "n_words")

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = 8 << 20
    ) -> DataFrame:
        """Search for phrases, given as rows of ``phrase_id`` and ``terms`` from ``extract_terms``.

        A match contains the terms in order within one document, with at most ``slop`` intervening
        words in total and each term as close as possible to the rarest one. The result has
        ``doc_id``, ``phrase_id``, and the 0-based word offsets ``start`` (inclusive) and ``end``
        (exclusive). A phrase with no terms matches nothing. Phrases are broadcast in blocks of
        about ``block_bytes``, with one index scan per block.
        """
        spark = phrases.sparkSession
        phrase_bytes = octet_length(array_join("terms", "")) + 8 * size("terms")
        with Scratch(spark) as scratch:
            queries = (
                phrases.select("phrase_id", "terms").where(size("terms") > 0).distinct()
            )
            queries, total_bytes = scratch.save_measuring(queries, F.sum(phrase_bytes))
            num_blocks = math.ceil((total_bytes or 1) / block_bytes)
            matches_path = scratch.new_folder().path
            for block in range(num_blocks):
                block_queries = queries.where(
                    pmod(xxhash64("phrase_id", "terms"), num_blocks) == block
                )
                self._search_block(block_queries, slop).write.mode("append").parquet(
                    matches_path
                )
            return scratch.keep(spark.read.parquet(matches_path))

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        phrases = phrases.withColumn("terms", col("terms").cast("array<binary>"))
        broadcast_phrases = phrases.sparkSession.sparkContext.broadcast(
            phrases.toArrow()
        )

        def search_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for segment in batch.to_struct_array():
                    yield from _search_segment(segment, broadcast_phrases.value, slop)

        id_type = phrases.schema["phrase_id"].dataType.simpleString()
        output_schema = f"doc_id long, phrase_id {id_type}, start long, end long"
        return self.postings.mapInArrow(search_segments, output_schema)
