"""Build each document's set of word shingles, keeping only those shared with another document.

A shingle is a 57-bit hash. Once its document frequency is known, the bit length of that frequency
is stored in the bits above the hash, so sorting a set puts its rarest shingles first.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length, shiftright

from chaintally.llm.arrays import (
    WHITE_SPACE,
    to_binary_column,
    to_list_column,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_ragged_array,
    concat_ranges,
    rebatch_by_size,
    find_run_offsets,
    split_words,
    stable_argsort,
)
from chaintally.llm.buckets import map_buckets
from chaintally.sources.scratch import materialize

_HASH_BITS = 57
# Fibonacci hashing multiplier (2^64 divided by the golden ratio), used to mix bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_BYTES = 2 << 20
# Bytes of input text per bucket. A task counts one bucket's shingles at a time.
_BUCKET_BYTES = 8 << 20
# A shingle is common if it occurs in 1 of 256 documents, or in enough to skew a task. The sample is
# sized to contain such a shingle about 16 times. The list is broadcast, so it is capped at 2 MB.
_COMMON_SHARE = 1 / 256
_COMMON_DOCUMENTS = 1 << 19
_SIGHTINGS = 16
_MOST_COMMON = 1 << 18

_PACKED_POSTINGS_SCHEMA = "bucket int, home boolean, values binary, owners binary"


def _hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, with their row indices."""
    words, offsets = split_words(texts, WHITE_SPACE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    # Zero-pad each text so that one shorter than the shingle width still produces a shingle.
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes.take(
        words.indices.to_numpy()
    )
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes ^= hashes >> np.uint64(29)
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER

    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = (
        hashes.take(concat_ranges(starts[:-1], counts)) >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
    for doc_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
        doc_hashes.sort()
    rows = lengths_to_parent_indices(counts)
    distinct_indices = find_run_offsets(rows, hashes)[:-1]
    return hashes.take(distinct_indices), rows.take(distinct_indices)


def _with_frequency_class(hashes: np.ndarray, documents: np.ndarray) -> np.ndarray:
    return (
        np.frexp(documents.astype(np.float64))[1].astype(np.int64) << _HASH_BITS
        | hashes
    )


def frequency_class(shingle: Column) -> Column:
    """Extract the bit length of the document frequency from a counted shingle."""
    return shiftright(shingle, _HASH_BITS)


def _find_common_shingles(texts: DataFrame, documents: int, width: int) -> np.ndarray:
    """Return the shingles common in a sample, tagged with frequency class and sorted by hash.

    These are known to be shared, so they can skip counting, where each would be a hot key.
    Sampling only affects performance; any shingle order produces the same matching pairs.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            hashes, _ = _hash_shingle_sets(batch["text"], width)
            yield pa.record_batch(list(np.unique_counts(hashes)), ["hash", "seen"])

    min_doc_frequency = min(documents * _COMMON_SHARE, _COMMON_DOCUMENTS)
    fraction = _SIGHTINGS / max(min_doc_frequency, _SIGHTINGS**2)
    sample_counts = (
        texts.sample(fraction=fraction, seed=0)
        .mapInArrow(count_shingles, "hash long, seen long")
        .groupBy("hash")
        .agg(F.sum("seen").alias("seen"))
        .where(col("seen") >= _SIGHTINGS // 2)
        .orderBy(desc("seen"))
        .limit(_MOST_COMMON)
        .toArrow()
        .sort_by("hash")
    )
    return _with_frequency_class(
        sample_counts["hash"].to_numpy(), sample_counts["seen"].to_numpy() / fraction
    )


def _pack_postings(
    values: np.ndarray, doc_keys: np.ndarray, buckets: int, *, home: bool
) -> pa.RecordBatch:
    """Pack postings into one row per bucket to avoid Spark's per-row overhead.

    Postings are bucketed by value for counting, or by document key if ``home`` is true.
    """
    bucket_ids = (
        (doc_keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)).view(np.int64)
        if home
        else values
    )
    bucket_ids = (bucket_ids % buckets).astype(np.int32)
    order = stable_argsort(bucket_ids)
    offsets = find_run_offsets(bucket_ids := bucket_ids.take(order))
    columns = [
        to_binary_column(column.take(order), offsets) for column in (values, doc_keys)
    ]
    routing_columns = [bucket_ids[offsets[:-1]], np.full(len(offsets) - 1, home)]
    return pa.record_batch(
        [*routing_columns, *columns], ["bucket", "home", "values", "owners"]
    )


def _opened(packed_batches: Sequence[pa.RecordBatch], name: str) -> np.ndarray:
    return np.concatenate(
        [
            np.empty(0, np.int64),
            *(to_ragged_array(b[name], np.int64)[0] for b in packed_batches),
        ]
    )


def _partition_shingles(
    batches: Iterable[pa.RecordBatch], width: int, buckets: int, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Partition shingles by hash for counting.

    Common shingles and each set's bitwise-complemented size are partitioned by document key instead.
    """
    common_hashes = np.append(common.value % (1 << _HASH_BITS), 1 << _HASH_BITS)
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        hashes, rows = _hash_shingle_sets(batch["text"], width)
        keys = batch["key"].to_numpy()
        common_indices = np.searchsorted(common_hashes, hashes)
        doc_keys = keys.take(rows)
        is_common = common_hashes.take(common_indices) == hashes
        yield _pack_postings(
            hashes[~is_common], doc_keys[~is_common], buckets, home=False
        )
        sizes_and_common = np.append(
            ~np.bincount(rows, minlength=len(keys)),
            common.value[common_indices[is_common]],
        )
        yield _pack_postings(
            sizes_and_common, np.append(keys, doc_keys[is_common]), buckets, home=True
        )


def _count_bucket(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Tag a bucket's shared shingles with their frequency class and rebucket them by document key."""
    uncounted_batches = []
    for batch in batches:
        yield batch.filter(batch["home"])
        uncounted_batches.append(batch.filter(pc.invert(batch["home"])))
    hashes = _opened(uncounted_batches, "values")
    order = hashes.argsort()
    offsets = find_run_offsets(hashes.take(order))
    counts = np.diff(offsets)
    starts = offsets[:-1][counts > 1]
    counts = counts[counts > 1]
    shared = order.take(concat_ranges(starts, counts))
    hashes[shared] = _with_frequency_class(hashes[shared], np.repeat(counts, counts))
    shared.sort()
    yield _pack_postings(
        hashes[shared], _opened(uncounted_batches, "owners")[shared], buckets, home=True
    )


def _assemble_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build each document's sorted set. Its complemented size is negative, so it sorts first."""
    packed_batches = list(batches)
    doc_keys = _opened(packed_batches, "owners")
    order = doc_keys.argsort()
    offsets, values = find_run_offsets(doc_keys := doc_keys.take(order)), _opened(
        packed_batches, "values"
    ).take(order)
    for doc_values in np.split(values, offsets[1:-1]):
        doc_values.sort()
    shingles = to_list_column(values[values >= 0], offsets - np.arange(len(offsets)))
    yield pa.record_batch(
        {
            "key": doc_keys[offsets[:-1]],
            "size": ~values[offsets[:-1]],
            "shingles": shingles,
        }
    )


def shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return each ``key``'s full shingle set ``size`` and its shared ``shingles``, rarest first."""
    sc = texts.sparkSession.sparkContext
    num_documents, total_bytes = texts.agg(
        count("*"), F.sum(octet_length("text"))
    ).collect()[0]
    buckets = max(1, math.ceil((total_bytes or 0) / _BUCKET_BYTES))
    common = sc.broadcast(_find_common_shingles(texts, num_documents, width))
    partition_fn = partial(
        _partition_shingles, width=width, buckets=buckets, common=common
    )
    postings = texts.mapInArrow(partition_fn, _PACKED_POSTINGS_SCHEMA)
    counted = map_buckets(
        postings,
        buckets,
        partial(_count_bucket, buckets=buckets),
        _PACKED_POSTINGS_SCHEMA,
    )
    # Materialize the few shared shingles so the full shuffle can be released and isn't recomputed.
    shared = materialize(counted)
    return map_buckets(
        shared, buckets, _assemble_sets, "key long, size long, shingles array<long>"
    )
