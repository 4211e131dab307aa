"""Exact substring deduplication: use suffix arrays to remove long repeated byte strings.

A *window* is a substring of the minimum length that counts as a repeat. Suffix arrays are built
per shard, so identical windows must be co-located. Each window therefore selects an *anchor* (a
minimizer) based only on its content, and consecutive windows with the same anchor form a *piece*:

1. Drop pieces whose anchor is unique, since they can't contain a repeat.
2. Deduplicate identical pieces and keep a count, so heavily copied text doesn't skew a shard.
3. Partition the remaining pieces by anchor and sort each shard's suffixes. Adjacent suffixes with
   a window-length common prefix are identical windows, and are repeats if their counts sum to at
   least two.
4. Pieces with a hot (``crowded``) anchor, such as a line found on every page, are first split
   again using longer anchors. The longest anchor is the whole window, so its pieces are all alike.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from chaintally.llm.arrays import (
    lengths_to_offsets,
    to_ragged_array,
    concat_ranges,
    rebatch_by_size,
    find_run_offsets,
)
from chaintally.llm.buckets import map_buckets
from chaintally.llm.rows import pack_with_unique_key, let, row_text, unpack_rows
from chaintally.llm.spilling import Workspace
from chaintally.llm.suffixes import sorted_suffixes
from chaintally.operators.skew import SkewedRows
from chaintally.sources.scratch import Scratch

_GRAM_BYTES = 8
# Number of text bytes processed at a time.
_CHUNK_SIZE = 1 << 19
# Fibonacci hashing multiplier (2^64 divided by the golden ratio), used to mix the input bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Anchor lengths as fractions of a window: for the initial split, then for re-splitting hot anchors.
_ANCHOR_SHARES = (0.4, 0.9, 1.0)
# Together these limit how much data a single passage can send to one shard.
_PASSAGE_BYTES, _FEW_PIECES = 4096, 8
_PIECE_KEYS = ("anchor", "digest")


def _select_anchors(data: np.ndarray, n_windows: int, n_candidates: int) -> np.ndarray:
    """Return the minimum-hash candidate position for each of the first ``n_windows`` windows."""
    scores = (
        np.ndarray(n_windows + n_candidates - 1, "<u8", data, strides=(1,))
        * _HASH_MULTIPLIER
    )
    scores &= ~np.uint64(0xFFFFFFFF)
    scores |= np.arange(len(scores), dtype=np.uint64)
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        scores = np.minimum(scores[:-step], scores[step:])
        n_covered = n_covered + step
    return scores.astype(np.uint32)


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    view = data.data
    hash_fn = xxhash.xxh3_64_intdigest
    hashes = [
        hash_fn(view[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _find_merged_piece_offsets(
    rows: np.ndarray, anchors: np.ndarray, starts: np.ndarray, max_run_bytes: int
) -> np.ndarray:
    """Return offsets of the runs of pieces to merge, since periodic text yields equal anchors."""
    run_offsets = find_run_offsets(rows, anchors)
    relative_starts = starts - np.repeat(starts[run_offsets[:-1]], np.diff(run_offsets))
    return find_run_offsets(rows, anchors, relative_starts // max_run_bytes)


def _find_pieces(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's location and whether its anchor is ``shared`` within its chunk.

    Only one piece per anchor and chunk needs checking against the rest of the corpus. The others
    get a nonzero ``salt``, so a hot anchor sends at most one row per chunk to the same shuffle key.
    """
    for batch in rebatch_by_size(batches, _CHUNK_SIZE):
        data, offsets = to_ragged_array(batch["text"])
        row_bounds = np.concatenate([offsets, offsets - window + 1])
        for chunk_start in range(0, len(data) - window + 1, _CHUNK_SIZE):
            chunk_end = min(chunk_start + _CHUNK_SIZE, len(data) - window + 1)
            minimizers = _select_anchors(
                data[chunk_start:], chunk_end - chunk_start, window - anchor_bytes + 1
            )
            splits = np.union1d(
                chunk_start + find_run_offsets(minimizers),
                row_bounds[(chunk_start < row_bounds) & (row_bounds < chunk_end)],
            )
            rows = np.searchsorted(offsets, splits[:-1], "right") - 1
            in_bounds = splits[:-1] + window <= offsets[rows + 1]
            rows = rows[in_bounds]
            starts = splits[:-1][in_bounds]
            ends = splits[1:][in_bounds] + window - 1

            anchor_starts = chunk_start + minimizers[starts - chunk_start].astype(
                np.int64
            )
            anchors = _hash_ranges(data, anchor_starts, anchor_starts + anchor_bytes)
            _, first_indices, inverse_indices, counts = np.unique_all(anchors)
            salts = np.arange(len(anchors), dtype=np.int32)
            salts[first_indices] = 0
            merged_offsets = _find_merged_piece_offsets(
                rows, anchors, starts, 4 * window
            )
            run_starts = merged_offsets[:-1]
            rows = rows[run_starts]
            starts = starts[run_starts]
            ends = ends[merged_offsets[1:] - 1]
            copies = batch["copies"].to_numpy()[rows]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "anchor": anchors[run_starts],
                    "digest": _hash_ranges(data, starts, ends),
                    "start": (starts - offsets[rows]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "copies": copies,
                    "shared": (counts[inverse_indices[run_starts]] > 1) | (copies > 1),
                    "salt": salts[run_starts],
                }
            )


def _concatenate_pieces(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated pieces, the count of the window at each byte, and the piece offsets.

    Consecutive pieces from the same document overlap, as they do in the source text. Each window
    inherits its piece's copy count (capped at 2), or gets 0 if it crosses into an unrelated piece.
    """
    data, offsets = to_ragged_array(batch["text"])
    origins, starts, copies = (
        batch[name].to_numpy() for name in ("origin", "start", "copies")
    )
    n_windows = np.diff(offsets) - window + 1
    overlaps_next = (origins[1:] == origins[:-1]) & (
        starts[1:] == (starts + n_windows)[:-1]
    )
    tail_lengths = np.where(np.append(overlaps_next, False), 0, window - 1)
    weights = np.column_stack([np.minimum(copies, 2), np.zeros_like(copies)]).astype(
        np.uint8
    )
    counts = np.repeat(
        weights.ravel(), np.column_stack([n_windows, tail_lengths]).ravel()
    )
    lengths = n_windows + tail_lengths
    return (
        data.take(concat_ranges(offsets[:-1], lengths)),
        counts,
        lengths_to_offsets(lengths)[:-1],
    )


def _find_shard_repeats(
    batches: Iterable[pa.RecordBatch], window: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's runs of repeated windows as ``first`` and ``last`` offsets in each piece."""
    text = workspace.spool(np.uint8)
    counts = workspace.spool(np.uint8)
    piece_starts = workspace.spool(np.int64)
    piece_keys = workspace.spool(np.int64)
    for batch in batches:
        data, weights, offsets = _concatenate_pieces(batch, window)
        piece_starts.add(text.length + offsets)
        piece_keys.add(
            np.column_stack([batch[name].to_numpy() for name in _PIECE_KEYS]).ravel()
        )
        text.add(data)
        counts.add(weights)
    counts = counts.array()
    piece_starts = piece_starts.array()
    piece_keys = piece_keys.array().reshape(-1, 2)

    is_repeat = workspace.zeros(len(counts), bool)
    carryover = np.empty(0, np.int64)
    for positions, lcp in sorted_suffixes(text, window, workspace):
        runs = np.concatenate([np.zeros_like(carryover), np.cumsum(lcp < window)])
        positions = np.concatenate([carryover, positions])
        weights = counts.take(positions)
        is_repeat[
            positions[(np.bincount(runs, weights) > 1).take(runs) & (weights > 0)]
        ] = True
        carryover = positions[(runs == runs[-1]) & (weights > 0)][:2]

    for chunk_start in range(0, len(is_repeat), _CHUNK_SIZE):
        piece_slice = slice(
            *np.searchsorted(piece_starts, [chunk_start, chunk_start + _CHUNK_SIZE])
        )
        splits = np.union1d(
            chunk_start
            + find_run_offsets(is_repeat[chunk_start : chunk_start + _CHUNK_SIZE]),
            piece_starts[piece_slice],
        )
        starts = splits[:-1][is_repeat[splits[:-1]]]
        ends = splits[1:][is_repeat[splits[:-1]]]
        piece_indices = np.searchsorted(piece_starts, starts, "right") - 1
        runs = np.array(
            [
                starts - piece_starts[piece_indices],
                ends - 1 - piece_starts[piece_indices],
            ],
            np.int32,
        )
        yield pa.record_batch(
            [*piece_keys[piece_indices].T, *runs], [*_PIECE_KEYS, "first", "last"]
        )


def _assign_shard_keys(distinct_df: DataFrame, crowd: float) -> DataFrame:
    """Return each anchor's hot-key flag (``crowded``) and shard key (``home``).

    An anchor with few pieces is keyed by the passage where it first occurs. This co-locates most
    pieces of a duplicated passage, so their overlapping bytes are sorted only once.
    """
    n_pieces = count("*")
    first_occurrence = F.min(struct("key", "start"))
    passage_hash = xxhash64(
        first_occurrence["key"], floor(first_occurrence["start"] / _PASSAGE_BYTES)
    )
    shard_key = when(n_pieces <= _FEW_PIECES, passage_hash).otherwise(col("anchor"))
    return distinct_df.groupBy("anchor").agg(
        (n_pieces > crowd).alias("crowded"), shard_key.alias("home")
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds repeated windows in a DataFrame with ``key``, ``text`` and ``copies`` columns."""

    window: int
    crowd: int
    shard_bytes: int
    workspace: Workspace
    scratch: Scratch

    def repeated_windows(
        self, texts: DataFrame, anchor_fractions: Sequence[float]
    ) -> DataFrame:
        """Return runs of repeated windows per ``key``, as ``first`` and ``last`` window offsets."""
        locations = self.scratch.save(self._places(texts, anchor_fractions[0]))
        pieces = self._distinct_pieces(
            locations, texts, self.crowd if anchor_fractions[1:] else math.inf
        )
        bytes_by_hot_flag = dict(
            pieces.groupBy("crowded").agg(F.sum("length")).collect()
        )
        runs = self._sorted(
            pieces.where("NOT crowded"), bytes_by_hot_flag.get(False, 0)
        )
        if True in bytes_by_hot_flag:
            piece_key = struct(*_PIECE_KEYS).alias("key")
            hot_pieces = pieces.where("crowded").select(piece_key, "text", "copies")
            hot_runs = self.repeated_windows(hot_pieces, anchor_fractions[1:])
            runs = runs.unionByName(hot_runs.select("key.*", "first", "last"))
        joined_df = SkewedRows(locations, _PIECE_KEYS, spread=["key", "start"]).join(
            self.scratch.save(runs)
        )
        self.scratch.discard(pieces)
        return joined_df.selectExpr(
            "key", "start + first AS first", "start + last AS last"
        )

    def _places(self, texts: DataFrame, anchor_fraction: float) -> DataFrame:
        anchor_bytes = max(_GRAM_BYTES, round(self.window * anchor_fraction))
        locations = texts.mapInArrow(
            partial(_find_pieces, window=self.window, anchor_bytes=anchor_bytes),
            f"key {texts.schema['key'].dataType.simpleString()}, anchor long, digest long,"
            " start int, length int, copies long, shared boolean, salt int",
        )
        anchor_count = count("*").over(Window.partitionBy("anchor", "salt"))
        shared_df = locations.withColumn(
            "shared", col("shared") | (anchor_count > 1)
        ).where("shared")
        return shared_df.drop("shared", "salt")

    def _distinct_pieces(
        self, locations: DataFrame, texts: DataFrame, crowd: float
    ) -> DataFrame:
        """Deduplicate pieces and save them with ``text`` and the ``_assign_shard_keys`` columns."""
        distinct_df = self.scratch.save(
            locations.groupBy(*_PIECE_KEYS)
            .agg(
                F.sum("copies").alias("copies"),
                F.min(struct("key", "start", "length")).alias("at"),
            )
            .select("at.*", *_PIECE_KEYS, "copies")
        )
        keyed_df = SkewedRows(distinct_df, ["anchor"], spread=["digest"]).join(
            _assign_shard_keys(distinct_df, crowd)
        )
        piece_struct = struct(
            "start", "length", *_PIECE_KEYS, "copies", "crowded", "home"
        )
        pieces_by_text = keyed_df.groupBy("key").agg(
            sort_array(collect_list(piece_struct)).alias("wanted")
        )
        substrings = _parts(
            col("text"), col("wanted.start"), col("wanted.length")
        ).alias("text")
        origin = xxhash64("key").alias("origin")
        exploded_df = texts.join(pieces_by_text, "key").select(
            origin, inline(arrays_zip("wanted", substrings))
        )
        return self.scratch.save(exploded_df.select("origin", "wanted.*", "text"))

    def _sorted(self, pieces: DataFrame, total_bytes: int) -> DataFrame:
        parallelism = pieces.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            math.ceil(total_bytes / self.shard_bytes),
            min(parallelism, 1 + total_bytes // _CHUNK_SIZE),
        )
        shard = pmod("home", lit(n_shards)).cast("int").alias("bucket")
        return map_buckets(
            pieces.select(shard, *_PIECE_KEYS, "origin", "start", "copies", "text"),
            n_shards,
            partial(_find_shard_repeats, window=self.window, workspace=self.workspace),
            "anchor long, digest long, first int, last int",
            order=["origin", "start"],
        )


def _parts(data: Column, starts: Column, lengths: Column) -> Column:
    def extract_substrings(text: Column) -> Column:
        return zip_with(
            starts, lengths, lambda start, length: substring(text, start + 1, length)
        )

    return let(data, extract_substrings)


def _merge_runs_into_spans(runs: DataFrame, window: int) -> DataFrame:
    """Merge overlapping or adjacent runs into a sorted array of ``repeats`` spans per ``key``."""
    window_spec = Window.partitionBy("key").orderBy("first", "last")
    prev_max_last = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(
        prev_max_last.isNull() | (col("first") > prev_max_last + window), col("first")
    )
    return (
        runs.withColumn("opens", span_start)
        .withColumn("start", F.max("opens").over(window_spec))
        .groupBy("key", "start")
        .agg((F.max("last") + window).alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("repeats"))
    )


def _create_local_scratch_dir(scratch: Scratch) -> str | None:
    """Create a scratch directory and return its local path, or None if scratch storage is remote."""
    file_system, path = scratch.new_folder().resolve()
    uri = urlparse(file_system.makeQualified(path).toString())
    if uri.scheme != "file":
        return None
    file_system.mkdirs(path)
    return uri.path


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    crowd: int = 512,
    shard_bytes: int = 12 << 20,
    memory_bytes: int = 24 << 20,
    spill_dir: str | None = None,
) -> DataFrame:
    """Add ``repeats`` (the duplicate spans in ``text``) and ``kept_bytes`` (the text without them).

    Text is processed as UTF-8 bytes. A byte is removed if it is part of a ``min_bytes``-long
    substring that also occurs at another position, including in the same document. All occurrences
    are removed, and matches never cross document boundaries. Spans are maximal and zero-based,
    with an exclusive ``end``. They can split a multi-byte character, so ``kept_bytes`` is binary.

    Anchors with more than ``crowd`` distinct pieces are split. The target shard size is
    ``shard_bytes``, which may far exceed task memory: any queue or array larger than
    ``memory_bytes`` spills to ``spill_dir``. This defaults to a location in the shared scratch
    directory, if it is mounted on the executors. If scratch storage is remote and ``spill_dir`` is
    not set, shards are sorted in memory.

    Null or empty text yields empty ``repeats`` and ``kept_bytes``. Rows with null or duplicate ids
    are treated as separate documents, so a duplicate row's text counts as repeated. Empty input
    produces empty output. Existing ``repeats`` and ``kept_bytes`` columns are overwritten.
    """
    if min_bytes < _GRAM_BYTES or crowd < 2:
        raise ValueError(
            f"min_bytes must be at least {_GRAM_BYTES}, and crowd at least 2"
        )
    documents = pack_with_unique_key(documents).withColumn(
        "text", row_text().cast("binary")
    )
    with Scratch(documents.sparkSession) as scratch:
        workspace = Workspace(
            spill_dir or _create_local_scratch_dir(scratch), memory_bytes
        )
        finder = _RepeatFinder(min_bytes, crowd, shard_bytes, workspace, scratch)
        texts = documents.select("key", "text", lit(1).cast("long").alias("copies"))
        spans = scratch.keep(
            _merge_runs_into_spans(
                finder.repeated_windows(texts, _ANCHOR_SHARES), min_bytes
            )
        )

    starts = concat(array(lit(0)), col("repeats.end"))
    ends = concat(col("repeats.start"), array(F.length("text")))
    kept_segments = _parts(
        col("text"), starts, zip_with(starts, ends, lambda start, end: end - start)
    )
    # These casts preserve the bytes, even if they are not valid UTF-8.
    kept_bytes = array_join(kept_segments.cast("array<string>"), "").cast("binary")
    deduplicated_df = documents.join(spans, "key", "left").withColumns(
        {
            "repeats": coalesce("repeats", array()),
            "kept_bytes": coalesce(kept_bytes, "text"),
        }
    )
    return unpack_rows(deduplicated_df, "repeats", "kept_bytes")
