"""Build a shard's suffix array and longest common prefix (LCP) array by external induced sorting.

A suffix is *L-type* if it is greater than the next one and *S-type* otherwise. An *LMS* (leftmost
S-type) suffix is an S-type suffix that follows an L-type one. Given the sorted LMS suffixes, an
ascending pass over the alphabet sorts all L-type suffixes, with each suffix enqueuing the one that
starts a symbol earlier. A descending pass does the same for the S-type suffixes (SA-IS; Nong, Zhang
and Chan 2009). The LMS suffixes are sorted by recursing on a reduced text in which each LMS
substring, from one LMS position to the next, becomes a single symbol.

As in the external-memory variant by Bingmann, Fischer and Osipov (2013), the suffix array is never
materialized: (first symbol, position, LCP) tuples stream through disk-backed priority queues, and
LCP values are induced along with them at every level. Unlike that variant, a pass processes a block
of tuples at a time and looks up symbols in the level's text, which is memory-mapped if it is large.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chaintally.llm.arrays import find_run_offsets, stable_argsort
from chaintally.llm.spilling import Spool, TupleQueue, Workspace

_SYMBOL, _POSITION, _COMMON = range(3)
_UNKNOWN = -1
_COMPARISON_CHUNK_SIZE = 40


@dataclass(frozen=True)
class _RecursionLevel:
    """The text at one recursion level. LCP values are in bytes of ``text`` at every level.

    ``starts`` holds each symbol's byte offset, or is None if the symbols are the bytes themselves.
    Each bucket of ``bounds`` covers either a single symbol or at most one block of suffixes. A
    ``limit`` of zero disables LCP computation.
    """

    workspace: Workspace
    text: np.ndarray
    limit: int
    symbols: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None = None

    @property
    def dtype(self) -> type:
        return np.int32 if len(self.text) < 1 << 30 else np.int64

    def queue(self) -> TupleQueue:
        return TupleQueue(self.workspace, self.bounds, np.empty((0, 3), self.dtype))

    def tuples(
        self, positions: np.ndarray, common: np.ndarray | int = _UNKNOWN
    ) -> np.ndarray:
        tuples = np.empty((len(positions), 3), self.dtype)
        tuples[:, _SYMBOL] = self.symbols.take(positions)
        tuples[:, _POSITION], tuples[:, _COMMON] = positions, common
        return tuples

    def bytes_at(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.starts is None else self.starts.take(positions)

    def compared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by comparing the text directly."""
        left = self.bytes_at(left)
        right = self.bytes_at(right)
        max_lcp = np.minimum(
            len(self.text) - _COMPARISON_CHUNK_SIZE - np.maximum(left, right),
            self.limit,
        )
        windows = sliding_window_view(self.text, _COMPARISON_CHUNK_SIZE)
        lcp, active = max_lcp.copy(), np.arange(len(left))
        for offset in range(0, self.limit, _COMPARISON_CHUNK_SIZE):
            active = active[max_lcp[active] > offset]
            mismatches = (
                windows[left[active] + offset] != windows[right[active] + offset]
            )
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
            lcp[active[has_mismatch]] = offset + first_mismatch[has_mismatch]
            active = active[~has_mismatch]
        return np.minimum(lcp, max_lcp)


def _bucket_bounds(pivots: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return bounds with one bucket for each pivot and one for each gap between pivots.

    The pivots are the first symbols of one suffix per block.
    """
    return np.unique(np.concatenate([[0, alphabet_size], pivots, pivots + 1]))


def _range_minima(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[left + 1 : right + 1]`` for each pair, using a sparse table."""
    heights = np.frexp((right - left).astype(np.float64))[1] - 1
    table = np.empty(
        (heights.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for height in range(1, len(table)):
        step = 1 << height - 1
        np.minimum(
            table[height - 1, :-step],
            table[height - 1, step:],
            out=table[height, :-step],
        )
    offsets = heights * len(values) + 1
    return np.minimum(
        table.take(offsets + left), table.take(offsets + right - (1 << heights))
    )


def _sort_by_symbol(tuples: np.ndarray) -> np.ndarray:
    return tuples.take(stable_argsort(tuples[:, _SYMBOL]), axis=0)


class _InductionPass:
    """An ascending (``direction`` 1) or descending (-1) pass that enqueues preceding suffixes.

    The *seeds* are the suffixes that are already sorted. They come after the queued suffixes with
    the same first symbol, and were pushed in reverse order by the previous step.
    """

    def __init__(
        self, level: _RecursionLevel, direction: int, seeds: TupleQueue
    ) -> None:
        self._level = level
        self._way = direction
        self._seeds = seeds
        self._queue = level.queue()
        self._last_position = len(level.symbols)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of tuples in sorted order, each with a mask marking the seeds."""
        level = self._level
        with self._queue, self._seeds:
            if self._way == 1:
                self._queue.push(level.tuples(np.array([len(level.symbols) - 1])))
            for bucket in range(len(level.bounds) - 1)[:: self._way]:
                for tuples, is_seed, nearest_symbol in self._blocks(bucket):
                    if level.limit:
                        self._fill_seams(tuples, is_seed)
                    self._queue_preceding(tuples, nearest_symbol)
                    yield tuples, is_seed

    def _blocks(self, bucket: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield a bucket's blocks, each with its seed mask and the nearest symbol it can enqueue."""
        low, high = map(int, self._level.bounds[bucket : bucket + 2])
        stop_symbol = high if self._way == 1 else low - 1
        if high - low == 1:
            while len(queued := self._queue.pop(bucket)):
                yield queued, np.zeros(len(queued), bool), low
            while len(seeds := self._seeds.pop(bucket, newest_first=True)):
                yield seeds, np.ones(len(seeds), bool), stop_symbol
        else:
            queued = self._queue.pop(bucket)
            seeds = self._seeds.pop(bucket, newest_first=True)
            if len(queued) or len(seeds):
                yield *self._whole_lane(queued, seeds, stop_symbol), stop_symbol

    def _distance(self, tuples: np.ndarray, origin: np.ndarray | int) -> np.ndarray:
        """Return each preceding symbol's distance from ``origin`` along the pass, or -1 if none."""
        positions = tuples[:, _POSITION]
        prev_symbols = self._level.symbols.take(positions - 1).astype(
            tuples.dtype, copy=False
        )
        return np.where(positions > 0, (prev_symbols - origin) * self._way, -1)

    def _whole_lane(
        self, queued: np.ndarray, seeds: np.ndarray, stop_symbol: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort all suffixes of a multi-symbol bucket, including those induced within the bucket."""
        frontier = np.concatenate([queued, seeds])
        generations = [frontier]
        parents = [np.arange(len(frontier))]
        count = len(frontier)
        min_distance = parents[0] >= len(queued)
        while len(frontier):
            distance = self._distance(frontier, frontier[:, _SYMBOL])
            in_bucket = (distance >= min_distance) & (
                distance < (stop_symbol - frontier[:, _SYMBOL]) * self._way
            )
            parents.append(count - len(frontier) + np.flatnonzero(in_bucket))
            generations.append(
                frontier := self._level.tuples(frontier[in_bucket, _POSITION] - 1)
            )
            count, min_distance = count + len(frontier), 0

        tuples = np.concatenate(generations)
        num_initial = len(queued) + len(seeds)
        order = np.r_[: len(queued), num_initial:count, len(queued) : num_initial]
        keys = tuples[:, _SYMBOL].take(order) * self._way
        order = order.take(stable_argsort(keys - keys.min()))
        self._order_by_parents(
            order, np.concatenate(parents), num_initial, tuples[:, _SYMBOL]
        )
        return tuples.take(order, axis=0), (order >= len(queued)) & (
            order < num_initial
        )

    @staticmethod
    def _order_by_parents(
        order: np.ndarray, parents: np.ndarray, num_initial: int, symbols: np.ndarray
    ) -> None:
        """Break ties among induced tuples by the suffixes that follow, using prefix doubling."""
        slots = np.flatnonzero(order >= num_initial)
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        induced = order[slots]
        keys = symbols[induced]
        while len(tie_offsets := find_run_offsets(keys)) <= len(induced):
            ranks[induced] = np.repeat(slots[tie_offsets[:-1]], np.diff(tie_offsets))
            keys = ranks[induced] * len(order) + ranks[parents[induced]]
            parents[induced] = parents[parents[induced]]
            refined_order = keys.argsort()
            induced = induced[refined_order]
            keys = keys[refined_order]
        order[slots] = induced

    def _fill_seams(self, tuples: np.ndarray, is_seed: np.ndarray) -> None:
        """Compute the LCP directly for adjacent suffixes that weren't enqueued together."""
        is_boundary = tuples[:, _COMMON] == _UNKNOWN
        is_boundary[1:] |= is_seed[1:] > is_seed[:-1]
        is_boundary[0] = True
        boundaries = np.flatnonzero(is_boundary)
        previous = tuples[boundaries - 1, _POSITION]
        previous[0], self._last_position = self._last_position, tuples[-1, _POSITION]
        tuples[boundaries, _COMMON] = self._level.compared(
            previous, tuples[boundaries, _POSITION]
        )

    def _queue_preceding(self, tuples: np.ndarray, nearest_symbol: int) -> None:
        """Enqueue the suffixes that start one symbol earlier and induce their LCP values.

        The LCP of two suffixes with the same first symbol is its width plus the LCP of their tails.
        """
        level = self._level
        distance = self._distance(tuples, nearest_symbol)
        sources = np.flatnonzero(distance >= 0)
        keys = distance.take(sources) * self._way
        sources = sources.take(stable_argsort(keys - keys.min(initial=0)))
        induced = level.tuples(tuples[:, _POSITION].take(sources) - 1)
        if level.limit:
            pairs = np.flatnonzero(induced[1:, _SYMBOL] == induced[:-1, _SYMBOL])
            tail_lcp = _range_minima(
                tuples[:, _COMMON], sources.take(pairs), sources.take(pairs + 1)
            )
            positions = induced[1:, _POSITION].take(pairs)
            width = level.bytes_at(positions + 1) - level.bytes_at(positions)
            induced[pairs + 1, _COMMON] = np.minimum(width + tail_lcp, level.limit)
        self._queue.push(induced)


def _reverse_lcp(common: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the next one in its block, which a reverse pass visits first."""
    return np.append(common[1:], _UNKNOWN)


def _induced_sort(level: _RecursionLevel, lms_queue: TupleQueue) -> _InductionPass:
    """Induce all suffixes in descending order, sorted to the extent that the LMS suffixes are."""
    l_type_queue = level.queue()
    for tuples, is_lms in _InductionPass(level, 1, lms_queue):
        tuples[:, _COMMON] = _reverse_lcp(
            np.where(is_lms, _UNKNOWN, tuples[:, _COMMON])
        )
        l_type_queue.push(tuples.compress(~is_lms, axis=0))
    return _InductionPass(level, -1, l_type_queue)


def _find_lms_positions(symbols: np.ndarray, block_size: int) -> Iterator[np.ndarray]:
    """Yield the LMS positions, where the symbols decrease and, after any repeats, increase."""
    changes = np.empty(0, np.int64)
    is_decrease = np.empty(0, bool)
    for start in range(1, len(symbols), block_size):
        window = symbols[start - 1 : start + block_size]
        offsets = np.flatnonzero(window[1:] != window[:-1])
        changes = np.concatenate([changes[-1:], start + offsets])
        is_decrease = np.concatenate(
            [is_decrease[-1:], (window[1:] < window[:-1])[offsets]]
        )
        yield changes[:-1][is_decrease[:-1] & ~is_decrease[1:]]


def _compare_adjacent_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_indices: np.ndarray
) -> np.ndarray:
    """Return whether each listed LMS substring, including its end symbol, equals the next listed."""
    starts = lms_positions.take(lms_indices)
    ends = lms_positions.take(lms_indices + 1)
    lengths = ends - starts
    ends_at_lms = ends < len(symbols)
    is_equal = (lengths[1:] == lengths[:-1]) & ends_at_lms[1:] & ends_at_lms[:-1]
    pairs, offset = np.flatnonzero(is_equal), 0
    while len(pairs):
        matches = symbols.take(starts[pairs] + offset) == symbols.take(
            starts[pairs + 1] + offset
        )
        is_equal[pairs[~matches]] = False
        pairs = pairs[matches & (lengths[pairs] > offset)]
        offset = offset + 1
    return is_equal


def _build_reduced_level(
    level: _RecursionLevel, lms_positions: np.ndarray
) -> _RecursionLevel:
    """Build the next level by replacing each LMS substring with an order-preserving integer name."""
    workspace = level.workspace
    symbols = level.symbols
    count = len(lms_positions) - 1
    # LMS positions are never adjacent, so position // 2 identifies each one uniquely.
    lms_index_lookup = workspace.zeros(len(symbols) // 2 + 1, level.dtype)
    unsorted_lms = level.queue()
    for start in range(0, count, workspace.block):
        positions = lms_positions[start : min(start + workspace.block, count)]
        lms_index_lookup[positions // 2] = np.arange(start, start + len(positions))
        unsorted_lms.push(_sort_by_symbol(level.tuples(positions)))

    names = workspace.zeros(count, level.dtype)
    pivots = []
    lms_indices = np.array([count - 1])
    last_name = count
    num_named = 0
    for tuples, is_l_type in _induced_sort(replace(level, limit=0), unsorted_lms):
        s_type = tuples.compress(~is_l_type & (tuples[:, _POSITION] > 0), axis=0)
        is_lms = symbols.take(s_type[:, _POSITION] - 1) > s_type[:, _SYMBOL]
        lms_indices = np.append(
            lms_indices[-1], lms_index_lookup.take(s_type[is_lms, _POSITION] // 2)
        )
        new_names = last_name - np.cumsum(
            ~_compare_adjacent_lms_substrings(symbols, lms_positions, lms_indices)
        )
        names[lms_indices[1:]] = new_names
        pivots.extend(new_names[-num_named % workspace.block :: workspace.block])
        last_name = new_names.min(initial=last_name)
        num_named = num_named + len(new_names)

    blocks = (
        lms_positions[i : i + workspace.block]
        for i in range(0, count + 1, workspace.block)
    )
    starts = workspace.joined(map(level.bytes_at, blocks), level.dtype)
    return replace(
        level,
        symbols=names,
        bounds=_bucket_bounds(np.array(pivots), count),
        starts=starts,
    )


def _iter_suffixes_descending(
    level: _RecursionLevel,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lms_blocks = _find_lms_positions(level.symbols, level.workspace.block)
    lms_positions = level.workspace.joined(
        chain(lms_blocks, [np.array([len(level.symbols)])]), level.dtype
    )
    sorted_lms = level.queue()
    if len(lms_positions) > 1:
        for lms_indices, lcp in _iter_suffixes_descending(
            _build_reduced_level(level, lms_positions)
        ):
            sorted_lms.push(
                _sort_by_symbol(
                    level.tuples(lms_positions.take(lms_indices), _reverse_lcp(lcp))
                )
            )
    for tuples, _ in _induced_sort(level, sorted_lms):
        yield tuples[:, _POSITION], tuples[:, _COMMON]


def sorted_suffixes(
    spool: Spool, max_lcp: int, workspace: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return the suffixes of the spooled bytes in descending order, as an iterator of blocks.

    Each block holds the suffix positions and each suffix's LCP with the previous one, in bytes and
    capped at ``max_lcp``.
    """
    spool.add(np.zeros(_COMPARISON_CHUNK_SIZE))
    text = spool.array()
    symbols = text[:-_COMPARISON_CHUNK_SIZE]
    block_size = workspace.block
    if not len(symbols):
        return iter(())
    block_starts = range(0, len(symbols), block_size)
    counts = sum(
        np.bincount(symbols[start : start + block_size], minlength=256)
        for start in block_starts
    )
    bounds = _bucket_bounds(
        np.searchsorted(np.cumsum(counts), block_starts, "right"), 256
    )
    return _iter_suffixes_descending(
        _RecursionLevel(workspace, text, max_lcp, symbols, bounds)
    )
