"""Size-aware set similarity join (Deng, Tao and Li 2018), run within a single task.

Sets are processed in size order, and each is matched against the preceding sets. A *heavy* set
scans the posting lists of all its elements and counts overlaps. A *light* set instead enumerates
element pairs from its prefix of rarest elements and verifies only the candidates that share a pair,
as every match must. The boundary between light and heavy minimizes the total estimated cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from chaintally.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    slice_by_weight,
)

# Costs relative to scanning one posting: starting a scan, enumerating a subset, retrieving a
# candidate that shares a subset, and looking up one element to verify a candidate.
_SCAN_COST = 4000
_SUBSET_COST = 30
_MEETING_COST = 6
_LOOKUP_COST = 8
_MAX_WORK_PER_BATCH = 1 << 23

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _InvertedIndex:
    """Posting lists. Posting ``i`` matches ``counts[i]`` earlier sets at offset ``starts[i]``."""

    sets: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def met_by(self, postings: slice) -> np.ndarray:
        return self.sets.take(
            concat_ranges(self.starts[postings], self.counts[postings])
        )


class SetSimilarityJoin:
    """Find the pairs of sets whose Jaccard similarity is at least ``threshold``.

    The sets are a ragged array, sorted by ascending ``sizes``, each with its rarest element first.
    Elements unique to one set may be omitted, as they only contribute to its size. If ``sides``
    assigns each set to join side 0 or 1, only pairs from opposite sides are considered.
    """

    def __init__(
        self,
        elements: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
        sides: np.ndarray | None = None,
    ) -> None:
        distinct, self._elements = np.unique_inverse(elements)
        self._alphabet = len(distinct)
        self._offsets = offsets
        self._lengths = np.diff(offsets)
        self._sizes = sizes
        self._threshold = threshold
        self._sides = sides
        self._owners = lengths_to_parent_indices(self._lengths)
        self._lists = self._inverted(self._elements, self._owners)

        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        self._subset_size = int(min_overlap.min(initial=2))
        self._prefixes = np.maximum(self._lengths - min_overlap + self._subset_size, 0)
        self._light_costs = self._costs_if_light()

    def boundary(self) -> int:
        """Return how many of the smallest sets to treat as light to minimize the estimated cost."""
        heavy_costs = _SCAN_COST + np.bincount(
            self._owners, self._lists.counts, len(self._sizes)
        )
        return int(np.argmin(np.append(0, np.cumsum(self._light_costs - heavy_costs))))

    def pairs(self, boundary: int) -> Pairs:
        """Return each matching pair once, as arrays of the later and the earlier set indices."""
        matches = [
            (np.empty(0, np.int64),) * 2,
            *self._light(boundary),
            *self._heavy(boundary),
        ]
        return tuple(map(np.concatenate, zip(*matches)))

    def _inverted(self, keys: np.ndarray, set_ids: np.ndarray) -> _InvertedIndex:
        side = 0 if self._sides is None else self._sides.take(set_ids)
        probe_side = 0 if self._sides is None else 1 - side
        n_sets = len(self._sizes)
        entries = np.sort((2 * keys + side) * n_sets + set_ids)
        probes = (2 * keys + probe_side) * n_sets
        starts = np.searchsorted(entries, probes)
        return _InvertedIndex(
            entries % n_sets,
            starts,
            np.searchsorted(entries, probes + set_ids) - starts,
        )

    def _leading(self, n_sets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first ``n_sets`` sets' prefix postings and how many subsets start at each."""
        starts = self._offsets[:n_sets]
        lengths = self._prefixes[:n_sets]
        postings = concat_ranges(starts, lengths)
        n_following = np.repeat(starts + lengths, lengths) - postings - 1
        return postings, n_following ** (self._subset_size - 1)

    def _costs_if_light(self) -> np.ndarray:
        """Estimate the cost of processing each set as light.

        A subset matches at most as many sets as its first (rarest) element does.
        """
        n_sets = len(self._sizes)
        postings, n_subsets = self._leading(n_sets)
        set_ids = self._owners[postings]
        n_matches = self._lists.counts[postings]
        subset_costs = np.bincount(
            set_ids, n_subsets * (_SUBSET_COST + _MEETING_COST * n_matches), n_sets
        )
        n_candidates = np.minimum(
            np.bincount(set_ids, n_matches, n_sets), np.arange(n_sets)
        )
        return (subset_costs + _LOOKUP_COST * n_candidates * self._lengths).astype(
            np.int64
        )

    def _linked(
        self, left_ids: np.ndarray, right_ids: np.ndarray, overlap: np.ndarray
    ) -> Pairs:
        union = self._sizes[left_ids] + self._sizes[right_ids] - overlap
        meets_threshold = (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )
        return left_ids[meets_threshold], right_ids[meets_threshold]

    def _heavy(self, boundary: int) -> Iterator[Pairs]:
        for left_id in range(boundary, len(self._sizes)):
            overlap = np.bincount(
                self._lists.met_by(slice(*self._offsets[left_id : left_id + 2]))
            )
            right_ids = np.flatnonzero(overlap)
            yield self._linked(
                np.full_like(right_ids, left_id), right_ids, overlap[right_ids]
            )

    def _light(self, boundary: int) -> Iterator[Pairs]:
        postings, n_subsets = self._leading(boundary)
        first_idx = np.repeat(postings, n_subsets)
        last_idx = concat_ranges(postings + self._subset_size - 1, n_subsets)
        _, keys = np.unique_inverse(
            self._elements[first_idx] * self._alphabet + self._elements[last_idx]
        )
        set_ids = self._owners[first_idx]
        index = self._inverted(keys, set_ids)
        members = self._owners * self._alphabet + self._elements
        for batch in slice_by_weight(self._light_costs[:boundary], _MAX_WORK_PER_BATCH):
            subsets = slice(*np.searchsorted(set_ids, [batch.start, batch.stop]))
            candidates = np.repeat(
                set_ids[subsets], index.counts[subsets]
            ) * boundary + index.met_by(subsets)
            left_ids, right_ids = np.divmod(np.unique(candidates), boundary)
            lengths = self._lengths[right_ids]
            probes = self._elements[concat_ranges(self._offsets[right_ids], lengths)]
            probes += np.repeat(left_ids * self._alphabet, lengths)
            is_shared = (
                members.take(np.searchsorted(members, probes), mode="clip") == probes
            )
            yield self._linked(
                left_ids,
                right_ids,
                np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)]),
            )
