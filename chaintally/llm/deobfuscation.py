"""Restore words obfuscated by leetspeak, spacing or repetition.

The text is modelled as the output of a noisy channel. Each character has a few candidate decodings,
each with a cost: keep it, substitute a letter it resembles, or delete it. The Viterbi algorithm
finds the path through that lattice that minimizes the channel cost plus the cost under a character
4-gram model. The model is trained on the non-suspicious words of the whole corpus.

Costs are negative natural logarithms of probabilities.
"""

import string
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    to_ragged_array,
    concat_ranges,
    rebatch_by_size,
    find_run_offsets,
)

BATCH_BYTES = 2 << 20

# Letters that a digit or punctuation mark can represent, and separators used to space out letters.
_HOMOGLYPHS = {
    **{"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"},
    **{"!": "i", "$": "s", "+": "t", "@": "a", "|": "il"},
}
_SPACERS = " *-._"
_LOOKALIKE_COST = 2.5
_SPACER_COST = 0.2
_REPEAT_COST = 1.0
# Doubled letters and gaps are common in plain text, so deleting one requires more evidence. Gaps
# that contain a space require the most.
_DOUBLE_COST = 6.5
_SPLIT_COST = 4.0
_BLANK_COST = 8.0
# Deletion types. Only the first spacer of a run is decoded; the rest are kept or deleted with it.
_KEPT, _SPACER, _REPEAT, _DOUBLE, _SPLIT, _BLANK, _TRAILING = range(7)
_DROP_COSTS = np.array(
    [np.inf, _SPACER_COST, _REPEAT_COST, _DOUBLE_COST, _SPLIT_COST, _BLANK_COST]
)
# A homoglyph is rarely literal inside a word, nor is punctuation other than "!" at a word boundary.
_INNER_SIGN_COST, _OUTER_SIGN_COST = 6.0, 3.0
# Longer spans are decoded in overlapping chunks, which bounds the number of steps per batch.
_LONGEST_LATTICE, _OVERLAP = 96, 32

# The model's symbols: word boundary, a to z ignoring accents, any digit, and any other letter.
_EDGE = 0
_DIGIT = 27
_OTHER_LETTER = 28
_SYMBOLS = 29
_NUM_CONTEXTS = _SYMBOLS**3
# Code points at or above this value are treated as letters, since most of them are.
_SYMBOL_TABLE_SIZE = 0x3100
_NOTHING = -1


def _encode_symbol(character: str) -> int:
    if character.isalpha():
        base = unicodedata.normalize("NFD", character.lower())[0]
        return string.ascii_lowercase.find(base) + 1 or _OTHER_LETTER
    return _DIGIT if character.isdigit() else _EDGE


_SYMBOL_TABLE = np.array(
    [*map(_encode_symbol, map(chr, range(_SYMBOL_TABLE_SIZE))), _OTHER_LETTER], np.uint8
)
_IS_SPACER = np.array([chr(code) in _SPACERS for code in range(129)])
_HOMOGLYPH_TABLE = np.array(
    [
        list(_HOMOGLYPHS.get(chr(code), "").ljust(2, "\0").encode())
        for code in range(129)
    ],
    np.uint8,
).T
# Maps each cell of the flattened cost table to the row offset of the next context.
_TRANSITION_TABLE = np.arange(_SYMBOLS**4, dtype=np.int32) % _NUM_CONTEXTS * _SYMBOLS
_TRANSITION_TABLE[_EDGE::_SYMBOLS] = 0


class _CharacterBatch:
    """A batch of texts stored as one array of code points, with their candidate decodings.

    A word is suspicious if it has a homoglyph next to a letter, one letter three times in a row or
    every letter doubled, or if it is three or more single characters separated by spacers. Edits
    that undo these patterns have a low cost. Any other doubled Latin letter, and any other run of
    spacers between Latin letters (a *gap*), can be deleted at a higher cost.
    """

    def __init__(self, texts: pa.Array) -> None:
        decoded = [
            data.decode(errors="replace")
            for data in texts.cast(pa.binary()).to_pylist()
        ]
        # Newlines separate the texts and provide padding for neighbour lookups.
        joined = "\n\n\n".join(["", *decoded, ""])
        self.lengths = np.fromiter(map(len, decoded), np.int64)
        self.starts = lengths_to_offsets(self.lengths + 3)[:-1] + 3
        self.codes = codes = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        self.symbols = _SYMBOL_TABLE.take(codes, mode="clip")

        is_letter = (self.symbols != _EDGE) & (self.symbols != _DIGIT)
        # Other letters share one model symbol, so the model can't detect obfuscation in them.
        is_latin = is_letter & (self.symbols != _OTHER_LETTER)
        is_lookalike = _HOMOGLYPH_TABLE[0].take(codes, mode="clip") > 0
        in_word = (self.symbols != _EDGE) | is_lookalike
        is_single = in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
        is_repeat = (self.symbols != _EDGE) & (codes == np.roll(codes, 1))
        starts, ends = (
            find_run_offsets(_IS_SPACER.take(codes, mode="clip"))[1:-1].reshape(-1, 2).T
        )
        widths = ends - starts
        joins_singles = is_single[starts - 1] & is_single[ends]
        is_chained = (
            joins_singles & np.roll(joins_singles, 1) & (starts == np.roll(ends, 1) + 1)
        )
        # A spacer run wider than its neighbours more likely separates two spaced-out words.
        is_spacing = is_chained & (widths <= np.roll(widths, 1))
        is_spacing |= np.roll(is_chained, -1) & (widths <= np.roll(widths, -1))
        spacers = concat_ranges(starts[is_spacing], widths[is_spacing])

        self.is_inner = np.roll(in_word, 1) & np.roll(is_letter, -1)
        is_suspicious = is_lookalike & (np.roll(is_letter, 1) | np.roll(is_letter, -1))
        is_suspicious |= is_letter & is_repeat & np.roll(is_repeat, 1)
        is_suspicious[spacers] = in_word[spacers] = True
        bounds = find_run_offsets(in_word)
        doubles = np.flatnonzero(is_latin & is_repeat)
        words, n_doubles = np.unique_counts(np.searchsorted(bounds, doubles, "right"))
        is_fully_doubled = (n_doubles > 1) & (
            2 * n_doubles == bounds[words] - bounds[words - 1]
        )
        is_suspicious[bounds[words[is_fully_doubled] - 1]] = True
        self.suspects = suspects = concat_ranges(
            *_find_enclosing_runs(np.flatnonzero(is_suspicious), bounds)
        )

        self.in_word = in_word
        self.is_lookalike = np.zeros(len(codes), bool)
        self.is_lookalike[suspects] = is_lookalike[suspects]
        self.drops = np.full(len(codes), _KEPT, np.uint8)
        self.drops[doubles] = _DOUBLE
        self.drops[suspects[is_repeat[suspects]]] = _REPEAT
        self.drops[spacers] = _TRAILING
        self.drops[starts[is_spacing]] = _SPACER
        is_joinable = is_latin | self.is_lookalike
        is_gap = is_joinable[starts - 1] & is_joinable[ends] & ~is_spacing
        self.gaps = starts[is_gap], widths[is_gap]

    def plain_grams(self) -> np.ndarray:
        """Count the symbol 4-grams outside suspicious words."""
        symbols = self.symbols.astype(np.int32)
        symbols[self.suspects] = _EDGE
        bigrams = symbols[:-1] * _SYMBOLS + symbols[1:]
        return np.bincount(
            bigrams[:-2] * _SYMBOLS**2 + bigrams[2:], minlength=_SYMBOLS**4
        )

    def settle_gaps(self, costs: np.ndarray) -> None:
        """Prune the gaps that no minimum-cost path deletes, so the decoder can skip most gaps.

        The saving from deleting a gap depends on three symbols on each side. If those symbols are
        unambiguous, it is computed for every way of keeping or deleting the gaps among them.
        """
        starts, widths = self.gaps
        is_non_gap = np.ones(len(self.codes), bool)
        is_non_gap[concat_ranges(starts, widths)] = False
        symbols = self.symbols[is_non_gap]
        is_ambiguous = self._has_choice()[is_non_gap]
        positions = starts - lengths_to_offsets(widths)[:-1]
        follows_gap = np.zeros(len(symbols), bool)
        follows_gap[positions] = True
        window = [symbols.take(positions + shift) for shift in range(-3, 3)]
        undecided = np.any(
            [is_ambiguous.take(positions + shift) for shift in range(-3, 3)], axis=0
        )
        can_end = {
            shift: follows_gap.take(positions + shift) for shift in (-2, -1, 1, 2)
        }
        drop_costs = _DROP_COSTS[self._gap_kinds()]
        for left, right in product((3, 2, 1), repeat=2):
            idx = np.flatnonzero(
                ~undecided & can_end.get(-left, True) & can_end.get(right, True)
            )
            context = [column.take(idx) for column in window[3 - left : 3 + right]]
            undecided[idx] = _compute_merge_savings(
                costs, context[:left], context[left:]
            ) > drop_costs.take(idx)
        self.gaps = starts[undecided], widths[undecided]

    def lattices(self) -> pa.Array:
        """Encode each ambiguous span, bit-packing code point, deletion type and two flags."""
        positions, offsets, _ = self._parts
        flags = (
            self.drops[positions] << 2
            | self.is_inner[positions] * np.uint8(2)
            | self.is_lookalike[positions]
        )
        return to_binary_column(self.codes[positions] << 5 | flags, offsets)

    def rewritten(self, decoded: np.ndarray) -> pa.Array:
        """Return the texts with each lattice character replaced by its decoded value."""
        positions, _, core_indices = self._parts
        positions = positions[core_indices]
        decoded = decoded[core_indices]
        codes = self.codes.copy()
        codes[positions] = decoded
        trailing = np.flatnonzero(self.drops == _TRAILING)
        codes[
            trailing[decoded[np.searchsorted(positions, trailing) - 1] == _NOTHING]
        ] = _NOTHING
        joined = codes[codes != _NOTHING].tobytes().decode("utf-32-le")
        spans = np.column_stack([self.starts, self.starts + self.lengths])
        spans -= np.searchsorted(np.flatnonzero(codes == _NOTHING), spans)
        return pa.array(
            [joined[start:end] for start, end in spans.tolist()], pa.string()
        )

    def _has_choice(self) -> np.ndarray:
        return self.is_lookalike | (self.drops != _KEPT)

    def _gap_kinds(self) -> np.ndarray:
        starts, widths = self.gaps
        cumulative_spaces = lengths_to_offsets(
            self.codes[concat_ranges(starts, widths)] == ord(" ")
        )
        return np.where(
            np.diff(cumulative_spaces[lengths_to_offsets(widths)]) > 0, _BLANK, _SPLIT
        )

    @cached_property
    def _parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lattice character positions as a ragged array, and indices of its non-overlap entries."""
        spacers = concat_ranges(*self.gaps)
        self.in_word[spacers], self.drops[spacers] = True, _TRAILING
        self.drops[self.gaps[0]] = self._gap_kinds()
        span_starts, sizes = _find_enclosing_runs(
            np.flatnonzero(self._has_choice()), find_run_offsets(self.in_word)
        )
        positions = concat_ranges(span_starts, sizes)
        is_decoded = self.drops[positions] != _TRAILING
        bounds = lengths_to_offsets(is_decoded)[lengths_to_offsets(sizes)]
        n_chunks = -(-np.diff(bounds) // _LONGEST_LATTICE)
        lower = np.repeat(bounds[:-1], n_chunks)
        upper = np.repeat(bounds[1:], n_chunks)
        starts = lower + _LONGEST_LATTICE * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        ends = np.minimum(starts + _LONGEST_LATTICE, upper)
        lower = np.maximum(starts - _OVERLAP, lower)
        upper = np.minimum(ends + _OVERLAP, upper)
        offsets = lengths_to_offsets(upper - lower)
        core_indices = concat_ranges(offsets[:-1] + starts - lower, ends - starts)
        return (
            positions[is_decoded][concat_ranges(lower, upper - lower)],
            offsets,
            core_indices,
        )


def _find_enclosing_runs(
    positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs that contain any of the sorted ``positions``."""
    runs = np.searchsorted(offsets, positions, "right")
    runs = runs[find_run_offsets(runs)[:-1]]
    return offsets[runs - 1], offsets[runs] - offsets[runs - 1]


def _compute_merge_savings(
    costs: np.ndarray, before: list[np.ndarray], after: list[np.ndarray]
) -> np.ndarray:
    """Return the cost saved by removing the word boundary between ``before`` and ``after``.

    A side with fewer than three symbols is assumed to reach its word's other boundary.
    """
    merged = np.zeros(len(before[0]), np.int64)
    for symbols in before:
        merged = _TRANSITION_TABLE.take(merged + symbols)
    savings = costs.take(merged + _EDGE).astype(np.float64)
    split = np.zeros_like(merged)
    for symbols in [*after, _EDGE][:3]:
        merged, split = merged + symbols, split + symbols
        savings += costs.take(split) - costs.take(merged)
        merged = _TRANSITION_TABLE.take(merged)
        split = _TRANSITION_TABLE.take(split)
    return savings


def _build_channel_candidates(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character and their costs, infinite where not applicable."""
    codes = cells >> 5
    drops = cells >> 2 & 7
    is_inner = cells & 2 > 0
    is_lookalike = cells & 1 > 0
    letters = _HOMOGLYPH_TABLE.take(codes, axis=1, mode="clip") * is_lookalike
    is_rare_punct = (_SYMBOL_TABLE.take(codes, mode="clip") == _EDGE) & (
        codes != ord("!")
    )
    costs = [
        np.where(is_inner, _INNER_SIGN_COST, _OUTER_SIGN_COST * is_rare_punct)
        * (letters[0] > 0),
        *np.where(letters > 0, _LOOKALIKE_COST, np.inf),
        _DROP_COSTS[drops],
    ]
    return np.column_stack(
        [codes, *letters, np.full_like(codes, _NOTHING)]
    ), np.column_stack(costs)


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram language model.

    ``costs[context, symbol]`` is the cost of a symbol given the previous three in the same word.
    """

    costs: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "CharacterModel":
        """Fit on the entire ``text`` column. The cost table is 2.8 MB regardless of corpus size."""

        def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_SYMBOLS**4, np.int64)
            for batch in rebatch_by_size(batches, BATCH_BYTES):
                counts += _CharacterBatch(batch["text"]).plain_grams()
            (ngrams,) = (counts := _mask_cross_word_context(counts)).nonzero()
            yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})

        texts = documents.select("text").where("text IS NOT NULL")
        partial_counts = texts.mapInArrow(count_ngrams, "gram long, count long")
        ngrams, totals = (
            partial_counts.groupBy("gram").agg(F.sum("count")).toArrow().columns
        )
        return cls(
            _compute_smoothed_costs(
                np.bincount(ngrams.to_numpy(), totals.to_numpy(), _SYMBOLS**4)
            )
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text."""
        batch = _CharacterBatch(texts)
        batch.settle_gaps(self.costs)
        lattices = batch.lattices().dictionary_encode()
        cells, offsets = to_ragged_array(lattices.dictionary, np.int32)
        indices = lattices.indices.to_numpy()
        decoded = self._viterbi(*_build_channel_candidates(cells), offsets)
        return batch.rewritten(
            decoded[concat_ranges(offsets[indices], np.diff(offsets)[indices])]
        )

    def _viterbi(
        self, candidates: np.ndarray, channel_costs: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the best candidate for every character, decoding all lattices at once.

        A path's state is its last three symbols, and only the lowest-cost path per state is kept.
        A word boundary follows each lattice's last character, so all its paths end in one state.
        """
        is_last = np.zeros(len(candidates), bool)
        is_last[offsets[1:] - 1] = True
        pos = offsets[:-1]
        states = np.zeros_like(pos)
        costs = np.zeros(len(pos))
        backpointers = []
        while len(pos):
            parents, choices = np.isfinite(channel_costs[pos]).nonzero()
            pos, states = pos[parents], states[parents]
            codes = candidates[pos, choices]
            costs = costs[parents] + channel_costs[pos, choices]
            self._advance(
                states, costs, codes != _NOTHING, _SYMBOL_TABLE.take(codes, mode="clip")
            )
            self._advance(states, costs, is_last[pos], np.full(len(pos), _EDGE))

            state_keys = pos * _NUM_CONTEXTS + states
            order = np.lexsort((costs, state_keys))
            best = order[find_run_offsets(state_keys[order])[:-1]]
            backpointers.append((pos[best], codes[best], parents[best]))
            best = best[~is_last[pos[best]]]
            pos = pos[best] + 1
            states = states[best]
            costs = costs[best]

        decoded = np.empty(len(candidates), np.int32)
        best_parents = np.empty(0, np.int64)
        for pos, codes, parents in reversed(backpointers):
            finished = np.flatnonzero(is_last[pos])
            active = np.flatnonzero(~is_last[pos])
            best_paths = np.append(finished, active[best_parents])
            decoded[pos[best_paths]], best_parents = (
                codes[best_paths],
                parents[best_paths],
            )
        return decoded

    def _advance(
        self,
        states: np.ndarray,
        costs: np.ndarray,
        mask: np.ndarray,
        symbols: np.ndarray,
    ) -> None:
        prev_states, symbols = states[mask], symbols[mask]
        costs[mask] += self.costs[prev_states, symbols]
        states[mask] = (
            (prev_states * _SYMBOLS + symbols) % _NUM_CONTEXTS * (symbols != _EDGE)
        )


def _mask_cross_word_context(counts: np.ndarray) -> np.ndarray:
    """Re-aggregate 4-gram counts, replacing context before a word boundary with ``_EDGE``."""
    (ngrams,) = counts.nonzero()
    first, second, third, last = np.unravel_index(ngrams, (_SYMBOLS,) * 4)
    second = second * (third != _EDGE)
    masked = np.ravel_multi_index(
        (first * (second != _EDGE), second, third, last), (_SYMBOLS,) * 4
    )
    return np.bincount(masked, counts[ngrams] * (masked > 0), len(counts)).astype(
        np.int64
    )


def _compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Compute costs by Witten-Bell interpolation over contexts of zero to three symbols."""
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, 5):
        observed = counts.reshape(-1, *(_SYMBOLS,) * order).sum(axis=0)
        n_distinct = np.maximum(np.count_nonzero(observed, axis=-1, keepdims=True), 1)
        probs = (observed + n_distinct * probs) / (
            observed.sum(axis=-1, keepdims=True) + n_distinct
        )
    costs = -np.log(probs, dtype=np.float64).reshape(_NUM_CONTEXTS, _SYMBOLS)
    # Consecutive word boundary symbols add no cost.
    costs[0, _EDGE] = 0
    return costs.astype(np.float32)
