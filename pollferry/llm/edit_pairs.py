"""Vectorised banded edit distance for text pairs, using diagonal transition (Ukkonen, Information and Control 1985).

For each edit count, only the furthest-reaching position on each diagonal is stored. The cost per pair is roughly
quadratic in its edit limit, and each step is vectorised across all pairs.

A path may extend past the end of a text. This does not affect the result: from there, reaching the final diagonal
takes as many edits as reaching the end of both texts would.
"""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pollferry.llm.batches import encode_texts
from pollferry.llm.edit_distance import within_edit_distance

_LETTER_BINS = 64
_CELLS_PER_BATCH = 2**16
_MAX_STRIDE = 512
# Below this many pairs, comparing them individually is faster.
_SMALL_BATCH_PAIRS = 4
# Below this many cells, fixed overhead dominates the cost of a step.
_SMALL_BATCH_CELLS = 2**12
_WORD_BYTES = 8
_ASCII = 128


class EditPairs:
    """Batched edit distance checks over a list of texts, with pairs specified by index."""

    def __init__(self, texts: list[str]) -> None:
        self._texts = texts
        padding = " " * (max(map(len, texts), default=0) + 2 * _MAX_STRIDE)
        codes, bounds = encode_texts([*texts, padding])
        codes = _compact_codes(codes)
        self._words = np.ndarray(
            len(codes) - _WORD_BYTES, "<u8", codes, strides=codes.strides
        ).copy()
        self._windows = sliding_window_view(codes, _MAX_STRIDE)
        self._starts = bounds[:-2] + 1
        self.sizes = np.diff(bounds[:-1]) - 1
        self._letters = _letter_histograms(codes, bounds[:-1])

    def within(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the pairs whose Levenshtein distance is at most their limit."""
        swapped = self.sizes[left] > self.sizes[right]
        pairs = np.array(
            [np.where(swapped, right, left), np.where(swapped, left, right), limits]
        )
        length_diff = np.abs(self.sizes[left] - self.sizes[right])
        is_match = np.zeros(len(limits), bool)
        for batch in _batch_by_cells(
            np.flatnonzero(length_diff <= limits), _LETTER_BINS
        ):
            # Prefilter on a lower bound: each unmatched character in the longer text costs one edit.
            histogram_diff = np.abs(
                self._letters[left[batch]] - self._letters[right[batch]]
            ).sum(1)
            is_match[batch] = histogram_diff + length_diff[batch] <= 2 * limits[batch]
        candidates = np.flatnonzero(is_match)
        candidates = candidates[
            np.lexsort((length_diff[candidates], limits[candidates]))
        ]
        for batch in _batch_by_limit(candidates, limits[candidates]):
            is_match[batch] = self._verified(*pairs[:, batch])
        return is_match

    def _verified(
        self, shorter: np.ndarray, longer: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        if len(limits) < _SMALL_BATCH_PAIRS:
            pairs = zip(shorter.tolist(), longer.tolist(), limits.tolist())
            return np.array(
                [
                    within_edit_distance(self._texts[left], self._texts[right], limit)
                    for left, right, limit in pairs
                ]
            )
        is_match = np.zeros(len(limits), bool)
        starts = self._starts[shorter]
        lengths = self.sizes[shorter]
        start_diff = self._starts[longer] - starts
        length_diff = self.sizes[longer] - lengths
        pairs = np.array(
            [np.arange(len(limits)), start_diff, starts + lengths, length_diff, limits]
        )
        # Row d holds each pair's furthest position in the shorter text on diagonal ``min_diag + d``.
        frontier, min_diag, edits = starts[None], 0, 0
        while True:
            pair_indices, start_diff, ends, length_diff, limits = pairs
            longer_pos = frontier + start_diff
            longer_pos += np.arange(min_diag, min_diag + len(frontier))[:, None]
            frontier = np.minimum(
                frontier + self._equal_codes(frontier, longer_pos, ends), ends
            )
            # The alignment ends on the diagonal given by the length difference.
            final_rows = np.minimum(length_diff - min_diag, len(frontier) - 1)
            aligned = (length_diff <= edits) & (
                frontier[final_rows, np.arange(len(ends))] == ends
            )
            active = ~aligned & (limits > edits)
            if not active.all():
                is_match[pair_indices[aligned]] = True
                if not active.any():
                    return is_match
                pairs, frontier = pairs.compress(active, 1), frontier.compress(
                    active, 1
                )
            edits += 1
            next_frontier = np.zeros((len(frontier) + 2, pairs.shape[1]), np.int64)
            advanced = frontier + 1
            next_frontier[:-2] = advanced
            np.maximum(next_frontier[1:-1], advanced, out=next_frontier[1:-1])
            np.maximum(next_frontier[2:], frontier, out=next_frontier[2:])
            next_min_diag = max(
                min_diag - 1, int((length_diff - limits)[active].min()) + edits
            )
            next_max_diag = int((length_diff + limits)[active].max()) - edits
            frontier = next_frontier[
                next_min_diag - min_diag + 1 : next_max_diag - min_diag + 2
            ]
            min_diag = next_min_diag

    def _equal_codes(
        self, left_pos: np.ndarray, right_pos: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix lengths starting at ``left_pos`` and ``right_pos``. Counts may run past ``ends``."""
        diff_bits = self._words.take(left_pos)
        diff_bits ^= self._words.take(right_pos)
        # Counting trailing zeros in the XOR of two words resolves nearly every cell.
        trailing_zeros = np.bitwise_count(diff_bits - 1 & ~diff_bits)
        cells = np.flatnonzero(trailing_zeros == 64)
        counts = (trailing_zeros // (8 * self._windows.itemsize)).astype(np.int64)
        left_pos = left_pos.take(cells)
        right_pos = right_pos.take(cells)
        ends = ends.take(cells % len(ends))
        offset = _WORD_BYTES // self._windows.itemsize
        stride = 16
        while len(cells):
            stride = min(
                8 * stride, _MAX_STRIDE, 8 + 8 * _CELLS_PER_BATCH // len(cells)
            )
            mismatches = (
                self._windows[left_pos + offset, :stride]
                != self._windows[right_pos + offset, :stride]
            )
            match_lengths = mismatches.argmax(1)
            all_equal = (match_lengths == 0) & ~mismatches[:, 0]
            match_lengths[all_equal] = stride
            counts.put(cells, match_lengths + offset)
            offset += stride
            active = np.flatnonzero(all_equal & (left_pos + offset < ends))
            cells = cells[active]
            left_pos = left_pos[active]
            right_pos = right_pos[active]
            ends = ends[active]
        return counts


def _compact_codes(codes: np.ndarray) -> np.ndarray:
    """Remap non-ASCII code points to consecutive integers, so that as many codes as possible fit in a machine word."""
    non_ascii_indices = np.flatnonzero(codes >= _ASCII)
    non_ascii_codes = codes.take(non_ascii_indices)
    used = np.zeros(non_ascii_codes.max(initial=0) + 1, bool)
    used[non_ascii_codes] = True
    code_map = np.cumsum(used) + (_ASCII - 1)
    compacted = codes.astype(np.min_scalar_type(code_map[-1]))
    compacted[non_ascii_indices] = code_map.take(non_ascii_codes)
    return compacted


def _batch_by_limit(pairs: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
    """Split ``pairs`` into batches of bounded size, bucketing their ascending ``limits`` by power of two.

    If the next lower bucket is small, it is merged into the current one.
    """
    batches = []
    exponents = np.frexp(limits)[1]
    end = len(pairs)
    while end:
        exponent = int(exponents[end - 1])
        lower_start, start = np.searchsorted(
            exponents, [exponent - 1, exponent]
        ).tolist()
        if (
            end - start >= _SMALL_BATCH_PAIRS
            and (start - lower_start) * 2**exponent <= _SMALL_BATCH_CELLS
        ):
            start = lower_start
        batches += _batch_by_cells(pairs[start:end], 2**exponent)
        end = start
    return batches


def _batch_by_cells(pairs: np.ndarray, cells_per_pair: int) -> list[np.ndarray]:
    """Split ``pairs`` into batches with a bounded total cell count."""
    batch_size = max(_CELLS_PER_BATCH // cells_per_pair, 1)
    return [
        pairs[start : start + batch_size] for start in range(0, len(pairs), batch_size)
    ]


def _letter_histograms(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a binned character histogram for each of the concatenated texts."""
    counts = np.zeros((len(bounds) - 1, _LETTER_BINS), np.int32)
    batch_starts = np.flatnonzero(np.diff(bounds[:-1] // _CELLS_PER_BATCH, prepend=-1))
    for start, end in pairwise([*batch_starts, len(counts)]):
        bin_indices = np.repeat(
            np.arange(end - start) * _LETTER_BINS, np.diff(bounds[start : end + 1])
        )
        bin_indices += codes[bounds[start] : bounds[end]] & _LETTER_BINS - 1
        counts[start:end] = np.bincount(
            bin_indices, minlength=(end - start) * _LETTER_BINS
        ).reshape(-1, _LETTER_BINS)
    return counts
