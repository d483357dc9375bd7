"""Blocking keys for near-duplicate lines, with an edit distance threshold that grows with line length.

Lines are grouped into narrow length classes. All lines in a class are split at the same offsets into k + 1 segments,
where k is the edit threshold of the longest line in the class. Adjacent segments of a long line form a run and share
buckets, so that the number of probes grows only linearly with line length.

In a large corpus, unrelated lines share single segments by chance, so a key also covers a lookahead. Given two
near-duplicate lines, take the last segment whose suffix has at most k edits, minus one for each preceding segment.
That segment is unchanged, and the next has at most one edit, so one of its halves is unchanged (Kärkkäinen and Na,
ALENEX 2007). If there is no next segment, the rest of the line is unchanged. A key's high bits (its stem) encode the
segment, and its remaining bits encode that lookahead.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pollferry.llm.hashing import distinct_row_indices, mix64
from pollferry.llm.key_filter import KeyFilter
from pollferry.llm.postings import STEM_MASK, STEM_SHIFT

# The width of a length class is its minimum length divided by this value.
_CLASS_PART = 16
_RUN_GROWTH = 4
_HASH_BASE = 0x9E3779B97F4A7C15
_WORD_BYTES = 8
_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(_WORD_BYTES + 1)], np.uint64
)
_MAX_CACHED_WIDTHS = 4
# Substrings up to this width are gathered one 64-bit word at a time at each position.
_GATHER_BYTES = 4 * _WORD_BYTES
# Each probe needs several values; a batch of this size keeps them in the CPU cache.
_PROBES_PER_BATCH = 2**14

# Parallel arrays of line indices and keys.
Keys = tuple[np.ndarray, np.ndarray]


def concat_keys(batches: list[Keys]) -> Keys:
    """Concatenate batches of line indices and keys."""
    if len(batches) < 2:
        return batches[0] if batches else tuple(np.empty((2, 0), np.int64))
    return tuple(map(np.concatenate, zip(*batches)))


class IndexPartition(NamedTuple):
    """An index partition: a range of length classes, or one of ``slices`` hash partitions of a single class."""

    first_class: int = 0
    last_class: int = 2**31
    n_keys: int = 0
    number: int = 0
    slices: int = 1
    class_keys: tuple[
        tuple[int, int], ...
    ] = ()  # (class id, key count) for each non-empty class

    def range_of(self, class_id: int) -> tuple[int, int]:
        """Return the start of a class's key range and its fraction of the key space, scaled by ``2**STEM_SHIFT``.

        Ranges are proportional to key counts, so lines of similar length read only a small region of a filter.
        """
        counts = dict(self.class_keys or [(class_id, 1)])
        n_preceding = sum(
            count for other_id, count in counts.items() if other_id < class_id
        )
        total = sum(counts.values())
        return (n_preceding << 64) // total, -(
            -(counts.get(class_id, 0) << STEM_SHIFT) // total
        )

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of which keys or stems from these classes belong to this slice."""
        return (keys >> STEM_SHIFT) % self.slices == self.number


_FULL_INDEX = IndexPartition()


@dataclass(frozen=True)
class NearDuplicateCriteria:
    """Edit distance thresholds for near-duplicate lines of at least ``min_chars`` characters.

    Two lines match within ``edit_rate`` times the shorter length or ``max_edits`` edits, whichever is larger.
    """

    max_edits: int
    edit_rate: float
    min_chars: int

    def allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance between a line of each length and a near duplicate at least as long."""
        return np.maximum(
            self.max_edits, (lengths * self.edit_rate + 1e-9).astype(np.int64)
        )

    @property
    def smallest_sizes(self) -> list[int]:
        """The minimum line length of each class."""
        return self._classes[0].tolist()

    def sizes_of(self, partition: IndexPartition) -> tuple[int, int, int]:
        """Return the minimum and maximum line length indexed by ``partition``, and the maximum that probes it."""
        min_lengths, max_lengths, edits, _, _ = self._classes.tolist()
        return (
            min_lengths[partition.first_class],
            max_lengths[partition.last_class],
            max_lengths[partition.last_class] + edits[partition.last_class],
        )

    def parts(self, line_counts: dict[int, int], max_keys: int) -> list[IndexPartition]:
        """Split the index into partitions of at most roughly ``max_keys`` keys, given the line count per class."""
        partitions: list[IndexPartition] = []
        for class_id, n_lines in sorted(line_counts.items()):
            n_keys = n_lines * (2 * int(self._classes[2, class_id]) + 1)
            if (
                partitions
                and partitions[-1].slices == 1
                and partitions[-1].n_keys + n_keys <= max_keys
            ):
                class_keys = (*partitions[-1].class_keys, (class_id, n_keys))
                partitions[-1] = partitions[-1]._replace(
                    last_class=class_id,
                    n_keys=partitions[-1].n_keys + n_keys,
                    class_keys=class_keys,
                )
            else:
                n_slices = -(-n_keys // max_keys)
                partitions += [
                    IndexPartition(
                        class_id,
                        class_id,
                        n_keys // n_slices,
                        slice_id,
                        n_slices,
                        ((class_id, n_keys),),
                    )
                    for slice_id in range(n_slices)
                ]
        return partitions

    def segment_keys(
        self, lines: list[str], partition: IndexPartition = _FULL_INDEX
    ) -> Keys:
        """Return the line index and bucket key of each segment in ``partition``, once per lookahead."""
        text = _Substrings(lines)
        return self._by_class(
            text,
            partition,
            self._classes[1],
            lambda layout, line_ids: layout.segment_keys(text, line_ids),
        )

    def probe_keys(
        self,
        lines: list[str],
        partition: IndexPartition = _FULL_INDEX,
        key_filter: KeyFilter | None = None,
    ) -> Keys:
        """Return line indices and additional bucket keys to probe for near duplicates of equal or shorter length.

        The unchanged segment has no more edits than segments before it, and likewise after it. This bounds its shift
        relative to both the start and the end of the line. Stems and keys rejected by ``key_filter`` are skipped.
        """
        text = _Substrings(lines)
        max_lengths = self._classes[1] + self._classes[2]
        return self._by_class(
            text,
            partition,
            max_lengths,
            lambda layout, line_ids: layout.probe_keys(text, line_ids, key_filter),
        )

    def _by_class(
        self,
        text: "_Substrings",
        partition: IndexPartition,
        max_lengths: np.ndarray,
        build_keys: Callable[["_Cut", np.ndarray], Keys],
    ) -> Keys:
        """Call ``build_keys`` per class of ``partition``, on lines between its minimum length and ``max_lengths``."""
        batches = []
        start_class = np.searchsorted(max_lengths, text.sizes)
        end_class = np.searchsorted(self._classes[0], text.sizes, "right")
        for class_id in range(
            start_class.min(initial=len(max_lengths)), end_class.max(initial=0)
        ):
            line_ids = np.flatnonzero(
                (start_class <= class_id) & (class_id < end_class)
            )
            if (
                len(line_ids)
                and partition.first_class <= class_id <= partition.last_class
            ):
                layout = _Cut(
                    partition,
                    class_id,
                    *self._classes[:, class_id].tolist(),
                    *partition.range_of(class_id)
                )
                if layout.share:
                    batches.append(build_keys(layout, line_ids))
        return concat_keys(batches)

    @cached_property
    def _classes(self) -> np.ndarray:
        """Per-class parameters in five rows: minimum length, maximum length, edit threshold, segment width, run length."""
        bin_edges = [self.min_chars]
        while bin_edges[-1] < 2**31:
            bin_edges.append(bin_edges[-1] + max(bin_edges[-1] // _CLASS_PART, 1))
        min_lengths = np.array(bin_edges[:-1])
        max_lengths = np.array(bin_edges[1:]) - 1
        edits = self.allowed_edits(max_lengths)
        widths = min_lengths // (edits + 1)
        return np.array(
            [min_lengths, max_lengths, edits, widths, 1 + edits // widths * _RUN_GROWTH]
        )


class _Cut(NamedTuple):
    """The segment layout and key range of one length class."""

    part: IndexPartition
    number: int
    low: int
    high: int
    edits: int
    width: int
    run: int
    first_key: int
    share: int

    def segment_keys(self, text: "_Substrings", line_ids: np.ndarray) -> Keys:
        starts, salts = self._segments(text, line_ids)
        segment_hashes, first_halves, second_halves = text.with_halves(
            starts, self.width
        )
        segment_hashes += salts
        stems = self._in_range(segment_hashes) & STEM_MASK
        keys = np.empty((len(line_ids), 2 * self.edits + 1), np.int64)
        keys[:, :-1:2] = _keys(stems[:, :-1], first_halves[:, 1:].copy(), 0)
        keys[:, 1::2] = _keys(stems[:, :-1], second_halves[:, 1:].copy(), 1)
        keys[:, -1] = _keys(
            stems[:, -1], text.tails(starts[:, -1] + self.width, line_ids), 0
        )
        line_ids = line_ids.repeat(keys.shape[1])
        keys = keys.ravel()
        in_partition = self.part.holds(keys) if self.part.slices > 1 else slice(None)
        return line_ids[in_partition], keys[in_partition]

    def probe_keys(
        self, text: "_Substrings", line_ids: np.ndarray, key_filter: KeyFilter | None
    ) -> Keys:
        starts, salts, stems = self._met_stems(
            text, *self._spans(text, line_ids), key_filter
        )
        width = self.width
        next_midpoint = self.width + self.width // 2
        batches = []

        def add_probes(positions: np.ndarray, keys: np.ndarray) -> None:
            hits = key_filter.passing_keys(keys) if key_filter else slice(None)
            batches.append((text.lines_at(positions[hits]), keys[hits]))

        segment_starts, segment_salts = self._segments(
            text, line_ids[text.sizes[line_ids] <= self.high]
        )
        segment_numbers = np.zeros(text.ends[-1], np.min_scalar_type(self.edits))
        segment_numbers[segment_starts[:, :-1]] = np.arange(1, self.edits + 1)
        is_indexed = (
            np.append(np.uint64(0), segment_salts).take(segment_numbers.take(starts))
            == salts
        )

        tail_probes = np.flatnonzero(salts == segment_salts[-1])
        tail_line_ids = text.lines_at(starts[tail_probes])
        unindexed = (
            starts[tail_probes] != text.starts[tail_line_ids] + self.edits * width
        ) | (text.sizes[tail_line_ids] > self.high)
        tail_probes = tail_probes[unindexed]
        tail_line_ids = tail_line_ids[unindexed]
        add_probes(
            starts[tail_probes],
            _keys(
                stems[tail_probes],
                text.tails(starts[tail_probes] + width, tail_line_ids),
                0,
            ),
        )

        unindexed = np.flatnonzero(~is_indexed)
        indexed = np.flatnonzero(is_indexed)
        if len(unindexed) > len(line_ids) * self.edits and width <= _GATHER_BYTES:
            # Deduplicate probes: a repetitive line matches its own stems throughout, usually with the same lookahead.
            positions = starts.take(unindexed)
            lookahead_words = text.words(positions, width - 1, 2 * width + 1)
            unindexed = unindexed[
                distinct_row_indices(
                    text.lines_at(positions), stems.take(unindexed), *lookahead_words
                )
            ]
        # A lookahead that overruns its line can only add a candidate, so a bounds check is not worth the cost.
        positions, probe_stems = starts.take(unindexed), stems.take(unindexed)
        add_probes(
            positions,
            _keys(probe_stems, text.stretches(positions, width, next_midpoint), 0),
        )
        add_probes(
            positions,
            _keys(probe_stems, text.stretches(positions, next_midpoint, 2 * width), 1),
        )

        # A line's own segments are already indexed, so they probe only shifted lookaheads, and only for shared stems.
        shifted = np.append(
            unindexed,
            (
                indexed[key_filter.shared_stems(stems.take(indexed))]
                if key_filter
                else indexed
            ),
        )
        positions, probe_stems = starts.take(shifted), stems.take(shifted)
        for shift in (-1, 1):
            add_probes(
                positions,
                _keys(
                    probe_stems,
                    text.stretches(positions, next_midpoint + shift, 2 * width + shift),
                    1,
                ),
            )
        return concat_keys(batches)

    def _segments(
        self, text: "_Substrings", line_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each segment in each line, and the salt of each segment's run."""
        segment_ids = np.arange(self.edits + 1)
        return text.starts[line_ids, None] + segment_ids * self.width, self._marks(
            segment_ids // self.run
        )

    def _spans(
        self, text: "_Substrings", line_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first candidate segment start and the number of candidate starts for each line and run."""
        lengths, length_indices = np.unique(text.sizes[line_ids], return_inverse=True)
        max_edits = self.edits
        width = self.width
        length = lengths[:, None]
        first_segment = np.arange(0, max_edits + 1, self.run)
        last_segment = np.minimum(first_segment + self.run - 1, max_edits)
        min_length_diff = np.maximum(length - self.high, 0)
        max_length_diff = np.minimum(length - self.low, max_edits)
        min_start = first_segment * width + np.maximum(
            -first_segment, min_length_diff - (max_edits - first_segment)
        )
        max_start = np.minimum(
            last_segment * width
            + np.minimum(last_segment, max_length_diff + (max_edits - last_segment)),
            length - width,
        )
        return (
            text.starts[line_ids, None] + min_start[length_indices],
            np.maximum(max_start - min_start + 1, 0)[length_indices],
        )

    def _met_stems(
        self,
        text: "_Substrings",
        span_starts: np.ndarray,
        counts: np.ndarray,
        key_filter: KeyFilter | None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probe ``counts`` consecutive positions per line and run. Return the start, salt and stem of each hit."""
        run_salts = np.tile(self._marks(np.arange(counts.shape[1])), len(counts))
        span_starts = span_starts.ravel()
        counts = counts.ravel()
        ends = np.cumsum(counts)
        shifts = span_starts + counts - ends
        windows = text.windows(self.width)
        batch_starts = np.unique(
            np.searchsorted(ends, np.arange(0, ends[-1] + 1, _PROBES_PER_BATCH))
        ).tolist()
        offsets = np.arange(min(_PROBES_PER_BATCH + counts.max(), ends[-1]))
        matches = []
        for low, high in pairwise([*batch_starts, len(counts)]):
            starts = (shifts[low:high] + (ends[low] - counts[low])).repeat(
                counts[low:high]
            )
            starts += offsets[: len(starts)]
            hashes = windows.take(starts, mode="wrap")
            salts = run_salts[low:high].repeat(counts[low:high])
            hashes += salts
            candidates = self._in_range(hashes)
            hits = key_filter.passing_stems(candidates) if key_filter else slice(None)
            matches.append((starts[hits], salts[hits], candidates[hits]))
        starts, salts, stems = map(np.concatenate, zip(*matches))
        in_partition = self.part.holds(stems) if self.part.slices > 1 else slice(None)
        return (
            starts[in_partition],
            salts[in_partition],
            stems[in_partition] & STEM_MASK,
        )

    def _marks(self, run_ids: np.ndarray) -> np.ndarray:
        """Return a unique, non-zero hash salt for each run."""
        return mix64((self.number + 1 << 32 | run_ids).astype(np.uint64))

    def _in_range(self, hashes: np.ndarray) -> np.ndarray:
        """Map salted hashes into this class's key range, in place. The high bits of the results are the stems."""
        hashes >>= STEM_SHIFT
        hashes *= np.uint64(self.share)
        hashes += np.uint64(self.first_key)
        return hashes.view(np.int64)


def _keys(
    stems: np.ndarray, lookahead_hashes: np.ndarray, half_index: int
) -> np.ndarray:
    """Combine ``stems`` and ``lookahead_hashes`` into keys, overwriting ``lookahead_hashes`` in place."""
    lookahead_hashes >>= 64 - STEM_SHIFT
    keys = lookahead_hashes.view(np.int64)
    keys |= stems
    if half_index:
        keys ^= half_index
    return keys


class _Substrings:
    """Substring hashes over concatenated lines. Reads the low byte of each character, eight bytes at a time."""

    def __init__(self, lines: list[str]) -> None:
        joined = "".join([*lines, " " * _WORD_BYTES])
        try:
            codes = joined.encode("latin-1")
        except UnicodeEncodeError:
            codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint8)
        self._words = np.ndarray(
            len(joined) - _WORD_BYTES + 1, "<u8", codes, strides=(1,)
        ).astype(np.uint64)
        self._windows: dict[int, np.ndarray] = {}
        self.sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes

    def lines_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions, "right")

    def words(self, positions: np.ndarray, start: int, end: int) -> list[np.ndarray]:
        """Return the 64-bit words covering offsets ``start`` to ``end`` from each position."""
        return [
            _values_at_offset(self._words, offset, positions)
            for offset in range(start, end, _WORD_BYTES)
        ]

    def windows(self, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` characters. Only the last few widths are cached."""
        if width not in self._windows:
            hashes = self._hashed(width)
            self._windows = dict(
                [*self._windows.items(), (width, hashes)][-_MAX_CACHED_WIDTHS:]
            )
        return self._windows[width]

    def stretches(self, positions: np.ndarray, start: int, end: int) -> np.ndarray:
        """Hash the substring at offsets ``start`` to ``end`` from each position, avoiding a full scan if it is short."""
        width = end - start
        if width in self._windows or width > _GATHER_BYTES:
            return _values_at_offset(self.windows(width), start, positions)
        if width > 2 * _WORD_BYTES:
            return self.with_halves(positions + start, width)[0]
        first_word = _values_at_offset(self._words, start, positions)
        if width <= _WORD_BYTES:
            return (first_word & _BYTE_MASKS[width]) * _hash_multiplier(0)
        return first_word * _hash_multiplier(0) + _values_at_offset(
            self._words, end - _WORD_BYTES, positions
        ) * _hash_multiplier(1)

    def with_halves(
        self, positions: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes of the ``width``-character window at each position and of its two halves."""
        first = self.stretches(positions, 0, width // 2)
        second = self.stretches(positions, width // 2, width)
        return (
            (
                first * _hash_multiplier(width) + second
                if width > 2 * _WORD_BYTES
                else self.stretches(positions, 0, width)
            ),
            first,
            second,
        )

    def tails(self, positions: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Hash each line's suffix from its length and its first, middle and last 64-bit words."""
        lengths = self.ends[lines] - positions
        hashes = lengths.astype(np.uint64)
        masks = _BYTE_MASKS.take(lengths, mode="clip")
        for step in range(3):
            hashes = mix64(hashes) + (
                self._words.take(
                    positions + np.maximum(lengths - _WORD_BYTES, 0) * step // 2
                )
                & masks
            )
        return mix64(hashes)

    def _hashed(self, width: int) -> np.ndarray:
        if width <= _WORD_BYTES:
            return (self._words & _BYTE_MASKS[width]) * _hash_multiplier(0)
        if width <= 2 * _WORD_BYTES:
            return _weighted_sum(
                self._words,
                _hash_multiplier(0),
                self._words[width - _WORD_BYTES :],
                _hash_multiplier(1),
            )
        return _weighted_sum(
            self.windows(width // 2),
            _hash_multiplier(width),
            self.windows(width - width // 2)[width // 2 :],
        )


def _weighted_sum(
    left: np.ndarray,
    left_weight: np.uint64,
    right: np.ndarray,
    right_weight: np.uint64 | None = None,
) -> np.ndarray:
    """Add the shorter ``right`` (times ``right_weight``, if given) to ``left * left_weight``, in cache-sized chunks."""
    sums = np.empty_like(left)
    for start in range(0, len(left), _PROBES_PER_BATCH):
        chunk = slice(start, start + _PROBES_PER_BATCH)
        sum_chunk = np.multiply(left[chunk], left_weight, out=sums[chunk])
        right_chunk = right[chunk]
        sum_chunk[: len(right_chunk)] += (
            right_chunk if right_weight is None else right_chunk * right_weight
        )
    return sums


def _values_at_offset(
    values: np.ndarray, offset: int, positions: np.ndarray
) -> np.ndarray:
    """Return ``values[positions + offset]``, clipping out-of-range indices to the last element."""
    return values[min(offset, len(values) - 1) :].take(positions, mode="clip")


def _hash_multiplier(index: int) -> np.uint64:
    """Return a large odd hash multiplier for ``index``."""
    return np.uint64(pow(_HASH_BASE, index + 1, 2**64))
