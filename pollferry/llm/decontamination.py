"""Detect benchmark contamination in documents using approximate substring matching.

Items are bucketed by length. For each bucket, documents are split into windows such that any substring of that length
contains a full window, and items are indexed by their windows at every offset. Candidates come from LSH collisions
under repeated bit-sampling of the windows' CGK embeddings. The number of repetitions is calibrated on randomly edited
items to reach the target recall. Every candidate is verified, by the exact edit distance of the whole item or by a
long verbatim quotation from it, so there are no false positives.

The corpus is never shuffled. The benchmark is sent to the tasks in blocks of bounded size, with one scan per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollferry.llm.batches import decode_code_points, map_texts, ragged_range
from pollferry.llm.cgk import ALPHABET_SIZE, Walk, window_columns, window_keys
from pollferry.llm.edit_distance import substring_edit_distance
from pollferry.llm.folding import fold_texts, plain_table
from pollferry.llm.hashing import sorted_distinct
from pollferry.llm.rows import (
    ROW_KEY_COLUMN,
    keyed_texts,
    row_key,
    text_or_empty,
    drop_rows_by_key,
)
from pollferry.operators.selection import union_by_name
from pollferry.sources.scratch import materialize

_LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))

# Approximate entropy of one sampled character of natural text. Keys use enough samples that one window in
# ten thousand collides with an item by chance.
_BITS_PER_SAMPLE, _SPARE_BITS = 3.5, 14
# Embedding distance grows quadratically with the number of edits, so windows are capped at the length that
# holds this many edits. A longer item can match through any of its windows.
_EDITS_PER_WINDOW = 8
# Calibration trials per length bucket. Long items are truncated to a few windows, which can only underestimate recall.
_TRIALS, _TRIAL_WINDOWS = 2000, 6
_MAX_REPETITIONS = 256
_FILTER_SLOTS_PER_KEY = 16


@dataclass(frozen=True)
class LeakSearch:
    """Finds document substrings that differ from a benchmark item in at most ``edit_rate`` of its characters.

    A verbatim quotation of ``quote_share`` of an item, or of ``quote_chars`` of its characters, also counts as a match.

    Texts are compared as lower-case words without punctuation. Verbatim items and quotations are always found. An item
    with the maximum allowed edits at random positions is found with probability at least ``recall``. Items and
    quotations shorter than ``min_chars`` are ignored, as they can occur in any text by chance. Each task holds about
    ``block_chars`` characters of benchmark items.
    """

    edit_rate: float = 0.1
    recall: float = 0.95
    min_chars: int = 20
    block_chars: int = 1_000_000
    seed: int = 0
    quote_share: float = 0.75
    quote_chars: int = 160

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate < 0.5 and 0 < self.recall < 1 and self.min_chars >= 4
        ):
            raise ValueError(
                "edit_rate must lie in [0, 0.5), recall in (0, 1), and min_chars be at least 4."
            )
        if not 0 < self.quote_share <= 1:
            raise ValueError("quote_share must lie in (0, 1].")

    def leaks(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the document key ``row``, ``item_id`` and minimum ``edits`` for each item found in a document.

        Edit distance is measured against the whole item, so for a quotation it includes the omitted text.
        """
        texts = keyed_texts(documents)
        fold_table = plain_table()
        block_matches = [
            materialize(
                texts.select(
                    ROW_KEY_COLUMN,
                    F.inline(
                        map_texts(
                            _BenchmarkBlock(items, fold_table, self).search,
                            _LEAKS_TYPE,
                            "text",
                        )
                    ),
                )
            )
            for items in self._blocks(benchmark)
        ]
        return union_by_name(block_matches)

    def report(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``contaminated`` flag, the matched ``item_ids`` and ``fewest_edits`` for each row.

        Null and empty texts are clean, and null and empty items are ignored. Both may be of any length. An item with
        a null id flags the row but is not listed; items with identical text are all listed. Rows with null ids and
        duplicate rows are evaluated on their own text. Other columns are ignored. An empty benchmark leaves every
        row clean, and an empty corpus gives an empty result.
        """
        aggregations = [
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.min("edits").alias("fewest_edits"),
        ]
        leaks = (
            self.leaks(documents, benchmark).groupBy(ROW_KEY_COLUMN).agg(*aggregations)
        )
        return (
            documents.select(row_key().alias(ROW_KEY_COLUMN))
            .join(leaks, ROW_KEY_COLUMN, "left")
            .select(
                f"{ROW_KEY_COLUMN}.doc_id",
                F.col("fewest_edits").isNotNull().alias("contaminated"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                "fewest_edits",
            )
        )

    def drop_contaminated(
        self, documents: DataFrame, benchmark: DataFrame
    ) -> DataFrame:
        """Drop the rows that ``report`` flags as contaminated, leaving the rest unchanged."""
        return drop_rows_by_key(documents, self.leaks(documents, benchmark))

    def allowed_edits(self, length: int) -> int:
        """Return the maximum edit distance allowed for an item of ``length`` characters."""
        return math.floor(length * self.edit_rate + 1e-9)

    def shortest_quote(self, length: int) -> int:
        """Return the minimum quotation length that counts as a match for an item of ``length`` characters."""
        return max(
            min(math.ceil(length * self.quote_share - 1e-9), self.quote_chars),
            self.min_chars,
        )

    def window(self, length: int) -> int:
        """Return a window size such that any match of an item of at least ``length`` characters spans a full window."""
        min_match_length = min(
            length - self.allowed_edits(length), self.shortest_quote(length)
        )
        return min(
            (min_match_length + 1) // 2,
            round(_EDITS_PER_WINDOW / max(self.edit_rate, 0.01)),
        )

    def _blocks(self, benchmark: DataFrame) -> Iterator[list[tuple[str, int | None]]]:
        items = benchmark.select(
            text_or_empty().alias("text"), F.col("item_id").cast("long")
        ).distinct()
        n_blocks = (
            items.agg(F.sum(F.length("text"))).first()[0] or 0
        ) // self.block_chars + 1
        for block in range(n_blocks):
            rows = items.filter(
                F.pmod(F.xxhash64("text", "item_id"), F.lit(n_blocks)) == block
            ).collect()
            yield sorted(
                map(tuple, rows), key=lambda item: (item[0], item[1] is None, item[1])
            )


class _BenchmarkBlock:
    """A block of benchmark items with one index per length bucket. Window sizes in a bucket span a factor of two."""

    def __init__(
        self,
        items: list[tuple[str, int | None]],
        fold_table: np.ndarray,
        settings: LeakSearch,
    ) -> None:
        codes, bounds = fold_texts([text for text, _ in items], fold_table)
        self._table = fold_table
        self._ids = [item_id for _, item_id in items]
        self._texts = [
            decode_code_points(codes[start:end]).strip(" ")
            for start, end in zip(bounds, bounds[1:])
        ]
        self._limits = [settings.allowed_edits(len(text)) for text in self._texts]
        self._quotes = [settings.shortest_quote(len(text)) for text in self._texts]
        lengths = np.array([len(text) for text in self._texts], np.int64)
        eligible = np.flatnonzero(lengths >= settings.min_chars)
        window_sizes = np.array(
            [settings.window(length) for length in lengths[eligible].tolist()], np.int64
        )
        buckets = np.log2(window_sizes / window_sizes.min(initial=2**62)).astype(int)
        symbols = _to_symbols(codes)
        self._indexes = [
            _SizeIndex(
                symbols, members, bounds[members] + 1, lengths[members], settings
            )
            for members in (
                eligible[buckets == bucket] for bucket in np.unique(buckets)
            )
        ]

    def search(self, texts: list[str]) -> list[list[dict]]:
        """Return the benchmark items found in each text."""
        codes, bounds = fold_texts(texts, self._table)
        symbols = _to_symbols(codes)
        leaks = [[] for _ in texts]
        for index in self._indexes:
            items, positions = index.meetings(symbols, bounds)
            text_indices = np.searchsorted(bounds, positions, "right") - 1
            for (item, text_idx), hits in groupby(
                zip(items.tolist(), text_indices.tolist(), positions.tolist()),
                lambda hit: hit[:2],
            ):
                text, max_span = (
                    codes[bounds[text_idx] : bounds[text_idx + 1]],
                    len(self._texts[item]) + self._limits[item],
                )
                intervals = _merge_context_intervals(
                    [pos - bounds[text_idx] for *_, pos in hits],
                    max_span - index.window,
                    max_span,
                )
                passages = [
                    decode_code_points(text[start:end]) for start, end in intervals
                ]
                edits = min(
                    substring_edit_distance(self._texts[item], passage)
                    for passage in passages
                )
                if edits <= self._limits[item] or _is_quoted(
                    self._texts[item], self._quotes[item], passages
                ):
                    leaks[text_idx].append({"item_id": self._ids[item], "edits": edits})
        return leaks


class _SizeIndex:
    """LSH index for the items in one length bucket."""

    def __init__(
        self,
        symbols: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        settings: LeakSearch,
    ) -> None:
        self.window = settings.window(int(lengths.min()))
        self._tables: list[_HashTable] = []
        rng = np.random.default_rng([settings.seed, self.window])
        window_counts = lengths - self.window + 1
        positions = np.repeat(starts, window_counts) + ragged_range(window_counts)
        owners = np.repeat(items, window_counts)
        n_samples = math.ceil(
            (math.log2(len(positions)) + _SPARE_BITS) / _BITS_PER_SAMPLE
        )

        sampled = rng.integers(len(items), size=_TRIALS)
        trials = [
            _apply_random_edits(
                symbols[start : start + length],
                settings.allowed_edits(length),
                self.window,
                rng,
            )
            for start, length in zip(
                starts[sampled], lengths[sampled].clip(max=_TRIAL_WINDOWS * self.window)
            )
        ]
        trial_symbols = np.concatenate(trials)
        bounds = np.cumsum([0, *map(len, trials)])
        trial_starts, trial_indices = _window_starts(bounds, self.window)
        columns = window_columns(trial_symbols, trial_starts, self.window)
        detected = np.zeros(_TRIALS, bool)
        # Require two standard errors above the target recall to allow for sampling noise in the trials.
        required_recall = min(
            settings.recall
            + 2 * math.sqrt(settings.recall * (1 - settings.recall) / _TRIALS),
            1,
        )
        while detected.mean() < required_recall:
            if len(self._tables) == _MAX_REPETITIONS:
                raise ValueError(
                    f"Items of {lengths.min()} characters need a lower edit_rate or recall."
                )
            table = _HashTable(
                Walk.draw(self.window, n_samples, rng),
                symbols,
                positions,
                owners,
                self.window,
            )
            self._tables.append(table)
            hit_items, windows = table.look_up(columns)
            detected[
                trial_indices[
                    windows[hit_items == items[sampled[trial_indices[windows]]]]
                ]
            ] = True

    def meetings(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and window position of each distinct LSH collision, sorted by item, then position."""
        starts, _ = _window_starts(bounds, self.window)
        columns = window_columns(symbols, starts, self.window)
        hits = [
            items * len(symbols) + starts[windows]
            for items, windows in (t.look_up(columns) for t in self._tables)
        ]
        return np.divmod(sorted_distinct(np.concatenate(hits)), len(symbols))


class _HashTable:
    """Maps the LSH keys of all item windows to their items, for a single walk."""

    def __init__(
        self,
        walk: Walk,
        symbols: np.ndarray,
        positions: np.ndarray,
        owners: np.ndarray,
        window: int,
    ) -> None:
        self._transitions = walk.transitions()
        chunks = np.array_split(positions, len(positions) * window // 2**21 + 1)
        keys = np.concatenate(
            [
                window_keys(window_columns(symbols, chunk, window), self._transitions)
                for chunk in chunks
            ]
        )
        order = np.lexsort((owners, keys))
        distinct = order[
            np.r_[True, (np.diff(keys[order]) != 0) | (np.diff(owners[order]) != 0)]
        ]
        self._keys = keys[distinct]
        self._items = owners[distinct].astype(np.int32)
        # Most windows have no match, so this prefilter rejects them with one lookup instead of a binary search.
        self._occupied = np.zeros(
            1 << (len(distinct) * _FILTER_SLOTS_PER_KEY).bit_length() - 1, bool
        )
        self._occupied[self._keys & len(self._occupied) - 1] = True

    def look_up(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and window index of every pair with matching keys."""
        keys = window_keys(columns, self._transitions)
        windows = np.flatnonzero(self._occupied[keys & len(self._occupied) - 1])
        starts, ends = (
            np.searchsorted(self._keys, keys[windows], side)
            for side in ("left", "right")
        )
        entries = np.repeat(starts, ends - starts) + ragged_range(ends - starts)
        return self._items[entries].astype(np.int64), np.repeat(windows, ends - starts)


def _is_quoted(item: str, length: int, passages: list[str]) -> bool:
    """Return whether any passage contains ``length`` consecutive characters of the item."""
    return any(
        item[start : start + length] in passage
        for passage in passages
        for start in range(len(item) - length + 1)
    )


def _to_symbols(codes: np.ndarray) -> np.ndarray:
    return (codes % ALPHABET_SIZE).astype(np.uint8)


def _window_starts(bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and text index of each non-overlapping window, aligned to the start of its text."""
    counts = np.diff(bounds) // window
    text_indices = np.repeat(np.arange(len(counts)), counts)
    return bounds[text_indices] + ragged_range(counts) * window, text_indices


def _apply_random_edits(
    item: np.ndarray, n_edits: int, window: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, deletions and substitutions, then pad to a random offset with the item's own symbols."""
    symbols = item.tolist()
    noise = item[rng.integers(len(item), size=n_edits + 2 * window)].tolist()
    for edit_type, relative_pos in zip(
        rng.integers(3, size=n_edits).tolist(), rng.random(n_edits).tolist()
    ):
        pos = int(relative_pos * len(symbols))
        symbols[pos : pos + (edit_type > 0)] = [noise.pop()] * (edit_type < 2)
    return np.array(
        noise[: rng.integers(window)] + symbols + noise[window : 2 * window], np.uint8
    )


def _merge_context_intervals(
    positions: list[int], before: int, after: int
) -> list[list[int]]:
    """Build a context interval around each position and merge overlaps. ``positions`` must be in ascending order."""
    intervals = []
    for pos in positions:
        if not intervals or pos - before > intervals[-1][1]:
            intervals.append([max(pos - before, 0), 0])
        intervals[-1][1] = pos + after
    return intervals
