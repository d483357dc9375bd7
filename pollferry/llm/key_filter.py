"""Bloom filter over uniformly hashed 64-bit keys, for tasks that generate too many keys to return to Spark.

There are no false negatives for an inserted key or its stem (its high-bit prefix). The filter size is capped, so the
false positive rate grows beyond ``MAX_KEYS`` keys. Stems are looked up far more often than full keys, so they are
stored in a separate half of the filter for better CPU cache locality.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from pollferry.llm.postings import SHARD_BITS, STEM_SHIFT, group_by_shard, unpack_keys
from pollferry.sources.scratch import Workspace

# Sizing applies to each half of the filter.
_MAX_WORD_BITS = 22
_KEYS_PER_WORD = 8
MAX_KEYS = _KEYS_PER_WORD << _MAX_WORD_BITS

# A key's highest bits select its word, and the next bits select one of these masks of four random bit positions.
_PATTERN_BITS = 12
_PATTERNS = np.bitwise_or.reduce(
    1 << np.random.default_rng(0).integers(64, size=(4, 2**_PATTERN_BITS))
)


class KeyFilter(NamedTuple):
    """Broadcast Bloom filter that tasks use to test keys and stems for membership."""

    words: Broadcast
    word_bits: int

    def passing_keys(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys that may be in the filter."""
        return self._passing(_scatter_keys(keys), 1)

    def passing_stems(self, stems: np.ndarray) -> np.ndarray:
        """Return the indices of stems that may belong to an inserted key. Bits below the stem are ignored."""
        return self._passing(stems, 0)

    def shared_stems(self, stems: np.ndarray) -> np.ndarray:
        """Return the indices of stems that may occur in multiple postings. Such stems also set the adjacent mask."""
        return self._passing(stems ^ 1 << 64 - self.word_bits - _PATTERN_BITS, 0)

    def _passing(self, entries: np.ndarray, half: int) -> np.ndarray:
        word_indices, pattern_indices = _filter_positions(entries, self.word_bits)
        words = self.words.value[half].take(word_indices, mode="wrap")
        masks = _PATTERNS.take(pattern_indices, mode="wrap")
        words &= masks
        return np.flatnonzero(words == masks)


@contextmanager
def key_filter(posted: DataFrame, n_keys: int, work: Workspace) -> Iterator[KeyFilter]:
    """Build and broadcast a Bloom filter of the roughly ``n_keys`` keys in ``posted``, and destroy it on exit."""
    word_bits = min(
        max((n_keys // _KEYS_PER_WORD).bit_length(), SHARD_BITS), _MAX_WORD_BITS
    )
    words_per_shard = 1 << word_bits - SHARD_BITS

    def to_sorted_entries(keys: np.ndarray) -> np.ndarray:
        return np.sort(
            (keys >> 64 - word_bits - _PATTERN_BITS).astype(np.int32)
            & (words_per_shard << _PATTERN_BITS) - 1
        )

    def build_words(entries: np.ndarray) -> np.ndarray:
        word_indices = entries >> _PATTERN_BITS
        words = np.zeros(words_per_shard, np.int64)
        starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        words[word_indices[starts]] = np.bitwise_or.reduceat(
            _PATTERNS.take(entries & len(_PATTERNS) - 1), starts
        )
        return words

    def build_shard_filter(shard: pa.Table) -> pa.Table:
        keys, extra_keys = unpack_keys(shard)
        stems = to_sorted_entries(keys)
        stem_words = build_words(stems) | build_words(
            stems[1:][stems[1:] == stems[:-1]] ^ 1
        )
        key_words = build_words(
            to_sorted_entries(_scatter_keys(np.concatenate([keys, extra_keys])))
        )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "words": [stem_words.tobytes() + key_words.tobytes()],
            }
        )

    shards = group_by_shard(posted.select("shard", "keys", "twins"))
    shard_filters = work.store(
        shards.applyInArrow(build_shard_filter, "shard long, words binary")
    )
    filter_words = np.zeros((2, 1 << SHARD_BITS, words_per_shard), np.int64)
    for row in shard_filters.toLocalIterator():
        filter_words[:, row.shard] = np.frombuffer(row.words, np.int64).reshape(2, -1)
    work.drop(shard_filters)
    broadcast_words = posted.sparkSession.sparkContext.broadcast(
        filter_words.reshape(2, -1)
    )
    del filter_words
    try:
        yield KeyFilter(broadcast_words, word_bits)
    finally:
        broadcast_words.destroy()


def _scatter_keys(keys: np.ndarray) -> np.ndarray:
    """Mix low bits into high bits to spread out keys that share a stem, without changing their shard."""
    scattered = keys.view(np.uint64) << 64 - STEM_SHIFT
    scattered >>= SHARD_BITS
    scattered ^= keys.view(np.uint64)
    return scattered.view(np.int64)


def _filter_positions(
    entries: np.ndarray, word_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and pattern index of each stem or scattered key."""
    word_indices = (entries.view(np.uint64) >> 64 - word_bits - _PATTERN_BITS).view(
        np.int64
    )
    pattern_indices = word_indices & len(_PATTERNS) - 1
    word_indices >>= _PATTERN_BITS
    return word_indices, pattern_indices
