"""Vectorised 64-bit hashing of words and n-grams for batches of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

# Words up to this many bytes are hashed in bulk, eight bytes per step. Longer words are rare and hashed individually.
_LONG_WORD_BYTES = 32
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Hashed words for a batch of texts, in input order."""

    hashes: np.ndarray
    sizes: np.ndarray  # in bytes
    bounds: np.ndarray  # text i contains words bounds[i] .. bounds[i + 1] - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: Sequence[str]) -> Words:
    """Split on ASCII whitespace, lower-case ASCII letters, and hash each word."""
    encoded = [text.encode() for text in texts]
    joined = b" ".join([b"", *encoded, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = word_bounds[::2]
    sizes = word_bounds[1::2] - word_bounds[::2]

    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = mix64(
        mix64(uint64_view[starts] & _BYTE_MASKS.take(sizes, mode="clip"))
        + sizes.astype(np.uint64)
    )
    pending = np.arange(len(starts))
    for offset in range(8, _LONG_WORD_BYTES, 8):
        pending = pending[sizes[pending] > offset]
        chunk = uint64_view[starts[pending] + offset] & _BYTE_MASKS.take(
            sizes[pending] - offset, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
    for word_idx in pending[sizes[pending] > _LONG_WORD_BYTES]:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            joined[starts[word_idx] : starts[word_idx] + sizes[word_idx]]
        )
    return Words(
        hashes,
        sizes,
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])),
    )


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each n-gram of ``width`` consecutive hashes, indexed by start position."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for offset in range(width):
        combined = (
            combined * np.uint64(0x9E3779B97F4A7C15) + hashes[offset : offset + count]
        )
    return mix64(combined)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def distinct_row_indices(*columns: np.ndarray) -> np.ndarray:
    """Return one index per distinct row of the given integer columns, in ascending order.

    Each pass keeps one representative row per hash table slot. Colliding rows that differ from it are rehashed and
    retried in the next pass.
    """
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    pending, keep_mask = np.arange(len(hashes)), np.zeros(len(hashes), bool)
    while len(pending):
        bits = len(pending).bit_length() + 1
        slots = (hashes >> 64 - bits).view(np.int64)
        table = np.empty(1 << bits, np.int64)
        table[slots] = pending
        representatives = table.take(slots)
        keep_mask[representatives] = True
        collisions = np.flatnonzero(
            np.any(
                [
                    column.take(pending) != column.take(representatives)
                    for column in columns
                ],
                0,
            )
        )
        pending, hashes = pending[collisions], mix64(hashes[collisions])
    return np.flatnonzero(keep_mask)
