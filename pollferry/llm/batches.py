"""Vectorised text processing with NumPy, in size-bounded chunks within each Spark task."""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays use tens of bytes per character and are fastest when they roughly fit in the CPU cache.
DEFAULT_CHUNK_BYTES = 2**19

# Character tables cover the first two Unicode planes. Higher code points are clamped to the last entry.
CHARACTER_TABLE_SIZE = 0x20000
SPACE = ord(" ")

_CODE_POINT_ENCODING = f"utf-32-{sys.byteorder[0]}e"


def map_texts(
    func: Callable[[list[str]], Sequence],
    return_type: pa.DataType,
    text: Column | str,
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It receives chunks of whole texts and returns one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        chunk_results = [
            pa.array(func(chunk), return_type)
            for chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        return pa.concat_arrays([pa.array([], return_type), *chunk_results])

    # The UDF is deterministic. The flag only stops Spark from inlining it into filters and evaluating it twice.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(text)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> Iterator[list[str]]:
    """Yield the texts in order, in chunks of about ``chunk_bytes``, without splitting any text.

    Nulls become empty strings, and invalid UTF-8 is decoded with replacement characters.
    """
    encoded = texts.cast(pa.large_binary())
    end_offsets = np.cumsum(pc.binary_length(encoded).fill_null(0).to_numpy())
    chunk_starts = np.flatnonzero(np.diff(end_offsets // chunk_bytes, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(encoded)]):
        chunk = encoded[start:end].to_numpy(zero_copy_only=False).tolist()
        yield [text.decode(errors="replace") if text else "" for text in chunk]


def reuse_freed_memory() -> None:
    """Make the allocator retain freed arrays for the next chunk instead of requesting new pages each time.

    glibc sets its trim threshold to twice the largest freed block below 32 MiB. The block allocated here is never
    written to, so it costs nothing under other allocators.
    """
    np.empty(31 * 2**20, np.uint8)


def build_character_table(func: Callable[[str], int], dtype: type) -> np.ndarray:
    """Build a lookup table for ``look_up`` by applying ``func`` to each character."""
    return np.fromiter(
        map(func, map(chr, range(CHARACTER_TABLE_SIZE))), dtype, CHARACTER_TABLE_SIZE
    )


def look_up(table: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Return the table entry for each code point."""
    return table.take(code_points, mode="clip")


def encode_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Join texts with a space before each and after the last. Return the code points and those spaces' offsets."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode(_CODE_POINT_ENCODING), np.uint32
    )
    return code_points, np.cumsum([0, *(len(text) + 1 for text in texts)])


def collapse_spaces(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse repeated spaces in encoded texts and update the offsets. Each text keeps its leading space."""
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets] = True
    indices = np.flatnonzero(keep_mask)
    return code_points[indices], np.searchsorted(indices, offsets)


def decode_code_points(code_points: np.ndarray) -> str:
    """Decode an array of code points to a string."""
    return code_points.tobytes().decode(_CODE_POINT_ENCODING)


def ragged_range(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. count - 1`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
