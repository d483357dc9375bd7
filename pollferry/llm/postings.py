"""An inverted index from uniformly distributed 64-bit keys to nodes, for joins in which almost no keys match.

Storing each posting as a row would cost far more than generating it. Postings are therefore packed for the shuffle,
one row per key ``shard`` and node ``block``, and only those that match another node are expanded into rows.

A key's high bits are its prefix, or stem. Two consecutive keys with the same node and stem share one posting, which
stores the first key and its XOR delta to the second (the ``twins`` column).
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pollferry.llm.batches import reuse_freed_memory
from pollferry.llm.hashing import distinct_row_indices, mix64

SHARD_BITS = 8
STEM_SHIFT = 24
STEM_MASK = -1 << STEM_SHIFT

_BLOCK_BITS = 16
_SIEVE_SIZE = 2**20


def build_postings(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    flags: int,
) -> DataFrame:
    """Build postings for each row's ``node`` with ``flags``. ``extract_keys`` returns a batch's row indices and keys.

    A posting with one or two keys takes about 14 bytes when adjacent rows have adjacent node IDs.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for batch in batches:
            nodes = batch["node"].to_numpy()
            blocks = nodes >> _BLOCK_BITS
            for start, end in pairwise(
                [*np.flatnonzero(_run_start_mask(blocks)), len(nodes)]
            ):
                row_indices, keys = extract_keys(batch[start:end])
                if len(keys):
                    yield _pack_postings(
                        keys,
                        blocks[start],
                        nodes[start:end].astype(np.uint16).take(row_indices),
                    )

    packed = df.mapInArrow(
        pack_batches, "shard long, block long, keys binary, twins binary, nodes binary"
    )
    return packed.withColumn("flags", F.lit(flags))


def group_by_shard(postings: DataFrame) -> GroupedData:
    """Group postings by shard. All postings for a given key belong to the same shard."""
    return postings.repartition(
        postings.sparkSession.sparkContext.defaultParallelism, "shard"
    ).groupBy("shard")


def unpack_keys(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second key of each posting. The two are equal for single-key postings."""
    keys = _deserialise_slices(shard["keys"], np.int64)
    return keys, keys ^ _deserialise_slices(shard["twins"], np.int32)


def meetings(postings: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a key with another, its ``flags`` and the key's smallest node (``first``).

    Keys need at least one unflagged posting. Rows may be duplicated, and very rarely a hash collision merges two keys.
    """
    return group_by_shard(postings).applyInArrow(
        _find_key_matches, "first long, node long, flags int"
    )


def _pack_postings(keys: np.ndarray, block: int, nodes: np.ndarray) -> pa.RecordBatch:
    columns = _pair_keys_by_stem(keys, nodes)
    shards = (columns["keys"] >> 64 - SHARD_BITS).astype(np.uint8)
    order = np.argsort(shards, kind="stable")
    shards = shards.take(order)
    starts = np.flatnonzero(_run_start_mask(shards))
    bounds = np.append(starts, len(order))
    serialised = {
        name: _serialise_slices(values.take(order), bounds)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {
            "shard": shards[starts].astype(np.int64),
            "block": np.full(len(starts), block),
            **serialised,
        }
    )


def _pair_keys_by_stem(keys: np.ndarray, nodes: np.ndarray) -> dict[str, np.ndarray]:
    """Pair a node's consecutive keys that share a stem into postings. In longer runs, only the first two are paired."""
    xor_deltas = np.zeros(len(keys), np.int64)
    np.bitwise_xor(keys[:-1], keys[1:], out=xor_deltas[:-1])
    is_pair_start = xor_deltas.view(np.uint64) < 1 << STEM_SHIFT
    is_pair_start[:-1] &= nodes[:-1] == nodes[1:]
    is_pair_start[1:] &= ~is_pair_start[:-1]
    starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    pair_deltas = xor_deltas.take(starts).astype(np.int32) * is_pair_start.take(starts)
    return {
        "keys": keys.take(starts),
        "twins": pair_deltas,
        "nodes": nodes.take(starts),
    }


def _serialise_slices(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [values[start:end].tobytes() for start, end in pairwise(bounds.tolist())]


def _deserialise_slices(slices: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(value.as_buffer() for value in slices), dtype)


def _find_key_matches(shard: pa.Table) -> pa.Table:
    first_keys, second_keys = unpack_keys(shard)
    paired_indices = np.flatnonzero(first_keys != second_keys)
    keys = np.concatenate([first_keys, second_keys.take(paired_indices)])
    sorted_low_bits = np.sort(keys.astype(np.int32))
    duplicate_filter = np.zeros(_SIEVE_SIZE, bool)
    duplicate_filter[
        sorted_low_bits[~_run_start_mask(sorted_low_bits)] & _SIEVE_SIZE - 1
    ] = True
    candidates = np.flatnonzero(duplicate_filter.take(keys & _SIEVE_SIZE - 1))
    keys = keys[candidates]
    second_keys_start = np.searchsorted(candidates, len(first_keys))
    candidates[second_keys_start:] = paired_indices[
        candidates[second_keys_start:] - len(first_keys)
    ]
    row_indices = np.searchsorted(
        np.cumsum(pc.binary_length(shard["nodes"]).to_numpy()) // 2, candidates, "right"
    )
    nodes = (
        shard["block"].to_numpy()[row_indices] << _BLOCK_BITS
        | _deserialise_slices(shard["nodes"], np.uint16)[candidates]
    )
    order, is_bucket_start = _bucket_keys(keys)
    nodes = nodes[order]
    flags = shard["flags"].to_numpy()[row_indices[order]]

    starts = np.flatnonzero(is_bucket_start)
    buckets = np.cumsum(is_bucket_start) - 1
    min_nodes = np.minimum.reduceat(nodes, starts)
    is_match = (
        (min_nodes < np.maximum.reduceat(nodes, starts))
        & (np.minimum.reduceat(flags, starts) == 0)
    )[buckets]
    matches = {
        "first": min_nodes[buckets[is_match]],
        "node": nodes[is_match],
        "flags": flags[is_match],
    }
    return pa.table(matches).take(distinct_row_indices(*matches.values()))


def _bucket_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices that group equal keys, and a mask of bucket starts. Very rarely, two keys collide in a bucket.

    Each key's index is packed into the low bits of its hash, because a direct sort is much faster than an argsort.
    """
    index_bits = len(keys).bit_length()
    sorted_hashes = np.sort(
        mix64(keys.view(np.uint64)) << index_bits
        | np.arange(len(keys), dtype=np.uint64)
    )
    return (sorted_hashes & (1 << index_bits) - 1).view(np.int64), _run_start_mask(
        sorted_hashes >> index_bits
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
