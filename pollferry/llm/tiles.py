"""Pairwise comparison within groups, without loading an entire large group into one task.

A group too large for one task is split into blocks, and each pair of blocks forms a tile. A tile emits the
connectivity of its members rather than every matching pair, so output size stays linear in input size.

Each member has a small ``flags`` bitmask. Members that share a flag need no comparison, so no tile is created for one.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollferry.llm.batches import ragged_range
from pollferry.operators.joins import prefilter_by_keys
from pollferry.operators.sizing import estimate_shuffle_partitions
from pollferry.sources.scratch import Workspace

_FLAG_SETS = range(4)
_TILE_KEY_COLUMNS = ["group", "low", "high"]
_LINKS_PER_BATCH = 10_000
_PAIRS_PER_BATCH = 2**17
_BYTES_PER_BATCH = 2**23

# Takes two arrays of row indices and returns a mask of the pairs that match.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Tile(NamedTuple):
    """A subset of one group's members: their node ids, values to compare, flags and block membership."""

    nodes: np.ndarray
    values: pa.Table
    flags: np.ndarray
    sides: (
        np.ndarray
    )  # 1 or 2 in a tile of two different blocks; 0 when a block is paired with itself

    def wanted(self) -> np.ndarray:
        """Return a boolean matrix of the member pairs this tile must compare. Each pair appears once."""
        bitmasks = (self.flags | self.sides << 2).astype(np.uint8)
        return ((bitmasks[:, None] & bitmasks) == 0) & (
            self.nodes[:, None] < self.nodes
        )


def compare_in_tiles(
    members: DataFrame,
    values: DataFrame,
    compare: Callable[[Tile], list[tuple[int, ...]]],
    columns: list[str],
    block_load: int,
    workspace: Workspace,
) -> DataFrame:
    """Apply ``compare`` to each tile and return its integer rows as a DataFrame with the given ``columns``.

    ``members`` has ``group``, ``node``, ``flags`` and ``load`` (the node's cost to a task). ``values`` has one row
    per ``node`` with the columns that ``compare`` reads. A tile's load is at most about twice ``block_load``.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for tile in _iter_tiles(batches):
            results += compare(tile)
            if len(results) >= _LINKS_PER_BATCH:
                yield _to_record_batch(results, columns)
                results = []
        yield _to_record_batch(results, columns)

    tiles = _partition_and_sort_by_tile(members, values, block_load, workspace)
    return tiles.mapInArrow(
        compare_partition, ", ".join(f"{name} long" for name in columns)
    )


def connect_in_tiles(
    members: DataFrame,
    values: DataFrame,
    predicate_factory: Callable[[pa.Table], PairPredicate],
    block_load: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``(one, other)`` edges with the same connected components as the full set of matching pairs.

    Inputs are as for ``compare_in_tiles``. ``predicate_factory`` receives the values of many tiles at once, which
    avoids per-call overhead for small tiles. Members already known to be connected are not compared.
    """

    def connect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_tile_batches(batches):
            yield _spanning_edges(table, predicate_factory)

    return _partition_and_sort_by_tile(
        members, values, block_load, workspace
    ).mapInArrow(connect_partition, "one long, other long")


def pair_count(weight: Column) -> Column:
    """Build an aggregate that sums the product of ``weight`` over all pairs in a group that need comparing."""
    totals = [
        F.sum(F.when(F.col("flags") == flags, weight).otherwise(0).cast("double"))
        for flags in _FLAG_SETS
    ]
    self_pairs = F.sum(F.when(F.col("flags") == 0, F.pow(weight, 2)).otherwise(0))
    cross_terms = [
        totals[left] * totals[right]
        for left in _FLAG_SETS
        for right in range(left)
        if not left & right
    ]
    return sum(cross_terms, (totals[0] * totals[0] - self_pairs) / 2)


def _partition_and_sort_by_tile(
    members: DataFrame, values: DataFrame, block_load: int, workspace: Workspace
) -> DataFrame:
    assignments = workspace.store(
        _placed(members, workspace.store(_block_counts(members, block_load)))
    )
    joined = assignments.join(prefilter_by_keys(values, assignments, "node"), "node")
    # An explicit partition count stops Spark from coalescing small but compute-heavy partitions.
    return joined.repartition(
        estimate_shuffle_partitions(members), *_TILE_KEY_COLUMNS
    ).sortWithinPartitions(*_TILE_KEY_COLUMNS)


def _block_counts(members: DataFrame, block_load: int) -> DataFrame:
    """Return block counts per flag set for each group with pairs to compare; null if the group is not split."""
    loads = [
        F.sum(F.when(F.col("flags") == flags, F.col("load")).otherwise(0))
        for flags in _FLAG_SETS
    ]
    blocks = F.when(
        F.sum("load") > block_load,
        F.array(*[F.ceil(load / block_load) for load in loads]),
    )
    groups = members.groupBy("group").agg(
        blocks.alias("blocks"), pair_count(F.lit(1)).alias("pairs")
    )
    return groups.filter(F.col("pairs") > 0).drop("pairs")


def _placed(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Replicate each member to every tile that includes its block. The low bits of a block id hold its flags."""
    flags = F.col("flags")
    blocks = F.col("blocks")
    n_flag_sets = len(_FLAG_SETS)
    own_block = F.coalesce(
        F.pmod(F.xxhash64("node"), blocks[flags]) * n_flag_sets + flags, F.lit(0)
    )
    block_ids = F.sequence(F.lit(0), F.array_max(blocks) * n_flag_sets - 1)
    partner_blocks = F.filter(
        block_ids,
        lambda block: (block.bitwiseAND(flags) == 0)
        & (block < blocks[(block % n_flag_sets).cast("int")] * n_flag_sets),
    )
    replicated = members.join(block_counts, "group").select(
        "group",
        "node",
        "flags",
        own_block.alias("own"),
        F.explode(F.coalesce(partner_blocks, F.array(F.lit(0)))).alias("partner"),
    )
    side = (
        F.when(F.col("own") < F.col("partner"), 1)
        .when(F.col("own") > F.col("partner"), 2)
        .otherwise(0)
    )
    low = F.least("own", "partner").alias("low")
    high = F.greatest("own", "partner").alias("high")
    return replicated.select("group", low, high, "node", "flags", side.alias("side"))


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    """Group rows sorted by tile key into tiles. A tile may span multiple batches."""
    chunks, current_key = [], None
    for batch in batches:
        keys = list(zip(*(batch[name].to_pylist() for name in _TILE_KEY_COLUMNS)))
        starts = [
            index
            for index, key in enumerate(keys)
            if index == 0 or key != keys[index - 1]
        ]
        for start, end in pairwise([*starts, len(keys)]):
            if chunks and keys[start] != current_key:
                yield _build_tile(chunks)
                chunks = []
            current_key = keys[start]
            chunks.append(batch[start:end])
    if chunks:
        yield _build_tile(chunks)


def _build_tile(chunks: list[pa.RecordBatch]) -> Tile:
    table = pa.Table.from_batches(chunks)
    return Tile(
        table["node"].to_numpy(),
        table,
        table["flags"].to_numpy(),
        table["side"].to_numpy(),
    )


def _tile_starts(table: pa.Table) -> np.ndarray:
    keys = np.array([table[name].to_numpy() for name in _TILE_KEY_COLUMNS])
    return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))


def _iter_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile key into tables of bounded size without splitting any tile."""
    buffered = []
    for batch in batches:
        chunk_size = max(len(batch) * _BYTES_PER_BATCH // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), chunk_size):
            if buffered and (
                last_tile_start := int(
                    _tile_starts(table := pa.Table.from_batches(buffered))[-1]
                )
            ):
                yield table[:last_tile_start]
                buffered = table[last_tile_start:].to_batches()
            buffered.append(batch[start : start + chunk_size])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _spanning_edges(
    table: pa.Table, predicate_factory: Callable[[pa.Table], PairPredicate]
) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its connected component.

    Each row is paired with the next row in its tile, then with progressively larger batches of subsequent rows.
    """
    nodes, first_rows, node_indices = np.unique(
        table["node"].to_numpy(), return_index=True, return_inverse=True
    )
    predicate = predicate_factory(table.take(first_rows))
    roots = np.arange(len(nodes))
    bitmasks = table["flags"].to_numpy() | table["side"].to_numpy() << 2
    bounds = np.append(_tile_starts(table), len(table))
    n_following = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(table)) - 1
    offset = 0
    while len(pending_rows := np.flatnonzero(n_following > offset)):
        step = min(3 * offset + 1, max(_PAIRS_PER_BATCH // len(pending_rows), 1))
        counts = np.minimum(n_following[pending_rows] - offset, step)
        left = np.repeat(pending_rows, counts)
        right = left + offset + 1 + ragged_range(counts)
        row_roots = roots[node_indices]
        should_compare = ((bitmasks[left] & bitmasks[right]) == 0) & (
            row_roots[left] != row_roots[right]
        )
        left = node_indices[left[should_compare]]
        right = node_indices[right[should_compare]]
        is_match = predicate(left, right)
        roots = _union_sets(roots, left[is_match], right[is_match])
        offset += step
    non_roots = np.flatnonzero(nodes[roots] != nodes)
    return pa.record_batch({"one": nodes[non_roots], "other": nodes[roots[non_roots]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find) and return each element's root, the smallest member of its set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _to_record_batch(rows: list[tuple[int, ...]], columns: list[str]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(rows, np.int64).reshape(-1, len(columns)).T), names=columns
    )
