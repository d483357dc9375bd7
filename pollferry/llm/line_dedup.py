"""Deduplicate lines across a corpus, removing exact duplicates and near duplicates within a small edit distance.

Near duplicates are found with a partition-based similarity join (Pass-Join; Li, Deng, Wang and Feng, VLDB 2011). A line
that allows k edits is split into k + 1 segments, so any near duplicate must contain at least one segment unchanged,
close to its original offset. Segments are indexed by length class, each line probes the index with the substrings that
could match a segment, and the candidate pairs are verified with a banded edit distance.
The index is searched in bounded partitions, so a key filter can discard non-matching probes at any corpus size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollferry.llm.batches import iter_text_chunks
from pollferry.llm.edit_pairs import EditPairs
from pollferry.llm.hashing import distinct_row_indices
from pollferry.llm.key_filter import MAX_KEYS, key_filter
from pollferry.llm.postings import meetings, build_postings
from pollferry.llm.rows import ROW_KEY_COLUMN, keyed_texts, row_key
from pollferry.llm.segments import (
    Keys,
    NearDuplicateCriteria,
    IndexPartition,
    concat_keys,
)
from pollferry.llm.tiles import PairPredicate, connect_in_tiles
from pollferry.operators.components import connected_components
from pollferry.operators.joins import join_lookup, prefilter_by_keys
from pollferry.operators.selection import union_by_name
from pollferry.operators.sizing import (
    fits_broadcast,
    estimate_shuffle_partitions,
    stored_bytes,
)
from pollferry.session import preferring
from pollferry.sources.scratch import Workspace, materialize

# Marks a line that only probes a bucket. If two such lines can be near duplicates, they are compared in another bucket.
_PROBE_FLAG = 1
# Fixed load per line on top of its character count, which bounds the number of lines in a tile.
_LINE_LOAD = 1000
_KEYS_PER_TASK = 2**22
_BYTES_PER_TASK = 2**28
# Lines are identified by a 128-bit digest: two hashes with different seeds.
_DIGEST_COLUMNS = ["mark", "second_mark"]
# Node IDs encode the approximate line length from this bit up, leaving room for the row IDs of 2**24 partitions.
_SCALE_SHIFT = 57
# Use a shuffle hash join up to this many stored bytes of removals per partition, to avoid sorting the texts.
_HASHED_BYTES = 2**22
_WORK_FILE_OPTIONS = {
    # Dictionary encoding does not help distinct lines, IDs or hashes, and statistics do not help binary columns.
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    **{
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in ("line", "keys", "twins", "nodes", "words")
    },
    # Rows are wide, so keep batches small enough to fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Let AQE switch to a shuffle hash join and skip the sort when one side is small in every partition.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Almost all keys are unique, so the small first-level aggregation hash map would only overflow.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Per-document position sets are small, so buffer many before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
}
_LINE_FILE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
_SEARCH_CONF = {
    "spark.sql.parquet.compression.codec": "uncompressed",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

# Maps a list of lines to their bucket keys.
KeyExtractor = Callable[[list[str]], Keys]


def dedup_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    block_load: int = 1_000_000,
    edit_rate: float = 0.05,
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence in each duplicate group.

    Text is split on line feeds. Two lines are near duplicates if both have at least ``min_chars`` characters and their
    edit distance is at most ``edit_rate`` times the shorter length, or at most ``max_edits``. Lines shorter than
    ``min_chars`` must match exactly, since two edits could change them completely.
    Groups are connected components of near duplicates. Occurrences are ordered by ``doc_id``, then by line position.
    ``block_load`` limits the work per task on a skewed bucket and does not affect the result.

    Returns one row per input row with ``doc_id``, the non-blank line count ``n_lines``, the number of lines removed as
    exact (``n_exact``) or near (``n_near``) duplicates of a retained line, and the deduplicated ``text``.

    Blank lines are always kept. Null and empty texts are unchanged, and line length is unlimited. Null IDs sort last,
    and texts with the same ID are ordered by hash. Duplicate rows are treated as one document, and each gets the same
    result. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and below min_chars.")
    if not 0 <= edit_rate < 0.5:
        raise ValueError("edit_rate must lie in [0, 0.5).")
    lines = _lines(documents)
    with preferring(documents.sparkSession, _WORK_FILE_OPTIONS), Workspace() as work:
        duplicates = _find_duplicate_lines(
            lines,
            NearDuplicateCriteria(max_edits, edit_rate, min_chars),
            block_load,
            work,
        )
        hashed_lines = lines.select(f"{ROW_KEY_COLUMN}.*", "position", *_digest())
        occurrences = work.store(prefilter_by_keys(hashed_lines, duplicates, "mark"))
        groups = duplicates.filter(F.col("component").isNotNull())
        removals = materialize(_find_lines_to_remove(occurrences, groups, work))

    line_array = F.split("text", "\n")
    if stored_bytes(removals) <= _HASHED_BYTES * estimate_shuffle_partitions(
        removals
    ) and not fits_broadcast(removals):
        removals = removals.hint("shuffle_hash")
    with_removals = documents.select(row_key().alias(ROW_KEY_COLUMN), "text").join(
        removals, ROW_KEY_COLUMN, "left"
    )
    with_lines = with_removals.select("*", line_array.alias("pieces"))
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("pieces") - 1), "positions"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col("pieces")[position]),
        "\n",
    )
    return with_lines.select(
        f"{ROW_KEY_COLUMN}.doc_id",
        F.zeroifnull(F.array_size(F.filter("pieces", _is_non_blank)))
        .cast("long")
        .alias("n_lines"),
        F.zeroifnull("n_exact").alias("n_exact"),
        F.zeroifnull("n_near").alias("n_near"),
        F.when(F.col("positions").isNotNull(), deduplicated_text)
        .otherwise(F.col("text"))
        .alias("text"),
    )


def _is_non_blank(piece: Column) -> Column:
    """Return whether a line is non-blank. Checking the first character avoids a trimmed copy for most lines."""
    return (piece >= "!") | (F.ltrim(piece, F.lit(" \t\r\f\v")) != "")


def _lines(documents: DataFrame) -> DataFrame:
    lines = keyed_texts(documents).select(
        ROW_KEY_COLUMN, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    return lines.filter(_is_non_blank(F.col("line")))


def _digest() -> list[Column]:
    return [
        F.xxhash64(F.lit(seed), "line").alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    ]


def _find_duplicate_lines(
    lines: DataFrame, nearness: NearDuplicateCriteria, block_load: int, work: Workspace
) -> DataFrame:
    """Return the digest of each exact duplicate, and the digest and ``component`` of each near duplicate."""
    with Workspace() as join_workspace:
        with preferring(lines.sparkSession, _LINE_FILE_OPTIONS):
            distinct_lines = join_workspace.store(_distinct_lines(lines))
        indexed = distinct_lines.filter(F.col("size") >= nearness.min_chars)
        with Workspace() as search_workspace:
            candidates = union_by_name(
                _bucket_members(indexed, nearness, part, search_workspace)
                for part in _parts(indexed, nearness)
            )
            members = join_workspace.store(
                _merge_buckets(candidates, search_workspace)
            ).withColumn("load", _line_load(F.col("node")))
        node_lines = _reduce_partitions(indexed.select("node", "line"))
        edges = connect_in_tiles(
            members,
            node_lines,
            lambda rows: _build_pair_predicate(rows, nearness),
            block_load,
            join_workspace,
        )
        components = connected_components(edges)
        digests = _reduce_partitions(
            distinct_lines.select("node", "copied", *_DIGEST_COLUMNS)
        )
        near_duplicates = (
            prefilter_by_keys(digests, components, "node")
            .join(components, "node")
            .select(*_DIGEST_COLUMNS, "component")
        )
        return work.store(
            union_by_name(
                [near_duplicates, digests.filter("copied").select(_DIGEST_COLUMNS)]
            )
        )


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct ``line`` as binary, with its digest, ``size``, duplicate flag ``copied`` and ``node`` ID."""
    # Spark groups long binary values faster than long strings, and both hash the same.
    distinct = (
        lines.select(F.col("line").cast("binary"))
        .groupBy("line")
        .agg((F.count("*") > 1).alias("copied"))
    )
    # Sort by size so that searching an index partition can skip most Parquet pages outside its length range.
    sorted_lines = distinct.withColumn(
        "size", F.length(F.col("line").cast("string"))
    ).sortWithinPartitions("size")
    node = (
        F.shiftleft(F.ceil(2 * F.log2("size")), _SCALE_SHIFT)
        + F.monotonically_increasing_id()
    )
    return sorted_lines.select("*", node.alias("node"), *_digest())


def _line_load(node: Column) -> Column:
    """Estimate a line's load in a tile: its length rounded up to a power of sqrt(2), plus a fixed overhead."""
    return F.ceil(F.pow(2, F.shiftright(node, _SCALE_SHIFT) / 2)) + _LINE_LOAD


def _reduce_partitions(lines: DataFrame) -> DataFrame:
    """Coalesce ``lines``, since reading only a few columns or rows does not justify one task per file."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.coalesce(
        cores * (stored_bytes(lines) // (cores * _BYTES_PER_TASK) + 1)
    )


def _parts(indexed: DataFrame, nearness: NearDuplicateCriteria) -> list[IndexPartition]:
    """Plan index partitions that each fit in a key filter. Any corpus has at most a few hundred length classes."""
    length_class = (
        F.size(
            F.filter(
                F.lit(nearness.smallest_sizes),
                lambda min_size: min_size <= F.col("size"),
            )
        )
        - 1
    )
    class_counts = (
        _reduce_partitions(indexed)
        .groupBy("size")
        .count()
        .groupBy(length_class.alias("class"))
        .sum("count")
    )
    return nearness.parts(dict(class_counts.collect()), MAX_KEYS) or [
        IndexPartition(0, 0)
    ]


def _keys(batch: pa.RecordBatch, extract_keys: KeyExtractor) -> Keys:
    """Apply ``extract_keys`` to a batch's lines in chunks and concatenate the results."""
    chunk_keys, offset = [], 0
    for lines in iter_text_chunks(batch["line"]):
        row_indices, keys = extract_keys(lines)
        chunk_keys.append((row_indices + offset, keys))
        offset += len(lines)
    return concat_keys(chunk_keys)


def _bucket_members(
    indexed: DataFrame,
    nearness: NearDuplicateCriteria,
    part: IndexPartition,
    work: Workspace,
) -> DataFrame:
    """Return the indexed and probing lines of each bucket in ``part`` with a match, keyed by its smallest node ID."""
    min_size, max_size, max_probe_size = nearness.sizes_of(part)
    # An index partition has too few lines in each file to justify one task per file.
    cores = indexed.sparkSession.sparkContext.defaultParallelism
    n_tasks = cores * (part.n_keys * part.slices // (cores * _KEYS_PER_TASK) + 1)

    def build_line_postings(
        size_limit: int, extract_keys: KeyExtractor, flags: int
    ) -> DataFrame:
        lines = indexed.filter(F.col("size").between(min_size, size_limit)).select(
            "node", "line"
        )
        return build_postings(
            lines.coalesce(n_tasks), lambda batch: _keys(batch, extract_keys), flags
        )

    def extract_probe_keys(lines: list[str]) -> Keys:
        row_indices, keys = nearness.probe_keys(lines, part, index_filter)
        distinct_indices = distinct_row_indices(row_indices, keys)
        return row_indices[distinct_indices], keys[distinct_indices]

    with preferring(
        indexed.sparkSession, _SEARCH_CONF
    ), Workspace() as search_workspace:
        index = search_workspace.store(
            build_line_postings(
                max_size, lambda lines: nearness.segment_keys(lines, part), 0
            )
        )
        with key_filter(index, part.n_keys, search_workspace) as index_filter:
            probes = build_line_postings(
                max_probe_size, extract_probe_keys, _PROBE_FLAG
            )
            return work.store(
                _min_flags_per_node(meetings(index.unionByName(probes)), "first")
            )


def _min_flags_per_node(members: DataFrame, bucket_column: str) -> DataFrame:
    return members.groupBy(bucket_column, "node").agg(F.min("flags").alias("flags"))


def _merge_buckets(members: DataFrame, work: Workspace) -> DataFrame:
    """Merge buckets whose first nodes have the same smallest neighbour. Lines that shared a bucket still share one.

    Near duplicates match on most of their segments and would otherwise be shuffled and compared once per segment.
    """
    bucket_groups = (
        members.groupBy("node")
        .agg(F.min("first").alias("group"))
        .withColumnRenamed("node", "first")
    )
    # Materialize the lookup with one row per key so that Spark can split skewed keys on the other side of the join.
    return _min_flags_per_node(
        members.join(work.store(bucket_groups), "first"), "group"
    )


def _build_pair_predicate(
    rows: pa.Table, nearness: NearDuplicateCriteria
) -> PairPredicate:
    """Build a predicate that checks which pairs of ``rows`` are near-duplicate lines."""
    pairs = EditPairs(
        [line for lines in iter_text_chunks(rows["line"]) for line in lines]
    )
    allowed_edits = nearness.allowed_edits(pairs.sizes)
    return lambda left, right: pairs.within(
        left, right, np.minimum(allowed_edits[left], allowed_edits[right])
    )


def _find_lines_to_remove(
    occurrences: DataFrame, groups: DataFrame, work: Workspace
) -> DataFrame:
    """Return the line ``positions`` to remove and the exact and near-duplicate counts for each affected document."""
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("anonymous"), "doc_id", "text_hash", "position"
    )
    line_stats = occurrences.groupBy(_DIGEST_COLUMNS).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    duplicates = work.store(
        line_stats.join(groups, _DIGEST_COLUMNS, "left").filter(
            (F.col("copies") > 1) | F.col("component").isNotNull()
        )
    )
    near_duplicates = duplicates.filter(F.col("component").isNotNull())
    first_per_component = work.store(
        near_duplicates.groupBy("component").agg(F.min("first").alias("staying"))
    )
    canonical_lookup = join_lookup(
        near_duplicates, first_per_component, ["component"]
    ).unionByName(
        duplicates.filter(F.col("component").isNull()).withColumn(
            "staying", F.col("first")
        )
    )
    canonical_lookup = work.store(
        canonical_lookup.select(
            *_DIGEST_COLUMNS,
            "staying",
            (F.col("first") == F.col("staying")).alias("exact"),
        )
    )
    removals = join_lookup(occurrences, canonical_lookup, _DIGEST_COLUMNS).filter(
        sort_key != F.col("staying")
    )
    # Encode near duplicates as negative positions so one set holds both kinds and counts lines of duplicate rows once.
    signed_position = F.when(F.col("exact"), F.col("position")).otherwise(
        -1 - F.col("position")
    )
    n_near = F.size(F.filter("signed", lambda position: position < 0)).cast("long")
    per_document = removals.groupBy("doc_id", "text_hash").agg(
        F.collect_set(signed_position).alias("signed")
    )
    return per_document.select(
        F.struct("doc_id", "text_hash").alias(ROW_KEY_COLUMN),
        F.transform(
            "signed", lambda position: F.greatest(position, -1 - position)
        ).alias("positions"),
        (F.size("signed") - n_near).alias("n_exact"),
        n_near.alias("n_near"),
    )
