"""Exact text deduplication using a tree merge of sorted digest runs.

Each input partition sorts its digests into runs. Merge rounds follow a binomial tree of radix ``fan_in``: that many
adjacent nodes (the ``holder`` column) range-partition their runs by digest and shuffle them, so that each merges one
range from all of them. A node's range shrinks as fast as its set of input partitions grows, so no run gets much longer
than that of a single partition. A text takes one entry per run, however many duplicates it has.

Entries are merged only if their SHA-256, length and independent 64-bit checksum all match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollferry.llm.rows import ROW_KEY_COLUMN, keyed_texts, select_rows_by_key
from pollferry.operators.joins import join_lookup
from pollferry.sources.scratch import materialize

# The sort key of an entry: the concatenated SHA-256, length and checksum of its text.
_IDENTITY_BYTES = 32 + 4 + 8
_ENTRY_DTYPE = np.dtype(
    [
        ("identity", f"S{_IDENTITY_BYTES}"),
        ("rank", "i8"),
        ("named", "?"),
        ("copies", "i8"),
    ]
)
_RUNS_SCHEMA = "holder long, digest_range long, run binary"
_MAX_RANK = np.iinfo(np.int64).max
_RANGE_BYTES = 4


def find_exact_duplicates(
    documents: DataFrame, keep: str = "smallest", fan_in: int = 4
) -> DataFrame:
    """Group identical texts and select the document to keep from each group: the ``smallest`` or ``largest`` id.

    Returns one row per input row with its key ``row``, ``doc_id``, the group's ``keep_id`` and row count
    ``group_size``, a ``kept`` flag and ``text_sha256``. Only digests are shuffled, never texts.

    Null text is treated as empty; texts may be of any length. A null id is kept only if all ids in its group are null.
    Duplicate rows each count towards ``group_size`` and get the same ``kept`` value. Other columns are ignored. Empty
    input gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}.")
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    # The merge keeps the minimum rank. Bitwise NOT reverses the id order without overflow.
    rank_fn = F.bitwise_not if keep == "largest" else F.col
    collision_checks = [
        F.lpad(F.hex(F.octet_length("text")), 8, "0"),
        F.lpad(F.hex(f"{ROW_KEY_COLUMN}.text_hash"), 16, "0"),
    ]
    identity = F.unhex(F.concat(F.sha2("text", 256), *collision_checks)).alias(
        "identity"
    )
    digests = materialize(
        keyed_texts(documents).select(
            ROW_KEY_COLUMN, identity, F.spark_partition_id().alias("holder")
        )
    )

    entries = digests.select(
        "holder", "identity", rank_fn(f"{ROW_KEY_COLUMN}.doc_id").alias("rank")
    )
    groups = materialize(_find_duplicate_groups(entries, fan_in))
    doc_id = F.col(f"{ROW_KEY_COLUMN}.doc_id")
    keep_id = F.when(F.col("copies").isNotNull(), rank_fn("rank")).otherwise(doc_id)
    return join_lookup(digests, groups, ["identity"], "left").select(
        ROW_KEY_COLUMN,
        doc_id,
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        doc_id.eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex(F.substring("identity", 1, 32))).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return exactly one row per distinct text, with all its columns, as selected by ``find_exact_duplicates``."""
    return select_rows_by_key(
        documents, find_exact_duplicates(documents, keep).filter("kept")
    )


def _find_duplicate_groups(entries: DataFrame, fan_in: int) -> DataFrame:
    """Return the ``identity``, minimum ``rank`` and number of ``copies`` of every duplicated text."""
    n_partitions = (entries.agg(F.max("holder")).first()[0] or 0) + 1
    runs = entries.mapInArrow(
        lambda batches: _build_initial_runs(batches, fan_in), _RUNS_SCHEMA
    )
    n_ranges = fan_in
    while n_ranges < n_partitions:
        n_ranges *= fan_in
        runs = _run_merge_round(runs, fan_in, n_ranges)
    return runs.groupBy("holder", "digest_range").applyInArrow(
        _merge_final_runs, "identity binary, rank long, copies long"
    )


def _build_initial_runs(
    batches: Iterator[pa.RecordBatch], fan_in: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.ones(len(batch), _ENTRY_DTYPE)
        entries["identity"] = batch["identity"].to_pylist()
        entries["rank"] = batch["rank"].fill_null(_MAX_RANK).to_numpy()
        entries["named"] = batch["rank"].is_valid().to_numpy(zero_copy_only=False)
        partition_ids = batch["holder"].to_numpy()
        for partition_id in np.unique(partition_ids).tolist():
            yield from _partition_run(
                _merge_runs(entries[partition_ids == partition_id]),
                partition_id // fan_in,
                fan_in,
            ).to_batches()


def _run_merge_round(runs: DataFrame, fan_in: int, n_ranges: int) -> DataFrame:
    def merge_and_partition(received: pa.Table) -> pa.Table:
        return _partition_run(
            _merge_runs(_entries(received)),
            received["holder"][0].as_py() // fan_in,
            n_ranges,
        )

    return runs.groupBy("holder", "digest_range").applyInArrow(
        merge_and_partition, _RUNS_SCHEMA
    )


def _merge_final_runs(received: pa.Table) -> pa.Table:
    run = _merge_runs(_entries(received))
    duplicates = run[run["copies"] > 1]
    identities = [
        identity.ljust(_IDENTITY_BYTES, b"\0")
        for identity in duplicates["identity"].tolist()
    ]
    ranks = pa.array(duplicates["rank"].copy(), mask=~duplicates["named"])
    return pa.table(
        {
            "identity": pa.array(identities, pa.binary()),
            "rank": ranks,
            "copies": duplicates["copies"].copy(),
        }
    )


def _entries(received: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(received["run"].to_pylist()), _ENTRY_DTYPE)


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge entries into one sorted run with one entry per text. The stable sort detects and merges presorted runs."""
    sorted_entries = entries[np.argsort(entries["identity"], kind="stable")]
    group_starts = np.flatnonzero(
        np.r_[True, sorted_entries["identity"][1:] != sorted_entries["identity"][:-1]]
    )
    run = sorted_entries[group_starts]
    run["rank"] = np.minimum.reduceat(sorted_entries["rank"], group_starts)
    run["named"] = np.logical_or.reduceat(sorted_entries["named"], group_starts)
    run["copies"] = np.add.reduceat(sorted_entries["copies"], group_starts)
    return run


def _partition_run(run: np.ndarray, node_id: int, n_ranges: int) -> pa.Table:
    """Partition a sorted run into ``n_ranges`` equal-width digest ranges for the next merge round."""
    prefixes = run["identity"].astype(f"S{_RANGE_BYTES}").view(">u4").astype(np.int64)
    range_ids, starts = np.unique(
        prefixes * n_ranges >> 8 * _RANGE_BYTES, return_index=True
    )
    chunks = [chunk.tobytes() for chunk in np.split(run, starts[1:])]
    return pa.table(
        {
            "holder": np.full(len(chunks), node_id),
            "digest_range": range_ids,
            "run": chunks,
        }
    )
