"""Streaming response totals, updated incrementally from the change log."""

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pollferry.functions.answers import answer_count
from pollferry.operators.current import DELETE, consultation_key_col
from pollferry.operators.selection import deduplicate_within_batches
from pollferry.schemas import INTEGER, CONSULTATION_KEY, RESPONSES, TEXT, struct_type
from pollferry.sources.export import Export
from pollferry.sources.storage import child, get_or_create_marker, resolve_output_path
from pollferry.streaming.runner import upsert_stream

# One version of a response. Versions are ordered by (changed, change_id), so the exported one sorts before any change.
VERSION_SCHEMA = struct_type(
    changed=INTEGER,
    change_id=INTEGER,
    consultation_key=TEXT,
    live=INTEGER,
    answers=INTEGER,
)
# Per-bucket state, serialised as JSON: the id, exported flag and latest version of each response.
STATE_SCHEMA = struct_type(responses=TEXT)
TOTALS_SCHEMA = struct_type(
    consultation_key=TEXT, exported=INTEGER, live=INTEGER, live_answers=INTEGER
)

# Each state function call costs about as much as processing a hundred ids, so state is keyed by bucket instead of id.
IDS_PER_BUCKET = 128
MIN_BUCKETS = 2**12


def aggregate_live_totals(
    responses: DataFrame, changes: DataFrame, num_buckets: int = MIN_BUCKETS
) -> DataFrame:
    """Aggregate per-consultation totals from streams of exported responses and change events.

    The state holds each response's latest version. A newer version retracts the old contribution and adds its own.
    Ids are hashed into ``num_buckets`` buckets, and a micro-batch reads and writes only the buckets containing its ids.
    The bucket count must not change when resuming from a checkpoint.
    """
    response_cols = [
        "_id",
        consultation_key_col(RESPONSES),
        answer_count().alias("answers"),
    ]
    exported_df = responses.select(
        *response_cols, F.lit(0).alias("change_id"), F.lit(1).alias("live")
    )
    live_col = (~F.col("operation").eqNullSafe(DELETE)).cast("int").alias("live")
    changed_df = changes.select(*response_cols, "change_id", live_col)
    versions_df = deduplicate_within_batches(exported_df, "_id").withColumn(
        "changed", F.lit(0)
    )
    versions_df = versions_df.unionByName(
        deduplicate_within_batches(changed_df, "_id", "change_id").withColumn(
            "changed", F.lit(1)
        )
    )
    bucket_col = F.pmod(F.xxhash64("_id"), F.lit(num_buckets)).alias("bucket")
    deltas = versions_df.select(bucket_col, "_id", *VERSION_SCHEMA.names).groupBy(
        "bucket"
    )
    deltas = deltas.applyInPandasWithState(
        _compute_bucket_deltas,
        TOTALS_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deltas.groupBy(CONSULTATION_KEY).agg(
        *[
            F.sum(name).alias(name)
            for name in TOTALS_SCHEMA.names
            if name != CONSULTATION_KEY
        ]
    )


def stream_live_response_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain per-consultation response totals from the change stream, handling deletes, key changes and late data.

    Totals are upserted into ``output/table``. The first run also ingests the exported responses and sets the bucket count.
    """
    export = Export(spark, source)
    output_dir = resolve_output_path(spark, source, output)
    responses = export.stream_responses()
    changes = export.stream_changes(files_per_batch)
    num_buckets = int(
        get_or_create_marker(
            spark,
            child(output_dir, "_buckets"),
            lambda: str(_estimate_bucket_count(export)),
        )
    )
    totals_df = upsert_stream(
        aggregate_live_totals(responses, changes, num_buckets),
        [CONSULTATION_KEY],
        output_dir,
        every_seconds,
    )
    return totals_df.where((F.col("exported") > 0) | (F.col("live") > 0))


def _estimate_bucket_count(export: Export) -> int:
    """Estimate the number of state buckets from the current row counts, assuming all ids are distinct."""
    responses = (
        export.responses
        if export.has_table(RESPONSES.name)
        else export.file_lines(RESPONSES)
    )
    return max(
        MIN_BUCKETS, (responses.count() + export.changes.count()) // IDS_PER_BUCKET
    )


def _compute_bucket_deltas(
    _: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply incoming response versions to one bucket's state and yield the signed deltas to the totals."""
    state_by_id = (
        {_id: entry for _id, *entry in json.loads(state.get[0])} if state.exists else {}
    )
    previous_versions, deltas = {}, []
    for _, _id, *version in (
        row for pdf in arrivals for row in pdf.to_numpy().tolist()
    ):
        is_exported, *latest = state_by_id.get(_id, (0,))
        is_change, _, key, _, _ = version
        if not is_change and not is_exported:
            is_exported = 1
            deltas.append((key, 1, 0, 0))
        if version[:2] > latest[:2]:
            previous_versions.setdefault(_id, latest)
            latest = version
        state_by_id[_id] = (is_exported, *latest)
    for _id, previous in previous_versions.items():
        signed_versions = (
            [(state_by_id[_id][1:], 1), (previous, -1)]
            if previous
            else [(state_by_id[_id][1:], 1)]
        )
        deltas += [
            (key, 0, sign, sign * num_answers)
            for (_, _, key, is_live, num_answers), sign in signed_versions
            if is_live
        ]
    state.update(
        (
            json.dumps(
                [(_id, *entry) for _id, entry in state_by_id.items()],
                separators=(",", ":"),
            ),
        )
    )
    if deltas:
        yield pd.DataFrame(deltas, columns=TOTALS_SCHEMA.names)
