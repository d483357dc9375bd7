"""Apply the change log to stored responses and the user records derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from pollferry.functions.consultations import case_question_number, consultation_id
from pollferry.operators.current import (
    deduplicate_responses,
    get_latest_changes,
    consultation_key_col,
)
from pollferry.operators.joins import join_lookup
from pollferry.operators.selection import union_by_name
from pollferry.plans.migrations.users import (
    user_answers_column,
    respondent_columns,
    user_fields,
)
from pollferry.schemas import CORES, INTEGER, CONSULTATION_KEY, RESPONSES, struct_type
from pollferry.sources.export import Export
from pollferry.sources.formats import write_json
from pollferry.sources.keyed_table import KeyedTable
from pollferry.sources.storage import resolve_output_path

# Per-id state for tables updated from the change log. Deleted ids are kept as tombstones to reject stale changes.
CHANGE_STATE_SCHEMA = struct_type(change_id=INTEGER, deleted=BooleanType())


def with_initial_change_state(documents: DataFrame) -> DataFrame:
    """Add the initial change state to exported documents: ``change_id`` is null and ``deleted`` is false."""
    return documents.withColumns(
        {"change_id": F.lit(None).cast(INTEGER), "deleted": F.lit(False)}
    )


def filter_newer_changes(changes: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Return the changes that are newer than the stored state, with the row each one replaces as ``old``.

    ``changes`` must have one row per id. The stored rows are first semi-joined to the changed ids, which avoids
    shuffling them when the change set is small.
    """
    affected_rows = stored_rows.join(changes.select("_id"), "_id", "left_semi").select(
        "_id", F.struct("*").alias("old")
    )
    is_newer = F.col("old.change_id").isNull() | (
        F.col("change_id") > F.col("old.change_id")
    )
    return changes.join(affected_rows, "_id", "left").filter(is_newer)


def open_response_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the response table at ``path``, keyed by document id and including tombstones."""
    return KeyedTable(
        spark, path, StructType([*RESPONSES.schema, *CHANGE_STATE_SCHEMA]), ["_id"]
    )


def merge_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Merge a change log batch into a response table. The merge is idempotent and accepts batches in any order."""
    applied_changes = (
        table.read().filter(F.col("change_id").isNotNull()).select("_id", "change_id")
    )
    table.upsert(
        filter_newer_changes(
            get_latest_changes(changes, *RESPONSES.body.names), applied_changes
        )
    )


def read_live_responses(table: KeyedTable) -> DataFrame:
    """Read the non-deleted documents of a response table, each with the id of its last applied change."""
    live_responses = table.read().filter(~F.col("deleted"))
    return live_responses.select(
        F.col("_id").alias("document_id"),
        *RESPONSES.body.names,
        F.col("change_id").alias("last_change_id")
    )


def merge_response_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the change log into the response table at ``output``, and return the non-deleted responses.

    If the table does not exist, it is initialized from the exported responses.
    """
    export = Export(spark, source)
    table = open_response_table(spark, resolve_output_path(spark, source, output))
    table.create(with_initial_change_state(export.responses.dropDuplicates(["_id"])))
    merge_changes(table, export.changes)
    return read_live_responses(table)


def compute_user_record_deltas(
    cores: DataFrame, responses: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the user records whose row count is affected by ``changes``, with the net difference as ``delta``.

    Each record includes its response id, so only the before and after images of changed responses are migrated.
    Cores that produce identical records are pre-aggregated into a count before the join.
    """
    exported_responses = deduplicate_responses(
        responses, "user_info", user_answers_column()
    )
    before = exported_responses.join(
        changes.select("_id").distinct(), "_id", "left_semi"
    )
    after = get_latest_changes(
        changes, consultation_key_col(RESPONSES), "user_info", user_answers_column()
    ).filter(~F.col("deleted"))
    signed_rows = union_by_name(
        [before.withColumn("sign", F.lit(-1)), after.withColumn("sign", F.lit(1))]
    ).select("_id", CONSULTATION_KEY, *respondent_columns(), "answers", "sign")
    consultation_counts = cores.groupBy(
        consultation_key_col(CORES), consultation_id(), case_question_number()
    ).count()
    return (
        join_lookup(signed_rows, consultation_counts, [CONSULTATION_KEY], unique=False)
        .select("*", F.inline("answers"))
        .groupBy(*user_fields())
        .agg(F.sum(F.col("sign") * F.col("count")).alias("delta"))
        .filter(F.col("delta") != 0)
    )


def refresh_users_after_changes(
    spark: SparkSession, source: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Write the user records to add and remove as a result of source changes, as JSON lines."""
    export = Export(spark, source)
    deltas = compute_user_record_deltas(export.cores, export.responses, export.changes)
    return write_json(
        deltas, resolve_output_path(spark, source, output), replace=replace
    )
