"""Streaming response activity metrics: daily counts and submission bursts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pollferry.functions.answers import attachment_count
from pollferry.functions.dates import created_day, created_second
from pollferry.functions.lists import list_length, drop_nulls
from pollferry.operators.current import deduplicate_responses
from pollferry.schemas import (
    ANSWERS_FIELD,
    INTEGER,
    CONSULTATION_KEY,
    TEXT,
    struct_type,
    responses_with_answer_fields,
)
from pollferry.sources.export import Export
from pollferry.sources.keyed_table import KeyedTable
from pollferry.sources.storage import child, resolve_output_path
from pollferry.streaming.runner import cached, upsert_stream, run_stream

# Inactivity gap that ends a session. Not a job parameter, because slots persisted by earlier runs depend on it.
SESSION_GAP_SECONDS = 1_800

# A consultation's bursts (at most 48 per day) are stored in one row so that a batch replaces them atomically.
BURST_SCHEMA = struct_type(first_second=INTEGER, last_second=INTEGER, responses=INTEGER)
BURST_TABLE_SCHEMA = struct_type(consultation_key=TEXT, bursts=ArrayType(BURST_SCHEMA))


def aggregate_daily_counts(responses: DataFrame) -> DataFrame:
    """Count distinct responses and their answers and attachments per consultation and UTC day (batch or streaming)."""
    deduplicated = deduplicate_responses(
        responses,
        list_length(drop_nulls(ANSWERS_FIELD)).alias("answers"),
        attachment_count().alias("attachments"),
    )
    return deduplicated.groupBy(
        CONSULTATION_KEY, created_day("_id").alias("submitted_on")
    ).agg(
        F.count("*").alias("responses"),
        F.sum("answers").alias("answers"),
        F.sum("attachments").alias("attachments"),
    )


def aggregate_activity_slots(responses: DataFrame) -> DataFrame:
    """Count distinct responses per consultation and time slot, with the first and last submission times.

    Slots are ``SESSION_GAP_SECONDS`` long, so a slot's responses belong to one session regardless of late data.
    Unlike a session window, this needs no watermark and spreads a hot consultation key across many tasks.
    """
    events = deduplicate_responses(
        responses, created_second("_id").alias("second")
    ).dropna(subset=CONSULTATION_KEY)
    return events.groupBy(
        CONSULTATION_KEY, F.floor(F.col("second") / SESSION_GAP_SECONDS).alias("slot")
    ).agg(
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        F.count("*").alias("responses"),
    )


def merge_slots_into_bursts(slots: DataFrame, min_responses: int) -> DataFrame:
    """Sessionize slots by inactivity gap and return the sessions with at least ``min_responses`` responses.

    Each consultation's window partition has at most 48 slots per day, regardless of response volume.
    """
    window = Window.partitionBy(CONSULTATION_KEY).orderBy("slot")
    is_new_session = (
        F.col("first_second") - F.lag("last_second").over(window) >= SESSION_GAP_SECONDS
    )
    sessions = (
        slots.withColumn("after_pause", is_new_session)
        .withColumn("run", F.count_if("after_pause").over(window))
        .groupBy(CONSULTATION_KEY, "run")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.sum("responses").alias("responses"),
        )
    )
    return sessions.filter(F.col("responses") >= min_responses).drop("run")


def stream_daily_responses(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain daily counts of responses, answers and attachments per consultation in ``output/table``."""
    counts = aggregate_daily_counts(
        Export(spark, source).stream_responses(
            files_per_batch, responses_with_answer_fields("nameAttachment")
        )
    )
    return upsert_stream(
        counts,
        [CONSULTATION_KEY, "submitted_on"],
        resolve_output_path(spark, source, output),
        every_seconds,
    )


def stream_submission_bursts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
    min_responses: int = 3,
) -> DataFrame:
    """Detect submission bursts per consultation as responses arrive, which may indicate a campaign or a bot.

    Each micro-batch upserts the activity slots in ``output/table``, then recomputes the bursts of the affected
    consultations in ``output/bursts``. Use ``read_current_bursts`` to read them at any time.
    """
    folder = resolve_output_path(spark, source, output)
    slot_stream = aggregate_activity_slots(
        Export(spark, source).stream_responses(files_per_batch)
    )
    slot_table = KeyedTable(
        spark, child(folder, "table"), slot_stream.schema, [CONSULTATION_KEY, "slot"]
    )
    burst_table = _open_burst_table(spark, folder)

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        with cached(batch) as updated_slots:
            slot_table.upsert(updated_slots, batch_number)
            bursts = merge_slots_into_bursts(
                slot_table.read(as_of=batch_number).join(
                    updated_slots, CONSULTATION_KEY, "left_semi"
                ),
                min_responses,
            )
            burst_table.upsert(
                bursts.groupBy(CONSULTATION_KEY).agg(
                    F.collect_list(F.struct(*BURST_SCHEMA.names)).alias("bursts")
                ),
                batch_number,
            )

    run_stream(slot_stream, folder, process_batch, every_seconds, mode="update")
    return read_current_bursts(spark, folder)


def read_current_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Read the bursts that ``stream_submission_bursts`` has written to ``output``, even while it is running."""
    return (
        _open_burst_table(spark, output)
        .read()
        .select(CONSULTATION_KEY, F.inline("bursts"))
    )


def _open_burst_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, child(folder, "bursts"), BURST_TABLE_SCHEMA, [CONSULTATION_KEY]
    )
