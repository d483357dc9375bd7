"""Migrate consultations, with their questions and answers, into consultation records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import answer_count, select_answer_fields
from pollferry.functions.consultations import (
    CLOSED_IN_CONSULTATIONS,
    UPLOADED_BY,
    consultation_id,
    group_type,
    kind,
    fanout_factor,
    question_id,
    question_type,
)
from pollferry.operators.current import consultation_key_col
from pollferry.operators.joins import FAN_OUT, SaltGrids, fan_out_join
from pollferry.schemas import CORES, CONSULTATION_KEY, QUESTIONS, RESPONSES
from pollferry.sources.export import Export
from pollferry.sources.formats import write_bulk_json
from pollferry.sources.storage import resolve_output_path

log = logging.getLogger(__name__)

# This schema stores a literal string as every question's order. ``keyed_consultations`` stores the actual number.
QUESTION_ORDER = "question_number"


def consultation_records(
    cores: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
    grids: SaltGrids | None = None,
) -> DataFrame:
    """Build one record per combination of core, owner, set, question and answer in a consultation.

    Arrays are exploded only after the joins to avoid shuffling the exploded rows.
    """
    core_lookup = cores.select(
        consultation_key_col(CORES),
        consultation_id(),
        F.col("displayName").alias("alias"),
        "title",
        "shortName",
        "type",
        "startDate",
        "endDate",
        "modifiedDate",
        kind(),
        "units",
        "totalFeedbacks",
        F.col("feedbackStatus").alias("status"),
        "owners",
        F.col("sets.order").alias("group_ids"),
        fanout_factor("consultations").alias(FAN_OUT),
    )
    question_lookup = questions.select(
        consultation_key_col(QUESTIONS),
        "question_text",
        question_type(CLOSED_IN_CONSULTATIONS),
    )
    answers = select_answer_fields("question_number", "answer_text")
    weighted_responses = responses.select(
        "_id", consultation_key_col(RESPONSES), answers, answer_count().alias(FAN_OUT)
    )
    combinations = (
        fan_out_join(
            weighted_responses,
            [core_lookup, question_lookup],
            [CONSULTATION_KEY],
            grids,
        )
        .select("*", F.inline("answers"))
        .withColumn("owner", F.explode("owners"))
        .withColumn("group_id", F.explode("group_ids"))
    )
    question = F.struct(
        question_id(CONSULTATION_KEY, "question_number").alias("id"),
        F.col("question_text").alias("text"),
        F.lit(QUESTION_ORDER).alias("order"),
        F.col("questionType").alias("type"),
        F.struct(F.col("answer_text").alias("text")).alias("answers"),
    )
    group = F.struct(
        F.col("group_id").alias("id"),
        group_type("group_ids", F.col("questionType")).alias("type"),
        question.alias("questions"),
    )
    return combinations.select(
        *core_lookup.drop(CONSULTATION_KEY, "owners", "group_ids", FAN_OUT).columns,
        F.struct(F.col("owner").alias("name")).alias("author"),
        group.alias("groups"),
        F.struct(F.lit(UPLOADED_BY).alias("uploadedBy")).alias("audit"),
    )


def migrate_consultations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Migrate consultations into consultation records, as JSON Lines. Overwrites ``output`` and logs the schema."""
    export = Export(spark, source)
    records = consultation_records(export.cores, export.responses, export.questions)
    log.info("schema of the consultation records:\n%s", records.schema.treeString())
    return write_bulk_json(
        records, resolve_output_path(spark, source, output), replace=True, files=files
    )
