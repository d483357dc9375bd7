"""Build the copy manifest for uploaded files and detect target path collisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import select_answer_fields
from pollferry.functions.attachments import attachment_path, attachment_paths
from pollferry.functions.text import fingerprint
from pollferry.operators.current import consultation_key_col
from pollferry.schemas import CONSULTATION_KEY, RESPONSES
from pollferry.sources.export import Export
from pollferry.sources.formats import write_json
from pollferry.sources.storage import resolve_output_path


def build_copy_manifest(responses: DataFrame) -> DataFrame:
    """Return one row per uploaded file, with its three target paths."""
    return _extract_uploads(
        responses, "source_language", F.col("source_language").alias("language")
    ).select(
        F.col("_id").alias("feedbackId"),
        "answer_pos",
        "name",
        "language",
        *attachment_paths(CONSULTATION_KEY, "name")
    )


def find_path_collisions(responses: DataFrame) -> DataFrame:
    """Find upload paths shared by multiple responses. Paths omit the response id, so files would be overwritten."""
    uploads = _extract_uploads(
        responses, "answer_text", fingerprint(F.col("answer_text")).alias("text")
    )
    return (
        uploads.filter(F.col(CONSULTATION_KEY).isNotNull())
        .groupBy(attachment_path(CONSULTATION_KEY, "name").alias("path"))
        .agg(
            F.count_distinct("_id").alias("responses"),
            F.count("*").alias("claims"),
            F.count_distinct("text").alias("distinct_texts"),
            F.min("_id").alias("first_feedback_id"),
            F.max("_id").alias("last_feedback_id"),
        )
        .filter(F.col("responses") > 1)
    )


def attachment_copy_manifest(
    spark: SparkSession, source: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Write the copy manifest as JSON lines, listing each uploaded file once with its three target paths."""
    manifest = build_copy_manifest(Export(spark, source).responses)
    return write_json(
        manifest, resolve_output_path(spark, source, output), replace=replace
    )


def attachment_path_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find target paths shared by multiple responses, whose files would overwrite each other."""
    return find_path_collisions(Export(spark, source).responses)


def _extract_uploads(
    responses: DataFrame, field: str, derived_col: Column
) -> DataFrame:
    """Return one row per answer that has an attachment, with ``derived_col`` computed from the answer's ``field``.

    Answers without an attachment are filtered out before the shuffle.
    """
    answers = responses.select(
        "_id",
        consultation_key_col(RESPONSES),
        F.posexplode(select_answer_fields("nameAttachment", field)).alias(
            "index", "answer"
        ),
    ).select(
        "_id", CONSULTATION_KEY, (F.col("index") + 1).alias("answer_pos"), "answer.*"
    )
    uploads = answers.filter(F.col("nameAttachment").isNotNull())
    return uploads.select(
        "_id",
        CONSULTATION_KEY,
        "answer_pos",
        F.col("nameAttachment").alias("name"),
        derived_col,
    ).distinct()
