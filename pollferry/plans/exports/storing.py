"""Write responses for downstream consumers, as JSON documents or a flat table of answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import answers_with_position
from pollferry.functions.dates import created_month
from pollferry.operators.current import deduplicate_responses
from pollferry.operators.sizing import repartition_small_input
from pollferry.schemas import ANSWER_SCHEMA, CONSULTATION_KEY
from pollferry.sources.export import Export, write_documents
from pollferry.sources.formats import write_parquet
from pollferry.sources.storage import resolve_output_path


def response_json_round_trip(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files: int | None = None,
    keep_nulls: bool = False,
) -> DataFrame:
    """Export the responses as JSON Lines for a document store, then read them back. Overwrites ``output``."""
    responses = repartition_small_input(Export(spark, source).responses)
    path = resolve_output_path(spark, source, output)
    reloaded = write_documents(
        responses, path, replace=True, files=files, keep_nulls=keep_nulls
    )
    return reloaded.withColumnRenamed("_id", "document_id")


def explode_distinct_answers(responses: DataFrame) -> DataFrame:
    """Return one row per non-null answer of each distinct response, with its submission month."""
    answers = deduplicate_responses(
        responses, answers_with_position(*ANSWER_SCHEMA.names)
    ).select("_id", CONSULTATION_KEY, F.inline("answers"))
    return answers.select(
        F.col("_id").alias("feedback_id"),
        "answer_pos",
        created_month("_id").alias("submitted_month"),
        CONSULTATION_KEY,
        "question_number",
        "answer_text",
        "translated_answer",
        "source_language",
        F.col("nameAttachment").alias("attachment_name"),
        F.col("group").alias("pool_id"),
        F.col("main_sentiment_en.type").alias("sentiment"),
        F.col("main_sentiment_en.score").alias("sentiment_score"),
    )


def write_answer_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all answers to a flat Parquet table partitioned by submission month. Overwrites ``output``."""
    # Rebalancing coalesces a low-volume month into one file and splits a high-volume month across tasks.
    answers = explode_distinct_answers(Export(spark, source).responses).hint(
        "rebalance", "submitted_month"
    )
    return write_parquet(
        answers,
        resolve_output_path(spark, source, output),
        replace=True,
        folders_by="submitted_month",
    )
