"""Streaming version of the feedback migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from pollferry.functions.answers import case_answer, answers_with_position
from pollferry.functions.attachments import attachment_path
from pollferry.functions.consultations import (
    case_question_number,
    consultation_id,
    kind,
    question_type,
)
from pollferry.functions.respondents import country, language
from pollferry.operators.current import (
    get_latest_cores,
    get_latest_questions,
    deduplicate_responses,
)
from pollferry.operators.joins import FAN_OUT, BatchKeyCountCache, join_lookup
from pollferry.operators.sizing import fits_broadcast
from pollferry.schemas import CONSULTATION_KEY, QUESTION_KEY, TEXT, struct_type
from pollferry.sources.export import Export
from pollferry.sources.formats import read_parquet, write_parquet
from pollferry.sources.storage import child, make_folder, resolve_output_path
from pollferry.streaming.runner import batch_folder, cached, run_stream

FEEDBACK_RECORD_SCHEMA = struct_type(
    feedbackId=TEXT,
    answer_pos=IntegerType(),
    consultationId=TEXT,
    kind=TEXT,
    questionId=TEXT,
    questionType=TEXT,
    answer_text=TEXT,
    englishText=TEXT,
    language=TEXT,
    country=TEXT,
    userId=TEXT,
    originalFilePath=TEXT,
)


def stream_feedbacks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Migrate incoming responses to ``output/records`` exactly once, writing one feedback record per answer.

    The core and question lookups are loaded once per run and are not refreshed.
    """
    export = Export(spark, source)
    folder = resolve_output_path(spark, source, output)
    records_path = make_folder(spark, child(folder, "records"))
    response_stream = deduplicate_responses(
        export.stream_responses(files_per_batch),
        language(),
        country(),
        answers_with_position(
            "question_number", "answer_text", "translated_answer", "nameAttachment"
        ),
    )
    with (
        cached(
            get_latest_cores(
                export.cores, consultation_id(), kind(), case_question_number()
            )
        ) as cores,
        cached(get_latest_questions(export.questions, question_type())) as questions,
    ):

        def process_batch(batch: DataFrame, batch_number: int) -> None:
            path = batch_folder(records_path, batch_number)
            if fits_broadcast(cores) and fits_broadcast(questions):
                write_parquet(
                    _records(_join_lookups_sequentially(batch, cores, questions)),
                    path,
                    replace=True,
                )
                return
            with (
                cached(batch) as responses,
                cached(_count_answers_per_question(responses)) as counts,
            ):
                joined = _join_large_lookups(
                    responses, counts, cores, questions, child(folder, "lookups")
                )
                write_parquet(_records(joined), path, replace=True)

        run_stream(response_stream, folder, process_batch, every_seconds)
    return read_parquet(spark, records_path, FEEDBACK_RECORD_SCHEMA).select(
        *FEEDBACK_RECORD_SCHEMA.names
    )


def _join_large_lookups(
    responses: DataFrame,
    counts: DataFrame,
    cores: DataFrame,
    questions: DataFrame,
    folder: str,
) -> DataFrame:
    """Join each answer to its core and question, shuffling the batch at most once.

    The per-question answer ``counts`` identify the required lookup rows and the hot keys. If the matching cores are
    too large to broadcast, they are joined to the distinct (consultation, question number) keys, not the responses.
    """
    batch_cores = _materialize_matching_rows(
        cores, counts.select(CONSULTATION_KEY).distinct(), child(folder, "cores")
    )
    keys = counts.select(*QUESTION_KEY)
    if fits_broadcast(batch_cores):
        batch_questions = _materialize_matching_rows(
            questions, keys, child(folder, "questions")
        )
        return _join_lookups_sequentially(
            responses, batch_cores, batch_questions, BatchKeyCountCache(counts)
        )
    enriched_keys = cores.join(
        keys.join(questions, list(QUESTION_KEY), "left"), CONSULTATION_KEY
    )
    combined_lookup = write_parquet(
        _with_number_key(enriched_keys).drop("question_number"),
        child(folder, "keys"),
        replace=True,
    )
    answers = _with_number_key(_inline_answers(responses))
    key_counts = BatchKeyCountCache(_with_number_key(counts))
    return join_lookup(
        answers, combined_lookup, [CONSULTATION_KEY, "number_key"], keys_like=key_counts
    )


def _join_lookups_sequentially(
    responses: DataFrame,
    cores: DataFrame,
    questions: DataFrame,
    key_counts: BatchKeyCountCache | None = None,
) -> DataFrame:
    """Join cores, then questions. Runs per micro-batch because hot keys could not be salted in a streaming join."""
    answers = _inline_answers(join_lookup(responses, cores, [CONSULTATION_KEY]))
    return join_lookup(
        answers,
        questions,
        QUESTION_KEY,
        "left",
        keys_like=key_counts or _explode_answer_keys(responses),
    )


def _materialize_matching_rows(
    lookup: DataFrame, keys: DataFrame, path: str
) -> DataFrame:
    """Materialize the lookup rows matching a batch's distinct ``keys``, which are often few enough to broadcast."""
    return write_parquet(
        lookup.join(keys, keys.columns, "left_semi"), path, replace=True
    )


def _records(answers: DataFrame) -> DataFrame:
    fields = {
        "feedbackId": F.col("_id"),
        "questionId": F.col("question_number"),
        "englishText": F.col("translated_answer"),
        "userId": case_answer(F.col("question_number"), F.col("answer_text")),
        "originalFilePath": attachment_path(CONSULTATION_KEY, "nameAttachment"),
    }
    return answers.withColumns(fields).select(*FEEDBACK_RECORD_SCHEMA.names)


def _inline_answers(responses: DataFrame) -> DataFrame:
    return responses.select("*", F.inline("answers")).drop("answers")


def _with_number_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key for the question number, so that answers without one still match their core."""
    return df.withColumn(
        "number_key", F.coalesce(F.concat(F.lit("#"), "question_number"), F.lit(""))
    )


def _count_answers_per_question(responses: DataFrame) -> DataFrame:
    return (
        _explode_answer_keys(responses)
        .groupBy(*QUESTION_KEY)
        .agg(F.count("*").alias(FAN_OUT))
    )


def _explode_answer_keys(responses: DataFrame) -> DataFrame:
    return responses.select(
        CONSULTATION_KEY, F.explode("answers.question_number").alias("question_number")
    )
