"""Build one nested document per response."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import answer_values, answers_with_position
from pollferry.functions.attachments import attachment_path
from pollferry.functions.consultations import consultation_id, kind, question_type
from pollferry.functions.lists import drop_nulls
from pollferry.functions.respondents import full_name, language, user_type
from pollferry.operators.current import (
    get_latest_cores,
    get_latest_questions,
    deduplicate_responses,
    consultation_key_col,
)
from pollferry.operators.joins import salted_join
from pollferry.operators.selection import union_by_name
from pollferry.operators.sizing import fits_broadcast
from pollferry.schemas import CONSULTATION_KEY, RESPONSES
from pollferry.sources.export import Export
from pollferry.sources.formats import write_json
from pollferry.sources.storage import resolve_output_path


def nest_feedbacks(
    cores: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return each response that has a matching core, with its answers, their questions and its attachments.

    If the core and question lookup is too large to broadcast, it is joined to just the responses' ids, keys and
    question numbers. The full answers are never exploded, and their texts are shuffled once, by response id.
    """
    answers = answers_with_position(
        "question_number", "answer_text", "translated_answer", "nameAttachment"
    )
    unique_responses = deduplicate_responses(
        responses, language(), full_name(), user_type(), answers
    )
    details = _build_details_lookup(cores, questions)
    if fits_broadcast(details):
        enriched = unique_responses.join(
            F.broadcast(_collect_details(details, CONSULTATION_KEY)), CONSULTATION_KEY
        )
    else:
        response_details = salted_join(
            _extract_lookup_keys(responses),
            details,
            [CONSULTATION_KEY, "about"],
            unique=True,
        )
        enriched = unique_responses.join(
            _collect_details(response_details, "_id"), "_id"
        )

    def build_answer(answer: Column) -> Column:
        question = F.try_element_at("questions", answer["question_number"])
        return F.struct(
            answer["question_number"].alias("questionId"),
            question["question_text"].alias("questionText"),
            question["questionType"].alias("questionType"),
            answer["answer_text"].alias("text"),
            answer["translated_answer"].alias("englishText"),
        )

    def build_attachment(file_name: Column) -> Column:
        return F.struct(
            file_name.alias("name"), attachment_path(CONSULTATION_KEY, file_name)
        )

    return enriched.select(
        F.col("_id").alias("feedbackId"),
        "core.*",
        "language",
        "userName",
        "userType",
        F.transform("answers", build_answer).alias("answers"),
        F.transform(drop_nulls("answers.nameAttachment"), build_attachment).alias(
            "attachments"
        ),
    )


def feedback_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build one document per response, with its answers, their question texts and its attachments, as JSON lines.

    Overwrites ``output``.
    """
    export = Export(spark, source)
    documents = nest_feedbacks(export.cores, export.responses, export.questions)
    return write_json(
        documents, resolve_output_path(spark, source, output), replace=True
    )


def _build_details_lookup(cores: DataFrame, questions: DataFrame) -> DataFrame:
    """Union cores and questions into one lookup. The ``about`` join key wraps the question number (null for cores)."""
    core_details = get_latest_cores(
        cores, F.struct(consultation_id(), kind()).alias("core")
    )
    question_details = get_latest_questions(
        questions, F.struct("question_text", question_type()).alias("question")
    )
    return union_by_name([core_details, question_details]).withColumn(
        "about", F.struct("question_number")
    )


def _extract_lookup_keys(responses: DataFrame) -> DataFrame:
    """Return each response id with its join keys for the lookup from ``_build_details_lookup``."""
    question_numbers = F.array_union(
        drop_nulls(answer_values("question_number")), F.array(F.lit(None))
    )
    exploded = responses.select(
        "_id",
        consultation_key_col(RESPONSES),
        F.explode(question_numbers).alias("question_number"),
    )
    return exploded.select(
        "_id", CONSULTATION_KEY, F.struct("question_number").alias("about")
    )


def _collect_details(details: DataFrame, group_key: str) -> DataFrame:
    """Collect the ``core`` and a map of ``questions`` by number per ``group_key``, dropping groups without a core."""
    entry = F.when(
        F.col("question").isNotNull(), F.struct("question_number", "question")
    )
    question_map = F.map_from_entries(F.collect_set(entry)).alias("questions")
    return (
        details.groupBy(group_key)
        .agg(F.max("core").alias("core"), question_map)
        .filter(F.col("core").isNotNull())
    )
