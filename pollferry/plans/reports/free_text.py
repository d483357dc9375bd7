"""Free-text answer reports: organised campaigns and missing translations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import ENGLISH, select_answer_fields
from pollferry.functions.lists import drop_nulls
from pollferry.functions.text import fingerprint, is_blank, single_spaced
from pollferry.operators.current import deduplicate_responses, consultation_key_col
from pollferry.operators.joins import join_lookup
from pollferry.operators.sizing import repartition_small_input
from pollferry.schemas import CONSULTATION_KEY, QUESTION_KEY, RESPONSES
from pollferry.sources.export import Export
from pollferry.sources.scratch import materialize


def find_campaigns(
    responses: DataFrame, min_length: int, min_responses: int
) -> DataFrame:
    """Find answer texts shared by at least ``min_responses`` responses to the same question.

    Case and whitespace are normalized, and texts shorter than ``min_length`` characters are ignored. Texts are
    counted by fingerprint, and each campaign's text is then looked up from its first response.
    """
    response_answers = responses.select(
        "_id",
        consultation_key_col(RESPONSES),
        select_answer_fields("question_number", "answer_text"),
    )
    normalized_text = F.col("wording")
    # Every non-empty answer also emits a null fingerprint, so the null group counts the question's respondents.
    long_text_fingerprint = F.when(
        F.length(normalized_text) >= min_length, fingerprint(normalized_text)
    )
    fingerprints = F.when(
        normalized_text != "",
        F.array_distinct(F.array(F.lit(None), long_text_fingerprint)),
    )
    answer_fingerprints = _normalize_answer_texts(
        repartition_small_input(response_answers)
    ).select("_id", *QUESTION_KEY, F.explode(fingerprints).alias("mark"))
    fingerprint_counts = materialize(
        answer_fingerprints.dropna(subset=QUESTION_KEY)
        .distinct()
        .groupBy(*QUESTION_KEY, "mark")
        .agg(
            F.count("*").alias("responses"),
            F.min("_id").alias("_id"),
            F.max("_id").alias("last_feedback_id"),
        )
        .filter(F.col("responses") >= min_responses)
    )
    campaigns = fingerprint_counts.filter(F.col("mark").isNotNull())
    respondent_counts = fingerprint_counts.filter(F.col("mark").isNull()).select(
        *QUESTION_KEY, F.col("responses").alias("respondents")
    )
    first_responses = join_lookup(
        response_answers, campaigns.select("_id").distinct(), ["_id"]
    )
    texts = _normalize_answer_texts(first_responses).select(
        "_id",
        "question_number",
        fingerprint(normalized_text).alias("mark"),
        normalized_text,
    )
    campaigns_with_text = campaigns.join(
        texts.distinct(), ["_id", "question_number", "mark"]
    )
    return join_lookup(
        campaigns_with_text, respondent_counts, QUESTION_KEY, keys_like=campaigns
    ).select(
        *QUESTION_KEY,
        normalized_text,
        "responses",
        (F.col("responses") / F.col("respondents")).alias("share"),
        F.col("_id").alias("first_feedback_id"),
        "last_feedback_id",
    )


def count_untranslated_texts(responses: DataFrame) -> DataFrame:
    """Count total and untranslated free-text answers per consultation and non-English language."""

    def get_translation_status(answer: Column) -> Column:
        text = answer["answer_text"]
        language = answer["source_language"]
        status = F.struct(
            language.alias("source_language"),
            is_blank(answer["translated_answer"]).alias("pending"),
            F.length(text).alias("characters"),
            answer["nameAttachment"].isNotNull().alias("has_file"),
        )
        return F.when(~is_blank(text) & (language != ENGLISH), status)

    answers = select_answer_fields(
        "answer_text", "source_language", "translated_answer", "nameAttachment"
    )
    is_pending = F.col("pending")
    return (
        deduplicate_responses(
            responses,
            drop_nulls(F.transform(answers, get_translation_status)).alias("needs"),
        )
        .select(CONSULTATION_KEY, F.inline("needs"))
        .groupBy(CONSULTATION_KEY, "source_language")
        .agg(
            F.count("*").alias("answers"),
            F.count_if(is_pending).alias("pending_answers"),
            F.sum(F.when(is_pending, F.col("characters")).otherwise(0)).alias(
                "pending_characters"
            ),
            F.count_if(is_pending & F.col("has_file")).alias("pending_attachments"),
        )
    )


def campaign_answers(
    spark: SparkSession, source: str, min_length: int = 80, min_responses: int = 3
) -> DataFrame:
    """Report organised campaigns, where many respondents submit the same text for a question."""
    return find_campaigns(Export(spark, source).responses, min_length, min_responses)


def translation_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Measure, per consultation and language, how much free text would migrate without an English version."""
    return count_untranslated_texts(Export(spark, source).responses)


def _normalize_answer_texts(response_answers: DataFrame) -> DataFrame:
    answers = response_answers.select("_id", CONSULTATION_KEY, F.inline("answers"))
    return answers.select(
        "_id", *QUESTION_KEY, single_spaced(F.lower("answer_text")).alias("wording")
    )
