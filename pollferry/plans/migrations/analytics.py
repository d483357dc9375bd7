"""Migrate answer sentiment and per-question text statistics into analytics records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import answer_count, select_answer_fields
from pollferry.functions.consultations import (
    consultation_id,
    kind,
    fanout_factor,
    question_type,
)
from pollferry.functions.respondents import language, user_type
from pollferry.operators.current import consultation_key_col
from pollferry.operators.joins import FAN_OUT, SaltGrids, fan_out_join
from pollferry.schemas import CORES, CONSULTATION_KEY, QUESTIONS, RESPONSES, STATISTICS
from pollferry.sources.export import Export
from pollferry.sources.formats import write_bulk_json
from pollferry.sources.storage import resolve_output_path


def core_detail_columns() -> list[Column | str]:
    """Return the core document columns used in analytics records, excluding the arrays to be exploded."""
    return [
        consultation_id(),
        "title",
        "shortName",
        "type",
        "startDate",
        "endDate",
        kind(),
        "units",
    ]


def stakeholder_columns() -> list[Column | str]:
    """Return the response columns used in analytics records, excluding the answers."""
    return [language(), user_type(), "user_info.companySize"]


def text_statistics_columns() -> list[Column]:
    """Return the statistics columns in the target schema, with keywords and entities as structs of parallel arrays."""
    keywords = F.col("total_answers.main_keywords_en")
    entities = F.col("total_answers.main_entities_en")
    return [
        F.col("total_answers.main_sentences_edmundson_classical").alias(
            "mainSentences"
        ),
        F.struct(
            keywords["lemma_count"].alias("rank"), keywords["lemmatized"].alias("text")
        ).alias("keyPhrase"),
        F.struct(
            *[entities[field].alias(field) for field in ("score", "type", "text")]
        ).alias("mainEntities"),
    ]


def analytics_fields() -> list[Column | str]:
    """Return all analytics record fields except ``author``. Expects answers joined to the three column sets above."""
    sentiment = F.struct(
        F.col("main_sentiment_en.type").alias("finalSentiment"),
        F.col("main_sentiment_en.score").alias("sentimentScore"),
    )
    return [
        "consultationId",
        F.col("question_number").alias("questionId"),
        "questionType",
        F.col(CONSULTATION_KEY).alias("alias"),
        "title",
        "shortName",
        F.col(CONSULTATION_KEY).alias("displayName"),
        "type",
        "language",
        "userType",
        "companySize",
        "startDate",
        "endDate",
        "kind",
        "units",
        F.struct(
            sentiment.alias("sentiment"), "mainSentences", "keyPhrase", "mainEntities"
        ).alias("openQueStats"),
    ]


def analytics_records(
    cores: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
    statistics: DataFrame,
    grids: SaltGrids | None = None,
) -> DataFrame:
    """Build one record per combination of core, owner, link, question, statistics row and answer in a consultation.

    Links add no fields but multiply the records, so a consultation without links produces none. Answer text is not read.
    """
    fanout_columns = [
        "owners",
        F.col("links.parentId").alias("parent_ids"),
        fanout_factor("analytics").alias(FAN_OUT),
    ]
    lookups = [
        cores.select(
            consultation_key_col(CORES), *core_detail_columns(), *fanout_columns
        ),
        questions.select(consultation_key_col(QUESTIONS), question_type()),
        statistics.select(consultation_key_col(STATISTICS), *text_statistics_columns()),
    ]
    answers = select_answer_fields("question_number", "main_sentiment_en")
    weighted_responses = responses.select(
        "_id",
        consultation_key_col(RESPONSES),
        *stakeholder_columns(),
        answers,
        answer_count().alias(FAN_OUT)
    )
    return (
        fan_out_join(weighted_responses, lookups, [CONSULTATION_KEY], grids)
        .select("*", F.inline("answers"))
        .withColumn("owner", F.explode("owners"))
        .withColumn("parent_id", F.explode("parent_ids"))
        .select(
            *analytics_fields(), F.struct(F.col("owner").alias("name")).alias("author")
        )
    )


def migrate_analytics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Migrate sentiment and text statistics into analytics records, as JSON Lines. Fails if ``output`` exists."""
    export = Export(spark, source)
    records = analytics_records(
        export.cores, export.responses, export.questions, export.statistics
    )
    return write_bulk_json(
        records, resolve_output_path(spark, source, output), files=files
    )
