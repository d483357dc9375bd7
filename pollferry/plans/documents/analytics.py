"""Build one analytics document per analysed question."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import select_answer_fields, snap_score_to_zero
from pollferry.functions.lists import drop_nulls, values_by_rank
from pollferry.operators.current import get_latest_statistics, deduplicate_responses
from pollferry.schemas import CONSULTATION_KEY, QUESTION_KEY
from pollferry.sources.export import Export
from pollferry.sources.formats import write_json
from pollferry.sources.storage import resolve_output_path


def aggregate_question_sentiments(responses: DataFrame) -> DataFrame:
    """Compute the answer count, most frequent sentiment and mean score for each answered question."""
    answers = deduplicate_responses(
        responses, select_answer_fields("question_number", "main_sentiment_en")
    )
    score = F.col("main_sentiment_en.score")
    label_stats = (
        answers.select(CONSULTATION_KEY, F.inline("answers"))
        .groupBy(*QUESTION_KEY, F.col("main_sentiment_en.type").alias("label"))
        .agg(
            F.count("*").alias("votes"),
            F.sum(score).alias("score_sum"),
            F.count(score).alias("scores"),
        )
    )
    label_sort_key = F.when(
        F.col("label").isNotNull(), F.struct(-F.col("votes"), "label")
    )
    return label_stats.groupBy(*QUESTION_KEY).agg(
        F.sum("votes").alias("answers"),
        F.min(label_sort_key)["label"].alias("finalSentiment"),
        snap_score_to_zero(F.try_divide(F.sum("score_sum"), F.sum("scores"))).alias(
            "sentimentScore"
        ),
    )


def nest_question_analytics(responses: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return each analysed question with its ranked text statistics and the overall sentiment of its answers."""
    text_stats = F.col("total_answers")
    latest_stats = get_latest_statistics(statistics, "total_answers")
    return latest_stats.join(
        aggregate_question_sentiments(responses), list(QUESTION_KEY), "left"
    ).select(
        F.col(CONSULTATION_KEY).alias("alias"),
        F.col("question_number").alias("questionId"),
        F.coalesce("answers", F.lit(0)).alias("answers"),
        "finalSentiment",
        "sentimentScore",
        drop_nulls(text_stats["main_sentences_edmundson_classical"]).alias(
            "mainSentences"
        ),
        values_by_rank(
            text_stats["main_keywords_en"], "lemmatized", "lemma_count"
        ).alias("keyPhrases"),
        values_by_rank(text_stats["main_entities_en"], "text", "score").alias(
            "mainEntities"
        ),
    )


def question_analytics_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build one analytics document per analysed question, as JSON lines.

    Overwrites ``output``.
    """
    export = Export(spark, source)
    documents = nest_question_analytics(export.responses, export.statistics)
    return write_json(
        documents, resolve_output_path(spark, source, output), replace=True
    )
