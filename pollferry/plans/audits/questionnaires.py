"""Audit answers for inconsistencies with the migrated questionnaire."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import answered_question_numbers
from pollferry.functions.consultations import dependency_edges
from pollferry.functions.dates import created_second
from pollferry.operators.current import (
    select_answer_keys,
    get_latest_cores,
    deduplicate_responses,
    consultation_key_col,
    select_response_keys,
)
from pollferry.operators.joins import join_lookup
from pollferry.operators.ordered import with_preceding_sum
from pollferry.operators.selection import union_by_name
from pollferry.schemas import CONSULTATION_KEY, QUESTION_KEY, QUESTIONS, RESPONSES
from pollferry.sources.export import Export
from pollferry.sources.scratch import materialize


def compute_link_adherence(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """For each link with an answered child question, count the responses to it and how many skipped the parent.

    Responses are pre-aggregated by their set of answered questions before being joined to the links.
    """

    def is_answered(question_col: str) -> Column:
        return F.array_contains("numbers", F.col(question_col).cast("string"))

    pattern_counts = (
        deduplicate_responses(responses, answered_question_numbers())
        .groupBy(CONSULTATION_KEY, "numbers")
        .count()
    )
    return (
        join_lookup(
            pattern_counts,
            get_latest_cores(cores, dependency_edges()),
            [CONSULTATION_KEY],
            keys_like=select_response_keys(responses),
        )
        .select(CONSULTATION_KEY, "numbers", "count", F.inline("steps"))
        .filter(is_answered("childId"))
        .groupBy(
            CONSULTATION_KEY,
            F.col("childId").alias("question_id"),
            F.col("parentId").alias("parent_id"),
        )
        .agg(
            F.sum("count").alias("answered"),
            F.sum(F.when(is_answered("parentId"), 0).otherwise(F.col("count"))).alias(
                "without_parent"
            ),
        )
    )


def count_responses_per_wording(
    responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Count the responses submitted under each wording of a reworded question. Wordings are numbered from 1.

    A wording is effective from its id's timestamp (in seconds) until the next wording; the first also covers any
    earlier responses. Wordings and responses are unioned into one timeline, where a running count of wordings
    gives each response its wording number.
    """
    question_versions = questions.select(
        "_id", consultation_key_col(QUESTIONS), "question_number", "question_text"
    ).dropDuplicates(["_id"])
    version_counts = (
        question_versions.dropna(subset=QUESTION_KEY).groupBy(*QUESTION_KEY).count()
    )
    reworded_keys = materialize(version_counts.filter(F.col("count") > 1).drop("count"))
    answers = responses.select(
        "_id",
        consultation_key_col(RESPONSES),
        F.explode(answered_question_numbers()).alias("question_number"),
    )
    events = union_by_name(
        [
            question_versions.withColumn("wordings", F.lit(1)),
            answers.withColumn("wordings", F.lit(0)),
        ]
    )
    timeline = join_lookup(
        events, reworded_keys, QUESTION_KEY, keys_like=select_answer_keys(responses)
    ).distinct()
    sort_key = F.struct(
        created_second("_id").alias("second"),
        (F.col("wordings") == 0).alias("is_answer"),
        "_id",
    )
    running_counts = with_preceding_sum(
        timeline.withColumn("moment", sort_key),
        QUESTION_KEY,
        "moment",
        "wordings",
        "earlier",
    )
    wording_no = F.greatest(F.col("earlier") + F.col("wordings"), F.lit(1))
    return running_counts.groupBy(*QUESTION_KEY, wording_no.alias("wording_no")).agg(
        F.max_by("_id", "wordings").alias("document_id"),
        F.max("question_text").alias("question_text"),
        F.count_if(F.col("wordings") == 0).alias("responses"),
    )


def answers_without_parent(spark: SparkSession, source: str) -> DataFrame:
    """Count the responses that answer a linked question but not its parent, which may indicate an incorrect link."""
    export = Export(spark, source)
    return compute_link_adherence(export.cores, export.responses)


def reworded_question_responses(spark: SparkSession, source: str) -> DataFrame:
    """Count the responses per wording of each reworded question. Migrated documents show only the latest wording."""
    export = Export(spark, source)
    return count_responses_per_wording(export.responses, export.questions)
