"""Migrations that produce exactly one record per answer."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import case_answers, answers_with_position
from pollferry.functions.consultations import (
    CLOSED_IN_CONSULTATIONS,
    case_question_number,
    consultation_id,
    question_group_order,
    group_type,
    kind,
    listed_question_numbers,
    parent_question_number,
    question_id,
    question_type,
)
from pollferry.functions.lists import drop_nulls
from pollferry.functions.respondents import feedback_details, user
from pollferry.operators.current import (
    select_answer_keys,
    get_latest_cores,
    get_latest_questions,
    get_latest_statistics,
    deduplicate_responses,
    consultation_key_col,
    select_response_keys,
)
from pollferry.operators.joins import TILES_PER_PARTITION, SaltGrids, join_lookup
from pollferry.operators.sizing import fits_broadcast, estimate_shuffle_partitions
from pollferry.plans.migrations.analytics import (
    analytics_fields,
    core_detail_columns,
    stakeholder_columns,
    text_statistics_columns,
)
from pollferry.schemas import (
    CONSULTATION_KEY,
    QUESTION_KEY,
    STATISTICS,
    responses_with_answer_fields,
)
from pollferry.sources.export import Export
from pollferry.sources.formats import write_json, write_parquet
from pollferry.sources.scratch import materialize
from pollferry.sources.storage import resolve_output_path

CONSULTATION_ANSWER_FIELDS = ("question_number", "answer_text")
FEEDBACK_ANSWER_FIELDS = (
    "question_number",
    "answer_text",
    "translated_answer",
    "group",
)
ANALYTICS_ANSWER_FIELDS = ("question_number", "main_sentiment_en")


def build_keyed_consultation_records(
    cores: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Build one consultation record per answer with a matching core and question, including question text and group."""
    latest_cores = get_latest_cores(
        cores,
        consultation_id(),
        "title",
        F.col("feedbackStatus").alias("status"),
        kind(),
        _authors(),
        "sets",
    )
    latest_questions = get_latest_questions(
        questions, "question_text", question_type(CLOSED_IN_CONSULTATIONS)
    )
    question_number = F.col("question_number")
    group_columns = {
        "groupId": question_group_order(question_number, "sets"),
        "groupType": group_type("sets", F.col("questionType")),
    }
    salt_grids = None
    if not fits_broadcast(latest_cores):
        latest_questions, salt_grids = _materialize_with_grids(latest_questions)
    question_lookup = (
        join_lookup(
            latest_questions, latest_cores, [CONSULTATION_KEY], grids=salt_grids
        )
        .withColumns(group_columns)
        .drop("sets")
    )
    # Materialize the lookup to check whether it can be broadcast. Skip this if both join inputs are already too large.
    if fits_broadcast(latest_cores) or fits_broadcast(latest_questions):
        question_lookup = materialize(question_lookup)
    return _join_answers_to_questions(
        responses, question_lookup, answers_with_position(*CONSULTATION_ANSWER_FIELDS)
    ).select(
        *_answer_id_columns(),
        "consultationId",
        F.col(CONSULTATION_KEY).alias("alias"),
        "title",
        "status",
        "kind",
        "authors",
        *group_columns,
        question_id(CONSULTATION_KEY, question_number).alias("questionId"),
        F.col("question_text").alias("questionText"),
        question_number.alias("questionOrder"),
        "questionType",
        F.col("answer_text").alias("answerText"),
    )


def build_keyed_feedback_records(
    cores: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Build one feedback record per answer with a matching core. All records from a response share its user id."""
    latest_cores = get_latest_cores(cores, consultation_id(), case_question_number())
    unique_responses = deduplicate_responses(
        responses, *feedback_details(), answers_with_position(*FEEDBACK_ANSWER_FIELDS)
    )
    answers = (
        join_lookup(
            unique_responses,
            latest_cores,
            [CONSULTATION_KEY],
            keys_like=select_response_keys(responses),
        )
        .withColumn("userId", F.get(case_answers("answers"), 0))
        .select("*", F.inline("answers"))
        .drop("answers")
    )
    question_lookup = materialize(_build_feedback_question_lookup(cores, questions))
    return join_lookup(
        answers,
        question_lookup,
        QUESTION_KEY,
        "left",
        keys_like=select_answer_keys(responses),
    ).select(
        *_answer_id_columns(),
        "consultationId",
        F.col("question_number").alias("questionId"),
        "groupId",
        "linkedQuestionId",
        "questionType",
        "answer_text",
        "language",
        F.col("translated_answer").alias("englishText"),
        F.col("group").alias("poolId"),
        "country",
        user(F.col("userId")),
    )


def build_keyed_analytics_records(
    cores: DataFrame, responses: DataFrame, questions: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Build one analytics record per answer to an analysed question, including that question's text statistics."""
    question_stats = get_latest_statistics(statistics, *text_statistics_columns()).join(
        get_latest_questions(questions, question_type()), list(QUESTION_KEY)
    )
    latest_cores = get_latest_cores(cores, *core_detail_columns(), _authors())
    question_lookup = join_lookup(
        question_stats,
        latest_cores,
        [CONSULTATION_KEY],
        keys_like=statistics.select(consultation_key_col(STATISTICS)),
    )
    answers = answers_with_position(*ANALYTICS_ANSWER_FIELDS)
    joined = _join_answers_to_questions(
        responses, materialize(question_lookup), answers, *stakeholder_columns()
    )
    return joined.select(*_answer_id_columns(), *analytics_fields(), "authors")


def keyed_consultations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Migrate consultation records to JSON Lines, joining each answer to its question and group.

    Overwrites ``output``.
    """
    export = Export(spark, source)
    responses = export.read(responses_with_answer_fields(*CONSULTATION_ANSWER_FIELDS))
    records = build_keyed_consultation_records(
        export.cores, responses, export.questions
    )
    return write_json(records, resolve_output_path(spark, source, output), replace=True)


def keyed_feedbacks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Migrate one feedback record per answer to Parquet, including its question's type, group and parent.

    Overwrites ``output``.
    """
    export = Export(spark, source)
    responses = export.read(responses_with_answer_fields(*FEEDBACK_ANSWER_FIELDS))
    records = build_keyed_feedback_records(export.cores, responses, export.questions)
    return write_parquet(
        records, resolve_output_path(spark, source, output), replace=True
    )


def keyed_analytics(
    spark: SparkSession, source: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Migrate one analytics record per answer to JSON Lines, including its question's statistics."""
    export = Export(spark, source)
    responses = export.read(responses_with_answer_fields(*ANALYTICS_ANSWER_FIELDS))
    records = build_keyed_analytics_records(
        export.cores, responses, export.questions, export.statistics
    )
    return write_json(
        records, resolve_output_path(spark, source, output), replace=replace
    )


def _build_feedback_question_lookup(
    cores: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return the group, parent and type of every question number referenced by a set, link or question."""
    referenced_numbers = F.array_union(
        listed_question_numbers(), drop_nulls("links.childId").cast("array<string>")
    )
    question_number = F.col("question_number")
    question_hierarchy = (
        get_latest_cores(cores, "sets", "links")
        .withColumn("question_number", F.explode(referenced_numbers))
        .withColumns(
            {
                "groupId": question_group_order(question_number, "sets"),
                "linkedQuestionId": parent_question_number(question_number, "links"),
            }
        )
        .drop("sets", "links")
    )
    return question_hierarchy.join(
        get_latest_questions(questions, question_type()), list(QUESTION_KEY), "full"
    )


def _materialize_with_grids(
    latest_questions: DataFrame,
) -> tuple[DataFrame, SaltGrids | None]:
    """Return the materialized questions with empty salt grids, or with ``None`` if hot-key detection is still needed.

    Question numbers are unique within a consultation, so their distinct count bounds the rows per join key.
    """
    observation = Observation()
    metrics = [
        F.count("*").alias("questions"),
        F.approx_count_distinct("question_number").alias("numbers"),
    ]
    materialized = materialize(latest_questions.observe(observation, *metrics))
    rows_per_tile = observation.get["questions"] / (
        TILES_PER_PARTITION * estimate_shuffle_partitions(materialized)
    )
    return materialized, ({} if observation.get["numbers"] <= rows_per_tile else None)


def _join_answers_to_questions(
    responses: DataFrame, question_lookup: DataFrame, *columns: Column | str
) -> DataFrame:
    """Explode the ``answers`` array in ``columns`` and add all question attributes in a single join."""
    answers = (
        deduplicate_responses(responses, *columns)
        .select("*", F.inline("answers"))
        .drop("answers")
    )
    return join_lookup(
        answers, question_lookup, QUESTION_KEY, keys_like=select_answer_keys(responses)
    )


def _answer_id_columns() -> list[Column | str]:
    return [F.col("_id").alias("feedbackId"), "answer_pos"]


def _authors() -> Column:
    return drop_nulls("owners").alias("authors")
