"""Migrate answers into feedback records, in a single run or in checkpointed stages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from pollferry.functions.answers import answer_count, select_answer_fields, case_answer
from pollferry.functions.attachments import attachment_paths
from pollferry.functions.consultations import kind, fanout_factor, question_type
from pollferry.functions.respondents import feedback_details, user
from pollferry.operators.joins import FAN_OUT, SaltGrids, fan_out_join, join_lookup
from pollferry.plans.migrations.link_groups import (
    link_groups,
    select_link_lists,
    explode_link_lists,
)
from pollferry.schemas import (
    ANSWERS_FIELD,
    INTEGER,
    QUESTIONS,
    RESPONSES,
    TEXT,
    struct_type,
)
from pollferry.sources.export import Export
from pollferry.sources.formats import (
    read_json,
    write_bulk_json,
    write_json,
    write_parquet,
)
from pollferry.sources.storage import (
    child,
    exists,
    is_write_complete,
    resolve_output_path,
    bind_to_source,
)

LINK_STAGE_SCHEMA = struct_type(
    joinId=TEXT,
    consultationId=TEXT,
    type=TEXT,
    caseId=TEXT,
    groupId=INTEGER,
    linkedQuestionId=INTEGER,
    has_links=BooleanType(),
)
RESPONSE_STAGE_SCHEMA = StructType([*LINK_STAGE_SCHEMA, *RESPONSES.schema])
QUESTION_STAGE_SCHEMA = StructType(
    [*RESPONSE_STAGE_SCHEMA, *struct_type(questionType=TEXT)]
)


def feedback_records(
    cores: DataFrame,
    responses: DataFrame,
    questions: DataFrame,
    grids: SaltGrids | None = None,
) -> DataFrame:
    """Build one record per combination of core, set, link, question and answer in a consultation.

    Each response's country is parsed once, before the joins, and arrays are exploded only after them.
    """
    weighted_responses = responses.withColumn(
        FAN_OUT, answer_count()
    ).withColumnRenamed(RESPONSES.key, "joinId")
    core_lookup = select_link_lists(cores, fanout_factor("feedbacks").alias(FAN_OUT))
    joined = fan_out_join(
        _prepare_responses(weighted_responses),
        [core_lookup, _select_question_types(questions)],
        ["joinId"],
        grids,
    )
    return _shape_records(explode_link_lists(joined))


def migrate_feedbacks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files: int | None = None,
    stages: str | None = None,
) -> DataFrame:
    """Migrate every answer into feedback records, as Parquet. Fails if ``output`` exists.

    If a ``stages`` folder is given, each join stage is checkpointed there and a rerun resumes from completed stages.
    """
    export = Export(spark, source)
    output_path = resolve_output_path(spark, source, output)
    if stages is None:
        records = feedback_records(export.cores, export.responses, export.questions)
    elif exists(spark, output_path):
        raise FileExistsError(f"The output {output_path} exists already.")
    else:
        records = _shape_records(
            _prepare_responses(
                join_in_stages(export, resolve_output_path(spark, source, stages))
            )
        )
    return write_parquet(records, output_path, files=files)


def join_in_stages(export: Export, staging_path: str) -> DataFrame:
    """Join link groups, full responses and questions, checkpointing each stage as JSON input for the next.

    Resumes at the first incomplete stage. Fails if ``staging_path`` was initialised from a different export.
    """
    bind_to_source(export.spark, staging_path, export.root)

    def join_responses(groups: DataFrame) -> DataFrame:
        return fan_out_join(
            export.responses.withColumn("joinId", F.col(RESPONSES.key)),
            [groups],
            ["joinId"],
        )

    def join_questions(responses: DataFrame) -> DataFrame:
        return join_lookup(
            responses,
            _select_question_types(export.questions),
            ["joinId"],
            unique=False,
        )

    # The first stage has few columns and stays uncompressed because its size on disk decides whether it is broadcast.
    stages: list[
        tuple[
            str, Callable[[DataFrame], DataFrame], StructType, Callable[..., DataFrame]
        ]
    ] = [
        ("1_link_groups", link_groups, LINK_STAGE_SCHEMA, write_json),
        ("2_with_responses", join_responses, RESPONSE_STAGE_SCHEMA, write_bulk_json),
        ("3_with_questions", join_questions, QUESTION_STAGE_SCHEMA, write_bulk_json),
    ]
    df, resuming = export.cores, True
    for name, transform, schema, write in stages:
        path = child(staging_path, name)
        resuming = resuming and is_write_complete(export.spark, path)
        if not resuming:
            write(transform(df).select(*schema.names), path, replace=True)
        df = read_json(export.spark, path, schema)
    return df


def staged_feedback_join(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run or resume the feedback migration's joins in checkpointed stages, and list the rows of the final stage."""
    return join_in_stages(
        Export(spark, source), resolve_output_path(spark, source, output)
    ).select(
        "joinId",
        "consultationId",
        "groupId",
        "linkedQuestionId",
        F.col("_id").alias("feedbackId"),
        "questionType",
        F.array_size(ANSWERS_FIELD).alias("answer_count"),
    )


def _select_question_types(questions: DataFrame) -> DataFrame:
    return questions.select(F.col(QUESTIONS.key).alias("joinId"), question_type())


def _prepare_responses(responses: DataFrame) -> DataFrame:
    answers = select_answer_fields(
        "question_number",
        "answer_text",
        "nameAttachment",
        "translated_answer",
        "source_language",
        "group",
    )
    return responses.select("*", *feedback_details(), answers).drop(
        *RESPONSES.body.names
    )


def _shape_records(joined: DataFrame) -> DataFrame:
    question_number = F.col("question_number")
    answer_text = F.col("answer_text")
    english_text = F.col("translated_answer")
    attachment = F.struct(
        F.col("nameAttachment").alias("name"),
        english_text.alias("englishText"),
        F.col("source_language").alias("language"),
        answer_text.alias("originalText"),
        *attachment_paths("joinId", "nameAttachment"),
    )
    return joined.select("*", F.inline("answers")).select(
        "consultationId",
        F.col("_id").alias("feedbackId"),
        question_number.alias("questionId"),
        "linkedQuestionId",
        "groupId",
        question_number.alias("answerIds"),
        "questionType",
        answer_text,
        "language",
        english_text.alias("englishText"),
        "country",
        F.col("group").alias("poolId"),
        kind(),
        user(case_answer(question_number, answer_text)),
        attachment.alias("attachments"),
    )
