"""Build one nested document per consultation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.consultations import (
    CLOSED_IN_CONSULTATIONS,
    UPLOADED_BY,
    consultation_id,
    kind,
    listed_question_numbers,
    question_id,
    question_type,
)
from pollferry.functions.lists import drop_nulls
from pollferry.operators.current import get_latest_cores, get_latest_questions
from pollferry.schemas import CONSULTATION_KEY, QUESTION_KEY
from pollferry.sources.export import Export
from pollferry.sources.formats import write_json
from pollferry.sources.storage import resolve_output_path


def nest_consultations(cores: DataFrame, questions: DataFrame) -> DataFrame:
    """Return each consultation with its sorted groups and the questions listed in each group.

    Only questions listed in the core are collected, so the aggregate's size is bounded by the size of the core.
    """
    consultations = get_latest_cores(
        cores,
        consultation_id(),
        "title",
        F.col("feedbackStatus").alias("status"),
        kind(),
        F.array_distinct(drop_nulls("owners")).alias("authors"),
        "sets",
    )
    listed_questions = consultations.select(
        CONSULTATION_KEY,
        F.explode(F.array_distinct(listed_question_numbers())).alias("question_number"),
    )
    question_struct = F.struct(
        question_id(CONSULTATION_KEY, "question_number").alias("id"),
        F.col("question_text").alias("text"),
        F.col("question_number").alias("order"),
        F.col("questionType").alias("type"),
    )
    question_lookup = (
        get_latest_questions(
            questions, "question_text", question_type(CLOSED_IN_CONSULTATIONS)
        )
        .join(listed_questions, list(QUESTION_KEY), "left_semi")
        .groupBy(CONSULTATION_KEY)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("question_number", question_struct))
            ).alias("entries")
        )
    )

    def build_group(question_set: Column) -> Column:
        group_questions = F.transform(
            question_set["questions"],
            lambda number: F.try_element_at("entries", number.cast("string")),
        )
        return F.struct(
            question_set["order"].alias("id"),
            drop_nulls(group_questions).alias("questions"),
        )

    return consultations.join(question_lookup, CONSULTATION_KEY, "left").select(
        F.col(CONSULTATION_KEY).alias("alias"),
        "consultationId",
        "title",
        "status",
        "kind",
        F.lit(UPLOADED_BY).alias("uploadedBy"),
        "authors",
        F.transform(_sorted_sets(), build_group).alias("groups"),
    )


def consultation_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build one document per consultation, with its groups and their questions in order, as JSON lines.

    Overwrites ``output``.
    """
    export = Export(spark, source)
    documents = nest_consultations(export.cores, export.questions)
    return write_json(
        documents, resolve_output_path(spark, source, output), replace=True
    )


def _sorted_sets() -> Column:
    """Stable-sort the non-null question sets by ``order``, placing those with a null ``order`` last."""

    def with_sort_key(question_set: Column, index: Column) -> Column:
        order = question_set["order"]
        return F.struct(
            order.isNull().alias("last"),
            order.alias("order"),
            index.alias("place"),
            question_set.alias("page"),
        )

    return F.sort_array(F.transform(drop_nulls("sets"), with_sort_key))["page"]
