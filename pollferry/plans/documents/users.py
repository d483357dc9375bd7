"""Build one document per respondent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.consultations import consultation_id
from pollferry.functions.lists import or_empty
from pollferry.functions.respondents import country, email, user_type
from pollferry.operators.current import (
    deduplicate_responses,
    consultation_key_col,
    select_response_keys,
)
from pollferry.operators.joins import join_lookup
from pollferry.schemas import CORES, CONSULTATION_KEY, RESPONSES
from pollferry.sources.export import Export
from pollferry.sources.formats import write_json
from pollferry.sources.storage import resolve_output_path


def nest_users(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per email address, with its latest non-null attributes and the consultations it responded to."""
    responses_with_email = responses.filter(email().isNotNull())
    submissions = deduplicate_responses(
        responses_with_email,
        email(),
        "user_info.name",
        "user_info.surname",
        user_type(),
        country(),
    )
    users = submissions.groupBy("email").agg(
        *map(_latest_non_null, ("name", "surname", "userType", "country")),
        F.count("*").alias("responses"),
        F.max("_id").alias("lastFeedbackId"),
    )
    participations = responses_with_email.select(
        email(), consultation_key_col(RESPONSES)
    ).distinct()
    consultation_lookup = cores.select(
        consultation_key_col(CORES), consultation_id()
    ).distinct()
    consultations = (
        join_lookup(
            participations,
            consultation_lookup,
            [CONSULTATION_KEY],
            keys_like=select_response_keys(responses),
            unique=False,
        )
        .groupBy("email")
        .agg(F.sort_array(F.collect_set("consultationId")).alias("consultationIds"))
    )
    return users.join(consultations, "email", "left").withColumn(
        "consultationIds", or_empty("consultationIds")
    )


def user_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write one document per respondent email as JSON Lines, with their latest details and their consultations.

    Overwrites ``output``.
    """
    export = Export(spark, source)
    return write_json(
        nest_users(export.cores, export.responses),
        resolve_output_path(spark, source, output),
        replace=True,
    )


def _latest_non_null(detail: str) -> Column:
    return F.max_by(detail, F.when(F.col(detail).isNotNull(), F.col("_id"))).alias(
        detail
    )
