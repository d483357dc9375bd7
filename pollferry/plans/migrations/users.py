"""Migrate respondents into user records."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import select_answer_fields, case_answer
from pollferry.functions.consultations import case_question_number, consultation_id
from pollferry.functions.respondents import country, user_type
from pollferry.operators.current import consultation_key_col, select_response_keys
from pollferry.operators.joins import SaltGrids, join_lookup
from pollferry.operators.sizing import repartition_small_input
from pollferry.schemas import CORES, CONSULTATION_KEY, RESPONSES
from pollferry.sources.export import Export, parse_documents
from pollferry.sources.formats import write_json
from pollferry.sources.scratch import materialize
from pollferry.sources.storage import resolve_output_path

log = logging.getLogger(__name__)


def respondent_columns() -> list[Column | str]:
    """Return the user record columns derived from ``user_info``, to be computed once per response."""
    return ["user_info.name", "user_info.email", country(), user_type()]


def user_answers_column() -> Column:
    """Return the ``answers`` column with only the fields needed for user records."""
    return select_answer_fields("question_number", "answer_text")


def user_fields() -> list[Column | str]:
    """Return the user record fields. Expects one row per answer, with its ``respondent_columns`` and joined core."""
    return [
        case_answer(F.col("question_number"), F.col("answer_text")).alias("userId"),
        "name",
        "email",
        "country",
        "consultationId",
        F.col("_id").alias("feedbackId"),
        "userType",
    ]


def user_records(
    cores: DataFrame, responses: DataFrame, grids: SaltGrids | None = None
) -> DataFrame:
    """Build one record per answer and matching core. ``userId`` is set only for the case ID answer."""
    respondents = repartition_small_input(responses).select(
        "_id",
        consultation_key_col(RESPONSES),
        *respondent_columns(),
        user_answers_column()
    )
    consultations = cores.select(
        consultation_key_col(CORES), consultation_id(), case_question_number()
    )
    joined = join_lookup(
        respondents,
        consultations,
        [CONSULTATION_KEY],
        keys_like=select_response_keys(responses),
        unique=False,
        grids=grids,
    )
    return joined.select("*", F.inline("answers")).select(*user_fields())


def migrate_users(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Migrate respondents into user records, as JSON Lines. Fails if ``output`` exists.

    Logs the number of cores read and the schema of the records, as a tree and as JSON.
    """
    export = Export(spark, source)
    records = user_records(export.cores, export.responses)
    log.info("cores rows: %d", export.cores.count())
    log.info("schema of the user records:\n%s", records.schema.treeString())
    log.info("schema of the user records as JSON: %s", records.schema.json())
    return write_json(records, resolve_output_path(spark, source, output), files=files)


def migrate_users_from_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Migrate users directly from raw export lines, skipping malformed lines. Fails if ``output`` exists."""
    export = Export(spark, source)
    parsed_cores = parse_documents(export.lines(CORES, numbered=False), CORES)
    # Materialize the cores so they are parsed once and the join is planned on their size, not that of all raw lines.
    cores = materialize(parsed_cores.select(CORES.key, "name", "questions_metadata"))
    responses = parse_documents(export.lines(RESPONSES, numbered=False), RESPONSES)
    return write_json(
        user_records(cores, responses),
        resolve_output_path(spark, source, output),
        files=files,
    )
