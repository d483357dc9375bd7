"""User id assignment per response and identity resolution across responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import select_answer_fields, case_ids
from pollferry.functions.consultations import case_question_number, consultation_id
from pollferry.functions.lists import drop_nulls
from pollferry.functions.respondents import email
from pollferry.functions.text import fingerprint
from pollferry.operators.components import connected_components
from pollferry.operators.current import get_latest_cores, consultation_key_col
from pollferry.operators.joins import join_lookup
from pollferry.schemas import CONSULTATION_KEY, RESPONSES
from pollferry.sources.export import Export
from pollferry.sources.scratch import materialize


def classify_case_ids(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the first case id, case id count and status of each response that has a matching core."""
    case_id_count = F.array_size("case_ids")
    status = (
        F.when(F.col("caseId").isNull(), "not_asked")
        .when(case_id_count == 0, "missing")
        .when(case_id_count == 1, "single")
        .otherwise("conflict")
    )
    return (
        _with_case_ids(cores, responses, "inner")
        .select(
            F.col("_id").alias("feedbackId"),
            "consultationId",
            F.get("case_ids", 0).alias("userId"),
            case_id_count.alias("case_id_count"),
            status.alias("status"),
        )
        .distinct()
    )


def resolve_identity_groups(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Assign each response to an identity group using connected components over shared e-mails and case ids.

    The graph's nodes are the e-mails and case ids, and each response only adds edges between its own identifiers.
    An address shared by millions of responses is therefore a single node, and no response pairs are ever generated.
    """
    identifiers = F.concat(
        drop_nulls(F.array(F.concat(F.lit("email:"), fingerprint(F.col("email"))))),
        F.transform(
            "case_ids", lambda case_id: F.concat(F.lit("case:"), fingerprint(case_id))
        ),
    )
    response_identifiers = materialize(
        _with_case_ids(cores, responses, "left")
        .select("_id", "email", identifiers.alias("handles"))
        .distinct()
    )
    first_identifier = F.get("handles", 0)
    edges = response_identifiers.select(
        first_identifier.alias("one"), F.explode("handles").alias("other")
    )
    components = connected_components(edges.filter(F.col("one") != F.col("other")))
    with_components = join_lookup(
        response_identifiers.withColumn("node", F.coalesce(first_identifier, "_id")),
        components,
        ["node"],
        "left",
    )
    group_members = materialize(
        with_components.select(
            "_id", "email", F.coalesce("component", "node").alias("component")
        )
    )
    group_stats = group_members.groupBy("component").agg(
        F.min("_id").alias("identity_id"),
        F.count("*").alias("group_responses"),
        F.count_distinct("email").alias("group_emails"),
    )
    return join_lookup(group_members, group_stats, ["component"]).select(
        F.col("_id").alias("feedback_id"),
        "identity_id",
        "group_responses",
        "group_emails",
    )


def response_case_ids(spark: SparkSession, source: str) -> DataFrame:
    """Assign each response a user id from its case-id answer, and flag missing or ambiguous ids."""
    export = Export(spark, source)
    return classify_case_ids(export.cores, export.responses)


def respondent_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign one identity to responses connected through shared e-mail addresses or case ids, across consultations."""
    export = Export(spark, source)
    return resolve_identity_groups(export.cores, export.responses)


def _with_case_ids(cores: DataFrame, responses: DataFrame, how: str) -> DataFrame:
    """Add ``case_ids`` to each response. Callers deduplicate, which is cheaper once the answers are dropped."""
    response_answers = responses.select(
        "_id",
        consultation_key_col(RESPONSES),
        email(),
        select_answer_fields("question_number", "answer_text"),
    )
    with_cores = join_lookup(
        response_answers,
        get_latest_cores(cores, consultation_id(), case_question_number()),
        [CONSULTATION_KEY],
        how,
    )
    return with_cores.withColumn("case_ids", case_ids("answers")).drop("answers")
