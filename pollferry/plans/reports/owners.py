"""Workload report for consultation owners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import attachment_count
from pollferry.functions.consultations import QUESTIONNAIRE_TYPE
from pollferry.functions.text import is_blank
from pollferry.operators.current import get_latest_cores, deduplicate_responses
from pollferry.schemas import CONSULTATION_KEY
from pollferry.sources.export import Export

OPEN_STATUS = "OPEN"


def build_owner_portfolios(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate consultations, responses, attachments and units by owner. Shared consultations count for each owner."""
    non_blank_owners = F.array_distinct(
        F.filter("owners", lambda owner: ~is_blank(owner))
    )
    consultations = get_latest_cores(
        cores, non_blank_owners.alias("owners"), "type", "feedbackStatus", "units"
    )
    response_totals = (
        deduplicate_responses(responses, attachment_count().alias("attachments"))
        .groupBy(CONSULTATION_KEY)
        .agg(F.count("*").alias("responses"), F.sum("attachments").alias("attachments"))
    )
    return (
        consultations.join(response_totals, CONSULTATION_KEY, "left")
        .withColumn("owner", F.explode("owners"))
        .groupBy("owner")
        .agg(
            F.count("*").alias("consultations"),
            F.count_if(F.col("type") == QUESTIONNAIRE_TYPE).alias("surveys"),
            F.count_if(F.col("feedbackStatus") == OPEN_STATUS).alias(
                "open_consultations"
            ),
            F.zeroifnull(F.sum("responses")).alias("responses"),
            F.zeroifnull(F.sum("attachments")).alias("attachments"),
            F.sort_array(F.collect_set("units")).alias("units"),
        )
    )


def owner_portfolio(spark: SparkSession, source: str) -> DataFrame:
    """Count the consultations, responses and attachments that each owner is responsible for."""
    export = Export(spark, source)
    return build_owner_portfolios(export.cores, export.responses)
