"""Validate consultation periods and find responses submitted outside them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.dates import created_day, written_day
from pollferry.operators.current import get_latest_cores, consultation_key_col
from pollferry.operators.joins import join_lookup
from pollferry.schemas import CORES, CONSULTATION_KEY, RESPONSES
from pollferry.sources.export import Export


def validate_periods(cores: DataFrame) -> DataFrame:
    """Return each distinct core with its parsed dates, period ``status`` and, for valid periods, duration in days."""
    start = F.col("start_date")
    end = F.col("end_date")
    parsed = cores.select(
        F.col("_id").alias("document_id"),
        consultation_key_col(CORES),
        *_period_columns(),
        written_day(F.col("modifiedDate")).alias("modified_date"),
        (F.col("startDate").isNull() | F.col("endDate").isNull()).alias("incomplete"),
    ).distinct()
    status = (
        F.when(F.col("incomplete"), "missing")
        .when(start.isNull() | end.isNull(), "invalid")
        .when(end < start, "reversed")
        .otherwise("ok")
    )
    days_open = F.when(end >= start, F.datediff(end, start) + 1)
    return parsed.withColumns({"status": status, "days_open": days_open}).drop(
        "incomplete"
    )


def find_responses_outside_period(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Return responses submitted outside their latest core's period. Unparseable dates are treated as unbounded."""
    submissions = responses.select(
        F.col("_id").alias("feedback_id"),
        consultation_key_col(RESPONSES),
        created_day("_id").alias("submitted_on"),
    )
    days_early = F.datediff("start_date", "submitted_on")
    days_late = F.datediff("submitted_on", "end_date")
    out_of_period = join_lookup(
        submissions, get_latest_cores(cores, *_period_columns()), [CONSULTATION_KEY]
    ).filter((days_early > 0) | (days_late > 0))
    return out_of_period.select(
        *submissions.columns,
        F.when(days_early > 0, "early").otherwise("late").alias("timing"),
        F.when(days_early > 0, days_early).otherwise(days_late).alias("days_outside"),
    ).distinct()


def consultation_dates_typed(spark: SparkSession, source: str) -> DataFrame:
    """Parse the consultations' mixed-format date strings and flag invalid periods."""
    return validate_periods(Export(spark, source).cores)


def out_of_period_responses(spark: SparkSession, source: str) -> DataFrame:
    """Find responses submitted before their consultation opened or after it closed."""
    export = Export(spark, source)
    return find_responses_outside_period(export.cores, export.responses)


def _period_columns() -> list[Column]:
    return [
        written_day(F.col("startDate")).alias("start_date"),
        written_day(F.col("endDate")).alias("end_date"),
    ]
