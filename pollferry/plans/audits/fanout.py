"""Forecast join fan-out and dropped responses for the four migrations without running them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import answer_count
from pollferry.functions.consultations import fanout_factor
from pollferry.operators.current import (
    deduplicate_responses,
    consultation_key_col,
    select_response_keys,
)
from pollferry.operators.joins import join_lookup
from pollferry.operators.selection import union_by_name
from pollferry.schemas import CORES, CONSULTATION_KEY, QUESTIONS, RESPONSES, STATISTICS
from pollferry.sources.export import Export


def forecast_fanout(
    cores: DataFrame, responses: DataFrame, questions: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Return input row counts and each migration's output record count for every key that has a core."""
    response_counts = responses.select(
        consultation_key_col(RESPONSES),
        F.lit(1).alias("response_rows"),
        answer_count().alias("answers"),
    )
    totals = _sum_per_key(
        [*_build_lookup_counts(cores, questions, statistics), response_counts]
    )
    answer_question_pairs = F.col("answers") * F.col("question_rows")
    return totals.select(
        CONSULTATION_KEY,
        "core_rows",
        "response_rows",
        "question_rows",
        "statistics_rows",
        "answers",
        (F.col("answers") * F.col("core_rows")).alias("users_records"),
        (answer_question_pairs * F.col("consultations_factor")).alias(
            "consultations_records"
        ),
        (answer_question_pairs * F.col("feedbacks_factor")).alias("feedbacks_records"),
        (
            answer_question_pairs * F.col("statistics_rows") * F.col("analytics_factor")
        ).alias("analytics_records"),
    )


def find_dropped_responses(
    cores: DataFrame, responses: DataFrame, questions: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Return one row per response and ``target`` migration that drops it, with the first applicable ``reason``."""
    totals = _sum_per_key(_build_lookup_counts(cores, questions, statistics))
    deduplicated = deduplicate_responses(responses, answer_count().alias("answers"))
    joined = join_lookup(
        deduplicated,
        totals,
        [CONSULTATION_KEY],
        "left",
        keys_like=select_response_keys(responses),
    )
    base_reason = F.when(F.col("core_rows").isNull(), "no_core").when(
        F.col("answers") == 0, "no_answers"
    )
    questions_reason = base_reason.when(F.col("question_rows") == 0, "no_questions")
    statistics_reason = questions_reason.when(
        F.col("statistics_rows") == 0, "no_statistics"
    )
    reasons = {
        "users": base_reason,
        "consultations": questions_reason.when(
            F.col("consultations_factor") == 0, "core_lists"
        ),
        "feedbacks": questions_reason.when(
            F.col("feedbacks_factor") == 0, "core_lists"
        ),
        "analytics": statistics_reason.when(
            F.col("analytics_factor") == 0, "core_lists"
        ),
    }
    per_target = joined.withColumns(reasons).unpivot(
        ["_id", CONSULTATION_KEY], list(reasons), "target", "reason"
    )
    dropped = per_target.filter(F.col("reason").isNotNull())
    return dropped.select(
        "target", F.col("_id").alias("feedback_id"), CONSULTATION_KEY, "reason"
    )


def find_hot_consultations(responses: DataFrame, min_share: float) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of the response rows with a non-null key.

    Counting one column with map-side aggregation costs no more than a sketch, so ``estimated_rows`` is exact.
    """
    response_keys = select_response_keys(responses).filter(
        F.col(CONSULTATION_KEY).isNotNull()
    )
    counts = response_keys.groupBy(CONSULTATION_KEY).agg(
        F.count("*").alias("estimated_rows")
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(F.col("estimated_rows") / F.col("total_rows") >= min_share)


def join_fanout_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast record counts per consultation and migration, to size a run and spot keys with high fan-out."""
    export = Export(spark, source)
    return forecast_fanout(
        export.cores, export.responses, export.questions, export.statistics
    )


def lost_response_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the responses that each migration silently drops, and why."""
    export = Export(spark, source)
    return find_dropped_responses(
        export.cores, export.responses, export.questions, export.statistics
    )


def approx_hot_consultations(
    spark: SparkSession, source: str, min_share: float = 0.02
) -> DataFrame:
    """Find the consultation keys that dominate the responses and will skew the migration's joins."""
    return find_hot_consultations(Export(spark, source).responses, min_share)


def _build_lookup_counts(
    cores: DataFrame, questions: DataFrame, statistics: DataFrame
) -> list[DataFrame]:
    factors = [
        fanout_factor(target).alias(f"{target}_factor")
        for target in ("consultations", "feedbacks", "analytics")
    ]
    return [
        cores.select(
            consultation_key_col(CORES), F.lit(1).alias("core_rows"), *factors
        ),
        questions.select(
            consultation_key_col(QUESTIONS), F.lit(1).alias("question_rows")
        ),
        statistics.select(
            consultation_key_col(STATISTICS), F.lit(1).alias("statistics_rows")
        ),
    ]


def _sum_per_key(dfs: list[DataFrame]) -> DataFrame:
    """Sum every column for each key that has a core, using a union and one aggregation to avoid a chain of joins."""
    combined = union_by_name(dfs).filter(F.col(CONSULTATION_KEY).isNotNull())
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.drop(CONSULTATION_KEY).columns
    ]
    return combined.groupBy(CONSULTATION_KEY).agg(*sums).filter(F.col("core_rows") > 0)
