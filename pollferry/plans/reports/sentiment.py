"""Answer sentiment by stakeholder group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import (
    NEGATIVE,
    POSITIVE,
    answer_values,
    snap_score_to_zero,
)
from pollferry.functions.consultations import kind
from pollferry.functions.lists import count_where, list_length, list_sum, drop_nulls
from pollferry.operators.current import (
    get_latest_cores,
    deduplicate_responses,
    select_response_keys,
)
from pollferry.operators.joins import join_lookup
from pollferry.schemas import CONSULTATION_KEY
from pollferry.sources.export import Export

STAKEHOLDER_DIMENSIONS = {
    "user_type": "user_info.ind_type",
    "company_size": "user_info.companySize",
    "language": "open_answers_language",
}


def build_sentiment_cube(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Build a cube of sentiment-labelled answers by consultation kind, user type, company size and language.

    ``rolled_up`` is a bitmask of the rolled-up dimensions. Each response belongs to one cell, so even the distinct
    response count is additive, and the cube is built from the finest-grain aggregates rather than from the answers.
    """
    labelled_sentiments = F.filter(
        answer_values("main_sentiment_en"),
        lambda sentiment: sentiment["type"].isNotNull(),
    )
    response_sentiments = deduplicate_responses(
        responses,
        *[F.col(path).alias(name) for name, path in STAKEHOLDER_DIMENSIONS.items()],
        labelled_sentiments.alias("labelled"),
    )
    measures = {
        "answers": list_length("labelled"),
        "responses": F.lit(1),
        "positive_answers": count_where(
            "labelled.type", lambda label: label == POSITIVE
        ),
        "negative_answers": count_where(
            "labelled.type", lambda label: label == NEGATIVE
        ),
        "score_sum": list_sum("labelled.score", "double"),
        "scores": list_length(drop_nulls("labelled.score")),
    }
    per_response = (
        response_sentiments.withColumns(measures)
        .filter(F.col("answers") > 0)
        .drop("labelled")
    )
    dimensions = ["kind", *STAKEHOLDER_DIMENSIONS]
    agg_exprs = [F.sum(name).alias(name) for name in measures]
    with_kind = join_lookup(
        per_response,
        get_latest_cores(cores, kind()),
        [CONSULTATION_KEY],
        keys_like=select_response_keys(responses),
    )
    base_aggregates = with_kind.groupBy(*dimensions).agg(*agg_exprs)
    cube = base_aggregates.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *agg_exprs
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "answers",
        "responses",
        "positive_answers",
        "negative_answers",
        snap_score_to_zero(F.try_divide("score_sum", "scores")).alias("mean_score"),
    )


def sentiment_by_stakeholder(spark: SparkSession, source: str) -> DataFrame:
    """Summarise answer sentiment by consultation kind, user type, company size and language, with all subtotals."""
    export = Export(spark, source)
    return build_sentiment_cube(export.cores, export.responses)
