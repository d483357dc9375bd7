"""Multinomial naive Bayes that keeps its counts in a DataFrame to scale to any number of labels and tokens."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollferry.operators.joins import join_lookup
from pollferry.operators.selection import union_by_name
from pollferry.sources.scratch import materialize

# Dirichlet smoothing: each label gets this many pseudo-counts from the corpus, so rare labels do not overfit.
SMOOTHING_TOKENS = 20

# Sentinel token appended to every row, so its counts give the label priors. Real tokens are never empty.
_PRIOR_TOKEN = ""


def predict_labels(train: DataFrame, cases: DataFrame) -> DataFrame:
    """Classify each ``case`` by its ``tokens``, returning the ``predicted`` label and its probability (``confidence``).

    ``train`` has ``label`` and ``tokens`` columns; if it is empty, no predictions are returned. Out-of-vocabulary
    tokens are ignored, and ties go to the label that sorts first.
    """
    is_prior_token = F.col("token") == _PRIOR_TOKEN
    matched_tokens = join_lookup(
        cases.select("case", _explode_tokens()),
        materialize(_compute_token_weights(train)),
        ["token"],
        unique=False,
    )
    # A token has one row per label it was seen with, and its portions sum to 1 across those rows.
    per_label = matched_tokens.groupBy("case", "label").agg(
        F.sum("gain").alias("gain"),
        F.max("cost").alias("cost"),
        F.sum(F.when(is_prior_token, 0).otherwise(F.col("portion"))).alias("portions"),
    )
    case_window = Window.partitionBy("case")
    score = F.round(
        F.col("gain") - F.col("cost") * F.round(F.sum("portions").over(case_window)), 9
    )
    scored = per_label.withColumn("score", score).withColumn(
        "lead", F.max("score").over(case_window) - F.col("score")
    )
    return scored.groupBy("case").agg(
        F.min(F.struct("lead", "label"))["label"].alias("predicted"),
        (1 / F.sum(F.exp(-F.col("lead")))).alias("confidence"),
    )


def _explode_tokens() -> Column:
    return F.explode(F.array_append("tokens", _PRIOR_TOKEN)).alias("token")


def _compute_token_weights(train: DataFrame) -> DataFrame:
    """Compute the log-odds ``gain`` of each observed token-label pair over a label never seen with that token.

    For the sentinel token, ``gain`` is the label's log prior and ``cost`` is the label's penalty per token in a case.
    """
    counts = materialize(
        train.select("label", _explode_tokens()).groupBy("token", "label").count()
    )
    count = F.col("count")
    is_prior_token = F.col("token") == _PRIOR_TOKEN
    token_counts = counts.filter(~is_prior_token)
    label_share = count / F.col("total")
    token_weights = join_lookup(
        token_counts,
        token_counts.groupBy("token").agg(F.sum(count).alias("total")),
        ["token"],
    ).select(
        "token",
        "label",
        label_share.alias("portion"),
        F.log1p(
            label_share * token_counts.agg(F.sum(count)).scalar() / SMOOTHING_TOKENS
        ).alias("gain"),
    )
    priors = counts.groupBy("label").agg(
        F.log(F.sum(F.when(is_prior_token, count))).alias("gain"),
        F.log1p(
            F.sum(F.when(is_prior_token, 0).otherwise(count)) / SMOOTHING_TOKENS
        ).alias("cost"),
    )
    return union_by_name(
        [token_weights, priors.withColumn("token", F.lit(_PRIOR_TOKEN))]
    )
