"""Predict missing sentiment labels and user types with classifiers trained on the labelled rows."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import SENTIMENTS, select_answer_fields
from pollferry.functions.english import content_words
from pollferry.functions.lists import drop_nulls
from pollferry.functions.text import fingerprint, folded
from pollferry.operators.current import deduplicate_responses, extract_english_answers
from pollferry.operators.joins import join_lookup
from pollferry.operators.naive_bayes import predict_labels
from pollferry.operators.sizing import repartition_small_input
from pollferry.schemas import TEXT
from pollferry.sources.export import Export
from pollferry.sources.scratch import materialize

# Responses whose id ends in one of these digits are held out as a test set for measuring accuracy.
HELD_OUT_DIGITS = ("0", "1", "2")

WORD_FEATURES = 2**16


def predict_sentiments(responses: DataFrame) -> DataFrame:
    """Predict the sentiment of every answer with English text, using naive Bayes on hashed term frequencies."""
    label = F.when(F.col("sentiment").isin(*SENTIMENTS), F.col("sentiment"))
    examples = (
        extract_english_answers(repartition_small_input(responses))
        .select(
            "_id",
            "answer_pos",
            label.alias("label"),
            content_words(F.col("text")).alias("tokens"),
        )
        .dropDuplicates(["_id", "answer_pos"])
    )
    dataset = materialize(examples.withColumn("split", _dataset_split()))
    featurized = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=WORD_FEATURES
    ).transform(dataset)
    train = featurized.filter(F.col("split") == "train")
    labels = sorted(row.label for row in train.select("label").distinct().collect())
    if len(labels) < 2:
        predictions = dataset.withColumn(
            "predicted", F.lit(labels[0] if labels else None).cast(TEXT)
        )
    else:
        indexed_train = train.withColumn(
            "class", F.array_position(F.lit(labels), F.col("label")) - 1
        )
        scored = NaiveBayes(labelCol="class").fit(indexed_train).transform(featurized)
        predictions = scored.withColumn(
            "predicted", F.get(F.lit(labels), F.col("prediction").cast("int"))
        )
    return predictions.select(
        F.col("_id").alias("feedback_id"), "answer_pos", "label", "split", "predicted"
    )


def predict_user_types(responses: DataFrame) -> DataFrame:
    """Predict each response's user type and its probability, using naive Bayes over all types in the training set."""
    examples = deduplicate_responses(
        responses,
        F.col("user_info.ind_type").alias("label"),
        _response_features().alias("tokens"),
    )
    feature_set_hash = fingerprint(F.to_json(F.sort_array("tokens")))
    dataset = materialize(
        examples.withColumns({"split": _dataset_split(), "case": feature_set_hash})
    )
    feature_sets = dataset.select("case", "tokens").dropDuplicates(["case"])
    prediction_lookup = materialize(
        predict_labels(dataset.filter(F.col("split") == "train"), feature_sets)
    )
    predictions = join_lookup(dataset, prediction_lookup, ["case"], "left")
    return predictions.select(
        F.col("_id").alias("feedback_id"), "label", "split", "predicted", "confidence"
    )


def learn_missing_sentiment(spark: SparkSession, source: str) -> DataFrame:
    """Train a classifier on the labelled answers and impute sentiment where analytics records would have none."""
    return predict_sentiments(Export(spark, source).responses)


def learn_missing_user_type(spark: SparkSession, source: str) -> DataFrame:
    """Train a classifier on respondents' company size and answers, and predict missing user types."""
    return predict_user_types(Export(spark, source).responses)


def _dataset_split() -> Column:
    is_test = F.right("_id", F.lit(1)).isin(*HELD_OUT_DIGITS)
    return (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )


def _response_features() -> Column:
    """Build feature tokens from company size, language, and each answer's choice, sentiment and attachment presence."""

    def format_feature(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}="), value)

    def extract_answer_features(answer: Column) -> Column:
        choice = F.when(
            answer["source_language"].isNull(),
            fingerprint(folded(answer["answer_text"])),
        )
        return F.array(
            format_feature("choice", choice),
            format_feature("sentiment", answer["main_sentiment_en"]["type"]),
            F.when(answer["nameAttachment"].isNotNull(), "attachment"),
        )

    answers = select_answer_fields(
        "answer_text", "source_language", "nameAttachment", "main_sentiment_en"
    )
    respondent_features = F.array(
        format_feature("size", F.coalesce("user_info.companySize", F.lit(""))),
        format_feature(
            "language", F.coalesce(F.lower("open_answers_language"), F.lit(""))
        ),
    )
    return F.array_union(
        respondent_features,
        drop_nulls(F.flatten(F.transform(answers, extract_answer_features))),
    )
