"""Profile response fields to guide schema mapping and storage sizing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from pollferry.functions.answers import select_answer_fields, answer_values
from pollferry.functions.dates import created_month
from pollferry.functions.json_text import (
    is_json,
    opens_object,
    parse_members,
    variant_text,
)
from pollferry.functions.lists import count_where, list_length
from pollferry.functions.respondents import email
from pollferry.functions.text import byte_count, fingerprint
from pollferry.operators.current import deduplicate_responses
from pollferry.schemas import (
    ANSWER_SCHEMA,
    ANSWERS_FIELD,
    RESPONDENT_SCHEMA,
    RESPONSES,
    TEXT,
    struct_type,
)
from pollferry.sources.export import Export

RESPONSE_TEXT_FIELDS = (
    RESPONSES.key,
    "open_answers_language",
    *[f"user_info.{name}" for name in RESPONDENT_SCHEMA.names],
)
ANSWER_TEXT_FIELDS = (
    *[field.name for field in ANSWER_SCHEMA if field.dataType == TEXT],
    "main_sentiment_en.type",
)

QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}
# A quantile's maximum rank error is the number of answers divided by this value.
QUANTILE_ACCURACY = 10_000
# 2**14 HyperLogLog registers give a standard error of 0.8% in the respondent count.
SKETCH_BITS = 14


def profile_fields(responses: DataFrame) -> DataFrame:
    """Compute the value, null, blank and distinct counts and the maximum length of each text field."""
    fields = {path: F.array(path) for path in RESPONSE_TEXT_FIELDS}
    fields |= {
        f"{ANSWERS_FIELD}.{field}": answer_values(field) for field in ANSWER_TEXT_FIELDS
    }
    array_cols = list(fields.values())
    profile = _profile_completeness(responses, array_cols).join(
        _profile_cardinality(responses, array_cols), "field_no", "left"
    )
    return profile.select(
        F.get(F.lit(list(fields)), "field_no").alias("field_path"),
        *[
            F.zeroifnull(name).alias(name)
            for name in ("value_count", "null_count", "blank_count", "distinct_count")
        ],
        "max_length",
    )


def classify_country_payloads(responses: DataFrame) -> DataFrame:
    """Count responses by the validation status of their country payload. Each distinct payload is parsed once."""
    payload = F.col("payload")
    payloads = (
        deduplicate_responses(responses, F.col("user_info.countries").alias("payload"))
        .groupBy("payload")
        .agg(F.count("*").alias("responses"), F.min("_id").alias("first_id"))
        .withColumn(
            "country",
            parse_members(payload, struct_type(country=VariantType()))["country"],
        )
    )
    status = (
        F.when(payload.isNull(), "missing")
        .when(F.trim(payload) == "", "blank")
        .when(~is_json(payload), "malformed")
        .when(~opens_object(payload), "not_object")
        .when(F.col("country").isNull() | F.is_variant_null("country"), "no_country")
        .when(variant_text(F.col("country")).isNull(), "not_text")
        .otherwise("ok")
    )
    return payloads.groupBy(status.alias("status")).agg(
        F.sum("responses").alias("responses"),
        F.count("payload").alias("distinct_payloads"),
        F.min("first_id").alias("first_feedback_id"),
    )


def answer_size_quantiles(responses: DataFrame) -> DataFrame:
    """Compute the exact count, total and maximum and approximate quantiles of answer byte sizes per source language."""
    answers = select_answer_fields("source_language", "answer_text")
    answers_with_text = F.filter(
        answers, lambda answer: answer["answer_text"].isNotNull()
    )
    sizes = F.transform(
        answers_with_text,
        lambda answer: F.struct(
            answer["source_language"].alias("source_language"),
            byte_count(answer["answer_text"]).alias("size"),
        ),
    )
    language_stats = (
        deduplicate_responses(responses, sizes.alias("sizes"))
        .select(F.inline("sizes"))
        .groupBy("source_language")
        .agg(
            F.count("*").alias("answers"),
            F.sum("size").alias("total_bytes"),
            F.max("size").alias("max_bytes"),
            F.percentile_approx(
                "size", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantiles = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return language_stats.withColumns(quantiles).drop("quantiles")


def count_respondents_per_period(responses: DataFrame) -> DataFrame:
    """Count rows and estimate distinct emails per month, per year and overall, using monthly HyperLogLog sketches."""
    monthly_sketches = (
        responses.select(created_month("_id").alias("month"), email())
        .filter(F.col("email").isNotNull())
        .groupBy("month")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("email", SKETCH_BITS).alias("sketch"),
        )
    )
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("respondents"),
        )
    )


def response_field_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every text field of the responses for nulls, blanks, cardinality and length."""
    return profile_fields(Export(spark, source).responses)


def country_payload_audit(spark: SparkSession, source: str) -> DataFrame:
    """Diagnose null respondent countries by classifying the JSON payload in each response."""
    return classify_country_payloads(Export(spark, source).responses)


def approx_answer_size_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate answer size quantiles per language, to choose field limits in the target store."""
    return answer_size_quantiles(Export(spark, source).responses)


def approx_distinct_respondents(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct respondents per month, per year and overall, to size the user store."""
    return count_respondents_per_period(Export(spark, source).responses)


def _profile_completeness(responses: DataFrame, array_cols: list[Column]) -> DataFrame:
    """Count values, nulls and blanks in each array column. Only the counts are shuffled for deduplication."""
    metrics = {
        "value_count": list_length,
        "null_count": lambda texts: count_where(texts, F.isnull),
        "blank_count": lambda texts: count_where(
            texts, lambda text: F.trim(text) == ""
        ),
    }
    response_counts = [
        count_fn(texts).alias(f"{name}_{field_no}")
        for field_no, texts in enumerate(array_cols)
        for name, count_fn in metrics.items()
    ]
    totals = [
        F.struct(
            F.lit(field_no).alias("field_no"),
            *[F.sum(f"{name}_{field_no}").alias(name) for name in metrics],
        )
        for field_no in range(len(array_cols))
    ]
    return (
        responses.select("_id", *response_counts)
        .distinct()
        .select(F.inline(F.array(*totals)))
    )


def _profile_cardinality(responses: DataFrame, array_cols: list[Column]) -> DataFrame:
    """Compute the distinct count and maximum text length for each array column.

    Duplicates affect neither metric, so deduplication is skipped.
    """
    texts = responses.select(
        F.posexplode(F.array(*array_cols)).alias("field_no", "texts")
    )
    text = F.col("text")
    return (
        texts.select("field_no", F.explode("texts").alias("text"))
        .groupBy("field_no")
        .agg(
            F.count_distinct(fingerprint(text)).alias("distinct_count"),
            F.max(F.length(text)).alias("max_length"),
        )
    )
