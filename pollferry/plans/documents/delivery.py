"""Plan load batches for the target store and sample responses for manual review after the load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import answer_values
from pollferry.functions.consultations import kind
from pollferry.functions.lists import list_sum
from pollferry.functions.respondents import language, user_type
from pollferry.functions.text import byte_count
from pollferry.operators.current import (
    get_latest_cores,
    deduplicate_responses,
    select_response_keys,
)
from pollferry.operators.joins import join_lookup
from pollferry.operators.ordered import with_preceding_sum
from pollferry.operators.selection import top_n_per_key
from pollferry.schemas import CONSULTATION_KEY
from pollferry.sources.export import Export


def assign_load_batches(responses: DataFrame, batch_bytes: int) -> DataFrame:
    """Batch each consultation's responses in submission order and return one summary row per batch.

    A new batch starts once the cumulative text size reaches a multiple of ``batch_bytes``. Responses are never
    split, so a very large one leaves a gap in the batch numbers.
    """
    if batch_bytes < 1:
        raise ValueError(f"The batch size must be positive, not {batch_bytes}.")
    texts = F.concat(answer_values("answer_text"), answer_values("translated_answer"))
    response_sizes = deduplicate_responses(
        responses, list_sum(F.transform(texts, byte_count), "bigint").alias("size")
    )
    response_offsets = with_preceding_sum(
        response_sizes.dropna(subset=CONSULTATION_KEY),
        [CONSULTATION_KEY],
        "_id",
        "size",
        name="bytes_before",
    )
    batch_no = F.call_function("div", F.col("bytes_before"), F.lit(batch_bytes))
    return response_offsets.groupBy(CONSULTATION_KEY, batch_no.alias("batch_no")).agg(
        F.count("*").alias("responses"),
        F.sum("size").alias("text_bytes"),
        F.min("_id").alias("first_feedback_id"),
        F.max("_id").alias("last_feedback_id"),
    )


def stratified_sample(
    cores: DataFrame, responses: DataFrame, per_stratum: int
) -> DataFrame:
    """Return the first ``per_stratum`` responses per kind, language and user type, ordered by the id's SHA-256."""
    response_attributes = deduplicate_responses(
        responses, language(), user_type().alias("user_type")
    )
    # Wrap the stratum columns in a struct to make the join below null-safe.
    population = join_lookup(
        response_attributes,
        get_latest_cores(cores, kind()),
        [CONSULTATION_KEY],
        keys_like=select_response_keys(responses),
    ).select(
        "_id",
        CONSULTATION_KEY,
        F.struct("kind", "language", "user_type").alias("stratum"),
    )
    stratum_sizes = population.groupBy("stratum").agg(
        F.count(CONSULTATION_KEY).alias("stratum_size")
    )
    sample = top_n_per_key(
        population, ["stratum"], [F.sha2("_id", 256)], per_stratum, rank="draw_no"
    )
    return sample.join(stratum_sizes, "stratum").select(
        F.col("_id").alias("feedback_id"),
        CONSULTATION_KEY,
        "stratum.*",
        "draw_no",
        "stratum_size",
    )


def response_load_batches(
    spark: SparkSession, source: str, batch_bytes: int = 16_384
) -> DataFrame:
    """Split each consultation's responses into similarly sized batches, in submission order, for bulk loading."""
    return assign_load_batches(Export(spark, source).responses, batch_bytes)


def review_sample(spark: SparkSession, source: str, per_stratum: int = 5) -> DataFrame:
    """Draw a deterministic sample per kind, language and user type, for manual review of migrated records."""
    export = Export(spark, source)
    return stratified_sample(export.cores, export.responses, per_stratum)
