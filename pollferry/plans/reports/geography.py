"""Response counts by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from pollferry.functions.json_text import parse_object, variant_number
from pollferry.operators.current import deduplicate_responses
from pollferry.operators.joins import join_lookup
from pollferry.schemas import CONSULTATION_KEY, TEXT, struct_type
from pollferry.sources.export import Export
from pollferry.sources.scratch import materialize

PAYLOAD_SCHEMA = struct_type(country=TEXT, geometry=VariantType())


def count_responses_by_country(responses: DataFrame) -> DataFrame:
    """Return response counts and shares per consultation and country, with the country's most frequent coordinates."""
    location_counts = materialize(_count_by_country_payload(responses))
    country_counts = location_counts.groupBy(CONSULTATION_KEY, "country").agg(
        F.sum("count").alias("responses")
    )
    consultation_totals = location_counts.groupBy(CONSULTATION_KEY).agg(
        F.sum("count").alias("turnout")
    )
    country_coordinates = (
        location_counts.dropna(subset=["country", "longitude", "latitude"])
        .groupBy("country", "longitude", "latitude")
        .agg(F.sum("count").alias("votes"))
        .groupBy("country")
        .agg(F.min(F.struct(-F.col("votes"), "longitude", "latitude")).alias("point"))
    )
    with_totals = join_lookup(
        country_counts,
        consultation_totals,
        [CONSULTATION_KEY],
        keys_like=location_counts,
    )
    return join_lookup(
        with_totals, country_coordinates, ["country"], "left", keys_like=location_counts
    ).select(
        CONSULTATION_KEY,
        "country",
        "responses",
        (F.col("responses") / F.col("turnout")).alias("share"),
        "point.longitude",
        "point.latitude",
    )


def geo_responses_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Count each consultation's responses by country, with coordinates taken from the embedded geometry."""
    return count_responses_by_country(Export(spark, source).responses)


def _count_by_country_payload(responses: DataFrame) -> DataFrame:
    """Count responses by consultation and JSON payload, so that each payload is parsed only once per consultation."""
    payload_counts = (
        deduplicate_responses(responses, "user_info.countries")
        .dropna(subset=CONSULTATION_KEY)
        .groupBy(CONSULTATION_KEY, "countries")
        .count()
    )
    parsed = payload_counts.withColumn(
        "payload", parse_object(F.col("countries"), PAYLOAD_SCHEMA)
    ).withColumn(
        "coordinates",
        F.try_variant_get("payload.geometry", "$.coordinates", "array<variant>"),
    )
    coordinate_cols = [
        F.when(
            F.array_size("coordinates") == 2,
            variant_number(F.get("coordinates", index)),
        ).alias(name)
        for index, name in enumerate(("longitude", "latitude"))
    ]
    return parsed.select(CONSULTATION_KEY, "payload.country", *coordinate_cols, "count")
