"""Line-level validation of a raw export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from pollferry.functions.json_text import (
    is_blank_line,
    is_json,
    opens_object,
    parse_members,
    variant_text,
)
from pollferry.operators.joins import join_lookup
from pollferry.schemas import CORES, RESPONSES, TEXT, struct_type
from pollferry.sources.export import Export
from pollferry.sources.formats import write_lines, write_parquet
from pollferry.sources.scratch import materialize
from pollferry.sources.storage import child, resolve_output_path

DOCUMENT_ID_PATTERN = r"\A[0-9a-f]{24}\z"

# Read the id as a variant, because a 24-digit number would pass validation once cast to a string.
IDENTITY_SCHEMA = struct_type(
    _id=struct_type(**{"$oid": VariantType()}), **{CORES.key: TEXT, RESPONSES.key: TEXT}
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each line's ``document_id`` and its first failed line-level check as ``fault`` (null if valid)."""
    text = F.col("line_text")
    identity = F.col("identity")
    document_id = F.col("document_id")
    key = F.when(F.col("collection_name") == CORES.name, identity[CORES.key]).otherwise(
        identity[RESPONSES.key]
    )
    validation_error = (
        F.when(is_blank_line(text), "blank")
        .when(~is_json(text), "malformed")
        .when(~opens_object(text), "not_object")
        .when(document_id.isNull() | ~document_id.rlike(DOCUMENT_ID_PATTERN), "no_id")
        .when(key.isNull(), "no_key")
    )
    return (
        lines.withColumn(
            "identity", F.when(opens_object(text), parse_members(text, IDENTITY_SCHEMA))
        )
        .withColumn("document_id", variant_text(identity["_id"]["$oid"]))
        .select(
            "line_id", "collection_name", document_id, validation_error.alias("fault")
        )
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that fail validation or duplicate an earlier valid line's document id, each with a ``reason``.

    Line text is parsed once and excluded from duplicate detection, which only needs ids.
    """
    validated = materialize(validate_lines(lines))
    document_key = ["collection_name", "document_id"]
    valid_lines = validated.filter(F.col("fault").isNull())
    line_ranges = valid_lines.groupBy(*document_key).agg(
        F.min("line_id").alias("first_line"), F.max("line_id").alias("last_line")
    )
    duplicate_keys = line_ranges.filter(F.col("first_line") < F.col("last_line"))
    duplicate_lines = join_lookup(valid_lines, duplicate_keys, document_key).filter(
        F.col("line_id") > F.col("first_line")
    )
    invalid_lines = validated.filter(F.col("fault").isNotNull()).select(
        "line_id", F.col("fault").alias("reason")
    )
    reasons = invalid_lines.unionByName(
        duplicate_lines.select("line_id", F.lit("repeat").alias("reason"))
    )
    return lines.join(reasons, "line_id").select(
        "line_id", "collection_name", "file_name", "reason", "line_text"
    )


def quarantine_export_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate a raw export, then quarantine and return the rejected lines with their reasons.

    Overwrites ``output/quarantine`` with the rejected lines and ``output/accepted`` with all others, unchanged
    and partitioned by collection. ``output/accepted`` is a valid ``source`` for the other jobs.
    """
    output_dir = resolve_output_path(spark, source, output)
    lines = Export(spark, source).lines()
    rejected = write_parquet(
        rejected_lines(lines), child(output_dir, "quarantine"), replace=True
    )
    accepted = lines.join(rejected.select("line_id"), "line_id", "left_anti")
    write_lines(
        accepted,
        child(output_dir, "accepted"),
        replace=True,
        folders_by=["collection_name"],
    )
    return rejected
