"""Extract a single consultation into a small standalone export for trial migrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.json_text import member_text
from pollferry.operators.current import consultation_key_col
from pollferry.operators.selection import union_by_name
from pollferry.schemas import (
    ANSWERS_FIELD,
    COLLECTIONS,
    CORES,
    CONSULTATION_KEY,
    RESPONSES,
    STATISTICS,
    Collection,
)
from pollferry.sources.export import Export, write_documents
from pollferry.sources.formats import write_lines
from pollferry.sources.storage import child, exists, resolve_output_path

# The array field, per collection, whose length is a rough indicator of document size.
MAIN_LISTS = {
    CORES.name: "sets",
    RESPONSES.name: ANSWERS_FIELD,
    STATISTICS.name: "total_answers.main_keywords_en",
}


def find_largest_consultation(responses: DataFrame) -> str | None:
    """Return the key with the most response rows (the smallest key on a tie), or ``None`` if no response has a key."""
    counts = (
        responses.groupBy(consultation_key_col(RESPONSES))
        .count()
        .filter(F.col(CONSULTATION_KEY).isNotNull())
    )
    top_row = counts.orderBy(F.desc("count"), CONSULTATION_KEY).first()
    return None if top_row is None else top_row[CONSULTATION_KEY]


def extract_consultation_slice(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    consultation_key: str | None = None,
) -> DataFrame:
    """Copy one consultation (default: most responses) from all four collections, and list the documents written.

    Writes one JSON folder per collection to ``output``, which is a valid ``source`` for any job on those collections.
    Fails without writing anything if any of the four folders already exists.
    """
    export = Export(spark, source)
    slice_export = Export(spark, resolve_output_path(spark, source, output))
    output_paths = [
        child(slice_export.root, collection.name) for collection in COLLECTIONS
    ]
    existing_paths = [path for path in output_paths if exists(spark, path)]
    if existing_paths:
        raise FileExistsError(f"The slice would overwrite {', '.join(existing_paths)}.")
    if consultation_key is None:
        consultation_key = find_largest_consultation(export.responses)
    for collection, path in zip(COLLECTIONS, output_paths):
        _copy_documents(export, collection, consultation_key, path)
    return union_by_name(
        _summarize_documents(slice_export, collection) for collection in COLLECTIONS
    )


def _copy_documents(
    export: Export,
    collection: Collection,
    consultation_key: str | None,
    output_path: str,
) -> None:
    if export.has_table(collection.name):
        documents = export.read(collection).filter(
            F.col(collection.key) == consultation_key
        )
        write_documents(documents, output_path)
    else:
        # Copy the raw lines to preserve fields that are not in the declared schema.
        key = member_text(F.col("line_text"), collection.key)
        write_lines(
            export.file_lines(collection).filter(key == consultation_key), output_path
        )


def _summarize_documents(slice_export: Export, collection: Collection) -> DataFrame:
    array_field = MAIN_LISTS.get(collection.name)
    return slice_export.read(collection).select(
        F.lit(collection.name).alias("collection_name"),
        consultation_key_col(collection),
        F.col("_id").alias("document_id"),
        (F.array_size(array_field) if array_field else F.lit(None).cast("int")).alias(
            "list_size"
        ),
    )
