"""Copy an export, fixing the data quality issues that cause migrations to drop or duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.operators.current import consultation_key_col
from pollferry.operators.joins import join_lookup
from pollferry.operators.selection import get_latest_per_key, union_by_name
from pollferry.plans.audits.keys import find_unknown_keys
from pollferry.schemas import COLLECTIONS, CONSULTATION_KEY, Collection
from pollferry.sources.export import Export
from pollferry.sources.formats import write_parquet
from pollferry.sources.scratch import materialize
from pollferry.sources.storage import resolve_output_path


def find_key_corrections(cores: DataFrame, referenced_keys: DataFrame) -> DataFrame:
    """Return the misspelt keys in ``referenced_keys`` that have an unambiguous ``suggested_key``."""
    return find_unknown_keys(cores, referenced_keys.distinct()).dropna(
        subset="suggested_key"
    )


def repair_documents(
    documents: DataFrame, collection: Collection, corrections: DataFrame
) -> DataFrame:
    """Correct keys and deduplicate to the latest version of each document. ``original_key`` holds any replaced key.

    Documents with a null in their natural key are retained, and deduplicated only against rows with the same ``_id``.
    """
    key = F.col(collection.key)
    suggested_key = F.col("suggested_key")
    joined = join_lookup(
        documents,
        corrections.withColumnRenamed(CONSULTATION_KEY, collection.key),
        [collection.key],
        "left",
    )
    corrected = joined.withColumns(
        {
            "original_key": F.when(suggested_key.isNotNull(), key),
            collection.key: F.coalesce(suggested_key, key),
        }
    )
    fallback_key = F.when(F.concat(*collection.natural_key).isNull(), F.col("_id"))
    latest = get_latest_per_key(
        corrected.withColumn("alone", fallback_key), [*collection.natural_key, "alone"]
    )
    return latest.select(*collection.schema.names, "original_key")


def repair_export(
    spark: SparkSession, source: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Copy the export, correcting misspelt keys and dropping duplicate or outdated documents, and list those retained.

    Writes four Parquet tables to ``output``, which is then a valid ``source`` for any job that reads the collections.
    """
    export = Export(spark, source)
    target = Export(spark, resolve_output_path(spark, source, output))
    referenced_keys = union_by_name(
        export.read(collection).select(consultation_key_col(collection))
        for collection in COLLECTIONS
    )
    corrections = materialize(find_key_corrections(export.cores, referenced_keys))

    def repair_collection(collection: Collection) -> DataFrame:
        documents = repair_documents(export.read(collection), collection, corrections)
        return write_parquet(
            documents, target.table_path(collection.name), replace=replace
        ).select(
            F.lit(collection.name).alias("collection_name"),
            F.col("_id").alias("document_id"),
            consultation_key_col(collection),
            "original_key",
        )

    return union_by_name([repair_collection(collection) for collection in COLLECTIONS])
