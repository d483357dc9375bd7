"""Control totals for reconciling a migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.consultations import kind
from pollferry.functions.lists import list_length, drop_nulls
from pollferry.operators.current import (
    get_latest_cores,
    deduplicate_responses,
    consultation_key_col,
)
from pollferry.operators.selection import union_by_name
from pollferry.plans.migrations.link_groups import select_link_lists
from pollferry.schemas import COLLECTIONS, CONSULTATION_KEY, RESPONSES, Collection
from pollferry.sources.export import Export


def count_collection(documents: DataFrame, collection: Collection) -> DataFrame:
    """Return one row with a collection's counts of rows, distinct documents, distinct keys and null-key rows."""
    # Duplicates of a document share its key, so the counts can be rolled up from document to key to collection.
    per_document = documents.groupBy("_id", consultation_key_col(collection)).count()
    per_key = per_document.groupBy(CONSULTATION_KEY).agg(
        F.sum("count").alias("rows"), F.count("*").alias("documents")
    )
    return per_key.select(
        F.lit(collection.name).alias("collection_name"),
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.zeroifnull(F.sum("documents")).alias("document_count"),
        F.count(CONSULTATION_KEY).alias("key_count"),
        F.zeroifnull(
            F.sum(F.when(F.col(CONSULTATION_KEY).isNull(), F.col("rows")))
        ).alias("null_key_rows"),
    )


def reconcile_totals(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare the latest core's declared total with the distinct response count for each consultation key."""
    declared_counts = get_latest_cores(
        cores, F.col("totalFeedbacks").alias("declared")
    ).withColumn("has_core", F.lit(True))
    exported_counts = (
        deduplicate_responses(responses)
        .filter(F.col(CONSULTATION_KEY).isNotNull())
        .groupBy(CONSULTATION_KEY)
        .count()
    )
    difference = F.zeroifnull("count") - F.col("declared")
    status = (
        F.when(F.col("has_core").isNull(), "no_core")
        .when(F.col("declared").isNull(), "undeclared")
        .when(difference == 0, "equal")
        .when(difference < 0, "short")
        .otherwise("surplus")
    )
    return declared_counts.join(exported_counts, CONSULTATION_KEY, "full").select(
        CONSULTATION_KEY,
        "declared",
        F.zeroifnull("count").alias("exported"),
        difference.alias("difference"),
        status.alias("status"),
    )


def count_link_rows(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the rows per kind that joining responses to link groups would produce, without materializing them."""
    group_count = list_length("group_ids")
    linked_count = list_length(drop_nulls("parent_ids"))
    unlinked_count = F.greatest(list_length("parent_ids"), F.lit(1)) - linked_count
    rows_per_response = (
        select_link_lists(cores)
        .filter(group_count > 0)
        .groupBy(F.col("joinId").alias(CONSULTATION_KEY), kind())
        .agg(
            F.sum(group_count * linked_count).alias("linked"),
            F.sum(group_count * unlinked_count).alias("unlinked"),
        )
    )
    response_counts = responses.groupBy(consultation_key_col(RESPONSES)).agg(
        F.count("*").alias("rows"), F.count_distinct("_id").alias("documents")
    )
    return (
        rows_per_response.join(response_counts, CONSULTATION_KEY)
        .groupBy("kind")
        .agg(
            F.sum(F.col("rows") * F.col("linked")).alias("linked_rows"),
            F.sum(F.col("rows") * F.col("unlinked")).alias("unlinked_rows"),
            F.sum("documents").alias("responses"),
        )
    )


def collection_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows, documents and consultation keys of each collection, as control totals for a migration."""
    export = Export(spark, source)
    return union_by_name(
        count_collection(export.read(collection), collection)
        for collection in COLLECTIONS
    )


def feedback_total_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Compare each consultation's stored feedback counter with the responses actually exported."""
    export = Export(spark, source)
    return reconcile_totals(export.cores, export.responses)


def response_link_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the response rows with and without a linked question, to check the feedback migration's first join."""
    export = Export(spark, source)
    return count_link_rows(export.cores, export.responses)
