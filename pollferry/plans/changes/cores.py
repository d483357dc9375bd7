"""Upsert stored consultations from subsequent raw exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.operators.selection import get_latest_per_key, union_by_name
from pollferry.schemas import CORES
from pollferry.sources.export import Export, parse_documents
from pollferry.sources.keyed_table import VERSION_COLUMN, KeyedTable
from pollferry.sources.storage import resolve_output_path


def open_core_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the core table at ``path``, keyed by document id."""
    return KeyedTable(spark, path, CORES.schema, ["_id"])


def parse_incoming_cores(lines: DataFrame) -> DataFrame:
    """Parse raw core lines and return the latest parseable version for each non-null id."""
    cores_with_id = parse_documents(lines, CORES, "line_id").filter(
        F.col("_id").isNotNull()
    )
    return get_latest_per_key(cores_with_id, ["_id"], "line_id").drop("line_id")


def upsert_cores(table: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Upsert the incoming cores and return every stored core with its upsert ``outcome``."""
    version = table.upsert(incoming)
    current_snapshot = table.read_versioned(as_of=version)
    body = F.struct(*CORES.body.names)
    previous_snapshot = table.read(as_of=version - 1).select(
        "_id", body.alias("before")
    )
    previous_body = F.col("before")
    outcome = (
        F.when(previous_body.isNull(), "inserted")
        .when(previous_body == body, "unchanged")
        .otherwise("updated")
    )
    upserted_rows = (
        current_snapshot.filter(F.col(VERSION_COLUMN) == version)
        .join(previous_snapshot, "_id", "left")
        .withColumn("outcome", outcome)
    )
    retained_rows = current_snapshot.filter(F.col(VERSION_COLUMN) < version).withColumn(
        "outcome", F.lit("kept")
    )
    return union_by_name([retained_rows, upserted_rows]).select(
        F.col("_id").alias("document_id"), "outcome", *CORES.body.names
    )


def upsert_cores_from_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the cores from the raw export lines into the table at ``output``, and report each core's outcome.

    If the table does not exist, it is initialized from the exported cores.
    """
    export = Export(spark, source)
    table = open_core_table(spark, resolve_output_path(spark, source, output))
    table.create(export.cores.dropDuplicates(["_id"]))
    return upsert_cores(table, parse_incoming_cores(export.lines(CORES)))
