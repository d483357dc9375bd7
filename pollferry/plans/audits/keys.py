"""Audit key constraints the source does not enforce: orphaned keys, duplicate keys and mismatched question numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import answer_values
from pollferry.functions.consultations import listed_question_numbers
from pollferry.operators.current import (
    get_latest_cores,
    deduplicate_responses,
    consultation_key_col,
)
from pollferry.operators.joins import join_lookup
from pollferry.operators.selection import union_by_name
from pollferry.schemas import (
    CORES,
    CONSULTATION_KEY,
    QUESTION_KEY,
    QUESTIONS,
    RESPONSES,
    STATISTICS,
    TEXT,
    Collection,
)
from pollferry.sources.export import Export
from pollferry.sources.scratch import materialize


def find_unknown_keys(cores: DataFrame, per_key: DataFrame) -> DataFrame:
    """Return the rows of ``per_key`` whose consultation key has no matching core.

    ``suggested_key`` is the known key that matches after trimming and lowercasing, or null if there is no unique match.
    """
    known_keys = (
        cores.select(consultation_key_col(CORES))
        .filter(F.col(CONSULTATION_KEY).isNotNull())
        .distinct()
    )
    normalized_key = F.lower(F.trim(CONSULTATION_KEY)).alias("loose_key")
    suggestions = known_keys.groupBy(normalized_key).agg(
        F.when(F.count("*") == 1, F.min(CONSULTATION_KEY)).alias("suggested_key")
    )
    orphans = materialize(
        per_key.join(known_keys, CONSULTATION_KEY, "left_anti")
    ).select("*", normalized_key)
    return join_lookup(orphans, suggestions, ["loose_key"], "left").select(
        *per_key.columns, "suggested_key"
    )


def find_orphans(
    cores: DataFrame, responses: DataFrame, questions: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Return each collection's keys that have no matching core, with a document count and a suggested correction."""
    references = union_by_name(
        documents.select(
            F.lit(collection.name).alias("collection_name"),
            consultation_key_col(collection),
            "_id",
        )
        for collection, documents in (
            (RESPONSES, responses),
            (QUESTIONS, questions),
            (STATISTICS, statistics),
        )
    )
    per_key = references.groupBy("collection_name", CONSULTATION_KEY).agg(
        F.count_distinct("_id").alias("documents"),
        F.min("_id").alias("first_document_id"),
    )
    return find_unknown_keys(cores, per_key)


def find_duplicate_keys(documents: DataFrame, collection: Collection) -> DataFrame:
    """Return the natural keys with multiple rows in a collection, flagging those whose rows conflict."""
    natural_key = collection.natural_key
    content = F.struct(
        *[name for name in collection.body.names if name not in natural_key]
    )
    per_document = (
        documents.dropna(subset=natural_key)
        .groupBy(*natural_key, "_id")
        .agg(F.count("*").alias("copies"), F.first(content).alias("content"))
    )
    per_key = per_document.groupBy(*natural_key).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("documents"),
        F.max("_id").alias("newest_id"),
        (F.min("content") != F.max("content")).alias("conflicting"),
    )
    return per_key.filter(F.col("row_count") > 1).select(
        F.lit(collection.name).alias("collection_name"),
        consultation_key_col(collection),
        (
            "question_number"
            if "question_number" in natural_key
            else F.lit(None).cast(TEXT).alias("question_number")
        ),
        "row_count",
        "documents",
        "newest_id",
        "conflicting",
    )


def compute_question_coverage(
    cores: DataFrame, responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Count how often each question is defined, listed in a question set and answered, and assign it a ``status``."""
    definitions = questions.select(
        "_id", consultation_key_col(QUESTIONS), "question_number"
    ).distinct()
    question_sources = {
        "definitions": definitions.select(
            CONSULTATION_KEY, F.array("question_number").alias("numbers")
        ),
        "listings": get_latest_cores(cores, listed_question_numbers().alias("numbers")),
        "responses": deduplicate_responses(
            responses,
            F.array_distinct(answer_values("question_number")).alias("numbers"),
        ),
    }
    references = union_by_name(
        df.select(
            CONSULTATION_KEY,
            F.explode("numbers").alias("question_number"),
            F.lit(1).alias(count_col),
        )
        for count_col, df in question_sources.items()
    )
    counts = (
        references.dropna(subset=QUESTION_KEY)
        .groupBy(*QUESTION_KEY)
        .agg(*[F.count(count_col).alias(count_col) for count_col in question_sources])
    )
    status = (
        F.when(F.col("definitions") == 0, "undefined")
        .when(F.col("listings") == 0, "unlisted")
        .when(F.greatest("definitions", "listings") > 1, "ambiguous")
        .when(F.col("responses") == 0, "unanswered")
        .otherwise("ok")
    )
    return counts.withColumn("status", status)


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Find references to nonexistent consultations, and suggest the intended key when it is unambiguous."""
    export = Export(spark, source)
    return find_orphans(
        export.cores, export.responses, export.questions, export.statistics
    )


def repeated_natural_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate consultations, questions and statistics; each duplicate multiplies the migrated records."""
    export = Export(spark, source)
    return union_by_name(
        find_duplicate_keys(export.read(collection), collection)
        for collection in (CORES, QUESTIONS, STATISTICS)
    )


def question_set_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Check that question definitions, question sets and answers are consistent before joining on question number."""
    export = Export(spark, source)
    return compute_question_coverage(export.cores, export.responses, export.questions)
