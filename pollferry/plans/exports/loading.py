"""Load raw export lines into typed Parquet tables.

Each job writes typed rows to ``output/table`` and lines that are not JSON objects to ``output/unreadable``,
so that every line of the collection is accounted for. It fails if the output exists, unless ``replace`` is set.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.consultations import question_type
from pollferry.functions.json_text import is_json_object
from pollferry.functions.lists import drop_nulls
from pollferry.schemas import (
    CORES,
    INTEGER,
    NUMBER,
    QUESTIONS,
    RESPONSES,
    STATISTICS,
    TEXT,
    Collection,
    struct_type,
)
from pollferry.sources.export import Export, parse_documents
from pollferry.sources.formats import write_parquet
from pollferry.sources.storage import child, resolve_output_path

ITEM_DETAILS_SCHEMA = struct_type(
    item_text=TEXT, lemma_count=INTEGER, entity_type=TEXT, score=NUMBER
)


def statistics_items(statistics: DataFrame) -> DataFrame:
    """Explode parsed statistics into one row per summary sentence, keyword and entity."""
    total_answers = F.col("total_answers")
    items = F.concat(
        _items(
            "sentence",
            total_answers["main_sentences_edmundson_classical"],
            lambda item: {"item_text": item},
        ),
        _items(
            "keyword",
            total_answers["main_keywords_en"],
            lambda item: {
                "item_text": item["lemmatized"],
                "lemma_count": item["lemma_count"],
            },
        ),
        _items(
            "entity",
            total_answers["main_entities_en"],
            lambda item: {
                "item_text": item["text"],
                "entity_type": item["type"],
                "score": item["score"],
            },
        ),
    )
    question_key = [STATISTICS.key, "question_number"]
    exploded = statistics.select("line_id", *question_key, F.inline(items))
    return exploded.select(
        "line_id", "item_kind", "item_pos", *question_key, *ITEM_DETAILS_SCHEMA.names
    )


def load_export_cores(
    spark: SparkSession, source: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Load the raw consultation documents into a typed nested table."""
    return _load_collection(spark, source, output, replace, CORES, _with_document_id)


def load_export_responses(
    spark: SparkSession, source: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Load the raw responses, including respondent details and answers, into a typed nested table."""
    return _load_collection(
        spark, source, output, replace, RESPONSES, _with_document_id
    )


def load_export_questions(
    spark: SparkSession, source: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Load the raw questions into a typed table, and label each as open or closed."""
    return _load_collection(
        spark, source, output, replace, QUESTIONS, _with_question_type
    )


def load_export_question_stats(
    spark: SparkSession, source: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Load the raw text statistics into a flat table of summary sentences, keywords and entities."""
    return _load_collection(
        spark, source, output, replace, STATISTICS, statistics_items
    )


def _load_collection(
    spark: SparkSession,
    source: str,
    output: str | None,
    replace: bool,
    collection: Collection,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    output_dir = resolve_output_path(spark, source, output)
    lines = Export(spark, source).lines(collection)
    write_parquet(
        lines.filter(~is_json_object(F.col("line_text"))),
        child(output_dir, "unreadable"),
        replace=replace,
    )
    return write_parquet(
        transform(parse_documents(lines, collection, "line_id")),
        child(output_dir, "table"),
        replace=replace,
    )


def _with_document_id(documents: DataFrame) -> DataFrame:
    return documents.withColumnRenamed("_id", "document_id")


def _with_question_type(questions: DataFrame) -> DataFrame:
    return _with_document_id(questions).select("*", question_type())


def _items(
    kind: str, elements: Column, extract_fields: Callable[[Column], dict[str, Column]]
) -> Column:
    """Convert non-null array elements to structs with a common schema, filling missing fields with null."""

    def build_item(element: Column, index: Column) -> Column:
        extracted = extract_fields(element)
        fields = [
            extracted.get(field.name, F.lit(None).cast(field.dataType)).alias(
                field.name
            )
            for field in ITEM_DETAILS_SCHEMA
        ]
        return F.when(
            element.isNotNull(),
            F.struct(
                F.lit(kind).alias("item_kind"), (index + 1).alias("item_pos"), *fields
            ),
        )

    return drop_nulls(F.transform(elements, build_item))
