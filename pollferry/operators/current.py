"""Select the current documents from an export that contains duplicates and outdated versions.

Each function takes the columns to keep and projects them before the shuffle to reduce the data shuffled.
The consultation key is always returned as ``consultation_key``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollferry.functions.answers import (
    select_answer_fields,
    answer_values,
    english_text,
)
from pollferry.functions.text import is_blank
from pollferry.operators.selection import get_latest_per_key, deduplicate_within_batches
from pollferry.schemas import (
    CORES,
    CONSULTATION_KEY,
    QUESTION_KEY,
    QUESTIONS,
    RESPONSES,
    STATISTICS,
    Collection,
)

DELETE = "delete"


def consultation_key_col(collection: Collection) -> Column:
    """Return the collection's consultation key column, aliased to the name shared by all collections."""
    return F.col(collection.key).alias(CONSULTATION_KEY)


def select_response_keys(responses: DataFrame) -> DataFrame:
    """Select the consultation key of every response, including duplicates, for cheap hot key detection."""
    return responses.select(consultation_key_col(RESPONSES))


def select_answer_keys(responses: DataFrame) -> DataFrame:
    """Select the consultation key and question number of every answer, including duplicates, for hot key detection."""
    return responses.select(
        consultation_key_col(RESPONSES),
        F.explode(answer_values("question_number")).alias("question_number"),
    )


def deduplicate_responses(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate batch or streaming responses, returning ``_id``, the consultation key and ``columns``.

    Each task deduplicates locally before the shuffle, so heavily duplicated responses do not cause skew.
    """
    selected = responses.select("_id", consultation_key_col(RESPONSES), *columns)
    return (
        deduplicate_within_batches(selected, "_id")
        if selected.isStreaming
        else selected
    ).dropDuplicates(["_id"])


def extract_english_answers(responses: DataFrame) -> DataFrame:
    """Return each answer that has English ``text``, with its position, question and ``sentiment`` label.

    Deduplication is left to the caller because it is cheaper after the text has been processed.
    """
    fields = select_answer_fields(
        "question_number",
        "answer_text",
        "translated_answer",
        "source_language",
        "main_sentiment_en",
    )
    answers = responses.select(
        "_id",
        consultation_key_col(RESPONSES),
        F.posexplode(fields).alias("index", "answer"),
    ).select(
        "_id",
        (F.col("index") + 1).alias("answer_pos"),
        CONSULTATION_KEY,
        "answer.question_number",
        english_text(F.col("answer")).alias("text"),
        F.col("answer.main_sentiment_en.type").alias("sentiment"),
    )
    return answers.filter(~is_blank(F.col("text")))


def get_latest_cores(cores: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the key and ``columns`` of the latest core for each non-null consultation key."""
    keyed = cores.select("_id", consultation_key_col(CORES), *columns).filter(
        F.col(CONSULTATION_KEY).isNotNull()
    )
    return get_latest_per_key(keyed, [CONSULTATION_KEY]).drop("_id")


def get_latest_questions(questions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the consultation key, question number and ``columns`` of the latest version of each question."""
    return _get_latest_per_question(questions, QUESTIONS, *columns)


def get_latest_statistics(statistics: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the consultation key, question number and ``columns`` of the latest statistics for each question."""
    return _get_latest_per_question(statistics, STATISTICS, *columns)


def get_latest_changes(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest change for each response, with ``_id``, ``change_id``, a ``deleted`` flag and ``columns``."""
    is_deleted = (F.col("operation") == DELETE).alias("deleted")
    return get_latest_per_key(
        changes.select("_id", "change_id", is_deleted, *columns), ["_id"], "change_id"
    )


def _get_latest_per_question(
    documents: DataFrame, collection: Collection, *columns: Column | str
) -> DataFrame:
    keyed = documents.select(
        "_id", consultation_key_col(collection), "question_number", *columns
    )
    valid = keyed.filter(
        F.col(CONSULTATION_KEY).isNotNull() & F.col("question_number").isNotNull()
    )
    return get_latest_per_key(valid, QUESTION_KEY).drop("_id")
