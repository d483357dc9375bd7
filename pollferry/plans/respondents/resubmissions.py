"""Detect responses superseded by a later submission from the same respondent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import select_answer_fields
from pollferry.functions.lists import drop_nulls
from pollferry.functions.respondents import email
from pollferry.functions.text import fingerprint
from pollferry.operators.current import deduplicate_responses
from pollferry.operators.ordered import with_successors
from pollferry.schemas import CONSULTATION_KEY
from pollferry.sources.export import Export
from pollferry.sources.scratch import materialize

SENDER_KEY = [CONSULTATION_KEY, "email"]


def find_superseded(responses: DataFrame) -> DataFrame:
    """Find responses superseded by another with the same e-mail and consultation, and count the changed answers.

    Submissions are ordered using ids alone. Answers are then compared by fingerprint, for consecutive versions only.
    """
    submissions = deduplicate_responses(responses, email()).dropna(subset=SENDER_KEY)
    ordered = with_successors(
        submissions,
        SENDER_KEY,
        "_id",
        following="next_feedback_id",
        last="final_feedback_id",
    )
    superseded = materialize(
        ordered.dropna(subset="next_feedback_id").withColumnRenamed(
            "_id", "feedback_id"
        )
    )
    both_versions = superseded.withColumn(
        "_id", F.explode(F.array("feedback_id", "next_feedback_id"))
    )
    encoded_answers = drop_nulls(
        F.transform(
            select_answer_fields("question_number", "answer_text"), _encode_answer
        )
    )
    # If the id set is small enough to broadcast, Spark applies the semi join at the scan and hashes only matching rows.
    encoded_responses = deduplicate_responses(
        responses, encoded_answers.alias("statements")
    ).join(both_versions, "_id", "left_semi")

    def get_version_answers(id_col: str) -> Column:
        return F.first(
            F.when(F.col("_id") == F.col(id_col), F.col("statements")), ignorenulls=True
        )

    version_pairs = (
        both_versions.join(encoded_responses.drop(CONSULTATION_KEY), "_id")
        .groupBy(*superseded.columns)
        .agg(
            get_version_answers("feedback_id").alias("earlier"),
            get_version_answers("next_feedback_id").alias("later"),
        )
    )
    symmetric_diff = F.concat(
        F.array_except("earlier", "later"), F.array_except("later", "earlier")
    )
    changed_count = F.array_size(
        F.array_distinct(F.transform(symmetric_diff, _decode_question_number))
    )
    return version_pairs.select(
        *superseded.columns, changed_count.alias("changed_questions")
    )


def superseded_submissions(spark: SparkSession, source: str) -> DataFrame:
    """Find responses that the same respondent later resubmitted to the same consultation, and count the changes."""
    return find_superseded(Export(spark, source).responses)


def _encode_answer(answer: Column) -> Column:
    """Encode an answer's question number and text fingerprint as one string, or null if either is null.

    Spark compares arrays of strings by hashing, but arrays of structs element by element.
    """
    return F.concat(
        F.hex(answer["question_number"]), F.lit(":"), fingerprint(answer["answer_text"])
    )


def _decode_question_number(statement: Column) -> Column:
    return F.substring_index(statement, ":", 1)
