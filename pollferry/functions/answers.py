"""Column expressions for a response's answers array."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollferry.functions.lists import list_length, drop_nulls
from pollferry.functions.text import is_blank, trimmed
from pollferry.schemas import ANSWERS_FIELD

ENGLISH = "en"
POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS = ("positive", "neutral", "negative")

# Tolerance for the floating-point error left when scores cancel out. The error's sign depends on summation order.
SCORE_EPSILON = 1e-12


def answer_values(field: str) -> Column:
    """Return one field of every answer as an array, so the Parquet scan can be pruned to that field."""
    return F.col(f"{ANSWERS_FIELD}.{field}")


def answer_count() -> Column:
    """Count the answers, including null elements, without reading their text. Return 0 for a null array."""
    return list_length(answer_values("question_number"))


def attachment_count() -> Column:
    """Count the answers that have an attachment."""
    return list_length(drop_nulls(answer_values("nameAttachment")))


def select_answer_fields(*fields: str) -> Column:
    """Project ``answers`` to ``fields``, pruning the rest from the Parquet scan. A null answer has null fields."""
    return F.arrays_zip(*[answer_values(field).alias(field) for field in fields]).alias(
        "answers"
    )


def answers_with_position(*fields: str) -> Column:
    """Project non-null ``answers`` to ``fields`` and add ``answer_pos``, the 1-based index in the original array."""

    def with_position(answer: Column, index: Column) -> Column:
        selected_cols = [answer[field].alias(field) for field in fields]
        return F.when(
            answer.isNotNull(),
            F.struct((index + 1).alias("answer_pos"), *selected_cols),
        )

    return drop_nulls(F.transform(ANSWERS_FIELD, with_position)).alias("answers")


def answered_question_numbers() -> Column:
    """Return the distinct question ``numbers`` for which a response has a non-blank answer."""
    non_blank = F.filter(
        select_answer_fields("question_number", "answer_text"),
        lambda answer: ~is_blank(answer["answer_text"]),
    )
    return F.array_distinct(drop_nulls(non_blank["question_number"])).alias("numbers")


def case_answer(question_number: Column, answer_text: Column) -> Column:
    """Return the answer text if its question is the core's ``caseId``, else null. Numbers are compared as strings."""
    return F.when(question_number == F.col("caseId"), answer_text)


def case_answers(answers: Column | str) -> Column:
    """Return the non-null answer texts for the core's ``caseId`` question, in array order."""
    return drop_nulls(
        F.transform(
            answers,
            lambda answer: case_answer(
                answer["question_number"], answer["answer_text"]
            ),
        )
    )


def case_ids(answers: Column | str) -> Column:
    """Return the distinct trimmed, non-blank case ids in ``answers``, in order of first occurrence."""
    return F.array_distinct(drop_nulls(F.transform(case_answers(answers), trimmed)))


def english_text(answer: Column) -> Column:
    """Return an answer's translation, falling back to the original text if it is English, else null."""
    translation = answer["translated_answer"]
    return F.when(~is_blank(translation), translation).when(
        answer["source_language"] == ENGLISH, answer["answer_text"]
    )


def snap_score_to_zero(mean_score: Column) -> Column:
    """Set a mean sentiment score to exactly 0 if it is within ``SCORE_EPSILON`` of zero."""
    return F.when(F.abs(mean_score) <= SCORE_EPSILON, 0.0).otherwise(mean_score)
