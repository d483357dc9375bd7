"""Answer distributions and response rates per question."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollferry.functions.answers import select_answer_fields, answered_question_numbers
from pollferry.functions.consultations import is_open_question
from pollferry.functions.text import folded, is_blank
from pollferry.operators.current import (
    select_answer_keys,
    get_latest_questions,
    deduplicate_responses,
    consultation_key_col,
)
from pollferry.operators.joins import join_lookup
from pollferry.schemas import CONSULTATION_KEY, QUESTION_KEY, QUESTIONS, RESPONSES
from pollferry.sources.export import Export
from pollferry.sources.scratch import materialize

PLAIN_NUMBER_PATTERN = r"\A[1-9][0-9]{0,8}\z"


def extract_closed_choices(
    responses: DataFrame, questions: DataFrame, *columns: Column
) -> DataFrame:
    """Return one row per non-blank answer to a closed question, with its normalized text as ``choice``.

    Each row includes the response's ``_id`` and the given ``columns``. Responses are not deduplicated.
    """
    closed_questions = (
        get_latest_questions(questions, "is_open")
        .filter(~is_open_question())
        .select(*QUESTION_KEY)
    )
    answers = F.inline(select_answer_fields("question_number", "answer_text"))
    non_blank_answers = responses.select(
        "_id", consultation_key_col(RESPONSES), *columns, answers
    ).filter(~is_blank(F.col("answer_text")))
    closed_answers = join_lookup(
        non_blank_answers,
        closed_questions,
        QUESTION_KEY,
        keys_like=select_answer_keys(responses),
    )
    return closed_answers.withColumn("choice", folded(F.col("answer_text"))).drop(
        "answer_text"
    )


def compute_choice_distribution(
    responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Compute the response count, share and rank of each choice per closed question.

    A "closed" question can have as many choices as responses, so the ranking window runs over the question's
    distinct counts instead. For n responses, there are only O(sqrt(n)) distinct counts.
    """
    choice_counts = _count_distinct_responses(
        extract_closed_choices(responses, questions)
    )
    rank_keys = [*QUESTION_KEY, "responses"]
    question_window = Window.partitionBy(*QUESTION_KEY)
    higher_counts_window = question_window.orderBy(F.desc("responses")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        choice_counts.groupBy(*rank_keys)
        .agg(
            F.count("*").alias("choices"), F.sum("first_choices").alias("first_choices")
        )
        .select(
            *rank_keys,
            (F.col("responses") / F.sum("first_choices").over(question_window)).alias(
                "share"
            ),
            (F.zeroifnull(F.sum("choices").over(higher_counts_window)) + 1)
            .cast("int")
            .alias("choice_rank"),
        )
    )
    return join_lookup(choice_counts, ranks, rank_keys).select(
        *QUESTION_KEY, "choice", "responses", "share", "choice_rank"
    )


def count_choices_per_user_type(
    responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Count responses per closed question, user type and choice, with their share within the user type."""
    # Wrap the user type in a struct so that the join below is null-safe on it.
    stakeholder = F.struct(F.col("user_info.ind_type").alias("user_type")).alias(
        "stakeholder"
    )
    choice_counts = _count_distinct_responses(
        extract_closed_choices(responses, questions, stakeholder)
    )
    group_keys = [*QUESTION_KEY, "stakeholder"]
    respondent_counts = choice_counts.groupBy(*group_keys).agg(
        F.sum("first_choices").alias("respondents")
    )
    share = (F.col("responses") / F.col("respondents")).alias("share")
    return join_lookup(choice_counts, respondent_counts, group_keys).select(
        *QUESTION_KEY,
        "stakeholder.user_type",
        "choice",
        "responses",
        "respondents",
        share,
    )


def compute_response_rates(responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute the answer count, answer rate and drop-off count for each question numbered with a plain integer."""
    question_number = F.col("question_number")
    numbered_questions = questions.select(
        consultation_key_col(QUESTIONS), question_number
    ).filter(
        F.col(CONSULTATION_KEY).isNotNull()
        & question_number.rlike(PLAIN_NUMBER_PATTERN)
    )
    numbered_questions = numbered_questions.distinct()
    answered_questions = deduplicate_responses(
        responses, answered_question_numbers()
    ).select("_id", CONSULTATION_KEY, F.explode("numbers").alias("question_number"))
    position = question_number.try_cast("int")
    answer_counts = (
        join_lookup(
            answered_questions,
            numbered_questions,
            QUESTION_KEY,
            keys_like=select_answer_keys(responses),
        )
        .withColumn(
            "is_last", position == F.max(position).over(Window.partitionBy("_id"))
        )
        .groupBy(*QUESTION_KEY)
        .agg(
            F.count("*").alias("answered"), F.count_if("is_last").alias("stopped_here")
        )
    )
    consultation_totals = (
        deduplicate_responses(responses)
        .groupBy(CONSULTATION_KEY)
        .agg(F.count("*").alias("responses"))
    )
    questions_with_counts = numbered_questions.join(
        answer_counts, list(QUESTION_KEY), "left"
    )
    return join_lookup(
        questions_with_counts,
        consultation_totals,
        [CONSULTATION_KEY],
        "left",
        keys_like=questions.select(consultation_key_col(QUESTIONS)),
    ).select(
        *QUESTION_KEY,
        F.zeroifnull("responses").alias("responses"),
        F.zeroifnull("answered").alias("answered"),
        (F.zeroifnull("answered") / F.col("responses")).alias("answer_rate"),
        F.zeroifnull("stopped_here").alias("stopped_here"),
    )


def closed_answer_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Report the choice distribution of every closed question, as shown on a consultation's results page."""
    export = Export(spark, source)
    return compute_choice_distribution(export.responses, export.questions)


def closed_answers_by_user_type(spark: SparkSession, source: str) -> DataFrame:
    """Count the choices for every closed question per user type, to show where stakeholder groups disagree."""
    export = Export(spark, source)
    return count_choices_per_user_type(export.responses, export.questions)


def question_response_rates(spark: SparkSession, source: str) -> DataFrame:
    """Report how many respondents answered each question and how many stopped there."""
    export = Export(spark, source)
    return compute_response_rates(export.responses, export.questions)


def _count_distinct_responses(choices: DataFrame) -> DataFrame:
    """Count distinct responses in the output of ``extract_closed_choices``, grouped by all columns except ``_id``.

    A response has exactly one first choice per question, so ``first_choices`` sums to the question's respondent count.
    """
    group_keys = choices.drop("_id", "choice").columns
    return materialize(
        choices.groupBy("_id", *group_keys)
        .agg(F.collect_set("choice").alias("choices"))
        .select(
            *group_keys, F.posexplode(F.sort_array("choices")).alias("place", "choice")
        )
        .groupBy(*group_keys, "choice")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("place") == 0).alias("first_choices"),
        )
    )
