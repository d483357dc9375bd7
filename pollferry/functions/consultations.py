"""Column expressions that map consultations, groups and questions to the target schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollferry.functions.lists import list_length, drop_nulls

# The source type for consultations with a questionnaire, followed by the target store's labels.
QUESTIONNAIRE_TYPE = "OPC_LAUNCHED"
QUESTIONNAIRE_KIND = "EUSurvey"
OTHER_KIND = "BRP"
OPEN = "open"
CLOSED = "closed"
CLOSED_IN_CONSULTATIONS = "close"
SECTION = "section"
UPLOADED_BY = "BATCH"


def kind() -> Column:
    """Map a core's ``type`` to its ``kind``. All non-questionnaire types, including null, map to ``OTHER_KIND``."""
    return (
        F.when(F.col("type") == QUESTIONNAIRE_TYPE, QUESTIONNAIRE_KIND)
        .otherwise(OTHER_KIND)
        .alias("kind")
    )


def consultation_id() -> Column:
    """Return a core's ``consultationId``, its id in the target store."""
    return F.col("name").alias("consultationId")


def case_question_number() -> Column:
    """Return a core's ``caseId``, the number of the question that asks for the respondent's case id."""
    return F.col("questions_metadata.caseId").alias("caseId")


def is_open_question() -> Column:
    """Return true for a free-text question, i.e. one whose ``is_open`` is exactly ``true``."""
    return F.col("is_open").eqNullSafe("true")


def question_type(closed_label: str = CLOSED) -> Column:
    """Return the ``questionType``. Consultation records use a different closed label from other record types."""
    return (
        F.when(is_open_question(), OPEN).otherwise(closed_label).alias("questionType")
    )


def group_type(sets: Column | str, question_type_col: Column) -> Column:
    """Return ``SECTION`` if the consultation has exactly one group, otherwise the question's type."""
    return F.when(F.array_size(sets) == 1, SECTION).otherwise(question_type_col)


def question_id(
    consultation_key: Column | str, question_number: Column | str
) -> Column:
    """Build the composite key that identifies a question across consultations. Null if either part is null."""
    return F.concat(consultation_key, F.lit("_"), question_number)


def listed_question_numbers() -> Column:
    """Return the question numbers from all of a core's ``sets`` as decimal strings, keeping duplicates."""
    return drop_nulls(F.flatten(drop_nulls("sets.questions"))).cast("array<string>")


def question_group_order(question_number: Column, sets: Column | str) -> Column:
    """Return the minimum ``order`` of the sets containing the question. Numbers are compared as decimal strings."""
    matching_sets = F.filter(
        sets,
        lambda s: F.array_contains(
            s["questions"].cast("array<string>"), question_number
        ),
    )
    return F.array_min(matching_sets["order"])


def parent_question_number(question_number: Column, links: Column | str) -> Column:
    """Return the lowest question number among the question's direct parents."""
    return F.array_min(
        F.filter(links, lambda link: link["childId"].cast("string") == question_number)[
            "parentId"
        ]
    )


def dependency_edges() -> Column:
    """Return a core's distinct child-to-parent question links as ``steps``, excluding links with a null endpoint."""
    valid_links = F.filter(
        "links", lambda link: link["childId"].isNotNull() & link["parentId"].isNotNull()
    )
    return F.array_distinct(valid_links).alias("steps")


def fanout_factor(target: str) -> Column:
    """Return the row fan-out caused by a core's arrays for ``consultations``, ``feedbacks`` or ``analytics``."""
    parent_ids = F.col("links.parentId")
    num_owners = list_length("owners")
    num_sets = list_length("sets.order")
    num_links = list_length(parent_ids)
    link_factor = F.when(F.array_size(parent_ids) == 0, 1).otherwise(num_links)
    return {
        "consultations": num_owners * num_sets,
        "feedbacks": num_sets * link_factor,
        "analytics": num_owners * num_links,
    }[target]
