"""Column expressions for the respondent attributes in a response's ``user_info``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollferry.functions.json_text import member_text
from pollferry.functions.text import folded


def email() -> Column:
    """Return the trimmed, lowercase ``email`` that identifies a respondent, or null if blank."""
    return folded(F.col("user_info.email")).alias("email")


def full_name() -> Column:
    """Concatenate name and surname as ``userName``. Null if either is null."""
    return F.concat("user_info.name", F.lit(" "), "user_info.surname").alias("userName")


def user_type() -> Column:
    """Return the ``userType``, e.g. citizen or company."""
    return F.col("user_info.ind_type").alias("userType")


def language() -> Column:
    """Return the ``language`` of the respondent's free-text answers."""
    return F.col("open_answers_language").alias("language")


def country() -> Column:
    """The ``country`` member of the JSON text in ``user_info.countries``; null if that is no JSON object."""
    return member_text(F.col("user_info.countries"), "country").alias("country")


def feedback_details() -> list[Column | str]:
    """Return the respondent columns of a feedback record, to be computed once per response."""
    return [language(), country(), full_name(), user_type(), "user_info.companySize"]


def user(user_id: Column) -> Column:
    """Build a feedback record's ``user`` struct from ``feedback_details``. Never null, even if all fields are null."""
    fields = [
        user_id.alias("id"),
        F.col("userName").alias("name"),
        F.col("userType").alias("type"),
        "companySize",
    ]
    return F.struct(*fields).alias("user")
