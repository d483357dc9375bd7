"""Extract creation times from document ids and parse date strings, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_YEAR = r"(?!0000)\d{4}"
_TIME = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
YEAR_FIRST = rf"\A({_YEAR}-\d\d-\d\d(T{_TIME}Z)?|{_YEAR}/\d\d/\d\d {_TIME})\z"
DAY_FIRST = rf"\A(\d\d)/(\d\d)/({_YEAR})\z"


def created_second(document_id: Column | str) -> Column:
    """Return a document's creation time in Unix seconds, decoded from the first eight hex digits of its id."""
    return F.conv(F.substring(document_id, 1, 8), 16, 10).cast("bigint")


def created_day(document_id: Column | str) -> Column:
    """Return a document's creation date in UTC."""
    return F.date_from_unix_date(
        F.floor(created_second(document_id) / SECONDS_PER_DAY).cast("int")
    )


def created_month(document_id: Column | str) -> Column:
    """Return a document's creation month in UTC, e.g. ``2019-03``."""
    return F.substring_index(created_day(document_id).cast("string"), "-", 2)


def written_day(text: Column) -> Column:
    """Parse a string to a date. Return null if the format is unsupported or the date or time is invalid.

    Supported formats: ``2018-04-27``, ``2018-04-27T09:30:00Z``, ``2018/04/27 09:30:00`` and ``27/04/2018``.
    """
    iso_date = F.when(
        text.rlike(YEAR_FIRST), F.translate(F.substring(text, 1, 10), "/", "-")
    ).when(text.rlike(DAY_FIRST), F.regexp_replace(text, DAY_FIRST, "$3-$2-$1"))
    return iso_date.try_cast("date")
