"""Text normalisation, tokenisation and comparison helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+"
DIGEST_LENGTH = 64


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def trimmed(text: Column) -> Column:
    """Trim leading and trailing spaces. Return null if the result is empty."""
    return F.when(F.trim(text) != "", F.trim(text))


def folded(text: Column) -> Column:
    """Trim and lowercase text for comparisons that ignore case and padding. Return null if blank."""
    return F.lower(trimmed(text))


def single_spaced(text: Column) -> Column:
    """Collapse each run of spaces, tabs and line breaks to a single space, and trim the result."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]{2,}|[\t\r\n]", " "))


def words(text: Column) -> Column:
    """Split text in any script into lowercase alphanumeric tokens."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(WORD), 0), lambda word: F.lower(word)
    )


def byte_count(text: Column) -> Column:
    """Return the text's length in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def fingerprint(text: Column) -> Column:
    """Return a compact grouping key, so long texts can be counted without shuffling their contents.

    Short texts are returned unchanged. Longer ones are replaced by the SHA-256 digest of the full text.
    """
    return F.when(F.octet_length(text) < DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )
