"""Strict JSON parsing for string columns.

Spark's parsers ignore anything after the first value. To detect trailing content, the text is parsed as the first
element of an array whose second element is a *sentinel*, the hash of the text. Trailing content either makes the
array malformed or displaces the sentinel.
"""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Corrupt record column. If the schema includes it, the parser stores lines it could not fully parse here.
CORRUPT_LINE = "_corrupt_line"

# Parser options that disable Spark's JSON extensions and its length and depth limits.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": CORRUPT_LINE,
}

# Placeholder member that holds the sentinel when no real member is being extracted.
SENTINEL_MEMBER = "_pollferry_seal"

# Patterns for numbers that the parser would reformat when converting them to strings, and for all other scalars.
_REFORMATTED_NUMBER = (
    r"(?=-0|-?\d++[.eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
)
_OTHER_SCALAR = r'"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++|true|false|null'


def is_blank_line(text: Column) -> Column:
    """Return true if the text is empty or contains only JSON whitespace."""
    return text.rlike(r"\A[ \t\r\n]*+\z")


def opens_object(text: Column) -> Column:
    """Return true if the text starts like a JSON object. The rest is not validated."""
    return text.rlike(r"\A[ \t\r\n]*+\{")


def is_json(text: Column) -> Column:
    """Return true if the text is exactly one well-formed JSON value, otherwise false (including for null)."""
    is_valid_value = F.get(
        _parse_pair(text, _sentinel_value(text), StringType()), 1
    ).eqNullSafe(_sentinel_value(text))
    return F.when(opens_object(text), is_json_object(text)).otherwise(is_valid_value)


def is_json_object(text: Column) -> Column:
    """Return true if the text is exactly one well-formed JSON object, otherwise false (including for null).

    The object's members are validated without being copied.
    """
    return opens_object(text) & F.get(
        _extract_member_and_sentinel(text, SENTINEL_MEMBER, _sentinel_value(text)), 1
    ).eqNullSafe(_sentinel_value(text))


def member_text(text: Column, name: str) -> Column:
    """Extract a top-level member as a string in one parse. Null unless the text is exactly one valid JSON object."""
    quoted_json = _quote_numbers(text, StructType([StructField(name, StringType())]))
    valid_pairs = F.filter(
        F.array(_extract_member_and_sentinel(quoted_json, name, _sentinel_value(text))),
        lambda pair: F.get(pair, 1) == _sentinel_value(text),
    )
    return F.when(opens_object(text), F.get(F.get(valid_pairs, 0), 0))


def variant_text(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def variant_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer within range, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def variant_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number, otherwise return null."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def parse_members(text: Column, schema: StructType) -> Column:
    """Parse a JSON object using ``schema``, assuming the text is well-formed.

    Names are case-sensitive and unknown members are ignored. Non-string values in string fields become their JSON
    text, with numbers preserved exactly as written. Any other type mismatch nulls that field without affecting the
    others.
    """
    return F.from_json(_quote_numbers(text, schema), schema, STRICT_JSON)


def parse_object(text: Column, schema: StructType) -> Column:
    """Like ``parse_members``, but return null unless the text is exactly one well-formed JSON object."""
    return F.when(is_json_object(text), parse_members(text, schema))


def parse_leniently(text: Column, schema: StructType) -> Column:
    """Like ``parse_members``, but null out mistyped array elements and keep the rest of the array.

    Spark's parser discards the whole array on one mismatch, so elements are parsed individually, which is slower.
    """
    parsed = F.from_json(_quote_numbers(text, schema), _relax_type(schema), STRICT_JSON)
    return _evaluate_once(parsed, lambda value: _cast_to_declared_type(value, schema))


def _relax_type(data_type: DataType) -> DataType:
    """Widen array element types to accept any value: variants for integers, and JSON strings for objects."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _relax_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(
            VariantType() if data_type.elementType == LongType() else StringType()
        )
    return data_type


def _cast_to_declared_type(value: Column, data_type: DataType) -> Column:
    """Convert a value parsed as ``_relax_type(data_type)`` to ``data_type``."""
    if _relax_type(data_type) == data_type:
        return value
    if isinstance(data_type, StructType):
        fields = [
            _cast_to_declared_type(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if data_type.elementType == LongType():
        return F.transform(value, variant_integer)
    return F.transform(
        value,
        lambda text: F.when(
            is_json_object(text), parse_leniently(text, data_type.elementType)
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _quote_numbers(text: Column, schema: StructType) -> Column:
    """Quote numbers in string and string-array fields where needed to preserve their original formatting.

    Quotes inside JSON strings are always escaped, so string content cannot be mistaken for the end of a member name.
    """
    prefixes = []
    if string_pattern := _member_name_pattern(schema, StringType()):
        prefixes.append(string_pattern)
    if array_pattern := _member_name_pattern(schema, ArrayType(StringType())):
        prefixes.append(
            rf"(?:{array_pattern}\[|\G(?!\A)\s*+,)(?:\s*+(?:{_OTHER_SCALAR})\s*+,)*+\s*+"
        )
    return (
        F.regexp_replace(
            text, f"({'|'.join(prefixes)})({_REFORMATTED_NUMBER})", '$1"$2"'
        )
        if prefixes
        else text
    )


def _member_name_pattern(schema: StructType, data_type: DataType) -> str | None:
    """Build a regex for the name and colon of ``data_type`` members, at any depth, that may contain a number."""
    names = sorted(
        {
            field.name
            for field in _iter_nested_fields(schema)
            if field.dataType == data_type
        }
    )
    name_patterns = [
        "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in names
    ]
    return (
        rf'"(?=[\w$\\]++"\s*+:\s*+[-\d\[])(?:{"|".join(name_patterns)})"\s*+:\s*+'
        if names
        else None
    )


def _iter_nested_fields(data_type: DataType) -> Iterator[StructField]:
    if isinstance(data_type, ArrayType):
        yield from _iter_nested_fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from (field, *_iter_nested_fields(field.dataType))


def _sentinel_value(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _extract_member_and_sentinel(text: Column, name: str, sentinel: Column) -> Column:
    """Return an array with the value of member ``name``, followed by ``sentinel`` if the text is well-formed."""
    sentinel_json = F.concat(F.lit(f'{{"{name}":"'), sentinel, F.lit('"}'))
    return _parse_pair(
        text, sentinel_json, StructType([StructField(name, StringType())])
    )[name]


def _parse_pair(first: Column, second: Column, element_type: DataType) -> Column:
    return F.from_json(
        F.concat(F.lit("["), first, F.lit(","), second, F.lit("]")),
        ArrayType(element_type),
        STRICT_JSON,
    )
