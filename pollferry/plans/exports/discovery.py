"""Discover the fields and JSON types present in a raw export."""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollferry.schemas import INTEGER, TEXT, struct_type
from pollferry.sources.export import Export

TYPE_COUNTS_SCHEMA = struct_type(
    collection_name=TEXT,
    path=TEXT,
    json_type=TEXT,
    value_count=INTEGER,
    line_count=INTEGER,
)

# Maps decoded Python types to JSON types. Objects decode to tuples of key-value pairs so duplicate keys are counted.
JSON_TYPES = {
    tuple: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "double",
}
JSON_TOKEN_PATTERN = re.compile(
    r'[\[\]{}]|"[^"\\]*(?:\\.[^"\\]*)*"?|[^\[\]{}"]+', re.DOTALL
)


def profile_field_types(lines: DataFrame) -> DataFrame:
    """Count values and lines per collection, path and JSON type; ``mixed`` flags paths with type drift.

    Documents are traversed in Python because Spark's built-in functions cannot handle arbitrary nesting in one pass
    or distinguish ``1.0`` from ``1`` at every magnitude. Each Arrow batch is pre-aggregated before the shuffle.
    """
    documents = lines.select("collection_name", "line_text").dropna(subset="line_text")
    totals = (
        documents.mapInPandas(_count_types_in_batches, TYPE_COUNTS_SCHEMA)
        .groupBy("collection_name", "path", "json_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("line_count").alias("line_count"),
        )
    )
    non_null_type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("collection_name", "path")
    )
    return totals.withColumn("mixed", non_null_type_count > 1)


def infer_export_schema(spark: SparkSession, source: str) -> DataFrame:
    """Discover every field and JSON type in a raw export, and report type drift."""
    return profile_field_types(Export(spark, source).lines(numbered=False))


def _count_types_in_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # Only types matter, so len() handles integers of any length. int() rejects NaN and Infinity, which are invalid JSON.
    decoder = json.JSONDecoder(
        object_pairs_hook=tuple, parse_int=len, parse_constant=int
    )
    for batch in batches:
        value_counts, line_counts = Counter(), Counter()
        for collection, line in zip(batch["collection_name"], batch["line_text"]):
            field_types = [
                (collection, path, JSON_TYPES[type(value)])
                for path, value in _flatten_json_values(line, decoder)
            ]
            value_counts.update(field_types)
            line_counts.update(set(field_types))
        # An escaped lone surrogate is valid in a JSON key but cannot be encoded as UTF-8.
        rows = [
            (
                collection,
                path.encode(errors="replace").decode(),
                json_type,
                count,
                line_counts[collection, path, json_type],
            )
            for (collection, path, json_type), count in value_counts.items()
        ]
        yield pd.DataFrame(rows, columns=TYPE_COUNTS_SCHEMA.names)


def _flatten_json_values(
    line: str, decoder: json.JSONDecoder
) -> list[tuple[str, object]]:
    """Return all (path, value) pairs, or an empty list if the line is not a single well-formed JSON object."""
    try:
        document = _decode_json(line, decoder)
    except ValueError:
        return []
    values = list(document) if isinstance(document, tuple) else []
    # Breadth-first traversal: the list doubles as the queue, so the loop also visits appended entries.
    for path, value in values:
        if isinstance(value, tuple):
            values += [(f"{path}.{name}", member) for name, member in value]
        elif isinstance(value, list):
            values += [(f"{path}[]", element) for element in value]
    return values


def _decode_json(line: str, decoder: json.JSONDecoder) -> object:
    try:
        return decoder.decode(line)
    except RecursionError:
        return _decode_json_iteratively(line, decoder)


def _decode_json_iteratively(line: str, decoder: json.JSONDecoder) -> object:
    """Decode each object or array at its closing bracket, using empty arrays as placeholders for nested containers."""

    def resolve_placeholder(value: object, child_iter: Iterator[object]) -> object:
        return next(child_iter) if isinstance(value, list) else value

    stack: list[tuple[list[str], list[object]]] = [([], [])]
    for token in JSON_TOKEN_PATTERN.findall(line):
        if token in ("[", "{"):
            stack[-1][0].append("[]")
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            tokens, children = stack.pop()
            container, child_iter = decoder.decode("".join(tokens)), iter(children)
            if isinstance(container, list):
                stack[-1][1].append(
                    [resolve_placeholder(element, child_iter) for element in container]
                )
            else:
                stack[-1][1].append(
                    tuple(
                        (name, resolve_placeholder(member, child_iter))
                        for name, member in container
                    )
                )
    tokens, children = stack[-1]
    return resolve_placeholder(decoder.decode("".join(tokens)), iter(children))
