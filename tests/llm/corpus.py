"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ke mi no pu ra se ti vo zu".split()
VOCABULARY = [
    "".join(parts) for count in (1, 2, 3) for parts in product(SYLLABLES, repeat=count)
]
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row _row rank node group size score utility kept keep_id position words epoch line label target taken spans "
    "family item_id component_id digest payload original dotted.name"
).split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        rng.choice(SYLLABLES if rng.random() < 0.3 else VOCABULARY)
        for _ in range(num_words)
    )


def apply_random_edits(
    rng: random.Random,
    text: str,
    num_edits: int,
    alphabet: str = "abcdefghijklmnopqrstuvwxyz",
) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        edit_type = rng.randrange(3)
        text = (
            text[:pos]
            + rng.choice(alphabet) * (edit_type < 2)
            + text[pos + (edit_type > 0) :]
        )
    return text


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Compute the Levenshtein distance. With ``anywhere``, return the minimum over all substrings of ``text``."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def find_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("other").alias(name) for name in CONFLICTING_COLUMNS])


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def write_corpus(
    output_dir: Path,
    documents: Iterable[Sequence],
    labels: Iterable[Sequence],
    benchmark_items: Iterable[str],
) -> str:
    tables = {
        "documents": (DOCUMENT_SCHEMA, documents),
        "labels": (
            pa.schema(
                {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
            ),
            labels,
        ),
        "benchmark": (
            pa.schema({"item_id": pa.int64(), "text": pa.string()}),
            enumerate(benchmark_items),
        ),
        "pages": (
            pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}),
            [],
        ),
    }
    for name, (schema, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
