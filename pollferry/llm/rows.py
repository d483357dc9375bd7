"""Row keys for a documents table, and helpers to filter and deduplicate rows by key.

A ``doc_id`` may be null or non-unique, so a document is identified by a composite key of its id and a hash of its
text. Rows that match on both are duplicates of the same document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollferry.operators.sizing import fits_broadcast, repartition_small_input

ROW_KEY_COLUMN = "row"


def row_key() -> Column:
    """Return a non-null join key that two rows share if and only if they are duplicates of the same document."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``row`` key and ``text``, repartitioning small inputs so that expensive work uses all cores."""
    return repartition_small_input(
        documents.select(row_key().alias(ROW_KEY_COLUMN), text_or_empty().alias("text"))
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def drop_rows_by_key(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``documents``, unchanged, whose key is not in the ``row`` column of ``rejected``."""
    key_column = unused_column_name(documents, ROW_KEY_COLUMN)
    keys = rejected.select(F.col(ROW_KEY_COLUMN).alias(key_column))
    return documents.join(
        F.broadcast(keys) if fits_broadcast(keys) else keys,
        row_key() == F.col(key_column),
        "left_anti",
    )


def select_rows_by_key(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row of ``documents``, unchanged, for each key in the ``row`` column of ``selected``."""
    key_column = unused_column_name(documents, ROW_KEY_COLUMN)
    deduplicated = deduplicate_by_key(
        documents.withColumn(key_column, row_key()), key_column
    )
    return deduplicated.join(
        selected.select(F.col(ROW_KEY_COLUMN).alias(key_column)),
        key_column,
        "left_semi",
    ).drop(key_column)


def deduplicate_by_key(df: DataFrame, key_column: str) -> DataFrame:
    """Deterministically keep one row from each group that shares the struct ``key_column`` and its ``text``."""
    rank_column = unused_column_name(df, "rank")
    tiebreaker = F.xxhash64(F.to_json(F.struct("*").dropFields("text")))
    # Match the nullable type of a stored key, so that a later join on it needs no cast and avoids a second shuffle.
    keyed = df.withColumn(
        key_column, F.col(key_column).cast(df.schema[key_column].dataType.toNullable())
    )
    ranked = keyed.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(key_column).orderBy(tiebreaker)),
    )
    return ranked.filter(F.col(rank_column) == 1).drop(rank_column)
