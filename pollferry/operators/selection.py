"""Per-group row selection. Each task reduces its rows before the shuffle, so groups can be any size."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "_id"
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Tied rows are assumed to be duplicates."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order_by).alias("_newest")
    )
    return latest.select(
        *[
            name if name in keys else F.col("_newest")[name].alias(name)
            for name in df.columns
        ]
    )


def deduplicate_within_batches(
    df: DataFrame, key: str, order_by: str | None = None
) -> DataFrame:
    """Keep one row per ``key`` in each Arrow batch: the one with the highest ``order_by``, or any row if unset.

    Streaming queries have no partial aggregation before stateful operators. This replaces it without state or a shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = batch.sort_by([(order_by, "descending")]) if order_by else batch
            yield ordered.take(pc.index_in(ordered[key].unique(), ordered[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the first ``n`` rows per key sorted by ``order_by``, with a 1-based row number in column ``rank``.

    Spark also applies the limit within each task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank) <= n)


def collect_top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Collect ``value`` from the first ``n`` rows per key into the array ``output_col``, sorted by ``order_by``."""
    ranked = top_n_per_key(df, keys, order_by, n, "_rank")
    entries = F.sort_array(F.collect_list(F.struct("_rank", value.alias("value"))))
    return ranked.groupBy(*keys).agg(entries["value"].alias(output_col))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
