"""Running totals and lead values for groups too large for a single window task.

Rows are range-partitioned into evenly sized chunks, regardless of group boundaries. Window functions run within
each chunk, and values carried across chunks are computed from one summary row per group and chunk. At most one group
spans each chunk boundary, so there are fewer carry-over rows than shuffle partitions and they can be broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pollferry.sources.scratch import materialize

CHUNK_COLUMN = "_chunk"


def with_preceding_sum(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the running sum of ``value_col`` within each group, excluding the current row.

    ``keys`` must be non-null, and ``order_by`` must be unique within each group.
    """
    chunked = _range_partition(df, keys, order_by)
    chunk_totals = chunked.groupBy(*keys, CHUNK_COLUMN).agg(
        F.sum(value_col).alias("_total")
    )
    chunk_offsets = chunk_totals.select(
        *keys,
        CHUNK_COLUMN,
        F.sum("_total")
        .over(_preceding_rows_window(keys, CHUNK_COLUMN))
        .alias("_carried"),
    )
    return (
        chunked.withColumn(
            "_within",
            F.sum(value_col).over(
                _preceding_rows_window([*keys, CHUNK_COLUMN], order_by)
            ),
        )
        .join(
            F.broadcast(chunk_offsets.filter(F.col("_carried").isNotNull())),
            [*keys, CHUNK_COLUMN],
            "left",
        )
        .select(
            *df.columns,
            (F.coalesce("_carried", F.lit(0)) + F.coalesce("_within", F.lit(0))).alias(
                name
            ),
        )
    )


def with_successors(
    df: DataFrame, keys: Sequence[str], order_by: str, following: str, last: str
) -> DataFrame:
    """Add the group's next ``order_by`` value as ``following`` (null on the final row) and its final value as ``last``.

    ``keys`` must be non-null, and ``order_by`` must be unique within each group.
    """
    chunked = _range_partition(df, keys, order_by)
    chunk_bounds = chunked.groupBy(*keys, CHUNK_COLUMN).agg(
        F.min(order_by).alias("_low"), F.max(order_by).alias("_high")
    )
    carry_over = chunk_bounds.select(
        *keys,
        CHUNK_COLUMN,
        F.lead("_low")
        .over(Window.partitionBy(*keys).orderBy(CHUNK_COLUMN))
        .alias("_following"),
        F.max("_high").over(Window.partitionBy(*keys)).alias("_last"),
    )
    chunk_window = Window.partitionBy(*keys, CHUNK_COLUMN)
    return chunked.join(
        F.broadcast(carry_over.filter(F.col("_following").isNotNull())),
        [*keys, CHUNK_COLUMN],
        "left",
    ).select(
        *df.columns,
        F.coalesce(
            F.lead(order_by).over(chunk_window.orderBy(order_by)), "_following"
        ).alias(following),
        F.coalesce("_last", F.max(order_by).over(chunk_window)).alias(last),
    )


def _range_partition(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    # Spark resamples the range boundaries on every evaluation, so materialize the result to keep them stable.
    return materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            CHUNK_COLUMN, F.spark_partition_id()
        )
    )


def _preceding_rows_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
