"""Read text files as raw lines and assign line numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.operators.joins import join_lookup
from pollferry.operators.ordered import with_preceding_sum
from pollferry.sources.scratch import materialize
from pollferry.sources.storage import escape_glob


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line_text`` with its ``file_name``, its file ``block`` and a ``position`` that orders the block."""
    return spark.read.text(escape_glob(path)).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line_text"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a sequential, 1-based ``line_id`` to the output of ``read_lines``, across all files in path order.

    File splits depend on the number of executors, so the lines are materialized first to ensure that every
    subsequent pass sees the same blocks.
    """
    materialized = materialize(lines)
    blocks = materialized.groupBy("block").agg(
        F.min("position").alias("start"), F.count("*").alias("length")
    )
    block_offsets = with_preceding_sum(
        blocks, [], "block", "length", name="lines_before"
    )
    line_id = F.col("lines_before") + (F.col("position") - F.col("start")) + 1
    lines_with_offsets = join_lookup(materialized, block_offsets, ["block"])
    return lines_with_offsets.select(
        line_id.alias("line_id"), *lines.drop("block", "position").columns
    )
