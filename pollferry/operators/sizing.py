"""Broadcast and partitioning decisions based on the size of a DataFrame's source files."""

from pyspark.sql import DataFrame

from pollferry.session import estimate_partitions

# Target input size for a task with high fan-out, and the maximum number of such tasks per core.
FAN_OUT_TASK_BYTES = 16 * 2**20
MAX_FAN_OUT_WAVES = 32


def stored_bytes(frame: DataFrame) -> int:
    """Return the total size of the source files of ``frame``, ignoring filters and column pruning.

    The size comes from Spark's file listing, so no job is triggered. Inputs of unknown size count as very large.
    """
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether the files behind ``frame`` stay within ``spark.sql.autoBroadcastJoinThreshold``.

    This bounds a frame that selects from or aggregates its files, not one that joins them many to many.
    """
    return stored_bytes(frame) <= _get_sql_conf(frame).autoBroadcastJoinThreshold()


def estimate_shuffle_partitions(*dfs: DataFrame) -> int:
    """Return the number of partitions to use when shuffling ``dfs``.

    Uses the session's value, scaled up for large inputs unless explicitly configured. Inputs of unknown size are ignored.
    """
    sql_conf = _get_sql_conf(dfs[0])
    known_bytes = sum(
        size for size in map(stored_bytes, dfs) if size < sql_conf.defaultSizeInBytes()
    )
    return (
        estimate_partitions(dfs[0].sparkSession, known_bytes)
        or sql_conf.numShufflePartitions()
    )


def repartition_small_input(frame: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Spark does not create file splits smaller than ``spark.sql.files.openCostInBytes``, even if cores are idle.
    Larger inputs already have enough read tasks and are not shuffled.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(num_cores)
        if stored_bytes(frame) < num_cores * _get_sql_conf(frame).filesOpenCostInBytes()
        else frame
    )


def repartition_for_fan_out(frame: DataFrame) -> DataFrame:
    """Repartition evenly before a fan-out, since the rows with the highest fan-out tend to be stored together.

    Inputs large enough to give every core several tasks are already balanced and are not shuffled.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    num_waves = stored_bytes(frame) // (num_cores * FAN_OUT_TASK_BYTES) + 1
    return (
        frame.repartition(num_cores * num_waves)
        if num_waves <= MAX_FAN_OUT_WAVES
        else frame
    )


def _get_sql_conf(frame: DataFrame):
    """Return the session's JVM ``SQLConf``, which exposes parsed settings with sizes in bytes."""
    return frame.sparkSession._jsparkSession.sessionState().conf()
