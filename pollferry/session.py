"""Spark session setup and default job configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied only if not already set by the cluster or the caller. These settings do not affect job results.
PREFERRED_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
INPUT_BYTES_PER_PARTITION = 64 * 2**20
MAX_PARTITIONS = 100_000


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` are the deployment's to set.

    Spark's web page stays off unless ``settings`` turn it on.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = builder.config(map=settings or {}).getOrCreate()
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def preferring(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set, and unset them on exit."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def estimate_partitions(spark: SparkSession, input_bytes: int) -> int | None:
    """Estimate the input's partition count; return ``None`` if the default suffices or a count is already set."""
    num_partitions = min(input_bytes // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS)
    is_configured = any(
        spark.conf.get(name, None) is not None
        for name in (SHUFFLE_PARTITIONS, INITIAL_PARTITIONS)
    )
    return (
        num_partitions
        if not is_configured
        and num_partitions > int(spark.conf.get(SHUFFLE_PARTITIONS))
        else None
    )


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial partition count of batch shuffles to the input size, unless a count is already set.

    Adaptive query execution coalesces small partitions, but never increases the partition count of an aggregation.
    """
    if num_partitions := estimate_partitions(spark, input_bytes):
        spark.conf.set(INITIAL_PARTITIONS, num_partitions)
