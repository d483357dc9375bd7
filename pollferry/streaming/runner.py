"""Helpers for running streaming queries in micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from pollferry.session import preferring
from pollferry.sources.keyed_table import KeyedTable
from pollferry.sources.storage import child

BATCH = "batch"

# Use RocksDB because the deduplication state holds every response id and is too large for the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid preallocating megabytes of local disk for every partition of each stateful operator, even if nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def batch_folder(folder: str, batch_number: int) -> str:
    """Return the partition path for a micro-batch under ``folder``."""
    return child(folder, f"{BATCH}={batch_number}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes and unpersist on exit, so long-running jobs do not leak cached data."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_stream(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    every_seconds: float | None,
    mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its 1-based number until the input ends or the query stops.

    After a crash, Spark replays the last batch with the same rows and number, so ``process_batch`` must be
    idempotent, writing to a path derived from the batch number. State is kept in RocksDB unless the session
    configures another state store provider.
    """
    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        lambda rows, batch_id: process_batch(rows, batch_id + 1)
    )
    with preferring(stream.sparkSession, STATE_STORE_SETTINGS):
        query = (
            writer.option("checkpointLocation", child(folder, "checkpoint"))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    aggregates: DataFrame, keys: list[str], folder: str, every_seconds: float | None
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into ``folder/table``, and return the table's contents."""
    table = KeyedTable(
        aggregates.sparkSession, child(folder, "table"), aggregates.schema, keys
    )
    run_stream(aggregates, folder, table.upsert, every_seconds, mode="update")
    return table.read()
