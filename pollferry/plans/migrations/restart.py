"""Run all four migrations from a single resumable entry point."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import answer_count
from pollferry.functions.consultations import fanout_factor
from pollferry.operators.joins import SaltGrids, plan_salt_grids, build_key_weights
from pollferry.operators.sizing import fits_broadcast
from pollferry.plans.migrations.analytics import analytics_records
from pollferry.plans.migrations.consultations import consultation_records
from pollferry.plans.migrations.feedbacks import feedback_records
from pollferry.plans.migrations.users import user_records
from pollferry.schemas import (
    CORES,
    INTEGER,
    QUESTIONS,
    RESPONSES,
    STATISTICS,
    TEXT,
    Collection,
    struct_type,
)
from pollferry.sources.export import Export
from pollferry.sources.formats import read_parquet, write_bulk_json, write_parquet
from pollferry.sources.storage import (
    child,
    is_write_complete,
    resolve_output_path,
    bind_to_source,
)

log = logging.getLogger(__name__)

LEDGER_FOLDER = "finished"
LEDGER_SCHEMA = struct_type(target=TEXT, consultationId=TEXT, rows_written=INTEGER)


@dataclass(frozen=True)
class MigrationTarget:
    """The record builder, source collections and writer for a migration target.

    ``weights`` names the weight of each join input, in join order, as defined in ``_build_collection_key_weights``.
    """

    build: Callable[..., DataFrame]
    reads: Sequence[Collection]
    write: Callable[..., DataFrame]
    weights: Sequence[str]


TARGETS = {
    "consultations": MigrationTarget(
        consultation_records,
        (CORES, RESPONSES, QUESTIONS),
        write_bulk_json,
        ("answers", "owners_by_sets", "questions"),
    ),
    "feedbacks": MigrationTarget(
        feedback_records,
        (CORES, RESPONSES, QUESTIONS),
        write_parquet,
        ("answers", "sets_by_links", "questions"),
    ),
    "users": MigrationTarget(
        user_records, (CORES, RESPONSES), write_bulk_json, ("responses", "cores")
    ),
    "analytics": MigrationTarget(
        analytics_records,
        (CORES, RESPONSES, QUESTIONS, STATISTICS),
        write_bulk_json,
        ("answers", "owners_by_links", "questions", "statistics"),
    ),
}


def migrate_all_with_restart(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    targets: Sequence[str] = tuple(TARGETS),
) -> DataFrame:
    """Run or resume the migrations named in ``targets``, and return their record counts per consultation.

    Records are written to ``output/<target>``. Once the write completes, they are read back and their counts are
    stored in a ledger at ``output/finished/<target>``. A rerun skips targets with a ledger and overwrites the rest.
    Fails if ``output`` was initialised from a different source.
    """
    target_names = list(dict.fromkeys(targets))
    if not target_names or not set(target_names) <= set(TARGETS):
        raise ValueError(
            f"Choose one or more targets among {', '.join(TARGETS)}; got {target_names}."
        )
    output_path = resolve_output_path(spark, source, output)
    bind_to_source(spark, output_path, source)
    ledger_paths = {
        name: child(output_path, LEDGER_FOLDER, name) for name in target_names
    }
    export = Export(spark, source)
    pending = [
        name
        for name, ledger_path in ledger_paths.items()
        if not is_write_complete(spark, ledger_path)
    ]
    grids = _plan_target_grids(export, pending)
    for name, ledger_path in ledger_paths.items():
        if name not in pending:
            log.info("%s: finished by an earlier run", name)
        else:
            record_count = _migrate_target(
                export, name, child(output_path, name), ledger_path, grids.get(name)
            )
            log.info("%s: finished with %d records", name, record_count)
    return read_parquet(spark, list(ledger_paths.values()), LEDGER_SCHEMA)


def _plan_target_grids(
    export: Export, target_names: Sequence[str]
) -> dict[str, SaltGrids]:
    """Plan salt grids for the targets that need a shuffle join, in a single pass over their collections' join keys."""
    collections = dict.fromkeys(
        collection for name in target_names for collection in TARGETS[name].reads
    )
    key_weights = {
        collection: _build_collection_key_weights(export.read(collection), collection)
        for collection in collections
    }
    large_lookups = {
        collection for collection, df in key_weights.items() if not fits_broadcast(df)
    } - {RESPONSES}
    shuffle_joins = {
        name: TARGETS[name].weights
        for name in target_names
        if large_lookups.intersection(TARGETS[name].reads)
    }
    return (
        plan_salt_grids(list(key_weights.values()), shuffle_joins)
        if shuffle_joins
        else {}
    )


def _build_collection_key_weights(
    documents: DataFrame, collection: Collection
) -> DataFrame:
    """Return a collection's consultation keys with all the join weights that the targets assign to its documents."""
    unit_weight = F.lit(1)
    weights = {
        RESPONSES: {"responses": unit_weight, "answers": answer_count()},
        CORES: {
            "cores": unit_weight,
            "owners_by_sets": fanout_factor("consultations"),
            "sets_by_links": F.when(
                F.col("links.parentId").isNotNull(), fanout_factor("feedbacks")
            ),
            "owners_by_links": fanout_factor("analytics"),
        },
        QUESTIONS: {"questions": unit_weight},
        STATISTICS: {"statistics": unit_weight},
    }
    join_input = (
        documents
        if collection is RESPONSES
        else documents.dropna(subset=collection.key)
    )
    return build_key_weights(join_input, [collection.key], weights[collection])


def _migrate_target(
    export: Export,
    name: str,
    output_path: str,
    ledger_path: str,
    grids: SaltGrids | None,
) -> int:
    """Write one target, mark it as complete in the ledger, and return its record count."""
    target = TARGETS[name]
    written_records = target.write(
        target.build(*map(export.read, target.reads), grids=grids),
        output_path,
        replace=True,
    )
    counts = written_records.groupBy("consultationId").agg(
        F.count("*").alias("rows_written")
    )
    observation = Observation()
    ledger_entries = counts.select(F.lit(name).alias("target"), "*").observe(
        observation, F.sum("rows_written").alias("records")
    )
    write_parquet(ledger_entries, ledger_path, replace=True)
    return observation.get["records"] or 0
