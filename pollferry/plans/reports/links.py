"""Transitive closure of question dependencies."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.consultations import dependency_edges
from pollferry.operators.current import get_latest_cores
from pollferry.operators.sizing import estimate_shuffle_partitions
from pollferry.schemas import CONSULTATION_KEY
from pollferry.sources.export import Export

CLOSURE_COLUMNS = {
    CONSULTATION_KEY: "string",
    "question_id": "bigint",
    "ancestor_id": "bigint",
    "distance": "int",
    "is_root": "boolean",
    "in_loop": "boolean",
}
QUESTIONS_PER_SEARCH = 256
ROWS_PER_BATCH = 10_000


def compute_link_closure(cores: DataFrame) -> DataFrame:
    """Return each question's direct and transitive dependencies, with the shortest distance to each.

    A consultation's links are stored in one row, so a breadth-first search over that row resolves chains of any
    depth in one pass, whereas iterative joins would shuffle all consultations once per level. The questions of a
    heavily linked consultation are split into blocks that are searched in separate tasks.
    """

    def compute_partition_closure(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        def find_ancestors(
            parents_by_child: dict[int, set[int]], question: int
        ) -> dict[int, int]:
            distances, frontier, depth = {}, {question}, 0
            while frontier:
                depth += 1
                candidates = (
                    parent
                    for child in frontier
                    for parent in parents_by_child.get(child, ())
                )
                frontier = {parent for parent in candidates if parent not in distances}
                distances.update(dict.fromkeys(frontier, depth))
            return distances

        def generate_rows() -> Iterator[tuple]:
            for batch in batches:
                for key, child_ids, parent_ids, questions in batch.itertuples(
                    index=False
                ):
                    parents_by_child = defaultdict(set)
                    for child, parent in zip(child_ids.tolist(), parent_ids.tolist()):
                        parents_by_child[child].add(parent)
                    for question in questions.tolist():
                        ancestors = find_ancestors(parents_by_child, question)
                        for ancestor, distance in ancestors.items():
                            yield key, question, ancestor, distance, ancestor not in parents_by_child, question in ancestors

        rows = generate_rows()
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pd.DataFrame(chunk, columns=list(CLOSURE_COLUMNS))

    cores_with_links = (
        get_latest_cores(cores, dependency_edges())
        .where(F.array_size("steps") > 0)
        .withColumn("questions", F.array_distinct("steps.childId"))
    )
    block_starts = F.sequence(
        F.lit(1), F.array_size("questions"), F.lit(QUESTIONS_PER_SEARCH)
    )
    blocks = (
        cores_with_links.withColumn("start", F.explode(block_starts))
        .repartition(estimate_shuffle_partitions(cores), CONSULTATION_KEY, "start")
        .select(
            CONSULTATION_KEY,
            "steps.childId",
            "steps.parentId",
            F.slice("questions", "start", QUESTIONS_PER_SEARCH),
        )
    )
    return blocks.mapInPandas(
        compute_partition_closure,
        ", ".join(f"{name} {data_type}" for name, data_type in CLOSURE_COLUMNS.items()),
    )


def question_link_closure(spark: SparkSession, source: str) -> DataFrame:
    """Resolve the transitive dependencies of linked questions and flag cycles."""
    return compute_link_closure(Export(spark, source).cores)
