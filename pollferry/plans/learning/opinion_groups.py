"""Cluster respondents with similar answers within each consultation.

Runs k-means on each response's set of choices, for all consultations at once using joins and aggregations, so no
consultation has to fit in a single task. It operates on *patterns*: the distinct sets of choices, each weighted by
its response count and identified by its minimum response id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.text import fingerprint
from pollferry.operators.joins import KeyCountCache, join_lookup
from pollferry.plans.reports.questions import extract_closed_choices
from pollferry.schemas import CONSULTATION_KEY
from pollferry.sources.export import Export
from pollferry.sources.scratch import Workspace, materialize

# Sentinel choice added to every pattern, so its weighted counts give the cluster sizes. Real choices are never empty.
ALL_RESPONSES_TOKEN = ""


def cluster_responses(
    responses: DataFrame,
    questions: DataFrame,
    camps: int,
    min_responses: int,
    refinements: int,
) -> DataFrame:
    """Return each response's 1-based cluster id (``camp``) and its squared distance to that cluster's centroid."""
    choice = fingerprint(F.to_json(F.array("question_number", "choice")))
    choice_set = F.sort_array(F.collect_set(choice)).alias("chosen")
    response_choices = materialize(
        extract_closed_choices(responses, questions)
        .groupBy("_id", CONSULTATION_KEY)
        .agg(choice_set)
    )
    with Workspace() as workspace:
        grouped = response_choices.groupBy(CONSULTATION_KEY, "chosen").agg(
            F.min("_id").alias("pattern"), F.count("*").alias("weight")
        )
        patterns = workspace.store(grouped)
        key_counts = KeyCountCache(_explode_choices(patterns))
        assignments = _initialize_clusters(
            patterns, camps, min_responses, key_counts, workspace
        )
        nearest_cluster = F.array_position("distances", F.array_min("distances")).cast(
            "int"
        )
        for _ in range(refinements):
            new_assignments = workspace.store(
                _with_centroid_distances(assignments, camps, key_counts)
                .withColumn("camp", nearest_cluster)
                .drop("distances")
            )
            workspace.drop(assignments)
            assignments = new_assignments
        squared_distance = F.element_at("distances", F.col("camp")).alias(
            "squared_distance"
        )
        final_assignments = materialize(
            _with_centroid_distances(assignments, camps, key_counts).select(
                CONSULTATION_KEY, "chosen", "camp", squared_distance
            )
        )
    return join_lookup(
        response_choices, final_assignments, [CONSULTATION_KEY, "chosen"]
    ).select(
        F.col("_id").alias("feedback_id"),
        CONSULTATION_KEY,
        F.array_size("chosen").alias("choices"),
        "camp",
        "squared_distance",
    )


def learn_opinion_groups(
    spark: SparkSession,
    source: str,
    camps: int = 3,
    min_responses: int = 10,
    refinements: int = 2,
) -> DataFrame:
    """Group each consultation's respondents into up to ``camps`` clusters by their answers to the closed questions."""
    export = Export(spark, source)
    return cluster_responses(
        export.responses, export.questions, camps, min_responses, refinements
    )


def _explode_choices(patterns: DataFrame, *extra_choices: str) -> DataFrame:
    return patterns.withColumn(
        "choice", F.explode(F.concat("chosen", F.lit(list(extra_choices))))
    ).drop("chosen")


def _initialize_clusters(
    patterns: DataFrame,
    camps: int,
    min_responses: int,
    key_counts: KeyCountCache,
    workspace: Workspace,
) -> DataFrame:
    """Assign each pattern to its nearest seed, for consultations with at least ``min_responses`` responses.

    The first seed is the most frequent pattern. Each later seed maximizes weight times squared distance to the
    nearest existing seed: k-means++ made deterministic by always taking the most probable candidate.
    """
    assignments = patterns.withColumns(
        {"camp": F.lit(None).cast("int"), "gap": F.lit(None).cast("int")}
    )
    seed_score = F.col("weight") * F.coalesce("gap", F.lit(1))
    seed_distance = F.array_size(F.array_except("chosen", "seed")) + F.array_size(
        F.array_except("seed", "chosen")
    )
    seed = F.max_by("chosen", F.struct(seed_score, "pattern")).alias("seed")
    checkpoints = []
    for cluster_id in range(1, camps + 1):
        seeds = (
            assignments.groupBy(CONSULTATION_KEY)
            .agg(seed, F.sum("weight").alias("total"))
            .filter(F.col("total") >= min_responses)
        )
        updates = {
            "camp": F.when(seed_distance >= F.col("gap"), F.col("camp")).otherwise(
                cluster_id
            ),
            "gap": F.least(seed_distance, F.col("gap")),
        }
        with_seeds = join_lookup(
            assignments, seeds, [CONSULTATION_KEY], keys_like=key_counts
        )
        assignments = workspace.store(
            with_seeds.withColumns(updates).drop("seed", "total")
        )
        workspace.drop(*checkpoints)
        checkpoints = [assignments]
    return assignments


def _with_centroid_distances(
    assignments: DataFrame, camps: int, key_counts: KeyCountCache
) -> DataFrame:
    """Add each pattern's squared ``distances`` to its consultation's centroids; null for an empty cluster.

    If ``votes[x]`` of a cluster's ``size`` responses made choice x, the centroid is ``votes / size`` and the squared
    distance is ``len(chosen) - 2 * sum(votes[x] for x in chosen) / size + sum(votes ** 2) / size ** 2``. Centroids
    therefore stay in long format, one row per choice, and are never assembled into vectors.
    """
    cluster_ids = range(1, camps + 1)

    def sum_cluster_weight(cluster_id: int) -> Column:
        return F.sum(
            F.when(F.col("camp") == cluster_id, F.col("weight")).otherwise(0)
        ).cast("double")

    def squared_distance_to(cluster_id: int) -> Column:
        size = F.col(f"size_{cluster_id}")
        numerator = (
            F.array_size("chosen") * size - 2 * F.col(f"shared_{cluster_id}")
        ) * size + F.col(f"squares_{cluster_id}")
        return F.abs(F.try_divide(numerator, size * size))

    def build_centroid_aggregates(cluster_id: int) -> list[Column]:
        votes = F.col(f"votes_{cluster_id}")
        is_sentinel = F.col("choice") == ALL_RESPONSES_TOKEN
        return [
            F.sum(F.when(is_sentinel, votes)).alias(f"size_{cluster_id}"),
            F.sum(F.when(~is_sentinel, votes**2)).alias(f"squares_{cluster_id}"),
        ]

    vote_aggregates = [
        sum_cluster_weight(cluster_id).alias(f"votes_{cluster_id}")
        for cluster_id in cluster_ids
    ]
    vote_counts = (
        _explode_choices(assignments, ALL_RESPONSES_TOKEN)
        .groupBy(CONSULTATION_KEY, "choice")
        .agg(*vote_aggregates)
    )
    centroid_stats = vote_counts.groupBy(CONSULTATION_KEY).agg(
        *[
            expr
            for cluster_id in cluster_ids
            for expr in build_centroid_aggregates(cluster_id)
        ]
    )
    dot_products = (
        join_lookup(
            _explode_choices(assignments),
            vote_counts,
            [CONSULTATION_KEY, "choice"],
            keys_like=key_counts,
        )
        .groupBy("pattern")
        .agg(
            *[
                F.sum(f"votes_{cluster_id}").alias(f"shared_{cluster_id}")
                for cluster_id in cluster_ids
            ]
        )
    )
    with_stats = join_lookup(
        assignments, centroid_stats, [CONSULTATION_KEY], keys_like=key_counts
    ).join(dot_products, "pattern")
    return with_stats.select(
        *assignments.columns,
        F.array(*map(squared_distance_to, cluster_ids)).alias("distances"),
    )
