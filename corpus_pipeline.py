"""Five-stage pipeline that turns raw documents into a training sequence. Part of ``pollferry.llm``.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which also contains the
``labels`` and ``benchmark`` tables. Every stage except the last returns a subset of its input rows and passes all
columns through, regardless of name. All stages accept nulls in any column and texts of any length, and return an
empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from pollferry.llm.exact_dedup import drop_exact_duplicates
from pollferry.llm.quality import drop_low_quality
from pollferry.llm.queries import (
    CURRICULUM,
    DEDUP_KEEP_POLICY,
    LEAK_SEARCH,
    NEAR_DUPLICATE_JOIN,
    fit_quality_ranker,
    read_table,
)
from pollferry.sources.scratch import Workspace, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null and blank texts.

    Identical texts are kept or dropped together.
    """
    return drop_low_quality(docs, fit_quality_ranker(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null is treated as empty, and duplicate rows are collapsed."""
    return drop_exact_duplicates(docs, DEDUP_KEEP_POLICY)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group. Null and blank texts are kept; duplicate rows are collapsed."""
    return NEAR_DUPLICATE_JOIN.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Identical texts are kept or dropped together.
    """
    return LEAK_SEARCH.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, one row per occurrence, with ``epoch``, ``words`` and ``position``.

    Null and blank texts are excluded. A null source is treated as its own source, and duplicate rows are treated as
    separate documents.
    """
    return CURRICULUM.training_order(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet for the next stage to read."""
    *filter_stages, (_, final_stage) = STAGES
    docs = source_df = read_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in filter_stages:
            filtered_df = workspace.store(stage(spark, docs, sf_dir))
            if docs is not source_df:
                workspace.drop(docs)
            docs = filtered_df
        return materialize(final_stage(spark, docs, sf_dir))
