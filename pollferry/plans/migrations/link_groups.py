"""Extract each consultation's groups and linked questions, which are denormalised into feedback records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.consultations import case_question_number, consultation_id
from pollferry.sources.export import Export
from pollferry.sources.formats import write_json
from pollferry.sources.storage import child, resolve_output_path


def select_link_lists(cores: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the cores eligible for the feedback migration, keeping group and parent question IDs as arrays.

    Cores with an empty ``links`` array are included; those with a null array are filtered out.
    """
    parent_ids = F.col("links.parentId")
    return cores.filter(parent_ids.isNotNull()).select(
        F.col("displayName").alias("joinId"),
        consultation_id(),
        "type",
        case_question_number(),
        F.col("sets.order").alias("group_ids"),
        parent_ids.alias("parent_ids"),
        *extra_columns,
    )


def explode_link_lists(df: DataFrame) -> DataFrame:
    """Explode to one row per group and link in a single pass. A consultation without links gets one null link."""
    return (
        df.withColumn("groupId", F.explode("group_ids"))
        .withColumn("linkedQuestionId", F.explode_outer("parent_ids"))
        .withColumn("has_links", F.array_size("parent_ids") > 0)
        .drop("group_ids", "parent_ids")
    )


def link_groups(cores: DataFrame) -> DataFrame:
    """Return one row per core, set and link, for both linked and unlinked consultations."""
    return explode_link_lists(select_link_lists(cores))


def filter_linked_groups(groups: DataFrame) -> DataFrame:
    """Keep only the link groups that reference a linked question."""
    return groups.filter(F.col("linkedQuestionId").isNotNull())


def consultation_link_groups(
    spark: SparkSession, source: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Write every consultation's groups and linked questions as JSON Lines.

    Writes all rows to ``output/all`` and those with a linked question to ``output/linked``. Returns all rows.
    """
    output_path = resolve_output_path(spark, source, output)
    groups = link_groups(Export(spark, source).cores)
    write_json(
        filter_linked_groups(groups), child(output_path, "linked"), replace=replace
    )
    return write_json(groups, child(output_path, "all"), replace=replace)


def linked_question_groups(spark: SparkSession, source: str) -> DataFrame:
    """List only the groups that have a linked question, for inspecting links before a feedback migration."""
    return filter_linked_groups(link_groups(Export(spark, source).cores))
