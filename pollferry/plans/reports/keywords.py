"""Aggregate stored keywords and named entities across questions, and match keywords against answers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import NEGATIVE, POSITIVE
from pollferry.functions.lists import drop_nulls
from pollferry.functions.text import folded, words
from pollferry.operators.current import (
    select_answer_keys,
    get_latest_statistics,
    extract_english_answers,
)
from pollferry.operators.joins import join_lookup
from pollferry.operators.selection import collect_top_n, top_n_per_key
from pollferry.schemas import CONSULTATION_KEY, QUESTION_KEY
from pollferry.sources.export import Export

KEYWORDS_FIELD = "total_answers.main_keywords_en"
ENTITIES_FIELD = "total_answers.main_entities_en"


def find_top_keywords(statistics: DataFrame, top: int) -> DataFrame:
    """Return each consultation's ``top`` keywords by total count, ignoring case and surrounding whitespace."""
    keywords = get_latest_statistics(
        statistics, F.col(KEYWORDS_FIELD).alias("keywords")
    ).select("*", F.inline("keywords"))
    totals = (
        keywords.withColumn("keyword", folded(F.col("lemmatized")))
        .filter(F.col("keyword").isNotNull())
        .groupBy(CONSULTATION_KEY, "keyword")
        .agg(
            F.zeroifnull(F.sum("lemma_count")).alias("total_count"),
            F.count_distinct("question_number").alias("questions"),
        )
    )
    return top_n_per_key(
        totals,
        [CONSULTATION_KEY],
        [F.desc("total_count"), "keyword"],
        top,
        rank="keyword_rank",
    )


def index_entities(statistics: DataFrame, top: int) -> DataFrame:
    """Return each named entity's mention count, mean score and ``top`` highest-scoring consultations."""
    mentions = get_latest_statistics(
        statistics, F.col(ENTITIES_FIELD).alias("entities")
    ).select(CONSULTATION_KEY, F.inline("entities"))
    # Use a struct as the join key so that the join below is null-safe on the entity type.
    entity_key = F.struct(
        F.col("type").alias("entity_type"), F.col("text").alias("entity_text")
    ).alias("entity")
    per_consultation = (
        mentions.filter(F.col("text").isNotNull())
        .groupBy(entity_key, CONSULTATION_KEY)
        .agg(
            F.count("*").alias("mentions"),
            F.sum("score").alias("score_sum"),
            F.count("score").alias("scores"),
            F.max("score").alias("best_score"),
        )
    )
    totals = per_consultation.groupBy("entity").agg(
        F.sum("mentions").alias("mentions"),
        F.count("*").alias("consultations"),
        F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_score"),
    )
    sort_order = [F.desc_nulls_last("best_score"), CONSULTATION_KEY]
    top_consultations = collect_top_n(
        per_consultation,
        ["entity"],
        sort_order,
        top,
        F.col(CONSULTATION_KEY),
        "top_consultations",
    )
    return totals.join(top_consultations, "entity").select(
        "entity.*", "mentions", "consultations", "mean_score", "top_consultations"
    )


def count_mentions(responses: DataFrame, statistics: DataFrame) -> DataFrame:
    """Count, per question and keyword, the answers whose English text contains the keyword as a whole word.

    Each answer is matched against its question's keyword array within the row, so its words are never shuffled.
    """
    normalized_keywords = F.array_distinct(
        drop_nulls(F.transform(f"{KEYWORDS_FIELD}.lemmatized", folded))
    )
    keyword_lists = get_latest_statistics(
        statistics, normalized_keywords.alias("keywords")
    )
    mentions = (
        join_lookup(
            extract_english_answers(responses),
            keyword_lists,
            QUESTION_KEY,
            keys_like=select_answer_keys(responses),
        )
        .withColumn("words", words(F.col("text")))
        .withColumn("matched", F.array_intersect("words", "keywords"))
        .withColumn("marks", _keyword_boundary_markers())
        .select(
            "_id",
            "answer_pos",
            *QUESTION_KEY,
            "sentiment",
            F.inline(_count_between_markers()),
        )
        .distinct()
    )
    measures = {
        "answers": F.count("*"),
        "occurrences": F.sum("occurrences"),
        "positive_answers": F.count_if(F.col("sentiment") == POSITIVE),
        "negative_answers": F.count_if(F.col("sentiment") == NEGATIVE),
    }
    group_keys = [*QUESTION_KEY, "keyword"]
    totals = mentions.groupBy(*group_keys).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    keywords = keyword_lists.select(
        *QUESTION_KEY, F.explode("keywords").alias("keyword")
    )
    return keywords.join(totals, group_keys, "left").fillna(0, subset=list(measures))


def consultation_top_keywords(
    spark: SparkSession, source: str, top: int = 10
) -> DataFrame:
    """Report each consultation's top keywords across all of its questions."""
    return find_top_keywords(Export(spark, source).statistics, top)


def entity_index(spark: SparkSession, source: str, top: int = 3) -> DataFrame:
    """Index named entities across consultations, with their mention counts and highest-scoring consultations."""
    return index_entities(Export(spark, source).statistics, top)


def keyword_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Count the answers that mention each stored keyword, with a sentiment breakdown."""
    export = Export(spark, source)
    return count_mentions(export.responses, export.statistics)


def _keyword_boundary_markers() -> Column:
    """Sort ``words`` with start and end markers around each ``matched`` keyword; return the markers with positions.

    A single sort is enough to count all keywords, whereas scanning once per keyword would be O(words * keywords).
    """

    def tag_words(col_name: str, side: int) -> Column:
        return F.transform(
            col_name,
            lambda word: F.struct(word.alias("keyword"), F.lit(side).alias("side")),
        )

    sorted_entries = F.sort_array(
        F.concat(
            tag_words("matched", -1), tag_words("words", 0), tag_words("matched", 1)
        )
    )
    markers = F.transform(
        sorted_entries,
        lambda entry, index: F.when(
            entry["side"] != 0, entry.withField("place", index)
        ),
    )
    return F.when(F.size("matched") > 0, drop_nulls(markers))


def _count_between_markers() -> Column:
    def count_occurrences(start: Column, end: Column) -> Column:
        return F.struct(
            start["keyword"].alias("keyword"),
            (end["place"] - start["place"] - 1).alias("occurrences"),
        )

    start_markers = F.filter("marks", lambda marker: marker["side"] < 0)
    end_markers = F.filter("marks", lambda marker: marker["side"] > 0)
    return F.zip_with(start_markers, end_markers, count_occurrences)
