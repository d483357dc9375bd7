"""Rebuild statistics documents for open questions that have none or have new answers since their last analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.answers import answer_values
from pollferry.functions.consultations import is_open_question
from pollferry.functions.dates import created_second
from pollferry.functions.english import content_words, lemma, names, sentences
from pollferry.functions.lists import list_length, or_empty
from pollferry.functions.text import words
from pollferry.operators.current import (
    select_answer_keys,
    get_latest_questions,
    get_latest_statistics,
    extract_english_answers,
    consultation_key_col,
)
from pollferry.operators.joins import join_lookup
from pollferry.operators.selection import union_by_name, collect_top_n
from pollferry.operators.sizing import repartition_small_input
from pollferry.schemas import CONSULTATION_KEY, QUESTION_KEY, RESPONSES, STATISTICS
from pollferry.sources.export import Export, write_documents
from pollferry.sources.scratch import materialize
from pollferry.sources.storage import resolve_output_path

SUMMARY_SENTENCES = 3
MAX_KEYWORDS = 10
MAX_ENTITIES = 10

# Edmundson cue words: bonus words signal that a sentence states a position, stigma words that it is an aside.
BONUS_WORDS = "believe conclude essential important must need oppose propose recommend should support urge".split()
STIGMA_WORDS = "anyway example hardly incidentally maybe perhaps thank thanks unsure whatever".split()


def find_stale_questions(
    responses: DataFrame, questions: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Return the open questions whose statistics are ``missing`` or ``outdated``.

    Each row includes the timestamp of the question's latest input and the entities from its last analysis, if any.
    """
    created_at = created_second("_id")
    open_questions = get_latest_questions(
        questions, "question_text", "is_open", created_at.alias("asked_at")
    ).filter(is_open_question())
    earlier_entities = F.col("total_answers.main_entities_en").alias("earlier_entities")
    latest_statistics = get_latest_statistics(
        statistics, created_at.alias("analysed_at"), earlier_entities
    )
    latest_answer_times = (
        responses.select(
            "_id",
            consultation_key_col(RESPONSES),
            F.explode(answer_values("question_number")).alias("question_number"),
        )
        .groupBy(*QUESTION_KEY)
        .agg(F.max(created_at).alias("answered_at"))
    )
    analysed_at = F.col("analysed_at")
    reason = F.when(analysed_at.isNull(), "missing").when(
        F.col("answered_at") > analysed_at, "outdated"
    )
    as_of = F.greatest("asked_at", "answered_at")
    return (
        open_questions.join(latest_statistics, list(QUESTION_KEY), "left")
        .join(latest_answer_times, list(QUESTION_KEY), "left")
        .select(
            *QUESTION_KEY,
            "question_text",
            reason.alias("reason"),
            as_of.alias("as_of"),
            "earlier_entities",
        )
        .filter(F.col("reason").isNotNull())
    )


def rebuild_statistics(
    responses: DataFrame, questions: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Build a statistics document, with a ``reason``, for each stale question from the English text of all its answers.

    A question with no English answers gets empty lists. Entities are extracted from the answers; only if none are
    found are those from the last analysis kept and flagged as ``carried_over``. The document ID encodes the timestamp
    of the latest input, so the document becomes the question's latest analysis once added to the collection.
    """
    stale_questions = materialize(
        find_stale_questions(responses, questions, statistics)
    )
    answers = join_lookup(
        extract_english_answers(responses),
        stale_questions.select(*QUESTION_KEY),
        QUESTION_KEY,
        keys_like=select_answer_keys(responses),
    )
    distinct_sentences = repartition_small_input(
        materialize(
            _extract_distinct_sentences(answers.dropDuplicates(["_id", "answer_pos"]))
        )
    )
    keywords = materialize(_extract_keywords(distinct_sentences))
    with_keywords = stale_questions.join(keywords, list(QUESTION_KEY), "left")
    carried_over = F.transform(
        "earlier_entities", lambda entity: entity.withField("carried_over", F.lit(True))
    )
    text_statistics = F.struct(
        or_empty("summary").alias("main_sentences_edmundson_classical"),
        or_empty(
            F.transform("keywords", lambda keyword: keyword.dropFields("forms"))
        ).alias("main_keywords_en"),
        or_empty(F.coalesce("entities", carried_over)).alias("main_entities_en"),
    )
    document_id = F.format_string("%08x%016x", "as_of", F.xxhash64(*QUESTION_KEY))
    return (
        with_keywords.join(
            _build_summaries(distinct_sentences, with_keywords),
            list(QUESTION_KEY),
            "left",
        )
        .join(
            _extract_entities(distinct_sentences, statistics),
            list(QUESTION_KEY),
            "left",
        )
        .select(
            document_id.alias("_id"),
            F.col(CONSULTATION_KEY).alias(STATISTICS.key),
            "question_number",
            text_statistics.alias("total_answers"),
            "reason",
        )
    )


def rebuild_question_text_stats(
    spark: SparkSession, source: str, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Compute summary sentences, keywords and named entities for open questions with missing or outdated statistics.

    Writes JSON documents to ``output`` that can be loaded directly into the statistics collection.
    """
    export = Export(spark, source)
    documents = rebuild_statistics(
        export.responses, export.questions, export.statistics
    )
    return write_documents(
        documents, resolve_output_path(spark, source, output), replace=replace
    )


def _extract_distinct_sentences(answers: DataFrame) -> DataFrame:
    """Deduplicate sentences per question, counting ``copies`` and flagging those that start or end an answer."""
    exploded = answers.withColumn("sentences", sentences(F.col("text"))).select(
        *QUESTION_KEY,
        (F.array_size("sentences") - 1).alias("last"),
        F.posexplode("sentences").alias("place", "sentence"),
    )
    is_first_or_last = (F.col("place") == 0) | (F.col("place") == F.col("last"))
    return exploded.groupBy(*QUESTION_KEY, "sentence").agg(
        F.count("*").alias("copies"), F.bool_or(is_first_or_last).alias("at_edge")
    )


def _extract_keywords(distinct_sentences: DataFrame) -> DataFrame:
    """Return the most frequent lemmas for each question, with their surface ``forms``."""
    lemma_counts = (
        distinct_sentences.withColumn(
            "word", F.explode(content_words(F.col("sentence")))
        )
        .groupBy(*QUESTION_KEY, "word")
        .agg(F.sum("copies").alias("uses"))
        .groupBy(*QUESTION_KEY, lemma(F.col("word")).alias("lemmatized"))
        .agg(F.sum("uses").alias("lemma_count"), F.collect_list("word").alias("forms"))
    )
    keyword = F.struct("lemma_count", "lemmatized", "forms")
    return collect_top_n(
        lemma_counts,
        QUESTION_KEY,
        [F.desc("lemma_count"), "lemmatized"],
        MAX_KEYWORDS,
        keyword,
        "keywords",
    )


def _build_summaries(distinct_sentences: DataFrame, questions: DataFrame) -> DataFrame:
    """Select each question's top sentences by Edmundson's four features: keywords, title words, cue words and location.

    Word matches are normalised by the square root of the sentence length to avoid a bias towards long sentences.
    """
    features = questions.select(
        *QUESTION_KEY,
        F.flatten("keywords.forms").alias("key_words"),
        content_words(F.col("question_text")).alias("title_words"),
    )

    def count_matches(terms: Column) -> Column:
        return list_length(F.array_intersect("words", terms))

    cue_score = count_matches(F.lit(BONUS_WORDS)) - count_matches(F.lit(STIGMA_WORDS))
    word_score = (
        2 * count_matches(F.col("key_words"))
        + count_matches(F.col("title_words"))
        + cue_score
    ) / F.sqrt(F.array_size("words"))
    scored = (
        join_lookup(distinct_sentences, features, QUESTION_KEY)
        .withColumn("words", words(F.col("sentence")))
        .select(
            *QUESTION_KEY,
            "sentence",
            (word_score + F.when(F.col("at_edge"), 0.5).otherwise(0)).alias("score"),
        )
    )
    sort_order = [F.desc("score"), "sentence"]
    return collect_top_n(
        scored,
        QUESTION_KEY,
        sort_order,
        SUMMARY_SENTENCES,
        F.col("sentence"),
        "summary",
    )


def _extract_entities(
    distinct_sentences: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Return each question's most frequent named entities, scored relative to the highest mention count.

    An entity is a sequence of capitalised words or a case-insensitive match of an entity in the stored statistics.
    It is assigned its most frequent type in those statistics, falling back to that of entities with the same last word.
    """
    stored_entities = statistics.select(
        "_id", F.inline("total_answers.main_entities_en")
    ).distinct()
    type_counts = (
        stored_entities.groupBy("text", "type")
        .count()
        .withColumn("phrase", words(F.col("text")))
    )
    gazetteer = materialize(type_counts.filter(F.size("phrase") > 0))
    most_frequent = F.min(
        F.struct(F.col("type").isNull(), -F.col("count"), "type", "text")
    )
    known_entities = (
        gazetteer.groupBy("phrase")
        .agg(most_frequent.alias("usual"))
        .select("phrase", "usual.type", "usual.text")
    )
    head_word = F.try_element_at("phrase", F.lit(-1)).alias("head_word")
    head_type_counts = gazetteer.groupBy(head_word, "type").agg(
        F.sum("count").alias("count"), F.min("text").alias("text")
    )
    head_types = head_type_counts.groupBy("head_word").agg(
        most_frequent["type"].alias("type")
    )

    ngram_lengths = gazetteer.agg(F.collect_set(F.size("phrase"))).first()[0]
    phrases = distinct_sentences.withColumn(
        "words", words(F.col("sentence"))
    ).withColumn("phrase", F.explode(_ngrams(ngram_lengths)))
    matched = join_lookup(
        phrases.select(*QUESTION_KEY, "copies", "phrase"), known_entities, ["phrase"]
    )
    capitalised = distinct_sentences.select(
        *QUESTION_KEY, "copies", F.explode(names(F.col("sentence"))).alias("text")
    )
    unmatched = capitalised.withColumn("phrase", words(F.col("text"))).join(
        gazetteer, "phrase", "left_anti"
    )
    inferred = join_lookup(
        unmatched.select("*", head_word), head_types, ["head_word"], "left"
    )
    mention_counts = (
        union_by_name([matched, inferred])
        .groupBy(*QUESTION_KEY, "type", "text")
        .agg(F.sum("copies").alias("mentions"))
    )
    top_entities = collect_top_n(
        mention_counts,
        QUESTION_KEY,
        [F.desc("mentions"), "text"],
        MAX_ENTITIES,
        F.struct("mentions", "type", "text"),
        "leading",
    )

    def build_scored_entity(entity: Column) -> Column:
        score = entity["mentions"] / F.array_max("leading.mentions")
        fields = {
            "score": score,
            "type": entity["type"],
            "text": entity["text"],
            "carried_over": F.lit(False),
        }
        return F.struct(*[value.alias(field) for field, value in fields.items()])

    return top_entities.select(
        *QUESTION_KEY, F.transform("leading", build_scored_entity).alias("entities")
    )


def _ngrams(lengths: list[int]) -> Column:
    """Return all n-grams of the given lengths from the ``words`` column."""

    def build_ngrams_at(_: Column, start: Column) -> Column:
        valid_lengths = F.filter(
            F.lit(lengths).cast("array<int>"),
            lambda length: start + length <= F.size("words"),
        )
        return F.transform(
            valid_lengths,
            lambda length: F.transform(
                F.sequence(start, start + length - 1), get_word_at
            ),
        )

    def get_word_at(index: Column) -> Column:
        return F.col("words")[index]

    return F.flatten(F.transform("words", build_ngrams_at))
