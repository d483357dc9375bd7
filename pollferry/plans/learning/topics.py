"""Topic modelling for free-text answers.

The model is probabilistic latent semantic analysis with smoothing (Hofmann, UAI 1999), fitted with full-batch
expectation-maximisation (EM): every iteration uses every answer. Feature hashing maps words to a fixed number of
buckets, so no word is dropped and the model size is independent of the vocabulary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.english import content_words
from pollferry.operators.current import extract_english_answers
from pollferry.operators.sizing import repartition_small_input
from pollferry.schemas import QUESTION_KEY
from pollferry.sources.export import Export
from pollferry.sources.scratch import materialize

WORD_BUCKETS = 2**16
TERMS_PER_TOPIC = 8
SEED = 7

_INFERENCE_STEPS = 5
_SHARE_PRIOR, _WORD_PRIOR = 0.2, 1e-6
# Mixture weight of the corpus-wide word distribution in every topic, so that no topic is wasted on common words.
_BACKGROUND_WEIGHT = 0.3
_ANSWERS_PER_BATCH = 500
# Expected counts are summed in fixed point (integer thousandths), so results do not depend on summation order.
_COUNT_SCALE = 1_000


def tag_topics(responses: DataFrame, topics: int, updates: int) -> DataFrame:
    """Tag each answer that has English text with its dominant ``topic`` (1-based) and that topic's share and terms.

    The model is fitted for ``updates`` EM iterations. The topic is null only for answers with no content words.
    """
    if min(topics, updates) < 1:
        raise ValueError("It takes at least one topic and one update.")
    answer_key = ["feedback_id", "answer_pos"]
    tokenized = (
        extract_english_answers(repartition_small_input(responses))
        .withColumnRenamed("_id", "feedback_id")
        .select(*answer_key, *QUESTION_KEY, content_words(F.col("text")).alias("words"))
        .dropDuplicates(answer_key)
    )
    buckets = F.transform(
        "words", lambda word: F.pmod(F.hash(word), F.lit(WORD_BUCKETS))
    )
    answers = materialize(
        repartition_small_input(tokenized).withColumn("buckets", buckets)
    )
    # Initialise the topics almost identically, so that the data separates them rather than random noise.
    counts = np.random.default_rng(SEED).gamma(100, size=(WORD_BUCKETS, topics))
    for _ in range(updates):
        counts = _compute_expected_counts(answers, _compute_likelihoods(counts))
    likelihoods = _compute_likelihoods(counts)

    @F.arrow_udf("array<double>")
    def infer_topic_shares(buckets: pa.Array) -> pa.Array:
        rows = [
            row
            for _, _, shares in _infer_topic_posteriors(buckets, likelihoods)
            for row in shares.tolist()
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    max_share = F.when(F.size("words") > 0, F.array_max("shares"))
    topic = F.array_position("shares", max_share).cast("int")
    terms = F.lit(_find_distinctive_terms(answers, counts)).cast("array<array<string>>")
    return answers.withColumn("shares", infer_topic_shares("buckets")).select(
        *answer_key,
        *QUESTION_KEY,
        topic.alias("topic"),
        max_share.alias("topic_share"),
        F.try_element_at(terms, topic).alias("topic_terms"),
    )


def learn_answer_topics(
    spark: SparkSession, source: str, topics: int = 12, updates: int = 12
) -> DataFrame:
    """Fit a topic model on English free-text answers across consultations, and tag each with its dominant topic."""
    return tag_topics(Export(spark, source).responses, topics, updates)


def _compute_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Compute P(bucket | topic) from smoothed counts, mixed with the background distribution."""
    smoothed = counts + _WORD_PRIOR
    background = smoothed.sum(axis=1, keepdims=True) / smoothed.sum()
    return (
        (1 - _BACKGROUND_WEIGHT) * smoothed / smoothed.sum(axis=0)
        + _BACKGROUND_WEIGHT * background
    ).astype(np.float32)


def _infer_topic_posteriors(
    buckets: pa.Array, likelihoods: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the word buckets, per-word topic posteriors and per-answer topic shares for each batch of answers."""
    for batch_start in range(0, len(buckets), _ANSWERS_PER_BATCH):
        answers = buckets[batch_start : batch_start + _ANSWERS_PER_BATCH]
        bucket_ids = answers.flatten().to_numpy()
        lengths = pc.list_value_length(answers).to_numpy()
        offsets = (np.cumsum(lengths) - lengths)[lengths > 0]
        word_likelihoods = likelihoods[bucket_ids]
        shares = np.ones((len(answers), likelihoods.shape[1]), np.float32)
        for _ in range(_INFERENCE_STEPS):
            posteriors = word_likelihoods * np.repeat(shares, lengths, axis=0)
            posteriors /= posteriors.sum(axis=1, keepdims=True)
            shares[lengths > 0] = np.add.reduceat(posteriors, offsets) + _SHARE_PRIOR
        yield bucket_ids, posteriors, shares / shares.sum(axis=1, keepdims=True)


def _compute_expected_counts(answers: DataFrame, likelihoods: np.ndarray) -> np.ndarray:
    """Compute the expected count for each bucket and topic (the E-step), pre-aggregating within each partition."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(likelihoods.shape[::-1])
        for bucket_ids, posteriors, _ in (
            result
            for batch in batches
            for result in _infer_topic_posteriors(batch["buckets"], likelihoods)
        ):
            for topic_totals, weights in zip(
                totals, (posteriors * _COUNT_SCALE).round().T
            ):
                topic_totals += np.bincount(bucket_ids, weights, WORD_BUCKETS)
        nonzero_buckets = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [
                nonzero_buckets,
                *np.ascontiguousarray(totals[:, nonzero_buckets], np.int64),
            ],
            names=column_names,
        )

    column_names = [
        "bucket",
        *(f"topic_{topic}" for topic in range(likelihoods.shape[1])),
    ]
    partial_counts = answers.select("buckets").mapInArrow(
        aggregate_partition, ", ".join(f"{name} long" for name in column_names)
    )
    buckets, *topic_sums = (
        partial_counts.groupBy("bucket").sum(*column_names[1:]).toArrow().columns
    )
    counts = np.zeros(likelihoods.shape)
    counts[buckets.to_numpy()] = np.column_stack(topic_sums) / _COUNT_SCALE
    return counts


def _find_distinctive_terms(answers: DataFrame, counts: np.ndarray) -> list[list[str]]:
    """Return each topic's most distinctive terms, since its most probable terms are mostly shared by all topics."""
    likelihoods = _compute_likelihoods(counts)
    nonzero_buckets = np.flatnonzero(counts.any(axis=1))
    distinctiveness = likelihoods * np.log(
        likelihoods / likelihoods.mean(axis=1, keepdims=True)
    )
    top_buckets = [
        nonzero_buckets[np.argsort(-scores, kind="stable")[:TERMS_PER_TOPIC]].tolist()
        for scores in distinctiveness[nonzero_buckets].T
    ]
    occurrences = answers.select(F.inline(F.arrays_zip("buckets", "words"))).filter(
        F.col("buckets").isin(sum(top_buckets, []))
    )
    word_counts = occurrences.groupBy("buckets", "words").count()
    top_word_by_bucket = dict(
        word_counts.groupBy("buckets")
        .agg(F.max(F.struct("count", "words"))["words"])
        .collect()
    )
    return [
        [top_word_by_bucket[bucket] for bucket in buckets] for buckets in top_buckets
    ]
