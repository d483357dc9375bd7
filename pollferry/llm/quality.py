"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A document's utility is a linear function of a few text features. The probability that one document is preferred to
another is the sigmoid of their utility difference, so the weights are fitted by logistic regression on the feature
differences of preference pairs. Utilities are only relative, so the pass threshold is a quantile of the corpus.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollferry.llm.batches import (
    build_character_table,
    encode_texts,
    look_up,
    map_texts,
)
from pollferry.llm.hashing import hash_words, ngram_hashes
from pollferry.llm.rows import ROW_KEY_COLUMN, keyed_texts
from pollferry.llm.training import bounded_sample, sample_labels, sigmoid, join_texts
from pollferry.operators.sizing import repartition_small_input
from pollferry.sources.scratch import Workspace, materialize

_CHARACTER_CLASSES = (
    "letters",
    "capitals",
    "digits",
    "blanks",
    "line_feeds",
    "prose_marks",
    "symbols",
)
_PROSE_MARKS = ".,;:?'\"()-‘’“”–—«»。、"
_REPEAT_WIDTHS = (1, 2, 5)
FEATURES = (
    *_CHARACTER_CLASSES,
    *(f"root_of_{name}" for name in _CHARACTER_CLASSES),
    *(f"repeated_{width}_grams" for width in _REPEAT_WIDTHS),
    "commonest_word",
    "doubled_words",
    "one_letter_words",
    "short_words",
    "very_long_words",
    "log_word_length",
    "log_words",
)

_RIDGE_PENALTY = 1e-5
_NEWTON_STEPS = 25
# Utilities are quantised to this step and clipped to this limit to bound the size of their histogram.
_UTILITY_STEP, _UTILITY_LIMIT = 1 / 64, 512


@dataclass(frozen=True)
class Ranker:
    """A linear model over ``FEATURES``, with the ``boundary`` utility that best separates winners from losers."""

    weights: np.ndarray
    centre: np.ndarray
    boundary: float

    def utility(self, text: Column | str) -> Column:
        """Return each text's utility (higher is better), or null if it has no words."""
        class_table = _build_character_class_table()
        weights = self.weights
        centre = self.centre

        def score_batch(texts: list[str]) -> pa.Array:
            features = _extract_features(texts, class_table)
            return pa.array(
                _compute_utilities(features, weights, centre), mask=features[:, -1] == 0
            )

        return map_texts(score_batch, pa.float64(), text)


def preferences_from_labels(
    labels: DataFrame, max_rows: int = 20_000, n_draws: int = 16
) -> DataFrame:
    """Build pairs of ``winner_id`` (``label`` 1) and ``loser_id`` (``label`` 0) from at most ``max_rows`` labelled ids.

    Each of the ``n_draws`` draws hashes the ids into buckets and pairs the lowest-hashing id of each label per bucket.
    """
    sample = materialize(sample_labels(labels, max_rows))
    n_buckets = max(sample.count() // 4, 1)
    replicated = sample.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(n_draws))).alias("draw")
    )
    draw_hash = F.xxhash64("draw", "doc_id")
    winner, loser = (
        F.min_by("doc_id", F.when(F.col("label") == label, draw_hash))
        for label in (1, 0)
    )
    pairs = replicated.groupBy("draw", F.pmod(draw_hash, F.lit(n_buckets))).agg(
        winner.alias("winner_id"), loser.alias("loser_id")
    )
    return pairs.select("winner_id", "loser_id").dropna()


def fit_ranker(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = 50_000
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` distinct pairs of ``winner_id`` and ``loser_id``.

    Pairs are skipped if an id is null or unknown, or a text has no words. If an id has several texts, one is chosen
    deterministically. With no usable pairs, all weights are zero and all texts rank equally.
    """
    class_table = _build_character_class_table()
    id_columns = ("winner_id", "loser_id")
    feature_vector = map_texts(
        lambda texts: list(_extract_features(texts, class_table)),
        pa.list_(pa.float64()),
        "text",
    )
    with Workspace() as workspace:
        pairs = workspace.store(
            bounded_sample(
                preferences.select(*id_columns).dropna().distinct(), max_pairs
            )
        )
        ids = pairs.select(F.explode(F.array(*id_columns)).alias("doc_id")).distinct()
        vectors = repartition_small_input(join_texts(ids, documents)).select(
            "doc_id", feature_vector.alias("features")
        )
        non_empty = vectors.filter(F.element_at("features", -1) > 0)
        feature_table = (
            non_empty.groupBy("doc_id")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        pair_table = pairs.toArrow().sort_by(
            [(column, "ascending") for column in id_columns]
        )

    features = (
        pc.list_flatten(feature_table["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    pair_indices = pa.table(
        {
            column: pc.index_in(pair_table[column], feature_table["doc_id"])
            for column in id_columns
        }
    ).drop_null()
    winners, losers = (
        features[pair_indices[column].to_numpy()] for column in id_columns
    )
    if not len(pair_indices):
        return Ranker(np.zeros(len(FEATURES)), np.zeros(len(FEATURES)), -np.inf)
    centre = features.mean(0)
    scale = features.std(0) + 0.01
    weights = _fit_bradley_terry((winners - losers) / scale) / scale
    return Ranker(
        weights,
        centre,
        _fit_decision_boundary(
            _compute_utilities(winners, weights, centre),
            _compute_utilities(losers, weights, centre),
        ),
    )


def score_quality(
    documents: DataFrame,
    ranker: Ranker,
    reject_fraction: float | None = None,
    pass_score: float = 0.5,
) -> DataFrame:
    """Return each row's ``row`` key, ``doc_id``, ``utility`` and a ``score`` in [0, 1] that increases with utility.

    The score equals ``pass_score`` at the ``reject_fraction`` quantile of all utilities. The default is the fraction
    of rows below the ranker's decision boundary, so nothing is rejected from a clean corpus. Texts tied at the
    quantile all pass.

    Null or blank texts get a null utility and a score of 0, and are excluded from the quantile. Texts may be of any
    length. Null ids and duplicate rows are scored normally. Other columns are ignored. Empty input gives empty output.
    """
    utilities = materialize(
        keyed_texts(documents).select(
            ROW_KEY_COLUMN, ranker.utility("text").alias("utility")
        )
    )
    odds_against = (1 - pass_score) * F.exp(
        _rejection_threshold(utilities, ranker, reject_fraction) - F.col("utility")
    )
    score = F.zeroifnull(pass_score / (pass_score + odds_against)).alias("score")
    return utilities.select(
        ROW_KEY_COLUMN, f"{ROW_KEY_COLUMN}.doc_id", "utility", score
    )


def drop_low_quality(
    documents: DataFrame, ranker: Ranker, reject_fraction: float | None = None
) -> DataFrame:
    """Return the rows that pass ``score_quality``, unchanged. Texts are scored twice to avoid shuffling them."""
    utilities = keyed_texts(documents).select(ranker.utility("text").alias("utility"))
    return repartition_small_input(documents).filter(
        ranker.utility("text")
        >= _rejection_threshold(utilities, ranker, reject_fraction)
    )


def _rejection_threshold(
    utilities: DataFrame, ranker: Ranker, reject_fraction: float | None
) -> float:
    """Return the utility quantile, taken as the midpoint of the highest rejected and lowest accepted values."""
    histogram = (
        utilities.select("utility")
        .dropna()
        .groupBy("utility")
        .count()
        .toArrow()
        .sort_by("utility")
    )
    values = histogram["utility"].to_numpy()
    cumulative_counts = np.cumsum(histogram["count"].to_numpy())
    if not len(values):
        return 0.0
    bin_edges = np.r_[
        values[0] - _UTILITY_STEP / 2,
        (values[:-1] + values[1:]) / 2,
        values[-1] + _UTILITY_STEP / 2,
    ]
    if reject_fraction is None:
        reject_fraction = (
            cumulative_counts[values < ranker.boundary].max(initial=0)
            / cumulative_counts[-1]
        )
    return bin_edges[
        np.searchsorted(
            cumulative_counts / cumulative_counts[-1], reject_fraction, "right"
        )
    ].item()


def _fit_decision_boundary(winners: np.ndarray, losers: np.ndarray) -> float:
    values = np.unique(np.r_[winners, losers])
    thresholds = np.r_[-np.inf, (values[:-1] + values[1:]) / 2]
    separation = np.searchsorted(np.sort(losers), thresholds) - np.searchsorted(
        np.sort(winners), thresholds
    )
    return thresholds[separation.argmax()].item()


def _fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Fit weights by Newton's method, minimising ridge-penalised logistic loss on winner-minus-loser features."""
    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_probs = sigmoid(-differences @ weights)
        gradient = _RIDGE_PENALTY * weights - differences.T @ error_probs / len(
            error_probs
        )
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(error_probs)
        )
        weights -= np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
    return weights


def _compute_utilities(
    features: np.ndarray, weights: np.ndarray, centre: np.ndarray
) -> np.ndarray:
    utilities = (
        ((features - centre) * weights).sum(1).clip(-_UTILITY_LIMIT, _UTILITY_LIMIT)
    )
    return (utilities / _UTILITY_STEP).round() * _UTILITY_STEP


@cache
def _build_character_class_table() -> np.ndarray:
    def classify_character(character: str) -> str:
        if character.isalpha() or unicodedata.category(character) in ("Mn", "Mc"):
            return "capitals" if character.isupper() else "letters"
        if character.isspace():
            return "line_feeds" if character == "\n" else "blanks"
        return (
            "digits"
            if character.isdigit()
            else "prose_marks" if character in _PROSE_MARKS else "symbols"
        )

    return build_character_table(
        lambda character: _CHARACTER_CLASSES.index(classify_character(character)),
        np.uint8,
    )


def _extract_features(texts: list[str], class_table: np.ndarray) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Most features are fractions of its character or word count."""
    n_texts = len(texts)
    n_classes = len(_CHARACTER_CLASSES)
    codes, offsets = encode_texts(texts)
    bin_indices = np.repeat(np.arange(n_texts) * n_classes, np.diff(offsets)) + look_up(
        class_table, codes[:-1]
    )
    class_fractions = (
        np.bincount(bin_indices, minlength=n_texts * n_classes).reshape(
            n_texts, n_classes
        )
        / np.diff(offsets)[:, None]
    )

    words = hash_words(texts)
    n_words = np.diff(words.bounds)
    text_ids = np.repeat(np.arange(n_texts), n_words)
    repeats = [
        _count_repeated_ngrams(words.hashes, text_ids, width, n_texts)
        for width in _REPEAT_WIDTHS
    ]
    repeats_previous = (np.diff(words.hashes, prepend=np.uint64(0)) == 0) & (
        np.diff(text_ids, prepend=-1) == 0
    )
    word_masks = [
        repeats_previous,
        words.sizes == 1,
        (words.sizes > 1) & (words.sizes < 4),
        words.sizes > 25,
    ]
    counts = [
        *(total for total, _ in repeats),
        repeats[0][1],
        *(np.bincount(text_ids, mask, n_texts) for mask in word_masks),
    ]
    per_word = (
        np.column_stack([*counts, np.bincount(text_ids, words.sizes, n_texts)])
        / np.maximum(n_words, 1)[:, None]
    )
    return np.column_stack(
        [
            class_fractions,
            np.sqrt(class_fractions),
            per_word[:, :-1],
            np.log1p(per_word[:, -1]),
            np.log1p(n_words),
        ]
    )


def _count_repeated_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, width: int, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats of ``width``-word n-grams per text, both in total and for the most frequent n-gram."""
    ngrams = ngram_hashes(hashes, width)
    within_text = text_ids[: len(ngrams)] == text_ids[width - 1 :]
    keys = np.sort(
        (text_ids[: len(ngrams)] << 36 | (ngrams >> 28).astype(np.int64))[within_text]
    )
    repeated_keys, repeat_counts = np.unique(
        keys[1:][keys[1:] == keys[:-1]], return_counts=True
    )
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, repeated_keys >> 36, repeat_counts)
    return np.bincount(repeated_keys >> 36, repeat_counts, n_texts), max_repeats
