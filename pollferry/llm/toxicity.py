"""Score toxicity with a weighted lexicon.

Texts and lexicon are folded alike, so "1d10t" and a word spelt with Cyrillic look-alikes match. One Aho-Corasick
automaton finds all terms and exception phrases in a single pass, and a term inside an exception does not count.
The score grows with the weight matched per hundred words. Terms and weights can be learnt from labelled documents.
"""

import math
from collections.abc import Iterator, Mapping, Sequence, Set
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollferry.llm.batches import SPACE, decode_code_points, map_texts, iter_text_chunks
from pollferry.llm.folding import fold_texts, undisguising_table
from pollferry.llm.hashing import sorted_distinct
from pollferry.llm.rows import ROW_KEY_COLUMN, keyed_texts
from pollferry.llm.training import Adam, sample_labels, sigmoid, join_texts
from pollferry.operators.sizing import estimate_shuffle_partitions
from pollferry.sources.scratch import Workspace

# Everyday English insults, as a start for a lexicon. A final star matches any ending.
COMMON_INSULTS = (
    "asshole* bastard* bitch* cretin* dimwit* dumbass* halfwit* idiot* imbecil* jackass* loser* lowlife* moron* "
    "nitwit* scum scumbag* stupid vermin"
).split()
# Harmless phrases that contain one of them.
HARMLESS_PHRASES = (
    "idiot proof",
    "idiot savant",
    "loser bracket",
    "pond scum",
    "soap scum",
    "vermin control",
)

# Every text counts as this many words longer, so that one match does not condemn a very short one outright.
_LENGTH_PRIOR = 50
_STEM_LENGTHS = (4, 5, 6, 7)
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "terms": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int64()),
    }
)

# Fitting: steps, and the loss that one unit of weight must save, counted in documents.
_TRAINING_STEPS = 400
_WEIGHT_PENALTY = 0.05
# A toxic text that scores less is not yet explained by the lexicon.
_HIGH_CONFIDENCE_SCORE = 0.9


@dataclass(frozen=True)
class Lexicon:
    """Words, phrases or stems with their ``weights``, and phrases within which they are harmless.

    A text's score is the logistic function of ``bias`` plus the weight that it matches per hundred words.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(COMMON_INSULTS, 8.0)
    )
    exceptions: Sequence[str] = HARMLESS_PHRASES
    bias: float = -4.0


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """For each row its key ``row``, ``doc_id``, a ``score`` from 0 to 1, its ``n_words`` and its ``n_matches``.

    A null or empty text matches nothing and gets the lowest score. Texts may be of any length. Every row is scored
    by its text alone, so null ids and repeated rows pass through. Other columns are ignored. No rows give no rows.
    """
    matcher = _Matcher(lexicon, undisguising_table())
    weights = np.array(list(lexicon.weights.values()), float)
    bias = lexicon.bias
    result = pa.struct(
        {"score": pa.float64(), "n_words": pa.int64(), "n_matches": pa.int64()}
    )

    def score(texts: list[str]) -> pa.Array:
        n_words, owners, terms = matcher.matches(texts)
        logits = bias + _per_hundred_words(
            np.bincount(owners, weights[terms], len(texts)), n_words
        )
        columns = [sigmoid(logits), n_words, np.bincount(owners, minlength=len(texts))]
        return pa.StructArray.from_arrays(columns, fields=list(result))

    scored = keyed_texts(documents).select(
        ROW_KEY_COLUMN, map_texts(score, result, "text").alias("scored")
    )
    return scored.select(ROW_KEY_COLUMN, f"{ROW_KEY_COLUMN}.doc_id", "scored.*")


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    start: Lexicon = Lexicon(),
    max_rows: int = 40_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Extend and reweigh ``start`` from at most ``max_rows`` documents with a ``label`` of 1 (toxic) or 0.

    The ``max_terms`` words and stems that most surely lean towards toxic documents are candidates. A logistic
    regression with a cost on every weight keeps those that the others cannot explain, which drops the innocent
    words of a much-copied toxic text. Such words can fill all places, so further candidates are drawn, ``max_terms``
    at a time, from the toxic texts that are still unexplained, until a draw saves less than one text's error.
    Equal texts count once. Without both labels, ``start`` comes back unchanged.
    """
    labelled = join_texts(sample_labels(labels, max_rows), documents).select(
        "text", "label"
    )
    with Workspace() as work:
        sample = work.store(
            labelled.distinct().repartition(
                estimate_shuffle_partitions(documents), "text"
            )
        )
        if sample.select("label").distinct().count() < 2:
            return start
        lexicon, least_error, missed, tried = start, math.inf, None, set()
        while (
            drawn := _candidate_terms(sample, max_terms, missed, tried)
        ) or missed is None:
            tried.update(drawn)
            extended = replace(
                start,
                weights=dict.fromkeys([*drawn, *lexicon.weights], 0.0)
                | dict(start.weights),
            )
            matched = sample.select(
                F.xxhash64("text").alias("order"),
                "label",
                _term_counts(extended).alias("found"),
            )
            rows = (
                matched.select("order", "label", "found.*")
                .orderBy("order", "label")
                .limit(max_rows)
                .toArrow()
            )
            fitted, errors = _fit_lexicon_weights(extended, rows)
            if np.abs(errors).sum() > least_error - 1:
                break
            lexicon, least_error = fitted, np.abs(errors).sum()
            missed = rows["order"].to_numpy()[errors < _HIGH_CONFIDENCE_SCORE - 1]
    return lexicon


class _Matcher:
    """The automaton of a lexicon. It is built where it is first used, inside the task."""

    def __init__(self, lexicon: Lexicon, table: np.ndarray) -> None:
        self._table = table
        self._entries = [*lexicon.weights, *lexicon.exceptions]
        self._n_terms = len(lexicon.weights)

    @cached_property
    def _patterns(self) -> list[str]:
        cores = _fold_to_strings(self._entries, self._table)
        return [
            f" {core}" if entry.endswith("*") else f" {core} "
            for entry, core in zip(self._entries, cores)
        ]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for entry, pattern in enumerate(self._patterns):
            if pattern.strip():
                automaton.add_word(pattern, entry)
        automaton.make_automaton()
        return automaton

    def matches(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words of each text, and the text and term of each match that no exception covers."""
        codes, bounds = fold_texts(texts, self._table)
        found = (
            list(self._automaton.iter(decode_code_points(codes)))
            if len(self._automaton)
            else []
        )
        ends, entries = np.array(found, np.int64).reshape(-1, 2).T
        starts = ends + 1 - np.array(list(map(len, self._patterns)), np.int64)[entries]

        excepting = entries >= self._n_terms
        order = np.argsort(starts[excepting])
        covered_to = np.maximum.accumulate(np.r_[-1, ends[excepting][order]])
        counts = (
            covered_to[np.searchsorted(starts[excepting][order], starts, "right")]
            < ends
        )

        word_starts = np.flatnonzero((codes[:-1] == SPACE) & (codes[1:] != SPACE))
        owners = np.searchsorted(bounds, starts[counts], "right") - 1
        return np.diff(np.searchsorted(word_starts, bounds)), owners, entries[counts]


def _fold_to_strings(texts: Sequence[str], table: np.ndarray) -> list[str]:
    codes, bounds = fold_texts(texts, table)
    joined = decode_code_points(codes)
    return [joined[start:end].strip(" ") for start, end in zip(bounds, bounds[1:])]


def _per_hundred_words(amount: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return 100 * amount / (n_words + _LENGTH_PRIOR)


def _candidate_terms(
    sample: DataFrame, max_terms: int, missed: np.ndarray | None, tried: Set[str]
) -> list[str]:
    """The untried terms of two or more toxic texts whose share of missed against clean texts is most surely high.

    ``missed`` has the hashes of the toxic texts that are unexplained. ``None`` stands for all of them.
    """
    table = undisguising_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            misses = (
                labels
                if missed is None
                else labels * np.isin(batch["hash"].to_numpy(), missed)
            )
            for label, miss in ((0, 0), (1, 0), (1, 1)):
                for texts in iter_text_chunks(
                    batch["text"].filter((labels == label) & (misses == miss)), 2**21
                ):
                    for terms, n in _document_frequencies(
                        _fold_to_strings(texts, table)
                    ):
                        yield pa.record_batch(
                            {
                                "term": terms,
                                "texts": n,
                                "toxic": n * label,
                                "missed": n * miss,
                            }
                        )

    hashed = sample.withColumn("hash", F.xxhash64("text"))
    counted = hashed.mapInArrow(
        count, "term string, texts long, toxic long, missed long"
    )
    totals = counted.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("texts", "toxic", "missed")]
    )
    bound = (F.col("missed") - F.sqrt("missed")) / (
        F.col("missed") + F.col("texts") - F.col("toxic") + 1
    )
    leaning = totals.filter(
        (F.col("toxic") > 1)
        & (F.col("toxic") * 2 > F.col("texts"))
        & (F.col("missed") > 0)
    )
    best = leaning.orderBy(bound.desc(), "term").limit(max_terms + len(tried)).collect()
    return [row.term for row in best if row.term not in tried][:max_terms]


def _document_frequencies(texts: list[str]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The distinct words of folded texts, then their stems of each length, with the number of texts that have each."""
    split = pc.split_pattern(
        pa.array([text for text in texts if text], pa.string()), " "
    )
    words = split.flatten().dictionary_encode()
    owners = pc.list_parent_indices(split).to_numpy()
    word_numbers = words.indices.to_numpy()
    for length in (None, *_STEM_LENGTHS):
        terms = words.dictionary
        if length:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(terms, 0, length), "*", ""
            )
            terms = pc.if_else(
                pc.greater_equal(pc.utf8_length(terms), length), stems, None
            )
        terms = terms.dictionary_encode()
        numbers = terms.indices.fill_null(-1).to_numpy().astype(np.int64)[word_numbers]
        pairs = sorted_distinct((numbers * len(texts) + owners)[numbers >= 0])
        yield terms.dictionary, np.bincount(
            pairs // len(texts), minlength=len(terms.dictionary)
        )


def _term_counts(lexicon: Lexicon) -> Column:
    matcher = _Matcher(lexicon, undisguising_table())
    n_terms = max(len(lexicon.weights), 1)

    def count(texts: list[str]) -> pa.Array:
        n_words, owners, terms = matcher.matches(texts)
        pairs, counts = np.unique(owners * n_terms + terms, return_counts=True)
        offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) * n_terms).astype(
            np.int32
        )
        lists = [
            pa.ListArray.from_arrays(offsets, values)
            for values in ((pairs % n_terms).astype(np.int32), counts)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(n_words), *lists], fields=list(_MATCHES_TYPE)
        )

    return map_texts(count, _MATCHES_TYPE, "text")


def _fit_lexicon_weights(
    lexicon: Lexicon, rows: pa.Table
) -> tuple[Lexicon, np.ndarray]:
    """Minimise the logistic loss over weights that are not negative, at a cost for leaving the lexicon's own.

    Also returns each row's score less its label.
    """
    labels = rows["label"].to_numpy()
    owners = pc.list_parent_indices(rows["terms"]).to_numpy()
    terms, counts = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "counts")
    )
    densities = _per_hundred_words(counts, rows["n_words"].to_numpy()[owners])
    prior = np.array(list(lexicon.weights.values()), float)
    weights = prior.copy()
    bias = np.array([lexicon.bias])
    optimiser = Adam([weights, bias])
    for step in range(_TRAINING_STEPS):
        errors = (
            sigmoid(bias + np.bincount(owners, densities * weights[terms], len(labels)))
            - labels
        )
        cost = _WEIGHT_PENALTY * (
            np.where(weights < prior, -1, 1) + 0.1 * (weights - prior)
        )
        gradient = np.bincount(terms, densities * errors[owners], len(weights)) + cost
        optimiser.step(
            [gradient, errors.sum() + bias - lexicon.bias],
            0.15 * (1 + math.cos(math.pi * step / _TRAINING_STEPS)),
        )
        np.maximum(weights, 0, out=weights)
    kept = {
        term: weight
        for term, weight in zip(lexicon.weights, weights.round(2).tolist())
        if weight > 0
    }
    return replace(lexicon, weights=kept, bias=round(bias.item(), 2)), errors
