"""Detect licence families in documents at the paragraph level.

A multinomial logistic regression on unigrams and bigrams scores each paragraph against every family and ``unknown``.
The temperature and the prior for ``unknown`` are calibrated on held-out examples.
A prediction is confirmed only if the paragraph also contains most of one of that family's notices. Notices can span
several paragraphs, so runs of adjacent paragraphs are classified in the same way.

Only built-in Spark functions are used. The model is a small lookup table joined to the n-grams, so only paragraphs
with a known n-gram are shuffled, and their text is dropped first.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollferry.llm.licence_notices import FUNCTION_WORDS, HARD_NEGATIVES, NOTICES
from pollferry.llm.rows import ROW_KEY_COLUMN, keyed_texts, row_key, text_or_empty
from pollferry.llm.training import bounded_sample
from pollferry.sources.scratch import Workspace

UNKNOWN = "unknown"

# One of these folds is held out for calibration.
_CALIBRATION_FOLDS = 4
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_OFFSETS = (-3.0, -2.0, -1.0, 0.0, 1.0, 2.0, 3.0)
# Sum weights as fixed-point integers (millionths) so the result does not depend on summation order.
_WEIGHT_UNITS = 1_000_000
_WORD = r"[a-z0-9\u00c0-\u1fff]+"
_VARIANTS, _DROP_ONE_WORD_IN = 24, 8
# Background paragraphs matching this pattern may be real notices, so they must not be labelled unknown.
_LICENCE_CUES = (
    r"(?i)licen[cs]|copyright|rights|public domain|permi(ssion|tted)|prohibited"
)


@dataclass(frozen=True)
class LicenceModel:
    """Fitted classifier with ``classes`` (``unknown`` first), calibrated ``intercepts`` and per-n-gram ``weights``.

    ``templates`` holds the family and n-grams of each notice.
    """

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Sequence[tuple[str, Sequence[str]]]


def build_notice_examples(
    documents: DataFrame, background_rows: int = 1_000
) -> DataFrame:
    """Build labelled ``(family, text)`` training examples for an unlabelled corpus.

    Built-in notices and hard negatives are augmented with word dropout. Up to ``background_rows`` corpus paragraphs,
    sampled by hash and filtered to exclude licence terms, are added as negative examples.
    """
    seed_texts = [
        (family, text)
        for family, texts in {**NOTICES, UNKNOWN: HARD_NEGATIVES}.items()
        for text in texts
    ]
    seed_examples = _literal_table(
        documents.sparkSession, seed_texts, family="string", text="string"
    )
    variant = F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS - 1))).alias("variant")

    def should_keep_word(_: Column, index: Column) -> Column:
        return (F.col("variant") < _VARIANTS / 3) | (
            F.xxhash64("text", "variant", index) % _DROP_ONE_WORD_IN != 0
        )

    augmented_text = F.array_join(
        F.filter(F.split("text", " "), should_keep_word), " "
    ).alias("text")
    paragraphs = F.split(text_or_empty(), "\n")
    sampled = documents.select(
        F.get(paragraphs, F.pmod(F.hash("text"), F.size(paragraphs))).alias("text")
    )
    background = bounded_sample(sampled, background_rows).filter(
        ~F.col("text").rlike(_LICENCE_CUES)
    )
    variants = seed_examples.select("*", variant).select("family", augmented_text)
    return variants.union(background.select(F.lit(UNKNOWN), "text"))


def fit_licence_model(
    examples: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_rows: int = 20_000,
    max_features: int = 5_000,
) -> LicenceModel:
    """Fit and calibrate a model on up to ``max_rows`` rows of ``text`` labelled with a ``family`` or ``unknown``.

    Features are the ``max_features`` most frequent n-grams in paragraphs with a known family. A null family is treated
    as unknown. ``notices`` supplies the templates used to confirm predictions.
    """
    spark = examples.sparkSession
    labelled = examples.select(
        F.coalesce("family", F.lit(UNKNOWN)).alias("family"),
        text_or_empty().alias("text"),
    )
    with Workspace() as work:
        # Sort deterministically so the fit and the calibration split are reproducible.
        sample = (
            bounded_sample(labelled, max_rows)
            .orderBy(F.xxhash64("text", "family"))
            .limit(max_rows)
        )
        rows = work.store(
            sample.select(
                "family",
                _ngram_set("text"),
                F.monotonically_increasing_id().alias("number"),
            )
        )
        positives = rows.filter(F.col("family") != UNKNOWN)
        classes = [
            UNKNOWN,
            *sorted(
                row.family for row in positives.select("family").distinct().collect()
            ),
        ]
        gram_counts = (
            positives.select(F.explode("grams").alias("gram")).groupBy("gram").count()
        )
        vocabulary = [
            row.gram
            for row in gram_counts.orderBy(F.desc("count"), "gram")
            .limit(max_features)
            .collect()
        ]
        if not vocabulary:
            raise ValueError("No example states a licence family.")

        label = (F.array_position(F.lit(classes), F.col("family")) - 1).cast("double")
        encoder = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        encoded = encoder.transform(rows).select(
            "number", "features", label.alias("label", metadata=label_metadata)
        )
        is_held_out = F.col("number") % _CALIBRATION_FOLDS == 0
        estimator = LogisticRegression(
            family="multinomial",
            regParam=1e-4,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        classifier = estimator.fit(encoded.filter(~is_held_out))
        temperature, offset = _fit_calibration(
            classifier.transform(encoded.filter(is_held_out))
        )

    intercepts = [
        classifier.interceptVector[0] + offset,
        *classifier.interceptVector.toArray()[1:],
    ]
    notice_rows = [
        (family, text) for family, texts in notices.items() for text in texts
    ]
    templates = _literal_table(
        spark, notice_rows, family="string", text="string"
    ).select("family", _ngram_set("text"))
    return LicenceModel(
        classes,
        [float(intercept) / temperature for intercept in intercepts],
        dict(
            zip(
                vocabulary,
                (classifier.coefficientMatrix.toArray().T / temperature).tolist(),
            )
        ),
        [(row.family, row.grams) for row in templates.collect() if row.grams],
    )


def classify_paragraphs(
    documents: DataFrame,
    model: LicenceModel,
    separator: str = "\n",
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return the paragraphs whose most likely class is a licence family rather than ``unknown``.

    Each row has the document key ``row``, the zero-based ``paragraph`` index, and the predicted ``family`` with its
    ``probability``. ``similarity`` is the highest n-gram containment of any of that family's notices, and
    ``confirmed`` is true when it is at least ``min_similarity``. ``separator`` is a regular expression.

    A notice spanning several paragraphs produces one row for the shortest confirming run, from ``paragraph`` to
    ``last``. For all other rows the two indices are equal.
    """
    features = _feature_table(documents.sparkSession, model)
    known_grams = _positional_ngrams(documents, separator).join(
        F.broadcast(features.select("gram")), "gram", "left_semi"
    )
    run_features = _paragraph_run_ngrams(known_grams, model, min_similarity).join(
        F.broadcast(features), "gram"
    )

    logits = [
        F.sum(F.col("weights")[index]) / _WEIGHT_UNITS + bias
        for index, bias in enumerate(model.intercepts)
    ]
    scored = run_features.groupBy(ROW_KEY_COLUMN, "paragraph", "last").agg(
        F.array(*logits).alias("logits"),
        F.flatten(F.collect_list("templates")).alias("shared"),
    )
    best_class = F.array_position("logits", F.array_max("logits")).cast("int")
    predictions = scored.withColumns(
        {
            "family": F.element_at(F.lit(list(model.classes)), best_class),
            "probability": _softmax_probability(F.col("logits"), best_class),
        }
    )
    templates = [
        F.struct(
            F.lit(index).alias("number"),
            F.lit(family).alias("family"),
            F.lit(len(grams)).alias("size"),
        )
        for index, (family, grams) in enumerate(model.templates)
    ]
    family_templates = F.filter(
        F.array(*templates), lambda template: template["family"] == F.col("family")
    )
    similarities = F.transform(
        family_templates,
        lambda t: F.size(F.filter("shared", lambda index: index == t["number"]))
        / t["size"],
    )
    with_similarity = predictions.filter(F.col("family") != UNKNOWN).withColumn(
        "similarity", F.zeroifnull(F.array_max(similarities))
    )
    matches = with_similarity.drop("logits", "shared").withColumn(
        "confirmed", F.col("similarity") >= min_similarity
    )
    return _deduplicate_notice_matches(matches, _max_run_length(model))


def scan_licences(
    documents: DataFrame,
    model: LicenceModel,
    separator: str = "\n",
    min_similarity: float = 0.7,
) -> DataFrame:
    """Aggregate the results of ``classify_paragraphs`` for each input row.

    Returns ``doc_id``, the ``licence``, ``probability`` and ``similarity`` of the highest-probability confirmed
    paragraph, all confirmed ``families``, and the paragraph counts ``n_confirmed`` and ``n_unconfirmed``.
    A multi-paragraph notice counts as one paragraph. Ties go to the earliest paragraph.

    If no paragraph is confirmed (e.g. null or empty text), the licence is ``unknown`` and both scores are null.
    There is no limit on text length. Rows with null ids and duplicate rows are each classified by their own text.
    Other columns are ignored. Empty input produces empty output.
    """
    confirmed = F.col("confirmed")
    ranking_key = F.struct(
        "probability", (-F.col("paragraph")).alias("earliness"), "family", "similarity"
    )
    matches_by_document = classify_paragraphs(
        documents, model, separator, min_similarity
    ).groupBy(ROW_KEY_COLUMN)
    summaries = matches_by_document.agg(
        F.max(F.when(confirmed, ranking_key)).alias("surest"),
        F.array_sort(F.collect_set(F.when(confirmed, F.col("family")))).alias(
            "families"
        ),
        F.count_if(confirmed).alias("n_confirmed"),
        F.count_if(~confirmed).alias("n_unconfirmed"),
    )
    return (
        documents.select(row_key().alias(ROW_KEY_COLUMN))
        .join(summaries, ROW_KEY_COLUMN, "left")
        .select(
            f"{ROW_KEY_COLUMN}.doc_id",
            F.coalesce("surest.family", F.lit(UNKNOWN)).alias("licence"),
            "surest.probability",
            "surest.similarity",
            F.coalesce("families", F.array()).alias("families"),
            F.zeroifnull("n_confirmed").alias("n_confirmed"),
            F.zeroifnull("n_unconfirmed").alias("n_unconfirmed"),
        )
    )


def _positional_ngrams(documents: DataFrame, separator: str) -> DataFrame:
    """Return each unigram and bigram as ``gram``, with its start and end indices ``paragraph`` and ``last``."""
    split_texts = keyed_texts(documents).select(
        ROW_KEY_COLUMN, F.split("text", separator).alias("text")
    )
    zipped = F.arrays_zip("text", F.slice("text", 2, F.size("text")).alias("next"))
    paragraphs = split_texts.select(
        ROW_KEY_COLUMN, F.posexplode_outer(zipped).alias("paragraph", "texts")
    )
    next_word = F.regexp_extract(F.lower("texts.next"), _WORD, 0)
    words = paragraphs.select(
        ROW_KEY_COLUMN,
        "paragraph",
        _words("texts.text").alias("words"),
        next_word.alias("next_word"),
    )
    exploded = words.select("*", F.posexplode_outer("words").alias("place", "word"))
    bigram = F.concat(
        "word", F.lit(" "), F.coalesce(F.get("words", F.col("place") + 1), "next_word")
    )
    at_end = (F.col("place") + 1 == F.size("words")).cast("int").alias("at_end")
    grams = exploded.select(
        ROW_KEY_COLUMN,
        "paragraph",
        at_end,
        F.posexplode_outer(F.array("word", bigram)).alias("is_pair", "gram"),
    )
    return grams.select(
        ROW_KEY_COLUMN,
        "paragraph",
        F.expr("paragraph + at_end * is_pair").alias("last"),
        "gram",
    )


def _max_run_length(model: LicenceModel) -> int:
    """Return an upper bound on the number of paragraphs a notice can span, assuming one word per paragraph."""
    return max((len(grams) for _, grams in model.templates), default=0)


def _paragraph_run_ngrams(
    known_grams: DataFrame, model: LicenceModel, min_similarity: float
) -> DataFrame:
    """Return the distinct n-grams of each paragraph and each run (``paragraph`` to ``last``) that could be confirmed.

    A run ends at any paragraph that does not overlap a known n-gram.
    """
    paragraph_grams = known_grams.groupBy(ROW_KEY_COLUMN, "paragraph").agg(
        F.collect_set(F.struct("last", "gram")).alias("grams")
    )
    document_window = Window.partitionBy(ROW_KEY_COLUMN).orderBy("paragraph")
    with_gaps = paragraph_grams.withColumn(
        "gap",
        F.col("paragraph") > F.lag(F.array_max("grams.last")).over(document_window) + 1,
    )
    lookahead_window = (
        Window.partitionBy(ROW_KEY_COLUMN, "passage")
        .orderBy("paragraph")
        .rangeBetween(0, _max_run_length(model))
    )
    passages = with_gaps.withColumn("passage", F.count_if("gap").over(document_window))
    run_starts = passages.select(
        ROW_KEY_COLUMN,
        "paragraph",
        F.flatten(F.collect_list("grams").over(lookahead_window)).alias("ahead"),
    )

    template_grams = [list(grams) for _, grams in model.templates]
    distinct_grams = F.array_distinct("ahead.gram")
    start_only = F.array("paragraph")
    is_candidate = (
        F.size(distinct_grams) / min(map(len, template_grams), default=1)
        >= min_similarity
    ) & F.exists(
        F.from_json(F.lit(json.dumps(template_grams)), "array<array<string>>"),
        lambda grams: F.size(F.array_intersect(grams, distinct_grams)) / F.size(grams)
        >= min_similarity,
    )
    runs = run_starts.withColumn(
        "last",
        F.explode(
            F.when(is_candidate, F.array_union(start_only, "ahead.last")).otherwise(
                start_only
            )
        ),
    )
    run_grams = F.filter("ahead", lambda gram: gram["last"] <= F.col("last"))
    return runs.select(
        ROW_KEY_COLUMN,
        "paragraph",
        "last",
        F.explode(F.array_distinct(run_grams["gram"])).alias("gram"),
    )


def _deduplicate_notice_matches(matches: DataFrame, max_run_length: int) -> DataFrame:
    """Keep the shortest of overlapping confirmed runs per family, and drop the unconfirmed paragraphs they cover."""
    first = F.col("paragraph")
    last = F.col("last")
    confirmed = F.col("confirmed")
    ranking_key = F.struct(
        (last - first).alias("length"), (-F.col("similarity")).alias("lack"), first
    )
    overlap_window = (
        Window.partitionBy(ROW_KEY_COLUMN)
        .orderBy("paragraph")
        .rangeBetween(-max_run_length, max_run_length)
    )
    confirmed_runs = F.collect_list(
        F.when(
            confirmed, F.struct(first, last, "family", ranking_key.alias("looseness"))
        )
    )
    overlapping = F.filter(
        "others", lambda other: (other["paragraph"] <= last) & (other["last"] >= first)
    )
    has_better_match = F.exists(
        overlapping,
        lambda run: (run["family"] == F.col("family"))
        & (run["looseness"] < ranking_key),
    )
    candidates = matches.filter(confirmed | (first == last)).withColumn(
        "others", confirmed_runs.over(overlap_window)
    )
    best_matches = candidates.filter((first == last) | ~has_better_match).withColumn(
        "others", confirmed_runs.over(overlap_window)
    )
    return best_matches.filter(confirmed | (F.size(overlapping) == 0)).drop("others")


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(_WORD), 0)


def _ngram_set(text_col: str) -> Column:
    """Return the distinct unigrams and bigrams of a text column, excluding those made up only of stop words."""
    words = _words(text_col)
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )
    grams = F.array_distinct(F.concat(words, F.array_compact(bigrams)))
    return F.filter(
        grams,
        lambda gram: F.exists(F.split(gram, " "), lambda w: ~w.isin(FUNCTION_WORDS)),
    ).alias("grams")


def _softmax_probability(logits: Column, class_index: Column) -> Column:
    """Return the softmax probability of the class at the 1-based ``class_index``."""
    return 1 / F.aggregate(
        logits,
        F.lit(0.0),
        lambda acc, logit: acc + F.exp(logit - F.element_at(logits, class_index)),
    )


def _fit_calibration(predictions: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and ``unknown`` logit offset that minimise log loss on held-out examples."""
    grid = predictions.select("label", vector_to_array("rawPrediction").alias("raw"))
    grid = grid.withColumn("temperature", F.explode(F.lit(list(_TEMPERATURES))))
    grid = grid.withColumn("offset", F.explode(F.lit(list(_UNKNOWN_OFFSETS))))
    offset = F.col("offset")
    temperature = F.col("temperature")
    logits = F.transform(
        "raw",
        lambda logit, index: (logit + F.when(index == 0, offset).otherwise(0))
        / temperature,
    )
    loss = -F.log(
        _softmax_probability(F.col("logits"), (F.col("label") + 1).cast("int"))
    )
    losses = (
        grid.withColumn("logits", logits)
        .groupBy("temperature", "offset")
        .agg(F.avg(loss).alias("loss"))
    )
    best = losses.orderBy(F.round("loss", 9), "temperature", "offset").first()
    return (best.temperature, best.offset) if best else (1.0, 0.0)


def _feature_table(spark: SparkSession, model: LicenceModel) -> DataFrame:
    """Build a lookup table of each known ``gram``, its ``weights`` and the indices of ``templates`` containing it."""
    templates_by_gram: dict[str, list[int]] = {gram: [] for gram in model.weights}
    for index, (_, grams) in enumerate(model.templates):
        for gram in grams:
            templates_by_gram.setdefault(gram, []).append(index)
    zero_weights = [0.0] * len(model.classes)
    rows = [
        (
            gram,
            [
                round(weight * _WEIGHT_UNITS)
                for weight in model.weights.get(gram, zero_weights)
            ],
            template_indices,
        )
        for gram, template_indices in templates_by_gram.items()
    ]
    return _literal_table(
        spark, rows, gram="string", weights="array<long>", templates="array<int>"
    )


def _literal_table(
    spark: SparkSession, rows: Sequence[tuple], **column_types: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, avoiding deserialisation in Python workers."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    rows_json = json.dumps([dict(zip(column_types, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )
