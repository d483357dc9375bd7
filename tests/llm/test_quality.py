import random
import re

import pytest

from pollferry.llm.quality import (
    drop_low_quality,
    fit_ranker,
    preferences_from_labels,
    score_quality,
)
from pollferry.llm.training import bounded_sample
from tests.llm.corpus import make_documents_df, make_labels_df, generate_text
from tests.support import get_executed_plan, collect_sorted_tuples

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    lambda words: [f"{word}#*#" for word in words],
    lambda words: [word.upper() for word in words],
    lambda words: words[:2] * (len(words) // 2),
]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(4)
    clean_texts = [generate_text(rng, rng.randint(20, 300)) for _ in range(500)]
    return [
        text if n % 5 else " ".join(rng.choice(TEXT_CORRUPTIONS)(text.split()))
        for n, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def ranker(spark, texts):
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)] + [
        (None, 0),
        (1, None),
        (9_999, 1),
        (2, 0),
    ]
    return fit_ranker(
        make_documents_df(spark, enumerate(texts)),
        preferences_from_labels(make_labels_df(spark, labels)),
    )


def test_score_threshold_separates_held_out_documents(spark, texts, ranker):
    scores = dict(
        collect_sorted_tuples(
            score_quality(
                make_documents_df(spark, enumerate(texts)), ranker, None, 0.7
            ),
            "doc_id",
            "score",
        )
    )
    assert [scores[doc_id] >= 0.7 for doc_id in range(300, 500)] == [
        doc_id % 5 > 0 for doc_id in range(300, 500)
    ]


def test_explicit_quantile_sets_fraction_dropped(spark, texts, ranker):
    docs_df = make_documents_df(spark, enumerate(texts))
    assert [
        drop_low_quality(docs_df, ranker, quantile).count() for quantile in (0, 1)
    ] == [500, 0]
    assert drop_low_quality(docs_df, ranker, 0.6).count() == pytest.approx(200, abs=25)


def test_keeps_entire_clean_corpus_and_drops_entire_corrupted_corpus(
    spark, texts, ranker
):
    clean_df = make_documents_df(
        spark, [(n, text) for n, text in enumerate(texts) if n % 5]
    )
    assert drop_low_quality(clean_df, ranker).count() == 400
    assert (
        drop_low_quality(
            make_documents_df(spark, enumerate(texts[::5])), ranker
        ).count()
        == 0
    )


def test_ranker_learns_ordering_from_pairwise_preferences(spark):
    rng = random.Random(6)
    docs_df = make_documents_df(
        spark, [(n, f"{generate_text(rng, 200)} {'#' * 30 * n}") for n in range(30)]
    )
    pairs = [(a, b) for a in range(0, 30, 2) for b in range(a + 2, 30, 2)] + [
        (None, 1),
        (77, 2),
    ]
    ranker = fit_ranker(
        docs_df, spark.createDataFrame(pairs, "winner_id long, loser_id long")
    )
    utilities = dict(
        collect_sorted_tuples(score_quality(docs_df, ranker), "doc_id", "utility")
    )
    assert all(
        utilities[unseen_id] > utilities[unseen_id + 6] for unseen_id in range(1, 24, 2)
    )


def test_handles_null_blank_duplicate_and_long_rows(spark, texts, ranker):
    rows = [
        (1, None),
        (2, " "),
        (3, texts[1]),
        (3, texts[1]),
        (None, texts[2]),
        (4, "spam " * 300_000),
    ]
    docs_df = make_documents_df(spark, rows)
    scores = collect_sorted_tuples(score_quality(docs_df, ranker), "doc_id", "score")
    assert [(doc_id, round(score)) for doc_id, score in scores] == [
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 0),
        (None, 1),
    ]
    assert scores[0][1] == scores[1][1] == 0
    filtered_df = drop_low_quality(docs_df, ranker)
    assert (filtered_df.columns, collect_sorted_tuples(filtered_df, "doc_id")) == (
        docs_df.columns,
        [(3,), (3,), (None,)],
    )


def test_ranker_without_training_pairs_keeps_all_non_empty_texts(spark):
    docs_df = make_documents_df(spark, [(1, "one"), (2, "###"), (3, "")])
    ranker = fit_ranker(
        docs_df, preferences_from_labels(make_labels_df(spark, [(1, 1)]))
    )
    assert collect_sorted_tuples(drop_low_quality(docs_df, ranker), "doc_id") == [
        (1,),
        (2,),
    ]


def test_training_sample_is_bounded_deterministic_and_distributed(spark):
    df = spark.range(50_000).selectExpr("id", "id < 100 AS rare")
    sample_df = bounded_sample(df, 1_000, "rare")
    assert dict(sample_df.groupBy("rare").count().collect()) == {
        True: 100,
        False: 1_000,
    }
    assert collect_sorted_tuples(sample_df) == collect_sorted_tuples(
        bounded_sample(df.repartition(3), 1_000, "rare")
    )
    assert not re.search("SinglePartition|TakeOrdered", get_executed_plan(sample_df))
