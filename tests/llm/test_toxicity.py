"""The insults in these tests, whether obfuscated or invented, are synthetic test data."""

import math
import random

import pytest

from pollferry.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.corpus import make_documents_df, make_labels_df, generate_text
from tests.support import collect_sorted_tuples

LEXICON = Lexicon(
    {"idiot*": 5.0, "scum": 3.0, "loser": 2.0, "shut up": 1.0},
    ["pond scum", "idiot proof"],
    -4.0,
)


def test_matches_obfuscated_terms_but_not_substrings_or_exceptions(spark):
    expected = {
        "you 1d10t": 1,
        "IDIOTS!!": 1,
        "ѕсum and $cum and s\u200bcum": 3,
        "a 1oser, a l0ser": 2,
        "Shut\n up.": 1,
        "come closer, scummy": 0,
        "pond scum is idiot-proof": 0,
        "pond scum scum": 1,
        "shut": 0,
        "up pond": 0,
        "scum": 1,
    }
    match_counts = dict(
        collect_sorted_tuples(
            score_toxicity(make_documents_df(spark, enumerate(expected)), LEXICON),
            "doc_id",
            "n_matches",
        )
    )
    assert {
        text: match_counts[doc_id] for doc_id, text in enumerate(expected)
    } == expected


def test_scores_edge_case_rows_by_weight_per_hundred_words(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "scum loser"),
        (3, "scum loser"),
        (4, "fine " * 99_949 + "idiot"),
        (None, "scum"),
    ]
    actual = collect_sorted_tuples(
        score_toxicity(make_documents_df(spark, rows), LEXICON),
        "doc_id",
        "n_words",
        "score",
    )
    assert [row[:2] for row in actual] == [
        (1, 0),
        (2, 0),
        (3, 2),
        (3, 2),
        (4, 99_950),
        (None, 1),
    ]
    densities = [0, 0, 500 / 52, 500 / 52, 500 / 100_000, 300 / 51]
    assert [row[2] for row in actual] == pytest.approx(
        [1 / (1 + math.exp(4 - density)) for density in densities]
    )


def test_learns_new_insults_but_not_benign_words_from_duplicated_toxic_text(spark):
    rng = random.Random(5)
    insults = [f"grawk{suffix}" for suffix in ("ish", "ard", "oon", "ette")] + ["dwyx"]

    def make_text(toxic: bool) -> str:
        words = generate_text(rng, rng.randint(20, 200)).split()
        words += rng.choices(insults, k=toxic * (2 + len(words) // 60))
        return " ".join(rng.sample(words, len(words)))

    ground_truth = {doc_id: int(doc_id % 7 == 0) for doc_id in range(700)}
    rows = [(doc_id, make_text(toxic)) for doc_id, toxic in ground_truth.items()]
    rows += [
        (doc_id, f"{rows[0][1]} hedgehog {doc_id}") for doc_id in range(-30, 0)
    ] + [(700, "a hedgehog")]
    labels = [(doc_id, ground_truth.get(doc_id, 1)) for doc_id in range(-30, 500)] + [
        (None, 1),
        (1, None),
        (2, 1),
    ]
    docs_df = make_documents_df(spark, rows)
    scores = dict(
        collect_sorted_tuples(
            score_toxicity(
                docs_df, learn_lexicon(docs_df, make_labels_df(spark, labels))
            ),
            "doc_id",
            "score",
        )
    )
    assert (
        sum(
            (scores[doc_id] >= 0.5) == ground_truth[doc_id]
            for doc_id in range(500, 700)
        )
        >= 198
    )
    assert scores[700] < 0.5


def test_learns_insult_despite_near_duplicates_of_long_toxic_texts(spark):
    rng = random.Random(6)
    long_texts = [
        " ".join("".join(rng.choices("cfghjqwx", k=9)) for _ in range(900))
        for _ in range(2)
    ]
    toxic_texts = [
        f"{long_text} {generate_text(rng, 5)}"
        for long_text, num_copies in zip(long_texts, (60, 45))
        for _ in range(num_copies)
    ]
    toxic_texts += [f"{generate_text(rng, 30)} dwyx dwyx" for _ in range(20)]
    texts = [*toxic_texts, *(generate_text(rng, 30) for _ in range(200))]
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    lexicon = learn_lexicon(make_documents_df(spark, enumerate(texts)), labels_df)
    unseen_df = make_documents_df(
        spark, [(0, generate_text(rng, 30)), (1, f"{generate_text(rng, 30)} dwyx dwyx")]
    )
    assert [
        score >= 0.5
        for _, score in collect_sorted_tuples(
            score_toxicity(unseen_df, lexicon), "doc_id", "score"
        )
    ] == [False, True]


def test_single_class_labels_leave_lexicon_unchanged(spark):
    assert (
        learn_lexicon(
            make_documents_df(spark, [(1, "a"), (2, None)]),
            make_labels_df(spark, [(1, 1), (2, 1)]),
            LEXICON,
        )
        == LEXICON
    )


def test_handles_empty_lexicon_and_empty_texts(spark):
    docs_df = make_documents_df(spark, [(1, ""), (2, None), (3, "words")])
    lexicon = learn_lexicon(
        docs_df, make_labels_df(spark, [(1, 1), (2, 0)]), Lexicon({}, [])
    )
    assert (
        collect_sorted_tuples(score_toxicity(docs_df, lexicon), "n_matches")
        == [(0,)] * 3
    )
