import random
from itertools import combinations

import pytest

from pollferry.llm.jaccard_join import JaccardJoin
from tests.llm.corpus import (
    VOCABULARY,
    find_components,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_join(
    texts: list[str], shingle_size: int, percent: int
) -> list[tuple]:
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        for words in map(str.split, texts)
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    components = find_components(range(len(texts)), edges)
    return sort_rows(
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in range(len(texts))
    )


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate clusters of repeatedly edited texts, sliding-window excerpts and texts with a shared prefix."""
    texts = [generate_text(rng, rng.randint(3, 120)) for _ in range(25)]
    for _ in range(260):
        words = rng.choice(texts[-60:]).split()
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choices(
            VOCABULARY, k=rng.randint(len(words) < 2, 2)
        )
        texts.append(" ".join(words))
    source_words = generate_text(rng, 600).split()
    shared_prefix = generate_text(rng, 60)
    texts += [" ".join(source_words[start : start + 80]) for start in range(0, 500, 5)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 14))}" for _ in range(60)
    ]
    return rng.sample(texts, len(texts))


def test_matches_brute_force(spark):
    texts = generate_near_duplicates(random.Random(1))
    result_df = JaccardJoin().components(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_tuples(result_df, *COLUMNS) == brute_force_jaccard_join(
        texts, 5, 80
    )


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_when_dense_regions_are_tiled(spark):
    texts = generate_near_duplicates(random.Random(2))
    result_df = JaccardJoin(width=3, percent=70, block_load=3_000).components(
        make_documents_df(spark, enumerate(texts))
    )
    assert collect_sorted_tuples(result_df, *COLUMNS) == brute_force_jaccard_join(
        texts, 3, 70
    )


def test_matches_brute_force_when_wide_regions_are_split_recursively(
    spark, monkeypatch
):
    # A vocabulary this small has no rare words, so the initial regions contain dissimilar texts.
    rng = random.Random(3)
    split_calls = []
    original_subregions = JaccardJoin._subregions
    base_word_lists = [
        rng.sample(VOCABULARY[:14], rng.randint(2, 12)) for _ in range(500)
    ]
    texts = [" ".join(words) for base in base_word_lists for words in (base, base[1:])]
    monkeypatch.setattr(
        JaccardJoin,
        "_subregions",
        lambda *args: split_calls.append(1) or original_subregions(*args),
    )
    join = JaccardJoin(width=1, percent=90, pivots=16, block_load=25_000)
    result_df = join.components(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_tuples(result_df, *COLUMNS) == brute_force_jaccard_join(
        texts, 1, 90
    )
    assert len(split_calls) > 1


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = VOCABULARY[:14]
    long_text = generate_text(random.Random(0), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two\nWORDS"),
        (5, "two words "),
        (5, "two words "),
        (None, "two words"),
        (None, "nameless"),
        (6, "É"),
        (7, "é"),
        (8, " ".join(words)),
        (9, " ".join(words[:12])),
        (10, " ".join(words[3:])),
        (11, long_text),
        (12, f"{long_text} end"),
    ]
    actual = collect_sorted_tuples(
        JaccardJoin().components(make_documents_df(spark, rows)), *COLUMNS, "kept"
    )
    num_shingles = brute_force_jaccard_join([long_text], 5, 80)[0][1]
    assert actual == sort_rows(
        [
            (1, 0, 1, 0, True),
            (2, 0, 2, 0, True),
            (3, 0, 3, 0, True),
            (4, 1, 4, 3, True),
            (5, 1, 4, 3, False),
            (5, 1, 4, 3, False),
            (None, 1, 4, 3, False),
            (None, 1, None, 0, True),
            (6, 1, 6, 0, True),
            (7, 1, 7, 0, True),
            (8, 10, 8, 1, True),
            (9, 8, 8, 1, False),
            (10, 7, 10, 0, True),
            (11, num_shingles, 11, 1, True),
            (12, num_shingles + 1, 11, 1, False),
        ]
    )
