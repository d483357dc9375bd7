import hashlib
import random

import pytest

from pollferry.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from pollferry.llm.rows import keyed_texts, select_rows_by_key
from pollferry.sources.scratch import materialize
from tests.llm.corpus import make_documents_df, sort_rows
from tests.support import get_executed_plan, collect_sorted_tuples

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
LONG_TEXT = "word " * 200_000
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (3, "another text"),
    (None, "twice"),
    (None, "nameless"),
    (None, "nameless"),
    (-(2**63), "lowest"),
    (None, "lowest"),
    (4, f"{LONG_TEXT}a"),
    (5, f"{LONG_TEXT}b"),
]


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"), [("smallest", min, 2), ("largest", max, 3)]
)
@pytest.mark.usefixtures("as_if_large")
def test_multi_round_dedup_matches_group_by_text(spark, keep, choose, fan_in):
    rng, ids_by_text = random.Random(3), {}
    rows = [
        (doc_id, "hot" if rng.random() < 0.33 else str(rng.randrange(900)))
        for doc_id in range(-50, 3000)
    ]
    for doc_id, text in rows:
        ids_by_text.setdefault(text, []).append(doc_id)
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows).repartition(11), keep, fan_in
    )
    assert collect_sorted_tuples(result_df, *COLUMNS, "text_sha256") == sort_rows(
        (
            doc_id,
            choose(group),
            len(group),
            doc_id == choose(group),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in ids_by_text.items()
        for doc_id in group
    )


def test_handles_edge_case_rows(spark):
    assert collect_sorted_tuples(
        find_exact_duplicates(make_documents_df(spark, EDGE_CASE_ROWS), "largest"),
        *COLUMNS,
    ) == sort_rows(
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 3, True),
            (3, 3, 3, True),
            (3, 3, 1, True),
            (None, 3, 3, False),
            (None, None, 2, True),
            (None, None, 2, True),
            (-(2**63), -(2**63), 2, True),
            (None, -(2**63), 2, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ]
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS[i] for i in (0, 2, 4, 6, 8, 10, 11)
    )


@pytest.mark.usefixtures("as_if_large")
def test_select_rows_by_key_shuffles_each_side_once(spark):
    documents_df = make_documents_df(spark, [(1, "a")])
    assert (
        get_executed_plan(
            select_rows_by_key(documents_df, materialize(keyed_texts(documents_df)))
        ).count("Exchange")
        == 2
    )
