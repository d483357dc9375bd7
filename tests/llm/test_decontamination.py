import random
from itertools import product

from pollferry.llm.decontamination import LeakSearch
from pollferry.llm.edit_distance import substring_edit_distance
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples

BENCHMARK_ITEM = "Which river runs through the old town of Vexminster, and where does it reach the sea?"


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def test_detects_edited_items_at_target_recall_without_false_positives(spark):
    rng = random.Random(8)
    search = LeakSearch(edit_rate=0.05, recall=0.95, block_chars=1_200)
    items = [
        generate_text(rng, num_words) for num_words in (8, 12, 16, 22, 30, 40, 55, 70)
    ]
    cases = product((0, 0, 0, 3) * 12, items)
    edited_items = [
        apply_random_edits(rng, item, search.allowed_edits(len(item)) + extra_edits)
        for extra_edits, item in cases
    ]
    texts = [
        " ".join(
            f"{generate_text(rng, rng.randrange(20))} {leak} {generate_text(rng, 9)}".split()
        )
        for leak in edited_items
    ]
    distances = [
        (doc_id, item_id, substring_edit_distance(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = {
        (doc_id, item_id, edits)
        for doc_id, item_id, edits in distances
        if edits <= search.allowed_edits(len(items[item_id]))
    }
    leaks_df = search.leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
    )
    actual = set(collect_sorted_tuples(leaks_df, "row.doc_id", "item_id", "edits"))
    assert actual <= expected
    assert len(texts) > len(expected) >= 288
    assert len(actual) >= 0.93 * len(expected)


def test_detects_exact_match_at_every_offset(spark):
    rows = [(offset, "x" * offset + BENCHMARK_ITEM) for offset in range(100)]
    report_df = LeakSearch().report(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(7, BENCHMARK_ITEM)])
    )
    assert (
        collect_sorted_tuples(report_df, "contaminated", "item_ids", "fewest_edits")
        == [(True, [7], 0)] * 100
    )


def test_detects_short_item_with_one_word_replaced(spark):
    replacements = [
        ("Which", "Name a"),
        ("river", "canal"),
        ("through", "past"),
        ("where", "at last"),
        ("reach", "join"),
    ]
    texts = [
        f"{'x' * offset} {BENCHMARK_ITEM.replace(*replacement)} {'x' * 40}"
        for replacement in replacements
        for offset in range(40)
    ]
    report_df = LeakSearch().report(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(7, BENCHMARK_ITEM)]),
    )
    assert report_df.filter("contaminated").count() >= 0.95 * len(texts)


def test_partial_match_requires_minimum_length_at_every_offset(spark):
    rng, rows, expected = random.Random(4), [], []
    items = [
        "".join(rng.choices("abcdefghijklmnop", k=length))
        for length in (80, 200, 2_000)
    ]
    for (item_id, min_length), offset, missing_chars in product(
        enumerate((60, 150, 160)), range(80), (0, 1)
    ):
        start = rng.randint(0, len(items[item_id]) - min_length)
        expected.append((len(rows), [] if missing_chars else [item_id]))
        rows.append(
            (
                len(rows),
                "x" * offset
                + items[item_id][start : start + min_length - missing_chars],
            )
        )
    report_df = LeakSearch().report(
        make_documents_df(spark, rows), make_benchmark_df(spark, enumerate(items))
    )
    assert collect_sorted_tuples(report_df, "doc_id", "item_ids") == sort_rows(expected)


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    null_id_item = generate_text(rng, 20)
    long_item = generate_text(rng, 3_000)
    too_short_items = [(3, None), (4, ""), (5, "ba")]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (2, BENCHMARK_ITEM),
            *too_short_items,
            (None, null_id_item),
            (6, long_item),
        ],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEM.upper().replace(" ", " \n")),
        (3, BENCHMARK_ITEM.upper().replace(" ", " \n")),
        (3, "ba"),
        (4, f"{generate_text(rng, 100_000)} {BENCHMARK_ITEM.replace('river', 'rivr')}"),
        (5, BENCHMARK_ITEM[:45]),
        (6, BENCHMARK_ITEM[45:]),
        (7, f"ke {long_item}"),
        (None, null_id_item),
    ]
    documents_df = make_documents_df(spark, rows)
    clean_rows = [(doc_id, False, [], None) for doc_id in (1, 2, 3, 5, 6)]
    contaminated_rows = [
        (3, True, [1, 2], 0),
        (3, True, [1, 2], 0),
        (4, True, [1, 2], 1),
        (7, True, [6], 0),
        (None, True, [], 0),
    ]
    assert collect_sorted_tuples(
        LeakSearch().report(documents_df, benchmark_df)
    ) == sort_rows(clean_rows + contaminated_rows)
    clean_df = LeakSearch().drop_contaminated(documents_df, benchmark_df)
    assert (clean_df.columns, collect_sorted_tuples(clean_df, "doc_id")) == (
        documents_df.columns,
        [(1,), (2,), (3,), (5,), (6,)],
    )


def test_empty_benchmark_reports_no_contamination(spark):
    assert collect_sorted_tuples(
        LeakSearch().report(
            make_documents_df(spark, [(1, BENCHMARK_ITEM)]),
            make_benchmark_df(spark, []),
        )
    ) == [(1, False, [], None)]
