import random
import re
from collections import Counter

import pytest

from pollferry.llm.mixing import Curriculum, Schedule
from tests.llm.corpus import make_documents_df
from tests.support import get_executed_plan, collect_dicts, collect_sorted_tuples

FLAT_SCHEDULE = Schedule.cycling([(3, 3), (1, 1), (2, 2)])


def corpus(spark, doc_counts: dict):
    rng = random.Random(1)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_documents_df(
        spark,
        [(n, "w " * rng.randint(1, 19), source) for n, source in enumerate(sources)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_excess_budget_is_redistributed_until_no_source_exceeds_max_epochs(spark):
    weights = {"Z": 3, "a": 1, "b": 2, "￮": 3, "𝄞": 1, None: 2}
    curriculum = Curriculum(FLAT_SCHEDULE, 1.5, 2)
    docs_df = corpus(spark, {"a": 300, "Z": 5, "b": 90, "𝄞": 100, "￮": 150, None: 200})
    plan_df = curriculum.plan(docs_df)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(plan_df)
    )
    plan_rows = collect_dicts(plan_df)
    sizes = Counter()
    taken = Counter()
    for row in plan_rows:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]

    targets = {
        source: 1.5 * sizes.total() * weight / 12 for source, weight in weights.items()
    }
    while excess := sum(
        max(targets[source] - 2 * sizes[source], 0) for source in weights
    ):
        uncapped_weights = Counter(
            {
                source: weights[source]
                for source in weights
                if targets[source] < 2 * sizes[source]
            }
        )
        for source, target in targets.items():
            targets[source] = (
                min(target, 2 * sizes[source])
                + excess * uncapped_weights[source] / uncapped_weights.total()
            )
    assert sum(targets[source] == 2 * sizes[source] for source in weights) >= 3
    assert {row["source"]: row["target"] for row in plan_rows} == pytest.approx(targets)
    assert dict(taken) == pytest.approx(targets, abs=0.5)
    assert all(
        row["taken"] <= 2 * row["size"] and row["source_size"] == sizes[row["source"]]
        for row in plan_rows
    )
    assert collect_dicts(curriculum.plan(docs_df.repartition(5))) == plan_rows


def test_training_order_follows_schedule(spark):
    schedule = Schedule.by_name(
        {"early": (2, 0, 0), "late": (0, 0, 2)}, others=(0, 2, 0)
    )
    ordered_df = Curriculum(schedule, 1, 3).training_order(
        corpus(spark, {"early": 400, "late": 200, "middle": 600})
    )
    samples = ordered_df.select(
        "doc_id", "source", "epoch", "words", "position"
    ).collect()
    total_words = sum(sample.words for sample in samples)
    cumulative_words = 0
    quarters = [Counter() for _ in range(4)]
    for sample in samples:
        assert sample.position == pytest.approx(
            cumulative_words + sample.words / 2, abs=25
        )
        quarters[4 * cumulative_words // total_words][sample.source] += (
            4 * sample.words / total_words
        )
        cumulative_words += sample.words
    assert [quarter["early"] for quarter in quarters] == pytest.approx(
        [0.75, 0.25, 0, 0], abs=0.02
    )
    assert [quarter["middle"] for quarter in quarters] == pytest.approx(
        [0.25, 0.75, 0.75, 0.25], abs=0.02
    )
    epochs = [sample.epoch for sample in samples if sample.source == "late"]
    assert epochs == sorted(epochs) and set(epochs) == {0, 1}


def test_handles_null_blank_duplicate_and_long_rows(spark):
    duplicate_row = (3, "x\xa0y\x0bz", None)
    rows = [
        (1, None, "a"),
        (2, " \n", "a"),
        duplicate_row,
        duplicate_row,
        (None, "w " * 99_996, "b"),
    ]
    curriculum = Curriculum(FLAT_SCHEDULE, 1.5, 2)
    docs_df = make_documents_df(spark, rows)
    assert collect_sorted_tuples(
        curriculum.plan(docs_df), "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        (3, 2, 4, 8, 4),
        (3, 2, 4, 8, 4),
        (None, 99_996, 99_996, 149_992, 149_992),
    ]
    ordered_df = curriculum.training_order(docs_df)
    assert sorted(ordered_df.columns) == sorted(docs_df.columns)
    expected = [
        (3, 0, 2),
        (3, 0, 2),
        (3, 1, 2),
        (3, 1, 2),
        (None, 0, 99_996),
        (None, 1, 49_996),
    ]
    assert collect_sorted_tuples(ordered_df, "doc_id", "epoch", "words") == expected


def test_zero_weight_source_is_not_sampled_even_when_others_are_exhausted(spark):
    curriculum = Curriculum(
        Schedule.by_name({"off": (0, 0)}, others=(1, 1)), volume=5, max_epochs=1.5
    )
    plan_df = curriculum.plan(
        make_documents_df(spark, [(1, "a b", "off"), (2, "a b c d", "on")])
    )
    assert collect_sorted_tuples(plan_df, "doc_id", "taken") == [(1, 0), (2, 6)]


@pytest.mark.parametrize("curves", [[], [(1,)], [(1, 2), (1, 2, 3)], [(1, -1)]])
def test_rejects_malformed_schedule(curves):
    with pytest.raises(ValueError, match="curves"):
        Schedule.cycling(curves)
