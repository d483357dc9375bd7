"""Tests for the physical plan properties that keep jobs efficient on large exports."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from pollferry import session
from pollferry.jobs import JOBS
from pollferry.operators import joins
from pollferry.operators.sizing import estimate_shuffle_partitions, stored_bytes
from pollferry.plans.documents.feedbacks import nest_feedbacks
from pollferry.plans.migrations.restart import TARGETS
from pollferry.sources.export import Export
from pollferry.sources.storage import get_shared_folder
from tests.support import get_executed_plan


@pytest.fixture
def source(configure, data_dir) -> str:
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )
    return str(data_dir / "sf0.001")


@pytest.fixture
def migration(spark, source):
    return lambda target: TARGETS[target].build(
        *map(Export(spark, source).read, TARGETS[target].reads)
    )


def get_scanned_fields(df: DataFrame) -> set[str]:
    """Return the names of all fields read by the plan's scans, including nested fields."""
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", get_executed_plan(df)))
        )
    )


@pytest.mark.parametrize("target", TARGETS)
@pytest.mark.usefixtures("as_if_large")
def test_large_migration_scans_and_shuffles_each_input_once(migration, target):
    plan = get_executed_plan(migration(target))
    num_inputs = len(TARGETS[target].reads)
    assert (plan.count("FileScan"), len(re.findall(r"\bExchange ", plan))) == (
        num_inputs,
        num_inputs,
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


@pytest.mark.parametrize("target", TARGETS)
@pytest.mark.usefixtures("as_if_large")
def test_answers_are_exploded_after_last_join(migration, target):
    plan = get_executed_plan(migration(target))
    assert plan.index("Generate inline") < plan.index("SortMergeJoin")


@pytest.mark.parametrize("target", TARGETS)
def test_small_lookups_are_broadcast_with_null_key_filter_pushed_down(
    migration, target
):
    plan = get_executed_plan(migration(target))
    assert plan.count("BroadcastHashJoin") == len(TARGETS[target].reads) - 1
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(displayName\)", plan)


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize(
    ("target", "unread"),
    [
        ("users", {"translated_answer", "surname", "title", "sets"}),
        ("consultations", {"translated_answer", "user_info", "links"}),
        (
            "feedbacks",
            {"main_sentiment_en", "email", "question_text", "title", "childId"},
        ),
        (
            "analytics",
            {"answer_text", "translated_answer", "countries", "question_text"},
        ),
    ],
)
def test_migration_prunes_unused_nested_fields(
    request, migration, large, target, unread
):
    if large:
        request.getfixturevalue("as_if_large")
    scanned_fields = get_scanned_fields(migration(target))
    assert "question_number" in scanned_fields
    assert not scanned_fields & unread


@pytest.mark.parametrize(
    "job",
    [
        "approx_distinct_respondents",
        "approx_hot_consultations",
        "collection_counts",
        "country_payload_audit",
        "feedback_total_reconciliation",
        "join_fanout_forecast",
        "lost_response_audit",
        "out_of_period_responses",
        "owner_portfolio",
        "question_set_coverage",
        "response_link_counts",
        "review_sample",
        "sentiment_by_stakeholder",
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_job_prunes_unused_text_fields(spark, source, job):
    scanned_fields = get_scanned_fields(JOBS[job](spark, source))
    assert scanned_fields
    assert not scanned_fields & {"answer_text", "translated_answer", "question_text"}


@pytest.fixture
def hot_key_searches(monkeypatch) -> list[tuple[str, ...]]:
    """Record the join keys of each subsequent hot key detection call."""
    calls, original = [], joins._hot_key_grids
    monkeypatch.setattr(
        joins,
        "_hot_key_grids",
        lambda inputs, on: calls.append(tuple(on)) or original(inputs, on),
    )
    return calls


@pytest.mark.usefixtures("as_if_large")
def test_opinion_groups_detect_skew_once_per_key_set_and_clean_up_temp_tables(
    spark, source, hot_key_searches
):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    before = set(shared_dir.iterdir())
    JOBS["learn_opinion_groups"](spark, source)
    assert len(hot_key_searches) == len(set(hot_key_searches)) == 4
    assert len(set(shared_dir.iterdir()) - before) == 2


@pytest.mark.parametrize(("large", "scans", "searches"), [(False, 1, 0), (True, 2, 1)])
def test_feedback_documents_scan_responses_at_most_twice(
    request, spark, source, large, scans, searches
):
    recorded_searches = request.getfixturevalue("hot_key_searches")
    if large:
        request.getfixturevalue("as_if_large")
    export = Export(spark, source)
    plan = get_executed_plan(
        nest_feedbacks(export.cores, export.responses, export.questions)
    )
    assert (
        len(re.findall(r"FileScan.*user_total_answers", plan)),
        len(recorded_searches),
    ) == (scans, searches)


@pytest.mark.parametrize("chosen", [None, "12"])
def test_fan_out_join_derives_partition_count_from_input_size_unless_configured(
    spark, source, configure, as_if_large, monkeypatch, chosen
):
    export = Export(spark, source)
    join_key = "public_consultation_id"
    responses = export.responses.select(join_key, "_id")
    questions = export.questions.select(join_key, "question_number")
    estimated_partitions = (stored_bytes(responses) + stored_bytes(questions)) // 256
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 256)
    configure({session.SHUFFLE_PARTITIONS: chosen, session.INITIAL_PARTITIONS: None})
    assert estimated_partitions > 200
    assert (
        f", {chosen or estimated_partitions}), REPARTITION_BY_NUM"
        in get_executed_plan(joins.fan_out_join(responses, [questions], [join_key]))
    )


def test_input_of_unknown_size_uses_default_partition_count(spark, configure):
    configure({session.SHUFFLE_PARTITIONS: None, session.INITIAL_PARTITIONS: None})
    assert estimate_shuffle_partitions(spark.createDataFrame([(1,)], "id long")) == 200
