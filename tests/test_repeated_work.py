"""Tests that multi-join jobs avoid redundant input scans. All consultations and answers are synthetic."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pollferry.jobs import JOBS
from pollferry.operators import joins
from pollferry.plans.migrations.restart import TARGETS, migrate_all_with_restart
from pollferry.sources.export import Export
from pollferry.streaming import feedbacks
from tests.awkward import EdgeCaseExport
from tests.support import (
    append_parquet_file,
    analysis,
    answer,
    assert_matches_sql,
    core,
    list_part_files,
    question,
    response,
    stages_run,
    write_parquet_export,
)

RESPONSE_ROWS = 1_000


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory) -> str:
    """A skewed export with a hot consultation key, duplicates, nulls and empty arrays. Responses have the most rows."""
    array_fields = {
        "owners": ["Bo"],
        "sets": [{"order": 1, "questions": [1]}],
        "links": [{"parentId": 1}],
    }
    edge_case_answers = [
        answer("1", None),
        None,
        answer(None),
        answer(""),
        answer("1"),
        answer("9"),
    ]
    base_responses = [
        *[response(serial, answers=[answer("1")]) for serial in range(40)],
        *[
            response(serial, key, edge_case_answers)
            for serial, key in enumerate(["k", "", "unknown", None], 40)
        ]
        * 2,
        response(44, answers=[]),
    ]
    return write_parquet_export(
        tmp_path_factory.mktemp("lopsided"),
        cores=[
            core(1, **array_fields),
            core(1, **array_fields),
            core(2, "", name=None, **array_fields),
            core(3, None, **array_fields),
        ],
        responses=[
            *base_responses,
            *[
                response(serial, "quiet")
                for serial in range(len(base_responses), RESPONSE_ROWS)
            ],
        ],
        questions=[
            question(1, "1"),
            question(2, "1", is_open=None),
            question(3, None),
            question(4, "", ""),
        ],
        statistics=[analysis(1, "1"), analysis(2, "1", None)],
    )


def count_response_scans(stages: list) -> int:
    return sum(stage.inputRecords() // RESPONSE_ROWS for stage in stages)


@pytest.fixture
def grids_used(monkeypatch) -> list[joins.SaltGrids]:
    """Record the salt grids used by each subsequent shuffle join."""
    recorded_grids, original = [], joins._tiled
    monkeypatch.setattr(
        joins,
        "_tiled",
        lambda inputs, grids, on: recorded_grids.append(grids)
        or original(inputs, grids, on),
    )
    return recorded_grids


class TestFullMigration:
    @pytest.mark.parametrize(("large", "searches"), [(False, 0), (True, 1)])
    def test_hot_key_detection_runs_at_most_once_for_all_targets(
        self, request, spark, lopsided, large, searches
    ):
        if large:
            request.getfixturevalue("as_if_large")
        with stages_run(spark) as stages:
            counts = JOBS["migrate_all_with_restart"](spark, lopsided)
        assert_matches_sql(counts, "migrate_all_with_restart", lopsided)
        assert count_response_scans(stages) == len(TARGETS) + searches

    @pytest.mark.usefixtures("as_if_large")
    def test_salt_grids_match_standalone_migrations(self, spark, tmp_path, grids_used):
        source = write_parquet_export(tmp_path, **EdgeCaseExport(2).tables())
        for target in TARGETS.values():
            target.build(*map(Export(spark, source).read, target.reads))
        migrate_all_with_restart(spark, source)
        assert all(grids_used)
        assert grids_used[len(TARGETS) :] == grids_used[: len(TARGETS)]

    @pytest.mark.usefixtures("as_if_large")
    def test_completed_target_logs_row_count_and_skips_rescan(
        self, spark, lopsided, output, caplog
    ):
        with caplog.at_level(logging.INFO, "pollferry"):
            migrate_all_with_restart(spark, lopsided, output, ["users"])
        assert "users: finished with 116 records" in caplog.messages
        with stages_run(spark) as stages:
            migrate_all_with_restart(spark, lopsided, output, ["users"])
        assert count_response_scans(stages) == 0


@pytest.mark.usefixtures("as_if_large", "lookups_to_broadcast")
class TestFeedbackStream:
    @pytest.fixture(params=["none", "cores"])
    def lookups_to_broadcast(self, request, monkeypatch) -> None:
        if request.param == "cores":
            for module in (feedbacks, joins):
                monkeypatch.setattr(
                    module,
                    "fits_broadcast",
                    lambda lookup: "questionType" not in lookup.columns,
                )

    def test_batch_is_deduplicated_once_and_preserves_edge_case_answers(
        self, spark, lopsided
    ):
        with stages_run(spark) as stages:
            records = JOBS["stream_feedbacks"](spark, lopsided)
        assert_matches_sql(records, "stream_feedbacks", lopsided)
        assert count_response_scans(stages) == 1
        assert (
            sum(stage.shuffleReadRecords() > RESPONSE_ROWS / 2 for stage in stages) == 1
        )

    def test_batch_uses_one_shuffle_join_and_distributes_hot_question_key(
        self, spark, tmp_path, output
    ):
        responses = [
            response(serial, answers=[answer("1")]) for serial in range(RESPONSE_ROWS)
        ]
        source = write_parquet_export(
            tmp_path, cores=[core(1)], responses=responses, questions=[question(1, "1")]
        )
        with stages_run(spark) as stages:
            JOBS["stream_feedbacks"](spark, source, output)
        assert (
            sum(stage.shuffleWriteRecords() == RESPONSE_ROWS for stage in stages) == 2
        )
        rows_per_file = [
            pq.read_metadata(path).num_rows
            for path in list_part_files(Path(output, "records"))
        ]
        assert sum(rows_per_file) == RESPONSE_ROWS > 3 * max(rows_per_file)

    def test_duplicate_batch_adds_no_rows_and_stream_continues(
        self, spark, tmp_path, output
    ):
        first_batch = [response(1, answers=[answer("1")])]
        source = write_parquet_export(
            tmp_path,
            cores=[core(1), core(2, "m")],
            responses=first_batch,
            questions=[question(1, "1")],
        )
        JOBS["stream_feedbacks"](spark, source, output)
        append_parquet_file(source, "responses", first_batch)
        append_parquet_file(
            source, "responses", [response(2, "m", [answer("1"), answer(None)])]
        )
        records = JOBS["stream_feedbacks"](spark, source, output, files_per_batch=1)
        assert_matches_sql(records, "stream_feedbacks", source)


@pytest.mark.usefixtures("as_if_large")
class TestKeyedConsultations:
    def test_small_questionnaires_skip_hot_key_detection(self, spark, tmp_path):
        questions = [
            question(serial, str(serial % 2), f"k{serial // 2}")
            for serial in range(1_000)
        ]
        cores = [core(serial, f"k{serial}") for serial in range(500)]
        responses = [response(1, "k0", [answer("1")])]
        source = write_parquet_export(
            tmp_path, cores=cores, responses=responses, questions=questions
        )
        with stages_run(spark) as stages:
            records = JOBS["keyed_consultations"](spark, source)
        assert_matches_sql(records, "keyed_consultations", source)
        assert sum(stage.inputRecords() == len(questions) for stage in stages) == 2

    def test_consultation_with_many_questions_is_salted(
        self, spark, tmp_path, grids_used
    ):
        questions = [question(serial, str(serial)) for serial in range(1_000)]
        responses = [response(1, answers=[answer("7")])]
        source = write_parquet_export(
            tmp_path, cores=[core(1)], responses=responses, questions=questions
        )
        assert_matches_sql(
            JOBS["keyed_consultations"](spark, source), "keyed_consultations", source
        )
        [[num_salt_buckets]] = grids_used[0].values()
        assert num_salt_buckets >= joins.TILES_PER_PARTITION

    def test_small_questions_table_is_broadcast_when_cores_table_is_large(
        self, spark, configure, tmp_path, grids_used
    ):
        configure({"spark.sql.autoBroadcastJoinThreshold": "32k"})
        cores = [core(serial, f"k{serial}") for serial in range(10_000)]
        responses = [response(1, "k0", [answer("1")])]
        source = write_parquet_export(
            tmp_path,
            cores=cores,
            responses=responses,
            questions=[question(1, "1", "k0")],
        )
        assert_matches_sql(
            JOBS["keyed_consultations"](spark, source), "keyed_consultations", source
        )
        assert len(grids_used) == 1

    def test_matches_sql_for_edge_case_rows_and_empty_tables(
        self, spark, tmp_path, lopsided
    ):
        for source in (lopsided, write_parquet_export(tmp_path)):
            assert_matches_sql(
                JOBS["keyed_consultations"](spark, source),
                "keyed_consultations",
                source,
            )
