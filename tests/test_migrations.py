"""End-to-end tests for the four migrations. Respondent data is synthetic."""

import json
import logging
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pollferry.jobs import JOBS
from pollferry.plans.audits.fanout import join_fanout_forecast, lost_response_audit
from pollferry.plans.migrations.feedbacks import migrate_feedbacks, staged_feedback_join
from pollferry.plans.migrations.restart import TARGETS, migrate_all_with_restart
from pollferry.plans.migrations.slicing import extract_consultation_slice
from pollferry.schemas import COLLECTIONS
from pollferry.sources.export import Export
from tests.awkward import HOT_KEY, EdgeCaseExport
from tests.support import (
    analysis,
    answer,
    assert_matches_sql,
    assert_same_rows,
    core,
    list_part_files,
    file_states,
    make_object_id,
    question,
    response,
    collect_dicts,
    collect_sorted_tuples,
    write_parquet_export,
    write_json_export,
    read_output_lines,
)

MIGRATIONS = [f"migrate_{target}" for target in TARGETS]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_parquet_export(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseExport(4).tables()
    )


@pytest.fixture(scope="module")
def awkward_json(tmp_path_factory, awkward) -> str:
    return write_json_export(tmp_path_factory.mktemp("json"), awkward)


@pytest.fixture(scope="module")
def single(tmp_path_factory) -> str:
    """An export that produces exactly one record per migration."""
    return write_parquet_export(
        tmp_path_factory.mktemp("single"),
        cores=[
            core(
                1,
                type="OPC_LAUNCHED",
                owners=["Bo"],
                links=[{"parentId": 9}],
                sets=[{"order": 5, "questions": [1, 2]}],
                questions_metadata={"caseId": "1"},
            )
        ],
        responses=[
            response(
                2,
                answers=[
                    answer(
                        "1",
                        "K-1",
                        nameAttachment="a.pdf",
                        main_sentiment_en={"type": "neutral", "score": 0.5},
                    )
                ],
                name="Ada",
                surname="Ash",
                countries='{"geometry": {"a": 1}, "country": "Aland"}',
            )
        ],
        questions=[question(3, "2", is_open="TRUE", question_text="Why?")],
        statistics=[
            analysis(
                4, "2", main_keywords_en=[{"lemma_count": 3, "lemmatized": "water"}]
            )
        ],
    )


class TestRecordLayouts:
    @staticmethod
    def written(spark, job: str, source: str, output: str) -> list[dict]:
        JOBS[job](spark, source, output)
        return list(map(json.loads, read_output_lines(output)))

    def test_users(self, spark, single, output):
        assert self.written(spark, "migrate_users", single, output) == [
            {
                "userId": "K-1",
                "name": "Ada",
                "country": "Aland",
                "consultationId": "pc_k",
                "feedbackId": make_object_id(2),
            }
        ]

    def test_consultations(self, spark, single, output):
        expected_question = {
            "id": "k_1",
            "text": "Why?",
            "order": "question_number",
            "type": "close",
            "answers": {"text": "K-1"},
        }
        assert self.written(spark, "migrate_consultations", single, output) == [
            {
                "consultationId": "pc_k",
                "alias": "k",
                "type": "OPC_LAUNCHED",
                "kind": "EUSurvey",
                "author": {"name": "Bo"},
                "groups": {"id": 5, "type": "section", "questions": expected_question},
                "audit": {"uploadedBy": "BATCH"},
            }
        ]

    def test_analytics(self, spark, single, output):
        assert self.written(spark, "migrate_analytics", single, output) == [
            {
                "consultationId": "pc_k",
                "questionId": "1",
                "questionType": "closed",
                "alias": "k",
                "displayName": "k",
                "type": "OPC_LAUNCHED",
                "language": "en",
                "kind": "EUSurvey",
                "openQueStats": {
                    "sentiment": {"finalSentiment": "neutral", "sentimentScore": 0.5},
                    "keyPhrase": {"rank": [3], "text": ["water"]},
                    "mainEntities": {},
                },
                "author": {"name": "Bo"},
            }
        ]

    def test_feedbacks(self, spark, single, output):
        migrate_feedbacks(spark, single, output)
        (record,) = collect_dicts(spark.read.parquet(output))
        assert (
            record["linkedQuestionId"],
            record["groupId"],
            record["questionType"],
        ) == (9, 5, "closed")
        assert record["user"] == {
            "id": "K-1",
            "name": "Ada Ash",
            "type": None,
            "companySize": None,
        }
        assert record["attachments"] == {
            "name": "a.pdf",
            "englishText": None,
            "language": None,
            "originalText": "K-1",
            "originalFilePath": "attachments/k/999999/UploadedFiles/no-feedback-id/a.pdf",
            "extractedFilePath": "attachments/k/999999/ExtractedFiles/no-feedback-id/a.pdf",
            "englishTextFilePath": "attachments/k/999999/TranslatedFiles/no-feedback-id/a.pdf",
        }


class TestRules:
    """Each test varies one aspect of a baseline export with one core, one question and one response."""

    CORE = {
        "owners": ["Bo"],
        "links": [],
        "sets": [{"order": 1}],
        "questions_metadata": {"caseId": "3"},
    }

    @pytest.fixture
    def migrate(self, spark, tmp_path):
        def run_migration(
            target: str,
            *columns: str,
            answers=(answer("3"),),
            questions=(question(3, "3"),),
            **overrides,
        ) -> list:
            source = write_parquet_export(
                tmp_path,
                cores=[core(1, **self.CORE | overrides)],
                responses=[response(2, answers=list(answers), name="Ada")],
                questions=list(questions),
                statistics=[analysis(4, "3")],
            )
            inputs = map(Export(spark, source).read, TARGETS[target].reads)
            return collect_sorted_tuples(TARGETS[target].build(*inputs), *columns)

        return run_migration

    @pytest.mark.parametrize(
        ("links", "parents"),
        [
            (None, []),
            ([], [None]),
            ([{"parentId": 1}, {"parentId": 1}, None], [1, 1, None]),
        ],
    )
    def test_empty_links_yield_one_feedback_and_null_links_yield_none(
        self, migrate, links, parents
    ):
        assert migrate("feedbacks", "linkedQuestionId", links=links) == [
            (parent,) for parent in parents
        ]

    @pytest.mark.parametrize(("links", "count"), [([], 0), ([{}, {}, {}], 6)])
    def test_analytics_fan_out_per_link_and_owner(self, migrate, links, count):
        assert (
            len(migrate("analytics", "alias", links=links, owners=["Bo", None]))
            == count
        )

    def test_answer_joins_to_every_question_in_its_consultation(self, migrate):
        questions = [
            question(3, "1", question_text="Why?"),
            question(4, "2", is_open=None),
            question(5, "3", key="K"),
        ]
        actual = migrate(
            "consultations",
            "groups.questions.id",
            "groups.questions.type",
            questions=questions,
        )
        assert actual == [("k_3", "close"), ("k_3", "open")]

    @pytest.mark.parametrize(
        ("sets", "types"),
        [
            ([], []),
            ([{"questions": [1, 2]}], ["section"]),
            ([{"questions": [1]}, None], ["open", "open"]),
        ],
    )
    def test_group_type_is_section_only_for_single_set(self, migrate, sets, types):
        assert migrate("consultations", "groups.type", sets=sets) == [
            (group_type,) for group_type in types
        ]

    def test_case_id_question_is_matched_as_string(self, migrate):
        answers = [answer("3", "K-1"), answer("03", "K-2"), answer("3a", "K-3"), None]
        assert migrate("users", "userId", answers=answers) == [
            ("K-1",),
            (None,),
            (None,),
            (None,),
        ]

    @pytest.mark.parametrize("core_type", [None, "opc_launched", "ROADMAP"])
    def test_kind_defaults_to_brp(self, migrate, core_type):
        assert migrate("feedbacks", "kind", type=core_type) == [("BRP",)]

    def test_null_propagates_to_concatenated_fields_but_not_parent_struct(
        self, migrate
    ):
        assert migrate("feedbacks", "user", "attachments", answers=[None]) == [
            ((None,) * 4, (None,) * 7)
        ]


class TestRunning:
    @pytest.mark.parametrize("job", MIGRATIONS)
    def test_migrates_json_input_to_single_file(
        self, spark, awkward, awkward_json, output, job
    ):
        assert_matches_sql(
            JOBS[job](spark, awkward_json, output, files=1), job, awkward
        )
        assert len(list_part_files(output)) == 1

    @pytest.mark.parametrize(
        "job", ["migrate_feedbacks", "migrate_users", "migrate_analytics"]
    )
    def test_existing_output_is_not_overwritten(
        self, spark, single, awkward, output, job
    ):
        JOBS[job](spark, single, output)
        before = file_states(output)
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            JOBS[job](spark, awkward, output)
        assert file_states(output) == before

    def test_consultations_overwrite_existing_output(
        self, spark, single, awkward, output
    ):
        JOBS["migrate_consultations"](spark, awkward, output)
        JOBS["migrate_consultations"](spark, single, output)
        assert len(read_output_lines(output)) == 1

    def test_counts_and_schemas_are_logged(self, spark, single, caplog):
        with caplog.at_level(logging.INFO, "pollferry"):
            users = JOBS["migrate_users"](spark, single)
            consultations = JOBS["migrate_consultations"](spark, single)
        assert "cores rows: 1" in caplog.text
        assert users.schema.json() in caplog.text
        assert all(
            f"|-- {name}:" in caplog.text
            for name in users.columns + consultations.columns
        )


class TestStages:
    STAGES = ("1_link_groups", "2_with_responses", "3_with_questions")

    @pytest.mark.parametrize("finished", range(4))
    def test_restart_reuses_completed_stages_and_recomputes_the_rest(
        self, spark, awkward, output, finished
    ):
        staged_feedback_join(spark, awkward, output)
        stage_dirs = [Path(output, stage) for stage in self.STAGES]
        for stage_dir in stage_dirs[finished : finished + 1]:
            (stage_dir / "_SUCCESS").unlink()
            (stage_dir / "part-stray.json").write_text('{"joinId": "Memo"}\n')
        before = list(map(file_states, stage_dirs))

        assert_matches_sql(
            staged_feedback_join(spark, awkward, output),
            "staged_feedback_join",
            awkward,
        )
        unchanged = [
            file_states(stage_dir) == state
            for stage_dir, state in zip(stage_dirs, before)
        ]
        assert unchanged == [index < finished for index in range(3)]

    def test_migration_resumes_from_persisted_stages_without_source_data(
        self, spark, awkward, tmp_path, output
    ):
        staging_dir = str(tmp_path / "stages")
        source = tmp_path / "source"
        source.symlink_to(awkward)
        staged_feedback_join(spark, str(source), staging_dir)
        source.unlink()
        source.symlink_to(write_parquet_export(tmp_path))
        assert_matches_sql(
            migrate_feedbacks(spark, str(source), output, stages=staging_dir),
            "migrate_feedbacks",
            awkward,
        )

    def test_no_stage_is_written_if_output_exists(
        self, spark, single, tmp_path, output
    ):
        Path(output).mkdir()
        with pytest.raises(FileExistsError):
            migrate_feedbacks(spark, single, output, stages=str(tmp_path / "stages"))
        assert not (tmp_path / "stages").exists()


@pytest.mark.parametrize(
    "job", [staged_feedback_join, partial(migrate_all_with_restart, targets=["users"])]
)
def test_restart_rejects_different_source(spark, single, awkward, output, job):
    job(spark, single, output)
    before = file_states(output)
    with pytest.raises(ValueError, match="cannot be resumed"):
        job(spark, awkward, output)
    assert file_states(output) == before


class TestAllTargets:
    def test_restart_skips_completed_targets_and_rewrites_partial_output(
        self, spark, awkward, awkward_json, output
    ):
        first_run = migrate_all_with_restart(
            spark, awkward_json, output, targets=["users"]
        )
        assert set(collect_sorted_tuples(first_run, "target")) == {("users",)}
        Path(output, "analytics").mkdir()
        Path(output, "analytics", "part-stray.json").write_text(
            '{"consultationId": "pc_1"}\n'
        )
        users_before = file_states(Path(output, "users"))

        assert_matches_sql(
            migrate_all_with_restart(spark, awkward_json, output),
            "migrate_all_with_restart",
            awkward,
        )
        assert file_states(Path(output, "users")) == users_before
        formats = {
            target: {path.suffix for path in list_part_files(Path(output, target))}
            for target in TARGETS
        }
        assert formats == dict.fromkeys(TARGETS, {".json"}) | {
            "feedbacks": {".parquet"}
        }

    @pytest.mark.parametrize("targets", [[], ["users", "maps"]])
    def test_invalid_targets_are_rejected_before_writing(
        self, spark, single, output, targets
    ):
        with pytest.raises(ValueError, match="targets"):
            migrate_all_with_restart(spark, single, output, targets)
        assert not Path(output).exists()

    @pytest.mark.parametrize("target", TARGETS)
    def test_audits_predict_row_counts_and_dropped_responses(
        self, spark, awkward, target
    ):
        export = Export(spark, awkward)
        build = TARGETS[target].build
        cores, responses, *other_inputs = map(export.read, TARGETS[target].reads)
        forecast = (
            join_fanout_forecast(spark, awkward)
            .agg(F.sum(f"{target}_records"))
            .first()[0]
        )
        assert build(cores, responses, *other_inputs).count() == forecast

        audit_df = lost_response_audit(spark, awkward).filter(F.col("target") == target)
        dropped = responses.join(
            audit_df.select(F.col("feedback_id").alias("_id")), "_id"
        )
        assert not dropped.isEmpty()
        assert build(cores, dropped, *other_inputs).isEmpty()


class TestSlice:
    def test_preserves_full_documents_and_is_idempotent(self, spark, awkward, tmp_path):
        first_slice = str(tmp_path / "once")
        second_slice = str(tmp_path / "twice")
        manifest = extract_consultation_slice(spark, awkward, first_slice, "Memo")
        assert collect_sorted_tuples(
            extract_consultation_slice(spark, first_slice, second_slice)
        ) == collect_sorted_tuples(manifest)
        for collection in COLLECTIONS:
            expected = (
                Export(spark, awkward)
                .read(collection)
                .filter(F.col(collection.key) == "Memo")
            )
            assert_same_rows(
                collect_dicts(Export(spark, second_slice).read(collection)),
                collect_dicts(expected),
            )

    def test_preserves_fields_not_in_schema(self, spark, single, tmp_path, output):
        source = write_json_export(tmp_path, single)
        line = '{"_id": {"$oid": "a"}, "displayName": "k", "notes": [1, null]}'
        Path(source, "cores.json").write_text(f'{line}\n{{"displayName": "K"}}\n')
        extract_consultation_slice(spark, source, output)
        assert read_output_lines(Path(output, "cores")) == [line]

    def test_is_valid_input_for_all_migrations(self, spark, awkward, output):
        extract_consultation_slice(spark, awkward, output)
        rows_written = dict(
            migrate_all_with_restart(spark, output)
            .groupBy("target")
            .sum("rows_written")
            .collect()
        )
        forecast = (
            join_fanout_forecast(spark, awkward)
            .filter(F.col("consultation_key") == HOT_KEY)
            .first()
        )
        assert rows_written == {
            target: count
            for target in TARGETS
            if (count := forecast[f"{target}_records"])
        }

    def test_writes_nothing_if_any_output_directory_exists(self, spark, single, output):
        Path(output, "question_total_answers").mkdir(parents=True)
        with pytest.raises(FileExistsError):
            extract_consultation_slice(spark, single, output)
        assert [path.name for path in Path(output).rglob("*")] == [
            "question_total_answers"
        ]
