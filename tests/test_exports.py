"""Tests for raw export ingestion and JSON output. Malformed input lines are intentional."""

import inspect
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from pollferry.jobs import JOBS
from pollferry.plans.exports.discovery import infer_export_schema
from pollferry.plans.exports.loading import load_export_cores, load_export_responses
from pollferry.plans.exports.quarantine import quarantine_export_lines
from pollferry.plans.exports.repair import repair_export
from pollferry.plans.exports.storing import response_json_round_trip, write_answer_table
from pollferry.plans.migrations.users import migrate_users_from_export
from pollferry.schemas import COLLECTIONS
from pollferry.sources.export import Export
from tests.awkward import EdgeCaseExport
from tests.support import (
    MARCH_2019_EPOCH_SECONDS,
    answer,
    as_json,
    assert_matches_sql,
    core,
    list_part_files,
    file_states,
    make_export_lines,
    make_object_id,
    response,
    collect_dicts,
    collect_sorted_tuples,
    write_parquet_export,
    write_json_export,
    read_output_lines,
)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_parquet_export(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseExport(5).tables()
    )


class TestLoading:
    def test_type_mismatch_does_not_affect_other_values(self, spark, tmp_path):
        document = {
            "totalFeedbacks": "7",
            "sets": [
                {"order": 1.0, "questions": [1, "2", None, 2**63, 3.0, [4], 5]},
                None,
                {},
            ],
            "links": [],
            "questions_metadata": {"caseId": 1},
            "NAME": "ignored",
            "units": False,
        }
        source = write_parquet_export(
            tmp_path, lines=make_export_lines("cores", [json.dumps(document)])
        )
        (row,) = collect_dicts(load_export_cores(spark, source))
        assert {name: value for name, value in row.items() if value is not None} == {
            "line_id": 1,
            "sets": [
                {"order": None, "questions": [1, *[None] * 5, 5]},
                None,
                {"order": None, "questions": None},
            ],
            "links": [],
            "questions_metadata": {"caseId": "1"},
            "units": "false",
        }

    def test_preserves_numeric_literals_and_nulls_only_invalid_elements(
        self, spark, tmp_path
    ):
        line = (
            '{"name": 1.10, "owners": [1e3, "a, 2.50", null, 3, 4.0, -0], "totalFeedbacks": -0,'
            ' "links": [{"parentId": 1}, "", 7, [], {"childId": 2}], "sets": [true, {"questions": [1.5, 2]}]}'
        )
        loaded_df = load_export_cores(
            spark,
            write_parquet_export(tmp_path, lines=make_export_lines("cores", [line])),
        )
        owners = ["1e3", "a, 2.50", None, "3", "4.0", "-0"]
        links = [(1, None), None, None, None, (None, 2)]
        expected = ("1.10", owners, 0, links, [None, (None, [None, 2])])
        assert collect_sorted_tuples(
            loaded_df, "name", "owners", "totalFeedbacks", "links", "sets"
        ) == [expected]

    def test_both_user_migrations_parse_json_consistently(self, spark, tmp_path):
        answers = '[{"question_number": 1.10, "answer_text": "u"}, ""]'
        valid_line = (
            f'{{"public_consultation_id": "k", "questions_answers_list": {answers}}}'
        )
        lines = [
            valid_line,
            f"[{valid_line}]",
            f"{valid_line} junk",
            valid_line + valid_line,
            valid_line[:-1],
        ]
        (tmp_path / "user_total_answers.json").write_text("\n".join(lines))
        (tmp_path / "cores.json").write_text(
            as_json(core(1, questions_metadata={"caseId": "1.10"}))
        )
        for job in ("migrate_users", "migrate_users_from_export"):
            assert collect_sorted_tuples(JOBS[job](spark, str(tmp_path)), "userId") == [
                ("u",),
                (None,),
            ]

    def test_non_numeric_scores_load_as_null(self, spark, tmp_path):
        scores = (1, -0.5, "0.5", "NaN", [1], True)
        answers = [
            {"main_sentiment_en": {"score": score, "type": "kept"}} for score in scores
        ]
        lines = make_export_lines(
            "user_total_answers", [json.dumps({"questions_answers_list": answers})]
        )
        loaded_df = load_export_responses(
            spark, write_parquet_export(tmp_path, lines=lines)
        )
        (sentiments,) = loaded_df.select(
            "questions_answers_list.main_sentiment_en"
        ).first()
        assert sentiments == [
            ("kept", score) for score in (1.0, -0.5, None, None, None, None)
        ]

    def test_every_line_is_loaded_or_quarantined(self, spark, tmp_path, output):
        lines = make_export_lines(
            "cores", ["{}", "", '{"name":', "[{}]", "{} {}", ' {"a":1,"a":2} ']
        )
        loaded_df = load_export_cores(
            spark,
            write_parquet_export(
                tmp_path, lines=lines + make_export_lines("other", ["x"], 9)
            ),
            output,
        )
        assert collect_sorted_tuples(loaded_df, "line_id") == [(1,), (6,)]
        assert collect_sorted_tuples(
            spark.read.parquet(f"{output}/unreadable"), "line_id"
        ) == [(2,), (3,), (4,), (5,)]

    def test_migrates_users_from_json_with_malformed_lines(
        self, spark, awkward, tmp_path, output
    ):
        source = write_json_export(tmp_path, awkward)
        for path in Path(source).iterdir():
            first_line = path.read_text().splitlines()[0]
            path.write_text(
                f"log noise\n[{first_line}]\n{first_line[:-1]}\n\n{path.read_text()}"
            )
        assert_matches_sql(
            migrate_users_from_export(spark, source, output), "migrate_users", awkward
        )


class TestQuarantine:
    def test_assigns_first_matching_rejection_reason(self, spark, tmp_path, output):
        valid_line = as_json(core(1))
        cases = [
            (" \t", "blank"),
            (valid_line[:-1], "malformed"),
            (valid_line + valid_line, "malformed"),
            ("null", "not_object"),
            (
                '{"_id": {"$oid": 123456789012345678901234}, "displayName": "k"}',
                "no_id",
            ),
            (as_json({**core(1), "_id": make_object_id(1) + "\n"}), "no_id"),
            (as_json(core(1, key=None, public_consultation_id="k")), "no_key"),
            (valid_line, None),
            (as_json(core(1, key="edited")), "repeat"),
        ]
        response_with_same_id = as_json(response(1))
        lines = make_export_lines("cores", [text for text, _ in cases])
        lines += make_export_lines("user_total_answers", [response_with_same_id], 99)
        rejected_df = quarantine_export_lines(
            spark, write_parquet_export(tmp_path, lines=lines), output
        )

        assert dict(collect_sorted_tuples(rejected_df, "line_text", "reason")) == {
            text: reason for text, reason in cases if reason
        }
        assert read_output_lines(f"{output}/accepted") == [
            valid_line,
            response_with_same_id,
        ]
        assert collect_sorted_tuples(
            Export(spark, f"{output}/accepted").cores, "_id", "displayName"
        ) == [(make_object_id(1), "k")]

    def test_rerun_overwrites_both_outputs(
        self, spark, configure, awkward, tmp_path, output
    ):
        configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
        rejected_df = quarantine_export_lines(spark, awkward, output)
        assert (
            rejected_df.count() + len(read_output_lines(f"{output}/accepted"))
            == Export(spark, awkward).lines().count()
        )

        rejected_df = quarantine_export_lines(
            spark,
            write_parquet_export(tmp_path, lines=make_export_lines("cores", ["x"])),
            output,
        )
        assert collect_sorted_tuples(rejected_df, "reason") == [("malformed",)]
        assert read_output_lines(f"{output}/accepted") == []

    def test_rejects_duplicate_and_missing_key_documents_in_json_files(
        self, spark, awkward, tmp_path, output
    ):
        quarantine_export_lines(spark, write_json_export(tmp_path, awkward), output)
        expected_df = (
            Export(spark, awkward)
            .responses.dropna(subset="public_consultation_id")
            .distinct()
        )
        assert collect_sorted_tuples(
            Export(spark, f"{output}/accepted").responses
        ) == collect_sorted_tuples(expected_df)


class TestRepair:
    def test_migration_joins_on_repaired_keys_without_duplicates(
        self, spark, tmp_path, output
    ):
        cores = [
            core(1, "Memo", name="old"),
            core(2, "Memo", name="new"),
            core(3, "Note"),
            core(4, "NOTE"),
        ]
        responses = [
            response(serial, key, [answer("1")])
            for serial, key in enumerate(["Memo", " memo", "note"])
        ]
        report_df = repair_export(
            spark,
            write_parquet_export(tmp_path, cores=cores, responses=responses * 2),
            output,
        )
        assert collect_sorted_tuples(
            report_df.dropna(), "document_id", "original_key"
        ) == [(make_object_id(1), " memo")]
        migrated_rows = collect_sorted_tuples(
            JOBS["migrate_users"](spark, output), "feedbackId", "consultationId"
        )
        assert migrated_rows == [(make_object_id(0), "new"), (make_object_id(1), "new")]

    def test_resolves_fixable_audit_findings_and_is_idempotent(
        self, spark, awkward, output
    ):
        report_df = repair_export(spark, awkward, output)
        assert JOBS["repeated_natural_keys"](spark, output).isEmpty()
        assert (
            JOBS["orphan_references"](spark, output)
            .dropna(subset="suggested_key")
            .isEmpty()
        )
        rerun_df = repair_export(spark, output)
        assert collect_sorted_tuples(
            rerun_df.drop("original_key")
        ) == collect_sorted_tuples(report_df.drop("original_key"))
        assert rerun_df.dropna(subset="original_key").isEmpty()

    def test_preserves_non_key_columns(self, spark, awkward, output):
        repair_export(spark, awkward, output)
        for collection in COLLECTIONS:
            repaired_df, original_df = (
                Export(spark, root).read(collection).drop(collection.key)
                for root in (output, awkward)
            )
            assert repaired_df.exceptAll(original_df).isEmpty()


def test_schema_inference_handles_nested_fields_and_numeric_literal_types(
    spark, tmp_path
):
    nested_json = '{"d":' * 60 + "true" + "}" * 60
    texts = [
        '{"a": [1, 1.0, 1e2, -0, null], "b": "{\\"c\\": 1}"}',
        '{"a": [7], "b": null, "\\ud83d": {}}',
        nested_json,
        "[1]",
    ]
    schema_df = infer_export_schema(
        spark, write_parquet_export(tmp_path, lines=make_export_lines("cores", texts))
    )
    assert {row[1:] for row in collect_sorted_tuples(schema_df)} == {
        ("a", "array", 2, 2, False),
        ("a[]", "integer", 3, 2, True),
        ("a[]", "double", 2, 1, True),
        ("a[]", "null", 1, 1, True),
        ("b", "string", 1, 1, False),
        ("b", "null", 1, 1, False),
        ("?", "object", 1, 1, False),
        (".".join("d" * 60), "boolean", 1, 1, False),
        *[(".".join("d" * depth), "object", 1, 1, False) for depth in range(1, 60)],
    }


@pytest.mark.parametrize("depth", [1_100, 12_000])
def test_schema_inference_has_no_depth_limit(spark, tmp_path, depth):
    nested_json = (
        '{"s": "]\\"[", "d":'
        + "[" * depth
        + '1, {"e": [], "f": 2.0}'
        + "]" * depth
        + "}"
    )
    source = write_parquet_export(
        tmp_path,
        lines=make_export_lines(
            "cores",
            [
                nested_json,
                nested_json[:-1],
                nested_json + "]",
                nested_json.replace("1,", "1"),
            ],
        ),
    )
    type_counts_df = (
        infer_export_schema(spark, source).groupBy("json_type").sum("value_count")
    )
    assert dict(type_counts_df.collect()) == {
        "string": 1,
        "array": depth + 1,
        "integer": 1,
        "object": 1,
        "double": 1,
    }


class TestStoring:
    def test_json_round_trip_is_lossless_across_write_options(
        self, spark, awkward, output
    ):
        for num_files, keep_nulls in ((3, True), (1, False)):
            round_trip_df = response_json_round_trip(
                spark, awkward, output, num_files, keep_nulls
            )
            assert_matches_sql(round_trip_df, "response_json_round_trip", awkward)
            documents = list(map(json.loads, read_output_lines(output)))
            assert len(list_part_files(output)) == num_files
            assert all(set(document["_id"]) == {"$oid"} for document in documents)
            assert (
                any(None in document.values() for document in documents) == keep_nulls
            )

    def test_answer_table_is_partitioned_by_month_and_overwritten(
        self, spark, awkward, tmp_path, output
    ):
        write_answer_table(spark, awkward, output)
        february_response = response(
            1, answers=[None, answer("1")], second=MARCH_2019_EPOCH_SECONDS - 1
        )
        responses = [february_response, response(2, answers=[answer("1")])]
        answers_df = write_answer_table(
            spark, write_parquet_export(tmp_path, responses=responses), output
        )
        assert collect_sorted_tuples(answers_df, "submitted_month", "answer_pos") == [
            ("2019-02", 2),
            ("2019-03", 1),
        ]
        partition_dirs = [path.parent.name for path in list_part_files(output)]
        assert partition_dirs == ["submitted_month=2019-02", "submitted_month=2019-03"]

    @pytest.mark.parametrize(
        "job",
        [
            "keyed_consultations",
            "keyed_feedbacks",
            "consultation_documents",
            "feedback_documents",
            "user_documents",
            "question_analytics_documents",
        ],
    )
    def test_document_jobs_overwrite_existing_output(self, spark, awkward, output, job):
        stale_file = Path(output, "part-stale.json")
        stale_file.parent.mkdir()
        stale_file.write_text("{}\n")
        assert not JOBS[job](spark, awkward, output).isEmpty()
        assert not stale_file.exists()
        assert {path.suffix for path in list_part_files(output)} == {
            ".parquet" if job == "keyed_feedbacks" else ".json"
        }

    @pytest.mark.parametrize(
        "job",
        [
            name
            for name in JOBS
            if "replace" in inspect.signature(JOBS[name]).parameters
        ],
    )
    def test_jobs_with_replace_option_overwrite_only_when_enabled(
        self, spark, awkward, output, job
    ):
        row_count = JOBS[job](spark, awkward, output).count()
        stale_file = list_part_files(output)[-1].with_name("part-stale.json")
        stale_file.write_text("{}\n")
        files_before = file_states(output)
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            JOBS[job](spark, awkward, output)
        assert file_states(output) == files_before

        assert JOBS[job](spark, awkward, output, replace=True).count() == row_count > 0
        assert not stale_file.exists()
        writes_parquet = job.startswith(("load_", "repair_"))
        assert {path.suffix for path in list_part_files(output)} == {
            ".parquet" if writes_parquet else ".json"
        }
