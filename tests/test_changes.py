from pathlib import Path

import pytest

from pollferry.plans.changes.cores import upsert_cores_from_export
from pollferry.plans.changes.responses import (
    merge_response_changes,
    refresh_users_after_changes,
)
from tests.awkward import EdgeCaseExport
from tests.support import (
    answer,
    as_json,
    assert_matches_sql,
    make_change_event,
    core,
    file_states,
    make_export_lines,
    make_object_id,
    response,
    collect_sorted_tuples,
    write_parquet_export,
)


class TestCoreUpsert:
    @pytest.fixture
    def source(self, tmp_path) -> str:
        existing = [
            core(1, "kept"),
            core(2, "same", owners=["a", None]),
            core(3, "reordered", owners=["a", "b"], title="t"),
        ]
        incoming = [
            existing[1],
            core(3, "reordered", owners=["b", "a"]),
            core(4, "draft"),
            core(4, "new"),
        ]
        return write_parquet_export(
            tmp_path,
            cores=existing * 2,
            lines=make_export_lines("cores", map(as_json, incoming)),
        )

    def test_reports_outcomes_and_is_idempotent(self, spark, source, output):
        first_run_df = upsert_cores_from_export(spark, source, output)
        assert collect_sorted_tuples(
            first_run_df, "displayName", "outcome", "title"
        ) == [
            ("kept", "kept", None),
            ("new", "inserted", None),
            ("reordered", "updated", None),
            ("same", "unchanged", None),
        ]
        second_run_df = upsert_cores_from_export(spark, source, output)
        assert collect_sorted_tuples(
            second_run_df.drop("outcome")
        ) == collect_sorted_tuples(first_run_df.drop("outcome"))
        assert set(collect_sorted_tuples(second_run_df, "outcome")) == {
            ("kept",),
            ("unchanged",),
        }

    @pytest.mark.parametrize(
        "unfinished", [["00000001-changes"], ["00000001-changes", "00000000-snapshot"]]
    )
    def test_interrupted_upsert_can_be_retried(self, spark, source, output, unfinished):
        expected = collect_sorted_tuples(
            upsert_cores_from_export(spark, source, output)
        )
        for directory in unfinished:
            Path(output, directory, "_SUCCESS").unlink()
        assert (
            collect_sorted_tuples(upsert_cores_from_export(spark, source, output))
            == expected
        )


class TestResponseMerge:
    def test_handles_out_of_order_and_replayed_batches(self, spark, tmp_path, output):
        tables = EdgeCaseExport(6).tables()
        change_log = sorted(tables["changes"], key=lambda event: event["change_id"])
        for batch_id, batch in enumerate(
            [change_log[70:], change_log[:40], change_log[30:70], change_log[:40]]
        ):
            source = write_parquet_export(
                tmp_path / str(batch_id), responses=tables["responses"], changes=batch
            )
            merged_df = merge_response_changes(spark, source, output)
        assert_matches_sql(
            merged_df,
            "merge_response_changes",
            write_parquet_export(tmp_path, **tables),
        )

    def test_only_newer_change_restores_deleted_row(self, spark, tmp_path, output):
        def merge_event(event: dict) -> list[tuple]:
            source = write_parquet_export(
                tmp_path / str(event["change_id"]),
                responses=[response(1)],
                changes=[event],
            )
            return collect_sorted_tuples(
                merge_response_changes(spark, source, output),
                "public_consultation_id",
                "last_change_id",
            )

        assert merge_event(make_change_event(5, "delete", response(1))) == []
        snapshot = file_states(Path(output, "00000000-snapshot"))
        assert merge_event(make_change_event(4, "replace", response(1, "late"))) == []
        assert merge_event(make_change_event(6, "insert", response(1, key=None))) == [
            (None, 6)
        ]
        assert file_states(Path(output, "00000000-snapshot")) == snapshot

    def test_interrupted_merge_can_be_retried(self, spark, tmp_path, output):
        source = write_parquet_export(tmp_path, **EdgeCaseExport(6).tables())
        merge_response_changes(spark, source, output)
        Path(output, "00000001-changes", "_SUCCESS").unlink()
        assert_matches_sql(
            merge_response_changes(spark, source, output),
            "merge_response_changes",
            source,
        )


def test_user_deltas_include_only_records_with_changed_counts(spark, tmp_path):
    existing = [
        response(1, answers=[answer("1", "K-1"), answer("2", "old")]),
        response(2, answers=[answer("2"), None]),
    ]
    source = write_parquet_export(
        tmp_path,
        cores=[core(9, questions_metadata={"caseId": "1"})],
        responses=existing * 2,
        changes=[
            make_change_event(
                1,
                "replace",
                response(1, answers=[answer("1", "K-2"), answer("2", "new")]),
            ),
            make_change_event(2, "delete", existing[1]),
            make_change_event(3, "delete", response(3)),
        ],
    )
    assert collect_sorted_tuples(
        refresh_users_after_changes(spark, source), "feedbackId", "userId", "delta"
    ) == [
        (make_object_id(1), "K-1", -1),
        (make_object_id(1), "K-2", 1),
        (make_object_id(2), None, -2),
    ]
