from pathlib import Path
from types import SimpleNamespace

import pytest

from pollferry.schemas import (
    COLLECTIONS,
    CORES,
    INTEGER,
    QUESTIONS,
    TEXT,
    struct_type,
    responses_with_answer_fields,
)
from pollferry.sources import keyed_table
from pollferry.sources.export import Export
from pollferry.sources.formats import write_json
from pollferry.sources.keyed_table import KeyedTable
from pollferry.sources.scratch import Workspace, materialize
from pollferry.sources.storage import resolve_output_path, get_shared_folder
from tests.awkward import EdgeCaseExport
from tests.support import (
    answer,
    assert_same_rows,
    response,
    collect_dicts,
    collect_sorted_tuples,
    write_parquet_export,
    write_json_export,
)


class TestExport:
    def test_json_and_parquet_return_same_rows(self, spark, tmp_path):
        parquet_path = write_parquet_export(tmp_path, **EdgeCaseExport(3).tables())
        json_path = write_json_export(tmp_path, parquet_path)
        for collection in COLLECTIONS:
            json_df, parquet_df = (
                Export(spark, root).read(collection)
                for root in (json_path, parquet_path)
            )
            assert json_df.dtypes == parquet_df.dtypes
            assert_same_rows(collect_dicts(json_df), collect_dicts(parquet_df))

    def test_pruned_schema_distinguishes_null_answer_from_null_field(
        self, spark, tmp_path
    ):
        parquet_path = write_parquet_export(
            tmp_path,
            responses=[
                response(1, answers=[None, answer("1"), answer("2", group="g")])
            ],
        )
        for root in (parquet_path, write_json_export(tmp_path, parquet_path)):
            (row,) = collect_dicts(
                Export(spark, root).read(responses_with_answer_fields("group"))
            )
            assert row["questions_answers_list"] == [
                None,
                {"group": None},
                {"group": "g"},
            ]

    def test_coerces_json_types_to_declared_schema(self, spark, tmp_path):
        (tmp_path / "public_consultations.json").write_text(
            '{"_id":{"$oid":"a"},"question_number": 3 ,"is_open":true}'
        )
        assert collect_sorted_tuples(Export(spark, str(tmp_path)).questions) == [
            ("a", None, "3", None, "true")
        ]

    def test_nulls_only_mistyped_element_of_json_array(self, spark, tmp_path):
        line = '{"sets": [{"questions": [1, "2", 3], "order": 1}, {"order": 2}], "displayName": "k"}'
        (tmp_path / "cores.json").write_text(line)
        actual = collect_sorted_tuples(
            Export(spark, str(tmp_path)).cores, "displayName", "sets"
        )
        assert actual == [("k", [(1, [1, None, 3]), (2, None)])]

    def test_skips_malformed_json_lines(self, spark, tmp_path):
        # Synthetic lines, intentionally corrupted.
        malformed_lines = ['{"displayName": "cut", "na', "log noise", "7", ""]
        valid_lines = [
            "{}",
            '{"displayName": "k", "totalFeedbacks": "7"}',
            '{"_id": {"$oid": "a"}}',
        ]
        (tmp_path / "cores.json").write_text("\n".join(malformed_lines + valid_lines))
        actual = collect_sorted_tuples(
            Export(spark, str(tmp_path)).cores, "_id", "displayName", "totalFeedbacks"
        )
        assert actual == [("a", None, None), (None, "k", None), (None, None, None)]

    def test_missing_collection_error_includes_name(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match=QUESTIONS.name):
            Export(spark, str(tmp_path)).read(QUESTIONS)

    @pytest.mark.parametrize("split_bytes", ["100", "1000000"])
    def test_line_ids_follow_file_order_regardless_of_split_size(
        self, spark, configure, tmp_path, split_bytes
    ):
        configure({"spark.sql.files.maxPartitionBytes": split_bytes})
        lines_by_file = {
            "a.json": ["first", "", "third"],
            "b.json": [f"line {number}" for number in range(60)],
        }
        (tmp_path / "cores").mkdir()
        for name, file_lines in lines_by_file.items():
            (tmp_path / "cores" / name).write_text("\n".join(file_lines))
        expected = [
            ("cores", name, text)
            for name, file_lines in lines_by_file.items()
            for text in file_lines
        ]
        lines = sorted(collect_sorted_tuples(Export(spark, str(tmp_path)).lines(CORES)))
        assert lines == [(line_id, *line) for line_id, line in enumerate(expected, 1)]


class TestStorage:
    @staticmethod
    def cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    def test_shared_folder_uses_cluster_checkpoint_dir(self):
        assert (
            get_shared_folder(
                self.cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
            )
            == "hdfs:///work"
        )

    def test_rejects_cluster_without_checkpoint_dir(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(self.cluster_session({}))

    def test_materialize_writes_to_shared_folder(self, spark):
        materialized_df = materialize(spark.range(3))
        assert collect_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]
        assert all(
            get_shared_folder(spark).removeprefix("file:") in path
            for path in materialized_df.inputFiles()
        )

    def test_workspace_deletes_only_its_own_tables(self, spark):
        def exists_on_disk(files: list[str]) -> bool:
            return Path(files[0].removeprefix("file://")).exists()

        external_files = materialize(spark.range(3)).inputFiles()
        with Workspace() as workspace:
            dropped_df = workspace.store(spark.range(3))
            retained_df = workspace.store(spark.range(3))
            workspace.drop(dropped_df)
            assert (
                exists_on_disk(dropped_df.inputFiles()),
                exists_on_disk(retained_df.inputFiles()),
            ) == (False, True)
        assert (
            exists_on_disk(retained_df.inputFiles()),
            exists_on_disk(external_files),
        ) == (False, True)

    @pytest.mark.parametrize(
        "target", ["/data/export", "/data/export/", "/data", "file:/data/other/.."]
    )
    def test_rejects_output_path_containing_source(self, spark, target):
        with pytest.raises(ValueError, match="must not contain"):
            resolve_output_path(spark, "/data/export", target)

    @pytest.mark.parametrize(
        "name",
        ["cores", "cores.json", "export_lines.parquet", "collection_name=cores/more"],
    )
    def test_rejects_output_path_inside_source_table(self, spark, name):
        with pytest.raises(ValueError, match="must not lie in"):
            resolve_output_path(spark, "/data/export", f"/data/export/{name}")

    @pytest.mark.parametrize(
        "target", ["/data/exp", "/data/export/users", "/data/export/cores_report"]
    )
    def test_allows_output_path_alongside_source_or_its_tables(self, spark, target):
        assert resolve_output_path(spark, "/data/export", target) == target

    def test_supports_glob_characters_in_paths(self, spark, tmp_path):
        assert write_json(spark.range(2), str(tmp_path / "Note[1] {a}*")).count() == 2


class TestKeyedTable:
    SCHEMA = struct_type(key=TEXT, value=INTEGER)

    @pytest.fixture
    def table(self, spark, output) -> KeyedTable:
        return KeyedTable(spark, output, self.SCHEMA, ["key"], compact_after=3)

    @pytest.fixture
    def rows(self, spark):
        return lambda values: spark.createDataFrame(list(values.items()), self.SCHEMA)

    def test_starts_empty(self, table):
        assert table.read().collect() == []

    def test_reads_latest_row_per_key_including_null_key(self, table, rows):
        table.create(rows({"a": 1, "b": 1, None: 1}))
        table.upsert(rows({"b": 2, None: 2, "c": 2}))
        table.upsert(rows({"c": None}))
        assert collect_sorted_tuples(table.read()) == [
            ("a", 1),
            ("b", 2),
            ("c", None),
            (None, 2),
        ]
        assert collect_sorted_tuples(table.read(as_of=0)) == [
            ("a", 1),
            ("b", 1),
            (None, 1),
        ]

    def test_create_is_noop_when_table_exists(self, table, rows):
        table.create(rows({"a": 1}))
        table.create(rows({"b": 2}))
        assert collect_sorted_tuples(table.read()) == [("a", 1)]

    def test_uncommitted_upsert_is_ignored_then_overwritten(self, table, rows, output):
        table.create(rows({"a": 1}))
        table.upsert(rows({"a": 2, "lost": 2}))
        Path(output, "00000001-changes", "_SUCCESS").unlink()
        assert collect_sorted_tuples(table.read()) == [("a", 1)]
        assert table.upsert(rows({"a": 3})) == 1
        assert collect_sorted_tuples(table.read()) == [("a", 3)]

    def test_compaction_preserves_rows_and_reduces_files_scanned(self, table, rows):
        for version in range(1, 5):
            table.upsert(rows({"latest": version, f"only {version}": version}))
        assert dict(table.read().collect()) == {
            "latest": 4,
            "only 1": 1,
            "only 2": 2,
            "only 3": 3,
            "only 4": 4,
        }
        scanned_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
        assert scanned_dirs == {"00000003-snapshot", "00000004-changes"}
        assert dict(table.read(as_of=2).collect()) == {
            "latest": 2,
            "only 1": 1,
            "only 2": 2,
        }

    def test_small_upserts_do_not_compact_large_table(
        self, table, rows, monkeypatch, output
    ):
        monkeypatch.setattr(keyed_table, "FOLDER_BYTES", 0)
        table.create(rows({str(number): number for number in range(5_000)}))
        for version in range(1, 4):
            table.upsert(rows({"latest": version}))
        assert [path.name for path in Path(output).glob("*-snapshot")] == [
            "00000000-snapshot"
        ]

    def test_deletes_superseded_versions_except_from_previous_runs(
        self, spark, table, rows, output
    ):
        KeyedTable(spark, output, self.SCHEMA, ["key"]).create(rows({"first": 0}))
        for version in range(1, 7):
            table.upsert(rows({"latest": version}))
        remaining_dirs = sorted(path.name[7:] for path in Path(output).iterdir())
        assert remaining_dirs == [
            "0-snapshot",
            "3-snapshot",
            "4-changes",
            "5-changes",
            "6-changes",
            "6-snapshot",
        ]
        assert dict(table.read(as_of=5).collect()) == {"first": 0, "latest": 5}
