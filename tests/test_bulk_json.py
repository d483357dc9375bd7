"""Test that high-fan-out JSON output is compressed on disk. The respondents and their answers are synthetic."""

import gzip
import json
import random
from pathlib import Path

import pytest

from pollferry.jobs import JOBS
from tests.support import (
    analysis,
    answer,
    assert_matches_sql,
    core,
    list_part_files,
    question,
    response,
    write_parquet_export,
)


@pytest.fixture(scope="module")
def bulky(tmp_path_factory) -> str:
    """Write a Parquet export of a few megabytes and return its path."""
    rng = random.Random(1)
    return write_parquet_export(
        tmp_path_factory.mktemp("bulky"),
        cores=[
            core(
                1,
                owners=["Bo", "Cy"],
                links=[{"parentId": 1}],
                sets=[{"order": 1}, {"order": 2}],
            )
        ],
        responses=[
            response(serial, answers=[answer("1", rng.randbytes(2_000).hex())])
            for serial in range(600)
        ],
        questions=[question(serial, str(serial)) for serial in range(4)],
        statistics=[analysis(1, "1")],
    )


def assert_compressed_json_lines(
    output_dir: Path | str, records: int, factor: int
) -> None:
    compressed_parts = [path.read_bytes() for path in list_part_files(output_dir)]
    lines = b"".join(map(gzip.decompress, compressed_parts)).splitlines()
    assert [json.loads(line)["consultationId"] for line in lines] == ["pc_k"] * records
    assert factor * sum(map(len, compressed_parts)) < sum(map(len, lines))


def test_consultation_records_are_compressed(spark, bulky, output):
    assert_matches_sql(
        JOBS["migrate_consultations"](spark, bulky, output),
        "migrate_consultations",
        bulky,
    )
    assert_compressed_json_lines(output, records=9_600, factor=10)


def test_session_config_can_disable_compression(spark, configure, bulky, output):
    configure({"mapreduce.output.fileoutputformat.compress": "false"})
    assert JOBS["migrate_consultations"](spark, bulky, output, files=1).count() == 9_600
    assert [path.suffix for path in list_part_files(output)] == [".json"]


def test_analytics_records_are_compressed(spark, bulky, output):
    assert_matches_sql(
        JOBS["migrate_analytics"](spark, bulky, output), "migrate_analytics", bulky
    )
    assert_compressed_json_lines(output, records=4_800, factor=10)


def test_full_migration_compresses_all_json_targets(spark, bulky, output):
    assert_matches_sql(
        JOBS["migrate_all_with_restart"](spark, bulky, output),
        "migrate_all_with_restart",
        bulky,
    )
    for target, expected_count in {
        "consultations": 9_600,
        "analytics": 4_800,
        "users": 600,
    }.items():
        assert_compressed_json_lines(Path(output, target), expected_count, factor=5)


def test_wide_stage_outputs_are_compressed_and_resumable(spark, bulky, output):
    JOBS["staged_feedback_join"](spark, bulky, output)
    Path(output, "3_with_questions", "_SUCCESS").unlink()
    assert_matches_sql(
        JOBS["staged_feedback_join"](spark, bulky, output),
        "staged_feedback_join",
        bulky,
    )
    assert_compressed_json_lines(
        Path(output, "2_with_responses"), records=1_200, factor=2
    )
    assert_compressed_json_lines(
        Path(output, "3_with_questions"), records=4_800, factor=8
    )
