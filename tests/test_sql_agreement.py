"""Compare each job that can be expressed in SQL with its reference query."""

import pytest
from pyspark.sql import functions as F

from pollferry.jobs import JOBS
from tests.awkward import EdgeCaseExport
from tests.support import SQL_FILES, assert_matches_sql, run_sql, write_parquet_export

parametrize_sql_jobs = pytest.mark.parametrize("job", SQL_FILES)


@pytest.fixture(scope="module")
def awkward_exports(tmp_path_factory) -> list[str]:
    return [
        write_parquet_export(
            tmp_path_factory.mktemp("awkward"), **EdgeCaseExport(seed).tables()
        )
        for seed in (1, 2)
    ]


@pytest.fixture(scope="module")
def empty_export(tmp_path_factory) -> str:
    return write_parquet_export(tmp_path_factory.mktemp("empty"))


@parametrize_sql_jobs
def test_matches_sql_on_sample_export(spark, data_dir, job):
    export_path = str(data_dir / "sf0.01")
    assert_matches_sql(JOBS[job](spark, export_path), job, export_path)


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases(spark, awkward_exports, job):
    export_path = awkward_exports[0]
    assert run_sql(SQL_FILES[job].read_text(), export_path).num_rows > 0
    assert_matches_sql(JOBS[job](spark, export_path), job, export_path)


@parametrize_sql_jobs
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_cases_with_large_data_plans(spark, awkward_exports, job):
    export_path = awkward_exports[1]
    assert_matches_sql(JOBS[job](spark, export_path), job, export_path)


@parametrize_sql_jobs
def test_matches_sql_on_empty_tables(spark, empty_export, job):
    assert_matches_sql(JOBS[job](spark, empty_export), job, empty_export)


@pytest.mark.parametrize(
    "flaw",
    [
        {"title": "coalesce(title, '')"},
        {"authors": "nullif(authors, array())"},
        {"groups": "reverse(groups)"},
        {"groups": "transform(groups, page -> if(page.id IS NULL, NULL, page))"},
    ],
)
def test_sql_comparison_detects_subtle_mismatch(spark, awkward_exports, flaw):
    job = "consultation_documents"
    export_path = awkward_exports[0]
    mutated_df = JOBS[job](spark, export_path).withColumns(
        {name: F.expr(sql_expr) for name, sql_expr in flaw.items()}
    )
    with pytest.raises(AssertionError, match="wanted"):
        assert_matches_sql(mutated_df, job, export_path)
