"""Helpers for building small exports and comparing results. All people, addresses and texts in the tests are synthetic."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

import pollferry
from pollferry.schemas import (
    COLLECTIONS,
    CORES,
    EXPORT_LINES_SCHEMA,
    QUESTIONS,
    RESPONSE_CHANGES_SCHEMA,
    RESPONSES,
    STATISTICS,
)

TABLES = {
    "cores": (CORES.name, CORES.schema),
    "responses": (RESPONSES.name, RESPONSES.schema),
    "questions": (QUESTIONS.name, QUESTIONS.schema),
    "statistics": (STATISTICS.name, STATISTICS.schema),
    "changes": ("response_changes", RESPONSE_CHANGES_SCHEMA),
    "lines": ("export_lines", EXPORT_LINES_SCHEMA),
}
SQL_FILES = {
    path.stem: path for path in sorted(Path(pollferry.__file__).parent.rglob("*.sql"))
}

# 2019-03-01T00:00:00Z
MARCH_2019_EPOCH_SECONDS = 1_551_398_400


def make_object_id(serial: int, second: int = MARCH_2019_EPOCH_SECONDS) -> str:
    return f"{second:08x}{serial:016x}"


def core(serial: int, key: str | None = "k", **fields) -> dict:
    return {
        "_id": make_object_id(serial),
        "displayName": key,
        "name": f"pc_{key}",
        **fields,
    }


def answer(number: str | None, text: str | None = "yes", **fields) -> dict:
    return {"question_number": number, "answer_text": text, **fields}


def response(
    serial: int,
    key: str | None = "k",
    answers: list | None = None,
    second: int = MARCH_2019_EPOCH_SECONDS,
    **user_info,
) -> dict:
    return {
        "_id": make_object_id(serial, second),
        "public_consultation_id": key,
        "open_answers_language": "en",
        "user_info": user_info,
        "questions_answers_list": answers,
    }


def question(
    serial: int,
    number: str | None,
    key: str | None = "k",
    is_open: str | None = "true",
    **fields,
) -> dict:
    key_fields = {
        "_id": make_object_id(serial),
        "public_consultation_id": key,
        "question_number": number,
    }
    return {**key_fields, "is_open": is_open, **fields}


def analysis(
    serial: int,
    number: str | None,
    key: str | None = "k",
    second: int = MARCH_2019_EPOCH_SECONDS,
    **total_answers,
) -> dict:
    return {
        "_id": make_object_id(serial, second),
        "public_consultation_id": key,
        "question_number": number,
        "total_answers": total_answers,
    }


def make_change_event(change_id: int, operation: str, document: dict) -> dict:
    payload = {"_id": document["_id"]} if operation == "delete" else document
    return {"change_id": change_id, "operation": operation, **payload}


def make_export_lines(
    collection: str, texts: Iterable[str], first_id: int = 1
) -> list[dict]:
    return [
        {
            "line_id": line_id,
            "collection_name": collection,
            "file_name": f"{collection}.json",
            "line_text": text,
        }
        for line_id, text in enumerate(texts, first_id)
    ]


def as_json(document: dict, **settings) -> str:
    """Serialize a table row as MongoDB Extended JSON."""
    return json.dumps({**document, "_id": {"$oid": document["_id"]}}, **settings)


def append_parquet_file(export_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table in an export."""
    name, schema = TABLES[table]
    table_dir = Path(export_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file and then rename it, so a running stream never reads a partial file.
    temp_path = table_dir / "_arriving"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), temp_path)
    temp_path.rename(path)


def write_parquet_export(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet export under ``folder`` and return its path. Omitted tables are written empty."""
    export_dir = folder / "export"
    for table in TABLES:
        append_parquet_file(export_dir, table, tables.get(table, []))
    return str(export_dir)


def write_json_export(folder: Path, parquet_dir: str) -> str:
    """Convert the four collections of a Parquet export to a JSON export under ``folder`` and return its path."""
    json_dir = folder / "json_export"
    json_dir.mkdir()
    for collection in COLLECTIONS:
        rows = pq.read_table(f"{parquet_dir}/{collection.name}.parquet").to_pylist()
        (json_dir / f"{collection.name}.json").write_text(
            "".join(f"{as_json(row)}\n" for row in rows)
        )
    return str(json_dir)


def list_part_files(folder: Path | str) -> list[Path]:
    return sorted(Path(folder).rglob("part-*"))


def read_output_lines(folder: Path | str) -> list[str]:
    return [
        line.decode()
        for path in list_part_files(folder)
        for line in path.read_bytes().splitlines()
    ]


def file_states(folder: Path | str) -> dict[Path, int]:
    """Map each file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage completed in the block."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def get_completed_stages() -> dict:
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        scala_stages = spark_context.statusStore().stageList(
            None, False, False, no_quantiles, jvm.java.util.ArrayList()
        )
        java_stages = jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_stages)
        return {
            stage.stageId(): stage
            for stage in java_stages
            if stage.status().name() == "COMPLETE"
        }

    stages = []
    last_stage_id = max(get_completed_stages(), default=-1)
    yield stages
    stages += [
        stage
        for stage_id, stage in get_completed_stages().items()
        if stage_id > last_stage_id
    ]


def run_sql(sql: str, export_dir: str) -> pa.Table:
    """Run a DuckDB statement over a Parquet export."""
    with duckdb.connect() as conn:
        for name, _ in TABLES.values():
            path = Path(export_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, job_name: str, export_dir: str) -> None:
    """Check a job's columns, types and rows against the SQL file of the same name."""
    expected = run_sql(SQL_FILES[job_name].read_text(), export_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    actual = df.toArrow()
    assert actual.num_rows == expected.num_rows
    assert_same_rows(
        _multiset_difference(actual, expected), _multiset_difference(expected, actual)
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets. A tolerance applies only to top-level doubles, which may be averages."""
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected, missing = (
        sorted(
            (left - right).elements(),
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )
        for left, right in (
            (actual_counts, expected_counts),
            (expected_counts, actual_counts),
        )
    )
    assert len(unexpected) == len(
        missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            map(_approx_equal, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def _multiset_difference(one: pa.Table, other: pa.Table) -> list[dict]:
    """Return the rows of ``one`` minus exact matches in ``other``, preserving duplicates (EXCEPT ALL)."""
    with duckdb.connect() as conn:
        conn.register("one", one).register("other", other)
        return conn.sql("FROM one EXCEPT ALL FROM other").to_arrow_table().to_pylist()


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _approx_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other
