import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pollferry.jobs import JOBS
from pollferry.operators.current import deduplicate_responses
from pollferry.sources import export as export_module
from pollferry.sources.export import Export
from pollferry.streaming import totals as totals_module
from pollferry.streaming.activity import (
    read_current_bursts,
    stream_daily_responses,
    stream_submission_bursts,
)
from pollferry.streaming.feedbacks import stream_feedbacks
from pollferry.streaming.routing import stream_export_routing
from pollferry.streaming.totals import (
    aggregate_live_totals,
    stream_live_response_totals,
)
from tests.awkward import EdgeCaseExport
from tests.support import (
    MARCH_2019_EPOCH_SECONDS,
    TABLES,
    append_parquet_file,
    answer,
    assert_matches_sql,
    make_change_event,
    core,
    list_part_files,
    make_export_lines,
    make_object_id,
    response,
    collect_sorted_tuples,
    write_parquet_export,
    write_json_export,
    read_output_lines,
)

STREAMED_TABLES = {
    "stream_feedbacks": "responses",
    "stream_daily_responses": "responses",
    "stream_submission_bursts": "responses",
    "stream_live_response_totals": "changes",
    "stream_export_routing": "lines",
}


def delete_last_commit(output: str) -> None:
    """Simulate a crash after a batch writes its output but before Spark commits it to the checkpoint."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_exactly_once_across_batches_restarts_and_crash(spark, tmp_path, output, job):
    tables = EdgeCaseExport(7).tables()
    streamed_table = STREAMED_TABLES[job]
    chunks = [tables[streamed_table][start::4] for start in range(4)]
    source = write_parquet_export(tmp_path, **tables | {streamed_table: chunks[0]})
    JOBS[job](spark, source, output)

    append_parquet_file(source, streamed_table, chunks[1])
    append_parquet_file(source, streamed_table, chunks[2])
    assert_matches_sql(JOBS[job](spark, source, output, files_per_batch=1), job, source)

    delete_last_commit(output)
    append_parquet_file(source, streamed_table, chunks[3])
    assert_matches_sql(JOBS[job](spark, source, output), job, source)
    assert_matches_sql(JOBS[job](spark, source, output), job, source)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, job):
    for table, (name, _) in TABLES.items():
        if table == STREAMED_TABLES[job]:
            (tmp_path / f"{name}.parquet").mkdir()
        else:
            append_parquet_file(tmp_path, table, [])
    assert JOBS[job](spark, str(tmp_path)).collect() == []


def test_streams_responses_from_json(spark, tmp_path):
    parquet_path = write_parquet_export(tmp_path, **EdgeCaseExport(7).tables())
    assert_matches_sql(
        stream_feedbacks(spark, write_json_export(tmp_path, parquet_path)),
        "stream_feedbacks",
        parquet_path,
    )


def test_processes_new_file_with_old_modification_time(spark, tmp_path, output):
    source = write_parquet_export(tmp_path, responses=[response(1)])
    stream_daily_responses(spark, source, output)
    append_parquet_file(source, "responses", [response(2)])
    os.utime(
        list_part_files(Path(source, "user_total_answers.parquet"))[-1],
        (MARCH_2019_EPOCH_SECONDS, MARCH_2019_EPOCH_SECONDS),
    )
    assert collect_sorted_tuples(
        stream_daily_responses(spark, source, output), "responses"
    ) == [(2,)]


def test_processes_backlog_in_bounded_batches(spark, monkeypatch, tmp_path, output):
    monkeypatch.setattr(export_module, "BATCH_BYTES_PER_CORE", 1)
    source = write_parquet_export(tmp_path, responses=[response(1)])
    append_parquet_file(source, "responses", [response(1), response(2)])
    assert collect_sorted_tuples(
        stream_daily_responses(spark, source, output), "responses"
    ) == [(2,)]
    assert Path(output, "checkpoint", "commits", "1").exists()


def test_deduplicates_responses_within_partitions_before_shuffle(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.openCostInBytes": "1g"})
    for _ in range(6):
        append_parquet_file(tmp_path, "responses", [response(1)] * 100)
    deduplicated_df = deduplicate_responses(
        Export(spark, str(tmp_path)).stream_responses()
    )
    writer = deduplicated_df.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    dropped_counts = [
        operator.customMetrics["numDroppedDuplicateRows"]
        for operator in query.lastProgress.stateOperators
    ]
    assert dropped_counts == [5]


def test_feedbacks_resume_after_batch_with_no_matching_core(spark, tmp_path, output):
    source = write_parquet_export(
        tmp_path, responses=[response(1, answers=[answer("1")])]
    )
    assert stream_feedbacks(spark, source, output).collect() == []
    append_parquet_file(source, "cores", [core(1)])
    append_parquet_file(source, "responses", [response(2, answers=[answer("1")])])
    assert collect_sorted_tuples(
        stream_feedbacks(spark, source, output), "feedbackId"
    ) == [(make_object_id(2),)]


def test_late_response_merges_sessions_exactly_30_minutes_apart(
    spark, tmp_path, output
):
    def make_responses_at(*offsets: int) -> list[dict]:
        return [
            response(offset, second=MARCH_2019_EPOCH_SECONDS + offset)
            for offset in offsets
        ]

    source = write_parquet_export(
        tmp_path, responses=make_responses_at(0, 1799, 3599, 3600, 5399)
    )
    initial_bursts_df = stream_submission_bursts(spark, source, output)
    assert collect_sorted_tuples(initial_bursts_df) == [
        ("k", MARCH_2019_EPOCH_SECONDS + 3599, MARCH_2019_EPOCH_SECONDS + 5399, 3)
    ]
    append_parquet_file(source, "responses", make_responses_at(1800, 0))
    assert collect_sorted_tuples(stream_submission_bursts(spark, source, output)) == [
        ("k", MARCH_2019_EPOCH_SECONDS, MARCH_2019_EPOCH_SECONDS + 5399, 6)
    ]


def test_totals_track_response_across_key_changes(spark, tmp_path, output):
    source = write_parquet_export(
        tmp_path,
        responses=[response(1, "from")],
        changes=[make_change_event(1, "replace", response(1, "via"))],
    )
    assert collect_sorted_tuples(
        stream_live_response_totals(spark, source, output)
    ) == [("from", 1, 0, 0), ("via", 0, 1, 0)]
    append_parquet_file(
        source,
        "changes",
        [make_change_event(3, "replace", response(1, None, answers=[None]))],
    )
    append_parquet_file(
        source, "changes", [make_change_event(2, "delete", response(1))]
    )
    totals_df = stream_live_response_totals(spark, source, output, files_per_batch=1)
    assert collect_sorted_tuples(totals_df) == [("from", 1, 0, 0), (None, 0, 1, 1)]


def test_routing_counts_match_output_after_crash(spark, tmp_path, output):
    lines = EdgeCaseExport(7).tables()["lines"]
    source = write_parquet_export(tmp_path, lines=lines[::2])
    append_parquet_file(source, "lines", lines[1::2])
    stream_export_routing(spark, source, output, files_per_batch=1)
    delete_last_commit(output)
    routing_counts_df = stream_export_routing(spark, source, output)

    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    for row in routing_counts_df.collect():
        accepted_lines = read_output_lines(
            f"{output}/accepted/collection_name={row.collection_name}"
        )
        assert (len(accepted_lines), len("".join(accepted_lines).encode())) == (
            row.accepted_lines,
            row.accepted_bytes,
        )
        assert (
            quarantine_df.filter(F.col("file_name") == row.file_name).count()
            == row.rejected_lines
        )
    accepted_core_count = dict(
        collect_sorted_tuples(routing_counts_df, "collection_name", "accepted_lines")
    )["cores"]
    assert Export(spark, f"{output}/accepted").cores.count() == accepted_core_count


def test_routes_multiline_json_object_as_single_line(spark, tmp_path, output):
    routing_counts_df = stream_export_routing(
        spark,
        write_parquet_export(
            tmp_path, lines=make_export_lines("cores", ['{"a":\r\n1}'])
        ),
        output,
    )
    assert collect_sorted_tuples(
        routing_counts_df, "accepted_lines", "accepted_bytes"
    ) == [(1, 9)]
    assert read_output_lines(f"{output}/accepted") == ['{"a":  1}']


def test_uses_rocksdb_state_store_without_leaking_session_config(
    spark, tmp_path, output
):
    stream_daily_responses(
        spark, write_parquet_export(tmp_path, responses=[response(1)]), output
    )
    assert (
        "RocksDBStateStoreProvider"
        in Path(output, "checkpoint", "offsets", "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_small_change_batch_updates_only_affected_state_rows(spark, tmp_path, output):
    source = write_parquet_export(
        tmp_path, responses=[response(serial) for serial in range(200)]
    )
    totals_df = aggregate_live_totals(
        Export(spark, source).stream_responses(), Export(spark, source).stream_changes()
    )
    writer = (
        totals_df.writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", output)
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    append_parquet_file(
        source,
        "changes",
        [
            make_change_event(sequence_number, "delete", response(1))
            for sequence_number in range(50)
        ],
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 50
    assert [
        operator.numRowsUpdated for operator in query.lastProgress.stateOperators
    ] == [1, 1]


def test_response_state_is_bucketed_and_keeps_bucket_count_on_restart(
    spark, monkeypatch, tmp_path, output
):
    monkeypatch.setattr(totals_module, "MIN_BUCKETS", 1)
    source = write_parquet_export(
        tmp_path, responses=[response(serial) for serial in range(1_000)]
    )
    stream_live_response_totals(spark, source, output)
    replace_events = [
        make_change_event(serial, "replace", response(serial, None, answers=[None]))
        for serial in range(500, 1_500)
    ]
    out_of_order_events = [
        make_change_event(2**62 + 1, "delete", response(0)),
        make_change_event(2**62, "insert", response(0)),
    ]
    append_parquet_file(source, "changes", replace_events + out_of_order_events)
    totals_df = stream_live_response_totals(spark, source, output)
    assert collect_sorted_tuples(totals_df) == [
        ("k", 1_000, 499, 0),
        (None, 0, 1_000, 1_000),
    ]
    assert (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(f"{output}/checkpoint")
        .count()
        == 7
    )


def test_continuous_run_ingests_files_and_exposes_bursts_until_stopped(
    spark, tmp_path, output
):
    source = write_parquet_export(tmp_path, responses=[response(1)])

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not Path(output, "checkpoint", "commits", str(batch_id)).exists():
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_submission_bursts,
            spark,
            source,
            output,
            every_seconds=0.2,
            min_responses=2,
        )
        try:
            wait_for_batch(0)
            append_parquet_file(source, "responses", [response(1), response(2)])
            wait_for_batch(1)
            assert collect_sorted_tuples(read_current_bursts(spark, output)) == [
                ("k", MARCH_2019_EPOCH_SECONDS, MARCH_2019_EPOCH_SECONDS, 2)
            ]
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_tuples(stream_future.result(), "responses") == [(2,)]
