import json

import pytest

from pollferry.cli import build_parser, main
from pollferry.jobs import JOBS
from pollferry.session import (
    INITIAL_PARTITIONS,
    PREFERRED_SETTINGS,
    SHUFFLE_PARTITIONS,
    build_session,
    configure_shuffle_partitions,
)
from tests.support import (
    append_parquet_file,
    answer,
    core,
    list_part_files,
    response,
    write_parquet_export,
    read_output_lines,
)


@pytest.fixture
def source(spark, configure, tmp_path) -> str:
    configure(PREFERRED_SETTINGS)
    responses = [response(serial, answers=[answer("1")]) for serial in (2, 3)]
    return write_parquet_export(tmp_path, cores=[core(1)], responses=responses)


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([job, "--help"])
    assert "source" in capsys.readouterr().out


def test_option_types_match_job_parameters():
    def parse_command(command: str) -> dict:
        return vars(build_parser().parse_args(command.split()))

    assert parse_command("migrate_all_with_restart in out --targets users feedbacks")[
        "targets"
    ] == ["users", "feedbacks"]
    assert (
        parse_command("approx_hot_consultations in --min-share 0.5")["min_share"] == 0.5
    )
    round_trip_args = parse_command(
        "response_json_round_trip in out --files 2 --keep-nulls"
    )
    assert (round_trip_args["files"], round_trip_args["keep_nulls"]) == (2, True)


@pytest.mark.parametrize(
    "command", ["migrate_users in", "migrate_users in out --conf spark.master"]
)
def test_rejects_missing_output_or_conf_value(command):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(command.split())


def test_runs_migration_and_previews_output(source, output, capsys):
    main(["migrate_users", source, output, "--files", "1", "--show", "5"])
    assert (len(list_part_files(output)), len(read_output_lines(output))) == (1, 2)
    assert capsys.readouterr().out.count("pc_k") == 2


def test_missing_source_or_existing_output_exits_with_error_message(source, output):
    with pytest.raises(SystemExit, match="holds no collection cores"):
        main(["migrate_users", f"{source}/nowhere", output])
    main(["migrate_users", source, output])
    with pytest.raises(SystemExit, match="already exists"):
        main(["migrate_users", source, output])


def test_spark_conf_options_apply_to_job(configure, source, output):
    compress_key = "mapreduce.output.fileoutputformat.compress"
    settings = {
        compress_key: "true",
        f"{compress_key}.codec": "org.apache.hadoop.io.compress.GzipCodec",
    }
    configure(settings | {compress_key: "false"})
    main(
        [
            "migrate_users",
            source,
            output,
            "--files",
            "1",
            *[f"--conf={name}={settings[name]}" for name in settings],
        ]
    )
    assert [path.name.endswith(".json.gz") for path in list_part_files(output)] == [
        True
    ]


def test_report_is_printed_or_written_to_output(source, output, capsys):
    main(["approx_hot_consultations", source])
    assert "|-- estimated_rows: long" in capsys.readouterr().out
    main(["approx_hot_consultations", source, output])
    output_rows = list(map(json.loads, read_output_lines(output)))
    assert output_rows == [
        {"consultation_key": "k", "estimated_rows": 2, "total_rows": 2}
    ]


def test_stream_resumes_with_off_heap_state_store(source, output, capsys):
    main(["stream_feedbacks", source, output])
    append_parquet_file(
        source,
        "responses",
        [response(serial, answers=[answer("1")]) for serial in (3, 4)],
    )
    main(["stream_feedbacks", source, output, "--show", "9"])
    assert capsys.readouterr().out.count("pc_k") == 3


@pytest.mark.parametrize("chosen", [None, "false"])
def test_deployment_config_overrides_preferred_settings(spark, configure, chosen):
    configure(dict.fromkeys(PREFERRED_SETTINGS, chosen))
    session = build_session("test")
    assert all(
        session.conf.get(name) == (chosen or preferred)
        for name, preferred in PREFERRED_SETTINGS.items()
    )


@pytest.mark.parametrize(
    ("chosen", "input_bytes", "expected"),
    [
        (None, 2**30, None),
        (None, 2**40, "16384"),
        (None, 100 * 2**40, "100000"),
        ("500", 2**40, None),
    ],
)
def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, configure, chosen, input_bytes, expected
):
    configure({SHUFFLE_PARTITIONS: chosen, INITIAL_PARTITIONS: None})
    configure_shuffle_partitions(spark, input_bytes)
    assert spark.conf.get(INITIAL_PARTITIONS, None) == expected
