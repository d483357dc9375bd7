"""The pages in these tests are synthetic, and all archive corruption is deliberate."""

import gzip
import io
import random
from pathlib import Path

import pytest

from pollferry.llm.warc import read_archives, write_archives
from pollferry.llm.warc_records import build_gzip_member, read_records
from tests.llm.corpus import sort_rows, with_conflicting_columns
from tests.support import collect_sorted_tuples

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
LONG_TEXT = random.Random(0).randbytes(1_500_000).hex()


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def make_gzip_member(payload: bytes = b"payload", **fields: str) -> bytes:
    return build_gzip_member({"WARC-Type": "resource", **fields}, payload, 6)


def make_corrupted_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(make_gzip_member()).replace(old, new))


def test_edge_case_pages_round_trip(spark, tmp_path):
    archive_dir = str(tmp_path / "an [odd] 100% folder")
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: forged", WARC_LIKE_PAYLOAD),
        (2, None, None),
        (3, "u", ""),
        (4, "u", LONG_TEXT),
        (5, "u", LONG_TEXT),
        (6, "u", "twice"),
        (6, "u", "twice"),
        (None, "u", "twice"),
        (None, "u", "nameless"),
    ]
    assert write_archives(create_pages_df(spark, rows), archive_dir) == len(rows)
    records_df = read_archives(spark, archive_dir)
    assert collect_sorted_tuples(
        records_df,
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload",
        "url",
    ) == sort_rows(
        [
            (
                1,
                "response",
                None,
                37,
                WARC_LIKE_PAYLOAD.encode(),
                "http://a.example/x%20y%0D%0AWARC-Type:%20forged",
            ),
            (2, "revisit", 3, 0, b"", None),
            (3, "response", None, 0, b"", "u"),
            (4, "revisit", 5, len(LONG_TEXT), b"", "u"),
            (5, "response", None, len(LONG_TEXT), LONG_TEXT.encode(), "u"),
            (6, "response", None, 5, b"twice", "u"),
            (6, "response", None, 5, b"twice", "u"),
            (None, "revisit", 6, 5, b"", "u"),
            (None, "response", None, 8, b"nameless", "u"),
        ]
    )
    references = collect_sorted_tuples(
        records_df, "problem", "record_id", "refers_to_record", "payload_digest"
    )
    digests = {record_id: digest for _, record_id, _, digest in references}
    assert all(
        problem is None and digests[target_id or source_id] == digest
        for problem, source_id, target_id, digest in references
    )


def test_small_payloads_are_not_deduplicated_and_files_are_standard_gzip(spark, output):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_archives(create_pages_df(spark, rows), output, min_revisit_bytes=4)
    assert collect_sorted_tuples(
        read_archives(spark, output), "page_id", "refers_to"
    ) == [(1, None), (2, None), (3, 4), (4, None)]
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n")
            for path in Path(output).iterdir()
        )
        == 4
    )
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, rows), output)


@pytest.mark.parametrize(
    ("problem", "damaged"),
    [
        (
            "bad_gzip",
            make_gzip_member()[:30] + b"\xff" * 40_000 + make_gzip_member()[30:],
        ),
        ("bad_header", make_corrupted_member(b"WARC/", b"JUNK/")),
        ("bad_length", make_corrupted_member(b"Length: 7", b"Length: 9")),
        ("bad_block_digest", make_corrupted_member(b"payload", b"PAYLOAD")),
        (
            "bad_payload_digest",
            make_gzip_member(**{"WARC-Payload-Digest": "sha1:AAAA"}),
        ),
        ("too_large", make_gzip_member(b"0" * 50_000)),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_does_not_affect_adjacent_records(problem, damaged):
    records = list(
        read_records(
            io.BytesIO(
                make_gzip_member(b"before") + damaged + make_gzip_member(b"after")
            ),
            10_000,
        )
    )
    assert [record.problem for record in records] == [None, problem, None]
    assert (records[2].offset, records[2].payload) == (
        len(make_gzip_member(b"before") + damaged),
        b"after",
    )


def test_reports_truncated_archive():
    assert [
        record.problem
        for record in read_records(
            io.BytesIO(make_gzip_member() + make_gzip_member()[:-9]), 999
        )
    ] == [None, "truncated"]
    assert list(read_records(io.BytesIO(), 999)) == []
