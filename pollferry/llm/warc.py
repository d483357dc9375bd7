"""Write web pages to WARC archives and read archives into a DataFrame.

Spark distributes the archives across tasks, and each task streams its own. Tasks access the files through Arrow
file systems, so the folder may be on a shared mount, HDFS or an object store.
"""

import io
import posixpath
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pollferry.llm.rows import text_or_empty
from pollferry.llm.warc_records import (
    Record,
    base32_sha1,
    build_gzip_member,
    build_header_block,
    read_records,
)
from pollferry.operators.joins import join_lookup
from pollferry.operators.sizing import repartition_small_input
from pollferry.sources.scratch import Workspace
from pollferry.sources.storage import escape_glob, exists, make_folder, qualify_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**23
_ROWS_PER_BATCH = 256

# Maps output columns to WARC header fields. The two page id fields are extensions specific to this writer.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to-page-id",
}
_RECORD_SCHEMA = pa.schema(
    {"archive": pa.string(), "offset": pa.int64(), "problem": pa.string()}
    | dict.fromkeys([*_FIELD_COLUMNS, "content_type", "payload_bytes"], pa.string())
    | {"payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compression_level: int = 4,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``folder`` and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response
    record, and the rest become revisit records that refer to it. Each task writes one archive to a hidden temporary
    file and renames it on completion, so a retried task overwrites its own output.

    Null html is written as an empty payload, and pages may be any size. Whitespace in urls is percent-encoded. Null
    urls and ids are omitted from the headers, and a null id ranks below all other ids. Duplicate rows each get a
    record of the same type. Other columns are ignored. Empty input produces an empty folder.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"The folder {folder} exists already.")
    output_uri = qualify_path(spark, make_folder(spark, folder))
    date = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    payload = text_or_empty("html").cast("binary").alias("payload")
    encoded_pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("binary"), payload
    )
    digest = F.unhex(F.sha2("payload", 256))
    with Workspace() as workspace:
        eligible = encoded_pages.where(F.length("payload") >= min_revisit_bytes)
        digests = workspace.store(eligible.select("page_id", digest.alias("digest")))
        groups = digests.groupBy("digest").agg(
            F.max("page_id").alias("original"), F.count("*").alias("copies")
        )
        originals = workspace.store(groups.where(F.col("copies") > 1).drop("copies"))
        joined = join_lookup(
            repartition_small_input(encoded_pages).withColumn("digest", digest),
            originals,
            ["digest"],
            "left",
            digests,
        )
        record_counts = joined.drop("digest").mapInArrow(
            lambda batches: _write(batches, output_uri, date, compression_level),
            "records long",
        )
        return workspace.store(record_counts).agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 2**28
) -> DataFrame:
    """Read the ``*.warc.gz`` files at or below ``path``, returning one row per record.

    Each row has the ``archive``, ``offset``, main header fields, ``payload`` and ``payload_bytes`` (the full payload
    size, even for revisits, which omit the payload). Lengths and digests are validated. A record that is invalid or
    decompresses to more than ``max_record_bytes`` has ``problem`` set and does not affect other records.
    Missing fields are null. An empty archive or folder produces no rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    archives = reader.load(escape_glob(path)).select("path")
    records = archives.mapInArrow(
        lambda batches: _read(batches, max_record_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    numeric_columns = ("page_id", "refers_to", "payload_bytes")
    return records.withColumns(
        {name: F.col(name).try_cast("long") for name in numeric_columns}
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, compression_level: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[start : start + _ROWS_PER_BATCH]
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    if (first_page := next(pages, None)) is None:
        return
    file_system, root = _resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = posixpath.join(root, f".{file_name}.{uuid.uuid4().hex}")
    count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for count, page in enumerate(chain([first_page], pages), 1):
            archive.write(_build_page_record(page, date, compression_level))
    file_system.move(temp_path, posixpath.join(root, file_name))
    yield pa.record_batch({"records": [count]})


def _build_page_record(page: dict, date: str, compression_level: int) -> bytes:
    payload = page["payload"]
    digest = base32_sha1(page["payload"])
    is_revisit = page["original"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": (
            None if page["url"] is None else quote(page["url"], safe=_URI_SAFE_CHARS)
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], digest, date)
        fields["WARC-Refers-To-Page-ID"] = page["original"]
    http_headers = build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return build_gzip_member(
        fields,
        http_headers if is_revisit else http_headers + payload,
        compression_level,
    )


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic record id so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _read(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        file_system, path = _resolve_filesystem(uri)
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as archive:
            for record in read_records(archive, max_record_bytes):
                rows.append(_record_to_row(uri, record))
                buffered_bytes += len(record.payload) + 1000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(uri: str, record: Record) -> dict:
    row = {column: record.fields.get(name) for column, name in _FIELD_COLUMNS.items()}
    payload_bytes = (
        record.http.get("content-length")
        if row["record_type"] == "revisit"
        else str(len(record.payload))
    )
    metadata = {"archive": uri, "offset": record.offset, "problem": record.problem}
    content = {
        "content_type": record.http.get("content-type"),
        "payload_bytes": payload_bytes,
        "payload": record.payload,
    }
    return metadata | row | content
