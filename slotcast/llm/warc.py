"""Write pages to WARC files, make whole-file gzip archives seekable, and read records by offset.

A single-stream gzip archive is not splittable, so one task must read it from the start. ``normalise_archives``
decompresses it once and writes one gzip member per record, plus a sidecar index, so any task can read any record.

Tasks open files directly, at any absolute path or URI that Arrow's file systems support. Output is written to a
temporary file and renamed when complete, so a failed task leaves at most a temporary file, which readers ignore.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import chain, groupby
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
)

from slotcast.llm import warc_format
from slotcast.llm.hot_keys import salted_join
from slotcast.llm.tasks import CHUNK_BYTES, arrow_schema, iter_chunks, cut
from slotcast.operators import joins
from slotcast.session import materialize
from slotcast.sources.filesystem import FileSystem

RESPONSE, REVISIT = "response", "revisit"
INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"

_REPORT_SCHEMA = "source string, archive string, records long, error string"
_RECORD_SCHEMA = (
    "record_type string, record_id string, url string, page_id long, refers_to string, payload binary,"
    " payload_digest string"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, rolling files at ``file_bytes`` uncompressed.

    Returns the ``archive`` paths. Use these instead of listing the folder, as retried tasks may leave orphan files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the largest id become responses and the
    rest become revisit records. Null ids sort lowest, null html is treated as empty, and a null URL omits that header.
    """
    html = coalesce("html", lit(""))
    df = pages.select(
        "page_id", "url", html.alias("text"), sha2(html, 256).alias("digest")
    )
    dupes = df.filter(octet_length("text") >= min_revisit_bytes).groupBy("digest")
    dupes = dupes.agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    ).filter(col("pages") > 1)
    dupes = materialize(dupes.drop("pages"), "payloads")
    if dupes.count() <= joins.MAX_BROADCAST_ROWS:
        df = df.join(broadcast(dupes), "digest", "left")
    else:
        df = salted_join(df, dupes, ["digest"], "left")
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(date, **page)
            for chunk in iter_chunks(batches)
            for page in chunk.to_pylist()
        )
        for first_record in records:
            archive = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
            with _atomic_output_file(archive) as file, gzip.GzipFile(
                "", "wb", 1, file, mtime=0
            ) as stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    if stream.size >= file_bytes:
                        break
            yield pa.record_batch({"archive": [archive]})

    return materialize(df.mapInArrow(write_partition, "archive string"), "archives")


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    text: str,
    digest: str,
    original: int | None,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    payload = text.encode()
    is_revisit = original is not None and original != page_id
    headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{warc_format.digest(payload)}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return warc_format.record(fields, headers if is_revisit else headers + payload)


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each gzip ``archive`` into ``folder`` with one gzip member per record and a sidecar ``.idx`` file.

    Returns ``source``, ``archive``, ``records`` and ``error`` for each distinct non-null path. For a corrupt file,
    records before the corruption are kept and ``error`` describes the failure. Reruns are idempotent.
    """
    spark = archives.sparkSession
    pa_schema = arrow_schema(_REPORT_SCHEMA)
    FileSystem(spark, folder).make_folder(folder)

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            yield pa.RecordBatch.from_pylist(
                [_normalise_file(source, folder, compression_level)], pa_schema
            )

    sources = materialize(archives.select("archive").dropna().distinct(), "sources")
    repartitioned = sources.repartitionByRange(max(1, sources.count()), "archive")
    return materialize(
        repartitioned.mapInArrow(rewrite_partition, _REPORT_SCHEMA), "normalised"
    )


def _normalise_file(source: str, folder: str, compression_level: int) -> dict:
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    fs, path = pyarrow.fs.FileSystem.from_uri(source)
    fingerprint = f"{source} {fs.get_file_info(path).size} {compression_level}"
    name = f"{hashlib.sha1(fingerprint.encode()).hexdigest()[:12]}-{stem}.warc.gz"
    report = {
        "source": source,
        "archive": f"{folder}/{name}",
        "records": 0,
        "error": None,
    }
    # The archive is closed first, so it becomes visible before its index.
    with _open_input_file(source) as source_file, _atomic_output_file(
        f"{folder}/{name}.idx"
    ) as index, _atomic_output_file(f"{folder}/{name}") as archive:
        try:
            for fields, member in warc_format.members(
                gzip.GzipFile("", "rb", fileobj=source_file), compression_level
            ):
                entry = {
                    "file": name,
                    "offset": archive.tell(),
                    "length": len(member),
                    **_header_to_columns(fields),
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                report["records"] += 1
        except (warc_format.WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["error"] = str(error)
    return report


def _header_to_columns(fields: dict[str, str]) -> dict:
    field_names = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return {column: fields.get(name) for column, name in field_names.items()}


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sidecar indexes in a folder and add the ``archive`` path. Filter the result to read only some records."""
    entries = spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter="*.idx", mode="FAILFAST"
    )
    return entries.withColumn("archive", concat(lit(f"{folder}/"), "file")).drop("file")


def read_records(index: DataFrame) -> DataFrame:
    """Read the record at each ``archive``, ``offset`` and ``length``, recomputing ``payload_digest`` from its payload."""
    pa_schema = arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chain.from_iterable(
            cut(batch, batch["length"].to_numpy(), CHUNK_BYTES) for batch in batches
        ):
            for archive, entries in groupby(
                chunk.to_pylist(), lambda entry: entry["archive"]
            ):
                with _open_input_file(archive) as file:
                    records = [
                        _parsed(file.read_at(entry["length"], entry["offset"]))
                        for entry in entries
                    ]
                yield pa.RecordBatch.from_pylist(records, pa_schema)

    return index.select("archive", "offset", "length").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _parsed(member: bytes) -> dict:
    stream = io.BytesIO(gzip.decompress(member))
    _, fields = warc_format.read_header(stream)
    payload = warc_format.extract_payload(
        fields, stream.read(int(fields["content-length"]))
    )
    page_id = fields.get("page-id", "")
    return _header_to_columns(fields) | {
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "refers_to": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_digest": warc_format.digest(payload),
    }


def list_captures(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each capture.

    Captures are responses and revisits. A revisit takes its payload size, digest and ``refers_to`` page id from the
    original response; all three are null if that response is missing.
    """
    payload_size = octet_length("payload").cast("long")
    records = materialize(
        records.withColumn("payload_bytes", payload_size).drop("payload", "url"),
        "records",
    )
    responses, revisits = (
        records.filter(col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    originals = responses.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        col("page_id").alias("refers_to"),
    )
    revisits = revisits.select(
        "page_id", "record_type", col("refers_to").alias("record_id")
    )
    resolved = salted_join(revisits, originals.distinct(), ["record_id"], "left")
    captures = responses.drop("refers_to").unionByName(
        resolved, allowMissingColumns=True
    )
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def _atomic_output_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a temporary file and rename it to ``uri`` on success, unless an earlier attempt already committed it."""
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    parent = path.rpartition("/")[0]
    fs.create_dir(parent)
    temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as file:
        yield file
    if fs.get_file_info(path).is_file:
        fs.delete_file(temp_path)
    else:
        fs.move(temp_path, path)
