"""Converts whole-file gzipped WARC files to a splittable layout and reads records by index.

A single gzip stream can only be read from the start. ``normalise_archives`` decompresses it once and
writes each record as a separate gzip member, with a sidecar index of member offsets. This allows
random access to records and lets many tasks read one file in parallel.

Tasks stream the files through ``pyarrow.fs``, so neither a file nor a record has to fit in memory
to be normalised. Paths must be on a file system that all executors share.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logweir.llm.frames import stored
from logweir.session import register_package_pickle_by_value
from logweir.storage import files

INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, record_type string, record_id string, "
    "target_uri string"
)
INDEX_SUFFIX = ".index.jsonl"

_INDEXED_HEADERS = {
    "record_type": "type",
    "record_id": "record-id",
    "target_uri": "target-uri",
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "warc_head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_GZIP_WBITS = zlib.MAX_WBITS + 16
_BUFFER_BYTES = 1 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when a file is not a valid gzip stream of complete WARC records."""


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    """Write a file atomically, even if two task attempts run concurrently."""
    filesystem, final_path = files.resolve_arrow_path(path)
    temp_path = posixpath.join(
        posixpath.dirname(final_path), f".{uuid.uuid4().hex}.draft"
    )
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, final_path)


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its closing blank line. Return empty bytes at EOF."""
    header = b""
    while line := stream.readline(_BUFFER_BYTES):
        is_blank = not line.rstrip(b"\r\n")
        if is_blank and header:
            return header + line
        if not is_blank:
            header += line
            if not header.startswith(b"WARC/") or len(header) > _BUFFER_BYTES:
                raise CorruptArchiveError("expected a WARC header")
    if header:
        raise CorruptArchiveError("the last header is cut off")
    return header


def _get_header_field(header: bytes, name: str) -> str | None:
    match = re.search(rb"\n%b:[ \t]*([^\r\n]*)" % name.encode(), header, re.IGNORECASE)
    return match[1].rstrip().decode(errors="replace") if match else None


def _parse_content_length(header: bytes) -> int:
    length = _get_header_field(header, "content-length") or ""
    if not length.isdecimal():
        raise CorruptArchiveError("a record has no Content-Length")
    return int(length)


def recompress_records(
    source: BinaryIO, target: BinaryIO, level: int
) -> Iterator[dict]:
    """Write each decompressed record to ``target`` as a gzip member and yield its index entry."""
    offset = 0
    while header := _read_header(source):
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        length = target.write(compressor.compress(header))
        remaining_bytes = _parse_content_length(header)
        while remaining_bytes:
            if not (chunk := source.read(min(remaining_bytes, _BUFFER_BYTES))):
                raise CorruptArchiveError("the last record is cut off")
            length += target.write(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        length += target.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
        fields = {
            column: _get_header_field(header, f"warc-{name}")
            for column, name in _INDEXED_HEADERS.items()
        }
        yield {"offset": offset, "length": length} | fields
        offset += length


def _normalise_file(source: str, output_dir: str, level: int) -> dict:
    # The file name depends only on the source path, so retries are idempotent.
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
    file_name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    archive_path = files.join(output_dir, file_name)
    record_count = 0
    filesystem, resolved_path = files.resolve_arrow_path(source)
    with (
        filesystem.open_input_stream(resolved_path, compression=None) as compressed,
        io.BufferedReader(
            gzip.GzipFile(fileobj=compressed, mode="rb"), _BUFFER_BYTES
        ) as decompressed,
        _atomic_write(archive_path + INDEX_SUFFIX) as index_file,
        _atomic_write(archive_path) as archive_file,
    ):
        try:
            for entry in recompress_records(decompressed, archive_file, level):
                index_file.write(
                    json.dumps({"archive": file_name} | entry).encode() + b"\n"
                )
                record_count += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(
                f"{source}, after {record_count} records: {error}"
            ) from error
    return {"source": source, "archive": archive_path, "records": record_count}


def normalise_archives(
    spark: SparkSession, input_path: str, output_dir: str, level: int = 6
) -> DataFrame:
    """Rewrite the gzipped WARC files at ``input_path`` (file, directory or glob) to ``output_dir``.

    Runs eagerly and returns each ``source`` with its ``archive`` path and number of ``records``.
    Record bytes and order are preserved, including duplicates. ``level`` is the gzip compression
    level. Multi-member inputs are supported and zero-byte files are skipped. A corrupt file leaves
    no output and fails the job with an error naming it. A rerun overwrites the job's own output.
    """
    target_dir = files.make_folder(spark, output_dir)

    def normalise_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [_normalise_file(source, target_dir, level)]
                )

    register_package_pickle_by_value()
    paths_df = spark.read.load(
        input_path, "binaryFile", recursiveFileLookup=True
    ).select("path")
    report_df = paths_df.mapInArrow(
        normalise_files, "source string, archive string, records bigint"
    )
    return stored(report_df, "normalised-archives")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all sidecar index files in ``archive_dir`` using ``INDEX_SCHEMA``."""
    index_df = spark.read.json(
        archive_dir, INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    prefix = F.lit(files.join(files.qualify_path(spark, archive_dir), ""))
    return index_df.withColumn("archive", F.concat(prefix, "archive"))


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    header = _read_header(stream)
    payload = stream.read(_parse_content_length(header))
    http_header = None
    if (_get_header_field(header, "content-type") or "").startswith("application/http"):
        raw_http_header, *body = _BLANK_LINE.split(payload, maxsplit=1)
        payload = b"".join(body)
        http_header = raw_http_header.decode(errors="replace")
    return {
        "warc_head": header.decode(errors="replace"),
        "http_head": http_header,
        "payload": payload,
    }


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for archive_path, archive_entries in groupby(entries, itemgetter("archive")):
        filesystem, resolved_path = files.resolve_arrow_path(archive_path)
        with io.BufferedReader(
            filesystem.open_input_file(resolved_path), _BUFFER_BYTES
        ) as stream:
            for entry in archive_entries:
                stream.seek(entry["offset"])
                record = zlib.decompress(stream.read(entry["length"]), _GZIP_WBITS)
                records.append(entry | _parse_record(record))
                if (
                    buffered_bytes := buffered_bytes + len(record)
                ) >= 8 * _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch and decompress only the records referenced by the given index entries.

    Returns ``archive``, ``offset``, ``warc_head``, ``http_head`` and ``payload``. For non-HTTP
    records, ``http_head`` is null and the payload is the entire content block. Entries with a null
    ``archive``, ``offset`` or ``length`` are skipped, and other input columns are ignored.
    """
    register_package_pickle_by_value()
    entries_df = index_df.select("archive", "offset", "length").dropna()
    sorted_df = entries_df.sortWithinPartitions("archive", "offset")
    return sorted_df.mapInArrow(_fetch_records, from_arrow_schema(_RECORD_SCHEMA))
