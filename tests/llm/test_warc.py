"""Test WARC processing. All archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import random
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from logweir.llm import warc
from logweir.llm.warc_records import (
    RECORD_END,
    extract_header_field,
    page_id_of,
    build_page_records,
)
from tests.support import collect_sorted_rows

BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 9\r\n\r\n",
    random.Random(0).randbytes(3 << 20),
    b"",
]


def record(record_id: int, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
    )
    return (
        f"{header}content-length:  {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


RECORDS = [record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def normalise_and_read_index(spark, base_dir: Path, sources: dict[str, bytes]):
    (base_dir / "in").mkdir(exist_ok=True)
    for name, content in sources.items():
        (base_dir / "in" / name).parent.mkdir(exist_ok=True)
        (base_dir / "in" / name).write_bytes(content)
    report = warc.normalise_archives(
        spark, str(base_dir / "in"), str(base_dir / "out 100%")
    )
    return report, warc.read_index(spark, str(base_dir / "out 100%"))


def test_each_record_is_written_as_one_gzip_member_at_its_indexed_offset(
    spark, tmp_path
):
    stream = b"".join(RECORDS)
    sources = {
        "a/crawl 1%.warc.gz": gzip.compress(stream),
        "b/crawl 1%.warc.gz": gzip.compress(stream[:50]) + gzip.compress(stream[50:]),
        "no-records.warc.gz": gzip.compress(b""),
    }
    for _ in range(2):
        report, index = normalise_and_read_index(spark, tmp_path, sources)
    assert collect_sorted_rows(report, "records") == [(0,), (4,), (4,)]
    assert len(list((tmp_path / "out 100%").iterdir())) == 6
    entries = collect_sorted_rows(index, "archive", "offset", "length", "record_id")
    for (archive, offset, length, record_id), expected in zip(
        entries, RECORDS * 2, strict=True
    ):
        content = Path(archive.removeprefix("file:")).read_bytes()
        decompressor = zlib.decompressobj(31)
        assert decompressor.decompress(content[offset : offset + length]) == expected
        assert (
            decompressor.eof
            and not decompressor.unused_data
            and record_id.encode() in expected
        )
        assert gzip.decompress(content) == stream

    selected_df = warc.read_records(
        index.filter("record_id = '<urn:test:1>'").repartition(2)
    )
    assert (
        collect_sorted_rows(selected_df, "http_head", "payload")
        == [(None, BLOCKS[1])] * 2
    )


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(RECORDS[1] * 3)[:-12],
        gzip.compress(RECORDS[1][:-9]),
        gzip.compress(RECORDS[1] + b"stray\r\n\r\n"),
        gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n"),
        RECORDS[1],
    ],
    ids=["cut-stream", "cut-record", "stray-text", "no-length", "not-gzip"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, content
):
    with pytest.raises(PythonException, match="damaged.warc.gz"):
        normalise_and_read_index(spark, tmp_path, {"damaged.warc.gz": content})
    assert not list((tmp_path / "out 100%").iterdir())


def test_empty_input_directory_yields_no_records(spark, tmp_path):
    report, index = normalise_and_read_index(spark, tmp_path, {})
    assert report.isEmpty() and warc.read_records(index).isEmpty()


def test_edge_case_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    min_size_html = "\xe9" * 50
    undersized_html = "x" * 99
    large_html = "<p>\r\n\r\n\x00" * 300_000
    expected = [
        (-7, min_size_html, None),
        (-7, min_size_html, None),
        (3, min_size_html, -7),
        (None, min_size_html, -7),
        (4, undersized_html, None),
        (5, undersized_html, None),
        (6, None, None),
        (7, "", None),
        (8, large_html, None),
        (9, large_html, 8),
    ]
    urls = [None, "", "http://made-up.example/a b\r\nContent-Length: 0"]
    rows = [
        (page_id, urls[i % 3], html) for i, (page_id, html, _) in enumerate(expected)
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    pages = pages.withColumns(
        dict.fromkeys(["digest", "payload", "record"], F.lit("clashing"))
    )
    page_records = build_page_records(pages, "2024-01-01T00:00:00Z").collect()
    stream = b"".join(row.record + RECORD_END.encode() for row in page_records)
    _, index = normalise_and_read_index(
        spark, tmp_path, {"pages.warc.gz": gzip.compress(stream)}
    )

    fields = ["WARC-Record-ID", "WARC-Refers-To", "WARC-Type", "WARC-Payload-Digest"]
    record_id_col, refers_to_col, *other_cols = [
        extract_header_field("warc_head", name) for name in fields
    ]
    actual_df = warc.read_records(index).select(
        *map(page_id_of, [record_id_col, refers_to_col]), *other_cols, "payload"
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        (
            page_id,
            refers_to,
            "revisit" if refers_to else "response",
            "sha256:" + hashlib.sha256((html or "").encode()).hexdigest(),
            b"" if refers_to else (html or "").encode(),
        )
        for page_id, html, refers_to in expected
    )
