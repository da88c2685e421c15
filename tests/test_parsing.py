"""Tests for source parsing. All lines and messages are synthetic, and many are malformed."""

import re
import time
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.text import split_fields
from logweir.sources import access_log, activity, page_views
from logweir.sources.access_log import INVALID
from logweir.sources.tables import RECORDS_SCHEMA
from logweir.sources.text import words
from tests.support import (
    at,
    make_lines_df,
    log_line,
    make_messages_df,
    collect_sorted_rows,
)


def parse_lines(spark, parser, lines, *columns):
    parsed_df = parser(make_lines_df(spark, [(0, line) for line in lines]))
    return [row[1:] for row in collect_sorted_rows(parsed_df, "seq", *columns)]


def parse_messages(spark, parser, values, *columns):
    parsed_df = parser(make_messages_df(spark, [(0, value) for value in values]))
    return [row[1:] for row in collect_sorted_rows(parsed_df, "msg_offset", *columns)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text("ab ,\t\n", max_size=6), min_size=20), st.sampled_from(" ,\t"))
def test_split_fields_drops_only_trailing_empty_fields(spark, texts, delimiter):
    def expected_fields(text):
        fields = text.split(delimiter)
        while text and fields and not fields[-1]:
            fields.pop()
        return fields

    def split_lines(lines_df):
        return lines_df.withColumn("pieces", split_fields(F.col("line"), delimiter))

    assert parse_lines(spark, split_lines, texts, "pieces") == [
        (expected_fields(text),) for text in texts
    ]


def test_words_preserves_case_and_non_trailing_empty_tokens(spark):
    lines_df = make_lines_df(
        spark, [(0, "A  b "), (0, ""), (0, "  "), (0, None), (0, " x\ty")]
    )
    assert collect_sorted_rows(words(lines_df), "seq", "word") == [
        (0, ""),
        (0, "A"),
        (0, "b"),
        (1, ""),
        (4, ""),
        (4, "x\ty"),
    ]


def test_hits_returns_one_row_per_line(spark):
    valid_line = log_line("10.0.0.1", "/a?x=1")
    expected = {
        valid_line: ("10.0.0.1", "/a?x=1"),
        valid_line.replace("HTTP/1.1", "HTTP/1.1 "): ("10.0.0.1", "/a?x=1"),
        valid_line.replace(" HTTP/1.1", ""): ("10.0.0.1", INVALID),
        valid_line + valid_line: ("10.0.0.1", "/a?x=1"),
        log_line("999.0.0.2", ""): ("999.0.0.2", ""),
        log_line("", "/$1\\"): (None, "/$1\\"),
        log_line("host.example"): (INVALID, INVALID),
        log_line(agent="a\u2028b"): (INVALID, INVALID),
        valid_line.rsplit(' "-"', 1)[0]: (INVALID, INVALID),
        valid_line + "\n": (INVALID, INVALID),
        "": (INVALID, INVALID),
        None: (INVALID, INVALID),
    }
    assert parse_lines(spark, access_log.hits, expected, "ip", "url") == list(
        expected.values()
    )


def test_access_log_parser_matches_reference_regex(spark):
    pattern = (
        r"(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) \[(ANY+?)\] "
        r'"(ANY*?)" (\d{3}) (\S+) "(ANY*?)" "(ANY*?)"'
    ).replace("ANY", "[^\n\r\x85\u2028\u2029]")
    base_line = log_line(url="/a", uid="u", referer="r", agent="a b")
    edits = [
        "",
        " ",
        '"',
        "[",
        "]",
        "7",
        "!",
        "\t",
        "\xe9",
        "\x85",
        '] "',
        '" "',
        '" 404 \x85 "',
    ]
    lines = [
        line[:position] + edit + line[position + num_removed :]
        for line in (base_line, base_line * 2)
        for position in range(len(line) + 1)
        for edit in edits
        for num_removed in (0, 1)
    ]

    def expected_fields(line):
        match = re.fullmatch(pattern, line, re.ASCII)
        if not match:
            return (None,) * 7 + (INVALID,)
        ip, client, uid, _, request, status, _, referer, agent = match.groups()
        parts = request.rstrip(" ").split(" ")
        url = parts[1] if len(parts) == 3 else INVALID
        return ip, client, uid, request, int(status), referer, agent, url

    columns = ["ip", "client", "uid", "request", "status", "referer", "agent", "url"]
    assert parse_lines(spark, access_log.parse, lines, *columns) == list(
        map(expected_fields, lines)
    )


def test_hundreds_of_concatenated_lines_are_rejected_quickly(spark):
    start_time = time.monotonic()
    assert parse_lines(
        spark, access_log.parse, [log_line() * 400 + "x"], "is_valid"
    ) == [(False,)]
    assert time.monotonic() - start_time < 30


def test_unparseable_timestamp_is_null_and_line_stays_valid(spark):
    expected = {
        "01/Jun/2024:04:43:36 +0530": datetime(2024, 5, 31, 23, 13, 36),
        "10/Mar/2024:02:30:00 +0000": datetime(2024, 3, 10, 2, 30),
        "29/Feb/2024:23:59:59 -0400": datetime(2024, 3, 1, 3, 59, 59),
        "29/Feb/2023:00:00:00 +0000": None,
        "01/JUN/2024:00:00:00 +0000": None,
        "1/Jun/2024:00:00:00 +0000": None,
        "01/Jun/2024:24:00:00 +0000": None,
        "01/Jun/2024:00:00:60 +0000": None,
        "01/Jun/2024:00:00:00 +0060": None,
        "01/Jun/2024:00:00:00": None,
    }
    lines = [f'10.0.0.1 - - [{raw_ts}] "" 200 1 "" ""' for raw_ts in expected]
    parsed = parse_lines(spark, access_log.parse, lines, "is_valid", "log_ts")
    assert parsed == [(True, log_ts) for log_ts in expected.values()]


def test_response_size_requires_one_to_eighteen_digits(spark):
    expected = {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "1" * 19: None,
        "-": None,
        "+5": None,
        "1.0": None,
    }
    lines = [log_line(size=size) for size in expected]
    parsed = parse_lines(spark, access_log.parse, lines, "is_valid", "bytes")
    assert parsed == [(True, size) for size in expected.values()]


def test_page_views_require_at_least_four_fields(spark):
    expected = {
        "t\td\tx\tp\textra": ("d", "p", None),
        "t\t\tx\t\textra": ("", "", None),
        "t\td\tx\tp\n": ("d", "p\n", None),
        "t\td\tx\t": ("d", None, "too_few_fields"),
        None: (None, None, "null_value"),
    }
    parsed = parse_messages(
        spark, page_views.parse, expected, "device", "page", "reason"
    )
    assert parsed == list(expected.values())


def test_activity_events_require_exactly_six_fields(spark):
    expected = {
        "t,r,sale,v,g,p\n": ("p", None),
        "t,r,sale,v,g,p,,": ("p", None),
        "t,r,sale,v,g,\n": ("", None),
        "t,r,sale,v,g,p\r\n": ("p\r", None),
        "t,r,sale,v,g,p\n\n": ("p\n", None),
        "t,r,sale,v,g,": (None, "too_few_fields"),
        't,"r,1",sale,v,g,p': ("g", "too_many_fields"),
        "": (None, "too_few_fields"),
        None: (None, "null_value"),
    }
    parsed = parse_messages(spark, activity.parse, expected, "product", "reason")
    assert parsed == list(expected.values())


def test_encoded_records_decode_to_expected_fields(spark):
    records = [
        (1, at(309.007_9), "mail", "sale", "v", "/", "p"),
        (2, at(13 * 3_600 + 0.25), None, "page_view", "w", "/a", None),
    ]
    decoded_df = activity.events(
        activity.encode(spark.createDataFrame(records, RECORDS_SCHEMA))
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, "2024-01-01 12:05:09.7", "mail", "sale", "v", "/", "p"),
        (2, "2024-01-01 01:00:00.250", "", "page_view", "w", "/a", ""),
    ]


def test_timestamp_arithmetic_ignores_dst_and_floors_before_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2024, 11, 3, 1, 30),
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "ts timestamp_ntz").select(
        clock.from_instant(clock.to_instant("ts")).alias("there_and_back"),
        clock.interval_end("ts", 5).alias("tick"),
        clock.format_hour("ts").alias("hour"),
    )
    assert collect_sorted_rows(df) == [
        (ts, ts.replace(tzinfo=UTC).timestamp() // 5 * 5 + 5, f"{ts:%Y-%m-%dT%H}")
        for ts in timestamps
    ]
