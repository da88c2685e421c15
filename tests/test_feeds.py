"""Tests for feeds, capture and query supervision. Sockets and brokers are mocked; no port is opened."""

import os
import time
from datetime import UTC
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from logweir.plans.addresses import monitor
from logweir.plans.addresses.sessions import PARTIAL_SESSION_SCHEMA, SessionConfig
from logweir.plans.audience import visitors
from logweir.plans.ingest.capture import start_capture
from logweir.plans.ingest.publish import publish_to_topic
from logweir.plans.urls import rankings
from logweir.plans.words import counts
from logweir.sources.tables import (
    LINES_SCHEMA,
    MESSAGES_SCHEMA,
    RECORDS_SCHEMA,
    TEXT_LINES,
)
from logweir.streaming import feeds
from logweir.streaming.feeds import (
    FileTimestampSource,
    ParquetFeed,
    SocketFeed,
    TextFolderFeed,
    TopicFeed,
    RunMode,
)
from logweir.streaming.output import LATE_TABLE, RESULTS_TABLE, Output
from logweir.streaming.replay import replay
from logweir.streaming.socket_source import LineReader, SocketLines
from logweir.streaming.supervise import await_termination, run_with_retries
from tests.support import (
    ManualFeed,
    as_lines,
    assert_matches_sql,
    at,
    log_line,
    make_messages_df,
    collect_sorted_rows,
    view,
    write_tables,
)


def scripted_reader(*connections: list) -> LineReader:
    """Build a reader whose connections each replay chunks or errors. ``None`` refuses to connect."""

    class FakeConnection:
        def __init__(self, script):
            self._script = iter(script)

        def recv(self, _size):
            response = next(self._script, BlockingIOError())
            if isinstance(response, Exception):
                raise response
            return response

        def close(self):
            pass

    class FakeLineReader(LineReader):
        remaining = list(connections)

        def connect(self):
            script = self.remaining.pop(0) if self.remaining else None
            if script is None:
                raise ConnectionRefusedError
            return FakeConnection(script)

    return FakeLineReader("peer.example", 9999)


def wait_until(condition, query, timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    try:
        while not condition():
            assert time.monotonic() < deadline
            query.awaitTermination(0.3)
    finally:
        query.stop()


def word_totals(output: Output) -> dict[str, int]:
    return dict(
        output.read(counts.WORD_COUNTS_SCHEMA).groupBy("word").sum("n").collect()
    )


def test_socket_reader_reassembles_lines_and_continues_seq_across_reconnects():
    reader = scripted_reader(
        [b"one\r", BlockingIOError(), b"\n\ntw\xc3", b"\xb6\rcut", b""],
        None,
        [b"\xff\n", ConnectionResetError()],
    )
    offset, batches = reader.initialOffset(), []
    for _ in range(4):
        rows, offset = reader.read(offset)
        batches.append([(seq, line) for seq, _, line in rows])
    assert batches == [
        [],
        [(0, "one"), (1, ""), (2, "tw\xf6"), (3, "cut")],
        [],
        [(4, "\ufffd")],
    ]


@pytest.fixture
def scripted_socket(spark, monkeypatch) -> SocketFeed:
    class ScriptedLines(SocketLines):
        def simpleStreamReader(self, schema):
            return reader

    reader = scripted_reader([b"a b\n", b""], None, [b"a\n"])
    monkeypatch.setattr(feeds, "SocketLines", ScriptedLines)
    return SocketFeed(spark, "peer.example", 9999)


def test_socket_feed_uses_builtin_spark_socket_source(spark):
    received = [("a b", at(1.5).replace(tzinfo=UTC))]
    mock_spark = Mock()
    mock_reader = mock_spark.readStream.format.return_value
    lines_df = spark.createDataFrame(received, "value string, timestamp timestamp")
    mock_reader.options.return_value.load.return_value = lines_df
    result_df = SocketFeed(mock_spark, "peer.example", 9999).rows()
    assert result_df.columns == ["seq", "ts", "line"]
    assert collect_sorted_rows(result_df, "ts", "line") == [(at(1.5), "a b")]
    mock_spark.readStream.format.assert_called_once_with("socket")
    mock_reader.options.assert_called_once_with(
        host="peer.example", port=9999, includeTimestamp=True
    )


def test_wall_clock_closes_windows_when_socket_is_idle(
    scripted_socket, output, monkeypatch
):
    monkeypatch.setattr(SocketFeed, "rows", SocketFeed.numbered_rows)
    query = counts.start_word_count(scripted_socket, output)
    wait_until(lambda: word_totals(output) == {"a": 2, "b": 1}, query)


def test_socket_capture_continues_seq_after_restart(scripted_socket, output):
    for total_lines in (2, 4):
        query = start_capture(scripted_socket, output)

        def is_committed(expected_count=total_lines, active_query=query):
            return (
                output.read(LINES_SCHEMA).count() == expected_count
                and not active_query.status["isTriggerActive"]
            )

        wait_until(is_committed, query)
    captured = collect_sorted_rows(output.read(LINES_SCHEMA), "ts", "seq", "line")
    assert [row[1:] for row in captured] == list(enumerate(["a b", "a"] * 2))


def test_folder_feed_reads_each_non_hidden_file_once(spark, output, tmp_path):
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    query = counts.start_word_count(TextFolderFeed(spark, str(input_dir)), output)
    (input_dir / "_work=1.txt").write_text("hidden")
    (input_dir / ".draft").write_bytes(b"\xef\xbb\xbfa b\r\na\rc")
    os.utime(input_dir / ".draft", (time.time() - 3_600,) * 2)
    (input_dir / ".draft").rename(input_dir / "with space.txt")
    wait_until(lambda: word_totals(output) == {"a": 2, "b": 1, "c": 1}, query)


def test_sliding_ranking_is_emitted_every_slide_without_new_input(
    spark, output, tmp_path
):
    input_dir = tmp_path / "logs"
    input_dir.mkdir()
    (input_dir / "access.log").write_text(log_line())
    query = rankings.start_top_urls(
        TextFolderFeed(spark, str(input_dir)), output, slide_seconds=2
    )
    wait_until(lambda: output.read(rankings.URL_RANKING_SCHEMA).count() >= 3, query)
    ranking = collect_sorted_rows(output.read(rankings.URL_RANKING_SCHEMA))
    assert {row[1:] for row in ranking} == {(1, "/", 1)}
    assert {
        (later[0] - earlier[0]).seconds for earlier, later in pairwise(ranking)
    } == {2}


def test_monitor_preserves_log_line_order_and_expires_idle_sessions(
    spark, output, tmp_path
):
    input_dir = tmp_path / "logs"
    input_dir.mkdir()
    (input_dir / "access.log").write_text(
        "\n".join(log_line(url=url) for url in ("/z", "/a", "/m"))
    )
    config = SessionConfig(tick_seconds=1, idle_seconds=2)
    query = monitor.start_traffic_monitor(
        TextFolderFeed(spark, str(input_dir)), output, rules=config
    )

    def has_expired() -> bool:
        snapshot = output.keyed_state(PARTIAL_SESSION_SCHEMA, "ip").latest()
        return snapshot.version > 0 and snapshot.rows.isEmpty()

    wait_until(has_expired, query)
    assert set(
        collect_sorted_rows(output.read(monitor.MONITOR_REPORT_SCHEMA), "clickstream")
    ) == {("/z /a /m",)}


def test_catch_up_counts_and_assigns_seq_to_renamed_file_with_old_mtime(
    spark, output, tmp_path
):
    input_dir = tmp_path / "watched"
    capture_output = Output(spark, str(tmp_path / "capture"))
    input_dir.mkdir()
    for name, run_mode in {
        "first": RunMode.CAUGHT_UP,
        "second": RunMode.DRAINED,
    }.items():
        (input_dir / ".draft").write_text(f"{name} 1\n{name} 2")
        if name == "second":
            os.utime(input_dir / ".draft", (time.time() - 30 * 86_400,) * 2)
        (input_dir / ".draft").rename(input_dir / name)
        feed = TextFolderFeed(spark, str(input_dir), until=run_mode)
        await_termination(counts.start_word_count(feed, output))
        await_termination(start_capture(feed, capture_output))
    assert word_totals(output) == {"first": 2, "second": 2, "1": 2, "2": 2}
    seq_by_line = dict(
        collect_sorted_rows(capture_output.read(LINES_SCHEMA), "line", "seq")
    )
    assert len(set(seq_by_line.values())) == 4
    assert (
        seq_by_line["first 1"] < seq_by_line["first 2"]
        and seq_by_line["second 1"] < seq_by_line["second 2"]
    )


def test_lagging_partition_rows_are_either_counted_or_written_to_late_table(
    spark, output, tmp_path
):
    input_dir = str(tmp_path / "topic")
    for now in range(100, 220, 20):
        lagged_views = [
            (now - lag, view("d", f"/{now}-{lag}")) for lag in (0, 15, 35, 45, 55, 90)
        ]
        make_messages_df(spark, lagged_views).coalesce(1).write.mode("append").parquet(
            input_dir
        )
    feed_options = {
        "until": RunMode.CAUGHT_UP,
        "lateness_seconds": 10,
        "bytes_per_trigger": 1,
    }
    for overrides in ({}, {"until": RunMode.DRAINED}):
        feed = ParquetFeed(
            spark, input_dir, MESSAGES_SCHEMA, **feed_options | overrides
        )
        await_termination(visitors.start_page_visitors(feed, output))
    counted_views = [
        view("d", page)
        for page, in collect_sorted_rows(
            output.read(visitors.PAGE_VISITORS_SCHEMA), "page"
        )
    ]
    late_views = [
        value
        for value, in collect_sorted_rows(
            output.read(MESSAGES_SCHEMA, LATE_TABLE), "msg_value"
        )
    ]
    assert counted_views and late_views
    assert sorted(zip(counted_views + late_views)) == collect_sorted_rows(
        spark.read.parquet(input_dir), "msg_value"
    )


def test_replay_writes_pre_epoch_rows_to_late_table(output, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", text_lines=as_lines([(-2e9, "old"), (0, "new")])
    )
    replay(counts.start_word_count, {TEXT_LINES.path(data_dir): LINES_SCHEMA}, output)
    assert word_totals(output) == {"new": 1}
    assert collect_sorted_rows(output.read(LINES_SCHEMA, LATE_TABLE), "line") == [
        ("old",)
    ]


def test_folder_feed_can_use_modification_time_as_event_time(spark, output, tmp_path):
    input_dir = tmp_path / "archive"
    input_dir.mkdir()
    for name, second in {"first": 0.5, "second": 7, ".hidden": 7}.items():
        (input_dir / name).write_text("a\n\n")
        os.utime(input_dir / name, (at(second).replace(tzinfo=UTC).timestamp(),) * 2)
    feed = TextFolderFeed(
        spark,
        str(input_dir),
        until=RunMode.DRAINED,
        file_time=FileTimestampSource.MODIFICATION,
    )
    assert feed.stored().count() == 4
    await_termination(counts.start_word_count(feed, output))
    assert collect_sorted_rows(output.read(counts.WORD_COUNTS_SCHEMA)) == [
        (at(1), "", 1),
        (at(1), "a", 1),
        (at(8), "", 1),
        (at(8), "a", 1),
    ]


def test_downstream_job_can_stream_from_capture_output(spark, output, tmp_path):
    ManualFeed(output, LINES_SCHEMA, start_capture).deliver((0, "a"), (4_000, "a b"))
    downstream_output = Output(spark, str(tmp_path / "follower"))
    capture_feed = ParquetFeed(
        spark, output.folder(RESULTS_TABLE), LINES_SCHEMA, until=RunMode.DRAINED
    )
    await_termination(counts.start_word_count(capture_feed, downstream_output))
    assert word_totals(downstream_output) == {"a": 2, "b": 1}


@pytest.mark.parametrize("has_stray_file", [False, True])
def test_capture_is_replayed_in_place_unless_it_has_uncommitted_files(
    output, tmp_path, has_stray_file
):
    ManualFeed(output, LINES_SCHEMA, start_capture).deliver((0, "a"), (9_000, "a b"))
    if has_stray_file:
        committed_file = next(
            Path(output.folder(RESULTS_TABLE)).glob("arrival_hour=*/part-*")
        )
        committed_file.with_name("part-uncommitted.parquet").write_bytes(
            committed_file.read_bytes()
        )
    downstream_output = Output(output.spark, str(tmp_path / "follower"))
    replay(
        counts.start_word_count,
        {output.folder(RESULTS_TABLE): LINES_SCHEMA},
        downstream_output,
    )
    assert word_totals(downstream_output) == {"a": 2, "b": 1}
    assert Path(downstream_output.folder("replay-0")).exists() == has_stray_file


def test_topic_feed_subscribes_and_projects_kafka_records(spark):
    kafka_df = spark.createDataFrame(
        [(None, b"caf\xc3\xa9\xff", "shop", 3, 2**40, at(1.5).replace(tzinfo=UTC), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    mock_spark = Mock()
    mock_reader = mock_spark.readStream.format.return_value
    mock_reader.options.return_value.load.return_value = kafka_df
    feed = TopicFeed(
        mock_spark,
        "a:9092",
        "shop",
        messages_per_trigger=5,
        options={"startingOffsets": "latest"},
    )
    assert collect_sorted_rows(feed.rows()) == [
        (3, 2**40, at(1.5), None, "caf\xe9\ufffd")
    ]
    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert mock_reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "shop",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 5,
    }


def test_publish_to_topic_writes_values_without_keys(spark, monkeypatch):
    sent = {}

    def fake_format(writer, source):
        sent.update(source=source, rows=[row.asDict() for row in writer._df.collect()])
        return mock_writer

    mock_writer = Mock()
    monkeypatch.setattr(DataFrameWriter, "format", fake_format)
    records_df = spark.createDataFrame(
        [(1, None, "r", "sale", "v", "/", None)], RECORDS_SCHEMA
    )
    publish_to_topic(records_df, "a:9092", "shop")
    assert sent == {"source": "kafka", "rows": [{"value": ",r,sale,v,/,\n"}]}
    options = mock_writer.options.call_args.kwargs
    assert options == {"kafka.bootstrap.servers": "a:9092", "topic": "shop"}
    mock_writer.options.return_value.save.assert_called_once()


def test_rate_limit_and_wall_clock_are_mutually_exclusive(spark, tmp_path):
    feed = ParquetFeed(
        spark, str(tmp_path), LINES_SCHEMA, wall_clock=True, bytes_per_trigger=1
    )
    with pytest.raises(ValueError, match="rate limit"):
        feed.rows()


def test_replay_delivers_batches_in_order_and_resumes_after_crash(
    spark, awkward_dir, output
):
    stats_by_batch = {}

    def start_query(source, output):
        def record_batch_stats(batch_df, batch_id):
            is_retry = batch_id in stats_by_batch
            stats_by_batch[batch_id] = batch_df.agg(
                F.min("ts"), F.max("ts"), F.count("*")
            ).first()
            if batch_id == 1 and not is_retry:
                raise OSError("made-up crash")

        return output.start(
            source.rows().writeStream.foreachBatch(record_batch_stats),
            source.trigger(1),
        )

    tables = {TEXT_LINES.path(awkward_dir): LINES_SCHEMA}
    with pytest.raises(StreamingQueryException):
        replay(start_query, tables, output)
    replay(start_query, tables, output)
    batch_stats = list(stats_by_batch.values())
    assert len(batch_stats) > 2
    assert all(earlier[1] < later[0] for earlier, later in pairwise(batch_stats))
    assert (
        sum(row_count for _, _, row_count in batch_stats)
        == TEXT_LINES.read(spark, awkward_dir).count()
    )


def test_replay_is_idempotent(awkward_dir, output):
    for _ in range(2):
        replay(
            counts.start_word_count,
            {TEXT_LINES.path(awkward_dir): LINES_SCHEMA},
            output,
        )
    result = output.read(counts.WORD_COUNTS_SCHEMA).toArrow()
    assert_matches_sql(result, awkward_dir, "word_count_stream")


@pytest.mark.parametrize("outages, recovers", [(2, True), (3, False)])
def test_failed_query_is_retried_up_to_max_attempts(
    spark, awkward_dir, output, outages, recovers
):
    sink = Mock(side_effect=[ConnectionError("made-up outage")] * outages + [None])
    feed = ParquetFeed(
        spark, TEXT_LINES.path(awkward_dir), LINES_SCHEMA, until=RunMode.CAUGHT_UP
    )

    def run_job():
        writer = feed.rows().writeStream.foreachBatch(sink)
        run_with_retries(
            lambda: output.start(writer, feed.trigger(1)), 3, first_pause_seconds=0
        )

    if recovers:
        run_job()
    else:
        pytest.raises(StreamingQueryException, run_job)
    assert sink.call_count == 3
