"""Tests for streaming jobs: window closing, restarts, crash recovery, expiry and console output."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logweir.functions.clock import interval_end
from logweir.plans.addresses import changes, monitor
from logweir.plans.addresses.sessions import SessionConfig
from logweir.plans.audience import loyalty, reach, visitors
from logweir.plans.ingest import typed_tables
from logweir.plans.shop import adhoc, carts, visitor_activity, visits
from logweir.plans.traffic import status
from logweir.plans.urls import heavy_hitters, logged_minutes, rankings
from logweir.plans.words import counts, resumable, totals
from logweir.sources import activity
from logweir.sources.tables import ACCESS_LINES, LINES_SCHEMA, MESSAGES_SCHEMA
from logweir.storage.keyed import KeyedTable
from logweir.storage.tables import SnapshotTable
from logweir.streaming.console import Preview
from logweir.streaming.feeds import RunMode
from logweir.streaming.output import LATE_TABLE, RESULTS_TABLE
from tests.support import (
    ManualFeed,
    as_lines,
    as_messages,
    assert_matches_sql,
    at,
    event,
    log_line,
    make_messages_df,
    collect_sorted_rows,
    view,
)


def count_state_keys(output) -> int:
    """Return the number of keys in the state store of a job's checkpoint."""
    return (
        output.spark.read.format("statestore").load(output.folder("checkpoint")).count()
    )


def test_window_is_emitted_after_watermark_and_late_rows_go_to_late_table(output):
    feed = ManualFeed(output, LINES_SCHEMA, counts.start_word_count, batch_seconds=5)
    feed.deliver((0, "a b"), (5, "a"))
    assert output.read(counts.WORD_COUNTS_SCHEMA).isEmpty()
    feed.deliver((5.001, None))
    assert collect_sorted_rows(output.read(counts.WORD_COUNTS_SCHEMA)) == [
        (at(5), "a", 1),
        (at(5), "b", 1),
    ]
    feed.deliver((1, "late"), (6, "a"))
    assert collect_sorted_rows(output.read(LINES_SCHEMA, LATE_TABLE), "ts", "line") == [
        (at(1), "late")
    ]
    feed.drain()
    assert collect_sorted_rows(output.read(counts.WORD_COUNTS_SCHEMA))[2:] == [
        (at(10), "a", 2)
    ]
    assert count_state_keys(output) == 0


def test_preview_prints_up_to_ten_rows_per_batch_and_state_snapshot(output, capsys):
    feed = ManualFeed(
        replace(output, preview=Preview.ALL), LINES_SCHEMA, totals.start_word_totals
    )
    feed.deliver(
        (0, "z z " + " ".join("abcdefghijkl")), (5, "\x1b z"), (11, "still-open")
    )
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines[:2] == [
        "--- word counts at 2024-01-01 00:00:05 ---",
        "word='z'  n=2  total=2",
    ]
    assert stdout_lines[11:16] == [
        "--- word counts at 2024-01-01 00:00:10 ---",
        r"word='\x1b'  n=1  total=1",
        "word='z'  n=1  total=3",
        "--- word state at 2024-01-01 00:00:05 ---",
        "word='z'  total=2",
    ]
    assert stdout_lines[25:29] == [
        "--- word state at 2024-01-01 00:00:10 ---",
        "word='z'  total=3",
        r"word='\x1b'  total=1",
        "word='a'  total=1",
    ]
    assert len(stdout_lines) == 36


def test_resumed_word_count_reads_only_new_lines(output):
    def count_input_rows(query) -> int:
        return sum(progress.numInputRows for progress in query.recentProgress)

    feed = ManualFeed(output, LINES_SCHEMA, resumable.start_lifetime_word_count)
    assert count_input_rows(feed.deliver((0, "a a"), (1, "b"))) == 2
    assert count_input_rows(feed.deliver((2, "a"))) == 1
    assert count_input_rows(feed.run()) == 0
    assert collect_sorted_rows(resumable.read_lifetime_totals(output)) == [
        ("a", 3),
        ("b", 1),
    ]


@pytest.mark.parametrize("committed", [False, True])
def test_words_are_counted_exactly_once_after_mid_trigger_crash(
    output, monkeypatch, committed
):
    original_commit = SnapshotTable.commit

    def failing_commit(*args, **kwargs):
        if committed:
            original_commit(*args, **kwargs)
        raise OSError("made-up crash")

    feed = ManualFeed(output, LINES_SCHEMA, totals.start_word_state_export)
    feed.deliver((0, "a a b"), (6, "a"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "commit", failing_commit)
        feed.deliver((11, "a c"))
    feed.run()
    feed.drain()
    result_df = output.read(totals.WORD_BATCHES_SEEN_SCHEMA).filter("word = 'a'")
    assert collect_sorted_rows(result_df, "batches_seen", "n") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    assert collect_sorted_rows(totals.read_latest_export(output)) == [
        (at(15), "a 3"),
        (at(15), "b 1"),
        (at(15), "c 1"),
    ]
    assert len(list(Path(output.folder("export")).glob("as_of=*"))) == 3


def test_state_export_is_empty_when_input_has_no_words(output):
    ManualFeed(output, LINES_SCHEMA, totals.start_word_state_export).deliver(
        (0, None), (9, "  ")
    )
    assert totals.read_latest_export(output).isEmpty()


def test_top_words_does_not_duplicate_state_across_overlapping_windows(output):
    query = ManualFeed(output, LINES_SCHEMA, counts.start_top_words).deliver(
        (0, "a b"), (1, "a"), (60, None)
    )
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    assert sum(op.numRowsUpdated for op in state_operators) == 2
    assert output.read(counts.TOP_WORDS_SCHEMA).count() == 8


def test_top_words_closes_unaligned_windows_without_new_words_and_counts_edge_cases(
    output,
):
    def read_ranking():
        return collect_sorted_rows(output.read(counts.TOP_WORDS_SCHEMA))

    lines = as_lines([(1, "b a"), (7, "c  c "), (7, ""), (8, "  "), (10.001, None)])
    feed = ManualFeed(
        output,
        LINES_SCHEMA,
        counts.start_top_words,
        window_seconds=25,
        slide_seconds=10,
        top=2,
    )
    feed.deliver_rows([*lines, lines[0]])
    assert read_ranking() == [(at(5), 1, "a", 2, 0.5), (at(5), 2, "b", 2, 0.5)]
    feed.deliver((9, "late late late"), (25, None))
    assert read_ranking()[2:] == [(at(15), 1, "", 2, 0.25), (at(15), 2, "a", 2, 0.25)]
    feed.drain()
    assert read_ranking()[4:] == [(at(25), 1, "", 2, 0.25), (at(25), 2, "a", 2, 0.25)]
    assert collect_sorted_rows(output.read(LINES_SCHEMA, LATE_TABLE), "line") == [
        ("late late late",)
    ]
    assert output.state("word string").latest().rows.isEmpty()


@pytest.mark.parametrize("committed", [False, True])
def test_top_words_counts_panes_exactly_once_after_crash(
    output, monkeypatch, committed
):
    original_commit = SnapshotTable.commit

    def failing_commit(*args, **kwargs):
        if committed:
            original_commit(*args, **kwargs)
        raise OSError("made-up crash")

    feed = ManualFeed(output, LINES_SCHEMA, counts.start_top_words, window_seconds=10)
    feed.deliver((0, "a"), (6, "a a"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "commit", failing_commit)
        feed.deliver((11, None))
    feed.run()
    feed.drain()
    assert collect_sorted_rows(
        output.read(counts.TOP_WORDS_SCHEMA), "window_end", "n"
    ) == [
        (at(5), 1),
        (at(10), 3),
        (at(15), 2),
    ]


def test_incremental_results_match_backfill_for_unaligned_windows(spark, output):
    batches = [
        [
            (1, event("sale", "a")),
            (7, event("page_view", "a")),
            (12, event("wish", "b")),
        ],
        [(14, event("sale", "a")), (31, "rejected, but it moves the clock")],
        [(200, event("add_to_cart", "b"))],
    ]
    durations = {"window_seconds": 25, "slide_seconds": 10}
    feed = ManualFeed(
        output, MESSAGES_SCHEMA, visitor_activity.start_visitor_activity, **durations
    )
    for batch in batches:
        feed.deliver(*batch)
    feed.deliver((2, event("sale", "too-late")))
    feed.drain()
    messages_df = make_messages_df(
        spark, [message for batch in batches for message in batch]
    )
    expected_df = visitor_activity.compute_sliding_activity(messages_df, **durations)
    assert collect_sorted_rows(
        output.read(visitor_activity.VISITOR_ACTIVITY_SCHEMA)
    ) == collect_sorted_rows(expected_df)
    assert output.state("visitor string").latest().rows.isEmpty()


def test_top_urls_retains_zero_count_urls_with_bounded_state(output):
    feed = ManualFeed(
        output,
        LINES_SCHEMA,
        rankings.start_top_urls,
        window_seconds=10,
        top=2,
        keep_zero=True,
    )
    feed.deliver(
        *[(0, log_line(url=f"/{name}")) for name in "dcbae"], (35, log_line(url="/z"))
    )
    assert collect_sorted_rows(output.state("url string").latest().rows) == [
        ("/a",),
        ("/b",),
    ]
    feed.drain()
    assert collect_sorted_rows(output.read(rankings.URL_RANKING_SCHEMA)) == [
        (at(10), 1, "/a", 1),
        (at(10), 2, "/b", 1),
        (at(20), 1, "/a", 0),
        (at(20), 2, "/b", 0),
        (at(30), 1, "/a", 0),
        (at(30), 2, "/b", 0),
        (at(40), 1, "/z", 1),
        (at(40), 2, "/a", 0),
    ]


def test_monitor_retains_idle_ips_until_expiry(output):
    def read_report():
        return collect_sorted_rows(
            monitor.read_latest_report(output), "rank", "ip", "visits", "clickstream"
        )

    first_twenty_urls = " ".join(f"/{n}" for n in range(20))
    feed = ManualFeed(output, LINES_SCHEMA, monitor.start_traffic_monitor)
    feed.deliver(*[(n / 10, log_line("10.0.0.1", f"/{n}")) for n in range(1, 25)])
    feed.deliver((1_804, log_line("", "/other")), (0, log_line("10.0.0.1", "/0")))
    assert read_report() == [
        (1, "10.0.0.1", 25, first_twenty_urls),
        (2, None, 1, "/other"),
    ]
    feed.deliver((1_805, log_line("", "/again")))
    assert read_report() == [(1, None, 2, "/other /again")]
    feed.deliver((1_806, log_line("10.0.0.1", "/back")))
    feed.run()
    assert collect_sorted_rows(monitor.read_active_sessions(output)) == [
        (None, at(1_804), at(1_810), 2, "/other /again"),
        ("10.0.0.1", at(1_806), at(1_810), 1, "/back"),
    ]


def test_change_log_emits_expired_sessions_and_evicts_their_state(output):
    config = SessionConfig(idle_seconds=60, clickstream_length=2)
    feed = ManualFeed(output, LINES_SCHEMA, changes.start_address_changes, rules=config)
    feed.deliver((0, log_line("10.0.0.1", "/a")), (1, log_line("10.0.0.2", "/x")))
    feed.deliver((2, log_line("10.0.0.1", "/b")), (3, log_line("10.0.0.1", "/c")))
    feed.deliver((65, log_line("10.0.0.1", "/d")))
    feed.drain()
    assert collect_sorted_rows(output.read(changes.IP_CHANGES_SCHEMA)) == [
        (at(5), "10.0.0.1", False, 3, "/a /b"),
        (at(5), "10.0.0.2", False, 1, "/x"),
        (at(70), "10.0.0.1", False, 1, "/d"),
        (at(70), "10.0.0.1", True, 3, "/a /b"),
        (at(70), "10.0.0.2", True, 1, "/x"),
    ]
    assert collect_sorted_rows(monitor.read_active_sessions(output), "ip") == [
        ("10.0.0.1",)
    ]


def test_change_log_counts_late_line_in_next_open_tick(output):
    feed = ManualFeed(output, LINES_SCHEMA, changes.start_address_changes)
    feed.deliver((0, log_line(url="/a")), (21, log_line(url="/b")))
    feed.deliver((1, log_line(url="/late")))
    feed.drain()
    change_rows = collect_sorted_rows(
        output.read(changes.IP_CHANGES_SCHEMA), "tick", "clickstream"
    )
    assert change_rows == [(at(5), "/a"), (at(25), "/a /late /b")]


def test_change_log_buffers_invalid_and_duplicate_lines_until_tick_closes(output):
    first_row, second_row = as_lines(
        [(7, log_line("", "/b")), (6, log_line("", "/c"))], 10
    )
    feed = ManualFeed(output, LINES_SCHEMA, changes.start_address_changes)
    feed.deliver_rows(
        [*as_lines([(0, log_line("", "/a")), (6, None), (6, "")]), first_row]
    )
    assert collect_sorted_rows(output.read(changes.IP_CHANGES_SCHEMA)) == [
        (at(5), None, False, 1, "/a")
    ]
    feed.deliver_rows([first_row])
    feed.deliver_rows([second_row], RunMode.DRAINED)
    assert collect_sorted_rows(output.read(changes.IP_CHANGES_SCHEMA))[1:] == [
        (at(10), None, False, 4, "/a /c /b /b"),
        (at(10), "InvalidLogFound", False, 2, "InvalidLogFound InvalidLogFound"),
    ]


@pytest.mark.parametrize("is_flood", [False, True])
def test_change_log_shuffles_hits_once_but_limits_hot_keys_first(
    output, monkeypatch, capsys, is_flood
):
    original_update = KeyedTable.update
    updated_ips = []

    def explain_and_update(table, previous, updated_keys, updates_df, *args, **kwargs):
        updates_df.explain()
        updated_ips.extend(collect_sorted_rows(updated_keys.rows))
        return original_update(
            table, previous, updated_keys, updates_df, *args, **kwargs
        )

    monkeypatch.setattr(KeyedTable, "update", explain_and_update)
    hits = [(0 if is_flood else 5 * n, log_line()) for n in range(400)]
    ManualFeed(output, LINES_SCHEMA, changes.start_address_changes).deliver(*hits)
    plan = capsys.readouterr().out
    assert bool(re.search("Join .* Inner", plan)) == is_flood
    assert bool(re.search("WindowGroupLimit .* Partial", plan)) == is_flood
    assert updated_ips == [("10.0.0.1",)]


def test_device_counts_as_new_when_first_window_spans_triggers(output):
    feed = ManualFeed(output, MESSAGES_SCHEMA, loyalty.start_new_and_returning)
    feed.deliver((0, view("a", "/")), (61, view("b", "/")))
    assert collect_sorted_rows(output.state("device string").latest().rows) == [("b",)]
    feed.deliver((62, view("b", "/")), (63, view("a", "/")), (90_000, view("a", "/")))
    feed.drain()
    assert collect_sorted_rows(output.read(loyalty.DEVICE_COUNTS_SCHEMA)) == [
        (at(60), 1, 0, 1),
        (at(120), 1, 1, 2),
        (at(90_060), 0, 1, 2),
    ]


def test_top_urls_backfill_can_retain_zero_count_urls(spark, awkward_dir):
    ranking_df = rankings.top_urls(
        ACCESS_LINES.read(spark, awkward_dir), keep_zero=True
    )
    assert_matches_sql(ranking_df.toArrow(), awkward_dir, "top_urls_keep_zero_stream")


def test_activity_table_accepts_late_messages_and_deduplicates_redeliveries(
    spark, output
):
    late_view, sale, malformed, next_day_sale = as_messages(
        [
            (0, event("page_view")),
            (1, event("sale")),
            (2, "too,short"),
            (90_000, event("sale")),
        ]
    )
    feed = ManualFeed(output, MESSAGES_SCHEMA, typed_tables.start_activity_table)
    feed.deliver_rows([sale, sale, malformed, next_day_sale])
    feed.deliver_rows([sale, malformed, late_view])
    assert collect_sorted_rows(
        typed_tables.read_activity_table(output), "msg_offset"
    ) == [(0,), (1,), (3,)]
    rejected_df = typed_tables.read_rejected_messages(
        spark, output.folder(RESULTS_TABLE)
    )
    assert collect_sorted_rows(rejected_df, "msg_value") == [("too,short",)]


def test_cart_adds_stay_pending_until_timeout_across_restarts(output):
    def read_abandoned_products():
        return collect_sorted_rows(output.read(carts.ABANDONED_CARTS_SCHEMA), "product")

    cart_adds = as_messages(
        [(0, event("add_to_cart", product=name)) for name in ("bought", "left")]
    )
    feed = ManualFeed(output, MESSAGES_SCHEMA, carts.start_abandoned_carts)
    feed.deliver_rows(cart_adds)
    feed.deliver((1_800, event("sale", product="bought")))
    assert read_abandoned_products() == []
    feed.deliver((1_800.000_001, event("sale", product="left")))
    feed.deliver_rows(cart_adds)
    assert read_abandoned_products() == [("left",)]
    assert collect_sorted_rows(output.read("product string", LATE_TABLE)) == [
        ("bought",),
        ("left",),
    ]


def test_visit_summary_is_emitted_once_after_visit_ends(output):
    feed = ManualFeed(output, MESSAGES_SCHEMA, visits.start_visit_summaries)
    feed.deliver((0, event("page_view", page="/landing", referrer="mail")))
    feed.deliver((1_800, event("sale")))
    assert output.read(visits.VISIT_SUMMARIES_SCHEMA).isEmpty()
    feed.deliver((3_601, event("page_view")))
    assert collect_sorted_rows(output.read(visits.VISIT_SUMMARIES_SCHEMA)) == [
        ("v", at(0), at(1_800), "mail", "/landing", 1, 0, 1, 2)
    ]


def test_future_timestamp_does_not_make_on_time_lines_late(output):
    feed = ManualFeed(output, LINES_SCHEMA, logged_minutes.start_logged_url_counts)
    feed.deliver(
        (179, log_line(logged=10**9)), (179, log_line(logged=299)), (179, None)
    )
    feed.deliver((179, log_line(logged=59)), (180, log_line(logged=59)))
    feed.drain()
    assert collect_sorted_rows(output.read(logged_minutes.URL_COUNTS_SCHEMA)) == [
        (at(60), "/", 1),
        (at(300), "/", 1),
    ]
    assert collect_sorted_rows(logged_minutes.read_excluded_lines(output), "seq") == [
        (0,),
        (2,),
        (4,),
    ]


def test_error_alert_is_emitted_once_across_restarts(output):
    feed = ManualFeed(
        output, LINES_SCHEMA, status.start_error_alerts, window_seconds=120
    )
    feed.deliver(*[(n, log_line(status=500 if n < 2 else 200)) for n in range(14)])
    feed.deliver((20, log_line(status=599)), (70, log_line(url="/other")))
    feed.drain()
    alerts = collect_sorted_rows(output.read(status.ERROR_ALERTS_SCHEMA))
    assert alerts == [(at(60), "/", 15, 3, 0.2), (at(120), "/", 15, 3, 0.2)]


def test_byte_total_overflow_does_not_fail_status_stream(output):
    feed = ManualFeed(output, LINES_SCHEMA, status.start_traffic_status)
    feed.deliver(*[(0, log_line(size="9" * 18))] * 10, (60, None), (130, None))
    assert collect_sorted_rows(
        output.read(status.TRAFFIC_STATUS_SCHEMA), "hits", "bytes"
    ) == [(1, 0), (10, None)]


def test_sampled_page_visitors_counts_only_last_window_of_each_period(output):
    feed = ManualFeed(
        output, MESSAGES_SCHEMA, visitors.start_page_visitors, every_seconds=30
    )
    feed.deliver(*[(second, view("d", "/")) for second in (19, 20, 29, 30)], (31, None))
    assert collect_sorted_rows(output.read(visitors.PAGE_VISITORS_SCHEMA)) == [
        (at(30), "/", 2, 1)
    ]


def test_sketches_are_merged_across_triggers(spark, output, tmp_path):
    device_feed = ManualFeed(output, MESSAGES_SCHEMA, reach.start_page_reach)
    for names in ("abc", "cd"):
        device_feed.deliver(*[(0, view(name, "/")) for name in names])
    assert collect_sorted_rows(reach.read_page_reach(output)) == [("/", 5, 4)]

    (tmp_path / "urls").mkdir()
    url_output = replace(output, path=str(tmp_path / "urls" / "output"))
    url_feed = ManualFeed(
        url_output, LINES_SCHEMA, heavy_hitters.start_heavy_urls, min_share=0.5
    )
    for names in ("aab", "ac"):
        url_feed.deliver(*[(0, log_line(url=name)) for name in names])
    url_feed.drain()
    assert collect_sorted_rows(url_output.read(heavy_hitters.HEAVY_URLS_SCHEMA)) == [
        (at(600), "a", 3, 5)
    ]


@pytest.mark.parametrize(
    "query",
    [
        "SELECT visitor, count(DISTINCT product) n FROM events GROUP BY visitor ORDER BY n DESC;",
        "SELECT visitor, count(*) AS rank FROM events GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1 -- top",
        "SELECT count(*) AS n, max(visitor) AS last FROM events WHERE action = 'sale'",
        "WITH v AS (SELECT DISTINCT visitor FROM events) SELECT count(*) OVER () AS n FROM v",
        "SELECT product FROM events WHERE ts = (SELECT max(ts) FROM events)",
        "SELECT visitor, count(*) AS n FROM events GROUP BY ROLLUP (visitor)",
        "SELECT a.product FROM events a JOIN events b ON a.visitor < b.visitor UNION SELECT '{}'",
    ],
)
def test_adhoc_sql_runs_on_complete_windows_regardless_of_trigger_boundaries(
    spark, output, query
):
    messages = [
        (1, event("sale", "a", "x")),
        (2, event("page_view", "b", "x")),
        (9, event("sale", "a", "y")),
        (10, event("page_view", "b", "z")),
        (35, event("sale", "c", "x")),
    ]
    first_row, *remaining_rows = as_messages(messages)
    feed = ManualFeed(output, MESSAGES_SCHEMA, adhoc.start_activity_sql, query=query)
    feed.deliver_rows([first_row])
    feed.deliver_rows([first_row, *remaining_rows], RunMode.DRAINED)

    events_df = activity.events(make_messages_df(spark, [messages[0], *messages]))
    expected = []
    for window_end in (10, 20, 40):
        events_df.filter(
            interval_end("ts", 10) % 3_600 == window_end
        ).createOrReplaceTempView("events")
        expected += [
            (at(window_end), *row) for row in collect_sorted_rows(spark.sql(query))
        ]
    schema = f"window_end timestamp_ntz, {spark.sql(query).schema.toDDL()}"
    assert collect_sorted_rows(output.read(schema)) == expected


def test_address_sql_includes_unchanged_ips_and_prints_in_query_order(output, capsys):
    query = "SELECT ip, visits, size(clickstream) AS urls FROM IPStatus ORDER BY visits DESC"
    preview_output = replace(output, preview=Preview.ALL)
    feed = ManualFeed(
        preview_output, LINES_SCHEMA, monitor.start_address_sql, query=query
    )
    feed.deliver((0, log_line("10.0.0.1")), *[(900, log_line("10.0.0.3"))] * 21)
    feed.deliver((1_805, log_line("10.0.0.2")))
    assert capsys.readouterr().out.splitlines()[3:] == [
        "--- query at 2024-01-01 00:30:10 ---",
        "ip='10.0.0.3'  visits=21  urls=20",
        "ip='10.0.0.2'  visits=1  urls=1",
    ]
