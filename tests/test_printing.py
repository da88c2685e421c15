"""Tests that a replayed job prints every batch or window, as a live job does."""

import pytest

from logweir import catalog
from tests.support import (
    as_lines,
    as_messages,
    run_duckdb_query,
    event,
    log_line,
    parse_printed_times,
    view,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write source tables with a few rows on each side of a replay slice boundary."""
    seconds = [7_100, 7_150, 7_199, 7_200, 7_260]
    return write_tables(
        tmp_path_factory.mktemp("two-slices"),
        text_lines=as_lines((second, "a b") for second in seconds),
        access_lines=as_lines((second, log_line()) for second in seconds),
        page_view_messages=as_messages((second, view("d", "/")) for second in seconds),
        activity_messages=as_messages((second, event("sale")) for second in seconds),
    )


@pytest.mark.parametrize(
    "name, titles",
    [
        ("word_count_stream", ["word counts"]),
        ("word_count_sliding_stream", ["word counts"]),
        ("word_totals_stream", ["word counts", "word state"]),
        ("word_batches_seen_stream", ["word counts", "word state"]),
        ("word_state_export_stream", ["word counts"]),
        ("top_urls_stream", ["top URLs"]),
        ("top_urls_keep_zero_stream", ["top URLs"]),
        ("page_visitors_stream", ["page visitors"]),
        ("visitor_activity_stream", ["visitor activity"]),
    ],
)
def test_each_window_is_printed_once_and_in_order(
    spark, data_dir, capsys, name, titles
):
    catalog.discover_reports()[name](spark, data_dir)
    stdout = capsys.readouterr().out
    sql_name = name.replace("state_export", "totals")
    expected = run_duckdb_query(
        data_dir, f"SELECT DISTINCT window_end FROM {sql_name} ORDER BY 1", sql_name
    )
    for title in titles:
        assert parse_printed_times(stdout, title) == expected.fetchall() != []
