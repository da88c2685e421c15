"""Test report boundary conditions on small synthetic inputs against hand-computed results."""

import pytest

from logweir import catalog
from tests.support import (
    as_lines,
    as_messages,
    at,
    event,
    log_line,
    collect_sorted_rows,
    view,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables):
        return collect_sorted_rows(
            catalog.discover_reports()[name](spark, write_tables(tmp_path, **tables))
        )

    return run_report


def test_bursts_require_thirty_hits_and_merge_adjacent_windows(report):
    bursts = {
        "10.0.0.1": (29, [5]),
        "10.0.0.2": (30, [5, 115]),
        "10.0.0.3": (30, [5, 120]),
    }
    lines = [
        (t, log_line(ip)) for ip, (hits, times) in bursts.items() for t in times * hits
    ]
    assert report("ip_burst_episodes", access_lines=as_lines(lines)) == [
        ("10.0.0.2", at(-50), at(170), 60, 30),
        ("10.0.0.3", at(-50), at(60), 30, 30),
        ("10.0.0.3", at(70), at(180), 30, 30),
    ]


def test_leaderboard_ip_expires_and_resets_after_exactly_thirty_idle_minutes(report):
    hits = [(0, "10.0.0.2"), (4.9, "10.0.0.2"), (5, ""), (1_810, "10.0.0.2")]
    lines = as_lines((second, log_line(ip)) for second, ip in hits)
    history = report("ip_leaderboard_history", access_lines=lines)
    assert history[0] == (at(5), 1, "10.0.0.2", 2)
    assert history[1:3] == [(at(10), 1, "10.0.0.2", 2), (at(10), 2, None, 1)]
    assert history[-4:] == [
        (at(1_805), 1, "10.0.0.2", 2),
        (at(1_805), 2, None, 1),
        (at(1_810), 1, None, 1),
        (at(1_815), 1, "10.0.0.2", 1),
    ]


def test_equal_timestamps_do_not_advance_the_funnel(report):
    event_times = {
        "buys": (0, 1, 2),
        "views": (0, 0, 2),
        "carts": (0, 1, 1),
        "backwards": (2, 1, 0),
    }
    events = [
        (second, event(action, visitor))
        for visitor, seconds in event_times.items()
        for second, action in zip(seconds, ["page_view", "add_to_cart", "sale"])
    ]
    events += [
        (0, event("sale", product="never-viewed")),
        (0, event("page_view", product="")),
    ]
    funnel = report("purchase_funnel", activity_messages=as_messages(events))
    assert funnel == [("p", 4, 2, 1, 0.25)]


def test_dwell_time_is_valid_from_zero_to_thirty_minutes_inclusive(report):
    visits = [
        (0, "/a"),
        (0, "/a"),
        (0.5, "/a"),
        (2, "/a"),
        (1_802, "/b"),
        (3_602.000_001, "/b"),
    ]
    views = as_messages((second, view("d", page)) for second, page in visits)
    assert report("page_dwell_time", page_view_messages=views + views[:1]) == [
        ("/a", 4, 4, 450.5, 1.0),
        ("/b", 2, 0, None, None),
    ]


def test_gaps_are_consecutive_missing_offsets_within_a_partition(report):
    offsets = [(0, 9), (0, 3), (0, 4), (0, 4), (0, 6), (0, 9), (1, 5)]
    messages = [(partition, offset, at(0), None, None) for partition, offset in offsets]
    assert report("topic_offset_audit", activity_messages=messages) == [
        ("activity_messages", 0, 3, 9, 4, 2, 2, 3, 2),
        ("activity_messages", 1, 5, 5, 1, 0, 0, 0, 0),
    ]


def test_cohorts_split_on_the_half_hour_and_include_zero_retention_periods(report):
    visits = [(0, "a"), (1_799.999_999, "b"), (1_800, "c"), (3_600, "a"), (3_601, "a")]
    views = as_messages((second, view(device, "/")) for second, device in visits)
    assert report("device_retention", page_view_messages=views) == [
        (at(0), 0, 2, 2, 1.0),
        (at(0), 1, 2, 0, 0.0),
        (at(0), 2, 2, 1, 0.5),
        (at(1_800), 0, 1, 1, 1.0),
        (at(1_800), 1, 1, 0, 0.0),
    ]
