"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from logweir import catalog
from logweir.operators.timeline import iter_hourly_batches
from logweir.plans.addresses.sessions import (
    SessionConfig,
    build_ip_sessions,
    partial_sessions_by_tick,
)
from logweir.plans.audience.visitors import visitor_totals
from logweir.plans.shop.products import compute_funnels
from logweir.sources import access_log
from logweir.sources.tables import ACCESS_LINES
from tests.support import assert_matches_sql, collect_sorted_rows

REPORTS = catalog.discover_reports()


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name_or_df) -> str:
        df = (
            REPORTS[name_or_df](spark, awkward_dir)
            if isinstance(name_or_df, str)
            else name_or_df
        )
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("top_urls_backfill", 1, 4),
        ("trending_urls", 1, 3),
        ("page_visitors_sliding", 1, 4),
        ("ip_burst_episodes", 1, 2),
        ("ip_leaderboard_history", 1, 4),
        ("ip_clickstream", 2, 2),
        ("ip_sessions", 2, 3),
        ("session_entry_exit", 1, 5),
        ("traffic_rollup", 1, 3),
    ],
)
def test_plans_are_jvm_only_and_parallel_with_bounded_shuffles(
    plan_of, name, scans, shuffles
):
    plan = plan_of(name)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    assert plan.count("FileScan") == scans
    assert plan.count("Exchange hashpartitioning") <= shuffles


def test_filters_on_parsed_fields_do_not_reevaluate_regex(spark, awkward_dir, plan_of):
    plan = plan_of(access_log.clicks(ACCESS_LINES.read(spark, awkward_dir)))
    assert plan.count("regexp_replace") == 1


def test_clickstream_applies_partial_limit_and_count_before_shuffle(plan_of):
    plan = plan_of("ip_clickstream")
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)
    assert "partial_count" in plan


def test_one_pass_partial_sessions_match_two_pass(spark, awkward_dir, plan_of):
    hits_df = access_log.hits(ACCESS_LINES.read(spark, awkward_dir))
    config = SessionConfig(clickstream_length=3)
    plan = plan_of(partial_sessions_by_tick(hits_df, config, one_pass=True))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    duplicated_df = hits_df.union(hits_df)
    assert collect_sorted_rows(
        partial_sessions_by_tick(duplicated_df, config, one_pass=True)
    ) == collect_sorted_rows(partial_sessions_by_tick(duplicated_df, config))


def test_offset_audit_prunes_message_value_column(plan_of):
    schemas = re.findall("ReadSchema: (.*)", plan_of("topic_offset_audit"))
    assert schemas == ["struct<partition_no:bigint,msg_offset:bigint>"] * 2


def test_hourly_batch_bounds_are_pushed_down_to_scan(spark, awkward_dir, plan_of):
    _, batch_df = next(iter_hourly_batches(ACCESS_LINES.read(spark, awkward_dir)))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThan\(ts", plan_of(batch_df)
    )


def test_jobs_read_typed_tables_without_reparsing(spark, awkward_dir, plan_of):
    sessions_df = build_ip_sessions(REPORTS["access_log_table"](spark, awkward_dir))
    assert not re.search("regexp|agent|referer", plan_of(sessions_df))
    results = {
        "ip_sessions": sessions_df,
        "page_visitors_rollup": visitor_totals(
            REPORTS["page_view_table"](spark, awkward_dir)
        ),
        "purchase_funnel": compute_funnels(
            REPORTS["activity_table_stream"](spark, awkward_dir)
        ),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df.toArrow(), awkward_dir, name)
