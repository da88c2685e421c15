"""Test that sketch-based jobs match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from logweir.plans.audience import reach
from logweir.plans.traffic.reports import response_size_quantiles_approx
from logweir.plans.urls.heavy_hitters import heavy_urls_approx_stream
from logweir.plans.words import sketch
from logweir.sources.tables import PAGE_VIEW_MESSAGES, TEXT_LINES
from tests.support import (
    as_lines,
    as_messages,
    run_duckdb_query,
    log_line,
    collect_sorted_rows,
    view,
    write_tables,
)

NUM_DEVICES = 60_000


def make_high_cardinality_views() -> list[tuple]:
    return as_messages(
        (n % 200, view(f"d{n}", f"/{n.bit_length()}")) for n in range(NUM_DEVICES)
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic feeds whose cardinality far exceeds the capacity of every sketch."""

    def make_url(n: int) -> str:
        return (
            "/one-percent"
            if n % 100 == 0
            else "/rare" if n % 250 == 1 else f"/{n * (n % 3)}"
        )

    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        text_lines=as_lines(
            (0, f"the a{n} b{n} c{n % 5_000}") for n in range(NUM_DEVICES)
        ),
        access_lines=as_lines(
            (0, log_line(url=make_url(n), size=n * n % 9_973))
            for n in range(NUM_DEVICES)
        ),
        page_view_messages=make_high_cardinality_views(),
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_word_estimates_never_undercount_and_rarely_exceed_error_bound(spark, data_dir):
    exact = dict(
        run_duckdb_query(
            data_dir, "FROM word_totals_restart", "word_totals_restart"
        ).fetchall()
    )
    total_words = sum(exact.values())
    result = collect_sorted_rows(sketch.word_frequency_approx(spark, data_dir))
    assert [word for word, _, _ in result] == sorted(exact)
    assert all(
        exact[word] <= estimate <= total == total_words
        for word, estimate, total in result
    )
    error_bound = math.ceil(total_words / 10_000)
    num_within_bound = sum(
        estimate - exact[word] <= error_bound for word, estimate, _ in result
    )
    assert num_within_bound >= 0.99 * len(exact)


def test_word_sketch_size_is_bounded_for_large_vocabulary(spark, crowded_dir):
    cells = sketch.word_sketch(TEXT_LINES.read(spark, crowded_dir))
    assert cells.count() <= sketch.SKETCH_DEPTH * sketch.SKETCH_WIDTH


def test_heavy_hitters_include_all_frequent_urls_and_exclude_rare_urls(spark, data_dir):
    query = """
        SELECT time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS window_end, url,
               count(*), sum(count(*)) OVER (PARTITION BY window_end)
        FROM hits GROUP BY window_end, url
    """
    exact = {
        (end, url): counts
        for end, url, *counts in run_duckdb_query(data_dir, query, "hits").fetchall()
    }
    result = collect_sorted_rows(heavy_urls_approx_stream(spark, data_dir))
    reported_keys = {(end, url) for end, url, _, _ in result}
    assert len(reported_keys) == len(result)
    assert reported_keys >= {
        key for key, (visits, hits) in exact.items() if visits * 100 >= hits
    }
    for end, url, estimate, window_hits in result:
        visits, hits = exact[end, url]
        assert window_hits == hits
        assert abs(estimate - visits) * 200 <= hits <= visits * 200


def test_response_size_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    query = """
        SELECT url, list(bytes ORDER BY bytes) FROM access_log_table
        WHERE bytes IS NOT NULL GROUP BY url
    """
    exact = dict(run_duckdb_query(data_dir, query, "access_log_table").fetchall())
    result = collect_sorted_rows(response_size_quantiles_approx(spark, data_dir))
    assert [row[0] for row in result] == sorted(exact)
    for url, responses, *estimates, max_size in result:
        sizes = exact[url]
        assert (responses, max_size) == (len(sizes), sizes[-1])
        assert estimates == sorted(estimates)
        for percentile, estimate in zip((50, 95, 99), estimates):
            assert estimate in sizes
            assert bisect_left(sizes, estimate) + 1 <= math.ceil(
                (percentile + 1) * responses / 100
            )
            assert bisect_right(sizes, estimate) >= (percentile - 1) * responses // 100


def test_page_reach_is_within_tolerance_of_exact_distinct_count(spark, data_dir):
    query = "SELECT page, count(*), count(DISTINCT device) FROM views GROUP BY page ORDER BY page"
    exact = run_duckdb_query(data_dir, query, "views").fetchall()
    result = collect_sorted_rows(reach.page_reach_approx_stream(spark, data_dir))
    assert [row[:2] for row in result] == [row[:2] for row in exact]
    assert [row[2] for row in result] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )


def test_duplicate_and_reordered_views_leave_page_reach_unchanged(
    spark, crowded_dir, tmp_path
):
    duplicated_dir = write_tables(
        tmp_path, page_view_messages=make_high_cardinality_views()[::-1] * 2
    )
    baseline_df, duplicated_df = (
        reach.page_reach_approx_stream(spark, path)
        for path in (crowded_dir, duplicated_dir)
    )
    assert collect_sorted_rows(
        baseline_df, "page", "approx_devices"
    ) == collect_sorted_rows(duplicated_df, "page", "approx_devices")


def test_site_reach_is_within_tolerance_of_exact_distinct_count(spark, data_dir):
    query = """
        SELECT date_trunc('minute', ts) + to_minutes(ahead), count(*), count(DISTINCT device)
        FROM (SELECT *, unnest(generate_series(1, 60)) AS ahead FROM page_view_table)
        GROUP BY ALL ORDER BY ALL
    """
    exact = run_duckdb_query(data_dir, query, "page_view_table").fetchall()
    result = collect_sorted_rows(reach.site_reach_summaries(spark, data_dir))
    assert [row[:2] for row in result] == [row[:2] for row in exact]
    assert [row[2] for row in result] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )


def test_writes_one_bounded_size_summary_per_minute(spark, crowded_dir, tmp_path):
    messages = PAGE_VIEW_MESSAGES.read(spark, crowded_dir)
    summaries = reach.write_minute_summaries(messages, str(tmp_path))
    num_minutes, max_sketch_bytes = summaries.agg(
        F.count("*"), F.max(F.length("devices"))
    ).first()
    assert num_minutes == 4
    assert max_sketch_bytes < 17_000
