"""Tests for the ML jobs: row coverage, holdout metrics and model persistence."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from logweir.plans.addresses import anomalies, crawlers
from logweir.plans.audience.forecast import train_page_forecast
from logweir.plans.navigation import prediction
from logweir.plans.shop import propensity, segments
from logweir.plans.shop.recommendations import train_recommendations
from logweir.plans.urls.templates import (
    build_route_templates,
    top_routes,
    url_templates,
)
from logweir.sources.tables import ACCESS_LINES, ACTIVITY_MESSAGES, PAGE_VIEW_MESSAGES
from logweir.storage.models import ModelStore
from tests.support import (
    run_duckdb_query,
    event,
    make_lines_df,
    log_line,
    make_messages_df,
    collect_sorted_rows,
    view,
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(data_dir, large_dir):
    """Return whether the dataset has a learnable signal; the ``awkward_dir`` data is random."""
    return data_dir == large_dir


@pytest.fixture
def folder(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "training"))


def auc(labelled_scores):
    positive_scores = np.array([score for label, score in labelled_scores if label])
    negative_scores = np.array([score for label, score in labelled_scores if not label])
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_crawler_classifier(spark, data_dir, has_signal, folder):
    query = """
        SELECT ip, count(*), bool_or(agent ILIKE '%bot%'), split_part(ip, '.', 4)::INT % 4 = 0
        FROM access_log_table WHERE ip IS NOT NULL GROUP BY ip HAVING count(*) >= 3 ORDER BY ip
    """
    lines_df = ACCESS_LINES.read(spark, data_dir)
    result = collect_sorted_rows(
        crawlers.train_crawler_classifier(lines_df, folder.path)
    )
    assert [row[:4] for row in result] == run_duckdb_query(
        data_dir, query, "access_log_table"
    ).fetchall()
    assert all(0 <= row[4] <= 1 for row in result)
    assert collect_sorted_rows(crawlers.score_crawlers(lines_df, folder.path)) == result
    if has_signal:
        holdout_auc = auc(
            [
                (is_bot, score)
                for _, _, is_bot, is_holdout, score in result
                if is_holdout
            ]
        )
        assert holdout_auc > 0.9
        assert folder.read_quality()["auc"] == pytest.approx(holdout_auc, abs=0.01)


def test_purchase_propensity(spark, data_dir, has_signal, folder):
    query = """
        SELECT visitor, min(ts), bool_or(action = 'sale') FROM visit_events GROUP BY visitor, visit
        HAVING count(*) >= 3 AND NOT bool_or(action = 'sale' AND step <= 3)
            AND min(ts) >= (SELECT max(ts) - INTERVAL 1 HOUR FROM visit_events)
        ORDER BY ALL
    """
    messages_df = ACTIVITY_MESSAGES.read(spark, data_dir)
    result = collect_sorted_rows(
        propensity.train_purchase_propensity(messages_df, folder.path)
    )
    assert [row[:3] for row in result] == run_duckdb_query(
        data_dir, query, "visit_events"
    ).fetchall()
    assert all(0 <= row[3] <= 1 for row in result)
    assert set(
        collect_sorted_rows(
            propensity.score_purchase_propensity(messages_df, folder.path)
        )
    ) >= set(result)
    if has_signal:
        assert auc([row[2:] for row in result]) > 0.7


def test_propensity_features_do_not_leak_later_events(spark):
    initial_actions = ["page_view", "add_to_cart", "page_view"]
    visits = {
        "leaves": initial_actions,
        "buys": [*initial_actions, "add_to_cart", "sale"],
    }
    events = [
        (n, event(action, visitor))
        for visitor in visits
        for n, action in enumerate(visits[visitor])
    ]
    features_df = propensity.visit_openings(make_messages_df(spark, events))
    non_buyer_row, buyer_row = collect_sorted_rows(
        features_df, "bought", *propensity.FEATURES
    )
    assert (non_buyer_row[0], buyer_row[0]) == (False, True)
    assert non_buyer_row[1:] == buyer_row[1:]


def test_propensity_defaults_to_one_half_without_training_data(spark, folder):
    messages_df = make_messages_df(spark, [(n, event("page_view")) for n in range(3)])
    scored_df = propensity.train_purchase_propensity(messages_df, folder.path)
    assert collect_sorted_rows(scored_df, "score") == [(0.5,)]


def most_common(counts: Counter):
    return min(counts, key=lambda value: (-counts[value], value))


def test_next_url_prediction(spark, data_dir, has_signal, folder):
    query = """
        SELECT seq, from_url, url, ts >= (SELECT max(ts) - INTERVAL 1 HOUR FROM session_clicks)
        FROM session_clicks WHERE from_url IS NOT NULL ORDER BY seq
    """
    transitions = run_duckdb_query(data_dir, query, "session_clicks").fetchall()
    successors = defaultdict(Counter)
    for _, source, target, is_holdout in transitions:
        if not is_holdout:
            successors[source][target] += 1
            successors[None][target] += 1
    baseline_urls = {
        source: most_common(counts) for source, counts in successors.items()
    }

    result = collect_sorted_rows(
        prediction.train_next_url(ACCESS_LINES.read(spark, data_dir), folder.path)
    )
    assert [row[:3] for row in result] == [
        transition[:3] for transition in transitions if transition[3]
    ]
    assert all(row[3] is not None for row in result)
    baseline_accuracy = np.mean(
        [
            baseline_urls.get(source, baseline_urls[None]) == url
            for _, source, url, _ in result
        ]
    )
    accuracy = np.mean([url == predicted for _, _, url, predicted in result])
    expected_metrics = {
        "moves": len(result),
        "accuracy": accuracy,
        "baseline_accuracy": baseline_accuracy,
    }
    assert folder.read_quality() == pytest.approx(expected_metrics)
    if has_signal:
        assert accuracy >= baseline_accuracy


def test_next_url_prediction_uses_last_two_clicks(spark, folder):
    click_paths = [["/a", "/hub", "/after-a"], ["/b", "/hub", "/after-b"]] * 4
    log_entries = [
        (n * 100 + step, log_line(f"10.0.0.{n}", url))
        for n, click_path in enumerate(click_paths)
        for step, url in enumerate(click_path)
    ]
    result_df = prediction.train_next_url(
        make_lines_df(spark, log_entries), folder.path, holdout_seconds=102
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [
        row[3] for row in collect_sorted_rows(result_df)
    ]
    assert folder.read_quality() == {
        "moves": 4,
        "accuracy": 1,
        "baseline_accuracy": 0.75,
    }

    inference_df = make_lines_df(
        spark, [(0, log_line(url="/b")), (1, log_line(url="/hub"))]
    )
    predictions = collect_sorted_rows(
        prediction.score_next_url(inference_df, folder.path)
    )
    assert predictions == [(0, "/b", "/hub"), (1, "/hub", "/after-b")]


def test_recommendations(spark, data_dir, has_signal, folder):
    query = """
        SELECT visitor, product, min(ts) < (SELECT max(ts) - INTERVAL 1 HOUR FROM shop_events)
        FROM shop_events WHERE product <> '' GROUP BY ALL
    """
    train_products = defaultdict(set)
    holdout_products = defaultdict(set)
    recommendations = defaultdict(list)
    for visitor, product, is_training in run_duckdb_query(
        data_dir, query, "shop_events"
    ).fetchall():
        (train_products if is_training else holdout_products)[visitor].add(product)
    popularity = Counter(
        product for products in train_products.values() for product in products
    )
    popularity_ranking = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    messages_df = ACTIVITY_MESSAGES.read(spark, data_dir)
    for visitor, rank, product in collect_sorted_rows(
        train_recommendations(messages_df, folder.path)
    ):
        recommendations[visitor].append(product)
        assert rank == len(recommendations[visitor]) and visitor in train_products

    hits = baseline_hits = 0
    for visitor, products in train_products.items():
        unseen = [product for product in popularity_ranking if product not in products]
        assert len(set(recommendations[visitor]).intersection(unseen)) == len(
            recommendations[visitor]
        )
        assert len(recommendations[visitor]) == min(10, len(unseen))
        hits += not holdout_products[visitor].isdisjoint(recommendations[visitor])
        baseline_hits += not holdout_products[visitor].isdisjoint(unseen[:10])
    num_holdout_visitors = sum(
        bool(holdout_products[visitor]) for visitor in train_products
    )
    assert folder.read_quality() == {
        "testable_visitors": num_holdout_visitors,
        "served_share": hits / num_holdout_visitors,
        "popularity_served_share": baseline_hits / num_holdout_visitors,
    }
    if has_signal:
        assert hits > 1.5 * baseline_hits


def test_visitor_segments(spark, data_dir, has_signal, folder):
    query = """
        SELECT visitor, count(*) FILTER (action = 'sale'), count(*) FILTER (action = 'add_to_cart'),
               count(*) FILTER (action = 'page_view')
        FROM activity_table_stream GROUP BY visitor ORDER BY visitor
    """
    messages_df = ACTIVITY_MESSAGES.read(spark, data_dir)
    result = collect_sorted_rows(
        segments.train_visitor_segments(messages_df, folder.path)
    )
    assert [row[:4] for row in result] == run_duckdb_query(
        data_dir, query, "activity_table_stream"
    ).fetchall()
    assert (
        collect_sorted_rows(segments.assign_visitor_segments(messages_df, folder.path))
        == result
    )

    points = np.log1p([row[1:4] for row in result])
    labels = np.array([row[4] for row in result])
    segment_sizes = collect_sorted_rows(
        folder.read_table(segments.SEGMENTS_TABLE), "segment", "visitors"
    )
    assert segment_sizes == [
        (segment, (labels == segment).sum()) for segment in range(4)
    ]
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    if has_signal:
        assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * len(
            points
        ) * points.var(axis=0).sum()


@pytest.mark.parametrize("kinds", [1, 4, 5])
def test_segment_count_matches_distinct_visitor_profiles_up_to_k(spark, folder, kinds):
    events = [
        (0, event("sale", f"v{n}"))
        for n in range(3 * kinds)
        for _ in range(1 + n % kinds)
    ]
    result_df = segments.train_visitor_segments(
        make_messages_df(spark, events), folder.path
    )
    assignments = set(collect_sorted_rows(result_df, "sales", "segment"))
    assert len(assignments) == kinds
    assert {segment for _, segment in assignments} == set(range(min(kinds, 4)))


def test_page_forecast(spark, data_dir, has_signal, folder):
    query = "SELECT page, epoch(date_trunc('minute', ts))::BIGINT // 60 FROM page_view_table"
    views = Counter(run_duckdb_query(data_dir, query, "page_view_table").fetchall())
    last_minute = max(minute for _, minute in views)
    train_views = Counter(
        page for page, minute in views.elements() if minute <= last_minute - 60
    )
    pages = sorted(page for page in train_views if train_views[page] >= 30)
    holdout_keys = [
        (page, minute)
        for minute in range(last_minute - 59, last_minute + 1)
        for page in pages
    ]

    result = collect_sorted_rows(
        train_page_forecast(PAGE_VIEW_MESSAGES.read(spark, data_dir), folder.path)
    )
    assert [row[1:3] for row in result] == [
        (page, views[page, minute]) for page, minute in holdout_keys
    ]
    assert all(math.isfinite(row[3]) and row[3] >= 0 for row in result)
    model_sse = sum((actual - forecast) ** 2 for _, _, actual, forecast in result)
    baseline_sse = sum(
        (views[page, minute] - views[page, minute - 1]) ** 2
        for page, minute in holdout_keys
    )
    expected_metrics = {
        "forecasts": len(holdout_keys),
        "squared_error": model_sse,
        "last_minute_squared_error": baseline_sse,
    }
    assert folder.read_quality() == pytest.approx(expected_metrics)
    if has_signal:
        assert model_sse < 0.8 * baseline_sse


@pytest.mark.parametrize("training_seconds", [[0] * 40, range(0, 600, 10)])
def test_forecast_does_not_leak_target_minute(spark, tmp_path, training_seconds):
    def compute_forecasts(last_minute_views: int):
        seconds = [*training_seconds, 620, *[700] * last_minute_views]
        messages_df = make_messages_df(
            spark, [(second, view("d", "/")) for second in seconds]
        )
        result_df = train_page_forecast(
            messages_df, str(tmp_path / str(last_minute_views)), test_minutes=2
        )
        return [
            forecast
            for _, forecast in collect_sorted_rows(result_df, "window_end", "forecast")
        ]

    assert compute_forecasts(1) == pytest.approx(compute_forecasts(50))


def test_forecast_is_robust_to_traffic_spike_on_one_page(spark, folder):
    view_counts = np.random.default_rng(0).poisson(20, size=(20, 120))
    view_counts[0, 20:35] = 2_000
    events = [
        (minute * 60, view("d", f"/{page}"))
        for (page, minute), views in np.ndenumerate(view_counts)
        for _ in range(views)
    ]
    train_page_forecast(make_messages_df(spark, events), folder.path, test_minutes=40)
    metrics = folder.read_quality()
    assert metrics["squared_error"] < metrics["last_minute_squared_error"]


def test_scanner_and_scraper_rank_above_normal_sessions(spark, folder):
    # Synthetic traffic: 60 normal users with different request rates, one scanner and one scraper.
    log_entries = [
        (step * (5 + 2 * user), log_line(f"10.0.0.{user}", f"/page{step}", referer="/"))
        for user in range(60)
        for step in range(2 + user % 9)
    ]
    log_entries += [
        (n, log_line("10.9.9.1", f"/admin{n}", status=404, referer="x"))
        for n in range(40)
    ]
    log_entries += [(n * 2, log_line("10.9.9.2", f"/product{n}")) for n in range(200)]
    lines_df = make_lines_df(spark, log_entries)
    ranking = collect_sorted_rows(
        anomalies.train_session_anomalies(lines_df, folder.path)
    )
    assert {(row[1], row[-1]) for row in ranking[:2]} == {
        ("10.9.9.1", "client_errors"),
        ("10.9.9.2", "unreferred"),
    }
    assert (
        collect_sorted_rows(anomalies.score_session_anomalies(lines_df, folder.path))
        == ranking
    )


def test_all_sessions_are_ranked_by_anomaly_score(spark, awkward_dir):
    query = """
        SELECT ip, session_start, session_end, visits FROM ip_sessions
        WHERE ip <> 'InvalidLogFound' ORDER BY ALL
    """
    ranking = collect_sorted_rows(anomalies.session_anomaly_scores(spark, awkward_dir))
    assert (
        sorted(row[1:5] for row in ranking)
        == run_duckdb_query(awkward_dir, query, "ip_sessions").fetchall()
    )
    assert [row[0] for row in ranking] == list(range(1, len(ranking) + 1))
    assert [row[5] for row in ranking] == sorted(
        (row[5] for row in ranking), reverse=True
    )


def test_route_templates_are_inferred_from_urls(spark):
    slugs = [first + second for first in "klmnopq" for second in "rstuvw"]
    static_urls = ["/", "", "/cart", "/shop/hats", "/shop/shoes", "/static/a.css"]
    expected = {"/cart/": "/cart", **dict(zip(static_urls, static_urls))}
    for number, slug in enumerate(slugs):
        expected[f"/p/{number}/{slug}"] = "/p/*/*"
        expected[f"/p/{number}/{slug}/reviews"] = "/p/*/*/reviews"
        expected[f"/img/{slug}.jpg"] = "/img/*.jpg"
        expected[f"/search?q={slug}&page={number}"] = "/search?page=*&q=*"
        expected[f"/order/{number:08x}-0e"] = "/order/*"
    templates_df = build_route_templates(
        make_lines_df(spark, [(0, log_line(url=url)) for url in expected])
    )
    assert dict(collect_sorted_rows(templates_df, "url", "template")) == expected


def test_path_parameter_is_detected_in_deeply_nested_url(spark):
    slugs = [first + second for first in "klmnopq" for second in "rstuvw"]
    lines_df = make_lines_df(
        spark, [(0, log_line(url="/down" * 11 + f"/{slug}/x")) for slug in slugs]
    )
    assert set(collect_sorted_rows(build_route_templates(lines_df), "template")) == {
        ("/down" * 11 + "/*/x",)
    }


def test_templates_cover_all_urls_and_reduce_cardinality(spark, data_dir, has_signal):
    query = "SELECT url, count(*) FROM hits WHERE url <> 'InvalidLogFound' GROUP BY 1 ORDER BY 1"
    result = collect_sorted_rows(url_templates(spark, data_dir))
    assert [(url, visits) for url, _, visits in result] == run_duckdb_query(
        data_dir, query, "hits"
    ).fetchall()
    if has_signal:
        assert len({template for _, template, _ in result}) < len(result) / 20


def test_top_routes_ranks_templates_by_total_visits(spark, data_dir):
    query = """
        SELECT time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE, url
        FROM hits WHERE url <> 'InvalidLogFound'
    """
    template_by_url = dict(
        collect_sorted_rows(url_templates(spark, data_dir), "url", "template")
    )
    routes_by_window = defaultdict(lambda: defaultdict(list))
    for window_end, url in run_duckdb_query(data_dir, query, "hits").fetchall():
        routes_by_window[window_end][template_by_url[url]].append(url)
    expected = []
    for window_end, routes in sorted(routes_by_window.items()):
        ranked_routes = sorted(routes, key=lambda route: (-len(routes[route]), route))[
            :10
        ]
        for rank, route in enumerate(ranked_routes, 1):
            expected.append(
                (window_end, rank, route, len(routes[route]), len(set(routes[route])))
            )
    assert collect_sorted_rows(top_routes(spark, data_dir)) == expected
