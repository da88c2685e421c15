"""Registry of jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from logweir import plans
from logweir.plans.addresses import anomalies, changes, crawlers, monitor
from logweir.plans.audience import forecast, loyalty, reach, visitors
from logweir.plans.ingest import (
    capture,
    quarantine,
    reconciliation,
    repair,
    typed_tables,
)
from logweir.plans.navigation import prediction
from logweir.plans.shop import (
    adhoc,
    carts,
    conversion,
    products,
    propensity,
    recommendations,
    segments,
    visitor_activity,
    visits,
)
from logweir.plans.traffic import status
from logweir.plans.urls import heavy_hitters, logged_minutes, rankings
from logweir.plans.words import archive, counts, resumable, sketch, totals
from logweir.sources.tables import LINES_SCHEMA, MESSAGES_SCHEMA, RECORDS_SCHEMA


@dataclass(frozen=True)
class JobSpec:
    """A job entry point that takes one input per schema, its directory, then keyword settings."""

    run: Callable
    schemas: list[str]


STREAMING_JOBS = {
    "capture-lines": JobSpec(capture.start_capture, [LINES_SCHEMA]),
    "capture-messages": JobSpec(capture.start_capture, [MESSAGES_SCHEMA]),
    "watch-lines": JobSpec(capture.start_viewer, [LINES_SCHEMA]),
    "watch-messages": JobSpec(capture.start_viewer, [MESSAGES_SCHEMA]),
    "word-count": JobSpec(counts.start_word_count, [LINES_SCHEMA]),
    "sliding-word-count": JobSpec(counts.start_sliding_word_count, [LINES_SCHEMA]),
    "top-words": JobSpec(counts.start_top_words, [LINES_SCHEMA]),
    "word-totals": JobSpec(totals.start_word_totals, [LINES_SCHEMA]),
    "word-batches-seen": JobSpec(totals.start_word_batches_seen, [LINES_SCHEMA]),
    "word-state-export": JobSpec(totals.start_word_state_export, [LINES_SCHEMA]),
    "lifetime-word-count": JobSpec(resumable.start_lifetime_word_count, [LINES_SCHEMA]),
    "top-urls": JobSpec(rankings.start_top_urls, [LINES_SCHEMA]),
    "heavy-urls": JobSpec(heavy_hitters.start_heavy_urls, [LINES_SCHEMA]),
    "logged-url-counts": JobSpec(
        logged_minutes.start_logged_url_counts, [LINES_SCHEMA]
    ),
    "traffic-status": JobSpec(status.start_traffic_status, [LINES_SCHEMA]),
    "error-alerts": JobSpec(status.start_error_alerts, [LINES_SCHEMA]),
    "traffic-monitor": JobSpec(monitor.start_traffic_monitor, [LINES_SCHEMA]),
    "live-addresses": JobSpec(monitor.start_live_addresses, [LINES_SCHEMA]),
    "address-sql": JobSpec(monitor.start_address_sql, [LINES_SCHEMA]),
    "address-changes": JobSpec(changes.start_address_changes, [LINES_SCHEMA]),
    "page-visitors": JobSpec(visitors.start_page_visitors, [MESSAGES_SCHEMA]),
    "page-reach": JobSpec(reach.start_page_reach, [MESSAGES_SCHEMA]),
    "new-and-returning": JobSpec(loyalty.start_new_and_returning, [MESSAGES_SCHEMA]),
    "activity-table": JobSpec(typed_tables.start_activity_table, [MESSAGES_SCHEMA]),
    "received-counts": JobSpec(reconciliation.start_received_counts, [MESSAGES_SCHEMA]),
    "activity-sql": JobSpec(adhoc.start_activity_sql, [MESSAGES_SCHEMA]),
    "visitor-activity": JobSpec(
        visitor_activity.start_visitor_activity, [MESSAGES_SCHEMA]
    ),
    "visit-summaries": JobSpec(visits.start_visit_summaries, [MESSAGES_SCHEMA]),
    "top-products": JobSpec(products.start_top_products, [MESSAGES_SCHEMA]),
    "abandoned-carts": JobSpec(carts.start_abandoned_carts, [MESSAGES_SCHEMA]),
    "page-conversion": JobSpec(
        conversion.start_page_conversion, [MESSAGES_SCHEMA, MESSAGES_SCHEMA]
    ),
}

BATCH_JOBS = {
    "access-log-table": JobSpec(typed_tables.write_access_log_table, [LINES_SCHEMA]),
    "repaired-access-log-table": JobSpec(
        repair.load_and_repair_access_log, [LINES_SCHEMA]
    ),
    "reconcile-activity": JobSpec(reconciliation.reconcile_activity, [RECORDS_SCHEMA]),
    "page-view-table": JobSpec(typed_tables.write_page_view_table, [MESSAGES_SCHEMA]),
    "quarantine": JobSpec(
        quarantine.write_quarantine, [LINES_SCHEMA, MESSAGES_SCHEMA, MESSAGES_SCHEMA]
    ),
    "word-archive": JobSpec(archive.write_word_archive, [LINES_SCHEMA]),
    "word-sketch": JobSpec(sketch.write_word_sketch, [LINES_SCHEMA]),
    "merge-url-counts": JobSpec(logged_minutes.merge_url_counts, [LINES_SCHEMA]),
    "reach-summaries": JobSpec(reach.write_minute_summaries, [MESSAGES_SCHEMA]),
    "batch-activity": JobSpec(visitor_activity.write_batch_activity, [MESSAGES_SCHEMA]),
    "backfill-visitor-activity": JobSpec(
        visitor_activity.backfill_visitor_activity, [MESSAGES_SCHEMA]
    ),
    "merge-visitor-totals": JobSpec(
        visitor_activity.merge_visitor_totals, [MESSAGES_SCHEMA]
    ),
    "train-crawlers": JobSpec(crawlers.train_crawler_classifier, [LINES_SCHEMA]),
    "train-anomalies": JobSpec(anomalies.train_session_anomalies, [LINES_SCHEMA]),
    "train-next-url": JobSpec(prediction.train_next_url, [LINES_SCHEMA]),
    "train-page-forecast": JobSpec(forecast.train_page_forecast, [MESSAGES_SCHEMA]),
    "train-propensity": JobSpec(
        propensity.train_purchase_propensity, [MESSAGES_SCHEMA]
    ),
    "train-recommendations": JobSpec(
        recommendations.train_recommendations, [MESSAGES_SCHEMA]
    ),
    "train-segments": JobSpec(segments.train_visitor_segments, [MESSAGES_SCHEMA]),
}

SCORING_JOBS = {
    "crawlers": JobSpec(crawlers.score_crawlers, [LINES_SCHEMA]),
    "anomalies": JobSpec(anomalies.score_session_anomalies, [LINES_SCHEMA]),
    "next-url": JobSpec(prediction.score_next_url, [LINES_SCHEMA]),
    "propensity": JobSpec(propensity.score_purchase_propensity, [MESSAGES_SCHEMA]),
    "segments": JobSpec(segments.assign_visitor_segments, [MESSAGES_SCHEMA]),
}


def discover_reports() -> dict[str, Callable]:
    """Return all functions in ``logweir.plans`` that take ``(spark, data_dir)``, keyed by name."""
    modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
