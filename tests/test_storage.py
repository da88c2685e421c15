"""Tests that tables stay consistent when loads are repeated, reordered or interrupted."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logweir.functions.clock import from_micros
from logweir.plans.ingest import quarantine, reconciliation, repair, typed_tables
from logweir.plans.shop import visitor_activity
from logweir.plans.urls.logged_minutes import merge_url_counts, read_url_counts
from logweir.plans.words import archive
from logweir.session import defaults
from logweir.sources.tables import RECORDS_SCHEMA
from logweir.storage import files, hourly, keyed, scratch
from logweir.storage.keyed import KeyedTable, Keys
from logweir.storage.tables import SnapshotTable, replace_partitions
from logweir.streaming.output import Output
from tests.support import (
    at,
    event,
    make_lines_df,
    log_line,
    make_messages_df,
    collect_sorted_rows,
    view,
)

START_EPOCH_SECONDS = 1_704_067_200


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


def test_snapshot_retention_deletes_only_versions_from_current_app(
    spark, path, monkeypatch
):
    with monkeypatch.context() as other_app_patch:
        other_app_patch.setattr(SnapshotTable, "_written_by_path", defaultdict(dict))
        SnapshotTable(spark, path, "id bigint").replace(spark.range(1))
    for size in (2, 3):
        table = SnapshotTable(spark, path, "id bigint", retain=1)
        table.replace(spark.range(size), size=size)
    latest = table.latest()
    assert (latest.version, latest.rows.count(), latest.notes) == (2, 3, {"size": 3})
    assert [int(name[1:13]) for name in files.list_names(spark, path)] == [0, 2]


def test_small_upserts_do_not_shuffle_or_rewrite_large_table(spark, path, capsys):
    def upsert(updates_df):
        table = KeyedTable(spark, path, "key bigint, n bigint", "key")
        return table.update(
            table.latest(),
            Keys.of(updates_df, "key"),
            updates_df,
            table.latest().version + 1,
        )

    upsert(spark.range(1_000_000).selectExpr("nullif(id, 0) AS key", "0L AS n"))
    for n in range(1, 16):
        latest = upsert(
            spark.range(n, numPartitions=1).selectExpr("nullif(id, 0) key", f"{n}L n")
        )
    assert spark.read.parquet(latest.path).count() == 15
    assert collect_sorted_rows(latest.rows.groupBy("n").count()) == [
        (0, 999_985),
        (15, 15),
    ]
    assert len(files.list_names(spark, path)) == 12
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        Keys.of(spark.range(50).toDF("key"), "key").select(latest.rows).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_expired_rows_are_hidden_immediately_and_dropped_on_compaction(
    spark, path, monkeypatch
):
    monkeypatch.setattr(keyed, "_BROADCAST_BYTES", 0)
    table = KeyedTable(spark, path, "id bigint, ts timestamp_ntz", "id")

    def upsert(start, stop, expiry):
        updates_df = spark.range(start, stop).withColumn("ts", from_micros("id"))
        latest = table.latest()
        return table.update(
            latest,
            Keys.of(updates_df, "id"),
            updates_df,
            latest.version + 1,
            {"ts": expiry},
        )

    upsert(0, 1_000, expiry=0)
    assert collect_sorted_rows(upsert(999, 1_001, expiry=998).rows, "id") == [
        (998,),
        (999,),
        (1_000,),
    ]
    compacted = upsert(2_000, 9_000, expiry=1_000)
    assert spark.read.parquet(compacted.path).count() == compacted.rows.count() == 7_001


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.ManagedFolder(spark, str(tmp_path))


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark, "anything")


def test_access_log_load_overwrites_only_affected_hour_partitions(spark, path):
    first_hour_df = make_lines_df(
        spark, [(0, log_line()), (1, "made-up garbage"), (2, None)]
    )
    for batch_df in (
        first_hour_df,
        make_lines_df(spark, [(3_600, log_line())]),
        first_hour_df,
    ):
        table_df = typed_tables.write_access_log_table(batch_df, path)
    assert collect_sorted_rows(table_df, "ts", "is_valid") == [
        (at(0), True),
        (at(1), False),
        (at(2), False),
        (at(3_600), True),
    ]
    invalid_df = typed_tables.read_invalid_lines(spark, path)
    assert collect_sorted_rows(invalid_df, "seq", "line") == [
        (1, "made-up garbage"),
        (2, None),
    ]


def test_same_hour_loads_accumulate_and_upsert_corrected_lines(spark, path):
    raw_df = make_lines_df(
        spark, [(0, log_line()), (1, "made-up garbage"), (1_900, log_line())]
    )
    corrected_df = raw_df.filter("seq = 1").withColumn("line", F.lit(log_line()))
    for batch_df in (raw_df.filter("seq < 2"), raw_df.filter("seq = 2"), corrected_df):
        table_df = typed_tables.write_access_log_table(batch_df, path)
    assert collect_sorted_rows(table_df, "seq", "is_valid") == [
        (0, True),
        (1, True),
        (2, True),
    ]
    assert typed_tables.read_invalid_lines(spark, path).isEmpty()


def test_interrupted_quarantine_replay_completes_on_retry(spark, path, monkeypatch):
    common_format_line = log_line().removesuffix(' "-" "browser"')
    lines = [
        log_line(),
        log_line() + " \r\n",
        common_format_line + "\n",
        "made-up garbage ",
        None,
    ]
    typed_tables.write_access_log_table(make_lines_df(spark, enumerate(lines)), path)

    def write_one_row_and_crash(df, *args):
        replace_partitions(df.limit(1), *args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(hourly, "replace_partitions", write_one_row_and_crash)
        repair.replay_quarantine(spark, path)
    for _ in range(2):
        assert collect_sorted_rows(
            repair.replay_quarantine(spark, path), "seq", "outcome", "agent"
        ) == [
            (0, "valid", "browser"),
            (1, "repaired", "browser"),
            (2, "repaired", "-"),
            (3, "rejected", None),
            (4, "rejected", None),
        ]
    assert collect_sorted_rows(
        typed_tables.read_invalid_lines(spark, path), "line"
    ) == [(None,), (lines[3],)]


def test_reconciliation_resumes_without_duplicates_and_detects_missing_messages(
    spark, path
):
    rows = [
        (0, None, "r", "sale", None, "/", "two\nlines"),
        (1, at(0), "a,b", "sale", "", "/", ""),
    ]
    records_df = spark.createDataFrame(rows, RECORDS_SCHEMA)
    output = Output(spark, path)
    reconciliation.reconcile_activity(
        records_df.filter("record_id = 0"), path, topic=f"{path}-topic"
    )
    with pytest.raises(quarantine.ReconciliationError):
        reconciliation.reconcile_counts(records_df, output)
    report_df = reconciliation.reconcile_activity(
        records_df, path, topic=f"{path}-topic"
    )
    assert collect_sorted_rows(report_df) == [("", 2, 1, 1, 2, 1)]
    rejected_df = reconciliation.read_rejected(output)
    assert collect_sorted_rows(rejected_df, "msg_offset", "reason") == [
        (1, "too_many_fields")
    ]


def test_page_views_and_rejected_messages_are_deduplicated(spark, path):
    messages_df = make_messages_df(
        spark, [(0, view("d", "/")), (0, view("d", "/")), (1, "short")]
    )
    for batch_df in (
        messages_df.union(messages_df),
        messages_df.union(messages_df),
        messages_df.limit(1),
    ):
        table_df = typed_tables.write_page_view_table(batch_df, path)
    assert collect_sorted_rows(table_df, "msg_offset") == [(0,), (1,)]
    rejected_df = typed_tables.read_rejected_messages(spark, path)
    assert collect_sorted_rows(rejected_df) == [
        (0, 2, at(1), "too_few_fields", "short")
    ]


def test_quarantine_detects_conflicting_messages_at_same_offset(spark, path):
    conflicting_df = make_messages_df(spark, [(0, view("d", "/"))]).union(
        make_messages_df(spark, [(0, "x")])
    )
    source_dfs = [make_lines_df(spark, []), conflicting_df, make_messages_df(spark, [])]
    with pytest.raises(
        quarantine.ReconciliationError, match="page_view_messages: 1 received"
    ):
        quarantine.write_quarantine(*source_dfs, path)


def test_visitor_totals_merge_is_idempotent_and_order_independent(spark, path):
    batches = {
        "later": make_messages_df(
            spark, [(4_000, event("sale", "a")), (4_001, event("wish", "b"))]
        ),
        "earlier": make_messages_df(spark, [(5, event("page_view", "a"))]),
    }
    for load_id in ("later", "earlier", "later"):
        visitor_activity.merge_visitor_totals(batches[load_id], path, load=load_id)
    assert collect_sorted_rows(visitor_activity.read_visitor_totals(spark, path)) == [
        ("a", 1, 0, 1, 2, at(5), at(4_000)),
        ("b", 0, 0, 0, 1, at(4_001), at(4_001)),
    ]


def test_failed_merge_leaves_previous_totals_readable(spark, path):
    batch_df = make_messages_df(spark, [(0, event("sale"))])
    visitor_activity.merge_visitor_totals(batch_df, path, load="first")
    failing_df = scratch.materialize(batch_df, "load").filter(
        F.assert_true(F.col("ts").isNull()).isNull()
    )
    with pytest.raises(PySparkException):
        visitor_activity.merge_visitor_totals(failing_df, path, load="second")
    assert collect_sorted_rows(
        visitor_activity.read_visitor_totals(spark, path), "sales"
    ) == [(1,)]
    visitor_activity.merge_visitor_totals(batch_df, path, load="second")
    assert collect_sorted_rows(
        visitor_activity.read_visitor_totals(spark, path), "sales"
    ) == [(2,)]


def test_late_lines_rewrite_only_affected_hour_partitions(spark, path):
    def list_second_hour_files():
        return sorted(Path(path, "counts", "logged_hour=2024-01-01T01").glob("part-*"))

    on_time_df = make_lines_df(
        spark, [(0, log_line(logged=0)), (3_600, log_line(logged=3_600))]
    )
    merge_url_counts(on_time_df, path, load="on-time")
    original_files = list_second_hour_files()
    for _ in range(2):
        merge_url_counts(
            make_lines_df(spark, [(9_000, log_line(logged=59))]), path, load="late"
        )
    assert collect_sorted_rows(read_url_counts(spark, path)) == [
        (at(60), "/", 2, 2),
        (at(3_660), "/", 1, 1),
    ]
    assert original_files and list_second_hour_files() == original_files


def test_single_hour_backfill_preserves_adjacent_hours(spark, path):
    messages = [(second, event("sale")) for second in (100, 3_500, 3_700, 7_100, 7_300)]
    complete_df = make_messages_df(spark, [*messages, (5_000, event("sale"))])
    visitor_activity.backfill_visitor_activity(make_messages_df(spark, messages), path)
    backfilled_df = visitor_activity.backfill_visitor_activity(
        complete_df, path, since=at(3_600), until=at(7_200)
    )
    assert collect_sorted_rows(backfilled_df) == collect_sorted_rows(
        visitor_activity.compute_sliding_activity(complete_df)
    )
    with pytest.raises(ValueError, match="whole hours"):
        visitor_activity.backfill_visitor_activity(complete_df, path, since=at(60))


def test_backfill_splits_large_hour_into_files_by_output_row_count(spark, path):
    num_visitors = 150_000
    messages_df = make_messages_df(
        spark, [(100, event("sale", f"v{n}")) for n in range(num_visitors)]
    )
    report_df = visitor_activity.backfill_visitor_activity(messages_df, path)
    rows_per_file = [
        count for _, count in report_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert max(rows_per_file) <= 4_000_000
    window_totals_df = report_df.groupBy("window_end").agg(F.count("*"), F.sum("sales"))
    assert collect_sorted_rows(window_totals_df) == [
        (at(end), num_visitors, num_visitors) for end in range(110, 401, 10)
    ]


def test_backfill_returns_no_rows_for_empty_input(spark, path):
    assert not collect_sorted_rows(
        visitor_activity.backfill_visitor_activity(make_messages_df(spark, []), path)
    )


def test_read_word_snapshot_returns_only_requested_snapshot(spark, path):
    archive.write_word_archive(
        make_lines_df(spark, [(0, "a a"), (7, "a"), (4_000, "b")]), path
    )
    snapshot_df = archive.read_word_snapshot(spark, path, START_EPOCH_SECONDS + 3_600)
    assert collect_sorted_rows(snapshot_df) == [(at(3_600), "a", 3, 2)]
