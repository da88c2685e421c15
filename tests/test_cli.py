"""Test the CLI in-process using the test suite's Spark session."""

import inspect

import pytest

from logweir import catalog, cli
from logweir.plans.addresses.monitor import MONITOR_REPORT_SCHEMA
from logweir.plans.shop.visitor_activity import read_visitor_totals
from logweir.sources.tables import LINES_SCHEMA, MESSAGES_SCHEMA
from logweir.streaming.feeds import SocketFeed, TopicFeed
from tests.support import (
    as_lines,
    as_messages,
    at,
    event,
    log_line,
    collect_sorted_rows,
    write_tables,
)


def run(command: str, *extra_args: str) -> None:
    cli.main([*command.split(), *extra_args])


def test_every_job_has_help_and_signature_matches_declared_inputs(capsys):
    parser = cli.build_parser()
    for command, jobs in {
        "stream": catalog.STREAMING_JOBS,
        "batch": catalog.BATCH_JOBS,
    }.items():
        for name, job in jobs.items():
            parameters = inspect.signature(job.run).parameters.values()
            positional = [p for p in parameters if p.kind is p.POSITIONAL_OR_KEYWORD]
            assert len(positional) == len(job.schemas) + 1
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([command, name, "--help"])
            assert "--output" in capsys.readouterr().out


def test_streaming_job_reads_durations_from_cli_options(tmp_path, output, capsys):
    hits = [(0, "/expired"), (100, "/a"), (101, "/b")]
    lines = as_lines((second, log_line(url=url)) for second, url in hits)
    data_dir = write_tables(tmp_path / "data", access_lines=lines)
    run(
        "stream traffic-monitor --idle-seconds 60 --tick-seconds 10 --clickstream-length 1",
        f"--source=replay:{data_dir}/access_lines.parquet",
        f"--output={output.path}",
    )
    assert collect_sorted_rows(output.read(MONITOR_REPORT_SCHEMA)) == [
        (at(110), 1, "10.0.0.1", 2, "/a")
    ]
    assert "busiest addresses at 2024-01-01 00:01:50" in capsys.readouterr().out


def test_batch_and_sql_jobs_consume_published_records(spark, tmp_path, output):
    records = [(n, at(n), "mail", "sale", "v", "/", "p") for n in range(3)]
    data_dir = write_tables(tmp_path / "data", activity_records=records)
    topic_dir = tmp_path / "topic"
    totals_dir = str(tmp_path / "totals")
    run("publish", f"--input={data_dir}/activity_records.parquet", f"--to={topic_dir}")

    run(
        "batch merge-visitor-totals --load monday",
        f"--input={topic_dir}",
        f"--output={totals_dir}",
    )
    assert collect_sorted_rows(
        read_visitor_totals(spark, totals_dir), "visitor", "sales"
    ) == [("v", 3)]

    run(
        "stream activity-sql --until drained",
        "--query=SELECT product, count(*) AS n FROM events GROUP BY product",
        f"--source=parquet:{topic_dir}",
        f"--output={output.path}",
    )
    assert collect_sorted_rows(output.read("product string, n bigint")) == [("p", 3)]


def test_report_is_written_as_parquet(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", access_lines=as_lines([(0, log_line())]))
    run("report ip_clickstream", f"--data={data_dir}", f"--output={tmp_path}/report")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report")) == [
        ("10.0.0.1", 1, "/")
    ]


def test_trained_model_scores_unseen_data(spark, awkward_dir, tmp_path):
    new_visitor_messages = as_messages([(0, event("page_view", "newcomer"))])
    data_dir = write_tables(tmp_path / "data", activity_messages=new_visitor_messages)
    table = "activity_messages.parquet"
    model_dir = tmp_path / "model"
    scores_dir = f"{tmp_path}/scores"
    run(
        "batch train-segments --segments 2",
        f"--input={awkward_dir}/{table}",
        f"--output={model_dir}",
    )
    run(
        "score segments",
        f"--input={data_dir}/{table}",
        f"--model={model_dir}",
        f"--output={scores_dir}",
    )
    assert collect_sorted_rows(
        spark.read.parquet(scores_dir), "visitor", "segment"
    ) == [("newcomer", 0)]


def test_source_uris_resolve_to_feeds(spark):
    assert cli.open_stream_source(
        spark, "socket", "//logs:99", LINES_SCHEMA
    ) == SocketFeed(spark, "logs", 99)
    address = "//a:1,b:2/shop?maxOffsetsPerTrigger=9&startingOffsets=latest"
    assert cli.open_stream_source(
        spark, "kafka", address, MESSAGES_SCHEMA
    ) == TopicFeed(
        spark,
        "a:1,b:2",
        "shop",
        messages_per_trigger=9,
        options={"startingOffsets": "latest"},
    )
    with pytest.raises(SystemExit):
        run("stream word-count --source ftp://x --output nowhere")
