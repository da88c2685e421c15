"""Log and clickstream analytics on Spark."""

import dataclasses
import inspect
import typing
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from logweir import catalog
from logweir.plans.ingest.publish import publish_to_folder, publish_to_topic
from logweir.session import small_file_settings, session_builder, set_defaults
from logweir.sources.tables import RECORDS_SCHEMA
from logweir.streaming.console import Preview
from logweir.streaming.feeds import (
    Feed,
    FileTimestampSource,
    ParquetFeed,
    SocketFeed,
    TextFolderFeed,
    TopicFeed,
    RunMode,
)
from logweir.streaming.output import Output
from logweir.streaming.replay import SLICE_HOURS, replay
from logweir.streaming.supervise import run_with_retries

_SOURCE_FORMATS = {
    "socket": "socket://HOST:PORT",
    "kafka": "kafka://SERVER[,SERVER]/TOPIC[?OPTION=VALUE&...]",
    "text": "text:FOLDER[?time=discovery|modification|name]",
    "parquet": "parquet:FOLDER",
    "replay": "replay:TABLE",
}


def _parse_source(text: str) -> tuple[str, str]:
    """Parse a source argument into its source type and address."""
    kind, _, address = text.partition(":")
    if kind not in _SOURCE_FORMATS or not address:
        raise ArgumentTypeError(
            f"expected one of {', '.join(_SOURCE_FORMATS.values())}"
        )
    return kind, address


def _topic(address: str) -> tuple[str, str, dict[str, str]]:
    """Parse a Kafka address into bootstrap servers, topic and connector options."""
    parts = urlsplit(address)
    topic = parts.path.strip("/")
    if not parts.netloc or not topic:
        raise ValueError(f"expected {_SOURCE_FORMATS['kafka']}")
    return parts.netloc, topic, dict(parse_qsl(parts.query))


def open_stream_source(
    spark: SparkSession, kind: str, address: str, schema: str, **feed_kwargs
) -> Feed:
    """Create the feed for a parsed source argument."""
    if kind == "socket":
        host, _, port = address.removeprefix("//").rpartition(":")
        return SocketFeed(spark, host, int(port), **feed_kwargs)
    if kind == "kafka":
        servers, topic, options = _topic(address)
        max_offsets = int(options.pop("maxOffsetsPerTrigger", 0)) or None
        feed_kwargs |= {"messages_per_trigger": max_offsets}
        return TopicFeed(spark, servers, topic, options=options, **feed_kwargs)
    if kind == "text":
        set_defaults(spark, small_file_settings(spark))
        folder, _, file_time = address.partition("?time=")
        return TextFolderFeed(
            spark,
            folder,
            file_time=FileTimestampSource(file_time or "discovery"),
            **feed_kwargs,
        )
    if kind == "parquet":
        return ParquetFeed(spark, address, schema, **feed_kwargs)
    raise ValueError("a replay cannot be combined with a live source")


def _get_keyword_only_params(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_job_options(parser: ArgumentParser, function: Callable) -> None:
    """Add a CLI option per keyword-only job parameter, expanding dataclasses into their fields."""
    for parameter in _get_keyword_only_params(function):
        flag = "--" + parameter.name.replace("_", "-")
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if dataclasses.is_dataclass(param_type):
            _add_job_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=param_type, required=True)
        else:
            converter = datetime.fromisoformat if param_type is datetime else param_type
            default = parameter.default
            parser.add_argument(
                flag, type=converter, default=default, help="default: %(default)s"
            )


def _settings(arguments: Namespace, function: Callable) -> dict:
    settings = {}
    for parameter in _get_keyword_only_params(function):
        if dataclasses.is_dataclass(config_cls := parameter.annotation):
            settings[parameter.name] = config_cls(**_settings(arguments, config_cls))
        else:
            settings[parameter.name] = getattr(arguments, parameter.name)
    return settings


def _run_stream(spark: SparkSession, arguments: Namespace) -> None:
    job = catalog.STREAMING_JOBS[arguments.job]
    start_job = partial(job.run, **_settings(arguments, job.run))
    output = Output(spark, arguments.output, Preview(arguments.preview))
    sources = list(zip(arguments.source, job.schemas))
    if all(kind == "replay" for (kind, _), _ in sources):
        schemas = {path: schema for (_, path), schema in sources}
        replay(start_job, schemas, output, arguments.slice_hours)
        return
    feed_kwargs = {"until": RunMode(arguments.until)}
    if arguments.lateness_seconds is not None:
        feed_kwargs["lateness_seconds"] = arguments.lateness_seconds
    if arguments.wall_clock:
        feed_kwargs["wall_clock"] = True
    if arguments.in_order:
        feed_kwargs["in_order"] = True
    feeds = [
        open_stream_source(spark, *source, schema, **feed_kwargs)
        for source, schema in sources
    ]
    run_with_retries(lambda: start_job(*feeds, output))


def _run_batch(spark: SparkSession, arguments: Namespace) -> None:
    job = catalog.BATCH_JOBS[arguments.job]
    sources = zip(arguments.input, job.schemas)
    input_dfs = [spark.read.schema(schema).parquet(path) for path, schema in sources]
    job.run(*input_dfs, arguments.output, **_settings(arguments, job.run))


def _run_score(spark: SparkSession, arguments: Namespace) -> None:
    job = catalog.SCORING_JOBS[arguments.job]
    input_df = spark.read.schema(job.schemas[0]).parquet(arguments.input)
    job.run(input_df, arguments.model, **_settings(arguments, job.run)).write.parquet(
        arguments.output
    )


def _run_report(spark: SparkSession, arguments: Namespace) -> None:
    report_df = catalog.discover_reports()[arguments.job](spark, arguments.data)
    if arguments.output:
        report_df.write.parquet(arguments.output)
    else:
        report_df.show(truncate=60)


def _run_publish(spark: SparkSession, arguments: Namespace) -> None:
    records_df = spark.read.schema(RECORDS_SCHEMA).parquet(arguments.input)
    if arguments.to.startswith("kafka:"):
        publish_to_topic(records_df, *_topic(arguments.to.removeprefix("kafka:")))
    else:
        publish_to_folder(records_df, arguments.to)


def _add_job_parser(subparsers, name: str, function: Callable) -> ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    return subparsers.add_parser(name, help=summary, description=description)


def _add_stream_arguments(parser: ArgumentParser, num_sources: int) -> None:
    formats = ", ".join(_SOURCE_FORMATS.values())
    parser.add_argument(
        "--source", type=_parse_source, nargs=num_sources, required=True, help=formats
    )
    parser.add_argument(
        "--output", required=True, help="folder for results, state and checkpoint"
    )
    parser.add_argument(
        "--until", choices=[mode.value for mode in RunMode], default="stopped"
    )
    parser.add_argument(
        "--lateness-seconds", type=int, help="how long to wait for stragglers"
    )
    parser.add_argument(
        "--wall-clock", action="store_true", help="close windows in silence too"
    )
    parser.add_argument(
        "--in-order", action="store_true", help="no row can be late; do not look"
    )
    parser.add_argument(
        "--slice-hours",
        type=int,
        default=SLICE_HOURS,
        help="history per trigger of a replay",
    )
    parser.add_argument(
        "--preview", choices=[mode.value for mode in Preview], default="all"
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="logweir", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, summary: str) -> ArgumentParser:
        command_parser = commands.add_parser(name, help=summary)
        command_parser.set_defaults(run=handler)
        return command_parser

    def add_job_subparsers(parent: ArgumentParser):
        return parent.add_subparsers(dest="job", required=True, metavar="JOB")

    stream_subparsers = add_job_subparsers(
        add_command("stream", _run_stream, "run a streaming job on a feed")
    )
    for name, job in catalog.STREAMING_JOBS.items():
        stream_parser = _add_job_parser(stream_subparsers, name, job.run)
        _add_stream_arguments(stream_parser, len(job.schemas))
        _add_job_options(stream_parser, job.run)

    batch_subparsers = add_job_subparsers(
        add_command("batch", _run_batch, "load, merge, backfill or train from a table")
    )
    for name, job in catalog.BATCH_JOBS.items():
        batch_parser = _add_job_parser(batch_subparsers, name, job.run)
        batch_parser.add_argument(
            "--input", nargs=len(job.schemas), required=True, help="raw Parquet"
        )
        batch_parser.add_argument(
            "--output", required=True, help="folder of the table or model"
        )
        _add_job_options(batch_parser, job.run)

    score_subparsers = add_job_subparsers(
        add_command("score", _run_score, "apply a trained model to another table")
    )
    for name, job in catalog.SCORING_JOBS.items():
        score_parser = _add_job_parser(score_subparsers, name, job.run)
        score_parser.add_argument("--input", required=True, help="raw Parquet")
        score_parser.add_argument(
            "--model", required=True, help="output folder of a training run"
        )
        score_parser.add_argument("--output", required=True, help="new Parquet folder")
        _add_job_options(score_parser, job.run)

    report_subparsers = add_job_subparsers(
        add_command("report", _run_report, "compute a report over stored feeds")
    )
    for name, function in sorted(catalog.discover_reports().items()):
        report_parser = _add_job_parser(report_subparsers, name, function)
        report_parser.add_argument(
            "--data", required=True, help="folder with the stored feeds"
        )
        report_parser.add_argument(
            "--output", help="new Parquet folder; by default a sample is printed"
        )

    publish_parser = add_command(
        "publish", _run_publish, "publish typed shop records as messages"
    )
    publish_parser.add_argument(
        "--input", required=True, help="Parquet table of records"
    )
    publish_parser.add_argument(
        "--to", required=True, help=f"a folder or {_SOURCE_FORMATS['kafka']}"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    arguments.run(session_builder().getOrCreate(), arguments)
