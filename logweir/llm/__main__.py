"""Reports on a text corpus, and the WARC normaliser."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from logweir.llm import reports, warc
from logweir.session import session_builder

REPORTS = {
    name: function
    for name, function in inspect.getmembers(reports, inspect.isfunction)
    if function.__module__ == reports.__name__ and not name.startswith("_")
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m logweir.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in REPORTS.items():
        report_parser = subparsers.add_parser(name, help=inspect.getdoc(function))
        report_parser.add_argument(
            "--data", required=True, help="folder with the corpus tables"
        )
        report_parser.add_argument("--output", required=True, help="new Parquet folder")
    warc_parser = subparsers.add_parser(
        "normalise_warc", help="Give each WARC record its own gzip member."
    )
    warc_parser.add_argument(
        "--data", required=True, help="file, folder or glob of .warc.gz files"
    )
    warc_parser.add_argument(
        "--output", required=True, help="folder for archives and their indexes"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    spark = session_builder().getOrCreate()
    if arguments.job in REPORTS:
        REPORTS[arguments.job](spark, arguments.data).write.parquet(arguments.output)
    else:
        warc.normalise_archives(spark, arguments.data, arguments.output).show(
            truncate=False
        )


if __name__ == "__main__":
    main()
