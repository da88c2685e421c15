"""Helpers for building synthetic feeds and comparing results."""

import math
import re
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.sources.tables import LINES_SCHEMA, MESSAGES_SCHEMA, RECORDS_SCHEMA
from logweir.sql import build_query
from logweir.streaming.feeds import ParquetFeed, RunMode
from logweir.streaming.output import Output
from logweir.streaming.supervise import await_termination

START = datetime(2024, 1, 1)

_SCHEMAS = {
    "text_lines": LINES_SCHEMA,
    "access_lines": LINES_SCHEMA,
    "page_view_messages": MESSAGES_SCHEMA,
    "activity_messages": MESSAGES_SCHEMA,
    "activity_records": RECORDS_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def log_line(
    ip: str = "10.0.0.1",
    url: str = "/",
    *,
    logged: float = 0,
    uid: str = "-",
    status: int = 200,
    size: int | str = 5,
    referer: str = "-",
    agent: str = "browser",
) -> str:
    timestamp = f"{at(logged):%d/%b/%Y:%H:%M:%S} +0000"
    return f'{ip} - {uid} [{timestamp}] "GET {url} HTTP/1.1" {status} {size} "{referer}" "{agent}"'


def view(device: str, page: str) -> str:
    return f"time\t{device}\tweb\t{page}"


def event(
    action: str,
    visitor: str = "v",
    product: str = "p",
    page: str = "/",
    referrer: str = "",
):
    return f"time,{referrer},{action},{visitor},{page},{product}\n"


def as_lines(timed: Iterable[tuple[float, str | None]], first: int = 0) -> list[tuple]:
    """Build line table rows from (second, line) pairs."""
    return [(seq, at(second), line) for seq, (second, line) in enumerate(timed, first)]


def as_messages(
    timed: Iterable[tuple[float, str | None]], first: int = 0
) -> list[tuple]:
    """Build message table rows from (second, value) pairs."""
    return [
        (0, offset, ts, None, value) for offset, ts, value in as_lines(timed, first)
    ]


def _arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )


def make_lines_df(
    spark: SparkSession, timed: Iterable[tuple[float, str | None]]
) -> DataFrame:
    return spark.createDataFrame(
        _arrow_table(as_lines(timed), LINES_SCHEMA), LINES_SCHEMA
    )


def make_messages_df(
    spark: SparkSession, timed: Iterable[tuple[float, str | None]]
) -> DataFrame:
    return spark.createDataFrame(
        _arrow_table(as_messages(timed), MESSAGES_SCHEMA), MESSAGES_SCHEMA
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the source tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            _arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class ManualFeed:
    """A Parquet feed populated by the test, restarting its streaming job for each input batch."""

    def __init__(self, output: Output, schema: str, start: Callable, **settings):
        self._folder = Path(output.path).with_name("inbox")
        self._folder.mkdir()
        self._output = output
        self._schema = schema
        self._start = start
        self._settings = settings
        self._delivered = 0

    def deliver_rows(
        self, rows: list[tuple], until: RunMode = RunMode.CAUGHT_UP
    ) -> StreamingQuery:
        path = self._folder / f"{self._delivered}.parquet"
        pq.write_table(_arrow_table(rows, self._schema), path)
        self._delivered += len(rows)
        return self.run(until)

    def deliver(self, *timed: tuple[float, str | None]) -> StreamingQuery:
        build_rows = as_lines if self._schema == LINES_SCHEMA else as_messages
        return self.deliver_rows(build_rows(timed, self._delivered))

    def run(self, until: RunMode = RunMode.CAUGHT_UP) -> StreamingQuery:
        feed = ParquetFeed(
            self._output.spark, str(self._folder), self._schema, until=until
        )
        query = self._start(feed, self._output, **self._settings)
        await_termination(query)
        return query

    def drain(self) -> StreamingQuery:
        return self.run(RunMode.DRAINED)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def parse_printed_times(stdout: str, title: str) -> list[tuple[datetime]]:
    """Return the timestamp of each printed heading matching ``title`` as a one-column row."""
    timestamps = re.findall(rf"^--- {title} at (.+) ---$", stdout, re.MULTILINE)
    return [(datetime.fromisoformat(ts),) for ts in timestamps]


def run_duckdb_query(
    data_dir: str, query: str, *query_names: str
) -> duckdb.DuckDBPyRelation:
    """Run ``query`` in DuckDB over ``data_dir``, materializing the named queries as tables."""
    connection = duckdb.connect()
    for name in _SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name in query_names:
        connection.execute(f"CREATE TABLE {name} AS {build_query(name)}")
    return connection.sql(query)


def assert_matches_sql(actual: pa.Table, data_dir: str, query_name: str) -> None:
    """Assert that schema and rows match the named query, with floats equal to nine digits."""
    expected = run_duckdb_query(data_dir, build_query(query_name)).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = (
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
    )
    for actual_row, expected_row in zip(actual, expected):
        for column, value in expected_row.items():
            if (
                isinstance(value, float)
                and actual_row[column]
                and math.isclose(actual_row[column], value)
            ):
                expected_row[column] = actual_row[column]
        assert actual_row == expected_row
    assert len(actual) == len(expected)
