"""Fault-tolerant socket source for the capture job, which runs unattended.

Spark's built-in socket source silently stalls when the peer disconnects, assigns no sequence
numbers and cannot recover from a checkpoint. This source reconnects and resumes ``seq`` from the
checkpoint. Sockets are not replayable, so lines in flight during a crash are lost, leaving a gap in
``seq``.
"""

import logging
import socket
import time
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from logweir.session import register_package_pickle_by_value
from logweir.sources.tables import LINES_SCHEMA

_CONNECT_TIMEOUT_SECONDS = 5
_READ_TIMEOUT_SECONDS = 1
_CHUNK_BYTES = 1 << 16


class LineReader(SimpleDataSourceStreamReader):
    """Stream reader that returns the lines received since the previous micro-batch."""

    def __init__(self, host: str, port: int):
        self._address = (host, port)
        self._connection: socket.socket | None = None
        self._unfinished = b""

    def connect(self) -> socket.socket:
        connection = socket.create_connection(
            self._address, timeout=_CONNECT_TIMEOUT_SECONDS
        )
        connection.setsockopt(socket.SOL_SOCKET, socket.SO_KEEPALIVE, 1)
        connection.setblocking(False)
        return connection

    def initialOffset(self) -> dict:
        return {"seq": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        rows = [
            (seq, datetime.now(UTC).replace(tzinfo=None), line.decode(errors="replace"))
            for seq, line in enumerate(self._waiting_lines(), start["seq"])
        ]
        return iter(rows), {"seq": start["seq"] + len(rows)}

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        if end != start:
            logging.getLogger(__name__).warning(
                "lines from %s up to %s are lost", start, end
            )
        return iter(())

    def _waiting_lines(self) -> Iterator[bytes]:
        """Yield lines until the socket would block or the read timeout expires.

        After a connection failure, the next call reconnects.
        """
        try:
            if self._connection is None:
                self._connection = self.connect()
            deadline = time.monotonic() + _READ_TIMEOUT_SECONDS
            while time.monotonic() < deadline:
                chunk = self._connection.recv(_CHUNK_BYTES)
                if not chunk:
                    raise ConnectionResetError("closed by the peer")
                yield from self._finished_lines(chunk)
        except BlockingIOError:
            return
        except OSError as error:
            logging.getLogger(__name__).warning(
                "no connection to %s: %s", self._address, error
            )
            if self._connection is not None:
                self._connection.close()
            last_line, self._unfinished, self._connection = self._unfinished, b"", None
            yield from last_line.splitlines()

    def _finished_lines(self, chunk: bytes) -> list[bytes]:
        """Return complete lines, terminated by LF, CRLF or CR, and buffer the remainder.

        A final line ending in CR stays buffered because its LF may arrive in the next chunk.
        """
        lines = (self._unfinished + chunk).splitlines(keepends=True)
        self._unfinished = b"" if lines[-1].endswith(b"\n") else lines.pop()
        return [line.rstrip(b"\r\n") for line in lines]


class SocketLines(DataSource):
    """The ``socket_lines`` streaming data source. Requires ``host`` and ``port`` options."""

    @classmethod
    def name(cls) -> str:
        return "socket_lines"

    @classmethod
    def register(cls, spark: SparkSession) -> None:
        register_package_pickle_by_value()
        spark.dataSource.register(cls)

    def schema(self) -> str:
        return LINES_SCHEMA

    def simpleStreamReader(self, schema) -> LineReader:
        return LineReader(self.options["host"], int(self.options["port"]))
