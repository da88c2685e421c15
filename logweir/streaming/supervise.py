"""Helpers for awaiting streaming queries and restarting them on failure."""

import logging
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

_log = logging.getLogger(__name__)


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, stopping it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_with_retries(
    start_query: Callable[[], StreamingQuery],
    max_attempts: int = 6,
    first_pause_seconds: float = 1.0,
) -> None:
    """Run a streaming query to completion, restarting it from its checkpoint on failure.

    Retries use exponential backoff. Completing a trigger resets the failure count; after
    ``max_attempts`` consecutive failures without progress, the last exception is re-raised.
    """
    failures = 0
    while True:
        query = start_query()
        try:
            await_termination(query)
            return
        except StreamingQueryException as error:
            failures = 1 if query.lastProgress else failures + 1
            if failures >= max_attempts:
                raise
            backoff = first_pause_seconds * 2 ** (failures - 1)
            _log.warning(
                "restarting in %.0f s after: %s", backoff, str(error).partition("\n")[0]
            )
            time.sleep(backoff)
