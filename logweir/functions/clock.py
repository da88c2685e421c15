"""Timestamp arithmetic that does not depend on the session time zone.

Tables store timestamps as ``timestamp_ntz`` in UTC. Windows and ticks are computed as integer epoch
seconds, which are cheap to group and join on, and converted back in the final projection.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

EPOCH = datetime(1970, 1, 1)

_EPOCH_SQL = f"TIMESTAMP_NTZ '{EPOCH}'"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_instant(utc_ts: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``, the only type that watermarks accept."""
    return F.timestamp_seconds(
        (_to_column(utc_ts) - F.expr(_EPOCH_SQL)).cast("decimal(18, 6)")
    )


def from_instant(instant: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_micros(F.unix_micros(instant))


def epoch_micros(utc_ts: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch microseconds."""
    return F.unix_micros(to_instant(utc_ts))


def epoch_seconds(utc_ts: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch seconds, rounding down."""
    return F.unix_seconds(to_instant(utc_ts))


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a UTC ``timestamp_ntz``."""
    return F.expr(_EPOCH_SQL) + _to_column(micros) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def from_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC ``timestamp_ntz``."""
    return F.expr(_EPOCH_SQL) + _to_column(seconds) * interval_literal(1)


def utc_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive datetimes are treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def interval_literal(seconds: int) -> Column:
    """Return an interval literal for timestamp arithmetic."""
    return F.expr(f"INTERVAL '{seconds:d}' SECOND")


def floor_to_multiple(number: Column | str, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step``, toward negative infinity."""
    if step <= 0:
        raise ValueError(f"step must be positive, got {step}")
    return _to_column(number) - F.pmod(_to_column(number), F.lit(step))


def interval_start(utc_ts: Column | str, seconds: int) -> Column:
    """Return the start, in epoch seconds, of the enclosing epoch-aligned interval ``[start, end)``."""
    return floor_to_multiple(epoch_seconds(utc_ts), seconds)


def interval_end(utc_ts: Column | str, seconds: int) -> Column:
    """Return the exclusive end, in epoch seconds, of the enclosing epoch-aligned interval."""
    return interval_start(utc_ts, seconds) + seconds


def format_hour(utc_ts: Column | str) -> Column:
    """Format the date and hour as a sortable, path-safe string such as ``2024-06-01T04``."""
    hour = F.lpad(F.hour(utc_ts).cast("string"), 2, "0")
    return F.concat(_to_column(utc_ts).cast("date").cast("string"), F.lit("T"), hour)
