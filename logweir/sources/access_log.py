"""Parse web server logs in the combined log format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import from_instant
from logweir.functions.text import pushdown_barrier, split_fields

# Sentinel value under which malformed lines and requests are counted.
INVALID = "InvalidLogFound"

# Placeholder that a server logs for a missing account, size or referer.
NO_VALUE = "-"

# The combined log format and its nine capture groups. Extending the date or referer never fixes a
# failed match, so both are atomic to avoid catastrophic backtracking on concatenated lines.
LINE_PATTERN = (
    r'(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (?>\[(.+?)\] ")'
    r'(.*?)" (\d{3}) (\S+) (?>"(.*?)" ")(.*?)"'
)
_GROUPS = (
    "ip",
    "client",
    "uid",
    "date",
    "request",
    "status",
    "size",
    "referer",
    "agent",
)
_TYPED_FIELDS = (*_GROUPS, "is_valid", "has_url", "log_ts", "url", "bytes")

# Fast path: nearly all lines are ASCII, with quotes and spaces only where the format expects them.
# They also match LINE_PATTERN, but can be recognised without backtracking, and then only the
# fields that a job reads are extracted, by delimiter position.
_TOKEN_PATTERN = "[#-~]++"
_FAST_PATH_PATTERN = (
    r"\A\d{1,3}+\.\d{1,3}+\.\d{1,3}+\.\d{1,3}+ "
    rf"{_TOKEN_PATTERN} {_TOKEN_PATTERN} \[\d{_TOKEN_PATTERN} [+-]\d++\] "
    rf'"{_TOKEN_PATTERN} {_TOKEN_PATTERN} {_TOKEN_PATTERN}" \d\d\d {_TOKEN_PATTERN} "{_TOKEN_PATTERN}" "[ #-~]*+"\z'
)

# Logged dates look like 01/Jun/2024:04:43:36 +0530. The format alone is case-insensitive.
_DATE_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
_DATE_PATTERN = r"\A\d\d/[A-Z][a-z][a-z]/(?!0000)\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\z"


def _captures(line: Column) -> Column:
    """Extract all nine groups in a single match, or nine empty strings if the line does not match.

    No group can contain a newline, which makes it a safe separator.
    """
    pattern_with_fallback = rf"\A(?:{LINE_PATTERN}\z|(?s:.*))"
    replacement = "\n".join(f"${number}" for number in range(1, len(_GROUPS) + 1))
    return F.split(F.regexp_replace(line, pattern_with_fallback, replacement), "\n")


def _parse_log_timestamp(date: Column) -> Column:
    well_formed = F.when(date.rlike(_DATE_PATTERN), date)
    return from_instant(F.try_to_timestamp(well_formed, F.lit(_DATE_FORMAT)))


def _extract_fast_path_groups() -> dict[str, Column]:
    def extract_tokens(
        end_position: int, count: int = 1, delimiter: str = " "
    ) -> Column:
        return F.substring_index(
            F.substring_index("line", delimiter, end_position), delimiter, -count
        )

    return {
        "ip": extract_tokens(1),
        "client": extract_tokens(2),
        "uid": extract_tokens(3),
        "date": F.btrim(extract_tokens(5, 2), F.lit("[]")),
        "request": extract_tokens(2, delimiter='"'),
        "url": extract_tokens(7),
        "status": extract_tokens(9),
        "size": extract_tokens(10),
        "referer": extract_tokens(4, delimiter='"'),
        "agent": extract_tokens(6, delimiter='"'),
    }


def _extract_regex_groups() -> dict[str, Column]:
    """Extract the groups of a line that misses the fast path, or nulls if it is invalid.

    ``url`` is null unless the request has exactly three parts.
    """
    captures = F.col("_captures")
    is_valid = captures[_GROUPS.index("status")] != ""
    groups = {
        name: F.when(is_valid, captures[index]) for index, name in enumerate(_GROUPS)
    }
    request_parts = split_fields(groups["request"], " ")
    url = F.when(F.size(request_parts) == 3, F.get(request_parts, 1))
    return groups | {"ip": F.when(groups["ip"] != "", groups["ip"]), "url": url}


def _typed_fields() -> dict[str, Column]:
    is_fast_path = F.col("_is_plain")
    fast_groups = _extract_fast_path_groups()
    regex_groups = _extract_regex_groups()
    groups = {
        name: F.when(is_fast_path, fast_groups[name]).otherwise(regex_groups[name])
        for name in fast_groups
    }
    return {
        "is_valid": is_fast_path | regex_groups["status"].isNotNull(),
        "has_url": is_fast_path | regex_groups["url"].isNotNull(),
        "ip": groups["ip"],
        "client": groups["client"],
        "uid": groups["uid"],
        "log_ts": _parse_log_timestamp(groups["date"]),
        "request": groups["request"],
        "url": F.coalesce(groups["url"], F.lit(INVALID)),
        "status": groups["status"].cast("int"),
        "bytes": F.when(groups["size"].rlike(r"\A\d{1,18}\z"), groups["size"]).cast(
            "bigint"
        ),
        "referer": groups["referer"],
        "agent": groups["agent"],
    }


def parse(lines: DataFrame) -> DataFrame:
    """Parse ``line`` and add its typed fields to every row.

    ``is_valid`` indicates whether the whole line matches the format; if not, the fields are null. A
    missing ``ip``, an unparseable ``log_ts`` or non-numeric ``bytes`` are null on a valid line too.
    ``url`` is the second token of a three-part request (``has_url``), and otherwise ``INVALID``.
    A table that is already typed is returned unchanged.
    """
    if "is_valid" in lines.columns:
        return lines
    line = F.coalesce("line", F.lit(""))
    return (
        lines.withColumn("_is_plain", pushdown_barrier(line.rlike(_FAST_PATH_PATTERN)))
        .withColumn(
            "_captures", pushdown_barrier(F.when(~F.col("_is_plain"), _captures(line)))
        )
        .withColumns(_typed_fields())
        .drop("_is_plain", "_captures")
    )


def is_client_error() -> Column:
    return F.col("status").between(400, 499)


def is_server_error() -> Column:
    return F.col("status").between(500, 599)


def requests(lines: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows."""
    return parse(lines).filter("is_valid").drop("line", "is_valid", "has_url")


def hits(lines: DataFrame) -> DataFrame:
    """Extract ``ip`` and ``url`` from every line. For an invalid line both are ``INVALID``."""
    passthrough_columns = [
        name for name in lines.columns if name not in ("line", *_TYPED_FIELDS)
    ]
    ip = F.when(F.col("is_valid"), F.col("ip")).otherwise(INVALID)
    return parse(lines).select(*passthrough_columns, ip.alias("ip"), "url")


def clicks(lines: DataFrame) -> DataFrame:
    """Return the hits that have both an IP address and a valid URL."""
    return hits(lines).filter(F.col("ip").isNotNull() & (F.col("url") != INVALID))
