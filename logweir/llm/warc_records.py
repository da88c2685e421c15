"""Serializes web pages as WARC 1.1 records (ISO 28500) and extracts fields from parsed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.frames import SaltedGroups

RECORD_END = "\r\n\r\n"

_PAGE_URN_PREFIX = "urn:logweir:page:"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a binary header, including its closing blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _build_record_id(page_id_col: str) -> Column:
    page_id = F.coalesce(F.col(page_id_col).cast("string"), F.lit(""))
    return F.format_string(
        f"<{_PAGE_URN_PREFIX}%s:%s>", page_id, F.substring("digest", 1, 16)
    )


def page_id_of(record_id: Column | str) -> Column:
    """Extract the page id from a ``build_page_records`` record id. Return null for other ids."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN_PREFIX}(-?\d+):", 1).try_cast(
        "bigint"
    )


def _sanitize_uri(url_col: str) -> Column:
    uri = F.coalesce(F.nullif(url_col, F.lit("")), F.lit("about:blank"))
    for character in "\t\n\r ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def build_page_records(
    pages_df: DataFrame, date: str, min_revisit_bytes: int = 100
) -> DataFrame:
    """Serialize each ``page_id``, ``url`` and ``html`` to a binary ``record``, without ``RECORD_END``.

    ``date`` is the capture timestamp, e.g. ``2024-06-01T00:00:00Z``. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response record,
    and the others become revisit records that reference it and omit the payload.

    A null ``html`` is treated as empty and a missing ``url`` defaults to ``about:blank``. Rows tied
    for the lowest id all become responses, and null ids sort last. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payload_cols = payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    digest_groups = SaltedGroups(
        pages_df.select("page_id", "url", *payload_cols), "digest", ["page_id"]
    )
    pages_df = digest_groups.join(digest_groups.summarize(original=F.min("page_id")))

    payload_size = F.length("payload")
    is_revisit = (payload_size >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": payload_size,
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": _sanitize_uri("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _build_record_id("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    record = F.concat(_build_header("WARC/1.1", warc_fields), http_header, body)
    return pages_df.select("page_id", record.alias("record"))


def extract_header_field(header: Column | str, name: str) -> Column:
    """Return the first value of the field ``name`` in a WARC or HTTP header, or null if absent."""
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )
