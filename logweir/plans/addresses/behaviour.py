"""Request features that distinguish bots from humans without relying on the user agent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.sources.access_log import NO_VALUE, is_client_error

# Static assets that a browser fetches along with a page.
_STATIC_ASSET_PATTERN = r"\.(css|js|png|jpe?g|gif|svg|webp|ico|woff2?)(\?|\z)"


def request_flags() -> dict[str, Column]:
    """Return boolean feature expressions for a parsed log line, keyed by column name."""
    return {
        "unreferred": F.col("referer").isin(NO_VALUE, ""),
        "assets": F.col("url").rlike(_STATIC_ASSET_PATTERN),
        "robots_file": F.col("url") == "/robots.txt",
        "signed_in": F.col("uid") != NO_VALUE,
        "client_errors": is_client_error(),
        "not_get": ~F.col("request").startswith("GET "),
    }
