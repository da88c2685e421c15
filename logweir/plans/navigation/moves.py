"""Click transitions within sessions, the basis of the navigation jobs.

A *transition* (or *move*) is a pair of consecutive clicks in a session, possibly on the same URL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.sequences import with_previous
from logweir.plans.addresses.sessions import SessionConfig
from logweir.sources.access_log import clicks
from logweir.sources.tables import LINE_ORDER


def get_clicks_with_previous_url(lines: DataFrame, rules: SessionConfig) -> DataFrame:
    """Return each click with the previous URL as ``from_url`` (null at the start of a session)."""
    lagged = with_previous(clicks(lines), ["ip"], LINE_ORDER, ["ts", "url"])
    is_same_session = rules.tick() - rules.tick("previous.ts") <= rules.idle_seconds
    return lagged.withColumn(
        "from_url", F.when(is_same_session, F.col("previous.url"))
    ).drop("previous")
