"""Cluster accounts that are linked, directly or transitively, by shared IP addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.graphs import connected_components
from logweir.operators.skew import with_group_totals
from logweir.sources.access_log import NO_VALUE, requests
from logweir.sources.tables import ACCESS_LINES
from logweir.storage.scratch import materialize

# Node ID prefixes prevent collisions between an account and an IP with the same string value.
_ACCOUNT_PREFIX = "account "
_IP_PREFIX = "address "


def cluster_accounts(lines: DataFrame) -> DataFrame:
    """Return each account with its cluster's minimum ``uid``, account count and IP count."""
    signed_in = requests(lines).filter(
        F.col("ip").isNotNull() & (F.col("uid") != NO_VALUE)
    )
    edges = signed_in.select(
        F.concat(F.lit(_ACCOUNT_PREFIX), "uid").alias("a"),
        F.concat(F.lit(_IP_PREFIX), "ip").alias("b"),
    )
    nodes = connected_components(materialize(edges.distinct(), "sign-ins"))

    is_account = F.col("node").startswith(_ACCOUNT_PREFIX)
    uid = F.substr("node", F.lit(len(_ACCOUNT_PREFIX) + 1))
    members = nodes.withColumn("uid", F.when(is_account, uid))
    cluster_aggs = {
        "cluster_uid": (F.min, "uid"),
        "accounts": (F.sum, is_account.cast("int")),
        "addresses": (F.sum, (~is_account).cast("int")),
    }
    with_cluster_stats = with_group_totals(
        members, ["component"], cluster_aggs, ["node"]
    )
    return with_cluster_stats.filter(is_account).select("uid", *cluster_aggs)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts in the stored log by shared IP addresses."""
    return cluster_accounts(ACCESS_LINES.read(spark, data_dir))
