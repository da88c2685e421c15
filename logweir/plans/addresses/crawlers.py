"""Detect undeclared crawlers with a classifier trained on the behaviour of self-declared bots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.clock import epoch_seconds
from logweir.functions.measures import named
from logweir.operators import classifier
from logweir.plans.addresses.behaviour import request_flags
from logweir.sources.access_log import requests
from logweir.sources.tables import ACCESS_LINES
from logweir.storage.models import ModelStore
from logweir.storage.scratch import materialize, create_scratch_folder

_NON_FEATURE_COLUMNS = ("ip", "requests", "declared_bot", "held_out")


def address_profiles(lines: DataFrame, min_requests: int = 3) -> DataFrame:
    """Compute behavioural features for each IP with at least ``min_requests`` requests.

    The user agent is used only for the label, and the IP only to select a 25% holdout set.
    """
    counts = {name: F.count_if(flag) for name, flag in request_flags().items()}
    counts["urls"] = F.count_distinct("url")
    ip_requests = requests(lines).dropna(subset="ip")
    ip_stats = ip_requests.groupBy("ip").agg(
        F.count("*").alias("requests"),
        F.some(F.col("agent").rlike("(?i)bot")).alias("declared_bot"),
        (epoch_seconds(F.max("ts")) - epoch_seconds(F.min("ts"))).alias("seconds"),
        *named(counts),
    )
    return ip_stats.filter(F.col("requests") >= min_requests).select(
        "ip",
        "requests",
        "declared_bot",
        (F.substring_index("ip", ".", -1).cast("int") % 4 == 0).alias("held_out"),
        F.log("requests").alias("log_requests"),
        F.log1p(F.col("seconds") / F.col("requests")).alias("log_pause"),
        F.signum("robots_file").alias("read_robots_file"),
        *[(F.col(name) / F.col("requests")).alias(f"{name}_share") for name in counts],
    )


def train_crawler_classifier(lines: DataFrame, path: str) -> DataFrame:
    """Train and save the model, report its holdout AUC, and score every IP."""
    store = ModelStore(lines.sparkSession, path)
    profiles = materialize(address_profiles(lines), "address-profiles")
    feature_cols = [
        name for name in profiles.columns if name not in _NON_FEATURE_COLUMNS
    ]
    training_set = profiles.filter(~F.col("held_out"))
    model = store.write_model(
        classifier.fit(training_set, feature_cols, "declared_bot")
    )

    scored = classifier.with_score(profiles, model).select(
        *_NON_FEATURE_COLUMNS, "score"
    )
    store.report(
        "crawlers", classifier.evaluate_auc(scored.filter("held_out"), "declared_bot")
    )
    return scored


def score_crawlers(lines: DataFrame, path: str) -> DataFrame:
    """Score the IPs in another log with a saved model."""
    model = ModelStore(lines.sparkSession, path).read_model()
    return classifier.with_score(address_profiles(lines), model).select(
        *_NON_FEATURE_COLUMNS, "score"
    )


def crawler_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored log and return a crawler score for each IP."""
    lines = ACCESS_LINES.read(spark, data_dir)
    return train_crawler_classifier(lines, create_scratch_folder(spark, "crawlers"))
