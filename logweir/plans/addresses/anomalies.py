"""Rank sessions by anomaly score to flag scanning and scraping for review.

The model is the mean and standard deviation of a few features over normal sessions. It is
unsupervised, and each score reports its top contributing feature so that it is easy to interpret.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logweir.functions.clock import SECONDS_PER_MINUTE, epoch_micros, epoch_seconds
from logweir.operators.ranking import rank_overall
from logweir.plans.addresses.behaviour import request_flags
from logweir.plans.addresses.sessions import (
    DEFAULT_SESSION_CONFIG,
    SESSION_KEY,
    SessionConfig,
    sessionize,
)
from logweir.sources.access_log import requests
from logweir.sources.tables import ACCESS_LINES
from logweir.storage.models import ModelStore
from logweir.storage.scratch import materialize, create_scratch_folder

_RATIO_FEATURES = ("client_errors", "unreferred", "not_get")
FEATURES = ("volume", "pace", "breadth", *_RATIO_FEATURES)

_BASELINES = "norms"
# Smooth ratios with this many extra benign requests, so that a single 404 does not look like a scan.
_SMOOTHING_PSEUDOCOUNT = 10
# Prevents an infinite score when a feature has zero variance across normal sessions.
_MIN_STDDEV = 0.05


def session_profiles(
    lines: DataFrame, rules: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Compute ``FEATURES`` per session from valid lines with an IP. Higher is more suspicious."""
    sessionized = sessionize(
        requests(lines).dropna(subset="ip").withColumns(request_flags()), rules
    )
    sessions = sessionized.groupBy(*SESSION_KEY).agg(
        F.max("ts").alias("session_end"),
        F.count("*").alias("requests"),
        F.count_distinct("url").alias("urls"),
        *[F.count_if(name).alias(name) for name in _RATIO_FEATURES],
    )
    minutes = (
        1
        + (epoch_seconds("session_end") - epoch_seconds("session_start"))
        / SECONDS_PER_MINUTE
    )
    return sessions.select(
        *SESSION_KEY,
        "session_end",
        "requests",
        F.log("requests").alias("volume"),
        F.log1p(F.col("requests") / minutes).alias("pace"),
        F.log("urls").alias("breadth"),
        *[
            (F.col(name) / (F.col("requests") + _SMOOTHING_PSEUDOCOUNT)).alias(name)
            for name in _RATIO_FEATURES
        ],
    )


def _compute_baselines(profiles: DataFrame) -> DataFrame:
    def summarise_feature(name: str) -> Column:
        stddev = F.greatest(F.stddev_pop(name), F.lit(_MIN_STDDEV))
        return F.struct(F.avg(name).alias("mean"), stddev.alias("spread")).alias(name)

    return profiles.agg(*map(summarise_feature, FEATURES))


def _with_anomaly_score(profiles: DataFrame, baselines: Row) -> DataFrame:
    """Add ``score``, the L2 norm of the positive z-scores, and ``reason``, the top feature."""
    z_scores = {
        name: F.greatest(
            (F.col(name) - baselines[name].mean) / baselines[name].spread, F.lit(0.0)
        )
        for name in FEATURES
    }
    score = F.sqrt(reduce(add, [z_score**2 for z_score in z_scores.values()]))
    contributions = [
        F.struct(z_scores[name].alias("size"), F.lit(name).alias("name"))
        for name in FEATURES
    ]
    reason = F.when(score > 0, F.greatest(*contributions)["name"])
    return profiles.withColumns({"score": score, "reason": reason})


def _rank_sessions(profiles: DataFrame, baselines: Row) -> DataFrame:
    order_by = [-F.col("score"), F.col("ip"), epoch_micros("session_start")]
    ranked = rank_overall(_with_anomaly_score(profiles, baselines), order_by)
    return ranked.select(
        "rank", *SESSION_KEY, "session_end", "requests", "score", "reason"
    )


def train_session_anomalies(
    lines: DataFrame,
    path: str,
    *,
    ordinary_share: float = 0.9,
    rules: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Fit and save the baselines, and rank all sessions by descending anomaly score.

    Outliers would inflate the baselines and mask themselves. An initial fit is therefore used only
    to trim the highest scores, and the baselines are refitted on the remaining ``ordinary_share``.
    """
    profiles = materialize(session_profiles(lines, rules), "session-profiles")
    initial_scores = _with_anomaly_score(profiles, _compute_baselines(profiles).first())
    cutoff = initial_scores.agg(F.percentile_approx("score", ordinary_share)).scalar()
    baselines = _compute_baselines(initial_scores.filter(F.col("score") <= cutoff))
    saved_baselines = ModelStore(lines.sparkSession, path).write_table(
        _BASELINES, baselines
    )
    return _rank_sessions(profiles, saved_baselines.first())


def score_session_anomalies(
    lines: DataFrame, path: str, *, rules: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Rank the sessions of another log against saved baselines."""
    baselines = ModelStore(lines.sparkSession, path).read_table(_BASELINES).first()
    return _rank_sessions(
        materialize(session_profiles(lines, rules), "session-profiles"), baselines
    )


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sessions in the stored log by anomaly score, with the top contributing feature."""
    lines = ACCESS_LINES.read(spark, data_dir)
    return train_session_anomalies(lines, create_scratch_folder(spark, "anomalies"))
