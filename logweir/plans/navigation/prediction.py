"""Predict a session's next URL for prefetching.

The model is a table of the most frequent successor of each *context*: the last two URLs, the last
URL, or none. Predictions back off to the longest context with enough observations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.ranking import top_n_per_group
from logweir.operators.sequences import with_previous
from logweir.operators.skew import salted_join
from logweir.operators.timeline import holdout_start
from logweir.plans.addresses.sessions import DEFAULT_SESSION_CONFIG, SessionConfig
from logweir.plans.navigation.moves import get_clicks_with_previous_url
from logweir.sources.tables import ACCESS_LINES, LINE_ORDER
from logweir.storage.models import ModelStore
from logweir.storage.scratch import materialize, create_scratch_folder

SUCCESSORS_TABLE = "successors"


def _first_order_context() -> Column:
    """Build the context key for the previous URL.

    URLs contain no spaces, so a space after each prevents collisions between context lengths.
    """
    return F.concat("from_url", F.lit(" "))


def _second_order_context() -> Column:
    return F.concat("earlier_url", F.lit(" "), _first_order_context())


def get_clicks_with_context(
    lines: DataFrame, rules: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Return clicks with their session's previous two URLs as ``from_url`` and ``earlier_url``."""
    lagged = with_previous(
        get_clicks_with_previous_url(lines, rules), ["ip"], LINE_ORDER, ["from_url"]
    )
    earlier_url = F.when(F.col("from_url").isNotNull(), F.col("previous.from_url"))
    return lagged.select(
        "seq", "ts", earlier_url.alias("earlier_url"), "from_url", "url"
    )


def fit_successors(transitions: DataFrame) -> DataFrame:
    """Return the most frequent ``successor`` of each ``context``, with its transition count."""
    contexts = F.array_compact(
        F.array(_second_order_context(), _first_order_context(), F.lit(""))
    )
    counts = (
        transitions.select(
            F.explode(contexts).alias("context"), F.col("url").alias("successor")
        )
        .groupBy("context", "successor")
        .agg(F.count("*").alias("moves"))
    )
    return top_n_per_group(counts, ["context"], [F.desc("moves"), "successor"], 1).drop(
        "rank"
    )


def predict(
    transitions: DataFrame, successors: DataFrame, min_transitions: int = 3
) -> DataFrame:
    """Add ``predicted_url`` and a first-order ``baseline_url`` that ignores ``earlier_url``.

    ``transitions`` must have a unique ``seq``, and is read twice.
    """
    contexts = F.posexplode(
        F.array(_first_order_context(), _second_order_context())
    ).alias("older_urls", "context")
    joined = salted_join(
        transitions.select("*", contexts), successors, "context", ["seq"], "left"
    )
    is_first_order = F.col("older_urls") == 0
    is_frequent_second_order = ~is_first_order & (F.col("moves") >= min_transitions)
    candidates = joined.groupBy(*transitions.columns).agg(
        F.max(F.when(is_first_order, F.col("successor"))).alias("after_one"),
        F.max(F.when(is_frequent_second_order, F.col("successor"))).alias("after_two"),
    )
    fallback_url = (
        successors.filter(F.col("context") == "").select("successor").scalar()
    )
    return candidates.select(
        *transitions.columns,
        F.coalesce("after_two", "after_one", fallback_url).alias("predicted_url"),
        F.coalesce("after_one", fallback_url).alias("baseline_url"),
    )


def train_next_url(
    lines: DataFrame,
    path: str,
    *,
    holdout_seconds: int = 3_600,
    rules: SessionConfig = DEFAULT_SESSION_CONFIG,
) -> DataFrame:
    """Train on transitions before the holdout, save the model, and return holdout predictions."""
    model_store = ModelStore(lines.sparkSession, path)
    clicks = materialize(get_clicks_with_context(lines, rules), "clicks")
    is_training = F.col("ts") < holdout_start(clicks, holdout_seconds)
    transitions = clicks.dropna(subset="from_url")
    successors = model_store.write_table(
        SUCCESSORS_TABLE, fit_successors(transitions.filter(is_training))
    )
    predictions = model_store.write_table(
        "predictions", predict(transitions.filter(~is_training), successors)
    )

    def compute_accuracy(prediction_col: str) -> Column:
        return F.avg(F.col(prediction_col).eqNullSafe(F.col("url")).cast("int"))

    metrics = predictions.agg(
        F.count("*").alias("moves"),
        compute_accuracy("predicted_url").alias("accuracy"),
        compute_accuracy("baseline_url").alias("baseline_accuracy"),
    )
    model_store.report("next URL", metrics.first().asDict())
    return predictions.select(
        "seq", "from_url", F.col("url").alias("actual_url"), "predicted_url"
    )


def score_next_url(
    lines: DataFrame, path: str, *, rules: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Use a saved model to predict the URL to prefetch after each click in a new log."""
    successors = ModelStore(lines.sparkSession, path).read_table(SUCCESSORS_TABLE)
    features = get_clicks_with_previous_url(lines, rules).select(
        "seq", F.col("from_url").alias("earlier_url"), F.col("url").alias("from_url")
    )
    predictions = predict(materialize(features, "coming-moves"), successors)
    return predictions.select("seq", F.col("from_url").alias("url"), "predicted_url")


def next_url_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict transitions in the stored log's last hour with a model trained on earlier hours."""
    return train_next_url(
        ACCESS_LINES.read(spark, data_dir), create_scratch_folder(spark, "next-url")
    )
