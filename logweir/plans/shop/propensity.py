"""Purchase propensity: predict from a session's first events whether it will convert."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.clock import epoch_seconds
from logweir.functions.measures import named, coalesce_zero
from logweir.operators import classifier
from logweir.operators.timeline import holdout_start
from logweir.plans.shop.visits import IDLE_SECONDS, VISIT_KEY, sessionize_events
from logweir.sources.activity import (
    ADD_TO_CART,
    SALE,
    action_counts,
    has_product,
    is_action,
    get_unique_events,
)
from logweir.sources.tables import ACTIVITY_MESSAGES
from logweir.storage.models import ModelStore
from logweir.storage.scratch import materialize, create_scratch_folder

OPENING_EVENTS = 3
FEATURES = (
    "referrer",
    "opening_carts",
    "opening_products",
    "log_opening_seconds",
    "earlier_buying_rate",
    "earlier_cart_rate",
)


def visit_openings(messages: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Label each session and build ``FEATURES`` from its first events and the visitor's history.

    A session ``is_undecided`` if it reaches ``OPENING_EVENTS`` events without a sale.
    """
    events = get_unique_events(messages, "visitor", "action", "referrer", "product")
    is_opening_event = F.col("step") <= OPENING_EVENTS
    session_events = sessionize_events(
        events, idle_seconds, counters={"step": F.lit(True)}
    )
    sessions = session_events.groupBy(*VISIT_KEY).agg(
        *named(action_counts()),
        F.max("ts").alias("session_end"),
        F.max(F.when(is_opening_event, F.col("ts"))).alias("opening_end"),
        F.max(F.when(F.col("step") == 1, F.col("referrer"))).alias("referrer"),
        F.count_if(is_opening_event & is_action(SALE)).alias("opening_sales"),
        F.count_if(is_opening_event & is_action(ADD_TO_CART)).alias("opening_carts"),
        F.count_if(is_opening_event & has_product()).alias("opening_products"),
    )
    visitor_window = Window.partitionBy("visitor").orderBy("session_start")

    def sum_prior_sessions(value: Column | str) -> Column:
        return coalesce_zero(
            F.sum(value).over(visitor_window.rowsBetween(Window.unboundedPreceding, -1))
        )

    # The smoothing constants give new visitors typical prior rates; their own history soon dominates.
    bought = F.col("sales") > 0
    opening_seconds = epoch_seconds("opening_end") - epoch_seconds("session_start")
    session_features = sessions.withColumns(
        {
            "bought": bought,
            "is_undecided": (F.col("events") >= OPENING_EVENTS)
            & (F.col("opening_sales") == 0),
            "log_opening_seconds": F.log1p(opening_seconds),
            "earlier_buying_rate": (sum_prior_sessions(bought.cast("int")) + 0.25)
            / (sum_prior_sessions(F.lit(1)) + 1),
            "earlier_cart_rate": (sum_prior_sessions("add_to_carts") + 1)
            / (sum_prior_sessions("events") + 8),
        }
    )
    return session_features.select(
        *VISIT_KEY, "session_end", "is_undecided", "bought", *FEATURES
    )


def _score_visits(sessions: DataFrame, model: PipelineModel) -> DataFrame:
    scored = classifier.with_score(sessions.filter("is_undecided"), model)
    return scored.select(*VISIT_KEY, "bought", "score")


def train_purchase_propensity(
    messages: DataFrame, path: str, *, holdout_seconds: int = 3_600
) -> DataFrame:
    """Train on sessions that ended before the holdout, save the model and score holdout sessions."""
    store = ModelStore(messages.sparkSession, path)
    sessions = materialize(visit_openings(messages), "visit-openings")
    cutoff = holdout_start(sessions, holdout_seconds, "session_end")
    training_sessions = sessions.filter(
        F.col("is_undecided") & (F.col("session_end") < cutoff)
    )
    model = store.write_model(classifier.fit(training_sessions, FEATURES, "bought"))

    scored = _score_visits(sessions.filter(F.col("session_start") >= cutoff), model)
    store.report("purchase propensity", classifier.evaluate_auc(scored, "bought"))
    return scored


def score_purchase_propensity(messages: DataFrame, path: str) -> DataFrame:
    """Score the ``is_undecided`` sessions in new messages with a saved model."""
    model = ModelStore(messages.sparkSession, path).read_model()
    return _score_visits(visit_openings(messages), model)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability of sessions that started in the stored topic's last hour."""
    messages = ACTIVITY_MESSAGES.read(spark, data_dir)
    return train_purchase_propensity(
        messages, create_scratch_folder(spark, "propensity")
    )
