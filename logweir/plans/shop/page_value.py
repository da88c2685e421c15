"""Page value: the probability that a session continuing from a page ends in a sale."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.graphs import Graph, solve_linear_system
from logweir.operators.skew import with_group_totals
from logweir.plans.shop.visits import IDLE_SECONDS, sessionize_events
from logweir.sources.activity import PAGE_VIEW, SALE, is_action, get_unique_events
from logweir.sources.tables import ACTIVITY_MESSAGES
from logweir.storage.scratch import materialize

# A probability's relative error is roughly this times the number of steps from its page to a sale.
_TOLERANCE = 1e-7


def _count_page_transitions(messages: DataFrame, idle_seconds: int) -> DataFrame:
    """Count page-to-page, page-to-sale and exit transitions up to each session's first sale."""
    viewed_page = F.when(is_action(PAGE_VIEW), F.col("page"))
    events = sessionize_events(
        get_unique_events(messages, "visitor", "action", "page"),
        idle_seconds,
        counters={"sales": is_action(SALE)},
        latest={"last_page": viewed_page},
    )

    def build_transition(
        condition: Column, page: Column, next_page=None, sold: bool = False
    ) -> Column:
        next_page = F.lit(next_page).cast("string").alias("next_page")
        return F.when(
            condition,
            F.struct(page.alias("page"), next_page, F.lit(sold).alias("sold")),
        )

    before_first_sale = F.col("sales") == 0
    last_page = F.col("last_page")
    candidate_transitions = F.array(
        build_transition(
            before_first_sale & is_action(PAGE_VIEW), last_page, next_page=viewed_page
        ),
        build_transition(is_action(SALE) & (F.col("sales") == 1), last_page, sold=True),
        build_transition(
            before_first_sale & F.col("ends_session"),
            F.coalesce(viewed_page, last_page),
        ),
    )
    transitions = events.select(F.inline(candidate_transitions)).dropna(subset="page")
    return transitions.groupBy("page", "next_page", "sold").count()


def compute_sale_probabilities(
    messages: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Compute each page's probability of reaching a sale in a Markov chain of observed transitions."""
    transitions = materialize(
        _count_page_transitions(messages, idle_seconds), "page-steps"
    )
    pages = transitions.groupBy(F.col("page").alias("node")).agg(
        F.sum("count").alias("views"),
        F.sum(F.col("count") * F.col("sold").cast("int")).alias("sales"),
    )
    # Reverse the edges so that probability propagates from each page to its predecessors.
    transitions_with_totals = with_group_totals(
        transitions, ["page"], {"views": (F.sum, "count")}, ["next_page"]
    )
    edges = transitions_with_totals.dropna(subset="next_page").select(
        F.col("next_page").alias("source"),
        F.col("page").alias("target"),
        (F.col("count") / F.col("views")).alias("weight"),
    )
    solution = solve_linear_system(
        Graph.build(pages, edges), F.col("sales") / F.col("views"), _TOLERANCE
    )
    probability = F.least("value", F.lit(1.0)).alias("sale_probability")
    return solution.select(F.col("node").alias("page"), "views", probability)


def page_sale_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of reaching a sale from each page in the stored shop topic."""
    return compute_sale_probabilities(ACTIVITY_MESSAGES.read(spark, data_dir))
