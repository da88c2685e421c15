"""One-minute-ahead view forecasts for pages with regular traffic.

The baseline is the page's 30-minute moving average. It is adjusted by how far the last minute, the
five-minute average and the all-time average deviate from it. A single linear model learns the
adjustments across all pages, so low-traffic pages benefit from the data of high-traffic ones.
Variance grows with the count, so samples are weighted inversely to their traffic level; otherwise a
single spike would dominate the fit.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.clock import SECONDS_PER_MINUTE, from_seconds, interval_end
from logweir.functions.measures import coalesce_zero
from logweir.operators.timeline import get_time_steps
from logweir.sources.page_views import get_unique_views
from logweir.sources.tables import PAGE_VIEW_MESSAGES
from logweir.storage.models import ModelStore
from logweir.storage.scratch import materialize, create_scratch_folder
from logweir.storage.tables import empty

FORECAST_SCHEMA = "window_end timestamp_ntz, page string, views bigint, forecast double"

_LEVEL_MINUTES = 30
# Start of each feature's lookback window, in minutes relative to the forecast minute.
_FEATURE_LOOKBACKS = {
    "last_minute": -1,
    "last_five": -5,
    "all_history": Window.unboundedPreceding,
}


def _build_history_features(
    counts: DataFrame, minutes: range, is_training: Column, min_views: int
) -> DataFrame:
    """Build per-minute features, from prior minutes only, for pages with enough training views."""
    page_totals = (
        counts.filter(is_training).groupBy("page").agg(F.sum("views").alias("views"))
    )
    time_spine = F.sequence(
        F.lit(minutes[0]), F.lit(minutes[-1]), F.lit(SECONDS_PER_MINUTE)
    )
    series = (
        page_totals.filter(F.col("views") >= min_views)
        .select("page", F.explode(time_spine).alias("at"))
        .join(counts, ["page", "at"], "left")
        .fillna({"views": 0})
    )

    def trailing_mean(start: int) -> Column:
        lookback_window = (
            Window.partitionBy("page").orderBy("at").rowsBetween(start, -1)
        )
        return coalesce_zero(F.avg("views").over(lookback_window))

    level = trailing_mean(-_LEVEL_MINUTES)
    features = {
        name: trailing_mean(start) - level for name, start in _FEATURE_LOOKBACKS.items()
    }
    weight = 1 / (1 + F.greatest(level, trailing_mean(-1)))
    target_cols = {"level": level, "label": F.col("views") - level, "weight": weight}
    return series.withColumns(target_cols | features)


def train_page_forecast(
    messages: DataFrame, path: str, *, test_minutes: int = 60, min_views: int = 30
) -> DataFrame:
    """Fit and save the model, holding out the last ``test_minutes``, and forecast each held-out minute."""
    spark = messages.sparkSession
    counts = get_unique_views(messages).groupBy(
        "page", interval_end("ts", SECONDS_PER_MINUTE).alias("at")
    )
    counts = materialize(counts.agg(F.count("*").alias("views")), "page-minutes")
    minutes = get_time_steps(counts, "at", SECONDS_PER_MINUTE)
    if len(minutes) <= test_minutes:
        return empty(spark, FORECAST_SCHEMA)
    is_training = F.col("at") < minutes[-test_minutes]
    features_df = materialize(
        _build_history_features(counts, minutes, is_training, min_views),
        "page-histories",
    )
    if features_df.isEmpty():
        return empty(spark, FORECAST_SCHEMA)

    model_store = ModelStore(spark, path)
    assembler = VectorAssembler(
        inputCols=list(_FEATURE_LOOKBACKS), outputCol="features"
    )
    regression = LinearRegression(fitIntercept=False, weightCol="weight")
    fitted_pipeline = Pipeline(stages=[assembler, regression]).fit(
        features_df.filter(is_training)
    )
    model = model_store.write_model(fitted_pipeline)

    forecast = F.greatest(F.col("level") + F.col("prediction"), F.lit(0.0))
    predictions = model.transform(features_df.filter(~is_training)).withColumn(
        "forecast", forecast
    )
    metrics = predictions.agg(
        F.count("*").alias("forecasts"),
        F.sum((F.col("views") - F.col("forecast")) ** 2).alias("squared_error"),
        F.sum((F.col("label") - F.col("last_minute")) ** 2).alias(
            "last_minute_squared_error"
        ),
    )
    model_store.report("page forecast", metrics.first().asDict())
    return predictions.select(
        from_seconds("at").alias("window_end"), "page", "views", "forecast"
    )


def page_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute-ahead forecasts and actual views for the last hour of the stored page views."""
    messages = PAGE_VIEW_MESSAGES.read(spark, data_dir)
    return train_page_forecast(messages, create_scratch_folder(spark, "page-forecast"))
