"""Binary classification with logistic regression."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_HASHED_FEATURES = 2**12


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Train a model to predict the boolean ``label_col`` from numeric and categorical features.

    One example per class with all-null features is added as a weak prior, so the model is defined
    even if the training data is empty or contains only one class.
    """
    labelled_df = train_df.select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    )
    prior_df = train_df.sparkSession.range(2, numPartitions=1).toDF("label")
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        labelled_df.unionByName(prior_df, allowMissingColumns=True)
    )


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the predicted probability of the positive class."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias("score"))


def evaluate_auc(scored_df: DataFrame, label_col: str) -> dict:
    """Return the class counts and ROC AUC. ``auc`` is None unless both classes are present."""
    num_positives, num_negatives = scored_df.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    auc = None
    if num_positives and num_negatives:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(
            scored_df.select("score", F.col(label_col).cast("double").alias("label"))
        )
    return {"positives": num_positives, "negatives": num_negatives, "auc": auc}
