"""Artifact storage for a training run: the fitted model and its evaluation metrics."""

import json
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from logweir.storage import files

_MODEL_DIR = "model"
_QUALITY_FILE = "quality.json"


@dataclass(frozen=True)
class ModelStore:
    """Stores training artifacts. They are never overwritten, so use a new ``path`` for each run."""

    spark: SparkSession = field(repr=False)
    path: str

    def write_model(self, model: PipelineModel) -> PipelineModel:
        """Save a model and return a reloaded copy that no longer references the training data."""
        model.save(files.join(self.path, _MODEL_DIR))
        return self.read_model()

    def read_model(self) -> PipelineModel:
        return PipelineModel.load(files.join(self.path, _MODEL_DIR))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame over the written files."""
        path = files.join(self.path, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(files.join(self.path, name))

    def report(self, title: str, metrics: dict) -> None:
        """Save the evaluation metrics as JSON and print them."""
        files.write_text_atomically(
            self.spark, files.join(self.path, _QUALITY_FILE), json.dumps(metrics)
        )
        print(
            f"{title}: "
            + ", ".join(f"{name}={value}" for name, value in metrics.items())
        )

    def read_quality(self) -> dict:
        return json.loads(
            files.read_text(self.spark, files.join(self.path, _QUALITY_FILE))
        )
