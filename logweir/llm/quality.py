"""Score text quality with a calibrated MLP over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logweir.llm.frames import load_arrays, save_arrays, make_text_udf
from logweir.llm.labels import sample_labelled_docs
from logweir.llm.network import MLPClassifier, fit_calibrated_mlp
from logweir.llm.random_indexing import RandomIndexing, embed_texts


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and an MLP classifier. Model size depends only on settings (16 MB by default)."""

    word_vectors: np.ndarray
    network: MLPClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        indexing: RandomIndexing = RandomIndexing(),
        hidden_units: int = 32,
        max_examples: int = 10_000,
    ) -> "QualityModel":
        """Fit word vectors on all ``docs`` and the classifier on up to ``max_examples`` of them.

        See ``sample_labelled_docs`` for how ``labels`` is read; 1 means high quality. If a class is
        missing, all texts get the same score: the smoothed positive rate, or 0.5 with no examples.
        """
        vectors = indexing.word_vectors(docs)
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(embed_texts(texts, broadcast_vectors.value).astype(np.float32))
            )

        sample = sample_labelled_docs(docs, labels, max_examples)
        features = make_text_udf(extract_features, "array<float>")("text").alias(
            "features"
        )
        examples = (
            sample.select("example", "label", features).toArrow().sort_by("example")
        )
        broadcast_vectors.destroy()
        matrix = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
        )
        matrix = matrix.reshape(len(examples), 3 * indexing.dimensions)
        return cls(
            vectors,
            fit_calibrated_mlp(matrix, examples["label"].to_numpy(), hidden_units),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_arrays(spark, path, word_vectors=self.word_vectors, **vars(self.network))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        arrays = load_arrays(spark, path)
        return cls(arrays.pop("word_vectors"), MLPClassifier(**arrays))

    def with_scores(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each document is high quality, without a shuffle.

        The score uses the full ``text`` and nothing else. Null, empty and blank texts score the same.
        """
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(self.word_vectors)
        network = self.network

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(embed_texts(texts, broadcast_vectors.value))
            )

        return docs.withColumn(output_col, make_text_udf(score, "double")("text"))
