"""Bounded, deterministic sampling of labelled documents for training classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% test split. False if its ID is null."""
    return (F.crc32(F.col(id_col).cast("string")) % 5).eqNullSafe(0)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limit: int, per_label: bool = False
) -> DataFrame:
    """Sample up to ``limit`` texts, in total or ``per_label``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Other values and labels with no matching
    document are ignored. Conflicting labels for the same ID or text resolve to 1. If several texts
    share an ID, the lexicographically smallest is used. Only the sampled texts are shuffled.

    The result has columns ``example`` (a hash of the text), ``text`` and ``label``.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = deduped_labels.join(docs.select("doc_id").distinct(), "doc_id")

    def take_sample(df: DataFrame) -> DataFrame:
        return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    sampled_labels = take_sample(matched_labels)
    if per_label:
        sampled_labels = take_sample(matched_labels.filter("label = 0")).union(
            take_sample(matched_labels.filter("label = 1"))
        )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled_docs = texts.join(F.broadcast(sampled_labels), "doc_id")
    deduped_by_id = labelled_docs.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    deduped_by_text = deduped_by_id.groupBy("text").agg(F.max("label").alias("label"))
    return deduped_by_text.select(F.xxhash64("text").alias("example"), "text", "label")
