"""Built-in reports that each run one operator over a data directory with the default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm import mixing, recipe, simhash, substrings
from logweir.llm.labels import is_held_out
from logweir.llm.neighbours import GraphIndex
from logweir.llm.quality import QualityModel
from logweir.llm.token_counts import with_token_counts
from logweir.llm.tokenizing import Vocabulary
from logweir.llm.toxicity import ToxicityModel
from logweir.llm.words import normalize_whitespace

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1_024
MIN_TOXICITY = 0.5


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipe.read(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and a checksum of its token ids."""
    chunks = recipe.pack_sequences(spark, _read_texts(spark, data_dir), data_dir)
    crc = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = recipe.read(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding held-out labels from training."""
    docs = _read_texts(spark, data_dir)
    model = ToxicityModel.fit(
        docs, recipe.read_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(model.with_scores(docs), MIN_TOXICITY)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    docs_with_counts = with_token_counts(
        _read_texts(spark, data_dir), Vocabulary.read(COUNTING_VOCABULARY)
    )
    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return docs_with_counts.select("doc_id", n_bytes, "n_tokens", over_limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = recipe.read(spark, data_dir, "documents").select("doc_id", "text", "source")
    docs_with_copies = mixing.with_copy_counts(
        docs, recipe.assign_cyclic_weights(docs), max_copies=recipe.MAX_COPIES
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return docs_with_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate substrings and a hash of the remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(
        _read_texts(spark, data_dir), recipe.SUBSTRING_DEDUP_CONFIG
    )
    digest = F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, excluding held-out labels from training."""
    docs = _read_texts(spark, data_dir)
    model = QualityModel.fit(
        docs, recipe.read_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(model.with_scores(docs), recipe.MIN_QUALITY_SCORE)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        _read_texts(spark, data_dir), recipe.NEAR_DEDUP_CONFIG
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
