"""Default settings and pipeline steps for turning raw documents into training sequences.

A data directory holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``) and ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``). Every step takes the Spark
session, the current documents and that directory. All steps except ``pack_sequences`` return the
same columns as their input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm import mixing, packing, simhash, substrings
from logweir.llm.frames import make_temp_column_names, stored, apply_preserving_columns
from logweir.llm.labels import is_held_out
from logweir.llm.quality import QualityModel
from logweir.llm.tokenizing import Vocabulary
from logweir.operators.ranking import rank_overall
from logweir.storage import files

MIN_QUALITY_SCORE = 0.3
NEAR_DEDUP_CONFIG = simhash.SimHash(shingle_words=3, max_distance=3)
SUBSTRING_DEDUP_CONFIG = substrings.SubstringDedupConfig(window=35)
MAX_COPIES = 3
PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2_048
EOD_TOKEN_ID = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(files.join(data_dir, f"{table}.parquet"))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``label_col`` as ``label``, excluding held-out documents."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = stored(docs.select("source").distinct(), "sources")
    order_by = [F.isnull("source").cast("int"), F.coalesce("source", F.lit(""))]
    weight = (F.col("rank") - 1) % 3 + 1
    return rank_overall(sources, order_by).select("source", weight.alias("weight"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Keep all if there are no labels."""
    model = QualityModel.fit(docs, read_training_labels(spark, data_dir, "quality"))
    (score_col,) = make_temp_column_names(docs, "score")
    return (
        model.with_scores(docs, score_col)
        .filter(F.col(score_col) >= MIN_QUALITY_SCORE)
        .drop(score_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per SimHash group. All texts with no words form a single group."""
    return simhash.drop_near_duplicates(docs, NEAR_DEDUP_CONFIG)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate substrings, drop documents that lose all their words, and update ``n_chars``."""

    def deduplicate_substrings(texts: DataFrame) -> DataFrame:
        deduplicated = substrings.remove_duplicate_substrings(
            texts, SUBSTRING_DEDUP_CONFIG
        )
        return deduplicated.filter("n_removed = 0 OR n_removed < n_words")

    deduplicated_docs = apply_preserving_columns(
        docs, ["doc_id", "text"], deduplicate_substrings
    )
    if "n_chars" not in docs.columns:
        return deduplicated_docs
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_docs.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their ``doc_id``."""
    return mixing.mix(docs, assign_cyclic_weights(docs), max_copies=MAX_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents, including duplicates, into sequences and return the chunks with their token ids."""
    vocabulary = Vocabulary.read(PACKING_VOCABULARY)
    return packing.pack_documents(
        docs, vocabulary, end_id=EOD_TOKEN_ID, window=SEQUENCE_LENGTH
    )
