"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result
is written as Parquet to the shared checkpoint directory and read back for the next stage, so losing
an executor never requires recomputing more than part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from logweir.llm import recipe
from logweir.llm.frames import stored

STAGES = [
    ("quality_classifier", recipe.keep_good),
    ("simhash_near_dedup", recipe.drop_near_duplicates),
    ("substring_dedup", recipe.cut_repeated_passages),
    ("source_mixing", recipe.mix_sources),
    ("packing", recipe.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequence segments."""
    docs = recipe.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
