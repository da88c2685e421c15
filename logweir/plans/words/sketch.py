"""Word totals in fixed space: a count-min sketch (Cormode and Muthukrishnan, 2005) as a table.

Each word increments one bucket (``cell``) per hash function (``layer``), and its estimate is the
minimum of those counters. The sketch never underestimates. It overestimates by more than
e / 2**15 (0.008%) of the total word count with a probability below e**-5 (0.7%).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.measures import coalesce_zero
from logweir.sources.tables import TEXT_LINES
from logweir.sources.text import words
from logweir.storage.scratch import create_scratch_folder
from logweir.storage.tables import SnapshotTable

SKETCH_SCHEMA = "layer int, cell int, n bigint"
SKETCH_DEPTH = 5
SKETCH_WIDTH = 2**15


def _hash_bucket(layer: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(layer), "word"), F.lit(SKETCH_WIDTH)).cast("int")


def word_sketch(lines: DataFrame) -> DataFrame:
    """Build a count-min sketch of the words in ``lines``. Sketches can be merged by summing.

    The result and each task's shuffle output have at most ``SKETCH_DEPTH * SKETCH_WIDTH`` rows.
    """
    buckets = F.posexplode(
        F.array(*[_hash_bucket(layer) for layer in range(SKETCH_DEPTH)])
    )
    word_buckets = words(lines).select(buckets.alias("layer", "cell"))
    return word_buckets.groupBy("layer", "cell").agg(F.count("*").alias("n"))


def write_word_sketch(lines: DataFrame, path: str) -> DataFrame:
    """Write the sketch of ``lines`` as a new table version, and return the stored rows."""
    return (
        SnapshotTable(lines.sparkSession, path, SKETCH_SCHEMA)
        .replace(word_sketch(lines))
        .rows
    )


def estimate_word_totals(query_words: DataFrame, sketch: DataFrame) -> DataFrame:
    """Estimate the total of each ``word`` in ``query_words``, without shuffling the words."""
    total_words = (
        sketch.filter(F.col("layer") == 0).agg(coalesce_zero(F.sum("n"))).scalar()
    )
    for layer in range(SKETCH_DEPTH):
        # Safe to broadcast: a layer has at most SKETCH_WIDTH rows regardless of input size.
        counters = sketch.filter(F.col("layer") == layer).select(
            "cell", F.col("n").alias(f"n{layer}")
        )
        query_words = query_words.withColumn("cell", _hash_bucket(layer)).join(
            F.broadcast(counters), "cell", "left"
        )
    estimate = F.least(*[coalesce_zero(f"n{layer}") for layer in range(SKETCH_DEPTH)])
    return query_words.select(
        "word", estimate.alias("approx_total"), total_words.alias("all_words")
    )


def word_frequency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of the stored text feed and use it to estimate every word's total."""
    lines = TEXT_LINES.read(spark, data_dir)
    sketch = write_word_sketch(lines, create_scratch_folder(spark, "word-sketch"))
    return estimate_word_totals(words(lines).select("word").distinct(), sketch)
