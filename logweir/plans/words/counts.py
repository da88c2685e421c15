"""Word counts for a text feed, per batch and per sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.ranking import top_n_per_group
from logweir.operators.windows import explode_windows, sliding_runs
from logweir.sources.tables import TEXT_LINES
from logweir.sources.text import words
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output
from logweir.streaming.replay import replay_tables
from logweir.streaming.windows import SlidingCounts, tumbling_counts

WORD_COUNTS_SCHEMA = "window_end timestamp_ntz, word string, n bigint"
TOP_WORDS_SCHEMA = (
    "window_end timestamp_ntz, rank int, word string, n bigint, share double"
)


def count_words_per_batch(source: Feed, batch_seconds: int) -> DataFrame:
    """Return a streaming DataFrame with each word's count ``n`` per batch."""
    return tumbling_counts(
        words(source.timed()), ["word"], {"n": F.count("*")}, batch_seconds
    )


def _build_sliding_counts(
    source: Feed, window_seconds: int, slide_seconds: int
) -> SlidingCounts:
    return SlidingCounts(
        words(source.timed()),
        ["word"],
        {"n": F.count("*")},
        window_seconds,
        slide_seconds,
    )


def start_word_count(
    source: Feed, output: Output, *, batch_seconds: int = 1
) -> StreamingQuery:
    """Start a per-batch word count over a socket, a watched text folder or any other line feed."""
    counts = count_words_per_batch(source, batch_seconds)
    trigger = source.trigger(batch_seconds)
    output = output.keeping_late(source.deadlines(batch_seconds))
    return output.start_report(counts, trigger, "word counts", [F.desc("n"), "word"])


def start_sliding_word_count(
    source: Feed, output: Output, *, window_seconds: int = 20, slide_seconds: int = 5
) -> StreamingQuery:
    """Start a sliding-window word count over a line feed."""
    counts = _build_sliding_counts(source, window_seconds, slide_seconds)
    trigger = source.trigger(slide_seconds)
    output = output.keeping_late(source.deadlines(counts.pane_seconds))
    return output.start_report(
        counts.windows(), trigger, "word counts", [F.desc("n"), "word"]
    )


def start_top_words(
    source: Feed,
    output: Output,
    *,
    window_seconds: int = 20,
    slide_seconds: int = 5,
    top: int = 10
) -> StreamingQuery:
    """Start a query that reports each sliding window's top words and their share of its total."""
    counts = _build_sliding_counts(source, window_seconds, slide_seconds)

    def report_top_words(panes: DataFrame, trigger_id: int) -> None:
        total_words = F.sum("n").alias("all_words")
        totals = (
            explode_windows(panes, slide_seconds).groupBy("window_end").agg(total_words)
        )
        top_words = top_n_per_group(
            counts.windows(panes), ["window_end"], [F.desc("n"), "word"], top
        )
        ranking = top_words.join(totals, "window_end").select(
            "window_end",
            "rank",
            "word",
            "n",
            (F.col("n") / F.col("all_words")).alias("share"),
        )
        output.report(ranking, trigger_id, "top words", ["rank"], limit=top)

    return counts.start_closing(source, output, report_top_words)


def count_stored_words(
    lines: DataFrame, window_seconds: int = 20, slide_seconds: int = 5
) -> DataFrame:
    """Count stored words per sliding window. Equal window and slide give per-batch counts."""
    runs = sliding_runs(
        words(lines), ["word"], {"n": F.count("*")}, window_seconds, slide_seconds
    )
    return explode_windows(runs, slide_seconds)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored text feed and count words per second."""
    return replay_tables(spark, data_dir, start_word_count, TEXT_LINES).read(
        WORD_COUNTS_SCHEMA
    )


def word_count_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored text feed and count words per 20-second window (5-second slide)."""
    return replay_tables(spark, data_dir, start_sliding_word_count, TEXT_LINES).read(
        WORD_COUNTS_SCHEMA
    )


def word_count_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill word counts per 20-second window from the stored feed as a batch job."""
    return count_stored_words(TEXT_LINES.read(spark, data_dir))


def top_words_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed and return the top 10 words per 20-second window (5-second slide)."""
    return replay_tables(spark, data_dir, start_top_words, TEXT_LINES).read(
        TOP_WORDS_SCHEMA
    )
