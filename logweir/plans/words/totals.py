"""Running word state that never expires.

A word's state is its ``total`` occurrences and ``batches_seen``, the number of batches containing
it. The state table has a row for every word ever seen, so it also serves as a snapshot for
downstream systems, but each trigger reads and upserts only the words in its input. A batch is an
interval of arrival time, so results do not depend on trigger timing.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.clock import epoch_seconds, from_seconds
from logweir.plans.words.counts import WORD_COUNTS_SCHEMA
from logweir.sources.tables import TEXT_LINES
from logweir.sources.text import line_words
from logweir.storage import files
from logweir.storage.keyed import Keys
from logweir.storage.tables import Snapshot, empty, replace_partitions
from logweir.streaming.console import PREVIEW_ROWS, Preview, iter_preview_rows
from logweir.streaming.feeds import Feed
from logweir.streaming.output import Output, cached
from logweir.streaming.replay import replay_tables
from logweir.streaming.windows import tumbling_counts

WORD_STATE_SCHEMA = "word string, total bigint, batches_seen bigint"
WORD_TOTALS_SCHEMA = f"{WORD_COUNTS_SCHEMA}, total bigint"
WORD_BATCHES_SEEN_SCHEMA = f"{WORD_COUNTS_SCHEMA}, batches_seen bigint"
EXPORTED_LINES_SCHEMA = "snapshot_ts timestamp_ntz, line string"

_EXPORT_TABLE = "export"

# Escape sequences for characters that do not round-trip through a text file. Words never contain
# spaces, so the sequences are unambiguous, and all other words are exported unchanged.
_ESCAPES = {"\n": r" \n", "\r": r" \r", "\ufeff": r" \ufeff"}


def _compute_running_state(
    batch_counts: DataFrame, previous_state: DataFrame
) -> DataFrame:
    """Return each word's previous and per-batch state, flagging its latest row ``is_current``."""
    increments = {"total": F.col("n"), "batches_seen": F.lit(1)}
    deltas = batch_counts.dropna(subset="word").withColumns(increments)
    word_window = Window.partitionBy("word").orderBy(F.asc_nulls_first("window_end"))
    running_totals = {name: F.sum(name).over(word_window) for name in increments}
    is_current = F.lead("n").over(word_window).isNull()
    history = deltas.unionByName(previous_state, allowMissingColumns=True)
    return history.withColumns({**running_totals, "is_current": is_current})


def _show_state(
    preview: Preview, counts: DataFrame, measure: str, top_words: dict
) -> dict:
    """Print the overall top words after each batch, and return the updated ``top_words``.

    The measure never decreases, so only a batch's own top words can enter the overall ranking.
    """
    for window_end, rows in iter_preview_rows(
        counts.drop("n"), [F.desc(measure), "word"]
    ):
        candidates = top_words | {row["word"]: row[measure] for row in rows}
        ranked = sorted(candidates, key=lambda word: (-candidates[word], word))[
            :PREVIEW_ROWS
        ]
        top_words = {word: candidates[word] for word in ranked}
        preview.show_rows(
            [{"word": w, measure: top_words[w]} for w in ranked],
            "word state",
            window_end,
        )
    return top_words


def _start_word_state(
    source: Feed,
    output: Output,
    batch_seconds: int,
    measure: str,
    export: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start a query that reports batch counts with the running ``measure`` and updates state."""
    state = output.keyed_state(WORD_STATE_SCHEMA, "word")

    def upsert_state(
        batch_counts: DataFrame, previous: Snapshot, trigger_id: int
    ) -> None:
        as_of = batch_counts.agg(epoch_seconds(F.max("window_end"))).first()[0]
        affected_keys = Keys.of(batch_counts, "word")
        top_words = previous.notes.get("leaders", {})
        with cached(
            _compute_running_state(batch_counts, affected_keys.select(previous.rows))
        ) as history:
            counts = history.dropna(subset="n").select(
                "window_end", "word", "n", measure
            )
            counts = output.report(
                counts, trigger_id, "word counts", [F.desc("n"), "word"]
            )
            top_words = _show_state(output.preview, counts, measure, top_words)
            updates = history.filter("is_current").select(
                "word", "total", "batches_seen"
            )
            if export is not None:
                export(affected_keys.replace(previous.rows, updates), as_of)
            state.update(
                previous,
                affected_keys,
                updates,
                trigger_id,
                as_of=as_of,
                leaders=top_words,
            )

    # A line without words yields a null word, so its batch still advances the snapshot timestamp.
    occurrences = source.timed().select(
        "event_time", F.explode_outer(line_words()).alias("word")
    )
    batch_counts = tumbling_counts(
        occurrences, ["word"], {"n": F.count("*")}, batch_seconds
    )
    output_with_late_rows = output.keeping_late(source.deadlines(batch_seconds))
    return output_with_late_rows.start_merge(
        batch_counts, source.trigger(batch_seconds), state, upsert_state
    )


def read_word_state(output: Output) -> DataFrame:
    """Read the latest ``total`` and ``batches_seen`` for every word."""
    return output.keyed_state(WORD_STATE_SCHEMA, "word").latest().rows


def start_word_totals(
    source: Feed, output: Output, *, batch_seconds: int = 5
) -> StreamingQuery:
    """Start a query that reports per-batch word counts with running totals that never expire."""
    return _start_word_state(source, output, batch_seconds, "total")


def start_word_batches_seen(
    source: Feed, output: Output, *, batch_seconds: int = 5
) -> StreamingQuery:
    """Start a query that reports per-batch word counts and how many batches contained each word."""
    return _start_word_state(source, output, batch_seconds, "batches_seen")


def start_word_state_export(
    source: Feed, output: Output, *, batch_seconds: int = 5
) -> StreamingQuery:
    """Start a query that exports every word and its ``batches_seen`` as text after each trigger.

    Snapshots are written to ``export/as_of=<epoch seconds>``; a retry overwrites that partition.
    """

    def export_snapshot(word_state: DataFrame, as_of: int) -> None:
        line = F.concat_ws(
            " ", _apply_replacements(F.col("word"), _ESCAPES), "batches_seen"
        )
        lines = word_state.select(line.alias("line"), F.lit(as_of).alias("as_of"))
        replace_partitions(
            lines, output.folder(_EXPORT_TABLE), "as_of", file_format="text"
        )

    return _start_word_state(
        source, output, batch_seconds, "batches_seen", export_snapshot
    )


def read_latest_export(output: Output) -> DataFrame:
    """Read the latest complete export with its timestamp; empty until the first word arrives."""
    as_of = output.keyed_state(WORD_STATE_SCHEMA, "word").latest().notes.get("as_of")
    folder = output.folder(f"{_EXPORT_TABLE}/as_of={as_of}")
    if not files.exists(output.spark, folder):
        return empty(output.spark, EXPORTED_LINES_SCHEMA)
    lines = output.spark.read.text(folder, lineSep="\n")
    line = _apply_replacements(
        F.col("value"), {escape: char for char, escape in _ESCAPES.items()}
    )
    return lines.select(
        from_seconds(F.lit(as_of)).alias("snapshot_ts"), line.alias("line")
    )


def _apply_replacements(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def word_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored text feed and return 5-second word counts with running totals."""
    return replay_tables(spark, data_dir, start_word_totals, TEXT_LINES).read(
        WORD_TOTALS_SCHEMA
    )


def word_batches_seen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored text feed and return 5-second word counts with running batch counts."""
    return replay_tables(spark, data_dir, start_word_batches_seen, TEXT_LINES).read(
        WORD_BATCHES_SEEN_SCHEMA
    )


def word_state_export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored text feed and return the final text export of the word state."""
    return read_latest_export(
        replay_tables(spark, data_dir, start_word_state_export, TEXT_LINES)
    )
