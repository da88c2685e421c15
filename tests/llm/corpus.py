"""Small synthetic test corpora covering edge cases."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "\xc9cole e\u0301cole \u0130 \u03a3\u039f\u03a6\u039f\u03a3 \U0001f600 \u4e2d\u6587\x00",
    "no\xa0break\u2003em\x85next\x1cfile  \u3000 end  ",
    "It's 12.5%, they'll say...\n\n'twas  <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
]

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "key",
    "_key",
    "salt",
    "row",
    "rest",
    "rank",
    "start",
    "count",
    "first",
    "a.b",
    "c`d",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate text from random words of up to three syllables."""
    syllables = [consonant + vowel for consonant in "bdgklmnprs" for vowel in "ae"]
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(
        "".join(
            syllables[n // 20**place % 20]
            for place in range(1 + (n >= 20) + (n >= 400))
        )
        for n in word_ids
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) pairs with edge-case and long texts, and null, negative and duplicate ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_random_text(20, 70_000)),
        (21, "x" * 20_000),
        (-5, make_random_text(1, 60)),
        (2**62, make_random_text(1, 60)),
        (None, make_random_text(2, 60)),
        (30, make_random_text(3, 60)),
        (30, make_random_text(3, 60)),
        (30, make_random_text(4, 60)),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow documents table from (id, text) or (id, text, source) tuples."""
    records = [
        dict(
            zip(["doc_id", "text", "source"], row), n_chars=row[1] and len(row[1]) or 0
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a documents DataFrame with extra columns, each filled with its own name."""
    literals = [
        F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)
    ]
    return spark.createDataFrame(make_documents_table(rows)).select("*", *literals)


def extra_columns_preserved(df: DataFrame, *extra_columns: str) -> bool:
    return all(
        row[name] == name
        for row in df.collect()
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
    )


def write_corpus(directory: Path, rows: list[tuple], labels: list[tuple]) -> str:
    records = [dict(zip(LABELS_SCHEMA.names, label)) for label in labels]
    pq.write_table(make_documents_table(rows), directory / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(records, LABELS_SCHEMA), directory / "labels.parquet"
    )
    return str(directory)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
