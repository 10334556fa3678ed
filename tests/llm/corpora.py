"""Builders for small test corpora. All texts are synthetic."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.runtime import create_local_df

# Synthetic edge cases: null, blank, no letters, unusual whitespace, combining marks, special tokens and very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 345 !?",
    "One",
    "two WORDS",
    "nul\x00byte and no break, wide　space here\x1c\x85",
    "Ünï İstanbul ΟΔΟΣ J̌ é ́ 日本語 🚀🚀 it's THEY'RE",
    "a <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|>.",
    "x" * 5000,
    " ".join(f"w{n % 7919}" for n in range(70_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "key",
    "copies",
    "words",
    "lines",
    "fingerprint",
    "unwanted_id",
    "document",
    "_salt",
)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    frame = create_local_df(spark, rows, StructType.fromDDL(schema))
    return frame.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in frame.columns
        }
    )


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a :func:`table` with ``doc_id`` and ``text`` columns."""
    return table(spark, rows, "doc_id long, text string")


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Give ``texts`` and the edge cases shuffled, non-contiguous IDs, then add a duplicate row and a null-ID row."""
    ids = [3 * i - 10 for i in range(len(texts) + len(EDGE_CASE_TEXTS))]
    random.Random(1).shuffle(ids)
    rows = list(zip(ids, texts + EDGE_CASE_TEXTS))
    return [*rows, rows[0], (None, "a row without an id")]


def drop_null_ids(rows: list[tuple]) -> list[tuple]:
    """Drop rows whose ID (the first field) is null."""
    return [row for row in rows if row[0] is not None]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta ne ri so lu ma ke pi do va"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples in a deterministic order."""
    return sort_rows(map(tuple, frame.collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in the null-safe order used by :func:`rows_of`."""
    return sorted(rows, key=repr)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
