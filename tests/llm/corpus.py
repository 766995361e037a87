"""Small test corpora. All texts are synthetic, including the personal data in them."""

import math
import os
import random
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.llm.tables import SCHEMAS
from ledgerloom.session import create_small_dataframe
from ledgerloom.sources.tables import table_location
from tests.support import arrow_table

_STOP_WORDS = "the of and to in is with that".split()
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def prose(n_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (index % 12 == 11) for index, word in enumerate(words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 345 !?",
    "a\N{NO-BREAK SPACE}b\N{LINE SEPARATOR}c \x1c\x85 d\x00e",
    "Ünïcödé 漢字かな 🙂🙂 e\N{COMBINING ACUTE ACCENT} İstanbul ẞ",
    "it's  they'll\n\n\n we'd <|endoftext|> \n <|endoftext|>",
    "x" * 70_000,
    "la " * 9_000,
    prose(60_000, 1),
    prose(80, 2),
    prose(80, 2),
    prose(80, 2).upper(),
]

# Edge-case texts with distinct ids, then a duplicate row, an id with two different texts, and rows with null ids.
EDGE_CASE_DOCUMENTS = [
    *(
        (7 * n - 14, text, ("en", None)[n % 2], ("b", "é", None)[n % 3], None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(500, prose(50, 3), "en", "b", 1)] * 2,
    (501, prose(40, 4), "en", "B", 1),
    (501, prose(40, 5), "en", "B", 1),
    (None, prose(45, 6), "en", "", 1),
    (None, None, None, None, None),
]


def clustered_vectors(
    n_rows: int, width: int, n_clusters: int, noise_scale: float, seed: int = 0
) -> np.ndarray:
    """Generate vectors around random centroids; row ``n`` belongs to cluster ``n % n_clusters``."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(n_clusters, width))
    return (
        centroids[np.arange(n_rows) % n_clusters]
        + noise_scale * rng.normal(size=(n_rows, width))
    ) / width**0.5


def is_valid_vector(vector: list | None) -> bool:
    return vector is not None and all(
        value is not None and math.isfinite(value) for value in vector
    )


# Invalid vectors, mismatched dimensions, nulls, a duplicate row, and an id with two different vectors.
EDGE_CASE_EMBEDDINGS = [
    *(
        (9000 + 100 * n, vector, 1)
        for n, vector in enumerate([None, [0.5, None], [math.nan], [-math.inf, 0.1]])
    ),
    (9400, [], 1),
    (9500, [0.25], 2),
    (9600, [0.01 * (n % 7 - 2) for n in range(701)], 0),
    (9700, [0.5, 0.5], None),
    (None, [0.5, 0.25], 1),
    (None, None, None),
    *[(-100, [0.3, -0.0, -1e-9], 1)] * 2,
    (9800, [0.1, 0.2], 2),
    (9800, [0.2, 0.1], 2),
]


def query_corpus(sql: str, corpus_dir: str) -> list[dict]:
    """Run a DuckDB query over the tables in ``corpus_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_location(corpus_dir, table)).create_view(
                table
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def write_corpus(corpus_dir: Path, **rows: list[tuple]) -> str:
    """Write the corpus tables and return their directory. Omitted tables are empty."""
    corpus_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows.get(name, [])),
            table_location(str(corpus_dir), name),
        )
    return str(corpus_dir)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return create_small_dataframe(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that could cause name conflicts: ``names``, internal column names, and a name containing a dot."""
    return df.withColumns(
        {
            name: lit("mine")
            for name in (*names, "record", "RECORD_", "salt", "dotted.name")
        }
    )


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
