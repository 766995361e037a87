"""Pipeline that turns raw documents into a mixed and tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns. Every stage accepts null text, although the quality filter drops it as too short.
Nulls in other columns pass through, and text is never truncated. Deduplication keeps one copy of a duplicate row,
which mixing may then upsample. Extra columns pass through regardless of name, except that tokenization overwrites
any that collide with its three output columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from ledgerloom.llm.bpe import read_ranks, with_round_trip
from ledgerloom.llm.chunks import get_tokenizer_path
from ledgerloom.llm.frames import text_or_empty, unique_column_name
from ledgerloom.llm.mixing import assign_cyclic_weights, mix_sources
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.personal_data import redact, train_span_model
from ledgerloom.llm.quality_rules import filter_by_quality_rules
from ledgerloom.llm.queries import RANKS_FILE
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.tables import table_location


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_by_quality_rules(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingle similarity >= 0.8), keeping the smallest ID in each group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``."""
    return redact(docs, train_span_model(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match cyclic source weights of 1, 2 and 3. Upsampled rows keep their ``doc_id``."""
    return mix_sources(docs, assign_cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-trip check ``decodes_exactly``."""
    decoded_col = unique_column_name(docs, "decoded")
    encoded_df = with_round_trip(
        docs, read_ranks(get_tokenizer_path(RANKS_FILE)), decoded_col
    )
    checks = {
        "n_tokens": size("token_ids").cast("long"),
        "decodes_exactly": col(decoded_col) == text_or_empty(),
    }
    return encoded_df.withColumns(checks).drop("text", decoded_col)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_dedup", deduplicate),
    ("pii", redact_personal_data),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet under the stage name and read back as input to the next stage. Results
    go to ``output_dir``, which defaults to the cluster's shared scratch directory.
    """
    output = Output(spark, output_dir)
    docs = spark.read.parquet(table_location(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = output.parquet(name, stage(spark, docs, sf_dir))
    return docs
