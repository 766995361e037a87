"""Queries that apply each corpus operator to a full table in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ledgerloom.llm.bpe import read_ranks, with_round_trip
from ledgerloom.llm.chunks import get_tokenizer_path
from ledgerloom.llm.hard_negatives import mine_hard_negatives
from ledgerloom.llm.language import train_language_filters, with_language
from ledgerloom.llm.main_text import train_block_labeller, with_main_text
from ledgerloom.llm.mixing import assign_cyclic_weights, plan_mix
from ledgerloom.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from ledgerloom.llm.personal_data import train_span_model, with_personal_spans
from ledgerloom.llm.personal_spans import KINDS
from ledgerloom.llm.quality_model import train_quality_model, with_quality_score
from ledgerloom.llm.quality_rules import with_quality_rules
from ledgerloom.llm.simhash import simhash_classes
from ledgerloom.llm.spot_signatures import cluster_by_fingerprint
from ledgerloom.llm.tables import read_corpus_table
from ledgerloom.llm.token_shards import write_token_shards
from ledgerloom.llm.vector_codes import train_codebooks, with_codes
from ledgerloom.llm.vectors import is_valid_vector
from ledgerloom.operators.skew import join_lookup
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.storage import materialize

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def token_round_trip(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return with_round_trip(
        docs, read_ranks(get_tokenizer_path(RANKS_FILE, tokenizer_dir))
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_groups(
    spark: SparkSession, input_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_corpus_table(spark, input_dir, "documents"), SimilarityConfig(threshold)
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length."""
    pages = read_corpus_table(spark, input_dir, "pages")
    extracted = with_main_text(pages, train_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(
    spark: SparkSession, input_dir: str, *, cutoff: float = 0.3
) -> DataFrame:
    """Score every document's quality, holding out the labels of one of five folds from training."""
    docs, labels = (
        read_corpus_table(spark, input_dir, table) for table in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    scored = with_quality_score(
        docs, train_quality_model(docs, labels.where(~held_out))
    )
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (col("score") >= cutoff).cast("int").alias("predicted"),
    )


def languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of four folds when training the filters."""
    docs = read_corpus_table(spark, input_dir, "documents")
    held_out = _in_fold(2, of=4)
    filters = train_language_filters(docs.where(~held_out))
    return with_language(docs, filters).select("doc_id", held_out, "lang_pred", "score")


def shard_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as token shards, and read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, input_dir, "documents")
    output_path = Output(spark, output_dir).path("tokens")
    shards = write_token_shards(
        docs, output_path, get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), end_id
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, input_dir: str, *, seed: int = 0) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 1, 2 and 3."""
    docs = read_corpus_table(spark, input_dir, "documents")
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(docs, assign_cyclic_weights(docs), seed=seed)
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def fingerprint_groups(
    spark: SparkSession, input_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by fingerprint similarity."""
    return cluster_by_fingerprint(
        read_corpus_table(spark, input_dir, "documents"), threshold
    )


def rule_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = arrays_overlap(
        "broken_rules", lit(["too_short", "repeated_passages"])
    ).alias("base_failed")
    evaluated = with_quality_rules(read_corpus_table(spark, input_dir, "documents"))
    violations = array_join("broken_rules", ",").alias("broken_rules")
    return evaluated.select("doc_id", *metric_cols, base_failed, "kept", violations)


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report PII per document: span counts and a digest for the ``certain`` kinds, and all spans as kind:start:end."""
    docs = read_corpus_table(spark, input_dir, "documents")
    certain_kinds = [kind.name for kind in KINDS if kind.certain]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_personal_spans(docs, train_span_model(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_groups(
    spark: SparkSession, input_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group by fingerprint distance."""
    groups = simhash_classes(
        read_corpus_table(spark, input_dir, "documents"), max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def hard_negatives(
    spark: SparkSession, input_dir: str, *, anchor_every: int = 100
) -> DataFrame:
    """Mine (anchor, positive, hard negative) training triplets for ids that are multiples of ``anchor_every``."""
    return mine_hard_negatives(
        read_corpus_table(spark, input_dir, "embeddings"),
        col("vec_id") % anchor_every == 0,
    )


def compressed_vectors(
    spark: SparkSession, input_dir: str, *, parts: int = 8, entries: int = 16
) -> DataFrame:
    """Quantize each valid embedding and return its hex code, error, per-label total error and codebook digest."""
    valid_embeddings = read_corpus_table(spark, input_dir, "embeddings").where(
        is_valid_vector()
    )
    codebooks = train_codebooks(valid_embeddings, parts=parts, entries=entries)
    label = coalesce(col("label").cast("string"), lit("")).alias("label")
    encoded = materialize(
        with_codes(valid_embeddings, codebooks).select(
            "vec_id", label, "code", "error"
        ),
        "codes",
    )
    label_errors = materialize(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error")),
        "label-errors",
    )
    digest = lit(codebooks.digest()).alias("codebooks_sha256")
    code = lower(F.hex("code")).alias("code")
    return join_lookup(encoded, label_errors, ["label"], "inner").select(
        "vec_id", code, "error", "label_error", digest
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
