"""Tests for SimHash against a naive bitwise implementation, and multi-index hashing against brute-force search."""

import random
import string
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm import hamming, queries
from ledgerloom.llm.simhash import simhash_classes, with_simhash
from ledgerloom.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    prose,
    make_documents_df,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.llm.pairs import find_connected_components
from tests.support import assert_same_rows, table_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def naive_simhash(text: str | None) -> int:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_strings = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bit_columns = zip(*bit_strings, strict=True)
    return sum(
        1 << 63 - position
        for position, bits in enumerate(bit_columns)
        if 2 * bits.count("1") > len(bits)
    )


def find_near_duplicate_pairs(
    fingerprints: list[tuple], max_distance: int
) -> list[tuple[int, int]]:
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    return [
        (a, b)
        for (a, x), (b, y) in combinations(rows_with_id, 2)
        if (x ^ y).bit_count() <= max_distance
    ]


def crowds() -> list[tuple[int, int]]:
    """Generate clusters of fingerprints that differ within one byte, within one segment, or across all bits."""
    rng, fingerprints = random.Random(0), set()
    for varying_bits in (
        range(8),
        range(56, 64),
        range(20, 32),
        range(32, 64, 3),
        range(0, 64, 5),
        range(64),
    ):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(varying_bits, rng.randrange(6)))
            for _ in range(150)
        }
    return list(enumerate(sorted(fingerprints)))


def make_fingerprints_df(spark, fingerprints: list[tuple[int, int]]):
    return create_small_dataframe(
        spark,
        "doc_id long, fingerprint long",
        [(n, bits - (bits >> 63 << 64)) for n, bits in fingerprints],
    )


def test_groups_match_brute_force_on_sample_with_edge_cases_and_duplicates(
    spark, sample_dir, tmp_path, empty_corpus
):
    texts = [row["text"] for row in table_rows(sample_dir, "documents")]
    texts += [replace_random_words(prose(400, 9), n % 4, n) for n in range(300)]
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *((1000 + n, text, None, None, None) for n, text in enumerate(texts)),
    ]
    fingerprints = [(doc_id, naive_simhash(text)) for doc_id, text, *_ in docs]
    component_ids = find_connected_components(
        find_near_duplicate_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{bits:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, bits in fingerprints
    ]
    assert_same_rows(
        queries.simhash_groups(spark, write_corpus(tmp_path, documents=docs)), expected
    )
    assert queries.simhash_groups(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(
    ("max_distance", "bucket_visits"),
    [(0, 4), (1, 4), (2, 4), (2, 10**6), (3, 30), (4, 300)],
)
def test_finds_all_pairs_within_distance_regardless_of_bucket_splits(
    spark, max_distance, bucket_visits
):
    pairs = hamming.find_hamming_pairs(
        make_fingerprints_df(spark, crowds()), max_distance, bucket_visits
    )
    assert {tuple(sorted(pair)) for pair in pairs.distinct().collect()} == set(
        find_near_duplicate_pairs(crowds(), max_distance)
    )


def test_bucket_size_is_bounded_when_fingerprints_share_a_segment(spark, monkeypatch):
    max_bucket_sizes = []
    original_verify = hamming._verified

    def spy_verify(bucket_entries, max_distance):
        max_bucket_sizes.append(
            bucket_entries.groupBy("shift", "key")
            .count()
            .agg({"count": "max"})
            .first()[0]
            or 0
        )
        return original_verify(bucket_entries, max_distance)

    monkeypatch.setattr(hamming, "_verified", spy_verify)
    fingerprints = spark.range(20_000).selectExpr(
        "id AS doc_id", "shiftleft(xxhash64(id), 32) AS fingerprint"
    )
    hamming.find_hamming_pairs(fingerprints, 2)
    assert (
        len(max_bucket_sizes) > 1
        and max(max_bucket_sizes) <= hamming.MAX_BUCKET_ENTRIES
    )


def test_conflicting_columns_are_replaced_or_ignored(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["Same words", "same\tWORDS"]),
        "fingerprint",
        "component_id",
        "row",
        "key",
    )
    bits = naive_simhash("same words")
    signed = bits - (bits >> 63 << 64)
    assert_same_rows(
        with_simhash(docs).select("fingerprint", "row").distinct(), [(signed, "mine")]
    )
    assert_same_rows(simhash_classes(docs), [(0, signed, 0), (1, signed, 0)])
    with pytest.raises(ValueError, match="0 to 7 bits"):
        hamming.find_hamming_pairs(docs, 8)
