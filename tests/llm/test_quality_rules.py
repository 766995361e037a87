"""Tests for the compiled quality rules, checked against a naive Python implementation."""

import random
from collections import Counter

from ledgerloom.llm import queries
from ledgerloom.llm.quality_rules import (
    QualityRule,
    filter_by_quality_rules,
    with_quality_rules,
)
from ledgerloom.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    prose,
    make_documents_df,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, physical_plan, records, table_rows


def naive_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_naive_implementation(spark, tmp_path, empty_corpus):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "b ", "<\r\n", "\t"], k=length))
        for length in range(150)
    ]
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *((1000 + index, text, None, None, None) for index, text in enumerate(texts)),
    ]
    verdicts_df = queries.rule_verdicts(spark, write_corpus(tmp_path, documents=docs))
    assert_same_rows(
        verdicts_df.drop("kept", "broken_rules"),
        [naive_quality_metrics(*row[:2]) for row in docs],
    )
    assert verdicts_df.where("kept AND base_failed").isEmpty()
    assert queries.rule_verdicts(spark, empty_corpus).isEmpty()


def test_each_rule_flags_only_its_matching_example(spark):
    clean_text = prose(100, 1)
    lines = [prose(6, seed) for seed in range(12)]
    # One synthetic low-quality text per rule.
    examples = {
        "too_short": prose(19, 1),
        "repeated_passages": f"{clean_text} {clean_text}",
        "word_length": " ".join(
            word * 5 if len(word) > 4 else word for word in clean_text.split()
        ),
        "symbols": clean_text.replace(".", "###"),
        "capitals": " ".join(
            word.upper() if len(word) > 4 else word for word in clean_text.split()
        ),
        "few_stop_words": " ".join(
            word for word in clean_text.split() if len(word) > 4
        ),
        "stutter": " ".join(f"{word} {word}" for word in clean_text.split()),
        "repeated_lines": "\n".join(f"{line}\nShare\nPrint" for line in lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    docs_df = make_documents_df(spark, [clean_text, prose(20, 1), *examples.values()])
    results = records(with_quality_rules(docs_df).orderBy("doc_id"))
    assert [row["broken_rules"] for row in results] == [
        [],
        [],
        *([name] for name in examples),
    ]
    assert [row["kept"] for row in results] == [True, True] + [False] * len(examples)


def test_keeps_languages_without_stop_word_lists_and_rejects_gibberish_at_all_lengths(
    spark,
):
    def generate_pseudowords(alphabet: str, n_words: int, length: int = 6) -> str:
        rng = random.Random(n_words)
        return " ".join(
            "".join(rng.choices(alphabet, k=length)) for _ in range(n_words)
        )

    alphabets = [
        ("ru", "абвгдежзик"),
        (None, "αβγδεζηθικ"),
        ("en", "ابتثجحخدذر"),
        ("fi", "aeiklmnstuä"),
    ]
    word_counts = (20, 49, 50, 500)
    rows = [
        (lang, generate_pseudowords(alphabet, n), [])
        for lang, alphabet in alphabets
        for n in word_counts
    ]
    rows += [
        (lang, generate_pseudowords("bcdfghk", n), ["few_stop_words"])
        for lang in ("en", None)
        for n in word_counts
    ]
    rows.append((None, generate_pseudowords("天地人山川日月のは", 30, length=40), []))
    docs_df = create_small_dataframe(
        spark, "lang string, text string, expected array<string>", rows
    )
    assert with_quality_rules(docs_df).where("broken_rules != expected").collect() == []
    assert filter_by_quality_rules(
        docs_df.where("lang = 'ru'"), stop_words={"ru": ["и", "не"]}
    ).isEmpty()


def test_ratio_bounds_are_inclusive_and_other_columns_are_preserved(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", least=0.1, most=0.3)]
    texts = ["a " * (10 - count) + "# " * count for count in range(5)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, None]), "kept", "n_words"
    )
    filtered_df = filter_by_quality_rules(docs_df, rules)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in (1, 2, 3, 5)],
    )
    assert_same_rows(
        with_quality_rules(docs_df, []).select("kept", "record").distinct(),
        [(True, "mine")],
    )


def test_verdicts_match_sample_quality_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in table_rows(sample_dir, "labels")}
    verdicts_df = queries.rule_verdicts(spark, sample_dir)
    labeled_rows = [
        row
        for row in records(verdicts_df)
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert (
        sum(row["kept"] != labels[row["doc_id"]] for row in labeled_rows)
        <= len(labeled_rows) / 200
    )
    plan = physical_plan(verdicts_df)
    assert "Exchange" not in plan and "Python" not in plan
