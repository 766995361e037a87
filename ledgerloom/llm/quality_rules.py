"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Nothing is shuffled and no Python runs on executors. The work on a text of n words is O(n log n).
"""

import unicodedata
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.frames import WORD_PATTERN, let, text_or_empty, with_struct_fields
from ledgerloom.llm.stop_words import STOP_WORDS_BY_LANGUAGE

StopWords = Mapping[str, Collection[str]]

REPEAT_WINDOW = 8

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+$"
_UNSPACED_SCRIPT_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsKhmer}\p{IsLao}\p{IsMyanmar}\p{IsThai}\p{IsTibetan}]"


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a measure, or on its ratio to the measure ``per``. A ratio to zero passes."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, measures: Column) -> Column:
        """Compared in whole numbers, so that a ratio exactly on a bound passes."""
        base = measures[self.per] if self.per else lit(1)

        def excess(bound: float) -> Column:
            exact = Fraction(bound).limit_denominator(10**6)
            return measures[self.measure] * exact.denominator - base * exact.numerator

        too_low = lit(False) if self.least is None else excess(self.least) < 0
        too_high = lit(False) if self.most is None else excess(self.most) > 0
        return (base > 0) & (too_low | too_high)


RULES = (
    QualityRule("too_short", "n_words", least=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", most=0.3),
    QualityRule("word_length", "word_chars", per="n_spaced_words", least=2, most=12),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", most=0.5),
    QualityRule("few_stop_words", "n_stop_words", per="n_listed_words", least=0.02),
    QualityRule("stutter", "n_stutter_words", per="n_words", most=0.3),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def with_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: StopWords = STOP_WORDS_BY_LANGUAGE,
) -> DataFrame:
    """Add the measures of each whole ``text``, the names of its ``broken_rules``, and ``kept`` if there is none.

    ``n_words``, ``word_chars``     words, and the code points in them
    ``n_symbols``, ``n_capitals``   characters of ``#*$%&|<>``, and upper-case letters
    ``n_stop_words``                words of ``stop_words``, in lower case or capitalized
    ``n_listed_words``              ``n_words``, or 0 if ``stop_words`` lacks the text's script or its stated ``lang``
    ``n_spaced_words``              ``n_words``, or 0 if the text's script puts no spaces between words
    ``n_stutter_words``             words equal to the word before
    ``n_repeat_words``              words inside an 8-word window that occurs twice or more
    ``n_lines``, ``n_dup_lines``    lines with a word, and those of them equal to an earlier line
    ``n_bullet_lines``, ``n_ellipsis_lines``   lines that start with a bullet, or end in an ellipsis

    So the stop-word rule spares the languages that it cannot judge, and no rule changes with a text's length. A text
    without a ``lang`` counts as listed if its script is.

    A null text is empty: all its measures are 0 and it is too short. No text is too long. Every row is judged
    alone, so repeated rows get equal verdicts and no rows give no rows. Other columns may hold anything, and
    are replaced if they have the name of a result.
    """
    return with_struct_fields(docs, _evaluate_rules(docs, rules, stop_words))


def filter_by_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: StopWords = STOP_WORDS_BY_LANGUAGE,
) -> DataFrame:
    """The rows that :func:`with_quality_rules` keeps, with their own columns unchanged."""
    return docs.where(_evaluate_rules(docs, rules, stop_words)["kept"])


def _evaluate_rules(
    docs: DataFrame, rules: Sequence[QualityRule], stop_words: StopWords
) -> Column:
    """Measures and verdict are one expression, so a filter on the verdict measures a text only once."""
    text = text_or_empty()
    language = (col("lang") if "lang" in docs.columns else lit(None)).cast("string")
    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    names = list(_text_metrics(text, language, parts, stop_words))

    def measured(bound: Column) -> Column:
        measures = _text_metrics(text, language, bound, stop_words)
        return struct(*(measures[name].cast("long").alias(name) for name in names))

    def judged(measures: Column) -> Column:
        verdicts = array(*(when(rule.is_broken(measures), rule.name) for rule in rules))
        broken = array_compact(verdicts.cast("array<string>"))
        fields = [measures[name].alias(name) for name in names]
        return struct(
            *fields, broken.alias("broken_rules"), (size(broken) == 0).alias("kept")
        )

    return let(let(parts, measured), judged)


def _text_metrics(
    text: Column, language: Column, parts: Column, stop_words: StopWords
) -> dict[str, Column]:
    words, lines = parts["words"], parts["lines"]
    spellings = sorted(
        {
            form
            for each in stop_words.values()
            for word in each
            for form in (word, word.capitalize())
        }
    )
    is_listed = (
        language.isNull() | language.isin(*stop_words)
    ) & ~_has_high_script_ratio(text, _unsupported_script_pattern(spellings))
    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_listed_words": when(is_listed, size(words)).otherwise(0),
        "n_spaced_words": when(
            _has_high_script_ratio(text, _UNSPACED_SCRIPT_PATTERN), 0
        ).otherwise(size(words)),
        "n_stutter_words": size(
            F.filter(words, lambda word, place: word == get(words, place - 1))
        ),
        "n_repeat_words": when(
            _has_duplicate_window_hash(words), _count_repeated_words(words)
        ).otherwise(0),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
    }


def _unsupported_script_pattern(spellings: Sequence[str]) -> str:
    """A pattern for the letters that are neither Latin nor of any script in which these words are written."""
    scripts = {
        unicodedata.name(word[0]).split()[0].replace("CJK", "HAN")
        for word in spellings
        if word[:1].isalpha()
    }
    return (
        r"[^\P{L}"
        + "".join(rf"\p{{Is{script}}}" for script in sorted({"LATIN", *scripts}))
        + "]"
    )


def _has_high_script_ratio(text: Column, letter: str) -> Column:
    """Whether these letters, none of them ASCII, make up a quarter of the text. Mostly ASCII text is not searched."""
    quarter = length(text) / 4
    return (octet_length(text) > 5 * quarter) & (
        regexp_count(text, lit(letter)) > quarter
    )


def _ends_in_ellipsis(line: Column) -> Column:
    """The pattern is tried at every character, so lines without any ellipsis are spared it."""
    return (line.contains("...") | line.contains("…")) & line.rlike(
        _ELLIPSIS_LINE_PATTERN
    )


def _window_starts(words: Column) -> Column:
    return sequence(lit(0), size(words) - REPEAT_WINDOW)


def _has_duplicate_window_hash(words: Column) -> Column:
    """Whether two windows have one hash. Most texts have no such pair, and are spared sorting their windows."""

    def distinct_windows(hashes: Column) -> Column:
        def window_hash(start: Column) -> Column:
            return xxhash64(*(hashes[start + step] for step in range(REPEAT_WINDOW)))

        return size(array_distinct(transform(_window_starts(words), window_hash)))

    distinct = let(transform(words, lambda word: xxhash64(word)), distinct_windows)
    return when(
        size(words) > REPEAT_WINDOW, distinct <= size(words) - REPEAT_WINDOW
    ).otherwise(False)


def _count_repeated_words(words: Column) -> Column:
    """Sorting makes equal windows neighbours. Each covers its words up to the start of the next repeated one."""

    def window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def repeated_starts(windows: Column) -> Column:
        def has_twin(each: Column, place: Column) -> Column:
            before, after = (get(windows, place + side)["text"] for side in (-1, 1))
            return (each["text"] == before) | (each["text"] == after)

        return sort_array(F.filter(windows, has_twin)["start"])

    def covered(starts: Column) -> Column:
        spans = transform(
            starts,
            lambda start, at: F.least(get(starts, at + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(spans, lit(0), lambda total, span: total + span)

    return let(
        let(sort_array(transform(_window_starts(words), window)), repeated_starts),
        covered,
    )
