"""Unicode handling for Vietnamese text."""

import unicodedata
from functools import cache
from itertools import permutations, product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    java_method,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

# Java's \s is ASCII only; this class also matches no-break and other Unicode spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"

_MARKS = [chr(code_point) for code_point in range(0x300, 0x370)]
COMBINING_MARK = f"[{_MARKS[0]}-{_MARKS[-1]}]"

# Vietnamese vowels and their tone marks: grave, acute, hook, tilde and dot.
_VOWELS = "aăâeêioôơuưy"
_TONES = "\u0300\u0301\u0309\u0303\u0323"
_ACCENTED = "".join(
    unicodedata.normalize("NFC", vowel + tone)
    for vowel in _VOWELS
    for tone in ("", *_TONES)
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def normalize_text(text: Column) -> Column:
    """Normalize text to lowercase NFC so that equivalent words compare equal. Null becomes an empty string.

    Spark has no normalization function, so this calls the ICU library bundled with Spark for
    collations, which keeps execution in the JVM. The call blocks predicate pushdown; to search for
    known words, use :func:`build_unicode_variant_pattern` instead.
    """
    normalizer = lit("com.ibm.icu.text.Normalizer")
    method = lit("compose")
    compatibility = lit(False)
    return lower(
        java_method(normalizer, method, coalesce(text, lit("")), compatibility)
    )


def build_unicode_variant_pattern(phrase: str) -> str:
    """Build a case-insensitive regex that matches text whose NFC form contains ``phrase``.

    ``phrase`` must contain only letters and spaces in NFC. Matched letters may be composed, decomposed or partially
    composed. The last letter must not be followed by a combining mark that would
    change it into another letter: "doanh thú" does not match "doanh thu".
    """

    def build_last_letter_pattern(letter: str) -> str:
        composing_marks = [
            mark
            for mark in _MARKS
            if unicodedata.normalize("NFC", letter + mark)[0] != letter
        ]
        return _build_letter_pattern(letter) + "".join(
            f"(?!{mark})" for mark in composing_marks
        )

    return f"(?iu:{''.join(map(_build_letter_pattern, phrase[:-1]))})(?:{build_last_letter_pattern(phrase[-1].lower())}|{build_last_letter_pattern(phrase[-1].upper())})"


def slug(name: Column) -> Column:
    """Convert a name to an unaccented, lowercase, hyphenated URL slug. Return null for a blank name."""
    unaccented = translate(lower(name), _ACCENTED + "đ ", _UNACCENTED + "d-")
    words = regexp_extract_all(
        regexp_replace(unaccented, r"[^\p{L}\p{N}-]+", ""), lit("[^-]+"), 0
    )
    return when(name.rlike(f"[^{WHITE_SPACE}]"), array_join(words, "-"))


@cache
def _build_letter_pattern(letter: str) -> str:
    base, *marks = unicodedata.normalize("NFD", letter)
    equivalent_marks = [
        [char for char in _MARKS if unicodedata.normalize("NFD", char) == mark]
        for mark in marks
    ]
    decomposed = [
        base + "".join(order)
        for combination in product(*equivalent_marks)
        for order in permutations(combination)
    ]
    candidates = {
        unicodedata.normalize("NFC", form[:end]) + form[end:]
        for form in decomposed
        for end in (1, 2, 3)
    }
    variants = sorted(
        form for form in candidates if unicodedata.normalize("NFC", form) == letter
    )
    return f"(?:{'|'.join(variants)})" if marks else letter
