"""Candidate personal data (PII) spans in a single text, and the labelers that vote on them.

The patterns favour recall because they only generate candidates. A labeler votes 1 for PII, -1 for non-PII, or 0 to
abstain. Matches can only start at the boundary of a character run, so scanning takes linear time on any text.
"""

import unicodedata
import zlib
from bisect import bisect
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from ipaddress import IPv6Address
from itertools import groupby

import regex

CONTEXT_CHARS = 40
FEATURE_BUCKETS = 2**16

# Gazetteers: common given names, family names that are written first, words that end the names of institutions,
# places and other entities, and payment card and access key prefixes.
GIVEN_NAMES = frozenset(
    "alice ana anna anne antonio carlos carmen daniel david elizabeth emily emma hans james jane jean jennifer john"
    " josé juan julia laura linda lisa luis maria maría marie mary michael paul peter pierre robert sarah sophie"
    " susan thomas william".split()
)
LEADING_FAMILY_NAMES = frozenset(
    "chen hoàng li liu lê nguyen nguyễn phạm trần wang zhang".split()
)
NOT_FAMILY_NAMES = frozenset(
    "academy act agency airport association avenue award bank bay center centre church city club college company"
    " corporation council county department foundation group hospital hotel index institute island lake library"
    " license museum press prize river road school series society square states station street theorem theory"
    " university valley".split()
)
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
KEY_PREFIXES = ("AKIA", "ghp_", "sk_live_", "xoxb-", "xoxp-")

_IMPERSONAL_CUE = (
    r"\b(build|checksum|commit|hash|invoice|isbn|md5|order|serial|sha\d*|sku|timestamp|tracking|version)"
    r"( (id|is|no\.?|number))?[ \"#':=]+\Z"
)
_PLACEHOLDER_PATTERN = regex.compile(
    r"(?i)^\W*(\w)(?:\1|\W)*+$|x{4}|^[\W\d]*+(changeme|example|placeholder|your_)"
)
_LIST_SEPARATOR_PATTERN = regex.compile("(?:,|,? (?:and|or|with|&)) ")
_CONTEXT_TOKEN_PATTERN = regex.compile(r"\w+|\S")
_NON_DIGIT_PATTERN = regex.compile("[^0-9]+")


def extract_digits(span: str) -> str:
    """Return only the ASCII digits in a span."""
    return _NON_DIGIT_PATTERN.sub("", span)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ip(span: str) -> bool:
    octets = [octet.lstrip("0") for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(span: str) -> bool:
    return 13 <= len(digits := extract_digits(span)) <= 19 and passes_luhn(digits)


def _vote_iban_checksum(span: str) -> int:
    iban = span.replace(" ", "")
    return (
        1
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        else -1
    )


def _vote_ipv6(span: str) -> int:
    try:
        return -1 if IPv6Address(span).is_link_local else 1
    except ValueError:
        return -1


def _vote_known_name(span: str) -> int:
    first, last = span.lower().split()
    return (
        -1
        if last in NOT_FAMILY_NAMES
        else int(first in GIVEN_NAMES or first in LEADING_FAMILY_NAMES)
    )


def _abstain(_: str) -> int:
    return 0


@dataclass(frozen=True)
class SpanKind:
    """Detection patterns and labeler configuration for one kind of span.

    ``hint`` is a cheap batch-level prefilter that matches every text that ``pattern`` matches. If the ``certain``
    validator is set, matches that pass it are PII regardless of the votes, and the rest are dropped.
    """

    name: str
    hint: str
    pattern: str
    cue: str
    layout: str = "(?!)"
    counter_cue: str = "(?!)"
    certain: Callable[[str], bool] | None = None
    checksum: Callable[[str], int] = _abstain
    gazetteer: Callable[[str], int] = _abstain


_PHONE_CUE = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone|telephone"
_CARD_CUE = "account|amex|card|carte|compte|cuenta|karte|konto|mastercard|tarjeta|visa"
_CARD_LAYOUT = r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|3\d{3}([ -]?)\d{6}\2\d{5}"
_SECRET_CUE = "api[_-]?key|access[_-]?key|passwd|password|secret|token"
_TITLE = "Dear|Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra"
_CREDIT = "article|edited|photo|posted|report|signed|story|written"
_STREET = "Avenue|Boulevard|Drive|Lane|Road|Street"

KINDS = (
    SpanKind(
        "email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue="contact|correo|courriel|e-?mail|write",
        layout=r".+\.[A-Za-z]{2,}",
        certain=lambda span: True,
    ),
    SpanKind(
        "ip",
        hint=r"[0-9]\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cue="address|client|host|ip",
        layout=r"[1-9]\d{0,2}(\.\d{1,3}){3}",
        certain=_is_ip,
    ),
    SpanKind(
        "card",
        hint="[0-9]([ -]?[0-9]){12}",
        pattern="[0-9](?:[ -]?[0-9])++",
        cue=_CARD_CUE,
        layout=_CARD_LAYOUT,
        certain=_is_card,
        checksum=_is_card,
        gazetteer=lambda span: span.startswith(CARD_PREFIXES),
    ),
    SpanKind(
        "phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cue=_PHONE_CUE,
        layout=r"\+\d{1,3}([ .-]?\(?\d{1,4}\)?){2,6}",
        certain=lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
    # A mistyped card number can still identify its owner, so the labeler abstains when the checksum fails.
    SpanKind(
        "account",
        hint="[0-9]([ -]?[0-9]){9}",
        pattern=r"(?<![\w.+-])(?:[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{10,19})(?!\w|\.[0-9])",
        cue=_CARD_CUE,
        layout=_CARD_LAYOUT,
        checksum=_is_card,
        gazetteer=lambda span: len(span) >= 15 and span.startswith(CARD_PREFIXES),
    ),
    SpanKind(
        "iban",
        hint="[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        cue=f"bank|iban|{_CARD_CUE}",
        checksum=_vote_iban_checksum,
    ),
    SpanKind(
        "local_phone",
        hint="[0-9]{3}[ .-]?[0-9]{4}",
        pattern=r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?![\w-])",
        cue=_PHONE_CUE,
        layout=r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4}",
    ),
    SpanKind(
        "national_id",
        hint="[0-9]-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cue="social security|ssn|taxpayer",
        layout=r"(?!000|666)\d{3}-(?!00)\d{2}-(?!0000)\d{4}",
    ),
    SpanKind(
        "ipv6",
        hint=":[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        cue="address|client|host|ip|ipv6",
        checksum=_vote_ipv6,
    ),
    SpanKind(
        "secret",
        hint="|".join(["[:=]", *KEY_PREFIXES]),
        pattern=rf"""(?<=[:=] ?["']?)(?!//)[\w+/-]{{8,}}+=*+|\b(?:{"|".join(KEY_PREFIXES)})[\w-]{{16,}}+""",
        cue=rf"\w*(?:{_SECRET_CUE})(?=\W*$)",
        layout=r"(?=\D*\d)(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9+/]{32,}=*",
        gazetteer=lambda span: span.startswith(KEY_PREFIXES),
    ),
    SpanKind(
        "spelled_email",
        hint=r"[(\[]at[)\]]",
        pattern=r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
        cue="contact|correo|courriel|e-?mail|write",
        layout=r".+\W[a-z]{2,}",
    ),
    SpanKind(
        "birth_date",
        hint="[0-9][./-][0-9]{1,2}[./-][0-9]",
        pattern=r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4})(?![\w/-])",
        cue="birth|birthday|born|dob|geboren|nacid[ao]|née?",
    ),
    SpanKind(
        "address",
        hint=f" ({_STREET})",
        pattern=rf"\b[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{_STREET})\b",
        cue="address|lives|resides",
        layout=r"[1-9]\d{0,3} .+",
    ),
    SpanKind(
        "name",
        hint=r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        pattern=rf"\b(?!(?:{_TITLE})\b)\p{{Lu}}\p{{Ll}}++ \p{{Lu}}\p{{Ll}}++\b(?! \p{{Lu}}\p{{Ll}})",
        cue=rf"(?:{_TITLE.lower()}|name is|name(?=:)|signed|(?:{_CREDIT}) by)(?=[.:]? $)",
        counter_cue="an|at|in|near|the",
        gazetteer=_vote_known_name,
    ),
)

LABELERS = (
    "layout",
    "checksum",
    "gazetteer",
    "placeholder",
    "personal_context",
    "impersonal_context",
)
TRAITS = (
    "long",
    "very_long",
    "digits",
    "letters",
    "separators",
    "assigned",
    "quoted",
    "opens_sentence",
)
# The span's own words are excluded, since the classifier would only use them to memorise the gazetteers.
FEATURES = ("word_before", "words_before", "word_after", "words_after", "shape")


class SpanScanner:
    """Finds the candidate spans of one kind and computes their votes, traits and features."""

    def __init__(self, kind: SpanKind):
        self.kind = kind
        self._pattern = regex.compile(kind.pattern)
        self._layout = regex.compile(kind.layout)
        self._cue = regex.compile(rf"\b(?:{kind.cue})\b\W*(?:\w+\W+){{0,3}}$")
        self._counter_cue = regex.compile(
            rf"{_IMPERSONAL_CUE}|\b(?:{kind.counter_cue}) \Z"
        )

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return leftmost non-overlapping matches as code point offsets. Rejected matches are not retried shorter."""
        is_valid = self.kind.certain or bool
        return [
            match.span() for match in self._pattern.finditer(text) if is_valid(match[0])
        ]

    def described(
        self, text: str, spans: list[tuple[int, int]]
    ) -> Iterator[tuple[int, ...]]:
        """Yield the ``LABELERS`` votes, ``TRAITS`` flags and hashed ``FEATURES`` of each span.

        A context cue before a list applies to every item in the list.
        """
        has_cue, prev_end = False, 0
        for start, end in spans:
            span = text[start:end]
            before = text[max(0, start - CONTEXT_CHARS) : start].lower()
            has_cue = bool(
                self._cue.search(before)
                or has_cue
                and _LIST_SEPARATOR_PATTERN.fullmatch(text, prev_end, start)
            )
            yield self._evidence(span, before, has_cue) + self._features(
                span, before, text[end : end + CONTEXT_CHARS]
            )
            prev_end = end

    def _features(self, span: str, before: str, after: str) -> tuple[int, ...]:
        left_tokens = _CONTEXT_TOKEN_PATTERN.findall(before)
        right_tokens = _CONTEXT_TOKEN_PATTERN.findall(after.lower())
        shape = [category for category, _ in groupby(map(unicodedata.category, span))]
        values = (
            left_tokens[-1:],
            left_tokens[-2:],
            right_tokens[:1],
            right_tokens[:2],
            shape,
        )
        feature_keys = (
            ascii((self.kind.name, *pair))
            for pair in zip(FEATURES, values, strict=True)
        )
        return tuple(zlib.crc32(key.encode()) % FEATURE_BUCKETS for key in feature_keys)

    def _evidence(self, span: str, before: str, has_cue: bool) -> tuple[int, ...]:
        is_placeholder = (
            not self.kind.certain and _PLACEHOLDER_PATTERN.search(span) is not None
        )
        has_counter_cue = (
            not self.kind.certain and self._counter_cue.search(before) is not None
        )
        votes = (
            # A layout match only counts if the span is not a placeholder and has no counter cue.
            self._layout.fullmatch(span) is not None
            and not (is_placeholder or has_counter_cue),
            self.kind.checksum(span),
            self.kind.gazetteer(span),
            -is_placeholder,
            has_cue and not is_placeholder,
            -has_counter_cue,
        )
        traits = (
            len(span) >= 12,
            len(span) >= 24,
            any(map(str.isdigit, span)),
            any(map(str.isalpha, span)),
            not span.isalnum(),
            before.rstrip(" \"'").endswith((":", "=")),
            before.endswith(('"', "'")),
            before.rstrip(" ")[-1:] in ("", "\n", ".", "!", "?"),
        )
        return tuple(map(int, votes + traits))


def is_inside(span: tuple[int, int], intervals: list[tuple[int, int]]) -> bool:
    """Return whether ``span`` is contained in one of the sorted, non-overlapping ``intervals``."""
    index = bisect(intervals, span[0], key=lambda interval: interval[0])
    return index > 0 and span[1] <= intervals[index - 1][1]
