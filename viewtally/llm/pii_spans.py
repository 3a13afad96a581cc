"""PII span detection: strict matches, loose candidates, and feature extraction for candidates.

Every pattern starts at a boundary or has a bounded length, so search time is linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban")

# Prefilter: every strict match or candidate requires this pattern, so texts without it are skipped.
TRIGGER_PATTERN = r"[0-9@]|(?i:[\[({<] ?at ?[\])}>]| dot |::|[a-f]:[a-f])"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT_PATTERN = r"(?: ?[\[({<] ?at ?[\])}>] ?| at | ?@ ?)"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[({<] ?dot ?[\])}>] ?| dot )"
_DOT_PATTERN = rf"(?:{_OBFUSCATED_DOT_PATTERN}|\.)"
_MAILBOX_PATTERN = rf"[\w.%+-]{{1,64}}(?:{_OBFUSCATED_DOT_PATTERN}[\w-]{{1,32}})?"
_DIGIT_GROUP_PATTERN = r"(?:\([0-9]{1,4}\) ?|[0-9]{1,4}[ ./-]?)"

# Each pattern captures its candidate in group 1. Candidates may overlap each other and the strict matches.
_CANDIDATE_PATTERNS = (
    (
        "email",
        re.compile(
            rf"(?i)(?<![\w.%+-])(?=({_MAILBOX_PATTERN}{_AT_PATTERN}[\w-]{{1,63}}(?:{_DOT_PATTERN}[\w-]{{2,63}}){{1,4}}))"
        ),
    ),
    (
        "ip",
        re.compile(r"(?<![\w.])([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9])"),
    ),
    (
        "ip",
        re.compile(r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])"),
    ),
    (
        "card",
        re.compile(
            r"(?<![0-9])([0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2}(?:[ .-][0-9]{1,4})?)(?![0-9])"
        ),
    ),
    (
        "phone",
        re.compile(rf"(?<![\w+])(\+?{_DIGIT_GROUP_PATTERN}{{2,5}}[0-9]{{2,4}})(?!\w)"),
    ),
    (
        "national_id",
        re.compile(r"(?<![\w-])([0-9]{3}([ -]?)[0-9]{2}\2[0-9]{4})(?![\w-])"),
    ),
    (
        "iban",
        re.compile(
            r"(?<!\w)([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
        ),
    ),
)
_CANDIDATE_HINT = re.compile(r"[0-9@:]|[\[({<] ?[aA][tT]| [dD][oO][tT] ")
_SCAN_RADIUS = 430

# Context keywords for each kind of PII. The "other" keywords indicate numbers that are not PII.
CONTEXT_KEYWORDS = {
    "email": "email mail e-mail contact write reach send courriel correo kontakt",
    "ip": "ip ipv address host client server login connected from adresse",
    "card": "card visa mastercard amex credit debit payment charged carte karte tarjeta",
    "phone": "phone telephone tel call ring dial text mobile cell fax whatsapp contact reach téléphone appelez "
    "telefon handy teléfono",
    "national_id": "ssn social security taxpayer tin insurance",
    "iban": "iban account bank transfer konto compte cuenta",
    "other": "order invoice isbn doi version serial sku ref tracking part ticket build release date price total page "
    "pages score scores results numbers row code barcode patent",
}
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}

# Top-level domains that are frequent in email addresses, and common words, which are rare in them.
TOP_LEVEL_DOMAINS = frozenset(
    "com org net edu gov info io co uk de fr es nl ch eu ca au ru jp cn br vn example".split()
)
COMMON_WORDS = frozenset(
    "a about all an and any are as at be but by each every first for he her here his i if in is it its just last "
    "least look me my no not of on once one or our she so some that the their then there these they this to up us "
    "was we what which with you your available buy find found more now online shop today visit work works".split()
)

_EMAIL_SEPARATORS = re.compile(rf"(?i){_AT_PATTERN}|{_DOT_PATTERN}")
_YEAR_DATE_OR_FRACTION = re.compile(
    r"(?:\(?|[0-9]{1,2}([./-])[0-9]{1,2}\1)(?:19|20)[0-9]{2}\b|[0-9]+\.[0-9]+$"
)
# Prefixes of global, link-local and private IPv6 addresses.
_IPV6_PREFIX = re.compile(r"(?i)(?:[23][0-9a-f]{3}|fe80|f[cd][0-9a-f]{2}):")
_WORD = re.compile(r"[^\W\d]+(?:-mail)?")


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def iban_mod97(iban: str) -> int:
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or "0") <= 255


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans by scanning backwards from each @, as a forward search would retry at every offset of a long word."""
    last_end = 0
    for match in _AT_DOMAIN.finditer(text):
        start = match.start()
        while start > last_end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < match.start():
            last_end = match.end()
            yield Span("email", start, last_end)


def find_strict_spans(text: str) -> list[Span]:
    """Return each strict pattern's leftmost non-overlapping matches that pass validation, ordered by kind and start."""
    checks = (
        ("ip", _IP, lambda value: all(map(_is_octet, value.split(".")))),
        (
            "card",
            _CARD,
            lambda value: 16 <= len(digits := extract_digits(value)) <= 19
            and passes_luhn(digits),
        ),
        ("phone", _PHONE, lambda value: 8 <= len(extract_digits(value)) <= 15),
    )
    valid_spans = (
        Span(kind, *match.span())
        for kind, pattern, is_valid in checks
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return [*_find_email_spans(text), *valid_spans]


def _find_scan_ranges(text: str) -> Iterator[tuple[int, int]]:
    """Yield merged ranges around hint matches. Every candidate contains a hint and is shorter than ``_SCAN_RADIUS``."""
    start = stop = 0
    for hint in _CANDIDATE_HINT.finditer(text):
        if hint.start() - _SCAN_RADIUS > stop:
            yield start, stop
            start = hint.start() - _SCAN_RADIUS
        stop = hint.end() + _SCAN_RADIUS
    yield start, stop


def find_candidate_spans(text: str) -> list[Span]:
    """Return the matches of the loose patterns. An email address written with a bare "at" must also spell out a dot."""
    return [
        Span(kind, *match.span(1))
        for start, stop in _find_scan_ranges(text)
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text, start, stop)
        if kind != "email" or _CANDIDATE_HINT.search(re.sub("[0-9:]", "", match[1]))
        if kind != "phone" or 7 <= len(extract_digits(match[1])) <= 15
    ]


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    if kind == "card":
        return passes_luhn(digits) and digits[0] in "23456"
    if kind == "iban":
        return iban_mod97(value) == 1
    if kind == "national_id":
        return (
            digits[:3] not in ("000", "666")
            and digits[0] != "9"
            and digits[3:5] != "00"
            and digits[5:] != "0000"
        )
    if kind == "ip":
        try:
            return ipaddress.ip_address(value.replace("[.]", ".")).version == 4 or bool(
                _IPV6_PREFIX.match(value)
            )
        except ValueError:
            return False
    if kind == "email":
        return _EMAIL_SEPARATORS.split(value.lower())[-1] in TOP_LEVEL_DOMAINS
    return not _YEAR_DATE_OR_FRACTION.match(value)


def _keyword_distance(words: list[str], kind: str) -> int:
    return next(
        (
            distance
            for distance, word in enumerate(words)
            if word in _CONTEXT_KEYWORD_SETS[kind]
        ),
        9,
    )


def features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: its format, adjacent characters and distances to context keywords."""
    kind, start, end = span
    value = text[start:end]
    before = text[max(start - 48, 0) : start]
    after = text[end : end + 24]
    digits = extract_digits(value)
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    left_words = _WORD.findall(before.lower())[::-1]
    right_words = _WORD.findall(after.lower())
    return [
        *(kind == known_kind for known_kind in KINDS),
        _is_well_formed(kind, value, digits),
        len(value),
        len(digits),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        digits.endswith("000"),
        sum(part in COMMON_WORDS for part in _EMAIL_SEPARATORS.split(value.lower())),
        int(digits[:1] or -1),
        *(value.count(char) for char in " .-/(+:[@"),
        any(char in value for char in "@[({<"),
        (" @" in value) != ("@ " in value),
        before.rstrip("-/")[-1:].isalnum() or after.lstrip("-/")[:1].isalnum(),
        before.rstrip(" .-")[-1:].isdigit() or after.lstrip(" .-")[:1].isdigit(),
        before.endswith(tuple("$€£")),
        kind_distance := _keyword_distance(left_words, kind),
        non_pii_distance := _keyword_distance(left_words, "other"),
        kind_distance < min(non_pii_distance, 4),
        non_pii_distance < min(kind_distance, 3),
        _keyword_distance(right_words, kind),
        min(
            _keyword_distance(left_words, known_kind)
            for known_kind in KINDS
            if known_kind != kind
        ),
    ]
