"""PII span detection: strict rule matching, candidate generation and feature extraction."""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import regex

from touchtally.llm.boosting import NUM_BINS

KINDS = ("email", "ip", "card", "phone")

# Texts that do not match this pattern cannot contain a strict rule match or a candidate.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[({]at[\])}]| dot "


class Span(NamedTuple):
    """A text span with offsets in code points, end exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_octet(part: str) -> bool:
    return (len(part := part.lstrip("0")), part) <= (3, "255")


# The lookbehinds do not affect the matches. They avoid retrying at every position in a long run of letters or digits.
_STRICT_RULES = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        lambda value: True,
    ),
    "ip": (
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        lambda value: all(map(_is_octet, value.split("."))),
    ),
    "card": (
        regex.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda value: 16 <= len(digits := extract_digits(value)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_certain_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind's strict pattern that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _STRICT_RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_AT_DOMAIN = regex.compile(
    rf"(?i)(?:@| @ | ?[\[({{]at[\])}}] ?| at )[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,6}}"
)
_MAILBOX_BEFORE = regex.compile(rf"(?ri)[\w%+-]+(?:{_DOT}[\w%+-]+){{0,4}}")
_ADDRESS = regex.compile(
    rf"(?i)(?<!\w)(?:[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}|[0-9a-f]{{1,4}}+(?:::?[0-9a-f]{{1,4}}+){{2,7}})(?!\w)"
)
_NUMBER = regex.compile(r"([+(]?[0-9]++)(?:\)?[ ./-]?(\(?[0-9]++))*")
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16)}
_MAX_DIGITS = max(map(max, _DIGIT_COUNTS.values()))


def _number_spans(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield every span of consecutive digit groups whose digit count fits a card or phone number."""
    group_lengths = [end - start - (text[start] in "+(") for start, end in groups]
    for first, (start, _) in enumerate(groups):
        for last, num_digits in enumerate(
            accumulate(group_lengths[first : first + _MAX_DIGITS]), first
        ):
            if num_digits > _MAX_DIGITS:
                break
            end = groups[last][1]
            yield from (
                Span(kind, start, end)
                for kind, counts in _DIGIT_COUNTS.items()
                if num_digits in counts
            )


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield possibly overlapping PII candidates, including obfuscated, national and concatenated formats."""
    for domain in _AT_DOMAIN.finditer(text):
        if local_part := _MAILBOX_BEFORE.match(
            text, max(0, domain.start() - 64), domain.start()
        ):
            yield Span("email", local_part.start(), domain.end())
    for address in _ADDRESS.finditer(text):
        if extract_digits(address[0]):
            yield Span("ip", *address.span())
    for number in _NUMBER.finditer(text):
        yield from _number_spans(text, number.spans(1) + number.spans(2))


# Context words that often precede each kind of PII and (under None) non-PII numbers.
CUE_WORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo", "kontakt"),
    "ip": ("ip", "host", "server", "client", "login", "adresse", "servidor"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "carte",
        "karte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "téléphone",
        "telefon",
        "teléfono",
    ),
    None: (
        "order",
        "invoice",
        "isbn",
        "version",
        "build",
        "total",
        "ref",
        "tracking",
        "serial",
        "date",
        "section",
    ),
}
# Common top-level domains.
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk")

_CONTEXT_CHARS = 28
_DIGIT_GROUPS = regex.compile(r"[0-9]+")
_WORDS = regex.compile(r"\p{L}+")
_YEAR = regex.compile(r"(?:19|20)[0-9]{2}")
_GROUP_BEFORE = regex.compile(r"(?r)([0-9]*) ?")
_GROUP_AFTER = regex.compile(r" ?([0-9]*)")
_DIGIT_MASK_TABLE = str.maketrans("123456789", "0" * 9)
# Common spacing of card and national phone numbers. Used as a model feature, not to filter candidates.
_STANDARD_SPACING = regex.compile(
    r"[2-6][0-9]{3}(?: [0-9]{4}){3}(?: [0-9]{3})?|3[0-9]{3} [0-9]{6} [0-9]{4,5}"
    r"|0[1-9](?:(?: [0-9]{2}){4}|[0-9] [0-9]{4} [0-9]{4}|[0-9]{3,4} [0-9]{6})"
)


def _char_class(char: str) -> int:
    return (
        1
        if char.isalpha()
        else 2 if char.isdigit() else 4 + ".-/+:#".find(char) if char.strip() else 0
    )


def _is_valid_card_number(digits: str) -> bool:
    return (
        len(digits) in _DIGIT_COUNTS["card"]
        and digits[0] in "23456"
        and passes_luhn(digits)
    )


def is_formatted_card_number(text: str) -> bool:
    """Return whether ``text`` is a valid card number with standard spacing."""
    return bool(_STANDARD_SPACING.fullmatch(text)) and _is_valid_card_number(
        extract_digits(text)
    )


def _format_similarity(kind: str, candidate: str, other: str) -> int:
    """Return 0 if the formats differ, 1 if they match, or 2 if ``other`` could also be an entry in the same list."""
    if other.translate(_DIGIT_MASK_TABLE) != candidate.translate(_DIGIT_MASK_TABLE):
        return 0
    return 1 + (
        _is_valid_card_number(extract_digits(other))
        if kind == "card"
        else other[0] == candidate[0]
    )


def features(text: str, span: Span) -> list[int]:
    """Extract a candidate's format and context features as integers clipped to ``[0, NUM_BINS)``."""
    candidate = text[span.start : span.end].lower()
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start].lower()
    after = text[span.end : span.end + _CONTEXT_CHARS]
    groups = _DIGIT_GROUPS.findall(candidate)
    words = _WORDS.findall(candidate)
    group_lengths = [len(group) for group in groups] or [0]
    digits = "".join(groups)
    context_words = set(_WORDS.findall(before)[-3:])
    adjacent_lengths = len(_GROUP_BEFORE.match(before)[1]), len(
        _GROUP_AFTER.match(after)[1]
    )
    adjacent_texts = (
        text[max(0, span.start - len(candidate) - 1) : span.start][:-1],
        text[span.end + 1 : span.end + len(candidate) + 1],
    )
    similarities = [
        _format_similarity(span.kind, candidate, other) for other in adjacent_texts
    ]
    # Count the sides with no clear boundary between the candidate and the adjacent digit groups.
    ambiguous_sides = sum(
        {length} == set(group_lengths) and score < 2
        for length, score in zip(adjacent_lengths, similarities, strict=True)
    )
    values = [
        KINDS.index(span.kind),
        len(candidate),
        len(digits),
        len(groups),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digits[:1] or 10),
        len(digits) - len(digits.lstrip("0")),
        sum(group_lengths[1:2]),
        sum(group[0] == "0" for group in groups),
        all(len(group) <= 2 and int(group) <= 31 for group in groups),
        *map(candidate.count, (" ", ".", "-", "/", ":", "::", "@", "+", "[")),
        candidate.count("(") - candidate.count(")") + 2,
        "(" in candidate,
        passes_luhn(digits),
        _is_valid_card_number(digits),
        bool(_STANDARD_SPACING.fullmatch(candidate)),
        all(map(_is_octet, groups)),
        any(map(_YEAR.fullmatch, groups)),
        bool(words) and words[-1] in TOP_LEVEL_DOMAINS,
        *map(_char_class, (before[-1:], after[:1])),
        before[-2:-1].isdigit() or before[-2:-1] == ")",
        after[1:2].isdigit(),
        *adjacent_lengths,
        *map(similarities.count, (1, 2)),
        ambiguous_sides,
        not context_words.isdisjoint(CUE_WORDS[span.kind]),
        not context_words.isdisjoint(CUE_WORDS[None]),
    ]
    return [min(max(int(value), 0), NUM_BINS - 1) for value in values]
