"""Regex extraction of PII spans: base spans that are always accepted, and looser candidates to classify."""

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret", "name")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Match only at the start of a run of local-part characters, to keep the search linear on long runs.
_EMAIL_AT_RUN = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Line prefilter: spans never cross a line break, and every kind except names needs one of these characters in its line.
_TRIGGER_CHAR = re.compile(r"[0-9@\[(]")
_CANDIDATE = re.compile(
    r"""(?<![\w+])(?:
      (?P<email>[\w.%+-]{1,64}+(?:@|\ ?[\[(]at[\])]\ ?)[\w-]++(?:(?:\.|\ ?[\[(]dot[\])]\ ?)[\w-]++)*+)
    | (?P<ip>[0-9]{1,4}(?:\.[0-9]{1,4}){3}|(?:[0-9a-fA-F]{1,4}::?){2,7}[0-9a-fA-F]{1,4})
    | (?P<iban>[A-Z]{2}[0-9]{2}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[0-9]{1,3})?)
    | (?P<card>[0-9](?:[ -]?[0-9]){12,18})
    | (?P<national_id>[0-9]{3}-[0-9]{2}-[0-9]{4})
    | (?P<phone>\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})
    | (?P<secret>(?<!-)(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+)
    )(?!\w)""",
    re.VERBOSE,
)
_NAME = re.compile(
    r"([A-ZÀ-ÖØ-Þ](?<!\w.)[a-zß-öø-ÿ]++)(?=( (?!\1\b)[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++\b))"
)


class Span(NamedTuple):
    """The code point range ``[start, end)``. A ``base`` span is accepted regardless of its model score."""

    kind: str
    start: int
    end: int
    base: bool


def extract_digits(value: str) -> str:
    """Return the ASCII digits in ``value``."""
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    return (
        sum(
            sum(divmod(int(digit) << (position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(extract_digits(value)) <= 19 and passes_luhn(
            extract_digits(value)
        )
    return kind == "email" or 9 <= len(extract_digits(value)) <= 15


def _find_emails(text: str, start: int, end: int) -> Iterator[re.Match]:
    while text.find("@", start, end) >= 0 and (
        match := _EMAIL.match(text, start, end)
        or _EMAIL_AT_RUN.search(text, start, end)
    ):
        start = match.end()
        yield match


def find_candidate_spans(text: str) -> list[Span]:
    """Return the base spans of ``text`` and the candidates that they do not fully cover.

    Base spans are the leftmost non-overlapping matches of each kind that pass validation: IP octets
    must be at most 255, card numbers need 13 to 19 digits and a valid Luhn checksum, and phone numbers
    need 9 to 15 digits.
    """
    base_spans, candidates, end = [], [], 0
    while trigger := _TRIGGER_CHAR.search(text, end):
        start, end = text.rfind("\n", 0, trigger.start()) + 1, text.find(
            "\n", trigger.end()
        )
        end = len(text) if end < 0 else end
        matches = (
            _find_emails(text, start, end),
            *(pattern.finditer(text, start, end) for pattern in (_IP, _CARD, _PHONE)),
        )
        for kind, kind_matches in zip(BASE_KINDS, matches):
            base_spans += [
                Span(kind, *match.span(), True)
                for match in kind_matches
                if _is_valid(kind, match[0])
            ]
        candidates += [
            Span(match.lastgroup, *match.span(), False)
            for match in _CANDIDATE.finditer(text, start, end)
        ]
    candidates += [
        Span("name", match.start(), match.end(2), False)
        for match in _NAME.finditer(text)
    ]
    if not base_spans:
        return candidates

    covered = bytearray(len(text))
    for span in base_spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return base_spans + [
        span for span in candidates if covered.find(0, span.start, span.end) >= 0
    ]
