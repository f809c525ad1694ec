"""Labeling functions that vote on a candidate span: 1 for PII, -1 for non-PII, 0 to abstain.

Individual labelers can be noisy. Their reliabilities are estimated from their agreement on the corpus.
"""

import re
from typing import NamedTuple

from lotlens.llm.pii_spans import Span, extract_digits, passes_luhn

_CONTEXT_CHARS = 48
_CUE_WORDS = 3

# Canonical formats for each kind, followed by common false positives.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_CANONICAL_FORMATS = {
    "email": r".+(?:\.|dot[\])] ?)[A-Za-z]{2,}",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}|.+::.+|\w+(?::\w+){{7}}",
    "card": r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
    "phone": r"\+.{9,}|(?:1[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}(?:[ .-][0-9]{2,8})+",
    "iban": r"[A-Z]{2}(?: ?[A-Z0-9]){13,32}",
    "national_id": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
}
_FALSE_POSITIVE_PATTERN = re.compile(
    r"""[0-9]{4}-[0-9]{2}-[0-9]{2}.*|[0-9]{1,2}[.-][0-9]{1,2}[.-][0-9]{4}|(?:(?:19|20)[0-9]{2}[ -]*)+  # dates, years
    |[0-9]+\.[0-9]+|[0-9]{1,3}(?:\ [0-9]{3})+|[0-9]*0{6}|([0-9])(?:[ .-]?\1)+                          # plain numbers
    |[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[a-z]++(?:[_-](?:[a-z]++|[0-9]++))+                   # UUIDs, slugs
    """,
    re.VERBOSE,
)

# Gazetteers: known prefixes and suffixes of real values, and values that do not identify a person.
_KNOWN_PREFIXES = {
    "card": tuple(
        "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 60 62 64 65".split()
    ),
    "phone": tuple(
        "+1 +7 +20 +27 +31 +32 +33 +34 +39 +41 +43 +44 +46 +48 +49 +52 +55 +61 +81 +82 +86 +91".split()
    ),
    "iban": tuple(
        "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE TR".split()
    ),
    "secret": tuple(
        "AIza AKIA ASIA ghp_ gho_ github_pat_ glpat- hf_ sk- sk_live_ xoxb- xoxp-".split()
    ),
}
_TOP_LEVEL_DOMAINS = frozenset(
    "at au be br ca ch cn co com de edu es eu fr gov in info io it jp net nl org uk us".split()
)
_GIVEN_NAMES = frozenset(
    """ahmed alice ana andrea anna antonio barbara carlos carmen charles claire daniel david elena elizabeth emily emma
    fatima françois hans isabel james jane javier jean jennifer john jorge josé joseph juan julia karen klaus laura
    linda lucia luis manuel maria marie mark mary michael michel mohammed monika nathalie olivia patricia paul pedro
    peter petra pierre priya richard robert sabine sarah sofia sophie stefan susan thomas ursula wei william""".split()
)
_NON_PERSONAL_PATTERN = re.compile(
    r"(?:no-?reply|info|support|admin|postmaster|webmaster)@.*|(?:0|127|255)\.[0-9.]+",
    re.IGNORECASE,
)
_PLACE_WORDS = frozenset(
    "airport avenue bay city college county hospital island park road street university".split()
)

# Cue words that precede each kind, and words that precede or follow a non-PII number or code.
_CUES = {
    "email": "contact correo courriel email mail mailto write",
    "ip": "address client host ip login server",
    "card": "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp",
    "iban": "account bank compte cuenta iban konto transfer",
    "national_id": "security social ssn taxpayer",
    "secret": "api apikey auth bearer credential key passwd password secret token",
    "name": "dear dr frau herr madame mme monsieur mr mrs ms name patient prof señor señora signed sr sra",
}
_NEGATIVE_CUES = frozenset(
    "build checksum commit doi ean hash invoice isbn issn md order release revision serial sha sku version".split()
)
# Words allowed between a cue word and the name that follows it.
_LINKING_WORDS = ("by", "is", "was")
_UNITS = re.compile(
    r"(?i) ?(?:[€£%](?![€£%])|(?:bytes|dollars|eur|euros|gb|kg|km|mb|ms|people|seconds|usd)\b)"
)


class Candidate(NamedTuple):
    """A span's kind and text, with a short context window ``before`` and ``after`` it."""

    kind: str
    value: str
    before: str
    after: str


class Evidence(NamedTuple):
    """The classifier inputs for a span. Every field has low cardinality, regardless of the corpus."""

    kind: str
    votes: tuple[int, ...]
    traits: tuple[str, ...]


def _extract_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def form_vote(candidate: Candidate) -> int:
    """Vote on whether the value has its kind's canonical format, rejecting dates, amounts and identifiers."""
    if _FALSE_POSITIVE_PATTERN.fullmatch(candidate.value):
        return -1
    if candidate.kind not in _CANONICAL_FORMATS:
        return 0
    return (
        1 if re.fullmatch(_CANONICAL_FORMATS[candidate.kind], candidate.value) else -1
    )


def checksum_vote(candidate: Candidate) -> int:
    """Vote on whether a card number or IBAN has valid check digits."""
    if candidate.kind == "card":
        return 1 if passes_luhn(extract_digits(candidate.value)) else -1
    if candidate.kind == "iban":
        iban = candidate.value.replace(" ", "")
        return (
            1
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else -1
        )
    return 0


def gazetteer_vote(candidate: Candidate) -> int:
    """Vote for values with a known issuer, country, domain or given name, and against known non-personal values."""
    words = _extract_words(candidate.value)
    if candidate.kind == "name":
        # Most names are not in any gazetteer, so abstain on an unknown name instead of voting against it.
        return (
            -1
            if words[0] in _CUES["name"].split() or words[-1] in _PLACE_WORDS
            else int(words[0] in _GIVEN_NAMES)
        )
    if _NON_PERSONAL_PATTERN.fullmatch(candidate.value):
        return -1
    if candidate.kind == "email":
        return int(not _TOP_LEVEL_DOMAINS.isdisjoint(words[-1:]))
    return int(candidate.value.startswith(_KNOWN_PREFIXES.get(candidate.kind, ())))


def cue_vote(candidate: Candidate) -> int:
    """Vote based on the nearest preceding cue word. A name must directly follow its cue, ignoring linking words."""
    words = _extract_words(candidate.before)[-_CUE_WORDS:]
    if candidate.kind == "name":
        words = [word for word in words if word not in _LINKING_WORDS][-1:]
    for word in reversed(words):
        if word in _NEGATIVE_CUES:
            return -1
        if word in _CUES[candidate.kind].split():
            return 1
    return 0


def structure_vote(candidate: Candidate) -> int:
    """Vote for the value of a key-value pair, and against path segments and quantities."""
    if candidate.before.endswith("/") or _UNITS.match(candidate.after):
        return -1
    return int(
        candidate.kind != "name"
        and candidate.before.rstrip(" \"'<").endswith((":", "="))
    )


LABELERS = {
    "form": form_vote,
    "checksum": checksum_vote,
    "gazetteer": gazetteer_vote,
    "cue": cue_vote,
    "setting": structure_vote,
}


def gather_evidence(text: str, span: Span) -> Evidence:
    """Return the labelers' votes on ``span`` and its surface features for the final classifier."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    candidate = Candidate(
        span.kind, value, before, text[span.end : span.end + _CONTEXT_CHARS]
    )
    traits = (
        f"length {min(len(value) // 8, 5)}",
        "plain" if value.isalnum() else "separated",
        (
            "opens a sentence"
            if before.rstrip(" ")[-1:] in ".!?\n"
            else "within a sentence"
        ),
    )
    votes = tuple(labeler(candidate) for labeler in LABELERS.values())
    return Evidence(
        span.kind, votes, tuple(f"{span.kind}: {trait}" for trait in traits)
    )
