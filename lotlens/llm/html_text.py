"""Extract the visible text, title and links of a web page in a single pass, tolerating malformed HTML."""

import html
import re
from typing import NamedTuple

# Matches a comment, an element with non-rendered content, a tag, or a declaration. Any may be unclosed.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|template|title)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*+>|\Z)
    |/?([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |[!?][^>]*+>?)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_HREF_PATTERN = re.compile(
    r"""\shref\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++))""", re.IGNORECASE
)
# Matches a numeric character reference with more digits than any valid code point.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,}+;?")

# Elements that start a new line of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul""".split()
)


class ParsedPage(NamedTuple):
    """A parsed HTML page. ``text`` has one line per block, with entities decoded and whitespace collapsed."""

    text: str
    title: str | None = None
    links: tuple[str, ...] = ()


def _normalize_text(fragment: str) -> str:
    return " ".join(html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", fragment)).split())


def parse_html(markup: str) -> ParsedPage:
    """Parse ``markup`` into its visible text, its first title, and its link targets in document order."""
    parts = _MARKUP_PATTERN.split(markup)
    blocks, titles, links = [[parts[0]]], [], []
    for hidden_tag, hidden_content, tag, attributes, text in zip(
        *[iter(parts[1:])] * 5
    ):
        if tag and tag.lower() in _BLOCK_TAGS:
            blocks.append([])
        elif (
            attributes
            and tag in "aA"
            and (href_match := _HREF_PATTERN.search(attributes))
        ):
            links.append(_normalize_text(href_match[href_match.lastindex]))
        elif hidden_tag and hidden_tag.lower() == "title":
            titles.append(hidden_content)
        if text:
            blocks[-1].append(text)
    lines = (_normalize_text("".join(block)) for block in blocks if block)
    return ParsedPage(
        "\n".join(filter(None, lines)),
        _normalize_text(titles[0]) if titles else None,
        tuple(links),
    )
