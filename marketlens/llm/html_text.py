"""Extract the visible text, title, meta tags and links from HTML, tolerating malformed markup."""

import codecs
import re
from html import unescape
from typing import NamedTuple

# Unclosed comments, scripts and tags match to the end of the page, so nothing is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|template)\b([^>]*+)>?(.*?)(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)

# Elements whose opening and closing tags produce a line break.
_BLOCK_TAGS = (
    "address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table tr ul"
).split()
_LINE_BREAK_MARKER = "\x00"
_TAG_SEPARATORS = {
    slash + name: separator
    for names, separator in ((_BLOCK_TAGS, _LINE_BREAK_MARKER), (("td", "th"), " "))
    for name in names
    for slash in ("", "/")
}
# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
} | dict.fromkeys(("img", "iframe", "script", "source"), "src")


class ParsedPage(NamedTuple):
    title: str
    text: str
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def decode(payload: bytes, content_type: str) -> str:
    """Decode a page using its BOM, header charset, in-page charset or UTF-8, in that order."""
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return payload.decode("utf-16", "replace")
    if not payload.startswith(codecs.BOM_UTF8):
        for source in (content_type.encode(), payload[:1024]):
            if charset_match := _CHARSET_PATTERN.search(source):
                try:
                    return payload.decode(charset_match[1].decode(), "replace")
                except (LookupError, UnicodeError):
                    continue
    return payload.decode("utf-8-sig", "replace")


def parse_html(html: str) -> ParsedPage:
    """Parse a page. The text has one line for the title and each block, whitespace collapsed."""
    leading_text, *parts = _MARKUP_PATTERN.split(html.replace(_LINE_BREAK_MARKER, ""))
    title = ""
    fragments = [leading_text]
    metas = []
    links = []
    for hidden_tag, hidden_attributes, content, tag, attributes, tail in zip(
        *[iter(parts)] * 6
    ):
        name = (tag or hidden_tag or "").lower()
        if name in _TAG_SEPARATORS:
            fragments.append(_TAG_SEPARATORS[name])
        elif name in _LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes or hidden_attributes).get(
                _LINK_ATTRIBUTES[name]
            ):
                anchor_text = {"text": _normalize_text(tail)} if name == "a" else {}
                links.append(
                    {
                        "path": f"{name.upper()}@/{_LINK_ATTRIBUTES[name]}",
                        "url": url,
                        **anchor_text,
                    }
                )
        elif name == "meta":
            metas.append(_parse_attributes(attributes))
        elif name == "title":
            title = title or _normalize_text(content)
        fragments.append(tail)
    lines = [
        title,
        *map(
            _normalize_text, filter(None, "".join(fragments).split(_LINE_BREAK_MARKER))
        ),
    ]
    return ParsedPage(title, "\n".join(filter(None, lines)), metas, links)


def _parse_attributes(markup: str | None) -> dict[str, str]:
    matches = _ATTRIBUTE_PATTERN.findall(markup or "")
    return {
        name.lower(): unescape("".join(values)) for name, *values in reversed(matches)
    }


def _normalize_text(markup: str) -> str:
    return " ".join(unescape(markup).split())
