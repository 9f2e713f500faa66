"""Extract the visible text, title, meta tags and links from an HTML page, tolerating malformed markup."""

import re
from dataclasses import dataclass, field
from html import unescape

# Every construct can also terminate at end of input, so an unclosed one is scanned only once.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|template|noscript|title)(?![\w-]){_ATTRIBUTES_PATTERN}>?(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][\w:-]*|[!?])({_ATTRIBUTES_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Elements whose opening and closing tags start a new line of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul""".split()
)
# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
}


@dataclass
class Page:
    """A parsed page: its visible text (title first, then one line per block), metadata and links."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse an HTML page, dropping comments, scripts and styles and decoding entities."""
    page = Page()
    leading_text, *parts = _MARKUP_RE.split(html)
    blocks = [[leading_text]]
    for raw_text_tag, content, tag, attributes, tail_text in zip(*[iter(parts)] * 5):
        tag = (tag or raw_text_tag or "").lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            blocks.append([])
        elif tag == "title" and page.title is None:
            page.title = _normalize_text(content)
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif tag in _LINK_ATTRIBUTES and (
            url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
        ):
            page.links.append(
                {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
            )
        if tail_text:
            blocks[-1].append(tail_text)
    page.text = "\n".join(
        filter(
            None,
            [
                page.title,
                *(_normalize_text("".join(block)) for block in blocks if block),
            ],
        )
    )
    return page


def _normalize_text(text: str) -> str:
    return " ".join(_decode_entities(text).split())


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric entity with thousands of digits is not a valid character, so leave the text unchanged.
        return text


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): _decode_entities("".join(values))
        for name, *values in _ATTRIBUTE_RE.findall(raw_attrs)
    }
