"""Tokenize an HTML page into element paths and text blocks for template detection.

Elements are identified by their path from the root, so the same tag yields different tokens in different contexts,
while the paragraphs of an article share one token. For text extraction purposes, malformed markup is handled the
way browsers handle it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

ROOT = 0

# Block-level tags start a new text block. Grouping tags are the subset that only act as containers for other blocks.
_GROUPING_TAGS = set(
    "article aside center details dialog div fieldset figure footer form header main nav section".split()
)
_BLOCK_TAGS = _GROUPING_TAGS | set(
    "address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre".split()
)
_BLOCK_TAGS |= {"menu", "table", "td", "th", "tr", "ul"}
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<raw>script|style|textarea|title)(?![\w-]).*?(?:</(?P=raw)\s*>|\Z)
            | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
            | [!?/][^>]*+(?:>|\Z))""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""",
    re.IGNORECASE,
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)
# Elements whose content is never part of the body text.
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)


class Element(NamedTuple):
    """An HTML element. ``names`` holds the words in its class, id, role and itemprop attributes."""

    parent: int
    tag: str
    names: tuple[str, ...]


class Block(NamedTuple):
    """A text block directly inside the element at path ``slot``, with its count of link text characters."""

    slot: int
    text: str
    link_chars: int

    @property
    def token(self) -> int:
        return _extend(self.slot, " " + self.text)


class Page:
    """A parsed page: ``elements`` keyed by path (parents first), their counts, and ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        self.elements = {ROOT: Element(ROOT, "html", ())}
        self.occurrences = Counter([ROOT])
        self.blocks: list[Block] = []
        self._open = [("html", ROOT, Counter())]
        self._n_open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

        after_br = False
        for text, tag, is_end_tag, attributes in _tokenize_html(html):
            if text:
                self._pieces.append(text := unescape(text))
                self._link_chars += len(text.strip()) if self._in_link else 0
            if (
                tag in _BLOCK_TAGS
                or tag == "hr"
                or (tag == "br" and after_br and not text.strip())
            ):
                self._end_block()
            if tag in _BLOCK_TAGS and is_end_tag:
                self._close(tag)
            elif tag in _BLOCK_TAGS:
                self._begin(tag, attributes)
            elif tag == "a":
                self._in_link = not is_end_tag and "href" in attributes.lower()
            elif tag == "br":
                self._pieces.append(" ")
            after_br = tag == "br"
        self._end_block()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        while (
            open_tag := self._open[-1][0]
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(open_tag)
        _, parent, sibling_counts = self._open[-1]
        names = _names(attributes) if attributes else ()
        # Unnamed containers can only be distinguished from their siblings by position.
        sibling_counts[tag] += tag in _GROUPING_TAGS | {"td"} and not names
        path = _extend(
            parent, " ".join([tag, *names]) if names else f"{tag}:{sibling_counts[tag]}"
        )
        self.elements.setdefault(path, Element(parent, tag, names))
        self.occurrences[path] += 1
        self._open.append((tag, path, Counter()))
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        n_outer = self._n_open[tag] - 1
        while self._n_open[tag] > n_outer >= 0:
            self._n_open[self._open.pop()[0]] -= 1


def _tokenize_html(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(text, tag, is_end_tag, attributes)`` for each run of readable text and the tag that follows it."""
    position, unclosed_tags = 0, set()
    while match := _MARKUP.search(html, position):
        tag = (match["tag"] or "").lower()
        attributes = match["attributes"]
        yield html[position : match.start()], tag, bool(match["end"]), attributes
        position = match.end()
        if (
            tag in _SKIPPED_TAGS
            and tag not in unclosed_tags
            and not match["end"]
            and not attributes.endswith("/")
        ):
            if end_match := re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(
                html, position
            ):
                position = end_match.end()
            else:
                unclosed_tags.add(tag)
    yield html[position:], "", False, ""


def _names(attributes: str) -> tuple[str, ...]:
    names = {
        part.lower()
        for value in _NAME_ATTRIBUTES.findall(attributes)
        for part in _NAME_PARTS.findall(value)
    }
    return tuple(sorted(names | {"invisible"} if _HIDDEN.search(attributes) else names))


def _extend(path: int, segment: str) -> int:
    return xxh3_64_intdigest(segment.encode(), path) >> 1
