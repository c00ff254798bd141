"""A lenient HTML parser that splits a page into leaf text blocks in linear time."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Elements whose content is not parsed as markup, and elements whose content is not visible text.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Maps a start tag to the open blocks it implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead"),
}


class Element:
    """A DOM node. `block` is the nearest block-level element: the node itself or an ancestor."""

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.is_open = True
        self.block: Element = self if tag in _BLOCK_TAGS or not parent else parent.block
        is_link = tag == "a" and "href" in attributes.lower()
        self.in_link: bool = bool(parent) and (parent.in_link or is_link)
        self.is_unseen: bool = bool(parent) and (
            parent.is_unseen or tag in _IGNORED_TAGS
        )


@dataclass
class Block:
    """Text between two block boundaries. `holder` is the deepest element containing all of it."""

    text: str
    link_chars: int
    holder: Element


class Page:
    """A parsed HTML page: its title, elements in document order, and non-empty text blocks.

    Character references are decoded, and whitespace within a block, including `<br>`, is collapsed
    to a single space. Comments, scripts, styles and other non-visible content are skipped. Missing
    end tags are inferred, and unmatched end tags are ignored.
    """

    def __init__(self, markup: str):
        self.title = ""
        self.elements = [Element("html", "", None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars, self._holder = 0, None

        position = 0
        while match := _MARKUP_PATTERN.search(markup, position):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position, (closing, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if tag == "br":
                self._parts.append(" ")
            elif closing:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                position = self._skip_raw(
                    markup, tag, position, attributes.endswith("/")
                )
            elif tag:
                self._start(tag, attributes)
        self._add_text(markup[position:])
        self._finish_block()

    def _skip_raw(
        self, markup: str, tag: str, position: int, is_self_closing: bool
    ) -> int:
        if is_self_closing:
            return position
        end_tag = re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE).search(
            markup, position
        )
        if tag == "title" and not self.title:
            self.title = " ".join(_decoded(markup[position : end_tag.start()]).split())
        return end_tag.start()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        elif tag == "a":
            self._end("a")
        if (
            tag not in _VOID_TAGS
            and tag != "head"
            and (tag in _BLOCK_TAGS or not attributes.endswith("/"))
        ):
            self._current = Element(tag, attributes, self._current)
            self.elements.append(self._current)
            self._open[self._scope(tag)] += 1

    def _end(self, tag: str) -> None:
        if not self._open[self._scope(tag)]:
            if tag == "p":
                self._finish_block()
            return
        while True:
            element = self._current
            if element.tag in _BLOCK_TAGS:
                self._finish_block()
            self._open[self._scope(element.tag)] -= 1
            element.is_open, self._current = False, element.parent
            if element.tag == tag:
                return

    def _scope(self, tag: str) -> tuple[str, Element | None]:
        """Return the key used to match end tags. Formatting tags are scoped to the current block."""
        is_structural = (
            tag in _BLOCK_TAGS or tag in _IGNORED_TAGS or tag == "a" or "-" in tag
        )
        return tag, None if is_structural else self._current.block

    def _add_text(self, raw: str) -> None:
        if self._current.is_unseen:
            return
        self._parts.append(text := _decoded(raw))
        if text and not text.isspace():
            self._link_chars += len(text.strip()) * self._current.in_link
            self._holder = self._holder or self._current
            while not self._holder.is_open:
                self._holder = self._holder.parent

    def _finish_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._holder)
            )
        self._parts, self._link_chars, self._holder = [], 0, None


def _decoded(raw: str) -> str:
    return html.unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
