"""Parse HTML into a tree of block elements with text blocks as leaves, using the standard library tokenizer."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT_TAG = "#text"

# HTML element categories: inline elements, void elements, elements that render no body text, and scope boundaries
# that stop an implied end tag from closing outer elements.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s"
    " samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_SCOPE_TAGS = ("table", "ul", "ol", "dl")
# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Markup that makes the tokenizer raise: marked sections and numeric character references with thousands of digits.
_MARKED_SECTION, _ENDLESS_REFERENCE = re.compile(r"<!\["), re.compile(
    r"&#[0-9]{100,};?"
)


@dataclass(slots=True)
class Node:
    """An HTML element, or a text block tagged with TEXT_TAG.

    `names` holds the class, id, role and itemprop of the element, or of an inline element that wraps the whole block.
    """

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    link_chars: int = 0


def parse(html: str | None) -> list[Node]:
    """Parse HTML into a list of nodes in document order, starting with the root.

    Accepts any string. Unclosed elements are closed at the end of the input.
    """
    builder = _TreeBuilder()
    builder.feed(
        _ENDLESS_REFERENCE.sub(
            "\ufffd", _MARKED_SECTION.sub("<! [", html or "")
        ).lstrip("\ufeff")
    )
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", -1, 0)]
        self._open = [0]
        self._depths_of: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = self._link_depth = 0
        self._wrapper_tag = self._wrapper_names = ""
        self._hiding_tag = ""
        self._hiding_count = 0
        self._hidden_from = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body") or tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        attributes = dict(attrs)
        names = " ".join(
            filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
        )
        if names and tag in _INLINE_TAGS and not self._pieces and not self._wrapper_tag:
            self._wrapper_tag, self._wrapper_names = tag, names
        if tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)
        elif tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            self._open_block(tag, names)
        if self._hiding_count:
            self._hiding_count += tag == self._hiding_tag
        elif (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        ):
            self._hiding_tag, self._hiding_count, self._hidden_from = (
                tag,
                1,
                len(self._open),
            )

    def handle_endtag(self, tag: str) -> None:
        if self._hiding_count and tag == self._hiding_tag:
            self._hiding_count -= 1
        if tag == self._wrapper_tag:
            self._wrapper_tag = ""
        if tag == "a":
            self._link_depth = 0
        elif self._depths_of[tag]:
            self._close_from(self._depths_of[tag][-1])
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        is_blank = data.isspace()
        if self._hiding_count or is_blank and not self._pieces:
            return
        self._pieces.append(data)
        if self._link_depth:
            self._link_chars += len(data.strip())
        if not is_blank and not self._wrapper_tag:
            self._wrapper_names = ""

    def close(self) -> None:
        super().close()
        self._hiding_count = 0
        self._end_block()

    def _end_block(self) -> None:
        if self._hiding_count:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    TEXT_TAG,
                    self._open[-1],
                    len(self._open),
                    self._wrapper_names,
                    text,
                    link_chars,
                )
            )
        self._pieces, self._link_chars = [], 0
        self._wrapper_tag = self._wrapper_names = ""

    def _open_block(self, tag: str, names: str) -> None:
        self._end_block()
        if self.nodes[self._open[-1]].tag == "p" and not (
            self._hiding_count and self._hiding_tag in _IGNORED_TAGS
        ):
            self._close_from(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS and (
            depth := self._innermost(_IMPLIED_END_TAGS[tag])
        ) > self._innermost(_SCOPE_TAGS):
            self._close_from(depth)
        self.nodes.append(Node(tag, self._open[-1], len(self._open), names))
        self._depths_of[tag].append(len(self._open))
        self._open.append(len(self.nodes) - 1)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths_of[tag][-1] for tag in tags if self._depths_of[tag]),
            default=0,
        )

    def _close_from(self, depth: int) -> None:
        """Close the open element at `depth` and all of its unclosed descendants."""
        if depth < self._hidden_from:
            self._hiding_count = 0
        self._end_block()
        while len(self._open) > depth:
            self._depths_of[self.nodes[self._open.pop()].tag].pop()
        if depth < self._link_depth:
            self._link_depth = 0
