"""Split HTML into leaf text blocks, each with the names on its DOM path. Malformed markup never raises an error."""

import html
import itertools
import re
from collections import Counter
from typing import NamedTuple

# Elements that do not interrupt a block of text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
# Elements whose content is not readable page text.
_SKIPPED_TAG_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE)
    for name in "button iframe noscript script select style svg template textarea title".split()
}
# Void elements, and wrappers that appear on every page and so carry no signal.
_PATH_EXCLUDED_TAGS = frozenset(
    "area base body col embed head hr html link meta param track".split()
)
# Elements that format text but do not define a page region.
_FORMATTING_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Open elements implicitly closed by each start tag. Any block element closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# No alternative can fail once it starts matching, so matching takes linear time.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Classes such as `has-sidebar` describe the surrounding layout, not the element itself.
_LAYOUT_CLASS_PATTERN = re.compile(r"\b(?:has|with|no)[-_][\w-]*")
# On an article, classes such as `tag-menu` or `comments-open` describe its topics and settings.
_TOPIC_CLASS_PATTERN = re.compile(
    r"\b(?:category|tag)[-_][\w-]*|\bcomments[-_](?:open|closed)"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(r"(?:^|\s)hidden(?:=|$)|display:\s*none")
# Python raises when parsing very long integers, and numbers this large are not valid code points.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

_HEADER_NAMES = frozenset({"header"})
# Paths stop growing at this many names, which keeps parsing linear on deeply nested pages. No text is dropped.
_MAX_PATH_LENGTH = 256


class Block(NamedTuple):
    """A block of text. `path` holds the tag names and the class, id and role tokens of its ancestor elements.

    `regions` holds the region ids of its two innermost non-formatting ancestors.
    """

    text: str
    path: frozenset[str]
    regions: tuple[int, int]
    link_share: float


class _Element(NamedTuple):
    name: str
    path: frozenset[str]
    regions: tuple[int, int]


def extract_text_blocks(page: str) -> list[Block]:
    """Return the page's blocks in order, with character references decoded and whitespace collapsed and trimmed."""
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(page, pos):
        if markup.start() > pos:
            parser.add_text(page[pos : markup.start()])
        pos = markup.end()
        closing_slash, name, attributes = markup.groups()
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            parser.break_line()
        elif closing_slash:
            parser.close(name)
        elif name not in _SKIPPED_TAG_END_PATTERNS:
            parser.open(name, attributes)
        elif not attributes.endswith("/"):
            end_tag = _SKIPPED_TAG_END_PATTERNS[name].search(page, pos)
            pos = end_tag.end() if end_tag else len(page)
    parser.add_text(page[pos:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._elements = [_Element("", frozenset(), (0, -1))]
        self._region_numbers = itertools.count(1)
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._link_depth = 0
        self._line_is_blank = True

    def add_text(self, raw: str) -> None:
        text = (
            html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", raw))
            if "&" in raw
            else raw
        )
        self._pieces.append(text)
        self._line_is_blank &= text.isspace()
        if self._link_depth:
            self._linked += len(text.strip())

    def break_line(self) -> None:
        """Treat a line break as whitespace, ending the block if the line is blank."""
        if self._line_is_blank:
            self.end_block()
        self._pieces.append(" ")
        self._line_is_blank = True

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                _, path, regions = self._elements[-1]
                self.blocks.append(
                    Block(text, path, regions, min(1.0, self._linked / len(text)))
                )
            self._pieces, self._linked = [], 0

    def open(self, name: str, attributes: str) -> None:
        if name == "a":
            self._link_depth = len(self._elements)
        if name in _INLINE_TAGS:
            return
        self.end_block()
        while (
            innermost := self._elements[-1].name
        ) == "p" or innermost in _IMPLIED_END_TAGS.get(name, ()):
            self._leave()
        if name not in _PATH_EXCLUDED_TAGS:
            _, path, regions = self._elements[-1]
            if len(path) < _MAX_PATH_LENGTH:
                names = _extract_element_names(name, attributes)
                # A header inside an article contains its title, so do not mark it as a page header.
                path = path | (names - _HEADER_NAMES if "article" in path else names)
            if name not in _FORMATTING_TAGS:
                regions = next(self._region_numbers), regions[0]
            self._elements.append(_Element(name, path, regions))
            self._open[name] += 1

    def close(self, name: str) -> None:
        if name == "a":
            self._link_depth = 0
        if name not in _INLINE_TAGS:
            self.end_block()
            while self._open[name] and self._leave() != name:
                pass

    def _leave(self) -> str:
        name = self._elements.pop().name
        self._open[name] -= 1
        if len(self._elements) < self._link_depth:
            self._link_depth = 0
        return name


def _extract_element_names(tag: str, attributes: str) -> set[str]:
    names = {tag}
    if attributes:
        for value in _NAME_ATTRIBUTE_PATTERN.findall(
            _TOPIC_CLASS_PATTERN.sub("", attributes) if tag == "article" else attributes
        ):
            names.update(
                part.lower()
                for part in _NAME_PART_PATTERN.findall(
                    _LAYOUT_CLASS_PATTERN.sub("", value)
                )
            )
        if _HIDDEN_PATTERN.search(attributes):
            names.add("hidden")
    return names
