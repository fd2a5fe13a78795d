"""Fault-tolerant HTML parsing into a tree of block-level elements (boxes) and their text blocks."""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

# Bit flags for ``Box.role``, derived from the markup. FURNITURE marks boilerplate.
PROSE, UNSTYLED, HEADLINE, LIST, ARTICLE, MAIN, FURNITURE = (
    1 << bit for bit in range(7)
)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption hgroup".split()
)
_TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOX_TAGS = _PROSE_TAGS | _TABLE_TAGS | _BOILERPLATE_TAGS
_BOX_TAGS |= frozenset(
    "div section article main center address details summary fieldset".split()
)
_SKIPPED_TAGS = frozenset(
    "button select option svg canvas object video audio template".split()
)
_EMPTY_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_TAG_ROLES = {
    "h1": HEADLINE,
    "ul": LIST,
    "ol": LIST,
    "table": LIST,
    "article": ARTICLE,
    "main": MAIN,
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}} | dict.fromkeys(_HEADINGS, _HEADINGS)

# Words in a class, id or ARIA role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget""".split()
)

_TOKEN = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe) (?=[\s/>]) (?: [^>]*+(?<=/)> | .*? (?:</\1[^>]*+>?|\Z) )
      | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
      | !-- .*? (?:-->|\Z)
      | [!?/] [^>]*+ >?
    ) | (<?[^<]*+)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"(?<![0-9])(?:[A-Z]|(?<![A-Za-z]))[a-z]++(?![0-9]+[A-Za-z])")
# Modifier classes such as "has-comments" or "tag-social" describe related content, not the element's own role.
_QUALIFIER = re.compile(r"(?<![A-Za-z])(?:has|with|without|no|tag|category)[-_]\S*")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+\b")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")


@dataclass(slots=True)
class Box:
    """A block-level element. Sibling paragraphs, headings or list items with the same ``label`` share one box.

    ``label`` is the tag and its classes, ``ordinal`` is the number of preceding siblings with the same label, and
    ``style`` lists the children's labels.
    """

    parent: int
    label: str
    ordinal: int
    role: int
    style: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """Text between block-level tags or double line breaks, with HTML entities decoded and whitespace collapsed."""

    box: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    """An entry on the open-element stack, with the box that owns its text and the stack depth of that box."""

    tag: str
    box: int
    box_depth: int
    unread: bool


class Page:
    """A parsed page, with ``blocks`` in document order and ``boxes`` by first appearance. Box 0 is the root."""

    def __init__(self, markup: str):
        self.boxes = [Box(-1, "", 0, 0)]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", 0, 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._children: dict[tuple[int, str], list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_line_break = False
        for token in _TOKEN.finditer(markup):
            _, closing, tag, attributes, text = token.groups()
            if text:
                self._text(text)
            elif closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_block()
        self._clear_wrappers()

    def _text(self, text: str) -> None:
        if not self._open[-1].unread:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._after_line_break &= text.isspace()
            if self._depths["a"]:
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(self._open[-1].box, text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br" and not self._after_line_break:
            self._text(" ")
            self._after_line_break = True
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _BOX_TAGS:
            self._start_box(tag, attributes)
        elif tag not in _EMPTY_TAGS and not (attributes.endswith("/") and tag != "a"):
            if tag == "a":
                self._end(tag)
            _, words, hidden = _parse_attributes(tag, attributes)
            # Syntax-highlighted code uses classes such as "comment" on text that is part of the main content.
            boilerplate = not _BOILERPLATE_WORDS.isdisjoint(words) and not (
                self._depths["pre"] or self._depths["code"]
            )
            _, box, box_depth, skip_text = self._open[-1]
            self._push(
                _OpenElement(
                    tag,
                    box,
                    box_depth,
                    skip_text or hidden or boilerplate or tag in _SKIPPED_TAGS,
                )
            )

    def _start_box(self, tag: str, attributes: str) -> None:
        self._end_block()
        while (
            inner := self._open[self._open[-1].box_depth]
        ).tag == "p" or inner.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop_to(inner.box_depth)
        name, words, hidden = _parse_attributes(tag, attributes)
        parent = self._open[-1].box
        label = f"{tag} {name}"
        siblings = self._children[parent, label]
        if not siblings or tag not in _PROSE_TAGS:
            self.boxes[parent].style.append(label)
            self.boxes.append(
                Box(parent, label, len(siblings), self._role(tag, name, words))
            )
            siblings.append(len(self.boxes) - 1)
        self._push(
            _OpenElement(
                tag, siblings[-1], len(self._open), self._open[-1].unread or hidden
            )
        )

    def _role(self, tag: str, name: str, words: frozenset[str]) -> int:
        boilerplate_hints = _BOILERPLATE_WORDS & words | _BOILERPLATE_TAGS & {tag}
        if self._depths["article"] or tag in _HEADINGS or tag in _TABLE_TAGS:
            boilerplate_hints -= {"header"}
        is_prose = tag in _PROSE_TAGS
        is_unstyled = not name and (is_prose or tag in _TABLE_TAGS)
        return (
            _TAG_ROLES.get(tag, 0)
            | PROSE * is_prose
            | UNSTYLED * is_unstyled
            | FURNITURE * bool(boilerplate_hints)
        )

    def _end(self, tag: str) -> None:
        if depths := self._depths[tag]:
            if tag in _BOX_TAGS or depths[-1] < self._open[-1].box_depth:
                self._end_block()
            self._pop_to(depths[-1])
        elif tag == "p":
            self._end_block()

    def _push(self, element: _OpenElement) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate flag on boxes that contain the headline or <main> and most of the text.

        This handles content wrapped in a form or an unclosed menu.
        """
        char_counts = Counter()
        for block in self.blocks:
            char_counts[block.box] += (len(block.text) - block.link_chars) * (
                not self.boxes[block.box].role & HEADLINE
            )
        total_chars = char_counts.total()
        content_ancestors = set()
        for index in range(len(self.boxes) - 1, 0, -1):
            box = self.boxes[index]
            char_counts[box.parent] += char_counts[index]
            if index in content_ancestors or box.role & (HEADLINE | MAIN):
                content_ancestors.add(box.parent)
                if 2 * char_counts[index] > total_chars:
                    box.role &= ~FURNITURE


def _parse_attributes(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's name (classes, else id, without serial numbers), descriptive words and hidden flag."""
    if not attributes:
        return "", frozenset(), False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore ids on headings and inline elements: they are link anchors, often generated from the text itself.
    classes = values.get("class", "")
    element_id = values.get("id", "") * (tag in _BOX_TAGS and tag not in _HEADINGS)
    description = _QUALIFIER.sub("", f"{classes} {element_id} {values.get('role', '')}")
    words = frozenset(map(str.lower, _NAME_WORD.findall(description)))
    hidden = "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
    return (
        _SERIAL_NUMBER.sub("", " ".join(classes.split()) or element_id),
        words,
        hidden,
    )
