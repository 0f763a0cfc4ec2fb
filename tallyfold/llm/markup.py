"""Lenient HTML parser that splits a page into text blocks and their enclosing elements."""

import re
from collections import defaultdict
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
      | [!?][^>]*>?
      | (script|style|title|textarea|noembed|noframes)(?=[\s>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?) ([a-z][^\s/>]*) ((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_HEADINGS = "h1 h2 h3 h4 h5 h6".split()
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
    + _HEADINGS
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements implicitly closed by each start tag. Any block-level tag also closes an open `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADINGS, set(_HEADINGS)),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noscript object select svg
    template video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe widget
    """.split()
)
# These words mark modifier classes, such as `has-sidebar` or `tag-social`, which imply no role.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# These words distinguish an article header from a site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())


class ElementRole(Enum):
    """The role of an element, inferred from its own tag and attributes."""

    PLAIN = auto()
    MAIN = auto()
    ARTICLE = auto()
    HEADER = auto()
    CLUTTER = auto()
    # Treated as boilerplate unless it wraps the main content.
    SUSPECT = auto()


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the text blocks from `first` (inclusive) to `end` (exclusive)."""

    tag: str
    classes: str
    role: ElementRole
    parent: "Element | None"
    first: int
    end: int = 0


class ParsedPage:
    """A parsed HTML page. Missing end tags are inferred, and unmatched ones are ignored.

    Attributes:
        blocks: The non-empty runs of text between block-level tags, with entities decoded and
            whitespace collapsed.
        link_blocks: The indices of blocks that have no letters or digits outside links.
        elements: The elements that contain whole blocks, in post-order (descendants first).
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.link_blocks: list[int] = []
        self.elements: list[Element] = []
        self._pieces: list[str] = []
        self._linked: set[int] = set()
        self._line_is_blank = False
        # Stack of (open element, depth of the nearest block, number of preceding text fragments).
        self._open = [(Element("body", "", ElementRole.PLAIN, None, 0), 0, 0)]
        self._depths = defaultdict(list)

        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_from(0)

    def _add_text(self, text: str) -> None:
        if self._depths["a"]:
            self._linked.add(len(self._pieces))
        self._pieces.append(unescape(text))
        self._line_is_blank = self._line_is_blank and text.isspace()

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as a block boundary."""
        if self._line_is_blank:
            self._end_block()
        self._pieces.append(" ")
        self._line_is_blank = True

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                enclosing_tag := self._open[self._open[-1][1]][0].tag
            ) == "p" or enclosing_tag in tags_to_close:
                self._close_from(self._open[-1][1])
            self._end_block()
        if tag == "br":
            self._break_line()
        elif tag not in _VOID_TAGS and (
            is_block or tag == "a" or not attributes.endswith("/")
        ):
            depth, (parent, block_depth, _) = len(self._open), self._open[-1]
            element = Element(
                tag, *_classify_element(tag, attributes), parent, len(self.blocks)
            )
            self._open.append(
                (element, depth if is_block else block_depth, len(self._pieces))
            )
            self._depths[tag].append(depth)

    def _end_tag(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or depths[-1] > self._open[-1][1]
        ):
            self._close_from(depths[-1])
        elif tag == "p":
            self._end_block()

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element, _, fragment_offset = self._open.pop()
            del self._depths[element.tag][-1:]
            if element.tag not in _BLOCK_TAGS:
                if element.role not in (ElementRole.CLUTTER, ElementRole.SUSPECT):
                    continue
                if element.first == len(self.blocks):
                    del self._pieces[fragment_offset:]
                    continue
            self._end_block()
            element.end = len(self.blocks)
            if element.end > element.first:
                self.elements.append(element)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            non_link_fragments = (
                fragment
                for i, fragment in enumerate(self._pieces)
                if i not in self._linked
            )
            if self._linked and not any(map(str.isalnum, "".join(non_link_fragments))):
                self.link_blocks.append(len(self.blocks))
            self.blocks.append(text)
            # A block that started before an inline element opened does not belong to that element.
            for element, _, fragment_offset in self._open[-1:]:
                if element.first == len(self.blocks) - 1 and fragment_offset:
                    element.first += 1
        self._pieces, self._linked = [], set()


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, ElementRole]:
    """Return an element's classes and role, based on its start tag."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "")
    aria_role = attrs.get("role", "").lower()
    words = set()
    for name in f"{classes} {attrs.get('id', '')}".split():
        parts = {part.lower() for part in _NAME_PART_PATTERN.findall(name)}
        if tag not in _HEADINGS and not parts & _MODIFIER_WORDS:
            words |= parts

    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    if tag in ("html", "body"):
        return classes, ElementRole.PLAIN
    if is_hidden or tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES:
        return classes, ElementRole.CLUTTER
    if "main" in (tag, aria_role):
        return classes, ElementRole.MAIN
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return classes, ElementRole.SUSPECT
    if "article" in (tag, aria_role):
        return classes, ElementRole.ARTICLE
    is_site_header = "header" in (tag, *words) and not words & _ARTICLE_WORDS
    return classes, ElementRole.HEADER if is_site_header else ElementRole.PLAIN
