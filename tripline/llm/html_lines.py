"""Parse HTML into the lines a browser would render, using Python's event-based HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements used for page layout rather than text structure.
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
# Containers that represent the whole page.
PAGE_TAGS = ("", "html", "body")
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    """address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend
    li ol p pre summary table tbody tfoot th thead tr ul""".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that never contain body text.
NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
# Tags, ARIA roles and class/id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright crumbs disclaimer
    disqus feedback foot footer ftr gdpr hdr header login masthead menu modal nav navbar navigation
    newsletter notice notification overlay pager pagination paywall popular popup promo promotion
    rail recommended related replies reply respond responses share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags may be omitted.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_LANDMARKS = ("article", "h1", "main")
_TAG_START = re.compile("<[A-Za-z/!?]")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" and "tag-cookies" do not identify an element's purpose.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python's int() rejects strings with thousands of digits. Truncating to eight is safe because the
# value is still outside the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element and the state it inherits from its ancestors."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    # Nearest ancestor-or-self of each kind; ``furniture`` is the nearest boilerplate element.
    block: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None
    furniture: "Element | None" = None
    is_unshown: bool = False
    is_link: bool = False
    in_main: bool = False
    # Whether this element or an ancestor is identified by a class, an id or a semantic tag.
    is_named: bool = False
    # Hash of the tags and classes along the container path from the root.
    path: int = 0
    lines: range = range(0)
    plain_characters: int = 0
    landmarks: frozenset[str] = frozenset()


@dataclass(frozen=True)
class Line:
    """A text block with its non-link character count and the tag count since the previous line."""

    text: str
    plain_characters: int
    tags: int
    block: Element


def parse_lines(html: str) -> list[Line]:
    """Parse a page into lines, tolerating malformed markup and dropping a truncated final tag."""
    if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    """Streaming parser that tracks open elements and the current line without building a DOM."""

    def __init__(self):
        super().__init__()
        root = Element("")
        root.block = root.container = root
        self.lines: list[Line] = []
        self._top = root
        self._open = Counter()
        self._parts: list[str] = []
        self._link_characters = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._top.is_unshown:
            self._end_line()
        if tag in BLOCK_TAGS and tag != "br" and self._may_end("p"):
            self._close("p")
        for implied_tag in _IMPLIED_END_TAGS.get(tag, ()):
            if self._top.tag == implied_tag or self._may_end(implied_tag):
                self._close(implied_tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._top = _create_child_element(
                self._top, tag, dict(attrs), len(self.lines)
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._top.is_unshown:
            self._parts.append(data)
            if self._top.is_link:
                self._link_characters += len(" ".join(data.split()))

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Treat an unclosed comment as extending to the end of the page, as browsers do."""
        end = super().parse_comment(start, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while self._top.parent:
            self._close(self._top.tag)
        self._end_line()
        self._top.lines = range(len(self.lines))

    def _may_end(self, tag: str) -> bool:
        """Check whether the innermost block has this tag and no hidden element open inside it."""
        block = self._top.block
        return block.tag == tag and block.is_unshown == self._top.is_unshown

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with its open descendants."""
        while True:
            element = self._top
            if element.block is element and not element.is_unshown:
                self._end_line()
            element.lines = range(element.lines.start, len(self.lines))
            self._top = element.parent
            self._top.plain_characters += element.plain_characters
            if element.landmarks:
                self._top.landmarks |= element.landmarks
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                non_link_chars = max(len(text) - self._link_characters, 0)
                self.lines.append(
                    Line(text, non_link_chars, self._tags, self._top.block)
                )
                self._top.block.plain_characters += non_link_chars
                self._tags = 0
            self._parts, self._link_characters = [], 0


def _create_child_element(
    parent: Element, tag: str, attrs: dict[str, str | None], first_line: int
) -> Element:
    """Create a child element that inherits its state from ``parent``."""
    element = Element(
        tag,
        parent,
        attrs.get("class") or "",
        parent.block,
        parent.container,
        parent.article,
        parent.furniture,
        is_unshown=parent.is_unshown or tag in NON_CONTENT_TAGS or _is_hidden(attrs),
        is_link=(tag == "a" and "href" in attrs) or (parent.is_link and tag != "p"),
        in_main=parent.in_main or tag == "main" or attrs.get("role") == "main",
        is_named=parent.is_named,
        lines=range(first_line, first_line),
    )
    is_boilerplate = _is_boilerplate(parent, tag, attrs)
    if tag not in BLOCK_TAGS:
        # Exempt code blocks, where syntax highlighters use a "comment" class for code comments.
        element.is_unshown |= (
            is_boilerplate and parent.block.tag != "pre" and parent.tag != "code"
        )
        return element
    element.block = element
    if tag in _LANDMARKS:
        element.landmarks = frozenset([tag])
    if tag in CONTAINER_TAGS:
        element.container = element
        element.path = hash((parent.container.path, tag, element.classes))
    if tag not in PAGE_TAGS:
        has_role = element.in_main or tag in ("article", "section")
        element.is_named |= has_role or bool(element.classes or attrs.get("id"))
    if tag == "article" or (
        attrs.get("itemprop") == "articleBody" and not parent.article
    ):
        element.article = element
    if is_boilerplate:
        element.furniture = element
    return element


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    style = attrs.get("style")
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return is_hidden or bool(style and _HIDING_STYLE.search(style))


def _is_boilerplate(parent: Element, tag: str, attrs: dict[str, str | None]) -> bool:
    """Check whether an element's tag, role, class or id marks it as boilerplate.

    An article's own header counts as content, while a nested article is treated as a user comment.
    """
    if tag in ("html", "body", "main", "a", "code") or tag in HEADING_TAGS:
        return False
    signals = {tag} & BOILERPLATE_TAGS
    if attrs:
        # Ignore long section ids, which are usually heading slugs and can contain any word.
        element_id = attrs.get("id") or ""
        is_slug = tag == "section" and element_id.count("-") > 1
        class_and_id = f"{attrs.get('class') or ''} {'' if is_slug else element_id}"
        tokens = _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", class_and_id))
        signals |= BOILERPLATE_KEYWORDS.intersection(map(str.lower, tokens))
        signals |= BOILERPLATE_ROLES & {attrs.get("role")}
    if parent.article or parent.in_main:
        signals.discard("header")
    return bool(signals) or (tag == "article" and parent.article is not None)
