"""Tokenize an HTML page into tags and text runs, each labelled with its page zone."""

import re
from collections import Counter
from collections.abc import Set
from html import unescape
from typing import NamedTuple

# Zones: inside <article> or <main>; outside them; anywhere on a page that has neither; and inside
# boilerplate such as a menu or an advert.
MAIN = "main"
OUTSIDE = "outside"
UNMARKED = "unmarked"
FURNITURE = "furniture"
# A tag token's kind is its name, prefixed with a slash for an end tag. A text token's kind is this
# prefix followed by the name of the enclosing block or link element.
WORDS = "#"

# HTML elements grouped by display type, plus void elements and those with an optional end tag.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
INLINE_TAGS = frozenset(
    "a abbr b cite code del em font i img ins kbd mark q s small span strong sub sup time u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
# These render like a div. Normalising them to div lets learned weights apply to pages without them.
_SECTION_TAGS = frozenset("article aside footer form header main nav section".split())

# Tags, and words in class names, ids and roles, that mark boilerplate by default, unless labelled
# pages indicate otherwise.
_BOILERPLATE_TAGS = frozenset(
    "<aside <button <dialog <footer <form <label <menu <nav <select".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
DEFAULT_BOILERPLATE_NAMES = _BOILERPLATE_TAGS | _BOILERPLATE_WORDS
# A class name qualified by one of these words describes a layout or a topic, e.g. has-sidebar.
_QUALIFIERS = frozenset("category content has is layout no tag with without".split())
# Class name suffixes that only describe layout, e.g. "slot" in ad-slot.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons column container content form icons "
    "inner item items left links list media panel posts right section slot stories text thread "
    "top unit wrap wrapper".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    r"|(?P<raw>script|style|title|textarea|template|noscript|iframe|svg)(?=[\s>])"
    rf"{_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Token(NamedTuple):
    """A tag (``size`` 1) or a text run of ``size`` words, with the ``text`` extracted from it."""

    offset: int
    zone: str
    kind: str
    size: int
    text: str


class Element(NamedTuple):
    """An element's candidate boilerplate ``names`` and its start and end offsets."""

    names: list[str]
    start: int
    end: int


class _OpenElement(NamedTuple):
    """An open element. ``buries`` suppresses nested articles; a form alone does not set it."""

    tag: str
    zone: str
    block: str
    buries: bool
    names: list[str]
    start: int


def tokenize(
    html: str, boilerplate_names: Set[str]
) -> tuple[list[Token], list[Element]]:
    """Tokenize a whole page, tolerating malformed HTML. Comments and scripts are skipped."""
    parser = _PageParser(html, boilerplate_names, landmarks_escape=False)
    if parser.buried_landmark and not parser.has_landmark:
        # Some sites wrap the whole page in an element named after its sidebar.
        if not any(
            token.text.strip() and token.kind != f"{WORDS}a" for token in parser.tokens
        ):
            parser = _PageParser(html, boilerplate_names, landmarks_escape=True)
    if parser.has_landmark:
        return parser.tokens, parser.elements
    unmarked = [
        t._replace(zone=UNMARKED) if t.zone == OUTSIDE else t for t in parser.tokens
    ]
    return unmarked, parser.elements


class _PageParser:
    """Single-pass, stack-based parser that collects a page's tokens and named elements."""

    def __init__(
        self, html: str, boilerplate_names: Set[str], landmarks_escape: bool
    ) -> None:
        self.tokens: list[Token] = []
        self.elements: list[Element] = []
        self.has_landmark = self.buried_landmark = False
        self._furniture = boilerplate_names
        self._landmarks_escape = landmarks_escape
        self._stack = [_OpenElement("", OUTSIDE, "body", False, [], 0)]
        self._open = Counter([""])
        cursor = 0
        for markup in _MARKUP.finditer(html):
            start, (_, slash, name, attributes) = markup.start(), markup.groups()
            if start > cursor:
                self._text(cursor, html[cursor:start])
            if slash:
                self._end_tag(start, name.lower())
            elif name:
                self._start_tag(start, name.lower(), attributes)
            cursor = markup.end()
        self._text(cursor, html[cursor:])
        self._close(len(html), "")

    def _text(self, offset: int, raw: str) -> None:
        text = unescape(_truncate_numeric_refs(raw))
        parent = self._stack[-1]
        kind = WORDS + ("a" if self._open["a"] else parent.block)
        output_text = "" if parent.zone == FURNITURE else text
        self.tokens.append(
            Token(offset, parent.zone, kind, len(text.split()), output_text)
        )

    def _start_tag(self, offset: int, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            self._close(offset, "p")
        if tag in _OPTIONAL_END_TAGS and self._stack[-1].tag == tag:
            self._close(offset, tag)
        self._tag(offset, "", tag)
        if tag not in _VOID_TAGS and not attributes.endswith(("'/", '"/', " /")):
            self._stack.append(self._opened(offset, tag, attributes))
            self._open[tag] += 1

    def _end_tag(self, offset: int, tag: str) -> None:
        self._close(offset, tag)
        self._tag(offset, "/", tag)

    def _tag(self, offset: int, slash: str, tag: str) -> None:
        text = " " if tag in BLOCK_TAGS else ""
        self.tokens.append(
            Token(offset, self._stack[-1].zone, slash + _tag_kind(tag), 1, text)
        )

    def _close(self, offset: int, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and all its descendants."""
        is_open = self._open[tag] > 0
        while is_open:
            closed = self._stack.pop()
            self._open[closed.tag] -= 1
            is_open = closed.tag != tag
            if closed.names:
                self.elements.append(Element(closed.names, closed.start, offset))

    def _opened(self, offset: int, tag: str, attributes: str) -> _OpenElement:
        parent = self._stack[-1]
        zone = parent.zone
        suppresses_articles = parent.buries
        is_page_root = tag in ("html", "body", "main")
        names, is_hidden = (
            ([], False)
            if is_page_root
            else _parse_names_and_visibility(tag, attributes)
        )
        # A header inside an article contains the headline, so it is not boilerplate.
        is_site_header = zone != MAIN and (tag == "header" or "header" in names)
        if is_hidden or is_site_header or not self._furniture.isdisjoint(names):
            zone = FURNITURE
            suppresses_articles = suppresses_articles or tag != "form"
        elif tag == "article" and suppresses_articles and not self._landmarks_escape:
            self.buried_landmark = True
        elif tag in ("article", "main"):
            zone, suppresses_articles, self.has_landmark = MAIN, False, True
        block = _tag_kind(tag) if tag in BLOCK_TAGS else parent.block
        return _OpenElement(tag, zone, block, suppresses_articles, names, offset)


def _tag_kind(tag: str) -> str:
    if tag in _SECTION_TAGS:
        return "div"
    return tag if tag in BLOCK_TAGS or tag in INLINE_TAGS else "other"


def _parse_names_and_visibility(tag: str, attributes: str) -> tuple[list[str], bool]:
    """Return the element's candidate boilerplate names and whether it is hidden.

    Each class name, id or role is reduced to its head word: "banner" for cookie-banner, but "work"
    for related-work. On inline elements, compound names denote styles, so only single words count.
    """
    names = [f"<{tag}"] if f"<{tag}" in _BOILERPLATE_TAGS else []
    is_hidden = False
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name = name.lower()
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in value.lower().replace(" ", "")
        ):
            is_hidden = True
        for label in value.split() if name in ("class", "id", "role") else ():
            words = [word.lower() for word in _NAME_PART.findall(label)]
            while words and words[-1] in _LAYOUT_WORDS:
                words.pop()
            is_style = tag in INLINE_TAGS and len(words) > 1
            if words and _QUALIFIERS.isdisjoint(words) and not is_style:
                names.append(words[-1])
    return names, is_hidden


def _truncate_numeric_refs(raw: str) -> str:
    """Truncate decimal character references to eight significant digits.

    Python refuses to parse thousands of digits, and longer values are invalid code points anyway.
    """
    return re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw) if "&#" in raw else raw
