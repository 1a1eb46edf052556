"""Parse a web page into a sequence of tokens: the start and end of each block element, and the text between them.

Each token is a hash that includes its role (its DOM path), so the same tag or text produces different tokens in a
menu and in an article.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML tags, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby rp rt s samp small "
    "source span strike strong sub sup time tt u var wbr html head body".split()
)
SEPARATOR_TAGS = frozenset(
    "br hr area base col embed input link meta param track".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LAYOUT_TAGS = frozenset("div table td".split())
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog".split())
WIDGET_TAGS = frozenset(
    "button select label svg canvas iframe object audio video noscript template".split()
)
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "option": {"option"}}

# A class, id or ARIA role suggests boilerplate if it contains at least one of BOILERPLATE_KEYWORDS and no words
# outside BOILERPLATE_KEYWORDS and PLACEMENT_KEYWORDS.
BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead banner footer contentinfo "
    "copyright sidebar complementary widget related share social cookie cookies consent notice alert popup modal "
    "dialog newsletter subscribe ad ads advert adverts advertisement sponsor sponsored promo comment comments reply "
    "replies".split()
)
PLACEMENT_KEYWORDS = frozenset(
    "site page main global primary secondary top bottom left right inline sticky js post posts article articles "
    "stories entry media box slot unit bar block area panel section list item links buttons form wrap wrapper "
    "container".split()
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element spanning token positions `first` to `last`. `is_named` is true if it has a class or an id.

    `is_furniture` marks definite boilerplate: a hidden element, or a boilerplate or widget tag. `is_suspect` marks
    likely boilerplate: a form, or an element whose class, id or ARIA role suggests it.
    """

    tag: str
    role: int
    parent: "Element | None"
    is_named: bool
    first: int
    last: int = 0
    is_furniture: bool = False
    is_suspect: bool = False

    def holds(self, position: int) -> bool:
        """Return whether the token position falls within this element."""
        return self.first <= position <= self.last


class TextBlock(NamedTuple):
    """Text between two block tags, with its token position (`place`) and non-link character count (`prose`)."""

    place: int
    element: Element
    text: str
    token: int
    prose: int


class ParsedPage:
    """The tokens, elements and text blocks of a page. Like a browser, the parser tolerates malformed markup."""

    def __init__(self, source: str) -> None:
        self.tokens = []
        self.elements = []
        self.blocks = []
        self._open = []
        self._n_open = Counter()
        self._n_siblings = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._in_code = False
        self._push("", 0, False)
        parts = MARKUP_PATTERN.split(source)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._add_tag(tag.lower(), bool(slash), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._pop()

    def _add_text(self, text: str) -> None:
        # Truncate numeric character references, since Python rejects integers with thousands of digits. Like any
        # value outside the Unicode range, they still decode to U+FFFD.
        text = (
            html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))
            if "&" in text
            else text
        )
        self._pieces.append(text)
        self._link_chars += self._in_link * len(text)

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in SEPARATOR_TAGS:
            self._pieces.append(" ")
        elif not is_end_tag:
            self._start(tag, attributes)
        elif self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag not in INLINE_TAGS:
            self._pieces.append(" ")
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "code":
            self._in_code = not is_end_tag

    def _start(self, tag: str, attributes: str) -> None:
        name, is_hidden, is_suspect = (
            _parse_attributes(attributes) if attributes else ("", False, False)
        )
        # Inside code blocks, class names come from a syntax highlighter and do not indicate boilerplate.
        is_suspect = is_suspect and not (self._in_code or self._n_open["pre"])
        treat_as_block = is_hidden or is_suspect or self._n_open[tag]
        if tag in INLINE_TAGS and (
            tag in ("html", "head", "body", "img") or not treat_as_block
        ):
            return
        if attributes.endswith("/") and (tag in INLINE_TAGS or tag in WIDGET_TAGS):
            return
        ends_paragraph = tag not in INLINE_TAGS and tag not in WIDGET_TAGS
        while (
            tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ())
            or ends_paragraph
            and self._open[-1].tag == "p"
        ):
            self._pop()
        parent, label = self._open[-1], name
        if not name and tag in LAYOUT_TAGS:
            # Distinguish unnamed layout elements by their sibling index.
            self._n_siblings[parent, tag] += 1
            label = self._n_siblings[parent, tag]
        self._push(tag, _hash_token(f"<{tag} {label}", parent.role), bool(name))
        self._open[-1].is_furniture = (
            is_hidden or tag in BOILERPLATE_TAGS or tag in WIDGET_TAGS
        )
        self._open[-1].is_suspect = is_suspect or tag == "form"

    def _push(self, tag: str, role: int, is_named: bool) -> None:
        self._end_block()
        element = Element(
            tag,
            role,
            self._open[-1] if self._open else None,
            is_named,
            len(self.tokens),
        )
        self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1
        self.tokens.append(role)

    def _pop(self) -> str:
        self._end_block()
        element = self._open.pop()
        element.last, self._in_link, self._in_code = len(self.tokens), False, False
        self._n_open[element.tag] -= 1
        self.tokens.append(~element.role)
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            token = _hash_token(text, self._open[-1].role)
            n_prose_chars = max(len(text) - self._link_chars, 0)
            self.blocks.append(
                TextBlock(len(self.tokens), self._open[-1], text, token, n_prose_chars)
            )
            self.tokens.append(token)
        self._pieces, self._link_chars = [], 0


def _hash_token(text: str, role: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), role) >> 1


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return the first class or id without numeric suffixes, and whether the element is hidden or likely boilerplate."""
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    names = [
        name for key in ("class", "id", "role") for name in values.get(key, "").split()
    ]
    return (
        re.sub(r"[-_]\d+", "", names[0]) if names else "",
        is_hidden,
        any(map(_is_boilerplate_name, names)),
    )


def _is_boilerplate_name(name: str) -> bool:
    words = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
    } - PLACEMENT_KEYWORDS
    return bool(words) and words <= BOILERPLATE_KEYWORDS
