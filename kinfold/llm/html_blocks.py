"""Parse possibly malformed HTML into text blocks linked to their containing elements."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from html import unescape

import regex

# HTML tag names, grouped by role.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object search select svg template
    video""".split()
)
# The open elements that each start tag implicitly closes, where HTML makes their end tags optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "a": {"a"},
}
# Keywords in a class, id or role that indicate boilerplate or article content, respectively.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert alert alertdialog banner breadcrumb comment commentlist comments complementary
    consent contentinfo cookie copyright dialog disclaimer discussion disqus foot footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
ARTICLE_NAMES = frozenset("article articlebody content entry main post story".split())
# Boilerplate keywords that are unambiguous enough to match as substrings, as in `sitefooter`.
BOILERPLATE_STEMS = regex.compile(
    "advert|breadcrumb|cookie|footer|navbar|newsletter|sidebar"
)
# Keywords indicating that a class describes layout, state or topic, as in `has-sidebar` or `tag-social`.
QUALIFIERS = frozenset("category enabled has layout no open tag with without".split())

_LINE_BREAK = "\u2028"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = regex.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>
      .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[!?/][^>]*+>?""",
    regex.DOTALL | regex.IGNORECASE | regex.VERBOSE,
)
_ATTRIBUTE = regex.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?|"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PARTS = regex.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = regex.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", regex.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with content hints from its own tag and attributes. `is_furniture` flags boilerplate."""

    tag: str
    parent: Element | None = None
    is_furniture: bool = False
    is_article: bool = False
    is_header: bool = False
    attributes: str = ""


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with its link density and containing element."""

    text: str
    link_density: float
    element: Element


class Page:
    """A parsed page, with its `blocks` and `elements` in document order.

    Scripts, styles and comments are skipped. Unclosed and unmatched tags are tolerated.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        # Stack of open tags, each with its innermost block-forming element. Inline tags inherit their parent's.
        self._open: list[tuple[str, Element]] = [("", self.elements[0])]
        self._n_open: Counter = Counter()
        self._parts: list[str] = []
        self._n_linked = 0
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.group("end", "tag", "attributes")
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        self._finish_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            self._parts.append(unescape(raw_text))
            if self._n_open["a"]:
                self._n_linked += len(" ".join(self._parts[-1].split()))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end("p")
        while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._open[-1][0])
        if tag == "br":
            self._break_line()
        is_self_closing = (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        )
        if (
            tag in VOID_TAGS
            or is_self_closing
            or (tag == "a" and "href" not in attributes.lower())
        ):
            return
        element = self._open[-1][1]
        is_boilerplate, is_article, is_header = _get_markup_hints(tag, attributes)
        if tag in BLOCK_TAGS or is_boilerplate:
            self._finish_block()
            element = Element(
                tag, element, is_boilerplate, is_article, is_header, attributes
            )
            self.elements.append(element)
        self._open.append((tag, element))
        self._n_open[tag] += 1

    def _break_line(self) -> None:
        """Add a line break. Two in a row end the block, since some pages use them instead of paragraph tags."""
        if self._parts[-1:] == [_LINE_BREAK] or (
            self._parts[-2:-1] == [_LINE_BREAK] and self._parts[-1].isspace()
        ):
            self._finish_block()
        self._parts.append(_LINE_BREAK)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._finish_block()
        target_depth = max(self._n_open[tag] - 1, 0)
        while self._n_open[tag] > target_depth:
            if self._open[-1][1] is not self._open[-2][1]:
                self._finish_block()
            self._n_open[self._open.pop()[0]] -= 1

    def _finish_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, self._n_linked / len(text), self._open[-1][1])
            )
        self._parts, self._n_linked = [], 0


def _get_markup_hints(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Return `(is_boilerplate, is_article, is_header)`. `is_header` means "header" is the only boilerplate hint."""
    if not attributes or tag in ("html", "body"):
        return tag in BOILERPLATE_TAGS, tag in ("article", "main"), tag == "header"
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE.search(values.get("style", ""))
    ):
        return True, False, False
    keywords: set[str] = set()
    for name in " ".join(
        values.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split():
        parts = {part.lower() for part in _NAME_PARTS.findall(name)}
        if not parts & QUALIFIERS:
            keywords.update(parts, BOILERPLATE_STEMS.findall(name.lower()))
    boilerplate_hints = (keywords & BOILERPLATE_NAMES) | ({tag} & BOILERPLATE_TAGS)
    is_header = boilerplate_hints == {"header"}
    if boilerplate_hints and tag != "h1" and not (is_header and tag in HEADING_TAGS):
        return True, False, is_header
    return False, tag in ("article", "main") or bool(keywords & ARTICLE_NAMES), False
