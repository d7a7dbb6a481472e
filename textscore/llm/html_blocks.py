"""Parse a web page into a list of text blocks, each with its tag path from the root."""

import re
import string
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Tags, roles and class or id keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)
_NEVER_BOILERPLATE_TAGS = HEADING_TAGS | frozenset("body html main".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Class names that describe the layout or an article's category, such as has-sidebar or tag-cookies.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, labelled by its first class or its id, with totals aggregated over its subtree.

    ``n_chars`` excludes links and headings. ``path`` is the ID of the sequence of tags and labels from the root.
    """

    tag: str
    parent: "Element | None"
    label: str = ""
    is_furniture: bool = False
    is_headlined: bool = False
    holds_article: bool = False
    first_block: "Block | None" = None
    n_blocks: int = 0
    n_chars: int = 0
    path: int = 0


class Block(NamedTuple):
    """A run of text with no line breaks, its enclosing element, and its number of link characters."""

    text: str
    element: Element
    n_linked: int


class Page(HTMLParser):
    """Parses a page into ``elements`` and ``blocks`` in document order.

    Inline elements are merged into their enclosing block. Accepts any input, including malformed HTML.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("", None)]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag name, block element, is hidden, is inside a link).
        self._open = [("", self.elements[0], False, False)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_linked = 0
        self.feed(html)
        self.close()
        self._end_block()
        self._sum_up()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        _, element, is_hidden, in_link = self._open[-1]
        if not is_hidden and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden |= (
            tag in _NON_TEXT_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
        )
        if tag in _BLOCK_TAGS:
            element = self._new_element(tag, attr_map, element)
        self._open.append(
            (tag, element, is_hidden, in_link or (tag == "a" and "href" in attr_map))
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        while True:
            open_tag, _, is_hidden, _ = self._open[-1]
            if open_tag in _BLOCK_TAGS and not is_hidden:
                self._end_block()
            self._open.pop()
            self._n_open[open_tag] -= 1
            if open_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        _, _, is_hidden, in_link = self._open[-1]
        if not is_hidden:
            self._pieces.append(data)
            self._n_linked += len(data.strip()) if in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The standard parser raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def _new_element(
        self, tag: str, attr_map: dict[str, str], parent: Element
    ) -> Element:
        attr_text = _DESCRIPTIVE_CLASS.sub(
            "", " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
        )
        words = (
            set()
            if tag in _NEVER_BOILERPLATE_TAGS
            else {tag, *map(str.lower, _NAME_PART.findall(attr_text))}
        )
        is_page_header = (
            "header" in words
            and not self._n_open["article"]
            and words.isdisjoint(_ARTICLE_WORDS)
        )
        is_boilerplate = (
            is_page_header
            or tag in _BOILERPLATE_TAGS
            or not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        label = next(
            iter(attr_map.get("class", "").split()),
            attr_map.get("id", "").rstrip(string.digits),
        )
        parent.is_headlined |= tag == "h1"
        self.elements.append(
            Element(
                tag, parent, label, is_boilerplate, holds_article=tag in ("h1", "main")
            )
        )
        return self.elements[-1]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1][1]
            self.blocks.append(
                block := Block(text, element, min(self._n_linked, len(text)))
            )
            element.n_blocks += 1
            element.n_chars += (
                0 if element.tag in HEADING_TAGS else len(text) - block.n_linked
            )
            while element and not element.first_block:
                element.first_block, element = block, element.parent
        self._pieces, self._n_linked = [], 0

    def _sum_up(self) -> None:
        path_ids = {}
        for element in self.elements[1:]:
            # The headline's parent gets a distinct path, even on a page without class names.
            path_key = (
                element.parent.path,
                element.tag,
                element.label,
                element.is_headlined,
            )
            element.path = path_ids.setdefault(path_key, len(path_ids) + 1)
        for element in reversed(self.elements[1:]):
            element.parent.n_blocks += element.n_blocks
            element.parent.n_chars += element.n_chars
            element.parent.holds_article |= element.holds_article
