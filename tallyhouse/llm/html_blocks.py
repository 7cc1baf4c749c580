"""Parse an HTML page into leaf blocks (text runs between block-level tags), each with its ancestor context."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Training label ("yes" or "no"), inherited by the element's descendants. Never used as a feature.
LABEL_ATTRIBUTE = "data-main-text"

_PARAGRAPH_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre td th caption figcaption summary legend address".split()
)
_LIST_TAGS = set(
    "ul ol dl menu table thead tbody tfoot tr blockquote figure hgroup".split()
)
_CONTAINER_TAGS = set(
    "html body div section article main nav aside header footer form fieldset dialog details center td".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _LIST_TAGS | _CONTAINER_TAGS | {"hr"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set("template svg canvas object video audio select button".split())
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Page regions are identified by semantic tag, or by keywords in the class, id, role or itemprop attribute.
_REGION_TAGS = {
    "article": "article",
    "main": "main",
    "nav": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "form": "form",
    "dialog": "notice",
}
REGION_KEYWORDS = {
    "comments": "comment comments reply replies respond responses discussion kommentare commentaires comentarios",
    "advert": "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo werbung publicidad",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay paywall disclaimer",
    "form": "newsletter subscribe signup login search",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    "sidebar": "sidebar side aside rail widget related recommended popular trending complementary share social tags",
    "footer": "footer foot copyright legal contentinfo colophon",
    "header": "header masthead banner topbar logo",
    "content": "article post entry story content main prose",
}
_KEYWORD_TO_REGION = {
    keyword: region
    for region, keywords in REGION_KEYWORDS.items()
    for keyword in keywords.split()
}
_REGION_PRIORITY = {region: rank for rank, region in enumerate(REGION_KEYWORDS)}
CONTENT_REGIONS = frozenset({"article", "main", "content"})

_MARKUP_RE = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" describe the page layout or topic, not the element itself.
_MODIFIER_CLASS_RE = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncates numeric character references: int() rejects thousands of digits, and valid code points have at most seven.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class _Element:
    """An open element and the state inherited from its ancestors."""

    tag: str = "html"
    block_tag: str = "html"
    ancestors: frozenset[str] = frozenset()
    # Enclosing page regions, as (region name, id of the element that opened the region) pairs.
    regions: tuple[tuple[str, int], ...] = ()
    container: int = 0
    outer_container: int = 0
    in_link: bool = False
    unread: bool = False
    label: bool = False

    def child(self, tag: str, raw_attributes: str, element_id: int) -> "_Element":
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(raw_attributes)
        }
        regions = self.regions
        if region := _classify_region(tag, attributes):
            regions = (
                *(entry for entry in regions if entry[0] != region),
                (region, element_id),
            )
        hidden = "hidden" in attributes or bool(
            "style" in attributes and _HIDDEN_STYLE_RE.search(attributes["style"])
        )
        is_block = tag in _BLOCK_TAGS
        is_container = tag in _CONTAINER_TAGS
        return _Element(
            tag,
            tag if is_block else self.block_tag,
            self.ancestors | {tag} if is_block else self.ancestors,
            regions,
            element_id if is_container else self.container,
            self.container if is_container else self.outer_container,
            tag == "a" or self.in_link,
            self.unread or hidden or tag in _SKIPPED_TAGS,
            (
                attributes[LABEL_ATTRIBUTE] == "yes"
                if LABEL_ATTRIBUTE in attributes
                else self.label
            ),
        )


def _classify_region(tag: str, attributes: dict[str, str]) -> str | None:
    """Return the element's page region. Attribute keywords override the tag, except for "content" keywords."""
    tag_region = _REGION_TAGS.get(tag)
    if not attributes or tag not in _BLOCK_TAGS or tag in ("html", "body"):
        return tag_region
    names = _MODIFIER_CLASS_RE.sub(
        "",
        " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        ),
    )
    matched_regions = {
        _KEYWORD_TO_REGION.get(token.lower()) for token in _NAME_TOKEN_RE.findall(names)
    } - {None}
    keyword_region = min(matched_regions, key=_REGION_PRIORITY.get, default=None)
    return (
        tag_region or keyword_region
        if keyword_region in (None, "content")
        else keyword_region
    )


@dataclass(slots=True)
class Block:
    text: str
    link_share: float
    element: _Element

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


class _BlockParser:
    """Collect a page's blocks using a stack of open elements, tolerating missing and unmatched end tags."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._n_open = Counter()
        self._n_opened = 0
        self._parts, self._linked_chars = [], 0

    def text(self, raw: str) -> None:
        element = self._open[-1]
        if not element.unread:
            text = (
                html.unescape(_OVERLONG_CHAR_REF_RE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._parts.append(text)
            if element.in_link:
                self._linked_chars += len(text.strip())

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self.end(self._open[-1].block_tag)
        if tag not in _VOID_TAGS and not (
            tag in _SKIPPED_TAGS and raw_attributes.endswith("/")
        ):
            self._n_opened += 1
            self._n_open[tag] += 1
            self._open.append(self._open[-1].child(tag, raw_attributes, self._n_opened))

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        # An inline end tag never closes a block.
        while self._n_open[tag] and (
            tag in _BLOCK_TAGS or self._open[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(self._linked_chars / len(text), 1), self._open[-1])
                )
            self._parts, self._linked_chars = [], 0


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP_RE.finditer(page):
        if match.start() > position:
            parser.text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, raw_attributes = match.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), raw_attributes)
    parser.text(page[position:])
    parser.end_block()
    return parser.blocks
